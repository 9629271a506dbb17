"""Fixtures for the sample corpus and a seeded random number generator."""

from random import Random

import pytest


@pytest.fixture(scope="session")
def corpus(sample_archives) -> str:
    return str(sample_archives / "sf0.01")


@pytest.fixture
def random() -> Random:
    return Random(11)
