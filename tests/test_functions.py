"""Tests for column expressions, using hand-picked values and Python reference results."""

import math
import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siltworks.functions.elastica import elastica_shape
from siltworks.functions.markup import (
    cut_template,
    escape,
    fill_template,
    gap,
    is_element_name,
    parse_xml,
)
from siltworks.functions.mechanics import LAB_BEAM, excess_pore_pressure_ratio
from siltworks.functions.numbers import normalize, round_exact, wide_sum
from siltworks.functions.text import plain_decimal
from siltworks.sinks.files import safe_name
from tests.support import plain


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        ).coalesce(1)
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("value", "scale", "expected"),
    [
        (1.0, {"high": 5}, 0.2),
        (1.0, {"high": 5, "flip": True}, 0.8),
        (1.0, {"low": -2, "high": 2}, 0.75),
        (6.0, {"high": 5}, 1.2),
        (1.0, {"high": 5, "offset": 1}, 1.2),
        (1.0, {"high": 5, "offset": 1, "flip": True}, 0.8),
        (1.0, {"low": 1, "high": 1}, None),
    ],
)
def test_normalize(apply, value, scale, expected):
    assert apply(lambda column: normalize(column, **scale), [value], "double") == [
        expected
    ]


@pytest.mark.parametrize("decimals", [0, 1, 3, 6])
def test_round_exact_matches_python_at_and_near_ties(apply, decimals):
    rng = Random(decimals)
    ties = [
        (rng.randint(-(10**exponent), 10**exponent) + 0.5) / 10**decimals
        for exponent in range(17)
        for _ in range(100)
    ]
    values = [
        *ties,
        *(
            math.nextafter(tie, direction)
            for tie in ties
            for direction in (0, math.inf)
        ),
        0.0625,
        5e-324,
        1.7e308,
        math.inf,
    ]
    rounded = apply(lambda column: round_exact(column, decimals), values, "double")
    assert rounded == [round(value, decimals) for value in values]


def test_plain_decimal_returns_shortest_round_trip_string(apply):
    rng = Random(3)
    values = [
        float(f"{rng.uniform(-9, 9):.{rng.randint(0, 14)}f}e{rng.randint(-30, 30)}")
        for _ in range(3000)
    ]
    values += [
        0.0,
        -0.0,
        3.0,
        0.001,
        0.002,
        1e7,
        2e23,
        0.1 + 0.2,
        *(rng.uniform(0, 100) for _ in range(2000)),
    ]
    expected = [
        np.format_float_positional(value, trim="0") if value else "0.0"
        for value in values
    ]
    assert apply(plain_decimal, values, "double") == expected


def test_consolidation_series_from_undrained_to_drained(apply):
    cases = [
        (time, depth)
        for time in (0.0, 1e-5, 0.003, 0.01, 0.2, 1.0, 9.0, 500.0)
        for depth in (0.0, 0.3, 0.999, 1.4)
    ]
    actual = apply(
        lambda case: excess_pore_pressure_ratio(case[0], case[1]),
        [*map(list, cases), [0.1, 1.0]],
        "array<double>",
    )
    assert actual[:-1] == pytest.approx(
        [plain.consolidation(*case) for case in cases], rel=1e-10, abs=1e-300
    )
    assert actual[-1] == 0


def test_lab_beam_properties_and_deflection():
    assert (LAB_BEAM.area, LAB_BEAM.stiffness, LAB_BEAM.line_load) == pytest.approx(
        (0.03, 2250, 5400)
    )
    assert LAB_BEAM.small_deflection(
        1.0, LAB_BEAM.line_load, LAB_BEAM.stiffness
    ) == pytest.approx(-0.3)


def test_safe_name_prevents_path_traversal(apply):
    unsafe_names = [
        "..",
        ".",
        "",
        "../x",
        "..\\x",
        "/etc/x",
        "a\0b",
        "é" * 200,
        "é" * 201,
    ]
    sanitized = apply(safe_name, unsafe_names)
    assert len(set(sanitized)) == len(unsafe_names)
    assert all(
        name.isascii()
        and len(name) < 255
        and name[0] != "."
        and not set(name) & set("/\\\0")
        for name in sanitized
    )
    assert apply(safe_name, ["Côte 1-adc05.ups"]) == ["Côte 1-adc05.ups"]


def test_parse_xml_uses_declared_encoding(apply):
    latin1_xml = "<?xml version='1.0' encoding='Iso-8859-1'?><a>é</a>"
    # The malformed documents are synthetic test data.
    malformed_docs = [
        "<a>é</a>".encode("latin-1"),
        "<a/>".encode("utf-16-le"),
        latin1_xml.replace("Iso-8859-1", "rot13").encode(),
        b"<a>",
        None,
    ]
    parsed = apply(
        parse_xml,
        [latin1_xml.encode("latin-1"), "<a>é</a>".encode(), *malformed_docs],
        "binary",
    )
    assert [document.elements[0].val for document in parsed[:2]] == ["é", "é"]
    assert all(document.elements is None and document.error for document in parsed[2:])


def test_parse_xml_does_not_resolve_external_entities(apply, tmp_path):
    (tmp_path / "other.txt").write_text("elsewhere")
    document = f'<!DOCTYPE a [<!ENTITY far SYSTEM "file://{tmp_path}/other.txt"><!ENTITY near "here">]><a>&near;&far;</a>'
    assert apply(parse_xml, [document.encode()], "binary")[0].elements[0].val == "here"


def test_escaped_values_round_trip_through_template(apply):
    template = cut_template(
        F.lit(b"<a x='1'><b>old<c/>older</b></a>"), F.array(gap(F.lit(1)))
    )
    values = ['1 < 2 & "3" ]]>', "a\r\n\tb", "粘土 %s", ""]
    documents = apply(
        lambda value: fill_template(template, F.array(escape(value))), values
    )
    assert [plain.parse(document).outline() for document in documents] == [
        ("a", (("x", "1"),), "", (("b", (), value, (("c", (), "", ()),)),))
        for value in values
    ]


def test_is_element_name_follows_xml_naming_rules(spark):
    expected = {
        "m:G": True,
        "_a.b-1": True,
        "é·x": True,
        "1a": False,
        "-a": False,
        "a b": False,
        "µ": False,
        "": False,
    }
    df = spark.createDataFrame([(name,) for name in expected], "name string")
    assert dict(df.select("name", is_element_name(F.col("name"))).collect()) == expected


def test_elastica_shape_solves_full_batch_within_memory_limit():
    loads = pa.array(np.linspace(0, 50, 10_000))
    tracemalloc.start()
    shapes = elastica_shape.func(loads)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 50 * 2**20
    assert shapes[-1] == elastica_shape.func(loads[-1:])[0]


def test_parse_xml_peak_memory_does_not_scale_with_batch_size(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda return_type: lambda func: func)
    document = b"<a>" + b"<parameter>0.123456789</parameter>" * 100 + b"</a>"

    def measure_peak_bytes(n_documents):
        batch = pa.array([document] * n_documents)
        tracemalloc.start()
        try:
            assert sum(map(len, parse_xml(iter([batch])))) == n_documents
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_bytes(1)
    assert 2 * measure_peak_bytes(150) > measure_peak_bytes(1500)


@pytest.mark.parametrize(
    "values", [[2**63 - 1] * 5, [-(2**63)] * 5, [-1, 2**21, -(2**42) - 7, 3**39]]
)
def test_wide_sum_is_exact_and_matches_decimal_sum_hash(apply, values):
    assert apply(wide_sum, values, "bigint") == [sum(values)]
    decimal_sum_hash = apply(
        lambda value: F.xxhash64(F.sum(value.cast("decimal(28)"))), values, "bigint"
    )
    assert (
        apply(lambda value: F.xxhash64(wide_sum(value)), values, "bigint")
        == decimal_sum_hash
    )
