"""Detect license notices and SPDX tags in a single Aho-Corasick pass over the tokenized texts."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siltworks.llm.arrays import lengths_to_offsets
from siltworks.llm.batches import Columns, map_texts
from siltworks.llm.license_expressions import RESTRICTION_SCORES, evaluate
from siltworks.llm.texts import ALPHANUMERIC, WordSpans, split_words, to_utf8_bytes

SPDX_TAG = "spdx license identifier"
# Maps each notice phrase to its license family.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "general public license": "gpl",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
}

FINDINGS_SCHEMA = (
    "n_words bigint, notices array<struct<phrase: string, label: string, word: bigint>>, "
    "labels array<string>, restriction double"
)


class _PhraseMatch(NamedTuple):
    text: int
    first_word: int
    end_word: int
    phrase: str


def scan_licenses(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """Return the `keep` columns plus `n_words`, `notices`, `labels` and `restriction` for each row.

    Words are runs of ASCII alphanumerics and characters from other scripts, with A-Z lowercased, so phrases match
    across punctuation. The `notices` column lists every phrase match, including those nested in a longer one, with
    its zero-based word offset. `labels` is the sorted list of license families from notices and SPDX tags.

    All notices and tags in a text apply, so `restriction` is their maximum score, excluding nested matches.
    It is 0 for texts with no notices or tags, including null and empty texts.
    """
    return map_texts(
        docs.select(*dict.fromkeys([*keep, "text"])),
        keep,
        FINDINGS_SCHEMA,
        partial(_scan_batch, dict(notices)),
    )


def _scan_batch(notices: Mapping[str, str], batch: pa.RecordBatch) -> Columns:
    words = split_words(
        [text.lower() for text in to_utf8_bytes(batch["text"])], ALPHANUMERIC
    )
    found_notices = [[]] * len(batch)
    labels = [[]] * len(batch)
    restrictions = np.zeros(len(batch))
    for text_index, matches in groupby(
        _find_phrases(words, [SPDX_TAG, *notices]), attrgetter("text")
    ):
        matches = list(matches)
        notice_matches = [match for match in matches if match.phrase != SPDX_TAG]
        spdx_terms = [
            evaluate(expression)
            for expression in _extract_tag_expressions(
                words, [match for match in matches if match.phrase == SPDX_TAG]
            )
        ]
        found_notices[text_index] = [
            (match.phrase, notices[match.phrase], match.first_word)
            for match in notice_matches
        ]
        labels[text_index] = sorted(
            {notices[match.phrase] for match in notice_matches}.union(
                *(terms.labels for terms in spdx_terms)
            )
        )
        notice_scores = [
            RESTRICTION_SCORES.get(notices[match.phrase], RESTRICTION_SCORES["unknown"])
            for match in _drop_nested_matches(notice_matches)
        ]
        restrictions[text_index] = max(
            notice_scores + [terms.restriction for terms in spdx_terms]
        )
    return np.diff(words.offsets), found_notices, labels, restrictions


def _join_words(words: WordSpans) -> str:
    """Join all words with single spaces, including a leading and trailing one, decoding one character per byte."""
    keep_mask = np.frombuffer(words.data.translate(ALPHANUMERIC), bool).copy()
    normalized = np.where(keep_mask, np.frombuffer(words.data, np.uint8), ord(" "))
    keep_mask[words.ends] = True
    return " " + normalized[keep_mask].tobytes().decode("latin-1")


def _find_phrases(words: WordSpans, phrases: Sequence[str]) -> list[_PhraseMatch]:
    """Return all phrase matches that do not cross a text boundary, sorted by position and then longest first."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        phrase_words = split_words([phrase.encode().lower()], ALPHANUMERIC)
        automaton.add_word(
            _join_words(phrase_words), (phrase, len(phrase_words.starts))
        )
    automaton.make_automaton()

    space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    matches = []
    for end_offset, (phrase, n_words) in automaton.iter(_join_words(words)):
        end_word = int(np.searchsorted(space_offsets, end_offset))
        text_index = int(np.searchsorted(words.offsets, end_word)) - 1
        if end_word - n_words >= words.offsets[text_index]:
            end_word -= int(words.offsets[text_index])
            matches.append(
                _PhraseMatch(text_index, end_word - n_words, end_word, phrase)
            )
    return sorted(
        matches, key=lambda match: (match.text, match.first_word, -match.end_word)
    )


def _drop_nested_matches(matches: list[_PhraseMatch]) -> list[_PhraseMatch]:
    outermost = matches[:1]
    for match in matches:
        if match.end_word > outermost[-1].end_word:
            outermost.append(match)
    return outermost


def _extract_tag_expressions(words: WordSpans, tags: list[_PhraseMatch]) -> list[str]:
    """Return the content after each SPDX tag in a single text, up to the next tag or the end of the text."""
    if not tags:
        return []
    word_offset = words.offsets[tags[0].text]
    ends = [
        *(words.starts[word_offset + tag.first_word] for tag in tags[1:]),
        words.text_starts[tags[0].text + 1],
    ]
    expressions = (
        words.data[words.ends[word_offset + tag.end_word - 1] : end]
        for tag, end in zip(tags, ends)
    )
    return [
        expression.decode("latin-1").lstrip(":= \t\"'") for expression in expressions
    ]
