"""Batch tokenization with sentence boundary detection."""

import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from siltworks.llm.arrays import lengths_to_offsets, concat_ranges
from siltworks.llm.texts import WordSpans, split_words

STOPS, LINE_BREAKS = b".!?", b"\r\n"
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
SENTENCE_END_PATTERN = re.compile(r"[.!?](?=\s)|\S(?=[\r\n])")
# The word cache is enabled only if cached and direct tokenization agree on this text.
PROBE_TEXT = "One  word,\tthen it's\n\n42 more. Élan (vital)... No !\r\nEnd.".encode()
CACHE_SLOT_BITS = 22
CACHE_IDS = 2**24
WORDS_PER_CALL = 256


class TokenizedText(NamedTuple):
    """The token `ids` of one text and the exclusive end offset of each sentence, in tokens."""

    ids: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """Encodes texts with the tokenizer in the JSON string `definition`, without adding special tokens.

    Tokenization takes about a second per megabyte. If the tokenizer ignores whitespace and case, texts can be
    encoded word by word. Words are then looked up in a fixed-size hash cache and tokenized only on a miss.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slots = np.zeros(
            2**CACHE_SLOT_BITS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self._ids = np.empty(
            CACHE_IDS, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._n_ids = 0
        self._can_cache = np.array_equal(
            self._by_word([PROBE_TEXT])[0].ids, self._whole(PROBE_TEXT).ids
        )

    def encode(self, texts: list[bytes]) -> list[TokenizedText]:
        """Tokenize each text. Sentences end at `.`, `!` or `?` followed by whitespace, and at the end of a line."""
        return (
            self._by_word(texts) if self._can_cache else list(map(self._whole, texts))
        )

    def _whole(self, data: bytes) -> TokenizedText:
        text = data.decode(errors="replace")
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        sentence_ends = [match.end() for match in SENTENCE_END_PATTERN.finditer(text)]
        token_starts = [start for start, _ in encoding.offsets]
        return TokenizedText(
            np.array(encoding.ids, np.uint32),
            np.searchsorted(token_starts, sentence_ends),
        )

    def _by_word(self, texts: list[bytes]) -> list[TokenizedText]:
        words = _normalize_words(split_words(texts))
        starts, lengths = self._cached(words)
        ids = self._ids[concat_ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(words.data, np.uint8)
        is_sentence_end = np.isin(data[words.ends - 1], list(STOPS)) | np.isin(
            data[words.ends], list(LINE_BREAKS)
        )
        return [
            TokenizedText(
                ids[offsets[lo] : offsets[hi]],
                offsets[lo + 1 : hi + 1][is_sentence_end[lo:hi]] - offsets[lo],
            )
            for lo, hi in pairwise(words.offsets.tolist())
        ]

    def _cached(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache offset and token count, tokenizing and storing any cache misses."""
        if self._n_ids > 0.9 * CACHE_IDS:
            self._slots["hash"], self._n_ids = 0, 0
        hashes = words.hashes()
        slots = (hashes >> np.uint64(64 - CACHE_SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        unique_misses = np.unique_all(hashes[misses])
        offsets = self._store(
            [
                word.decode(errors="replace")
                for word in words.spelt(misses[unique_misses.indices])
            ]
        )
        entries["hash"] = hashes
        entries["start"][misses] = offsets[unique_misses.inverse_indices]
        entries["length"][misses] = np.diff(offsets)[unique_misses.inverse_indices]
        self._slots[slots[misses]] = entries[misses]
        return entries["start"], entries["length"]

    def _store(self, words: list[str]) -> np.ndarray:
        ids, lengths = [], []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        offsets = self._n_ids + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[offsets[0] : offsets[-1]], self._n_ids = ids, offsets[-1]
        return offsets


def _normalize_words(words: WordSpans) -> WordSpans:
    """Lowercase the first letter and split off a trailing period or comma, so word variants share a cache entry.

    Both apply only next to an ASCII letter, so accents and other punctuation are unaffected.
    """
    data = np.frombuffer(words.data, np.uint8).copy()
    first_letters = words.starts[
        IS_LETTER[data[words.starts]] & IS_LETTER[data[words.starts + 1]]
    ]
    data[first_letters] |= ord("a") - ord("A")
    punctuated = np.flatnonzero(
        np.isin(data[words.ends - 1], list(b".,")) & IS_LETTER[data[words.ends - 2]]
    )
    splits = words.ends[punctuated] - 1
    starts = np.insert(words.starts, punctuated + 1, splits)
    ends = np.insert(words.ends, punctuated, splits)
    return WordSpans(
        data.tobytes(),
        words.text_starts,
        starts,
        ends,
        np.searchsorted(starts, words.text_starts),
    )
