"""Suffix automaton construction and vectorized greedy parsing of texts into phrases the automaton recognizes.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

import numpy as np

# Pads texts to a common length. It never starts a phrase and must not occur in any text.
PADDING_BYTE = 0


def build_automaton(text: bytes) -> np.ndarray:
    """Build a suffix automaton as (state, byte, next state) rows. Paths from state 0 are the substrings of `text`.

    There are at most two states and three edges per input byte.
    """
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last_state = 0
    for byte in text:
        new_state, state = len(edges), last_state
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[last_state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = new_state
            state = suffix_links[state]
        if state >= 0:
            next_state = suffix_links[new_state] = edges[state][byte]
            if lengths[next_state] > lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[next_state]))
                suffix_links.append(suffix_links[next_state])
                lengths.append(lengths[state] + 1)
                suffix_links[next_state] = suffix_links[new_state] = clone
                while state >= 0 and edges[state][byte] == next_state:
                    edges[state][byte] = clone
                    state = suffix_links[state]
        last_state = new_state
    rows = [
        (state, byte, target)
        for state, outgoing in enumerate(edges)
        for byte, target in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, padded_texts: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each byte column. An unknown byte counts as one phrase."""
    byte_to_column, transitions = _build_transition_table(edges)
    state = np.zeros(padded_texts.shape[1], np.int32)
    n_phrases = np.zeros(padded_texts.shape[1], np.int32)
    for symbols in np.frombuffer(
        padded_texts.tobytes().translate(byte_to_column), np.uint8
    ).reshape(padded_texts.shape):
        transition = transitions.take(state + symbols)
        n_phrases += transition & 1
        state = transition >> 1
    return n_phrases


def _build_transition_table(edges: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Return a byte-to-column map and a dense table of next-row offsets with a phrase-start flag in the lowest bit.

    A missing edge ends the current match, and the byte is consumed from the automaton's initial state. An extra
    first row has no edges: parsing starts there and resets to it after an unknown byte.
    """
    sources, edge_bytes, targets = edges.T
    alphabet = np.flatnonzero(np.bincount(edge_bytes, minlength=256))
    byte_to_column = np.ones(256, np.uint8)
    byte_to_column[PADDING_BYTE] = 0
    byte_to_column[alphabet] = 2 + np.arange(len(alphabet))
    n_columns = len(alphabet) + 2
    encoded_targets = (targets + 1) * n_columns * 2

    restart_row = np.ones(n_columns, np.int32)
    restart_row[byte_to_column[PADDING_BYTE]] = 0
    restart_row[byte_to_column[edge_bytes[sources == 0]]] += encoded_targets[
        sources == 0
    ]
    transitions = np.tile(restart_row, targets.max(initial=0) + 2)
    transitions[(sources + 1) * n_columns + byte_to_column[edge_bytes]] = (
        encoded_targets
    )
    return byte_to_column.tobytes(), transitions
