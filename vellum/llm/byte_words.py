"""The words of a column of texts, found on its bytes.

A table gives each byte a kind. A word is a longest run of bytes of one kind
other than 0. Bytes of multi-byte characters share a kind, so no character is cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: ASCII letters and all characters beyond ASCII.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[0x41:0x5B] += 0x20


def words_of(texts: pa.Array, kinds: np.ndarray, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, and for each word in turn its place among them and the
    row that it stands in. ``lower`` turns A to Z into small letters. A null has no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[rows[0] : rows[-1]]
    rows = rows - rows[0]
    raw = _SMALL[raw] if lower else np.ascontiguousarray(raw)
    kind = kinds[raw]
    edge = np.ones(len(raw) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[rows] = True
    bounds = np.flatnonzero(edge)
    runs = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
    coded, is_word = runs.dictionary_encode(), kind[bounds[:-1]] > 0
    row = np.searchsorted(rows, bounds[:-1][is_word], side="right") - 1
    return coded.dictionary, coded.indices.to_numpy()[is_word].astype(np.int64), row
