"""Tokenising a column of texts by encoding each distinct word run once.

Byte-level tokenizers split a text before merging, and never merge across the
boundary between a visible character and the space after it. Texts can
therefore be cut at those boundaries, each distinct piece encoded once, and
the ids put back together, with the same result as encoding whole texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Once a worker remembers this many word runs, it adds no more. The frequent ones come early.
REMEMBERED_RUNS = 250_000
#: Bytes of text encoded at a time, which bounds a worker's memory.
SLICE_BYTES = 1 << 20


def _cuts(data: np.ndarray) -> np.ndarray:
    """Marks where UTF-8 ``data`` can be cut: before a space that follows a
    character surely not white space, and between an ASCII letter and an ASCII
    punctuation mark.

    The lead bytes C2, E1, E2 and E3 begin the multi-byte characters that are
    white space, so a space after one of those characters is no cut.
    """
    cut = np.zeros(len(data) + 1, bool)
    before, here = data[:-1], data[1:]
    cut[1:-1] = (before > 0x20) & (before < 0x7F)
    cut[2:-1] |= (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    cut[1:-1] &= here == 0x20
    letter, mark = before | 0x20, (here > 0x20) & (here < 0x30) | (here > 0x39) & (here < 0x41)
    cut[1:-1] |= (letter >= 0x61) & (letter <= 0x7A) & mark
    return cut


def split_runs(texts: pa.StringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct word runs of ``texts``, the run at each place, and for each
    text the place of its first run (with one more entry for the end)."""
    size = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, size)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = data or pa.py_buffer(b"")
    cut = _cuts(np.frombuffer(data, np.uint8)[rows[0] : rows[-1]])
    cut[rows - rows[0]] = True
    bounds = np.flatnonzero(cut) + rows[0]
    runs = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), data)
    coded = runs.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.searchsorted(bounds, rows)


class RunEncoder:
    """Encodes texts with ``encode_new``, which turns a list of word runs into
    one sequence of ids each, and remembers the runs it has seen."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable[Iterable[int]]]):
        self._encode_new = encode_new
        self._seen: dict[str, bytes] = {}

    def _ids(self, runs: list[str]) -> list[bytes]:
        new = [run for run in runs if run not in self._seen]
        found = dict(zip(new, (array("I", ids).tobytes() for ids in self._encode_new(new))))
        pieces = [found[run] if run in found else self._seen[run] for run in runs]
        self._seen.update(islice(found.items(), max(REMEMBERED_RUNS - len(self._seen), 0)))
        return pieces

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and where each text's ids begin
        (with one more entry for the end). A null text has no ids."""
        ids, first = [np.zeros(0, "<u4")], [np.zeros(1, np.int64)]
        for part in slices(pa.record_batch([texts.fill_null("")], ["text"]), "text"):
            own, begin = self._encode_part(part["text"])
            ids.append(own)
            first.append(first[-1][-1] + begin[1:])
        return np.concatenate(ids), np.concatenate(first)

    def _encode_part(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        runs, places, first = split_runs(texts)
        pieces = self._ids(runs)
        length = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        begin = np.cumsum(length) - length
        end = np.concatenate([[0], np.cumsum(length[places])])
        source = np.repeat(begin[places] - end[:-1], length[places]) + np.arange(end[-1])
        return np.frombuffer(b"".join(pieces), "<u4")[source], end[first]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> list[pa.RecordBatch]:
    """``batch`` cut by rows into parts of about ``most`` bytes of ``column``.
    A longer text is a part of its own."""
    length = np.asarray(pc.binary_length(batch[column]).fill_null(0))
    part = np.cumsum(length) // most
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if b > a]
