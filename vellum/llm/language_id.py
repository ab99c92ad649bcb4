"""Language identification by Bloom filters that answer for all languages at once.

A character n-gram's slots each hold one bit for every language. Combining the
slots that an n-gram hashes to gives all languages that contain it. A
document's n-grams are counted by language, each count is corrected for the
share that its language's bits let through by chance, and the language that
contains most of the document wins.

An n-gram belongs to a language when it makes up at least a set share of the
n-grams in that language's sample, so the filter holds a bounded number. Scripts
that write a syllable or a word with one character have thousands of characters,
so few of their longer n-grams recur; they are read in short ones.

A text that is null, empty or without letters is undetermined, with score 0, as
is every text when there is nothing to learn from. Equal counts go to the
language that sorts first. Repeated rows are judged alike.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.word_runs import slices

UNDETERMINED = "und"
#: Documents of each language that the filters learn from, about.
SAMPLE_ROWS = 2_000
#: An n-gram belongs to a language from this share of the language's n-grams on.
LEAST_SHARE = 1 / 50_000
SIZES = (3, 4)
#: N-gram sizes of scripts whose characters stand for syllables or words.
SHORT_SIZES = (1, 2)
#: First and last characters of these scripts: Ethiopic, kana to Han, Yi, Vai, Hangul, Han, half-width kana, kana, Han.
SHORT_SCRIPTS = (
    (0x1200, 0x139F),
    (0x3005, 0x9FFF),
    (0xA000, 0xA4CF),
    (0xA500, 0xA63F),
    (0xAC00, 0xD7A3),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9D),
    (0x1B000, 0x1B16F),
    (0x20000, 0x3FFFF),
)
#: Slots of the filter, as a power of two.
SLOT_BITS = 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool, 0x110000)


@functools.cache
def _short() -> np.ndarray:
    short = np.zeros(0x110000, bool)
    for first, last in SHORT_SCRIPTS:
        short[first : last + 1] = True
    return short


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size: a hash for each place, whether an n-gram begins
    there, and where each text begins. What is not a letter parts words, as does
    a change between scripts of short and of long n-grams."""
    framed = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.cumsum([0, *map(len, framed[:-1])])
    codes = np.concatenate([np.where(_letters()[codes], codes, 0), np.zeros(max(SIZES), np.uint32)])
    short = _short()[codes]
    places = len(codes) - max(SIZES)

    def hashes(codes: np.ndarray, size: int) -> np.ndarray:
        hashed = np.full(places, size, np.uint64)
        for k in range(size):
            hashed = (hashed ^ codes[k : k + places]) * _PRIME
            hashed ^= hashed >> np.uint64(29)
        return hashed

    def all_of(holds: np.ndarray, size: int) -> np.ndarray:
        return np.logical_and.reduce([holds[k : k + places] for k in range(size)])

    if short.any():
        for size in SHORT_SIZES:
            yield hashes(codes.astype(np.uint64), size), all_of(short, size), first
    codes = np.where(short, 0, codes).astype(np.uint64)
    one_letter = (codes[:-1] != 0) | (codes[1:] != 0)
    for size in SIZES:
        yield hashes(codes, size), all_of(one_letter, size - 1), first


def _slots(hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << SLOT_BITS) - 1)
    return (hashed & low).astype(np.int64), (hashed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


@dataclass
class LanguageFilter:
    """``slots`` has 64 languages to a row; bit k of row r is language 64 r + k."""

    languages: list[str]
    slots: np.ndarray
    by_chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """From the hashes of the n-grams that each language contains."""
        languages = sorted(grams)
        slots = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
        for k, language in enumerate(languages):
            for places in _slots(grams[language]):
                slots[k // 64, np.unique(places)] |= np.uint64(1 << k % 64)
        filled = [np.mean(slots[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))]
        if len(languages) <= 8:
            slots = slots.astype(np.uint8)
        return cls(languages, slots, np.square(filled))

    def shares(self, texts: list[str]) -> np.ndarray:
        """By text and language, the share of n-grams that the language contains,
        without those that pass by chance."""
        found, total = np.zeros((len(self.languages), len(texts))), np.zeros(len(texts))
        for hashed, holds, first in ngrams(texts):
            one, other = _slots(hashed[holds])
            before = np.concatenate([[0], np.cumsum(holds)])[np.append(first, len(holds))]
            total += np.diff(before)
            for row, slots in enumerate(self.slots):
                both = slots[one] & slots[other]
                for k in range(64 * row, min(64 * row + 64, len(self.languages))):
                    hits = np.concatenate([[0], np.cumsum(both >> both.dtype.type(k % 64) & both.dtype.type(1), dtype=np.int64)])
                    found[k] += np.diff(hits[before])
        chance = self.by_chance[:, None]
        return np.clip((found / np.maximum(total, 1) - chance) / (1 - chance), 0, 1).T


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageFilter:
    """Filters from ``labelled`` (``text``, ``lang``; rows with a null are passed
    over). Of each language about ``sample_rows`` documents are read whole."""
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    rows = {lang: count for lang, count in known.groupBy("lang").count().collect()}
    if not rows:
        return LanguageFilter([], np.zeros((0, 1 << SLOT_BITS), np.uint8), np.zeros(0))
    shares = F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, sample_rows / n))))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    sample = known.where(place < shares[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", _TEXT_BYTES)):
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                texts = [t for t, own in zip(batch["text"].to_pylist(), langs == lang) if own]
                grams, n = np.unique(np.concatenate([h[holds] for h, holds, _ in ngrams(texts)]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "gram": grams.view(np.int64), "n": n})

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = counted.groupBy("lang").agg((F.sum("n") * LEAST_SHARE).alias("least"))
    # At most 1 / LEAST_SHARE n-grams a language can reach that share.
    kept = counted.join(totals, "lang").where("n >= least").select("lang", "gram").toPandas()
    return LanguageFilter.build({lang: part["gram"].to_numpy().view(np.uint64) for lang, part in kept.groupby("lang")})


def identify_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``docs`` with ``lang_pred``, the language of ``text``, and ``score``, the
    share of the text's n-grams that this language contains. They replace
    columns of these names."""
    docs = docs.drop("lang_pred", "score")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", _TEXT_BYTES)):
            texts = [text or "" for text in batch["text"].to_pylist()]
            known = np.array([bool(languages.languages) and any(map(str.isalpha, text)) for text in texts])
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            if known.any():
                shares = languages.shares(texts)
                best, score = shares.argmax(axis=1), np.where(known, shares.max(axis=1), 0.0)
            names = [languages.languages[k] if is_known else UNDETERMINED for k, is_known in zip(best, known)]
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(judge, schema)
