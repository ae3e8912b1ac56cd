"""Language identification by rank-order profiles of letter n-grams.

A language's profile is its most frequent n-grams in order of frequency. A document's own most frequent
n-grams are compared with each profile: every n-gram adds the distance between its two places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from carelens.llm.text import in_blocks

PROFILE = "lang string, gram long, place int"
PROFILE_SIZE = 400
#: Code points share this many symbols; letters of the Latin, Greek and Cyrillic blocks keep one each.
SYMBOLS = 1 << 11
NO_LETTER = "und"


@cache
def _symbols() -> np.ndarray:
    """For each code point, 0 if it isn't a letter, else a symbol of its lower-case form."""
    out = np.zeros(0x110000, np.uint16)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = ord(c.lower()[0])
            out[code] = low if low < 0x600 else 0x600 + low % (SYMBOLS - 0x600)
    return out


def document_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, n-gram and count of the n-grams of one to three letters, a word's edge included as a letter."""
    texts = pc.fill_null(column, "").to_pylist()
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts)), np.fromiter((len(t) + 2 for t in texts), np.int64, len(texts)))
    symbol = _symbols()[codes].astype(np.uint64)
    keep = symbol > 0
    keep[1:] |= symbol[:-1] > 0
    keep[:-1] |= symbol[1:] > 0
    symbol, row = symbol[keep], row[keep]
    keys = []
    width = np.uint64(11)
    for n in (1, 2, 3):
        size = max(0, len(symbol) - n + 1)
        gram = np.zeros(size, np.uint64)
        inner = np.ones(size, bool)
        for k in range(n):
            gram = (gram << width) | symbol[k:k + size]
            if 0 < k < n - 1:
                inner &= symbol[k:k + size] > 0
        inner &= (row[:size] == row[n - 1:n - 1 + size]) & (gram > 0)
        keys.append(((row[:size].astype(np.uint64) << np.uint64(35)) | (np.uint64(n - 1) << np.uint64(33)) | gram)[inner])
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    return (keys[first] >> np.uint64(35)).astype(np.int64), (keys[first] & np.uint64((1 << 35) - 1)).astype(np.int64), counts


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """The `size` most frequent n-grams of each language, over the whole texts of all rows that name one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = {}
        for batch in (part for b in batches for part in in_blocks(b, size=1 << 21)):
            row, gram, n = document_grams(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            code = langs.indices.to_numpy()[row]
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                grams, at = np.unique(gram[code == k], return_inverse=True)
                held = totals.setdefault(lang, {})
                for g, c in zip(grams.tolist(), np.bincount(at, n[code == k], len(grams)).tolist()):
                    held[g] = held.get(g, 0) + int(c)
            if sum(map(len, totals.values())) > 500_000:
                yield from _counts(totals)
                totals = {}
        yield from _counts(totals)

    known = docs.filter("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ordered = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(ordered) - 1).filter(F.col("place") < size).select("lang", "gram", "place")


def _counts(totals: dict[str, dict[int, int]]) -> Iterator[pa.RecordBatch]:
    for lang, held in totals.items():
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held)), pa.array(list(held), pa.int64()),
                                              pa.array(list(held.values()), pa.int64())], ["lang", "gram", "n"])


class Profiles:
    """The learned profiles as one table of places, a row for each n-gram that any of them holds."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.langs, self.size = sorted({r[0] for r in rows}), size
        self.grams = np.unique(np.array([r[1] for r in rows], np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.langs)), size, np.int64)
        for lang, gram, place in rows:
            self.places[np.searchsorted(self.grams, gram), self.langs.index(lang)] = place

    def distances(self, row: np.ndarray, gram: np.ndarray, counts: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Each document's distance to each profile as a share of the largest possible one; its n-grams used."""
        order = np.lexsort((gram, -counts, row))
        row, gram = row[order], gram[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < self.size
        row, gram, place = row[top], gram[top], place[top]
        at = np.searchsorted(self.grams, gram)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != gram)] = len(self.grams)
        apart = np.where(self.places[at] < self.size, np.abs(self.places[at] - place[:, None]), self.size)
        used = np.bincount(row, minlength=rows)
        total = np.stack([np.bincount(row, apart[:, k], rows) for k in range(len(self.langs))], 1)
        return total / np.maximum(1, used * self.size)[:, None], used


def identify_language(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """docs with lang_pred, the nearest profile's language, and score, one less the relative distance.

    Only `text` is looked at, and whole. A text that is null or has no letter gets `und` and score 0, as do
    all when no profile was learned. Equally near profiles: the first by name. The profiles number `size`
    rows a language, so they are collected and sent to all tasks.
    """
    model = Profiles([tuple(r) for r in profiles.collect()], size)
    columns = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in in_blocks(b, size=1 << 21)):
            langs, scores = np.full(batch.num_rows, NO_LETTER, object), np.zeros(batch.num_rows)
            if model.langs:
                apart, used = model.distances(*document_grams(batch.column("text")), batch.num_rows)
                langs = np.where(used > 0, np.array(model.langs, object)[apart.argmin(1)], NO_LETTER)
                scores = np.where(used > 0, 1 - apart.min(1), 0.0)
            kept = [batch.column(c) for c in columns if c != "text"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(scores)],
                                             [*(c for c in columns if c != "text"), "lang_pred", "score"])

    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes if c != "text"), "lang_pred string", "score double"])
    return docs.mapInArrow(predict, schema)
