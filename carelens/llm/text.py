"""Shared helpers: texts as byte arrays, words and their hashes, and tables written between steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from carelens.session import scratch_dir

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Bytes of letters: all of ASCII's, and all that belong to longer characters.
LETTERS = np.arange(256) >= 128
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
LETTERS_DIGITS = LETTERS.copy()
LETTERS_DIGITS[ord("0"):ord("9") + 1] = True

BLOCK_BYTES = 4 << 20
_RNG = np.random.default_rng(20)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back: later steps restart from it."""
    path = scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_buckets(docs: DataFrame, text: str = "text", bucket_bytes: int = 16 << 20) -> int:
    """How many groups keep each group's text near bucket_bytes, and every task busy."""
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // bucket_bytes))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes end to end, and the offset of each text in them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def in_blocks(batch: pa.RecordBatch | pa.Table, text: str = "text",
              size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of whole rows with about `size` bytes of text each, to bound the arrays built."""
    if not batch.num_rows:
        return
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (with a last entry for the end).

    Words are runs of bytes other than space and the control characters 9 to 13; none crosses texts.
    """
    return runs_inside(~SPACE[data], offsets)


def runs_inside(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of marked bytes, and each text's first run (with a last entry for the end)."""
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def terms(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of the bytes marked in `letters`, A to Z lower-cased, as numbers of the distinct runs.

    Returns the number of every run, each text's first run (with a last entry for the end), and the distinct
    runs as binary values.
    """
    inside = letters[data]
    starts, ends, first = runs_inside(inside, offsets)
    places = pa.py_buffer(np.append(0, np.cumsum(ends - starts)))
    runs = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, places, pa.py_buffer(LOWER[data[inside]])])
    encoded = runs.dictionary_encode()
    return np.asarray(encoded.indices), first, encoded.dictionary


def counted(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number and count of every distinct value in each text, from what `terms` returns."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys, counts = np.unique(text * max(size, 1) + codes, return_counts=True)
    return *np.divmod(keys, max(size, 1)), counts


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine; worked out in blocks of bounded size."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, "right")))
        first, last = starts[i], ends[j - 1]
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[first:last]] * _powers(_BASE, last - first), out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mixed((sums[e] - sums[s]) * _powers(_INVERSE, last - first)[s])
        i = j
    return out


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of `length` neighbouring values."""
    n = max(0, len(values) - length + 1)
    sums = np.zeros(n, np.uint64)
    for k in range(length):
        sums = sums * _BASE + values[k:k + n]
    return mixed(sums)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, end to end."""
    lengths = np.asarray(lengths, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(np.asarray(starts, np.int64) - before, lengths) + np.arange(int(lengths.sum()))
