"""Ranked search for the terms of short query texts, with bit-sliced Bloom signatures.

Documents are indexed in blocks. A signature is a Bloom filter of a document's terms and of how often each
occurs, in steps. A block keeps the signatures of its documents side by side, so one slice (a row of bits)
tells which documents may hold a term. The bits never miss a term but may claim too much; adding up the
weights of the claimed terms therefore gives every document an upper bound of its score. Only documents whose
bound reaches the best scores found so far are read and scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from carelens.llm.text import LETTERS_DIGITS, counted, in_blocks, mixed, terms, utf8, word_hashes, written
from carelens.session import scratch_dir

INDEX = ("doc_ids array<long>, lengths array<long>, texts array<string>, width int, slices binary, "
         "terms array<string>, documents array<long>")
TERM_PATTERN = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A signature holds a term once for each of these numbers that its occurrences in the document reach.
STEPS = np.array([1, 2, 3, 4, 6, 10, 18])
#: Bits that a signature has for each entry, and bits that an entry sets.
BITS, PROBES = 16, 8
BLOCK_DOCS = 256
#: Distinct terms kept in a task before their document counts are passed on.
HELD_TERMS = 1_000_000
#: Terms of queries that are searched for at once.
BLOCK_TERMS = 20_000
#: Stands for a null doc_id inside the index; it sorts before all others, as nulls do.
NO_ID = -(1 << 63)
_STEP_CODES = mixed(np.arange(1, len(STEPS) + 1, dtype=np.uint64))


def _probes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The bits that entries set in a signature of `width` bits: one row of PROBES numbers for each entry."""
    other = mixed(hashes) | np.uint64(1)
    return ((hashes[..., None] + np.arange(PROBES, dtype=np.uint64) * other[..., None]) % np.uint64(width)).astype(np.int64)


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = utf8(words)
    return word_hashes(data, offsets[:-1], offsets[1:])


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("texts", pa.list_(pa.string())),
                        ("width", pa.int32()), ("slices", pa.binary()), ("terms", pa.list_(pa.string())),
                        ("documents", pa.list_(pa.int64()))])
    held: list[pa.Table] = []
    for batch in batches:
        for part in in_blocks(batch):
            codes, first, words = terms(*utf8(part.column("text")), LETTERS_DIGITS)
            doc, code, count = counted(codes, first, len(words))
            held.append(pa.table({"term": words, "n": np.bincount(code, minlength=len(words))}))
            for row in _blocks(part, np.diff(first), doc, _hashes(words)[code], count):
                yield pa.RecordBatch.from_pylist([row], schema)
            if sum(map(len, held)) > HELD_TERMS:
                yield _term_row(held, schema)
                held = []
    if held:
        yield _term_row(held, schema)


def _term_row(held: list[pa.Table], schema: pa.Schema) -> pa.RecordBatch:
    """In how many documents each term occurs."""
    total = pa.concat_tables(held).group_by("term", use_threads=False).aggregate([("n", "sum")])
    lists = {"terms": total["term"].combine_chunks().cast(pa.string()), "documents": total["n_sum"].combine_chunks()}
    ends = pa.array([0, len(total)], pa.int32())
    columns = [pa.ListArray.from_arrays(ends, lists[f.name]) if f.name in lists else pa.nulls(1, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _blocks(part: pa.RecordBatch, lengths: np.ndarray, doc: np.ndarray, hashes: np.ndarray, count: np.ndarray) -> Iterator[dict]:
    """Signatures of documents with terms, in blocks of documents that need signatures of similar width."""
    reached = np.searchsorted(STEPS, count, "right")
    entries = np.bincount(doc, reached, len(lengths)).astype(np.int64)
    order = np.argsort(entries, kind="stable")
    order = order[np.searchsorted(entries[order], 1):]
    begin = np.searchsorted(doc, np.arange(len(lengths) + 1))
    ids, texts = part.column("doc_id"), part.column("text")
    while len(order):
        n = min(BLOCK_DOCS, int(np.searchsorted(entries[order], 2 * entries[order[0]], "right")))
        block, order = order[:n], order[n:]
        width = int(entries[block[-1]]) * BITS
        bits = np.zeros((width, n), bool)
        for column, d in enumerate(block):
            own = slice(begin[d], begin[d + 1])
            steps = np.arange(len(STEPS)) < reached[own, None]
            bits[_probes((hashes[own, None] + _STEP_CODES)[steps], width).ravel(), column] = True
        taken = pa.array(block)
        yield {"doc_ids": ids.take(taken).to_pylist(), "lengths": lengths[block].tolist(), "texts": texts.take(taken).to_pylist(),
               "width": width, "slices": np.packbits(bits, axis=1).tobytes()}


def build_index(docs: DataFrame) -> DataFrame:
    """Index the texts of `docs` (doc_id, text; other columns are ignored) and write the index.

    A term is a run of letters, digits and characters beyond ASCII, with A to Z lower-cased. Documents without
    terms, null and empty texts among them, are left out. Repeated rows count as documents of their own.
    """
    path = scratch_dir(docs.sparkSession, "lexical-index")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string")).mapInArrow(_index_rows, INDEX)
    rows.write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


class Queries:
    """The weighted terms of some items, and each item's best documents so far."""

    def __init__(self, rows: list, per_document: tuple[int, int], k: int):
        rows = sorted(rows, key=lambda r: (r["item_id"] is not None, r["item_id"]))
        self.words = pa.array(sorted({r["term"].encode() for r in rows}), pa.large_binary())
        self.term = np.asarray(pc.index_in(pa.array([r["term"].encode() for r in rows], pa.large_binary()), self.words), np.int64)
        self.weight = np.array([r["weight"] for r in rows], np.int64)
        self.items = [r["item_id"] for i, r in enumerate(rows) if not i or r["item_id"] != rows[i - 1]["item_id"]]
        self.first = np.array([i for i, r in enumerate(rows) if not i or r["item_id"] != rows[i - 1]["item_id"]], np.int64)
        self.hashes = _hashes(self.words)[:, None] + _STEP_CODES
        self.per_document, self.k = per_document, k
        self.scores = np.zeros((len(self.items), k), np.int64)
        self.doc_ids = np.full((len(self.items), k), np.iinfo(np.int64).max)

    def added(self, values: np.ndarray) -> np.ndarray:
        """Items by documents: the sum of the weighted values of each item's terms."""
        return np.add.reduceat(self.weight[:, None] * values[self.term], self.first, axis=0)

    def penalty(self, lengths: np.ndarray) -> np.ndarray:
        n, total = self.per_document
        return 8 * (10 + 90 * lengths * n // total)

    def bounds(self, lengths: np.ndarray, width: int, slices: bytes) -> np.ndarray:
        """Items by documents: no document scores more than this."""
        block = np.frombuffer(slices, np.uint8).reshape(width, -1)
        level = np.zeros((len(self.words), len(lengths)), np.int8)
        claimed = np.uint8(255)
        for step in range(len(STEPS)):
            for bit in _probes(self.hashes[:, step], width).T:
                claimed = claimed & block[bit]
            level += np.unpackbits(claimed, axis=1, count=len(lengths)).view(np.int8)
        most = np.append(STEPS, np.iinfo(np.int32).max)[:, None] - 1
        value = 1_000_000_000 * most // (1000 * most + self.penalty(lengths))
        return self.added(np.take_along_axis(value, level.astype(np.int64), 0))

    def rescore(self, doc_ids: np.ndarray, lengths: np.ndarray, texts: pa.Array) -> None:
        """Score documents exactly from their texts and keep each item's best."""
        codes, first, words = terms(*utf8(texts), LETTERS_DIGITS)
        doc, code, count = counted(codes, first, len(words))
        known = np.asarray(pc.fill_null(pc.index_in(words, self.words), -1), np.int64)[code]
        value = np.zeros((len(self.words), len(lengths)), np.int64)
        hit = known >= 0
        value[known[hit], doc[hit]] = 1_000_000_000 * count[hit] // (1000 * count[hit] + self.penalty(lengths)[doc[hit]])
        scores = np.hstack([self.scores, self.added(value)])
        ids = np.hstack([self.doc_ids, np.broadcast_to(doc_ids, (len(self.items), len(doc_ids)))])
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores, self.doc_ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def search(self, block: dict) -> int:
        """Rescore the documents of a block that may be among an item's best; returns how many there were."""
        lengths = np.array(block["lengths"], np.int64)
        bounds = self.bounds(lengths, block["width"], block["slices"])
        able = np.flatnonzero((bounds >= np.maximum(self.scores[:, -1:], 1)).any(0))
        if len(able):
            self.rescore(np.array(block["doc_ids"], np.int64)[able], lengths[able], block["texts"].take(pa.array(able)))
        return len(able)

    def found(self) -> pa.RecordBatch:
        item, rank = np.nonzero(self.scores)
        return pa.RecordBatch.from_pydict({"item_id": pa.array([self.items[i] for i in item], pa.int64()),
                                           "doc_id": self.doc_ids[item, rank], "score": self.scores[item, rank]})


def query_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item, as (item_id, term)."""
    lowered = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    return items.select(F.col("item_id").cast("long"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM_PATTERN))).alias("term")).distinct()


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of each item: item_id, rank, doc_id, score; equal scores by ascending doc_id.

    A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))) over N documents, df of which hold it. A document
    of n terms (average a) scores the sum over the item's terms of weight times tf / (tf + s), in millionths,
    with s = 0.008 (10 + floor(90 n / a)). Documents without any of the terms are no results. Rows that share an
    item_id are one query; null and empty texts have no results.

    Queries are searched for in blocks of bounded size, each of which reads the index once.
    """
    spark = index.sparkSession
    totals = index.select(F.explode("lengths").alias("n")).agg(F.count("n").alias("docs"), F.sum("n").alias("terms")).first()
    wanted = written(query_terms(items), "query-terms")
    counts = (index.where("terms is not null").select(F.explode(F.arrays_zip("terms", "documents")).alias("t"))
              .select(F.col("t.terms").alias("term"), F.col("t.documents").alias("df"))
              .join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df")))
    weight = F.floor(1000 * F.log((2 * F.lit(totals["docs"]) + 2) / (2 * F.col("df") + 1)))
    weighted = written(wanted.join(counts, "term").select("item_id", "term", weight.alias("weight")), "weighted-terms")
    blocks = -(-weighted.count() // BLOCK_TERMS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(blocks):
        rows = weighted.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == number).collect()
        if rows:
            found = found.unionByName(_search_block(index, rows, (totals["docs"], totals["terms"]), k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _search_block(index: DataFrame, rows: list, per_document: tuple[int, int], k: int) -> DataFrame:
    """Each task's best documents for some items."""
    queries = index.sparkSession.sparkContext.broadcast([r.asDict() for r in rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Queries(queries.value, per_document, k)
        for batch in batches:
            texts = batch.column("texts")
            for i, row in enumerate(batch.drop_columns(["texts"]).to_pylist()):
                best.search(row | {"texts": texts[i].values})
        yield best.found()

    blocks = index.where("slices is not null").select("doc_ids", "lengths", "width", "slices", "texts")
    return blocks.mapInArrow(run, "item_id long, doc_id long, score long")
