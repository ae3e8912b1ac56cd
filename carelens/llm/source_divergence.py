"""How the sources of each language differ in the words they use.

Words are counted per language, source and term. Sources are compared pairwise over all terms, and for each
source the terms are listed that set it apart from its language as a whole. Their value grows with the count in
the source and falls with the count in the language, so a term that ten others beat in both can't be among the
ten best. Each partition therefore passes on only such terms that fewer than ten others dominate (a skyband);
skybands are merged in the same way, and what is left is ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from carelens.llm.text import LETTERS, counted, in_blocks, terms, utf8, written

COUNTS = "lang string, term string, docs long, n long, sources array<string>, source_n array<long>"
COUNTED = "lang string, source string, term string, n long, lang_n long"
BLOCK_BYTES = 8 << 20
#: Rows that a task holds before it reduces them to skybands.
HELD_ROWS = 200_000
#: Counts that a task compares at once, and entries of the term table for each group of terms.
CELLS, GROUP_ENTRIES = 1_000_000, 250_000


def share(count, size, divided=np.floor_divide):
    """1 + floor(10^9 (count + 2) / size) by long division, which stays within 64 bits."""
    out, rest = 1, count + 2
    for digits in (1_000_000, 1000, 1):
        out, rest = out + divided(rest * 1000, size) * digits, rest * 1000 % size
    return out


def distance(p, q, divided=np.floor_divide):
    """floor((p - q)^2 / (p + q))"""
    return divided((p - q) * (p - q), p + q)


def _whole(a, b):
    return F.call_function("div", a, b)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each lang and term in a block of texts: its documents, its occurrences, and those in each source."""
    for batch in batches:
        for part in in_blocks(batch, size=BLOCK_BYTES):
            codes, first, words = terms(*utf8(part.column("text")), LETTERS)
            doc, code, count = counted(codes, first, len(words))
            if not len(doc):
                continue
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            term = np.asarray(lang.indices, np.int64)[doc] * len(words) + code
            keys = term * len(source.dictionary) + np.asarray(source.indices)[doc]
            order = np.argsort(keys, kind="stable")
            entry = np.flatnonzero(np.diff(keys[order], prepend=-1))
            row = np.flatnonzero(np.diff(term[order], prepend=-1))
            at = order[row]
            ends = pa.array(np.append(np.searchsorted(entry, row), len(entry)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(doc[at])), words.take(pa.array(code[at])).cast(pa.string()),
                 pa.array(np.diff(np.append(row, len(order)))), pa.array(np.add.reduceat(count[order], row)),
                 pa.ListArray.from_arrays(ends, part.column("source").take(pa.array(doc[order[entry]]))),
                 pa.ListArray.from_arrays(ends, pa.array(np.add.reduceat(count[order], entry)))],
                ["lang", "term", "docs", "n", "sources", "source_n"])


def count_terms(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Occurrences n of every term in each lang and source, and in the lang (lang_n), as a written table.

    A term is a run of letters and characters beyond ASCII, with A to Z lower-cased. Terms in fewer than
    `min_docs` documents of a lang are left out there. Counts are added up in one shuffle, by lang and term.
    """
    same = Window.partitionBy("term", "lang")  # sorted by term first, as sorts compare the first bytes fastest
    found = docs.mapInArrow(_term_counts, COUNTS).select("*", F.sum("docs").over(same).alias("all_docs"), F.sum("n").over(same).alias("lang_n"))
    entries = found.where(F.col("all_docs") >= min_docs).select("lang", "term", "lang_n", F.explode(F.arrays_zip("sources", "source_n")).alias("s"))
    added = entries.groupBy("term", "lang", F.col("s.sources").alias("source")).agg(F.sum("s.source_n").alias("n"), F.first("lang_n").alias("lang_n"))
    return written(added.select("lang", "source", "term", "n", "lang_n"), "term-counts")


def skyband(n: np.ndarray, lang_n: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Which terms fewer than k others dominate: by at least their n, at most their lang_n and an earlier place."""
    order = np.lexsort((place, lang_n, -n))  # no term dominates one before it
    alike = np.diff(n[order], prepend=-1).astype(bool) | np.diff(lang_n[order], prepend=-1).astype(bool)
    run = np.flatnonzero(alike)
    order = order[np.arange(len(order)) - run[np.cumsum(alike) - 1] < k]  # k earlier ones with equal counts dominate the others
    kept = np.zeros(0, np.int64)
    for start in range(0, len(order), 256):
        block = order[start:start + 256]
        others = np.append(kept, block)
        dominated = ((n[others, None] >= n[block]) & (lang_n[others, None] <= lang_n[block]) & (place[others, None] < place[block])).sum(0)
        kept = np.append(kept, block[dominated < k])
    return kept


def _skybands(table: pa.Table, k: int) -> pa.Table:
    words = table["term"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    place = np.empty(len(words.dictionary), np.int64)
    place[np.asarray(pc.sort_indices(words.dictionary))] = np.arange(len(place))
    place = place[np.asarray(words.indices)]
    n, lang_n = table["n"].to_numpy(), table["lang_n"].to_numpy()
    groups = table.select(["lang", "source"]).to_pandas().groupby(["lang", "source"]).indices
    kept = [rows[skyband(n[rows], lang_n[rows], place[rows], k)] for rows in groups.values()]
    return table.take(pa.array(np.concatenate(kept)))


def retain_skybands(counts: DataFrame, k: int) -> DataFrame:
    """From each partition, the terms of every lang and source that fewer than k others of the partition dominate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new = [], 0
        for batch in batches:
            held, new = [*held, batch], new + len(batch)
            if new >= HELD_ROWS:
                held, new = _skybands(pa.Table.from_batches(held), k).to_batches(), 0
        if held:
            yield from _skybands(pa.Table.from_batches(held), k).to_batches()

    return counts.mapInArrow(run, COUNTED)


def _compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed distances between all sources of a lang, over some of its terms; each pair once."""
    names, size = sources["source"].combine_chunks(), sources["size"].to_numpy()
    words = counts["term"].combine_chunks().dictionary_encode()
    term, distinct = np.asarray(words.indices), words.dictionary
    source = np.asarray(pc.index_in(counts["source"].combine_chunks(), names))
    order = np.argsort(term, kind="stable")
    term, source, n = term[order], source[order], counts["n"].to_numpy()[order]
    sums = [np.zeros(len(names) - i - 1, np.int64) for i in range(len(names))]
    step = max(1, CELLS // len(names))
    for start in range(0, len(distinct), step):
        a, b = np.searchsorted(term, [start, start + step])
        count = np.zeros((min(step, len(distinct) - start), len(names)), np.int64)
        count[term[a:b] - start, source[a:b]] = n[a:b]
        p = share(count, size)
        for i in range(len(names) - 1):
            sums[i] += distance(p[:, i, None], p[:, i + 1:]).sum(0)
    a, b = np.triu_indices(len(names), 1)
    return pa.table({"lang": sources["lang"].take(pa.array(a)), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)),
                     "value": np.concatenate(sums)})


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each lang by their terms: lang, source, part, item, value, rank.

    docs needs text, lang and source, where null stands for an empty string; other columns are ignored. Part
    'pair' has every other source of the lang as an item, the most different first; part 'term' has the `top`
    terms that are more frequent in the source than in its lang. Equal values are in the byte order of the item.
    Repeated rows count each time. A source without terms is compared like any other.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = count_terms(docs, min_docs)
    by_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = counts.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").fillna(0)
    sizes = written(groups.select("lang", "source", (F.col("total") + 2 * F.col("terms")).alias("size"),
                                  (F.col("lang_total") + 2 * F.col("terms")).alias("lang_size")), "source-sizes")

    parts = 1 + counts.count() // GROUP_ENTRIES
    dealt = counts.withColumn("part", F.pmod(F.hash("term"), F.lit(parts))).groupBy("lang", "part")
    every = sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("lang", "part")
    pairs = dealt.cogroup(every).applyInArrow(_compare, "lang string, a string, b string, value long")
    pairs = pairs.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", both.alias("p"), "value").select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")

    retained = retain_skybands(retain_skybands(counts, top).repartition("lang", "source"), top)
    shares = retained.join(sizes, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("size"), _whole).alias("p"), share(F.col("lang_n"), F.col("lang_size"), _whole).alias("q"))
    listed = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          distance(F.col("p"), F.col("q"), _whole).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(listed.select("*", rank).where(F.col("rank") <= top))
