"""Benchmark decontamination by spaced seeds.

A seed hashes the words at a mask's positions and ignores the ones between, so a few replaced words don't
hide an overlap. Short items have a denser mask besides, and the shortest are seeds as a whole. Seeds of texts and benchmark items are joined, and each hit is verified by comparing the
aligned words around it. DataFrame functions alone do the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from carelens.llm.text import written

#: Word positions that count, from the seed's first word on.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 5, 8))
#: Items of fewer words than the masks span count only as a whole.
SPAN = max(m[-1] for m in MASKS) + 1
#: In 13 words the masks find any two replaced ones. Items of fewer words need this mask as well.
SHORT_MASK, SHORT = (0, 1, 2, 4), 13
#: Up to this many seeds of the benchmark are sent to every task; beyond it the planner shuffles both sides.
MOST_SENT = 2_000_000


def words(text: str) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _masks(sizes: set[int]) -> list[tuple[tuple[int, ...], int, int]]:
    """The masks for items of these numbers of words, each with the least and the most words of the items it serves."""
    whole = [(tuple(range(n)), n, n) for n in sorted(sizes) if n < SPAN]
    dense = [(SHORT_MASK, SPAN, SHORT - 1)] if any(SPAN <= n < SHORT for n in sizes) else []
    return [(m, SPAN, 2**31 - 1) for m in MASKS] + dense + whole


def _seeds(texts: DataFrame, masks: list[tuple[int, ...]]) -> DataFrame:
    """One row per position and mask: position `place` and `seed`, with all columns of texts.

    texts needs hashes, one per word. Seeds that reach beyond the end have hashes of no item. The outer forms
    keep the planner from working out the arrays a second time to test for empty ones.
    """
    placed = texts.select("*", F.posexplode_outer("hashes").alias("place", "first"))
    masked = F.array(*(F.xxhash64(F.lit(k), "first", *(F.get("hashes", F.col("place") + j) for j in mask[1:])) for k, mask in enumerate(masks)))
    return placed.select("*", F.posexplode_outer(masked).alias("mask", "seed"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a passage of a benchmark item: doc_id, item_id, start, matched, share.

    docs needs doc_id and text, benchmark item_id and text; other columns are ignored. An overlap is a run
    of `least_words` aligned words (or a whole shorter item) of which at least `similarity` are equal. start
    is the document's word where the item would begin, matched the most equal words in such a run, share
    their part of it. One row per document and item. Null and empty texts overlap with nothing. Items of fewer
    than SPAN words must occur unchanged; ordinary text can hold them by chance, which a low `matched` tells.
    """
    items = benchmark.select("item_id", words("text").alias("item_words")).filter(F.size("item_words") > 0).distinct()
    items = written(items.withColumn("item", F.xxhash64("item_id", "item_words")), "benchmark-items")
    short = items.select(F.size("item_words").alias("n")).filter(F.col("n") < SHORT).distinct().collect()
    served = _masks({r.n for r in short})
    masks = [m for m, _, _ in served]
    reach, least, most = (F.get(F.array(*(F.lit(x) for x in column)), F.col("mask")) for column in zip(*((m[-1], a, b) for m, a, b in served)))
    seeds = _seeds(items.select("item", F.transform("item_words", lambda w: F.xxhash64(w)).alias("hashes")), masks)
    index = written(seeds.filter((F.col("place") + reach < F.size("hashes")) & F.size("hashes").between(least, most)).select("item", F.col("place").alias("item_at"), "seed"), "benchmark-seeds")
    small = index.count() <= MOST_SENT
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    hashes = texts.select("document", F.transform(words("text"), lambda w: F.xxhash64(w)).alias("hashes"))
    hits = (_seeds(hashes, masks).select("document", "place", "seed").join(F.broadcast(index) if small else index, "seed")
            .select("document", "item", (F.col("place") - F.col("item_at")).alias("start")))
    # Only numbers travel with a hit. A document's words are fetched once, to be compared with all items that it may hold.
    starts = hits.groupBy("document", "item").agg(F.collect_set("start").alias("starts")).join(F.broadcast(items) if small else items, "item")
    candidates = starts.groupBy("document").agg(F.collect_list(F.struct("item_id", "item_words", "starts")).alias("candidates"))
    met = texts.join(candidates, "document").select("doc_id", words("text").alias("words"), "candidates")

    def best_place(candidate: Column) -> Column:
        item, length = candidate["item_words"], F.least(F.size(candidate["item_words"]), F.lit(least_words))

        def equal(start: Column, i: Column) -> Column:
            return F.coalesce((F.get("words", (start + i).cast("int")) == F.get(item, i)).cast("int"), F.lit(0))

        def matched(start: Column) -> Column:
            # One pass: `now` counts the equal words among the last `length`, `most` is its largest value so far.
            return F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")),
                               lambda a, i: F.struct((a["now"] + equal(start, i) - F.when(i >= length, equal(start, i - length)).otherwise(0)).alias("now"),
                                                     F.greatest(a["now"], a["most"]).alias("most")), lambda a: F.greatest(a["now"], a["most"]))

        places = F.transform(candidate["starts"], lambda start: F.struct(matched(start).alias("matched"), (-start).alias("before"), length.alias("length")))
        return F.struct(candidate["item_id"].alias("item_id"), F.array_max(places).alias("place"))

    verified = (met.select("doc_id", F.explode(F.transform("candidates", best_place)).alias("found")).select("doc_id", "found.item_id", "found.place")
                .filter(F.col("place.matched") >= F.ceil(F.col("place.length") * similarity)))
    return verified.groupBy("doc_id", "item_id").agg(F.max("place").alias("best")).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.matched", (F.col("best.matched") / F.col("best.length")).alias("share"))
