"""Join documents whose sets of five-word shingles are similar, by a MinHash LSH forest.

Each tree of the forest orders documents by a path of eight minimum hashes, so that those with a common prefix
stand next to each other. Documents that share a whole path in any tree are compared first. The similarities found
tell how many links were missed, and how many shorter prefixes would find: they are shortened until the target
recall is met. Shared shingles are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from carelens.llm.text import BLOCK_BYTES, in_blocks, mixed, run_hashes, utf8, word_hashes, word_spans, written

TREES, DEPTH = 20, 8
#: Documents compared at once; larger groups are compared block by block in tasks of their own.
BLOCK = 1024
#: About the text that one call of the comparison receives.
PART_BYTES = 16 << 20
#: Steps between the wanted similarity and 1 in which found links are counted to estimate the recall.
STEPS = 64
_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(1, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RNG.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)


def found_share(similarity: float | np.ndarray, depth: int, trees: int = TREES) -> float | np.ndarray:
    """The probability that two sets of this similarity share a prefix of this depth in any tree."""
    return 1 - (1 - similarity**depth) ** trees


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """Shorten the prefix from its full depth until the trees together reach the recall at this similarity."""
    while depth > 1 and found_share(similarity, depth, trees) < recall:
        depth -= 1
    return depth


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, end to end and sorted, and where each text's begin.

    A text of fewer words than a shingle has one, of all its words; one without words has none.
    """
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    counts = np.diff(first)
    shingles = run_hashes(words, size)
    text = np.repeat(np.arange(len(counts)), np.maximum(0, counts - size + 1))
    at = np.arange(len(words))
    whole = shingles[at[:len(shingles)][(np.searchsorted(first, at[:len(shingles)], "right") - 1)
                                        == (np.searchsorted(first, at[:len(shingles)] + size - 1, "right") - 1)]]
    short = np.flatnonzero((counts > 0) & (counts < size))
    brief = np.array([mixed(run_hashes(words[first[k]:first[k + 1]], int(counts[k])) + np.uint64(counts[k]))[0] for k in short], np.uint64)
    text, shingles = np.append(text, short), np.append(whole, brief)
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    keep = np.append(True, (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1]))[:len(text)]
    return shingles[keep], np.searchsorted(text[keep], np.arange(len(counts) + 1))


def paths(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text and tree, the path in bytes: the tree's number, then two bytes of each minimum hash."""
    filled = np.flatnonzero(np.diff(first) > 0)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    steps = np.zeros((len(first) - 1, TREES * DEPTH), np.uint16)
    if len(filled):
        for k in range(TREES * DEPTH):
            steps[filled, k] = np.minimum.reduceat(low * _FACTORS[k] + _OFFSETS[k], first[filled]) & np.uint32(0xFFFF)
    out = np.empty((len(first) - 1, TREES, 1 + 2 * DEPTH), np.uint8)
    out[:, :, 0] = np.arange(TREES)
    out[:, :, 1:] = steps.view(np.uint8).reshape(len(out), TREES, 2 * DEPTH)
    return out


def with_neighbours(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of their paths, those that share a prefix of this depth with the row before or after.

    The first and the last row stay too, as their neighbours may lie in other partitions.
    """
    held, joined = None, True
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not rows.num_rows:
            continue
        steps = utf8(rows.column("path"))[0].reshape(-1, 1 + 2 * DEPTH)[:, :1 + 2 * depth]
        same = np.append(joined, (steps[1:] == steps[:-1]).all(1))
        yield from rows.slice(0, len(same) - 1).filter(pa.array(same[:-1] | same[1:])).to_batches()
        held, joined = rows.slice(len(same) - 1).to_batches()[0], same[-1]
    if held is not None:
        yield held


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): node and component, its smallest node, for all nodes but that one.

    Alternates between linking a node's larger neighbours and its smaller ones to its smallest neighbour, which
    ends after about log(n) rounds. Each round is written, so a lost executor costs one round at most.
    """
    total = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "edges")
    known, last = edges.agg(*total).first(), None
    while known != last:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = written(large.join(small, "a").select(F.explode(ends).alias("e")).select("e.*").filter("a > b").distinct(), "edges")
        known, last = edges.agg(*total).first(), known
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _shared(shingles: np.ndarray, first: np.ndarray, columns: int = 4096) -> np.ndarray:
    """How many shingles each two texts have in common."""
    n = len(first) - 1
    value, at, times = np.unique(shingles, return_inverse=True, return_counts=True)
    several = np.cumsum(times > 1) - 1
    use = times[at] > 1
    text, column = np.repeat(np.arange(n), np.diff(first))[use], several[at[use]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    out = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [low, low + columns])
        held = np.zeros((n, min(columns, int(column[b - 1]) + 1 - low)), np.float32)
        held[text[a:b], column[a:b] - low] = 1
        out += held @ held.T
    return out


def _links(table: pa.Table, size: int, similarity: float, depth: int) -> pa.Table:
    """Per document of each group that came together: how many documents it links to, and the smallest one that
    these links reach. In a group of two blocks only pairs across them count.

    expected estimates how many different sets link to it in all, then how many of them prefixes of depth 1, 2, ...
    find: each link found counts for all those of its similarity that were as likely to be missed.
    """
    steps = similarity + (1 - similarity) * (np.arange(STEPS) + 0.5) / STEPS
    weights = np.stack([np.ones(STEPS)] + [found_share(steps, d) for d in range(1, DEPTH + 1)], 1) / found_share(steps, depth)[:, None]
    table = table.sort_by([("unit", "ascending"), ("node", "ascending")])
    unit, node = table.column("unit").to_numpy(), table.column("node").to_numpy()
    # Repeated rows of one doc_id and text arrive once each; their number is in copies.
    table = table.filter(pa.array(np.append(True, (unit[1:] != unit[:-1]) | (node[1:] != node[:-1]))[:len(unit)]))
    unit, within, block, node, copies = (table.column(c).to_numpy() for c in ("unit", "within", "block", "node", "copies"))
    cuts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1])) if len(unit) else np.zeros(0, int)
    out: list[tuple[np.ndarray, ...]] = []
    for a, b in zip(cuts, np.append(cuts[1:], len(unit))):
        shingles, first = shingle_sets(table.column("text").slice(a, b - a).combine_chunks(), size)
        sizes = np.diff(first)
        shared, both = _shared(shingles, first), sizes[:, None] + sizes
        linked = shared * (1 + similarity) >= similarity * both - 1e-4
        linked &= ~np.eye(b - a, dtype=bool) if within[a] else block[a:b, None] != block[a:b]
        root, last = np.arange(b - a), None
        while last is None or (root != last).any():
            last = root
            root = np.minimum(root, np.where(linked, root, b - a).min(1))
            root = root[root]
        one, other = np.nonzero(linked)
        share = shared[one, other] / (both[one, other] - shared[one, other])
        step = np.clip((share - similarity) / (1 - similarity + 1e-9) * STEPS, 0, STEPS - 1).astype(np.int64)
        expected = np.bincount(one * STEPS + step, minlength=(b - a) * STEPS).reshape(b - a, STEPS) @ weights
        out.append((node[a:b], linked @ copies[a:b], node[a:b][root], expected))
    node, links, root, expected = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 4
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, expected.size + 1, DEPTH + 1), pa.int32()), pa.array(expected.ravel().astype(float)))
    return pa.table({"node": node, "links": links.astype(np.int64), "root": root, "expected": lists})


def _meetings(forest: DataFrame, sets: DataFrame, depth: int) -> DataFrame:
    """Where sets that share a prefix of this depth in any tree are compared: node, block, unit, within.

    A set's home is the smallest set that it shares a prefix with; homes are cut into blocks of bounded size. A set
    goes to its own block and to each pair of blocks in whose other half it shares a prefix with some set. So every
    pair that shares a prefix is compared in exactly one unit.
    """
    trie = forest.select("node", F.substring("path", 1, 1 + 2 * depth).alias("prefix"))
    shared = trie.groupBy("prefix").agg(F.min("node").alias("least"), F.count("*").alias("n")).filter("n > 1").drop("n")
    met = written(trie.join(shared, "prefix"), "shared-prefixes")
    homes = met.groupBy("node").agg(F.min("least").alias("home")).join(sets.select("node", "bytes"), "node")
    sizes = homes.groupBy("home").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("bytes") / BLOCK_BYTES)).alias("blocks"))
    blocks = written(homes.join(sizes, "home").select(
        "node", F.xxhash64("home", F.pmod(F.xxhash64("node", F.lit(3)), "blocks")).alias("block")), "blocks")
    reached = met.join(blocks, "node").groupBy("prefix").agg(F.collect_set("block").alias("reached"))
    others = met.join(reached, "prefix").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("reached"))).alias("others"))
    placed = blocks.join(others, "node").select("node", "block", F.explode("others").alias("other"))
    units = placed.select("node", "block", F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
                          (F.col("block") == F.col("other")).alias("within"))
    alone = blocks.groupBy("block").agg(F.count("*").alias("n")).filter("n = 1").select("block", F.lit(True).alias("within"))
    return units.join(alone, ["block", "within"], "left_anti")


def _compare(texts: DataFrame, forest: DataFrame, sets: DataFrame, depth: int, size: int, similarity: float) -> DataFrame:
    """Exact links between sets that share a prefix of this depth: what `_links` returns."""
    members = written(_meetings(forest, sets, depth).join(sets.select("node", "row_key", "copies", "bytes"), "node"), "members")
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(8 * least, -(-(members.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES))
    compared = (members.join(texts.select("row_key", "text"), "row_key")
                .select(F.pmod("unit", F.lit(parts)).alias("part"), "unit", "within", "block", "node", "copies", "text"))
    return written(compared.groupBy("part").applyInArrow(
        lambda t: _links(t, size, similarity, depth), "node long, links long, root long, expected array<double>"), "links")


def expected_recall(found: DataFrame) -> list[float] | None:
    """The share of its links that a set with links finds, on average, by prefixes of depth 1, 2, ...; None without links."""
    sums = found.groupBy("node").agg(*(F.sum(F.get("expected", F.lit(d))).alias(f"d{d}") for d in range(DEPTH + 1))).filter("d0 > 0")
    shares = sums.agg(*(F.avg(F.col(f"d{d}") / F.col("d0")) for d in range(1, DEPTH + 1))).first()
    return None if shares[0] is None else list(shares)


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """Each row's doc_id, row_key, class_key, class_id and n_links.

    docs needs doc_id and text; other columns are ignored. n_links counts the other rows whose sets of `size`-word
    shingles have at least this Jaccard similarity; class_id is the smallest doc_id that such links reach. Texts
    with equal sets count as copies and are compared once. A text of fewer words has its words as its only
    shingle; null and empty texts link to nothing and are classes of their own. row_key is a hash of doc_id and
    text, class_key the same for all rows of a class. Prefixes are shortened until a document finds at least the share
    `recall` of its links on average, or until a pair at exactly this similarity is found with that probability.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in in_blocks(b)):
            shingles, first = shingle_sets(part.column("text"), size)
            sums = np.append(np.uint64(0), np.cumsum(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D))))
            shape = mixed(np.diff(sums[first]) + np.diff(first).astype(np.uint64)).view(np.int64)
            steps = paths(shingles, first)
            ends = pa.py_buffer(np.arange(0, steps.size + 1, steps.shape[2], dtype=np.int32))
            each = pa.Array.from_buffers(pa.binary(), len(steps) * TREES, [None, ends, pa.py_buffer(steps)])
            trees = pa.ListArray.from_arrays(pa.array(np.arange(0, len(each) + 1, TREES), pa.int32()), each)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row_key"), pa.array(shape, mask=np.diff(first) == 0),
                                              pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()), trees],
                                             ["doc_id", "row_key", "node", "bytes", "paths"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    signed = written(texts.mapInArrow(sign, "doc_id long, row_key long, node long, bytes long, paths array<binary>"), "signatures")
    sets = written(signed.filter("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.min(F.struct("row_key", "bytes", "paths")).alias("one"))
        .select("node", "copies", "doc_id", "one.*"), "shingle-sets")
    depth, shortest = DEPTH, prefix_length(similarity, recall)
    # In the order of the tries, rows with a common prefix are neighbours: most sets have none and go no further.
    ordered = sets.select("node", F.explode("paths").alias("path")).repartitionByRange("path", "node").sortWithinPartitions("path", "node")
    forest = written(ordered.mapInArrow(lambda b: with_neighbours(b, shortest), "node long, path binary"), "forest")
    meeting = written(sets.drop("paths").join(forest.select("node").distinct(), "node", "left_semi"), "sets-that-meet")
    compared = written(texts.select("row_key", "text").join(meeting.select("row_key"), "row_key", "left_semi"), "texts-that-meet")

    found = _compare(compared, forest, meeting, depth, size, similarity)
    while depth > shortest:
        shares = expected_recall(found)
        enough = [d for d in range(shortest, depth + 1) if shares and shares[d - 1] >= recall]
        if depth in enough:
            break
        depth = max(enough, default=shortest)
        found = _compare(compared, forest, meeting, depth, size, similarity)

    classes = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    # What is known of each distinct set is written before rows meet it: plain joins that the planner can split
    # where very many rows are copies, or very many sets one class.
    nodes = written(sets.select("node", "copies", "doc_id").join(links, "node", "left").join(classes, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("class_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "nodes")
    least = written(nodes.groupBy("class_key").agg(F.min("doc_id").alias("class_id")), "classes")
    known = written(nodes.drop("doc_id").join(least, "class_key"), "node-classes")
    return signed.select("doc_id", "row_key", "node").join(known, "node", "left").select(
        "doc_id", "row_key", F.coalesce("class_key", "row_key").alias("class_key"), F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """docs with one row of each near-duplicate class: that with the smallest doc_id, a null one first."""
    classes = near_duplicate_classes(docs)
    chosen = classes.groupBy("class_key").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row_key"))
    return keyed.join(written(chosen, "kept-rows"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("document.*")
