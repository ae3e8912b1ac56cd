"""Find windows of text that occur more than once in a corpus, by way of the anchors that they share.

A window's anchor is the smallest hash among its grams, so equal windows have equal anchors wherever they
lie. Consecutive windows with one anchor form a run and travel as one packed string. Only runs whose anchor
occurs again anywhere are sent to shards, where a matcher looks at the strings themselves.

Texts are dealt into groups of bounded size. A group sends each distinct string once, however many of its
texts hold it. Anchors that very many runs share are split further by a second anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from carelens.llm.text import SPACE, in_blocks, mixed, ranges, text_buckets, utf8, word_hashes, word_spans

#: Strings are matched in lots of about so many bytes, to bound the arrays built.
MATCHED_BYTES = 2 << 20
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)

#: Given distinct strings (end to end, with offsets), each one's shard key and number of windows: which windows
#: occur in more than one place. Windows are numbered string by string.
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """Windows of `length` bytes or words with grams of `gram`; an anchor with over hot_runs runs is split.

    With `readable`, bytes are cut so that what is left is text: see _readable.
    """
    length: int
    gram: int
    of_words: bool
    hot_runs: int = 1000
    readable: bool = False

    def units(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The column's bytes, each unit's first and last byte and hash, and each text's first unit."""
        data, offsets = utf8(column)
        if self.of_words:
            starts, ends, first = word_spans(data, offsets)
            return data, starts, ends, word_hashes(data, starts, ends), first
        at = np.arange(len(data))
        return data, at, at + 1, data, offsets

    def runs(self, hashes: np.ndarray, first: np.ndarray, block: int = 1 << 19) -> Iterator[tuple]:
        """For every window its text, first unit, whether a run begins with it, and its anchor; block by block.

        Last comes a function that works out the windows' second anchors.
        """
        sizes = np.maximum(0, np.diff(first) - self.length + 1)
        before = np.append(0, np.cumsum(sizes))
        for low in range(0, int(before[-1]), block):
            high = min(low + block, int(before[-1]))
            texts = np.arange(np.searchsorted(before, low, "right") - 1, np.searchsorted(before, high, "left"))
            skip = np.maximum(0, low - before[texts])
            count = np.minimum(high, before[texts + 1]) - before[texts] - skip
            begin = first[texts] + skip
            base, last = int(begin[0]), int(begin[-1] + count[-1]) + self.length - 1
            grams = gram_hashes(hashes[base:last], self.gram)
            at = ranges(begin, count)
            text = np.repeat(texts, count)
            least = sliding_least(grams, self.length - self.gram + 1)[at - base]
            new = np.ones(len(at), bool)
            # The anchor's place also changes when it was the window's first gram.
            new[1:] = (least[1:] != least[:-1]) | (grams[at[:-1] - base] == least[:-1]) | (text[1:] != text[:-1])
            yield text, at, new, least, lambda: sliding_least(mixed(grams ^ _SECOND), self.length - self.gram + 1)[at - base]


def gram_hashes(values: np.ndarray, gram: int) -> np.ndarray:
    """Hash of each run of `gram` values, a power of two, by doubling."""
    out = mixed(np.arange(1, 257, dtype=np.uint64))[values] if values.dtype == np.uint8 else values
    size, base = 1, 0x9E3779B97F4A7C15
    while size < gram:
        out = out[:max(0, len(out) - size)] * np.uint64(base) + out[size:]
        size, base = 2 * size, base * base % (1 << 64)
    return mixed(out)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value among each `width` neighbours."""
    if len(values) < width:
        return values[:0]
    out, size = values, 1
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def _cut(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start = np.flatnonzero(new)
    return start, np.diff(np.append(start, len(new)))


def remove_repeats(docs: DataFrame, windows: Windows, match: Matcher) -> DataFrame:
    """docs with what is left of each text after removing all units that repeated windows cover.

    Adds kept (binary: bytes as they were, or words joined by one space), n_units, n_removed and n_spans.
    docs needs doc_id and text; all its columns stay, so none may have an added name. A null text is empty.
    Rows equal in doc_id and text are copies of each other like any others.
    """
    groups = text_buckets(docs, bucket_bytes=8 << 20)
    key = F.xxhash64("doc_id", "text")
    texts = docs.withColumns({"_key": key, "_group": F.pmod(key, F.lit(groups))})

    def anchors(table: pa.Table) -> pa.Table:
        found, times = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in in_blocks(table):
            _, _, _, hashes, first = windows.units(part.column("text"))
            for _, _, new, least, _ in windows.runs(hashes, first):
                values, n = np.unique(least[new], return_counts=True)
                found.append(values)
                times.append(n)
        values, at = np.unique(np.concatenate(found), return_inverse=True)
        n = np.bincount(at, np.concatenate(times), len(values)).astype(np.int64)
        group = table.column("_group")[0].as_py()
        return pa.table({"anchor": values.view(np.int64), "group": np.full(len(values), group), "n": n})

    counted = texts.groupBy("_group").applyInArrow(anchors, "anchor long, group long, n long")
    total = F.sum("n").over(Window.partitionBy("anchor"))
    again = counted.withColumn("total", total).filter("total > 1").select("anchor", "group", "total")

    def strings(table: pa.Table, repeated: pa.Table) -> pa.Table:
        return _packed(table, repeated, windows, groups)

    packed = texts.groupBy("_group").cogroup(again.groupBy("group")).applyInArrow(
        strings, "shard long, key long, string binary, windows long, places binary, group long")

    def marks(table: pa.Table) -> pa.Table:
        return _marked(table, match)

    marked = packed.groupBy("shard").applyInArrow(marks, "group long, spans binary")

    columns = docs.columns
    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes), "kept binary, n_units long, n_removed long, n_spans long"])

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        return _without(table, spans, windows, columns)

    return texts.groupBy("_group").cogroup(marked.groupBy("group")).applyInArrow(cut, schema)


def _packed(table: pa.Table, repeated: pa.Table, windows: Windows, shards: int) -> pa.Table:
    """The distinct strings of a group's runs whose anchor occurs again, with the places of each."""
    known = repeated.column("anchor").to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, total = known[order], repeated.column("total").to_numpy()[order]
    places: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
    sizes: dict[tuple[int, bytes], int] = {}
    for part in in_blocks(table) if len(known) else ():
        data, starts, ends, hashes, first = windows.units(part.column("text"))
        keys = part.column("_key").to_numpy()
        for text, at, new, least, second in windows.runs(hashes, first):
            found = np.minimum(np.searchsorted(known, least), len(known) - 1)
            use = known[found] == least
            hot = use & (total[found] > windows.hot_runs)
            shard = np.where(hot, mixed(least ^ second()), least) if hot.any() else least
            new = new.copy()
            new[1:] |= shard[1:] != shard[:-1]
            start, count = _cut(new)
            start, count = start[use[start]], count[use[start]]
            unit = at[start]
            for s, a, n, k, u in zip(shard[start].view(np.int64).tolist(), unit.tolist(), count.tolist(), keys[text[start]].tolist(),
                                     (unit - first[text[start]]).tolist()):
                b = a + n + windows.length - 1
                string = b" ".join(data[x:y].tobytes() for x, y in zip(starts[a:b].tolist(), ends[a:b].tolist())) if windows.of_words else data[a:b].tobytes()
                places.setdefault((s, string), []).append((k, u))
                sizes[s, string] = n
    group = table.column("_group")[0].as_py() if len(table) else 0
    anchor = np.fromiter((s for s, _ in places), np.int64, len(places))
    return pa.table({
        "shard": pa.array((mixed(anchor.view(np.uint64)) % np.uint64(shards)).astype(np.int64)), "key": anchor,
        "string": pa.array([s for _, s in places], pa.binary()), "windows": pa.array(list(sizes.values()), pa.int64()),
        "places": pa.array([np.array(p, np.int64).tobytes() for p in places.values()], pa.binary()),
        "group": np.full(len(places), group)})


def _marked(table: pa.Table, match: Matcher) -> pa.Table:
    """Where repeated windows begin and end, for each group of texts, from the strings of a shard."""
    strings = table.column("string").combine_chunks().dictionary_encode()
    which = strings.indices.to_numpy()
    counts = np.zeros(len(strings.dictionary), np.int64)
    windows, keys = counts.copy(), counts.copy()
    places = [np.frombuffer(p, np.int64).reshape(-1, 2) for p in table.column("places").to_pylist()]
    np.add.at(counts, which, np.fromiter(map(len, places), np.int64, len(places)))
    windows[which], keys[which] = table.column("windows").to_numpy(), table.column("key").to_numpy()
    data, offsets = utf8(strings.dictionary)
    repeated = np.repeat(counts > 1, windows)
    # A string alone with its key can't share a window with another; the others are matched a few keys at a time.
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))[:len(order)]
    times = np.diff(np.append(new, len(order)))
    shared = order[np.repeat(times > 1, times)]
    last = np.cumsum(times[times > 1])
    size = np.diff(offsets)
    bytes_before = np.append(0, np.cumsum(size[shared]))
    first = np.cumsum(windows) - windows
    low = 0
    while low < len(shared):
        fits = int(np.searchsorted(bytes_before[last], bytes_before[low] + MATCHED_BYTES, "right"))
        high = int(last[max(fits - 1, int(np.searchsorted(last, low, "right")))])
        few = shared[low:high]
        repeated[ranges(first[few], windows[few])] |= match(
            data[ranges(offsets[few], size[few])], np.append(0, np.cumsum(size[few])), keys[few], windows[few])
        low = high
    bounds = np.append(0, np.cumsum(windows))
    edge = np.diff(np.concatenate([[0], repeated.view(np.int8), [0]]))
    starts = np.union1d(np.flatnonzero(edge == 1), bounds[:-1][repeated[np.minimum(bounds[:-1], len(repeated) - 1)]] if len(repeated) else [])
    stops = np.union1d(np.flatnonzero(edge == -1), bounds[1:][repeated[bounds[1:] - 1]] if len(repeated) else []).astype(np.int64)
    starts = starts.astype(np.int64)
    owner = np.searchsorted(bounds, starts, "right") - 1
    low, high = np.searchsorted(owner, which, "left"), np.searchsorted(owner, which, "right")
    by_group: dict[int, list[np.ndarray]] = {}
    for place, string, group, a, b in zip(places, which.tolist(), table.column("group").to_pylist(), low.tolist(), high.tolist()):
        for k in range(a, b):
            span = np.empty((len(place), 3), np.int64)
            span[:, 0] = place[:, 0]
            span[:, 1] = place[:, 1] + starts[k] - bounds[string]
            span[:, 2] = place[:, 1] + stops[k] - bounds[string]
            by_group.setdefault(group, []).append(span)
    return pa.table({"group": pa.array(list(by_group), pa.int64()),
                     "spans": pa.array([np.concatenate(x).tobytes() for x in by_group.values()], pa.binary())})


def _without(table: pa.Table, marked: pa.Table, windows: Windows, columns: list[str]) -> pa.Table:
    """A group's rows with their texts cut: window starts [from, to) cover units up to `to` + length - 1."""
    spans = np.concatenate([np.frombuffer(s, np.int64).reshape(-1, 3) for s in marked.column("spans").to_pylist()] or [np.zeros((0, 3), np.int64)])
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    out = []
    for part in in_blocks(table):
        data, starts, ends, _, first = windows.units(part.column("text"))
        keys = part.column("_key").to_numpy()
        low, high = np.searchsorted(spans[:, 0], keys, "left"), np.searchsorted(spans[:, 0], keys, "right")
        mine = spans[ranges(low, high - low)]
        base = np.repeat(first[:-1], high - low)
        edges = np.zeros(first[-1] + 1, np.int64)
        np.add.at(edges, base + mine[:, 1], 1)
        np.add.at(edges, base + mine[:, 2] + windows.length - 1, -1)
        gone = np.cumsum(edges)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = first[:-1][first[:-1] < len(gone)]
        begins[inner] = gone[inner]
        sums = [np.append(0, np.cumsum(x))[first] for x in (gone, begins)]
        if windows.of_words:
            kept = [b" ".join(data[starts[i]:ends[i]].tobytes() for i in np.flatnonzero(~gone[a:b]) + a) for a, b in zip(first[:-1], first[1:])]
        else:
            data, left = _readable(data, gone, first) if windows.readable else (data, ~gone)
            kept = [data[a:b][left[a:b]].tobytes() for a, b in zip(first[:-1], first[1:])]
        added = {"kept": pa.array(kept, pa.binary()), "n_units": np.diff(first), "n_removed": np.diff(sums[0]), "n_spans": np.diff(sums[1])}
        out.append(pa.table({**{c: part.column(c) for c in columns}, **added}))
    return pa.concat_tables(out)


def _readable(data: np.ndarray, gone: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Widen cuts to whole characters and leave a space where a cut would join two words; returns the bytes and
    which of them stay."""
    if not gone.any():
        return data, ~gone
    character = np.cumsum((data & 0xC0) != 0x80)
    gone = np.bincount(character[gone], minlength=character[-1] + 1)[character] > 0
    change = np.diff(gone.view(np.int8), prepend=0, append=0)
    begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    inside = np.searchsorted(first, begin, "left") == np.searchsorted(first, end, "right")  # touches no text's start or end
    begin, end = begin[inside], end[inside]
    joint = begin[~SPACE[data[begin - 1]] & ~SPACE[data[end]]]
    data = data.copy()
    data[joint], gone[joint] = ord(" "), False
    return data, ~gone
