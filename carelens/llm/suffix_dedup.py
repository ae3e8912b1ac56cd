"""Remove byte strings that repeat anywhere in a corpus, by suffix arrays.

Strings that may repeat are dealt to shards by a common anchor (see repeats). A shard sorts the suffixes of
its strings by induction: it classifies them, sorts the leftmost smaller ones, and derives the order of all
others from these in two linear passes. Common prefixes of neighbours, in text order, then tell which windows
occur twice. Every pass works on whole buckets or waves at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from carelens.llm.repeats import Windows, remove_repeats
from carelens.llm.text import ranges


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; text holds integers below 65536 and ends with a 0 that occurs nowhere else."""
    n, text = len(text), text.astype(np.uint16)  # stable sorts of short integers take linear time
    if n < 3:
        return np.arange(n)[::-1].copy()
    # A suffix is smaller (S) than the next if its first change of symbol is a rise.
    change = np.flatnonzero(text[1:] != text[:-1])
    rise = np.repeat(text[change + 1] > text[change], np.diff(np.append(-1, change)))
    smaller = np.append(rise, True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    buckets = np.append(0, np.cumsum(np.bincount(text)))
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    rough = _induced(text, smaller, by_symbol, buckets)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    rough = rough[is_leftmost[rough]]
    return _induced(text, smaller, leftmost[_sorted_names(_names(text, leftmost, rough))], buckets)


def _names(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of each leftmost smaller substring, in text order; equal substrings share a rank."""
    ends = np.append(leftmost[1:], len(text) - 1) + 1
    rank = np.searchsorted(leftmost, ordered)
    length = (ends - leftmost)[rank]
    base = np.uint64(0x9E3779B97F4A7C15)
    powers = np.full(len(text), base, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) * powers))
    value = (sums[ordered + length] - sums[ordered]) * powers[len(text) - 1 - ordered]
    names = np.empty(len(ordered), np.int64)
    names[rank] = np.cumsum(np.append(0, (value[1:] != value[:-1]) | (length[1:] != length[:-1])))
    return names


def _sorted_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names: equal names are told apart by those that follow, whose reach
    doubles at every level of the recursion."""
    reach, most = 1, int(names.max(initial=0)) + 2
    while len(names) and names.max() + 1 < len(names):
        follow = np.zeros(len(names), np.int64)
        follow[:-reach] = names[reach:] + 1
        pair = names * most + follow
        order = np.argsort(pair)
        ranked = pair[order]
        names = np.empty_like(names)
        names[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        reach, most = 2 * reach, int(names.max()) + 2
    out = np.empty_like(names)
    out[names] = np.arange(len(names))
    return out


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the leftmost smaller ones.

    Going up through the buckets, each suffix places the larger (L) one before it at its bucket's head; going
    down, each places the smaller one before it at its bucket's tail. Those that land in the same bucket form
    the next wave.
    """
    order = np.full(len(text), -1, np.int64)
    head, tail = buckets[:-1].copy(), buckets[1:].copy()
    edges = np.searchsorted(text[leftmost], np.arange(len(head) + 1))

    def place(scanned: np.ndarray, want_smaller: bool) -> None:
        before = scanned[scanned > 0] - 1
        before = before[smaller[before] == want_smaller]
        if not len(before):
            return
        symbols = text[before]
        by_symbol = np.argsort(symbols, kind="stable")
        symbols, before = symbols[by_symbol], before[by_symbol]
        new = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        sizes = np.diff(np.append(new, len(symbols)))
        within = np.arange(len(symbols)) - np.repeat(new, sizes)
        if want_smaller:
            order[tail[symbols] - 1 - within] = before
            tail[symbols[new]] -= sizes
        else:
            order[head[symbols] + within] = before
            head[symbols[new]] += sizes

    for c in range(len(head)):
        done = buckets[c]
        while done < head[c]:
            done, wave = head[c], order[done:head[c]].copy()
            place(wave, False)
        place(leftmost[edges[c]:edges[c + 1]], False)
    order[0], tail[0] = len(text) - 1, 0
    for c in range(len(head) - 1, -1, -1):
        done = buckets[c + 1]
        while c and done > tail[c]:
            done, wave = tail[c], order[tail[c]:done][::-1].copy()
            place(wave, True)
        place(order[buckets[c]:head[c] if c else 1][::-1], True)
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In text order, each suffix's predecessor in `order` and the length of their common prefix.

    Where the symbols before both suffixes are equal, the length is that of the suffix before less one. Only the
    others are compared. room is how many symbols follow until a string ends; no prefix reaches beyond.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at, other = np.arange(n), np.maximum(before, 0)
    follows = (at > 0) & (other > 0) & (before >= 0)
    follows &= (text[at - 1] == text[other - 1]) & (room[at - 1] == room[at] + 1) & (room[other - 1] == room[other] + 1)
    compared = np.flatnonzero(~follows)
    length = np.zeros(len(compared), np.int64)
    most = np.where(before[compared] >= 0, np.minimum(room[compared], room[other[compared]]), 0)
    padded = np.append(text, np.zeros(8, text.dtype))
    active = np.flatnonzero(most > 0)
    while len(active):
        a, b, reached = compared[active], other[compared[active]], length[active]
        equal = np.ones(len(active), bool)
        step = np.zeros(len(active), np.int64)
        for k in range(8):
            equal &= padded[a + np.minimum(reached + k, n - 1 - a)] == padded[b + np.minimum(reached + k, n - 1 - b)]
            step += equal
        length[active] = np.minimum(reached + step, most[active])
        active = active[equal & (length[active] < most[active])]
    source = np.searchsorted(compared, at, "right") - 1
    return before, length[source] - (at - compared[source])


def repeated_windows(data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which windows, the first counts[k] of each string k, start in more than one place."""
    sizes = np.diff(offsets)
    text = np.ones(len(data) + len(sizes) + 1, np.int64)
    at = ranges(offsets[:-1] + np.arange(len(sizes)), sizes)
    text[at] = data.astype(np.int64) + 2
    text[-1] = 0
    room = np.zeros(len(text), np.int64)
    room[at] = np.repeat(sizes, sizes) - ranges(np.zeros(len(sizes), np.int64), sizes)
    before, common = common_prefixes(text, suffix_array(text), room)
    found = np.zeros(len(text), bool)
    long = np.flatnonzero(common >= length)
    found[long] = True
    found[before[long]] = True
    return found[ranges(offsets[:-1] + np.arange(len(sizes)), counts)]


def remove_repeated_bytes(docs: DataFrame, length: int = 200, hot_runs: int = 1000, readable: bool = False) -> DataFrame:
    """docs with every byte removed that a string of `length` bytes covers which also starts elsewhere.

    See remove_repeats for the columns and odd rows; units are bytes, and kept may end within a character. With
    `readable`, kept is text: characters cut in part go as a whole, and a space stays where two words would join.
    """
    def match(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return repeated_windows(data, offsets, counts, length)

    return remove_repeats(docs, Windows(length, min(16, 1 << (length.bit_length() - 3)), of_words=False, hot_runs=hot_runs, readable=readable), match)
