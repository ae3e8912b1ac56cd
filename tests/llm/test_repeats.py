import random
import re
from collections import Counter

import numpy as np
import pytest

from carelens.llm.suffix_dedup import common_prefixes, remove_repeated_bytes, repeated_windows, suffix_array
from carelens.llm.window_dedup import remove_repeated_windows


def test_suffix_array_and_common_prefixes():
    rng = random.Random(2)
    for n in [0, 1, 2, 3, 5, 8, 30, 30, 200, 200, 1000]:
        for letters in (1, 2, 4, 200):
            text = np.array([rng.randint(1, letters) for _ in range(n)] + [0])
            order = suffix_array(text)
            assert order.tolist() == sorted(range(n + 1), key=lambda i: text[i:].tolist())
            before, common = common_prefixes(text, order, np.arange(n + 1, 0, -1))
            for a, b in zip(order[1:], order[:-1]):
                k = 0
                while text[a + k] == text[b + k]:
                    k += 1
                assert (before[a], common[a]) == (b, k)


def test_repeated_windows_stay_within_strings():
    strings = [b"abcabcab", b"xxabcabz", b"bcabcabq", b"b"]
    counts = np.array([4, 4, 4, 0])
    got = repeated_windows(np.frombuffer(b"".join(strings), np.uint8), np.append(0, np.cumsum([len(s) for s in strings])), counts, 5)
    windows = [s[i:i + 5] for s, c in zip(strings, counts) for i in range(c)]
    assert got.tolist() == [Counter(windows)[w] > 1 for w in windows]


def plain(texts, length, split, join):
    units = [split(t) for t in texts]
    counts = Counter(tuple(u[i:i + length]) for u in units for i in range(len(u) - length + 1))
    out = []
    for u in units:
        gone = {i + k for i in range(len(u) - length + 1) if counts[tuple(u[i:i + length])] > 1 for k in range(length)}
        spans = sum(i - 1 not in gone for i in gone)
        out.append((join([x for i, x in enumerate(u) if i not in gone]), len(u), len(gone), spans))
    return out


def corpus():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (9, 12, 40, 80)]
    texts = [None, "", " ", "ab " * 300, "a" * 900, "é" * 200]
    for i in range(150):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(3)]
        if i % 3 == 0:
            parts.insert(rng.randint(0, 3), rng.choice(passages))
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[20:30] + [texts[40]] * 30


@pytest.mark.parametrize("hot", [1000, 3])
def test_removal_equals_brute_force(frame, hot):
    texts = corpus()
    docs = frame([(i if i < 180 else 180, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    by_words = plain(texts, 10, lambda t: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()), b" ".join)
    by_bytes = plain(texts, 40, lambda t: list((t or "").encode()), bytes)
    for got, want in ((remove_repeated_windows(docs, 10, hot), by_words), (remove_repeated_bytes(docs, 40, hot), by_bytes)):
        rows = [(r.doc_id, bytes(r.kept), r.n_units, r.n_removed, r.n_spans) for r in got.collect()]
        assert Counter(rows) == Counter((i if i < 180 else 180, *w) for i, w in enumerate(want))


def test_empty_table(frame):
    docs = frame([], "doc_id long, text string")
    assert remove_repeated_windows(docs).count() == remove_repeated_bytes(docs).count() == 0
