import random

import pyarrow as pa
import pytest

from carelens.llm import near_duplicates as nd


def shingles(text, size=5):
    words = (text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain(rows, similarity=0.8):
    sets = [shingles(t) for _, t in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= similarity * len(a | b)] for i, a in enumerate(sets)]
    root = [d for d, _ in rows]
    for _ in rows:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(rows))]
    return sorted((d, r, len(x)) for (d, _), r, x in zip(rows, root, links))


def corpus():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefg", k=3))
    texts = [None, None, "", "  ", "one two", "two one", "one two", "a b c d e", "x " * 500, "x " * 400]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([20, 60, 200]))]
        for _ in range(rng.randint(1, 9)):
            changed = list(base)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(base))] = word()
            texts.append(rng.choice([" ", "\n"]).join(changed))
    return list(enumerate(texts + texts[30:40]))


@pytest.mark.parametrize("block", [1024, 3])
def test_equals_brute_force(frame, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = corpus()
    got = nd.near_duplicate_classes(frame([(*r, "x") for r in rows], "doc_id long, text string, node string"))
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got.collect()) == plain(rows)


def test_odd_tables(frame):
    assert nd.near_duplicate_classes(frame([], "doc_id long, text string")).count() == 0
    same = nd.near_duplicate_classes(frame([(4, "a b c d e f")] * 3 + [(None, "q")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in same) == [(0, 0, 0), (4, 4, 2), (4, 4, 2), (4, 4, 2)]


def test_prefixes_shorten_until_the_recall_is_reached():
    assert nd.prefix_length(0.8, 0.5) == 8 and nd.prefix_length(0.8, 0.995) == 6 and nd.prefix_length(0.1, 0.999) == 1


def test_finds_pairs_just_above_the_threshold(frame):
    rng = random.Random(9)
    rows = []
    for pair in range(300):
        base = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        changed = list(base)
        changed[rng.randrange(10, 40)], changed[rng.randrange(50, 90)] = "new", "words"  # 86 of 106 shingles stay common
        rows += [(2 * pair, " ".join(base)), (2 * pair + 1, " ".join(changed))]
    got = nd.near_duplicate_classes(frame(rows, "doc_id long, text string")).collect()
    assert sum(r.n_links for r in got) >= 0.99 * len(rows)
    assert all(r.class_id in (r.doc_id, r.doc_id - 1) for r in got)


def test_estimates_how_many_links_longer_prefixes_miss():
    half = nd._links(pa.table({"unit": [1, 1], "node": [1, 2], "within": [True] * 2, "block": [0, 0], "copies": [1, 1],
                               "text": ["a b c d e f g h i j k l m n", "a b c d e f g h i j k l m"]}), 5, 0.8, 8)
    total, *by_depth = half.column("expected").to_pylist()[0]
    assert total == pytest.approx(1 / nd.found_share(0.9, 8), rel=0.01) and by_depth[7] == pytest.approx(1)
    assert by_depth == sorted(by_depth, reverse=True)


def test_drops_paths_without_neighbours():
    rng = random.Random(2)
    rows = sorted(bytes([0, *(rng.choice([1, 2, 3]) for _ in range(6)), *(rng.randrange(256) for _ in range(10))]) for _ in range(300))
    wanted = [i for i, r in enumerate(rows) if i in (0, 299) or r[:7] in (rows[i - 1][:7], rows[i + 1][:7])]
    table = pa.table({"node": range(300), "path": pa.array(rows, pa.binary())})
    for size in (1, 7, 300):
        got = nd.with_neighbours(iter(table.to_batches(size)), 3)
        assert [n for b in got for n in b.column("node").to_pylist()] == wanted
