import random
import re
from itertools import combinations

from carelens.llm.decontamination import find_overlaps


def plain(docs, items, least=13, similarity=0.8):
    found = set()
    split = [[w for w in re.split(r"[\W_]+", (t or "").lower()) if w] for _, t in docs]
    for item_id, text in items:
        item = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        n = min(least, len(item))
        for (doc_id, _), words in zip(docs, split):
            for start in range(1 - len(item), len(words)) if n else ():
                equal = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(item)]
                if any(sum(equal[i:i + n]) >= (similarity if n >= 9 else 1) * n for i in range(len(item) - n + 1)):
                    found.add((doc_id, item_id))
    return found


def test_equals_brute_force_with_replaced_words(frame):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    items = [(i, " ".join(word() for _ in range(rng.randint(7, 40)))) for i in range(15)] + [(99, None), (98, "")]
    docs = [(-1, None), (-2, ""), (-3, items[3][1])]
    for d in range(120):
        words = [word() for _ in range(rng.randint(0, 120))]
        if d % 2:
            item = items[d % 15][1].split()
            part = [word() if rng.random() < 0.12 else w for w in item[rng.randint(0, 4):]]
            at = rng.randint(0, len(words))
            words[at:at] = part
        docs.append((d, ", ".join(words).title()))
    got = find_overlaps(frame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
                        frame([(*i, "x") for i in items + items[:2]], "item_id long, text string, doc_id string"))
    want = plain(docs, items)
    pairs = [(r.doc_id, r.item_id) for r in got.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) <= want and len(pairs) >= 0.97 * len(want) > 40


def test_short_items_with_any_two_words_replaced(frame):
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in (10, 11, 12, 13)]
    docs = [(1000 * n + 20 * a + b, " ".join(["before", *("other" if k in (a, b) else w for k, w in enumerate(text.split())), "after"]))
            for n, text in items for a, b in combinations(range(n), 2)]
    got = find_overlaps(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.matched) for r in got.collect()} == {(d, d // 1000, d // 1000 - 2) for d, _ in docs}


def test_shortest_items_count_as_a_whole(frame):
    items = [(1, "问题一"), (3, "what is it"), (8, "a b c d e f g h")]
    docs = [(1, "x, 问题一。y"), (2, "So: what is it?"), (3, "what is"), (4, "z a b c d e f g h"), (5, "a b c d x f g h"), (6, "")]
    got = find_overlaps(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start, r.share) for r in got.collect()} == {(1, 1, 1, 1.0), (2, 3, 1, 1.0), (4, 8, 1, 1.0)}


def test_a_long_text_that_repeats_an_item_thousands_of_times(frame):
    """With the word list copied to every hit, this one made-up document would fill some gigabytes."""
    item = "a b c d e f g h i j"
    docs = [(1, f"{item} {' '.join(map(str, range(6)))} " * 5000), (2, "x y z")]
    got = find_overlaps(frame(docs, "doc_id long, text string"), frame([(7, item)], "item_id long, text string"))
    assert [tuple(r) for r in got.collect()] == [(1, 7, 0, 10, 1.0)]


def test_shuffled_seeds_find_the_same(frame, monkeypatch):
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in (3, 10, 30)]
    docs = [(10 * n + k, f"{'before ' * k}{text.replace('w2', 'other', k if n > 9 else 0)} after") for n, text in items for k in (0, 1)]
    tables = frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string")
    sent = sorted(map(tuple, find_overlaps(*tables).collect()))
    monkeypatch.setattr("carelens.llm.decontamination.MOST_SENT", -1)
    assert len(sent) == 6 and sorted(map(tuple, find_overlaps(*tables).collect())) == sent


def test_empty_tables(frame):
    docs, items = frame([], "doc_id long, text string"), frame([], "item_id long, text string")
    assert find_overlaps(docs, items).count() == 0
    assert find_overlaps(frame([(1, "a b " * 9)], "doc_id long, text string"), items).count() == 0
