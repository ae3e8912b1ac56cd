import math
import random
import re

from carelens.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWERED = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, k):
    """Score every document for every item, one by one."""
    texts = [(i, TERM.findall((text or "").translate(LOWERED))) for i, text in docs]
    texts = [(i, words) for i, words in texts if words]
    n, total = len(texts), sum(len(words) for _, words in texts)
    out = {}
    for item in {i for i, _ in items}:
        query = {w for i, text in items if i == item for w in TERM.findall((text or "").translate(LOWERED))}
        weights = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in words for _, words in texts) + 1))) for w in query}
        scores = []
        for i, words in texts:
            m = 10 + 90 * len(words) * n // total
            score = sum(weights[w] * (10**9 * words.count(w) // (1000 * words.count(w) + 8 * m)) for w in query)
            scores += [(-score, -1 if i is None else i)] if score else []
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            out[item, rank] = (None if i == -1 else i, -score)
    return out


def test_equals_scoring_every_document(frame):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "x1", "漢字", "İ", "a_b", "don't"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([3, 30, 200]))) for _ in range(700)]
    texts += ["W7 w7 " * 20, None, "", "?!", texts[5], texts[5], texts[6] * 300]
    docs = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, texts[8])]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)]
    items += [(40, None), (41, ""), (42, "unheard of"), (43, "w0"), (43, "w0 W1"), (44, "w299 " * 50), (None, "w3 w200")]
    rows = [(i, t, "clash", 7) for i, t in docs]
    index = build_index(frame(rows, "doc_id long, text string, term string, width int"))
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in search(index, frame(items, "item_id long, text string"), 10).collect()}
    assert got == plain_search(docs, items, 10)


def test_empty_tables(frame):
    docs, items = frame([(1, "a b")], "doc_id long, text string"), frame([(1, "a")], "item_id long, text string")
    assert search(build_index(docs.limit(0)), items).count() == 0
    assert search(build_index(docs), items.limit(0)).count() == 0
