import random
import re
from collections import Counter, defaultdict

import numpy as np

from carelens.llm.source_divergence import audit_sources, share, skyband

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWERED = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, min_docs, top):
    """All shares and distances term by term, in unbounded integers."""
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source, words = lang or "", source or "", TERM.findall((text or "").translate(LOWERED))
        docs[lang].update(set(words))
        counts[lang, source].update(words)
        sources[lang].add(source)
    out = []
    for lang in sources:
        kept = [w for w, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            size = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // size for w in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        q = shares(sum((counts[lang, s] for s in sources[lang]), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources[lang]}
        for s in sources[lang]:
            pairs = [(-sum(distance(p[s][w], p[o][w]) for w in kept), o) for o in sources[lang] if o != s]
            terms = [(-distance(p[s][w], q[w]), w) for w in kept if counts[lang, s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return out


def test_equals_a_plain_audit(frame):
    rng = random.Random(13)
    words = [f"{a}{b}" for a in "abcdefghij" for b in ("x", "y", "Z", "é", "漢", "ß", "q", "rr")]
    rows = []
    for _ in range(900):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s1", "s2", "s3", None, "Été"])
        weights = [1 / (1 + (i * (1 + len(source or "")) + 3) % 37) for i in range(len(words))]
        rows.append((lang, source, " ".join(rng.choices(words, weights, k=rng.choice([1, 12, 60])))))
    rows += [("fr", "s1", "rare words"), ("fr", "s2", None), ("xx", "s1", ""), ("en", "s9", "1 2 3"), ("en", "s1", "ax9AX " * 40_000)] + rows[:50]
    table = frame([(*r, "clash", 3) for r in rows], "lang string, source string, text string, term string, n int")
    assert sorted(map(tuple, audit_sources(table).collect())) == sorted(plain_audit(rows, 10, 10))
    assert audit_sources(table.limit(0)).count() == 0


def test_skyband_keeps_every_possible_best():
    rng = np.random.default_rng(13)
    n, lang_n = rng.integers(1, 40, 1500), rng.integers(1, 60, 1500)
    place = rng.permutation(1500)
    dominated = ((n[:, None] >= n) & (lang_n[:, None] <= lang_n) & (place[:, None] < place)).sum(0)
    assert sorted(skyband(n, lang_n, place, 10)) == np.flatnonzero(dominated < 10).tolist()


def test_shares_of_huge_counts_are_exact():
    count, size = 7 * 10**14 + 3, 9 * 10**14 + 7
    assert share(np.int64(count), np.int64(size)) == 1 + 10**9 * (count + 2) // size
