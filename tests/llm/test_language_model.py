import itertools
import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from carelens.llm import language_model as lm


def test_recursions_equal_sums_over_all_paths():
    rng = np.random.default_rng(1)
    model = lm.Model(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(lm.SYMBOLS), 3).T)
    symbols = np.array([5, 9, 5, 1, 7, 7, 2], np.uint16)
    first = np.array([0, 4, 4, 5, 7])
    got = model.log10_likelihood(symbols, first)
    start, moves, emits = model.counts(symbols, np.unique(first))
    want_start, want_moves, want_emits = np.zeros(3), np.zeros((3, 3)), np.zeros_like(emits)
    for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
        seq = symbols[a:b]
        paths = {}
        for path in itertools.product(range(3), repeat=len(seq)):
            p = 1.0
            for i, s in enumerate(path):
                p *= (moves_of(model, path[i - 1], s) if i else model.start[s]) * model.emits[seq[i], s]
            paths[path] = p
        total = sum(paths.values())
        assert math.isclose(got[k], math.log10(total), abs_tol=1e-9)
        for path, p in paths.items() if len(seq) else ():
            want_start[path[0]] += p / total
            for i, s in enumerate(path):
                want_emits[seq[i], s] += p / total
                if i:
                    want_moves[path[i - 1], s] += p / total
    assert np.allclose(start, want_start) and np.allclose(moves, want_moves) and np.allclose(emits, want_emits)


def moves_of(model, a, b):
    return model.moves[a, b]


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


def test_base_counts_and_better_held_out_score(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    docs = docs.withColumn("held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1)
    rows = {r.doc_id: r for r in docs.collect()}
    counts = Counter(w for r in rows.values() if not r.held_out for w in words(r.text))
    n = sum(counts.values())
    got = lm.score_texts(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        tokens = words(rows[r.doc_id].text)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_odd_rows(frame):
    rows = [(1, None, False, 1), (2, "", True, 1), (3, "a b " * 3000, False, None), (3, "a b " * 3000, False, None), (None, "zz", None, 2)]
    got = lm.score_texts(frame(rows, "doc_id long, text string, held_out boolean, n_tokens int")).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 2, 6001, 6001]
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    assert lm.score_texts(frame([], "doc_id long, text string, held_out boolean")).count() == 0
    unseen = lm.score_texts(frame([(1, "a b", True)], "doc_id long, text string, held_out boolean")).first()
    assert (unseen.n_known, unseen.train_tokens) == (0, 0) and math.isfinite(unseen.score)
