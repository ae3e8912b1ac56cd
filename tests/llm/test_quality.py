import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from carelens.llm import quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark, frame, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    odd = frame([(-1, None, None), (-2, "", "en"), (-3, " \n\t", None), (-4, "a b c d", "en"), (-5, "x " * 3000, "en"), (-6, "é b\x1f c\n\nq\nq\n", "en"),
                 (-7, "a b c d e f a b c d e g a b c d e", "fr")], "doc_id long, text string, lang string")
    rows = quality.measure(docs.unionByName(odd), ["a"]).collect()
    assert len(rows) > 200
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.document.text), r.document.doc_id


def test_binomial_tail(frame):
    rows = frame([(0, 10), (1, 300), (5, 300), (6, 300)], "k long, n long").select("k", "n", quality._chance_of_so_few("k", "n", 0.02).alias("p")).collect()
    for r in rows:
        want = 1 if r.k >= 0.02 * r.n else sum(comb(r.n, j) * 0.02**j * 0.98**(r.n - j) for j in range(r.k + 1))
        assert abs(r.p - want) < 1e-9


def test_rejects_bad_and_keeps_good(spark, frame):
    # Made-up documents: every tenth is noisy, every tenth abusive.
    def text(i):
        body = [f"w{(i * 7919 + k * k) % 9973}" for k in range(30)]
        return " ".join(w + "!!" for w in body) if i % 10 == 3 else " ".join([*body, "nastyword"] if i % 10 == 7 else body)
    rows = [(i, text(i), "en", "x") for i in range(3000)] + [(5000 + i, text(i), "rare", "x") for i in range(20)] + [(9000, None, None, None)]
    labels = [(i, int(i % 10 != 3), int(i % 10 == 7)) for i, *_ in rows if i < 9000] + [(9000, None, None)]
    got = quality.judge(frame(rows, "doc_id long, text string, lang string, noise string"), frame(labels, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id: r.kept for r in got.select("document.doc_id", "kept").collect()}
    assert len(kept) == len(rows)
    for i, k in kept.items():
        assert k == (i != 9000 and (i >= 5000 or i % 10 not in (3, 7)))


def test_languages_with_few_labels_share_cutoffs(frame):
    # Made-up documents: every tenth is noisy, every tenth abusive; no small language has enough labels alone.
    def text(i):
        return " ".join(f"w{k}" + "!!" * (i % 10 == 3) for k in range(30)) + " nastyword" * (i % 10 == 7)
    rows = [(i, text(i), "en" if i < 3000 else ("de", "fr", None)[i % 3]) for i in range(3900)] + [(i, text(i), "new") for i in range(4000, 4020)]
    labels = [(i, int(i % 10 != 3), int(i % 10 == 7)) for i in range(3900)]
    got = quality.judge(frame(rows, "doc_id long, text string, lang string"), frame(labels, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id: r.kept for r in got.select("document.doc_id", "kept").collect()}
    assert kept == {i: i % 10 not in (3, 7) for i, *_ in rows}


def test_empty_tables(frame):
    docs, labels = frame([], "doc_id long, text string, lang string"), frame([], "doc_id long, quality int, toxic int")
    assert quality.judge(docs, labels).count() == 0
    one = quality.judge(frame([(1, "a b c d e f g h i j k", "en")], "doc_id long, text string, lang string"), labels)
    assert one.select(F.col("kept")).first().kept
