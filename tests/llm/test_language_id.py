from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from carelens.llm.language_id import document_grams, identify_language, learn_profiles


def gram_code(gram):
    value = 0
    for c in gram:
        value = value << 11 | (0 if c == " " else ord(c))
    return (len(gram) - 1) << 33 | value


def test_grams_equal_a_plain_count():
    texts = ["Ab, ab\n\nC", None, "", "é1é", "  x"]
    row, gram, n = document_grams(pa.array(texts))
    got = {(r, g): c for r, g, c in zip(row.tolist(), gram.tolist(), n.tolist())}
    want = Counter()
    for i, text in enumerate(texts):
        for word in "".join(c.lower() if c.isalpha() else " " for c in text or "").split():
            for k in (1, 2, 3):
                padded = word if k == 1 else f" {word} "
                want.update((i, gram_code(padded[j:j + k])) for j in range(len(padded) - k + 1))
    assert got == want


def test_held_out_accuracy(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    profiles = learn_profiles(docs.filter(fold != 2))
    got = identify_language(docs.filter(fold == 2).select("doc_id", "lang", "text"), profiles).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(frame):
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der hund und die katze", "de", "y"), (3, None, "de", None),
            (4, "12 \n !!", "en", None), (5, "the cat " * 50_000, None, "z"), (1, "the cat and the dog", "en", "x")]
    docs = frame(rows, "doc_id long, text string, lang string, score string").drop("score")
    got = {r.doc_id: r.lang_pred for r in identify_language(docs.select("doc_id", "text"), learn_profiles(docs)).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en"}
    none = learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs.select("doc_id", "text"), none).collect()} == {"und"}
