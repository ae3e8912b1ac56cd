import pytest

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    size = lambda df: df.selectExpr("count(*) n", "sum(length(text)) chars").first()
    columns, before = docs.columns, size(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, odd_dir), "test-stage")
        assert docs.columns == columns
        after = size(docs)
        assert before.n * 0.5 < after.n <= before.n and before.chars * 0.5 < after.chars < before.chars, name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, small_dir, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    assert stage(spark, docs, small_dir).count() == 0


def test_cut_texts_stay_readable(frame, small_dir):
    """Made-up texts that share a passage, in front of which and behind which are halves of equal characters."""
    passage = "".join(f"{i}é" for i in range(120))
    texts = [f"one à{passage}ä two", f"three Š{passage}ê four", f"漢{passage}字", passage, "five \ufffd six", f"Seven {passage} eight"]
    rows = [(i, t, "a", i, "mine", 2, "rest") for i, t in enumerate(texts)]
    table = frame(rows, "doc_id long, text string, lang string, n_chars int, row_key string, kept int, others string")
    cut = {r.doc_id: r for r in dict(corpus_pipeline.STAGES)["repeated passages"](None, table, small_dir).collect()}
    assert {i: r.text for i, r in cut.items()} == {
        0: "one  two", 1: "three  four", 2: "漢 字", 4: "five \ufffd six", 5: "Seven  eight"}
    assert all((r.row_key, r.kept, r.others) == ("mine", 2, "rest") for r in cut.values())


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_columns_with_clashing_names_survive(spark, small_dir, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr(
        "*", "doc_id + 1 row_key", "'x' kept", "3 n_units", "4 n_removed", "5 n_spans", "6 document", "7 node")
    rows = stage(spark, docs, small_dir).collect()
    assert rows and all((r.row_key, r.kept, r.n_units, r.n_removed, r.n_spans, r.document, r.node) == (r.doc_id + 1, "x", 3, 4, 5, 6, 7) for r in rows)
