from __future__ import annotations

import corpus_pipeline
from samples import odd_rows, prose


def test_stages_take_effect(spark, tmp_path):
    """Good documents, copies, benchmark passages and odd rows in one table."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    leak = prose(500, 30)
    rows = [(i, prose(i, 60), "aa", f"s{i % 2}", 1, "x") for i in range(100, 160)]
    rows += [(200, prose(100, 60), "aa", "s0", 1, "x"), (201, f"{prose(7, 40)} {leak}", "aa", "s1", 1, "x")]
    rows += [(i, t, None, s, None, None) for i, t, s, *_ in odd_rows()]
    schema = "doc_id long, text string, lang string, source string, score int, leaks string"
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(str(tmp_path / name))
        columns, docs = docs.columns, spark.read.parquet(str(tmp_path / name))
        assert docs.columns[: len(columns)] == columns
        kept[name] = sorted(r.doc_id for r in docs.collect())
    good = set(range(100, 160))
    assert set(kept["language"]) == good | {200, 201, 4, 5, 6, 7, 8}
    assert set(kept["near duplicates"]) == good | {201, 4, 5, 7, 8} and len(kept["near duplicates"]) == 65
    assert set(kept["benchmark passages"]) == good | {4, 5, 7, 8}
    assert set(kept["mixing"]) <= set(kept["benchmark passages"]) and kept["shards"] == kept["mixing"]
    empty = spark.createDataFrame([], schema)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_documents_without_id_stay(spark, tmp_path):
    docs = spark.createDataFrame([(None, prose(1, 30), "x"), (1, prose(2, 30), "x"), (2, prose(2, 30), "x")], "doc_id long, text string, component string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, 1}


def test_documents_without_labels_stay(spark, tmp_path):
    rows = [(i, t, None) for i, t, *_ in odd_rows()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 5, 6, 7, 8]
