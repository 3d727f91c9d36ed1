import os

import numpy as np

import corpus_pipeline


def made_up_documents(spark, folder):
    """Three sources of random words with copies, near copies and junk."""
    rng = np.random.default_rng(8)
    words = [f"word{i}" for i in range(500)]
    clean = [" ".join(rng.choice(words, 150)) for _ in range(60)]
    near = [t.upper() for t in clean[:10]]
    texts = clean + clean[:10] + near + ["buy now " * 100, "short", "", None]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)] + [(None, clean[20], None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(80)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs, clean


def test_each_stage_takes_effect(spark, tmp_path):
    folder = str(tmp_path)
    docs, clean = made_up_documents(spark, folder)
    left = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        left.append(docs.count())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert left == [81, 70, 60]
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "pieces"]
    words = sum(len(t.split()) for t in clean)
    assert abs(sum(len(r.text.split()) for r in result.collect()) - words) <= 3 * 150
    assert all(r.pieces for r in result.collect())


def test_empty_documents_pass_through(spark, tmp_path):
    folder = str(tmp_path)
    docs, _ = made_up_documents(spark, folder)
    docs = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.collect() == []
        docs = spark.createDataFrame([], docs.schema)
