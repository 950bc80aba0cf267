"""All stages in a row, on a small table with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, copies string"


def test_stages(spark, tmp_path):
    rng = random.Random(4)
    words = ["the", "ing", "and", "tion", "here", "ever", "stone", "water"]
    texts = [" ".join(rng.choices(words, k=rng.randint(40, 90))) for _ in range(60)]
    item = " ".join(f"item{i}" for i in range(12))
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t), i, "x") for i, t in enumerate(texts)]
    rows += [(100 + i, texts[0], "en", "s0", 1, 1, "x") for i in range(5)]
    rows += [(200, None, "en", None, None, None, None), (201, "12 !", "en", "s1", 4, 1, ""), (202, f"see {item} there", "en", "s1", 9, 1, "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept[0] == set(range(60)) | set(range(100, 105)) | {202}
    assert kept[1] == set(range(60)) | {202} and kept[2] == set(range(60))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} <= kept[2] and len({(r["shard"], r["slot"]) for r in found}) == len(found)
    assert max(sum(r["doc_id"] == i for r in found) for i in range(60)) <= 3


def test_empty_and_unlabelled_tables(spark, tmp_path):
    # Made-up rows without any language: nothing can be told apart, so all texts with letters stay.
    rows = [(i, f"words of text number {i} " * 9, None, "s", 1, 1, "x") for i in range(6)] + [(9, None, None, None, None, None, None)]
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/a/benchmark.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/b/benchmark.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/a/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{tmp_path}/a").collect()} <= set(range(6))
    first = corpus_pipeline.STAGES[0][1](spark, spark.read.parquet(f"{tmp_path}/a/documents.parquet"), str(tmp_path))
    assert first.count() == 6
    assert corpus_pipeline.run(spark, f"{tmp_path}/b").count() == 0
