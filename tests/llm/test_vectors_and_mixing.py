"""Nearest neighbours against brute force, source shares against their targets, and the pipeline's stages."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import lsh_forest, mixing


def test_neighbours_are_found(spark):
    vectors = np.random.default_rng(0).standard_normal((1500, 16)).astype(np.float32)
    vectors[7] = vectors[9] = vectors[5]  # ties
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None] * 8), (2100, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    found = lsh_forest.nearest_neighbours(table, table.where("vec_id % 100 = 0 OR vec_id = 5")).collect()
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(got) == {*range(0, 1500, 100), 5}
    assert [n for n, _ in got[5][:2]] == [7, 9] and got[5][0][1] == 0
    hits = 0
    for query, neighbours in got.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len({n for n, _ in neighbours} & set(np.argsort(distance, kind="stable")[:10].tolist()))
        assert all(abs(score - distance[n]) < 1e-12 for n, score in neighbours)
    assert hits >= 0.9 * 10 * len(got)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in lsh_forest.nearest_neighbours(table, table.where("vec_id = 0")).collect()] == [(0, 1, 3, 1.0)]
    assert lsh_forest.nearest_neighbours(table.limit(0), table).collect() == []


def test_sources_meet_their_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.lit("twelve chars").alias("text"),
        F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, "small").alias("source"),
        F.lit(1).alias("copy"),
    )
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    shares = {s: sum(r.source == s for r in rows) / len(rows) for s in ("big", "small", None)}
    assert abs(shares["big"] - 0.25) < 0.03 and abs(shares["small"] - 0.25) < 0.03 and abs(shares[None] - 0.5) < 0.03
    assert abs(len(rows) - 6000) < 300 and len({(r.doc_id, r.copy) for r in rows}) == len(rows)
    assert [r.doc_id for r in rows] != sorted(r.doc_id for r in rows) and rows == mixed.collect()
    assert mixing.mix_sources(docs.limit(0), weights).collect() == []


def test_pipeline_stages_take_effect(spark, scratch_dir):
    # Invented documents; the credential is made up.
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(1, prose), (2, prose), (3, "a quiet note password=abcd1234efgh"), (4, None)]
    rows += [(3, "another text under an id already used"), (3, prose), (None, "no id but a text"), (None, "no id but a text")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
    expected = {(1, prose), (3, "a quiet note [secret]"), (4, None), (3, "another text under an id already used"), (None, "no id but a text")}
    found = [tuple(r)[:2] for r in kept.collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert corpus_pipeline.run(spark, scratch_dir).columns[-2:] == ["sequence_id", "offset"]
