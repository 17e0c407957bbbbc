"""Ready queries over a folder of tables, one per corpus operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import circulant, credentials, licenses, lsh_forest, mixing, packing, simhash, token_count, toxicity, whitening
from tallyframe.sources.tables import read_table


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of all ids, by checksum, whose labels no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, up to 3 differing bits."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096, with a checksum of the ids."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources weighted by the square root of their size."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of secrets of each known shape, a digest of where they are, and all spans."""
    found = credentials.find_secrets(read_table(spark, tables_dir, "documents"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    spans = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spans(of("assign", "access", "hex")), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scores = toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest neighbours found for every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return lsh_forest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    counted = token_count.count_tokens(read_table(spark, tables_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 strongest components of all, one row each, scaled to variance 1.

    ``deviation`` is null where it exceeds a long, from tens of millions of vectors on.
    """
    whitened = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    rows = whitened.select("vec_id", "n", "deviation", "identity_error", values)
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "value.whitened", "value.explained", "identity_error",
    )


def minhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and the one to keep of each."""
    return circulant.near_duplicate_groups(read_table(spark, tables_dir, "documents"), min_percent=85, shingle_words=5)
