"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents the stage before it kept and the
folder of tables. ``run`` stores every stage's documents as Parquet in the
shared checkpoint folder, so that a failure repeats one stage at most. Joins
with lists of ids ask for a merge join: such lists grow with the corpus.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import credentials, mixing, packing, simhash, toxicity
from tallyframe.llm.common import checkpoint_folder
from tallyframe.llm.queries import held_out
from tallyframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents not predicted to be toxic; of several with one id, or none, each is judged by its own text."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    toxic = toxicity.toxicity_scores(docs, labels).where("predicted = 1")
    toxic = toxic.select(F.col("doc_id").alias("_toxic_id"), F.col("text_hash").alias("_toxic_text")).hint("merge")
    same = F.col("doc_id").eqNullSafe(F.col("_toxic_id")) & (F.xxhash64("text") == F.col("_toxic_text"))
    return docs.join(toxic, same, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near-duplicates, a document with the smallest id; null ids come last.

    Ids can be null or repeat, so documents go by a hash of id and text. If two
    hashes are ever equal, a copy too many may stay, but no document is lost.
    """
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicate_groups(keyed, shingle_words=3, max_bits=3, id_col="_row_key")
    ids = keyed.select("_row_key", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row_key")).alias("first")
    kept = groups.distinct().join(ids.hint("merge"), "_row_key").groupBy("component_id").agg(first).select("first._row_key")
    return keyed.join(kept.hint("merge"), "_row_key", "left_semi").dropDuplicates(["_row_key", "doc_id", "text"]).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, with a placeholder for each secret in its text."""
    found = credentials.find_secrets(docs)
    changed = F.size("secrets") > 0
    return found.withColumns(
        {"text": F.col("clean_text"), "n_chars": F.when(changed, F.length("clean_text").cast("long")).otherwise(F.col("n_chars"))}
    ).select(*docs.columns)


def weigh_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated and shuffled so that sources count by the square root of their size."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents and their places in sequences of 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source weights", weigh_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed training sequences of the ``documents`` table."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
