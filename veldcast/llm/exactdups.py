"""Exact deduplication as a stateful stream.

Texts are reduced to digests; a stream over the digests keeps, per digest
and without expiry, the document that stays, where its content lies and how
many rows carry it.  The state lives in RocksDB on disk, so it may outgrow
memory, and a state folder that is used again makes new files meet all
earlier ones.  Every hit is then confirmed by comparing the full bytes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.llm import corpus
from veldcast.session import new_run_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, the digest of its normalised text and the file that holds it."""
    return corpus.texts(docs).select(
        "doc_id", F.sha2(normalised(F.col("text")), 256).alias("digest"), F.input_file_name().alias("located_in")
    )


def remember(spark: SparkSession, fingerprint_dir: str, state_dir: str) -> DataFrame:
    """Stream the fingerprint files not seen yet into the state; return all of the state.

    One row per digest: ``digest``, ``keep_id`` (the largest doc_id),
    ``located_in`` (where that document's content lies) and ``group_size``.
    """
    session = spark.newSession()  # the state settings stay out of the caller's session
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # no megabytes for each small store
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    schema = spark.read.parquet(fingerprint_dir).schema
    groups = (
        session.readStream.schema(schema)
        .parquet(fingerprint_dir)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "located_in")).alias("keeper"), F.count("*").alias("group_size"))
    )
    stream = groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir)
    stream.trigger(availableNow=True).start().awaitTermination()
    state = spark.read.format("statestore").load(state_dir)
    keeper, size = (F.col("value").getField(name) for name in state.schema["value"].dataType.names)
    return state.select(
        F.col("key.digest").alias("digest"),
        keeper.getField("doc_id").alias("keep_id"),
        keeper.getField("located_in").alias("located_in"),
        size.alias("group_size"),
    )


def differing_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """The ``doc_id`` of hits whose normalised bytes are not those of their ``keep_id``."""
    texts = corpus.texts(docs).alias("texts")  # both joins read the same shuffle of it
    keepers = hits.select("keep_id").distinct().join(texts, F.col("keep_id") == F.col("texts.doc_id"))
    ours = hits.select(F.col("doc_id").alias("hit_id"), "keep_id").join(texts, F.col("hit_id") == F.col("texts.doc_id"))
    both = ours.select("hit_id", "keep_id", "text").join(keepers.select("keep_id", F.col("text").alias("kept_text")), "keep_id")
    return both.filter(normalised(F.col("text")) != normalised(F.col("kept_text"))).select(F.col("hit_id").alias("doc_id")).distinct()


def exact_duplicates(docs: DataFrame, state_dir: str | None = None) -> DataFrame:
    """For every row, the document that stays for its text.

    Texts are equal when identical after lower-casing A-Z; a null text is
    empty.  Of equal texts the row with the largest ``doc_id`` stays; rows
    that repeat both its id and its text stay with it.  A hit whose bytes
    differ in spite of an equal digest stays as a group of its own.  Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    fingerprint_dir = new_run_dir(spark, "fingerprints")
    fingerprints(docs).write.parquet(fingerprint_dir)
    groups = remember(spark, fingerprint_dir, state_dir or new_run_dir(spark, "dedup-state"))
    found = spark.read.parquet(fingerprint_dir).drop("located_in").join(groups, "digest")
    hits = found.filter((F.col("group_size") > 1) & (F.col("doc_id") != F.col("keep_id")))
    alone = differing_hits(docs, hits).withColumn("differs", F.lit(True))
    differs = F.col("differs").isNotNull()
    return (
        found.join(alone, "doc_id", "left")
        .withColumn("keep_id", F.when(differs, F.col("doc_id")).otherwise(F.col("keep_id")))
        .select(
            "doc_id",
            "keep_id",
            F.when(differs, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
            "located_in",
        )
    )


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates in the ``documents`` table."""
    return exact_duplicates(corpus.documents(spark, data_dir))
