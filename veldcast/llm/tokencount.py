"""Token counts of whole documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.llm import corpus
from veldcast.llm.encoding import encoder

CONTEXT_TOKENS = 512


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is a byte-level BPE ``tokenizer.json`` that executors can
    read.  Huge texts are encoded in overlapping chunks.  A null text counts
    as empty and has no tokens; each input row gives one row, repeated
    ``doc_id`` included; other columns are ignored.
    """

    @F.pandas_udf("long")
    def tokens(text: pd.Series) -> pd.Series:
        encode = encoder(tokenizer).encode
        return pd.Series([len(encode(t)) for t in text], dtype="int64")

    counted = corpus.texts(docs).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), tokens("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table."""
    return count_tokens(corpus.documents(spark, data_dir), corpus.tokenizer_file("byte_bpe_50k.json"))
