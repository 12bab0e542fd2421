"""Prepare a corpus for training: drop poor documents, keep one of each group of near
duplicates, cut passages that earlier documents have, mix the sources, and encode.

Each stage takes the session, the documents that the stage before kept and the folder of
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.bpe import TextCodec
from logweave.llm.joins import broadcast_if_small
from logweave.llm.mixing import mix_documents
from logweave.llm.near_duplicates import near_duplicates
from logweave.llm.quality_rules import good_documents
from logweave.llm.queries import tokenizer_file
from logweave.llm.repeated_passages import remove_repeats
from logweave.session import fresh_dir
from logweave.sources.tables import read_table

#: Documents count as near duplicates from this similarity on, in percent.
SIMILAR = 80


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that any quality rule rejects go; a null text counts as empty and goes too."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group stays."""
    dropped = near_duplicates(docs, percent=SIMILAR).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A text without repeats stays as it is; ``n_chars`` follows the text."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return remove_repeats(docs).select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document occurs as often as the mix takes it."""
    return mix_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids, and whether they decode to the text."""
    codec = TextCodec(spark, tokenizer_file())
    encoded = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"), codec.encode(F.col("text")).alias("token_ids"))
    return encoded.select(
        "doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (codec.decode(F.col("token_ids")) == F.col("text")).alias("exact"),
    )


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
