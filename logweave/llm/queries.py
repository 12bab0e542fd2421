"""The corpus operators as queries over a folder of tables: each takes the session and the
folder, applies one operator to a whole table and returns a digest of the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import mixing, quality_rules
from logweave.llm.bpe import TextCodec
from logweave.llm.centroids import centroid_clusters
from logweave.llm.near_duplicates import near_duplicates
from logweave.llm.nearest import nearest_vectors
from logweave.llm.repeated_passages import remove_repeats
from logweave.llm.rule_ensemble import fit_rules, text_features
from logweave.llm.sharding import number_rows, shard_of
from logweave.llm.token_files import read_token_files, write_token_files
from logweave.llm.words import word_count
from logweave.session import fresh_dir
from logweave.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 40


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and hashes of both forms."""
    codec = TextCodec(spark, tokenizer_file())
    encoded = read_table(spark, sf_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard by its id, its place there, and its shard if one were added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1] * SHARDS).alias("shard"),
        shard_of(F.col("doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"),
    )
    numbered = number_rows(placed, "shard", ["doc_id"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix to target weights takes of every document, and the output shards
    that its copies go to."""
    docs = read_table(spark, sf_dir, "documents")
    place = mixing.place_of(F.col("doc_id"), seed=0)
    sized = mixing.materialize(docs.select("doc_id", "source", place.alias("place"), word_count(F.col("text")).alias("size")))
    mixed = mixing.with_plan(sized, mixing.mixing_plan(sized), "source", F.col("place"))
    return mixed.select(
        "row.doc_id", "row.size", "source_size", "target",
        (F.col("row.size") * F.size("shards")).alias("taken"), "shards",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The statistics of every document and whether the quality rules keep it."""
    return quality_rules.with_statistics(read_table(spark, sf_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.failed(quality_rules.BASE_RULES).alias("base_failed"),
        (~quality_rules.failed(quality_rules.RULES)).alias("kept"),
        "mean_word_chars", "symbols_per_word", "exclamations_per_word", "repeated_line_share", "stop_word_share",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document; one document of each group is kept."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document an earlier document already has, and a hash of the rest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and show each one's place and a
    checksum of its tokens."""
    path = fresh_dir(spark, "tokens")
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file())
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _whole_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All finite embeddings as whole numbers, in steps of 1/256."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return read_table(spark, sf_dir, "embeddings").where(F.forall("embedding", finite)).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, in steps of 1/256."""
    vectors = _whole_embeddings(spark, sf_dir)
    return nearest_vectors(vectors, vectors.where("id % 50 = 0"), k=5)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's cluster out of 40, its distance from the centroid and a hash of that."""
    found = centroid_clusters(_whole_embeddings(spark, sf_dir), size=64, starts=40, rounds=5, seed=2)
    components = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(components.cast("binary"), 256).alias("centroid_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with rules learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    rules = fit_rules(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    scored = text_features(docs).select("row.doc_id", rules.score().alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
