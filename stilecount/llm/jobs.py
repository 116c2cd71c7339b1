"""Corpus queries, each taking the session and the folder of raw tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stilecount.llm import (
    bpe, host_rules, lexical_search, mixing, page_text, piece_counts, quality_classifier, repeats, sharding, shingle_join, toxicity,
)
from stilecount.llm.store import whole_rows, written
from stilecount.sources.tables import read_table


def ranks_file() -> str:
    """The byte-level BPE rank file of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    rows = page_text.extract(read_table(spark, data_dir, "pages"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the bytes they decode to."""
    ranks = ranks_file()
    return bpe.digests(bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest doc_id."""
    return shingle_join.linked(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept after its own and its source's verdict."""
    rows = host_rules.host_verdicts(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text_hash, score) of every document, learned from the labels whose keys are not held out."""
    keyed = docs.select(F.struct("doc_id", _text_hash().alias("text_hash")).alias("row"), "text")
    rows = written(quality_classifier.features(keyed, "row").select("row.*", "features"), "quality-features")
    seen = labels.where(quality_classifier.fold("doc_id", 3) != 1).select("doc_id", "quality").distinct()
    return quality_classifier.score(rows, quality_classifier.fit(rows.join(seen, "doc_id"), "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality; a third of the keys is held out from learning."""
    return _scored(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", (quality_classifier.fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 200 bytes, and a digest of the rest."""
    rows = repeats.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return piece_counts.count_pieces(read_table(spark, data_dir, "documents"), ranks_file())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic; a fifth of the keys is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    network = toxicity.fit(docs, labels.where(quality_classifier.fold("doc_id", 5) != 0))
    return toxicity.score(docs, network).select(
        "doc_id", (quality_classifier.fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    rows = mixing.mix(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document after a shuffle of all documents into eight written shards."""
    rows = sharding.shuffled_shards(read_table(spark, data_dir, "documents"), shards=8)
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    return rows.select(
        "row.doc_id", sharding.text_bytes("row.text").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject, each judged by its own text."""
    poor = _scored(docs, read_table(spark, data_dir, "labels")).where("score < 0.5")
    rows = whole_rows(docs, key=F.col("doc_id"), own_hash=_text_hash())
    return rows.join(poor, F.col("key").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")), "left_anti").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return shingle_join.without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat elsewhere; a character cut in half becomes U+FFFD."""
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    rows = repeats.without_repeats(docs).select("row.*", text.alias("text")).select(*docs.columns)
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rows


def keep_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target."""
    return mixing.mixed(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, ranks_file())
