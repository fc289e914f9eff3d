"""Each corpus operator applied to a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import bin_packing, divergence, exact_dedup, main_text, mixing, near_dedup, packing, quality, repeats, token_counts, token_files, toxicity
from roadlens.workspace import new_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the token files, with a checksum of its ids as read back."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    back = token_files.read_token_files(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    groups = exact_dedup.duplicate_groups(_table(spark, root, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 percent or more."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    groups = near_dedup.near_duplicates(rows, words=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept", "group_size")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in the interleaved corpus."""
    docs = _table(spark, root, "documents").select("doc_id", "source", F.length("text").alias("chars"))
    return mixing.mixed(docs, size=F.col("chars")).drop("chars")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and repetition counts of each document, and whether it passes the quality rules."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.quality_verdicts(docs).select("doc_id", *counts, "base_failed", "kept", "distance")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each web page."""
    return main_text.page_texts(_table(spark, root, "pages"))


def text_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without strings of 100 bytes that occur earlier in the corpus."""
    cut = repeats.without_repeats(_table(spark, root, "documents"))
    removed = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("lengths").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.packed_sequences(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def best_fit_documents(spark: SparkSession, root: str) -> DataFrame:
    """Whole documents in as few sequences of 2048 tokens as they fit, with a checksum of each piece's ids."""
    pieces = bin_packing.best_fit_sequences(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_word_audit(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their words, and in which."""
    return divergence.source_divergence(_table(spark, root, "documents"))


def held_out() -> Column:
    """One row in five, by its id, is kept from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, from labels of four fifths of the ids."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit(docs, _table(spark, root, "labels").filter(~held_out()))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
