"""Corpus queries: each applies one operator to its whole table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.llm import (
    exact_duplicates,
    language_id,
    main_text,
    near_duplicates,
    piece_tokens,
    quality_resampling,
    quality_rules,
    ranked_search,
    source_mixing,
    toxicity,
    web_archives,
)
from syncledger.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    m = "measures."
    return judged.select("row.doc_id", m + "n_words", m + "word_chars", m + "n_symbols", m + "n_dup_lines",
                         m + "n_repeat_words", "base_failed", "kept")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the row that stays of all equal texts, and how many there are."""
    return exact_duplicates.find_duplicates(_table(spark, data_dir, "documents"))[0]


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of sources weighted 5, 2, 1 in turn."""
    return source_mixing.mix(_table(spark, data_dir, "documents")).drop("source")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and the one document of it that stays."""
    return near_duplicates.find_near_duplicates(_table(spark, data_dir, "documents")).drop("content")


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of what they decode to."""
    tokens = piece_tokens.decode(piece_tokens.encode(_table(spark, data_dir, "documents")))
    return tokens.select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each page's payload and record."""
    folder = new_work_dir(spark, "archives")
    web_archives.write_archives(_table(spark, data_dir, "pages"), folder)
    captures = web_archives.payload_sizes(web_archives.read_captures(spark, folder))
    page = lambda c: F.nullif(F.split_part(F.col(c), F.lit(":"), F.lit(3)), F.lit("")).cast("long")
    return captures.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                           page("refers_to").alias("refers_to"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from labelled documents outside the held-out quarter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = toxicity.score(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from documents outside the held-out fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return language_id.identify(_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def resample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of as large a share of all documents as is good among the labelled ones, by likeness to those."""
    labels = _table(spark, data_dir, "labels").filter("quality is not null")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    return quality_resampling.resample(_table(spark, data_dir, "documents"), labels.filter("quality = 1"), share)


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_text.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
