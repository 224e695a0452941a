"""Jobs over the stored text tables. Each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypick.llm.decontaminate import find_leaks
from staypick.llm.license_scan import scan_licenses
from staypick.llm.line_dedup import removed_lines
from staypick.llm.mixing import mix_sources
from staypick.llm.quality import judge_quality
from staypick.llm.simhash import near_duplicates
from staypick.llm.spelling import count_words, group_variants
from staypick.llm.substring_dedup import remove_repeated_passages
from staypick.llm.suffix_dedup import remove_repeated_strings
from staypick.llm.token_files import read_token_ids, write_token_files
from staypick.llm.url_filter import judge_addresses, labelled_by_rules
from staypick.llm.vector_search import nearest_neighbours
from staypick.llm.whitening import whiten
from staypick.session import new_output_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix with source weights 3, 1, 2 takes from every document."""
    return mix_sources(_table(spark, base_dir, "documents"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of words in place."""
    return find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's address. Addresses that a rule decides are the labelled table."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url")
    judged = judge_addresses(pages, labelled_by_rules(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def simhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return judge_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def repeated_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that every document loses to earlier, nearly equal lines."""
    docs = _table(spark, base_dir, "documents")
    return docs.select("doc_id").join(removed_lines(docs), "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), "removed"
    )


def repeated_strings_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier document holds."""
    left = remove_repeated_strings(_table(spark, base_dir, "documents"), length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages that an earlier document holds."""
    left = remove_repeated_passages(_table(spark, base_dir, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_file_report(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Store the token ids of every document, read the files back, and give each document's place and checksum.

    The tokenizer is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR, unless a file is given.
    """
    tokenizer_file = tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    folder = new_output_dir(spark, "token-ids")
    index = write_token_files(_table(spark, base_dir, "documents"), folder, tokenizer_file, end_id=1)
    return read_token_ids(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the eight leading axes of the covariance, one row per vector and axis."""
    rows = whiten(_table(spark, base_dir, "embeddings"), k=8)
    return rows.select("*", F.posexplode("whitened").alias("axis", "value")).select(
        "vec_id",
        (F.col("axis") + 1).cast("int").alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", "axis").alias("explained"),
        "identity_error",
    )


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of six letters or more that occur at least five times, with the more frequent form of each.

    One occurrence in 199 loses a letter first, so that misspellings with known right forms are among them.
    """
    words = count_words(_table(spark, base_dir, "documents"), shortest=6, damage_one_in=199)
    return group_variants(words.filter("n >= 5"), times=5)
