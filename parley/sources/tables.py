"""Readers for chat tables, raw line tables, term lists and run logs.

All readers are lazy scans: Catalyst prunes the columns a job does not use and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parley.functions.terms import collect_terms
from parley.functions.text import decode_line, trim_edge_controls
from parley.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat as a table: seq, target, msg_id, date_text, flag, user_name, text."""
    return read_table(spark, tables_dir, "chat_messages")


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw chat file lines: line_id, file_name, line (bytes)."""
    return read_table(spark, tables_dir, "chat_lines")


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message-topic records with the columns of Spark's topic source."""
    return read_table(spark, tables_dir, "chat_topic")


# --- term lists ---------------------------------------------------------------


def scan_terms(terms_table: DataFrame) -> DataFrame:
    """The term file verbatim: one row per line, nothing trimmed or dropped."""
    return terms_table.select(F.col("term").cast("string").alias("term"))


def scan_terms_normalized(terms_table: DataFrame) -> DataFrame:
    """Terms as the file job loads them: edges trimmed of U+0000-U+0020, deduplicated.

    An all-blank line becomes the empty term and is kept; case variants stay
    distinct.
    """
    return terms_table.select(trim_edge_controls("term").alias("term")).distinct()


def load_terms(spark: SparkSession, tables_dir: str, normalized: bool = True) -> list[str]:
    """The term list of ``ban_terms`` as Python strings, size checked.

    Normalised lists are trimmed on the executors and deduplicated here, in
    file order, so loading is a single small job with no shuffle.
    """
    return _load(read_table(spark, tables_dir, "ban_terms"), normalized)


def load_terms_file(spark: SparkSession, path: str, normalized: bool = True) -> list[str]:
    """The term list of a text file with one term per line."""
    table = spark.read.option("lineSep", "\n").text(path).select(
        decode_line(F.col("value").cast("binary")).alias("term")
    )
    return _load(table, normalized)


def _load(table: DataFrame, normalized: bool) -> list[str]:
    if not normalized:
        return collect_terms(scan_terms(table))
    trimmed = collect_terms(table.select(trim_edge_controls("term").alias("term")))
    return list(dict.fromkeys(trimmed))


def read_term_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "term_versions")
