"""Readers for chat files: raw lines numbered in file order, and quote-aware CSV.

Spark reads a text or CSV file in splits, and ``monotonically_increasing_id``
alone does not follow file order across them. Rows of one split are read in
order, one split after another within a task, so each row's place in its
split is its id minus the split's least id. A small table of splits (one row
per ``_metadata.file_path`` and ``file_block_start``) gives each split its
starting position by a running sum in file order; joining it back numbers
every line without moving the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from parley.schema import CHAT_SCHEMA
from parley.session import cut_lineage


def number_in_file_order(df: DataFrame, name: str = "line_id") -> DataFrame:
    """Add a 0-based position: files in path order, rows in file order.

    ``df`` must come straight from a file source (it needs ``_metadata``).
    The rows with their ids are checkpointed once so both passes see the same
    ids.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    tagged = cut_lineage(tagged)
    splits = tagged.groupBy("_path", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id")
    )
    earlier = Window.orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    bases = splits.select(
        "_path", "_start", "_first_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base")
    )
    numbered = tagged.join(bases, ["_path", "_start"]).withColumn(
        name, (F.col("_base") + F.col("_row_id") - F.col("_first_id")).cast("bigint")
    )
    return numbered.drop("_path", "_start", "_row_id", "_first_id", "_base")


def read_lines_numbered(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files as (line_id, file_name, line bytes), like a line table.

    Lines are split at LF only, so a CR before it stays for the repair step,
    and the bytes are kept as read, invalid UTF-8 included.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = raw.select(F.col("value").cast("binary").alias("line"), F.col("_metadata"))
    numbered = number_in_file_order(
        lines.select("line", F.col("_metadata.file_name").alias("file_name"), "_metadata")
    )
    return numbered.select("line_id", "file_name", "line")


def read_chat_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Chat CSV files read quote-aware with the six-column schema, seq in file order.

    Doubled quotes inside quoted fields are undone. Spark's CSV reader turns an
    empty field into null; the text columns are given back as empty strings,
    so a field missing from a short row also reads as empty. The exact,
    quarantining read of raw lines is ``operators.lines.scan_chat_csv`` over
    ``read_lines_numbered``. With ``header`` the first line of each file is
    skipped.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHAT_SCHEMA.fields if f.name != "seq")
    rows = spark.read.csv(
        path, schema=schema, header=header, escape='"', mode="PERMISSIVE", multiLine=False
    )
    numbered = number_in_file_order(rows.select("*", "_metadata"), "seq")
    text_cols = {"date_text", "flag", "user_name", "text"}
    return numbered.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if f.name in text_cols else F.col(f.name)
            for f in CHAT_SCHEMA.fields
        ]
    )
