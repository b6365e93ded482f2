"""Jobs over raw CSV file lines (``chat_lines``): the file job and the loaders.

A raw line is decoded as UTF-8 (each maximal invalid subpart becomes U+FFFD)
with one trailing CR removed before any splitting.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from parley.functions.render import transcript_line
from parley.functions.terms import contains_any
from parley.functions.text import decode_line, naive_fields
from parley.operators import bans, lines as line_ops
from parley.operators.matching import route_of
from parley.schema import MESSAGE_COLUMNS
from parley.session import cut_lineage, new_run_dir
from parley.sinks.files import guard_not_input, read_written, write_ordered_text, write_routes
from parley.sources.files import read_lines_numbered
from parley.sources.tables import load_terms, load_terms_file, read_lines


def scan_chat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, line: every raw line, repaired, numbered in corpus order."""
    return line_ops.scan_chat_lines(read_lines(spark, tables_dir))


def scan_chat_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote-aware CSV read into seq and the six typed message columns."""
    return line_ops.scan_chat_csv(read_lines(spark, tables_dir))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, n_fields, date_text, user_name, text by the file job's naive split."""
    return line_ops.split_fields(read_lines(spark, tables_dir))


def filter_min_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, line of lines with at least six naive fields."""
    return line_ops.filter_min_fields(read_lines(spark, tables_dir))


def split_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, naive_hit, quoted_hit where the two reads disagree."""
    return line_ops.split_mismatch_report(read_lines(spark, tables_dir), load_terms(spark, tables_dir))


def _with_status(checked: DataFrame) -> DataFrame:
    status = F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    return checked.select("line_id", "file_name", "line", "reason", *line_ops.message_columns()).withColumn("status", status)


def write_checked(checked: DataFrame, out: str) -> DataFrame:
    """One pass writes loaded messages and rejected lines, as ``status=loaded`` and ``status=rejected``; returns both."""
    rows = _with_status(checked)
    rows.write.mode("overwrite").partitionBy("status").parquet(out)
    return read_written(checked.sparkSession, out, rows)


def load_chat_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw CSV lines into a typed message table, quarantining bad lines.

    Writes ``checked/status=loaded`` (the typed message table) and
    ``checked/status=rejected`` (each rejected line with its reason) under
    ``out_dir`` in one pass, overwriting on re-run, and returns the loaded
    table.
    """
    out = out_dir or new_run_dir(spark, "load_chat_table")
    checked = line_ops.quarantine_lines(read_lines(spark, tables_dir))
    loaded = write_checked(checked, f"{out}/checked").where("status = 'loaded'")
    messages = loaded.select("seq", "target", "msg_id", "date_text", "flag", "user_name", "text")
    return messages


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """line_id, file_name, reason for every line; writes loaded and rejected lines."""
    out = out_dir or new_run_dir(spark, "quarantine_bad_lines")
    checked = line_ops.quarantine_lines(read_lines(spark, tables_dir))
    return write_checked(checked, f"{out}/checked").select("line_id", "file_name", "reason")


def recover_split_messages(spark: SparkSession, lines: DataFrame, checked_path: str, out_path: str) -> DataFrame:
    """Put messages that span several lines back together in a loaded chat table.

    ``checked_path`` is a table that ``load_chat_table`` or this function wrote; the mended
    one is written to ``out_path``. A message takes the place of all rows of its lines, loaded
    or rejected, so that mending a table again changes nothing. Returns the messages.
    """
    guard_not_input(spark, [out_path], checked_path)
    parts = cut_lineage(line_ops.split_message_lines(lines))
    whole = cut_lineage(line_ops.join_split_messages(parts))
    mended = whole.join(lines.select("line_id", "file_name"), "line_id").withColumn("reason", F.lit(None).cast("string"))
    used = parts.join(whole.select(F.col("line_id").alias("seq")), "seq", "left_semi").select("line_id")
    checked = spark.read.parquet(checked_path)
    table = checked.join(used, "line_id", "left_anti").unionByName(_with_status(mended))
    table.write.mode("overwrite").partitionBy("status").parquet(out_path)
    return whole.select("last_line_id", *line_ops.message_columns()).select("seq", "last_line_id", *MESSAGE_COLUMNS)


def recover_split_messages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw lines, then mend the messages that span several of them: ``checked`` and ``mended`` under ``out_dir``."""
    out = out_dir or new_run_dir(spark, "recover_split_messages_job")
    lines = read_lines(spark, tables_dir)
    write_checked(line_ops.quarantine_lines(lines), f"{out}/checked")
    return recover_split_messages(spark, lines, f"{out}/checked", f"{out}/mended")


def flag_lines(lines: DataFrame, terms: list[str]) -> DataFrame:
    """Kept lines of the file job with their naive fields and ``hit``."""
    return line_ops.naive_messages(lines).withColumn("hit", contains_any("text", terms))


def judge_flagged_lines(flagged: DataFrame) -> DataFrame:
    """Verdict, route and transcript line of flagged kept lines, in line_id order per author."""
    judged = bans.judge(flagged, order="line_id").withColumn("route", route_of("hit"))
    return judged.withColumn(
        "transcript", transcript_line("verdict", "date_text", "user_name", "text")
    ).select("line_id", "line", "date_text", "user_name", "text", "hit", "verdict", "route", "transcript")


def judge_lines(lines: DataFrame, terms: list[str]) -> DataFrame:
    """The file job's judgement of kept lines: naive fields, hit, verdict, route, transcript."""
    return judge_flagged_lines(flag_lines(lines, terms))


def file_moderation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The file job over the ``chat_lines`` table: split naively, judge, route, print.

    The judged lines are written once as a table; the accepted and banned line
    files (one partitioned write) and the transcript (in line_id order) are
    produced from that table, so the input is read and judged a single time.
    """
    out = out_dir or new_run_dir(spark, "file_moderation_job")
    return _file_job(spark, read_lines(spark, tables_dir), load_terms(spark, tables_dir), out)


def file_moderation_files(spark: SparkSession, chat_path: str, terms_path: str, out_dir: str) -> DataFrame:
    """The file job over CSV files and a term file with one term per line."""
    guard_not_input(spark, [f"{out_dir}/{part}" for part in ("judged", "routes", "transcript")], chat_path, terms_path)
    lines = read_lines_numbered(spark, chat_path)
    return _file_job(spark, lines, load_terms_file(spark, terms_path), out_dir)


def _file_job(spark: SparkSession, lines: DataFrame, terms: list[str], out: str) -> DataFrame:
    # The parsed lines feed both the ban table and the verdicts; keeping them
    # for the one write parses each raw line once.
    flagged = flag_lines(lines, terms).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judge_flagged_lines(flagged).write.mode("overwrite").parquet(f"{out}/judged")
    finally:
        flagged.unpersist()
    table = spark.read.parquet(f"{out}/judged")
    write_routes(table, f"{out}/routes")
    write_ordered_text(table, "line_id", "transcript", f"{out}/transcript")
    return table


def file_job_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: n_lines, n_dropped (under six fields), n_accepted, n_banned."""
    terms = load_terms(spark, tables_dir)
    lines = read_lines(spark, tables_dir)
    parts = naive_fields(decode_line("line"))
    kept = F.size(parts) >= line_ops.MIN_FIELDS
    hit = contains_any(F.get(parts, 5), terms)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~kept, 1)).alias("n_dropped"),
        F.count(F.when(kept & ~hit, 1)).alias("n_accepted"),
        F.count(F.when(kept & hit, 1)).alias("n_banned"),
    )


def repair_utf8(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """line_id, file_name, line_text; writes the repaired corpus in line_id order to a new path."""
    out = out_dir or new_run_dir(spark, "repair_utf8")
    repaired = read_lines(spark, tables_dir).select(
        "line_id", "file_name", decode_line("line").alias("line_text")
    )
    repaired.write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_ordered_text(table, "line_id", "line_text", f"{out}/corpus")
    return table


def repair_utf8_files(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Rewrite text files as valid UTF-8 with one trailing CR per line removed, into ``dst``."""
    guard_not_input(spark, [f"{dst}/table", f"{dst}/corpus"], src)
    repaired = read_lines_numbered(spark, src).select(
        "line_id", "file_name", decode_line("line").alias("line_text")
    )
    repaired.write.mode("overwrite").parquet(f"{dst}/table")
    table = spark.read.parquet(f"{dst}/table")
    write_ordered_text(table, "line_id", "line_text", f"{dst}/corpus")
    return table
