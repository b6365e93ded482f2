"""Raw CSV line operators: naive and quote-aware splitting, checks, quarantine.

The file job splits every line at each comma, ignoring quotes, and reads the
date, author and text from fields 3, 5 and 6; lines with fewer than six fields
are skipped. A quote-aware read follows CSV rules instead. Both are expressed
as built-in string functions over the decoded line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parley.functions.terms import contains_any
from parley.operators.ordering import global_positions, running_max_before
from parley.functions.text import (
    csv_fields,
    decode_line,
    field,
    naive_fields,
    quotes_balanced,
    unquote,
)

MIN_FIELDS = 6


def scan_chat_lines(lines: DataFrame) -> DataFrame:
    """seq (0-based corpus position), line (repaired text)."""
    text = lines.select("line_id", decode_line("line").alias("line"))
    stats = lines.agg(
        F.min("line_id").alias("lo"), F.max("line_id").alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if stats["n"] == 0 or (stats["lo"] == 0 and stats["hi"] == stats["n"] - 1):
        # line_id is unique, so 0..n-1 means it already is the dense position
        return text.select(F.col("line_id").alias("seq"), "line")
    return global_positions(text, ["line_id"], "seq").select("seq", "line")


def split_fields(lines: DataFrame) -> DataFrame:
    """line_id, n_fields, date_text, user_name, text by the naive comma split."""
    parts = naive_fields(decode_line("line"))
    return lines.select(
        "line_id",
        F.size(parts).cast("int").alias("n_fields"),
        field(parts, 3).alias("date_text"),
        field(parts, 5).alias("user_name"),
        field(parts, 6).alias("text"),
    )


def filter_min_fields(lines: DataFrame) -> DataFrame:
    """line_id, line for lines with at least six naive fields (blank lines dropped)."""
    text = lines.select("line_id", decode_line("line").alias("line"))
    return text.where(F.size(naive_fields("line")) >= MIN_FIELDS)


def line_reject_reason(line) -> F.Column:
    """'blank', 'unbalanced_quotes', 'too_few_fields' (first that applies) or null."""
    col = F.col(line) if isinstance(line, str) else line
    return (
        F.when(col == "", F.lit("blank"))
        .when(~quotes_balanced(col), F.lit("unbalanced_quotes"))
        .when(F.size(csv_fields(col)) < MIN_FIELDS, F.lit("too_few_fields"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every line with its text and ``reason`` (null for a valid line)."""
    text = lines.select("line_id", "file_name", decode_line("line").alias("line"))
    return text.withColumn("reason", line_reject_reason("line"))


def message_columns() -> list[F.Column]:
    """The six typed message columns (and seq) of a quote-aware parse of ``line``."""
    f = csv_fields("line")
    values = [unquote(F.get(f, i)) for i in range(MIN_FIELDS)]
    return [
        F.col("line_id").alias("seq"),
        values[0].try_cast("int").alias("target"),
        values[1].try_cast("bigint").alias("msg_id"),
        values[2].alias("date_text"),
        values[3].alias("flag"),
        values[4].alias("user_name"),
        values[5].alias("text"),
    ]


def parse_csv_messages(checked: DataFrame) -> DataFrame:
    """Typed messages from valid quarantined lines: seq = line_id, six CSV fields."""
    return checked.where(F.col("reason").isNull()).select(*message_columns())


def scan_chat_csv(lines: DataFrame) -> DataFrame:
    """Quote-aware CSV read of raw lines into the six typed message columns."""
    return parse_csv_messages(quarantine_lines(lines))


#: A line that begins with a quoted number and a comma is the first of a message.
FIRST_LINE = r'\A"[0-9]+",'


def split_message_lines(lines: DataFrame) -> DataFrame:
    """seq, last_line_id, line_id, line: the lines of each message whose quoted text spans several.

    A message goes on while a quote is open, up to the next line of its file that begins
    one. ``seq`` and ``last_line_id`` are its first and last line. A first line leaves one
    quote open, so the message ends with the next line that holds an odd number of
    them; only a minimum is needed for each message, and no task holds a file.
    """
    text = lines.select("line_id", F.coalesce("file_name", F.lit("")).alias("file_name"), F.coalesce(decode_line("line"), F.lit("")).alias("line"))
    place = F.struct("file_name", "line_id")
    rows = text.select(
        place.alias("at"), F.col("line").rlike(FIRST_LINE).alias("begins"), (~quotes_balanced("line")).alias("odd"),
        # lines that are whole messages only mark where the ones before them end
        F.when(~(F.col("line").rlike(FIRST_LINE) & quotes_balanced("line")), F.col("line")).alias("line"),
    ).withColumn("first", F.when(F.col("begins"), F.struct("at.*", "odd")))
    placed = running_max_before(rows, "at", "first", "before").where("line is not null")
    placed = placed.withColumn("first", F.coalesce("first", "before")).where("first.odd and first.file_name = at.file_name")
    parts = placed.select(F.col("first.line_id").alias("seq"), "at.line_id", "line", "begins", "odd")
    ends = parts.where("odd and not begins").groupBy("seq").agg(F.min("line_id").alias("last_line_id"))
    return parts.join(ends, "seq").where("line_id <= last_line_id").select("seq", "last_line_id", "line_id", "line")


def join_split_messages(parts: DataFrame) -> DataFrame:
    """One checked line (line_id, last_line_id, line) for each message of at least six fields in ``split_message_lines``."""
    pieces = F.sort_array(F.collect_list(F.struct("line_id", "line")))
    joined = parts.groupBy("seq", "last_line_id").agg(F.array_join(F.transform(pieces, lambda piece: piece["line"]), "\n").alias("line"))
    return joined.where(F.size(csv_fields("line")) >= MIN_FIELDS).withColumnRenamed("seq", "line_id")


def naive_messages(lines: DataFrame) -> DataFrame:
    """Kept lines of the file job: line_id, line, date_text, user_name, text."""
    text = lines.select("line_id", decode_line("line").alias("line"))
    parts = naive_fields("line")
    kept = text.where(F.size(parts) >= MIN_FIELDS)
    return kept.select(
        "line_id",
        "line",
        field(parts, 3).alias("date_text"),
        field(parts, 5).alias("user_name"),
        field(parts, 6).alias("text"),
    )


def split_mismatch_report(lines: DataFrame, terms: list[str]) -> DataFrame:
    """Lines where the naive split and a quote-aware read disagree on a term hit."""
    text = lines.select("line_id", decode_line("line").alias("line"))
    naive = naive_fields("line")
    quoted = csv_fields("line")
    naive_text = F.when(F.size(naive) >= MIN_FIELDS, field(naive, 6))
    quoted_ok = quotes_balanced("line") & (F.size(quoted) >= MIN_FIELDS) & (F.col("line") != "")
    quoted_text = F.when(quoted_ok, unquote(F.get(quoted, 5)))
    both = text.select("line_id", naive_text.alias("n_text"), quoted_text.alias("q_text")).where(
        F.col("n_text").isNotNull() & F.col("q_text").isNotNull()
    )
    out = both.select(
        "line_id",
        contains_any("n_text", terms).alias("naive_hit"),
        contains_any("q_text", terms).alias("quoted_hit"),
    )
    return out.where(F.col("naive_hit") != F.col("quoted_hit"))
