"""Streaming moderation jobs.

Every job takes a streaming DataFrame (from a topic, or from files landing in a
folder), an output folder and a checkpoint folder, and returns the started
``StreamingQuery``. Checkpoints hold source offsets and bans, which Spark keeps as
streaming state (``streaming.history``). File sinks commit each micro-batch exactly
once, and ``foreachBatch`` sinks write each batch to a folder named by its id with
overwrite, so a replayed batch rewrites the same rows. Long-running queries trigger
every second, which is also how often progress and state are checkpointed; tests drain
a folder with ``availableNow``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.functions.dates import send_day, sent_at
from parley.functions.payload import checked_payload, payload_text
from parley.functions.render import transcript_line
from parley.functions.terms import contains_any
from parley.functions.text import decode_line, field, naive_fields
from parley.operators.lines import MIN_FIELDS
from parley.operators.ordering import global_positions
from parley.operators.versions import tag_versions, version_spans
from parley.schema import CHAT_SCHEMA, LINES_SCHEMA, VERDICT_BANNED_WORD, VERDICT_OK, VERDICT_USER_BANNED
from parley.sources.topic import ARRIVAL_ORDER, as_strings, bounded_reader
from parley.streaming.history import DEFAULT_TRIGGER, batch_folder, flagged_chat, run_judged, run_with_history


def read_chat_stream(spark, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Chat-table files (Parquet) landing in a folder, as a stream (see ``bounded_reader``)."""
    return bounded_reader(spark, CHAT_SCHEMA, max_files_per_trigger).load(path)


def read_line_stream(spark, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw-line files (Parquet of line_id, file_name, line) landing in a folder, as a stream."""
    return bounded_reader(spark, LINES_SCHEMA, max_files_per_trigger).load(path)


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _to_parquet(
    df: DataFrame, out: str, checkpoint: str, trigger: dict | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer.option("path", out), trigger)


def _foreach_batch(df: DataFrame, fn: Callable, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# --- chat streams -----------------------------------------------------------------


def run_moderation(
    chat: DataFrame, terms: list[str], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Moderate a chat stream into ``out/batch_id=<id>`` (seq, user_name, hit, verdict, route)."""
    return run_judged(flagged_chat(chat, terms), batch_folder(out, "seq", "user_name", "hit", "verdict", "route"), checkpoint, trigger)


def run_late_tolerant(
    chat: DataFrame, terms: list[str], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Judge by arrival only: no watermark, so an old send date never drops a row."""
    write = batch_folder(out, "seq", sent_at("date_text").alias("sent_at"), "verdict")
    return run_judged(flagged_chat(chat, terms, "date_text"), write, checkpoint, trigger)


def run_route(
    chat: DataFrame, terms: list[str], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """One query writes accepted and banned messages, split by route."""
    routed = chat.withColumn("route", route_of_text(terms))
    return _to_parquet(routed, out, checkpoint, trigger, partition_by=["route"])


def route_of_text(terms: list[str]) -> F.Column:
    return F.when(contains_any("text", terms), F.lit("banned")).otherwise(F.lit("accepted"))


def run_transcript(
    chat: DataFrame, terms: list[str], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write transcript lines per micro-batch: text files in seq order, plus a keyed table."""

    def write(judged: DataFrame, batch_id: int) -> None:
        lines = judged.select("seq", transcript_line("verdict", "date_text", "user_name", "text").alias("line"))
        lines.persist()
        try:
            lines.orderBy("seq").select("line").write.mode("overwrite").text(f"{out}/text/batch_id={batch_id}")
            lines.write.mode("overwrite").parquet(f"{out}/keyed/batch_id={batch_id}")
        finally:
            lines.unpersist()

    return run_judged(flagged_chat(chat, terms, "date_text", "text"), write, checkpoint, trigger)


def run_callback(
    chat: DataFrame,
    terms: list[str],
    callback: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hand every moderated micro-batch (seq, user_name, hit, verdict, route) to ``callback``.

    Delivery is at least once: after a failure a batch can be handed over
    again with the same id, so ``callback`` must be idempotent on it.
    """
    def hand_over(judged: DataFrame, batch_id: int) -> None:
        callback(judged.select("seq", "user_name", "hit", "verdict", "route"), batch_id)

    return run_judged(flagged_chat(chat, terms), hand_over, checkpoint, trigger)


def keyed_store(store: str) -> Callable[[DataFrame, int], None]:
    """A callback that stores each batch's rows under its id; a redelivery overwrites them."""
    return batch_folder(store, "seq", "verdict")


def run_ban_table_upsert(
    chat: DataFrame, terms: list[str], table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a ban table (user_name, first_hit_seq) current from a chat stream.

    An author is banned once, by one message, so each batch adds the authors whose first
    offence it holds and no row ever changes. Messages without a term cannot change the
    table, so only offending ones are joined to the state, which holds offenders alone.
    """
    def add_bans(judged: DataFrame, batch_id: int) -> None:
        bans = judged.where(F.col("verdict") == VERDICT_BANNED_WORD)
        batch_folder(table, "user_name", F.col("seq").alias("first_hit_seq"))(bans, batch_id)

    return run_judged(flagged_chat(chat, terms).where("hit"), add_bans, checkpoint, trigger)


def run_user_report(chat: DataFrame, terms: list[str], out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a running summary per author; ``user_report`` reads it.

    Each batch stores the totals so far of the authors it holds, taken from the state. The
    number of messages shown before a ban is settled by the batch that holds the ban: it is
    what the author wrote so far less what follows from the offending message on.
    """
    def summarise(judged: DataFrame, batch_id: int) -> None:
        blocked = F.count(F.when(F.col("verdict") != VERDICT_OK, 1))
        authors = judged.groupBy("user_name").agg(
            F.max("n_messages").alias("n_messages"), F.max("n_hits").alias("n_hits"), F.min("first_hit").alias("first_hit_seq"),
            F.when(F.max(F.col("verdict") == VERDICT_BANNED_WORD), F.max("n_messages") - blocked).alias("n_ok"))
        batch_folder(out, "*")(authors, batch_id)

    return run_judged(flagged_chat(chat, terms), summarise, checkpoint, trigger, n_messages=F.count("*"), n_hits=F.count(F.when(F.col("hit"), 1)))


def user_report(spark, out: str) -> DataFrame:
    """user_name, n_messages, n_hits, n_ok, n_user_banned, first_hit_seq: the summary after the last batch."""
    # totals only grow, so the greatest ones are the latest
    latest = spark.read.parquet(out).groupBy("user_name").agg(
        F.max("n_messages").alias("n_messages"), F.max("n_hits").alias("n_hits"), F.max("n_ok").alias("n_ok"), F.min("first_hit_seq").alias("first_hit_seq"))
    n_ok = F.when(F.col("first_hit_seq").isNull(), F.col("n_messages")).otherwise(F.col("n_ok"))
    blocked = F.when(F.col("first_hit_seq").isNull(), 0).otherwise(F.col("n_messages") - n_ok - 1).cast("long")
    return latest.select("user_name", "n_messages", "n_hits", n_ok.alias("n_ok"), blocked.alias("n_user_banned"), "first_hit_seq")


def run_verdict_counts(
    chat: DataFrame, terms: list[str], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running verdict counts for a dashboard.

    Each batch's counts are stored under its id (a replay overwrites them);
    the dashboard figure is their sum, see ``verdict_totals``.
    """

    def count(judged: DataFrame, batch_id: int) -> None:
        counts = judged.groupBy("verdict").agg(F.count(F.lit(1)).alias("n_messages"))
        counts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return run_judged(flagged_chat(chat, terms), count, checkpoint, trigger)


# How many of the most active authors the hot-author report adds up.
HOT_AUTHORS = 10


def run_hot_author_share(
    chat: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, top: int = HOT_AUTHORS
) -> StreamingQuery:
    """Per micro-batch: how much of it the most active authors wrote.

    Writes batch_id, min_seq, max_seq, n_messages, n_authors (null is one
    author), top_author_share (the busiest author's share of the batch) and
    top_share (the ``top`` busiest authors' share). Counting is one
    map-side-combined aggregation; only the ``top`` largest counts are ranked,
    and only two summary rows reach the driver.
    """
    schema = (
        "batch_id bigint, min_seq bigint, max_seq bigint, n_messages bigint, n_authors bigint, "
        "top_author_share double, top_share double"
    )

    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        per_author = batch.groupBy("user_name").agg(
            F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")
        ).persist()
        try:
            t = per_author.agg(
                F.sum("n").alias("n_messages"),
                F.count(F.lit(1)).alias("n_authors"),
                F.max("n").alias("top_n"),
                F.min("lo").alias("min_seq"),
                F.max("hi").alias("max_seq"),
            ).first()
            top_sum = per_author.orderBy(F.col("n").desc()).limit(top).agg(F.sum("n")).first()[0]
        finally:
            per_author.unpersist()
        total = t["n_messages"] or 0
        row = (
            batch_id,
            t["min_seq"],
            t["max_seq"],
            total,
            t["n_authors"],
            (t["top_n"] / total) if total else None,
            (top_sum / total) if total else None,
        )
        spark.createDataFrame([row], schema).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _foreach_batch(chat, report, checkpoint, trigger)


def verdict_totals(spark, out: str) -> DataFrame:
    """verdict, n_messages summed over all stored batches."""
    return spark.read.parquet(out).groupBy("verdict").agg(F.sum("n_messages").cast("bigint").alias("n_messages"))


def run_term_list_updates(
    chat: DataFrame, versions: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Moderate under versioned term lists; bans are kept per author and version.

    A ban therefore ends when the version changes. Each batch writes
    ``out/batch_id=<id>`` with seq, version and verdict.
    """
    tagged = tag_versions(chat.select("seq", "user_name", "text"), version_spans(versions))
    flagged = tagged.select("seq", F.struct("user_name", "version").alias("author"), "version", "hit")
    return run_judged(flagged, batch_folder(out, "seq", "version", "verdict"), checkpoint, trigger, key="author")


def run_file_moderation(
    lines: DataFrame, terms: list[str], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """The file job as a stream: naive split, judge, route; bans carried across files.

    Each batch writes ``out/batch_id=<id>/route=<route>`` with line_id, line and
    verdict; the author is field 5 and the text field 6 of each kept line.
    """
    # split in a column of its own, so that author and text do not split the line again
    split = lines.select("line_id", decode_line("line").alias("line")).withColumn("fields", naive_fields("line"))
    flagged = split.where(F.size("fields") >= MIN_FIELDS).select(
        F.col("line_id").alias("seq"), field("fields", 5).alias("user_name"), contains_any(field("fields", 6), terms).alias("hit"), "line")

    def write(judged: DataFrame, batch_id: int) -> None:
        rows = judged.select(F.col("seq").alias("line_id"), "line", "verdict", "route")
        rows.write.mode("overwrite").partitionBy("route").parquet(f"{out}/batch_id={batch_id}")

    return run_judged(flagged, write, checkpoint, trigger)


# --- topic streams ---------------------------------------------------------------------


def _valid_topic_rows(records: DataFrame, terms: list[str], *extra: str) -> DataFrame:
    """Valid records as (partition, offset, arrival struct, date, user, text, hit) and ``extra`` columns."""
    p = records.withColumn("p", checked_payload("value"))
    valid = p.where(F.col("p.reason").isNull())
    return valid.select(
        "partition",
        "offset",
        F.struct(*[F.col(c) for c in ARRIVAL_ORDER]).alias("_arrival"),
        F.col("p.date").alias("date_text"),
        F.col("p.user").alias("user_name"),
        F.col("p.text").alias("text"),
        *extra,
    ).withColumn("hit", contains_any("text", terms))


def run_topic_moderation(
    records: DataFrame, terms: list[str], out: str, checkpoint: str, trigger: dict | None = None, extra: Sequence[str] = (), printed: bool = False
) -> StreamingQuery:
    """Decode topic records, judge valid ones with bans kept across batches, print transcript lines.

    Each batch writes ``out/batch_id=<id>`` with partition, offset, user_name,
    verdict, line and ``extra`` columns of the records. Records are ordered by (timestamp,
    partition, offset). With ``printed``, the lines of each batch also go to the console.
    """
    line = transcript_line("verdict", "date_text", "user_name", "text").alias("line")
    store = batch_folder(out, "partition", "offset", "user_name", "verdict", line, *extra)

    def write(judged: DataFrame, batch_id: int) -> None:
        store(judged, batch_id)
        if printed:
            for row in judged.orderBy("_arrival").select(line).toLocalIterator():
                print(row.line, flush=True)

    return run_judged(_valid_topic_rows(records, terms, *extra), write, checkpoint, trigger, order="_arrival")


def run_seeded_topic_moderation(
    records: DataFrame, terms: list[str], banned: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Judge a live topic with bans from an archive in force from its first record on.

    ``banned`` is a stored ban table; it must be the same after a restart. Each batch writes
    ``out/batch_id=<id>`` with partition, offset, user_name, banned_in_archive and verdict.
    """
    archived = banned.select("user_name").distinct().select(F.col("user_name").alias("_archived"), F.lit(True).alias("banned_in_archive"))

    def write(judged: DataFrame, batch_id: int) -> None:
        rows = judged.join(archived, judged["user_name"].eqNullSafe(archived["_archived"]), "left")
        rows = rows.withColumn("banned_in_archive", F.coalesce("banned_in_archive", F.lit(False)))
        verdict = F.when(F.col("banned_in_archive"), VERDICT_USER_BANNED).otherwise(F.col("verdict")).alias("verdict")
        batch_folder(out, "partition", "offset", "user_name", "banned_in_archive", verdict)(rows, batch_id)

    return run_judged(_valid_topic_rows(records, terms), write, checkpoint, trigger, order="_arrival")


# So many offsets of each partition are written together, if of one day, when a topic is archived.
ARCHIVE_BLOCK = 10_000


def run_archive(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land a topic in a typed message table without retries, split by the day of sending.

    Each batch writes ``out/messages/batch_id=<id>/day=<day>`` and, with their raw value and
    reason, ``out/rejects/batch_id=<id>``. Of equal payloads the first to arrive is kept;
    the state remembers the digest of each.
    """
    rows = records.select(
        "partition", "offset", F.struct(*ARRIVAL_ORDER).alias("_arrival"), "value", checked_payload("value").alias("p"), F.sha2("value", 256).alias("digest"))
    messages = [
        F.col("p.target").try_cast("int").alias("target"), F.col("p.id").try_cast("bigint").alias("msg_id"), F.col("p.date").alias("date_text"),
        F.col("p.flag").alias("flag"), F.col("p.user").alias("user_name"), F.col("p.text").alias("text")]

    def land(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("p.reason").isNull() & (F.col("_arrival") == F.col("first")))
        kept = kept.select("partition", "offset", *messages, send_day("p.date").alias("day"))
        # few files a day, while a busy day is still written by several tasks
        kept = kept.repartition("day", F.floor(F.col("offset") / ARCHIVE_BLOCK))
        kept.write.mode("overwrite").partitionBy("day").parquet(f"{out}/messages/batch_id={batch_id}")

    def reject(batch: DataFrame, batch_id: int) -> None:
        rejected = batch.where(F.col("p.reason").isNotNull())
        batch_folder(f"{out}/rejects", "partition", "offset", "value", F.col("p.reason").alias("reason"))(rejected, batch_id)

    return run_with_history(rows, "digest", {"first": F.min("_arrival")}, land, checkpoint, trigger, write_plain=reject)


def read_archive(spark, out: str) -> DataFrame:
    """The message table kept by ``run_archive``; a filter on ``day`` reads only that day's files."""
    schema = "partition int, offset bigint, target int, msg_id bigint, date_text string, flag string, user_name string, text string, batch_id bigint, day date"
    columns = ("partition", "offset", "day", "target", "msg_id", "date_text", "flag", "user_name", "text")
    return spark.read.schema(schema).parquet(f"{out}/messages").select(*columns)


def run_quarantine(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Split a topic stream into valid records and rejects with reasons, in one query."""
    p = records.withColumn("p", checked_payload("value"))
    checked = p.select(
        "partition", "offset", "timestamp", "value", F.col("p.reason").alias("reason"),
        F.col("p.user").alias("user_name"), F.col("p.text").alias("text"),
    ).withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))
    return _to_parquet(checked, out, checkpoint, trigger, partition_by=["status"])


def run_subscription(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver records with key and value decoded as UTF-8."""
    return _to_parquet(as_strings(records), out, checkpoint, trigger)


def run_replay_numbering(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Number replayed records by arrival: seq continues from the records of earlier batches.

    Each batch stores how many records there were up to its end. The next one starts
    there, so it reads one row, and a replayed batch gets the same seq.
    """
    def number(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = batch.select(*ARRIVAL_ORDER, payload_text("value").alias("value"))
        ranked = global_positions(decoded, ARRIVAL_ORDER, "pos").persist()
        before = spark.read.parquet(f"{out}/totals/batch_id={batch_id - 1}").first()["n"] if batch_id else 0
        batch_folder(f"{out}/records", (F.col("pos") + before).alias("seq"), "partition", "offset", "value")(ranked, batch_id)
        batch_folder(f"{out}/totals", "n")(spark.range(1).select(F.lit(before + ranked.count()).cast("long").alias("n")), batch_id)
        ranked.unpersist()

    return _foreach_batch(records, number, checkpoint, trigger)


def run_dedupe(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Drop retried records: a non-empty payload seen before, in this or an earlier batch.

    The state holds the first arrival of every SHA-256 digest. Null and empty payloads
    pass. Each batch writes ``out/batch_id=<id>`` (partition, offset).
    """
    rows = records.select("partition", "offset", F.struct(*ARRIVAL_ORDER).alias("_arrival"), F.when(F.length("value") > 0, F.sha2("value", 256)).alias("digest"))

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("digest").isNull() | (F.col("_arrival") == F.col("first")))
        batch_folder(out, "partition", "offset")(kept, batch_id)

    return run_with_history(rows, "digest", {"first": F.min("_arrival")}, keep_first, checkpoint, trigger)
