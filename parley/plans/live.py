"""The live run: publish chat to a topic, consume it, judge it and print the transcript."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parley.operators.lines import quarantine_lines
from parley.operators.payloads import topic_records
from parley.plans.lines import write_checked
from parley.session import new_run_dir
from parley.sinks.files import publish, write_topic_files
from parley.sources.tables import load_terms, read_lines
from parley.sources.topic import read_topic_files_stream, subscribe
from parley.streaming.jobs import run_topic_moderation


def publish_messages(
    messages: DataFrame, folder: str | None = None, servers: str | None = None, topic: str = "chat", partitions: int | None = None
) -> None:
    """Publish chat rows (seq and the six message columns) to a broker's topic, or to topic-shaped files in ``folder``."""
    if (folder is None) == (servers is None):
        raise ValueError("name either a folder or the servers of a broker")
    records = topic_records(messages, partitions or int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")), topic)
    if servers:
        publish(records, servers, topic)
    else:
        write_topic_files(records, folder)


def publish_lines(lines: DataFrame, rejects: str, **target) -> None:
    """Publish raw chat lines, read with quoted fields; each line and, for bad ones, the reason is kept under ``rejects``."""
    loaded = write_checked(quarantine_lines(lines), rejects).where("status = 'loaded'")
    publish_messages(loaded, **target)


def consume(
    spark: SparkSession, terms: list[str], out: str, checkpoint: str, folder: str | None = None, servers: str | None = None,
    topic: str = "chat", starting: str = "earliest", trigger: dict | None = None, printed: bool = False,
) -> StreamingQuery:
    """Judge a topic as it arrives, store the transcript and print it if asked; bans outlive a restart."""
    if servers:
        return run_topic_moderation(subscribe(spark, servers, topic, starting), terms, out, checkpoint, trigger, printed=printed)
    return run_topic_moderation(read_topic_files_stream(spark, folder, with_seq=True), terms, out, checkpoint, trigger, extra=("seq",), printed=printed)


def produce_and_moderate_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole run over raw chat lines: load, publish, consume from the start, judge and write the transcript.

    Returns seq, user_name, verdict and line of each published message. ``out_dir`` must be
    a new folder; it gets the checked lines, the topic and the transcript.
    """
    out = out_dir or new_run_dir(spark, "produce_and_moderate_job")
    publish_lines(read_lines(spark, tables_dir), f"{out}/checked", folder=f"{out}/topic")
    terms = load_terms(spark, tables_dir, normalized=False)
    query = consume(spark, terms, f"{out}/transcript", f"{out}/checkpoint", folder=f"{out}/topic", trigger={"availableNow": True})
    query.awaitTermination()
    schema = "seq bigint, user_name string, verdict string, line string"
    return spark.read.schema(schema).parquet(f"{out}/transcript")
