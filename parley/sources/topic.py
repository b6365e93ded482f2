"""Message-topic sources, batch and streaming.

With a broker, records come from Spark's topic connector (``format("kafka")``,
which must be on the classpath). Without one, the same columns are read from
Parquet files laid out like the connector's output: key, value, topic,
partition, offset, timestamp, timestampType.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from parley.functions.text import decode_utf8
from parley.schema import TOPIC_SCHEMA

# Arrival order of topic records: broker time, then partition, then offset.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


# Input taken per micro-batch. Bounding the batch bounds what one author's
# group holds in the ban-state function, however far behind the stream is.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 5_000_000
DEFAULT_MAX_BYTES_PER_TRIGGER = str(1 << 30)  # 1 GiB


def bounded_reader(spark: SparkSession, schema, max_files_per_trigger: int | None = None):
    """A Parquet stream reader taking at most ``DEFAULT_MAX_BYTES_PER_TRIGGER`` per batch.

    With ``max_files_per_trigger`` the batch is bounded by file count instead
    (the two bounds cannot be combined).
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", DEFAULT_MAX_BYTES_PER_TRIGGER)


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    max_offsets_per_trigger: int = DEFAULT_MAX_OFFSETS_PER_TRIGGER,
) -> DataFrame:
    """A streaming subscription to a broker topic.

    ``starting`` is "latest" for a consumer that joins at the log's end or
    "earliest" to replay the topic from its first record.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    return reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger)).load()


def read_topic_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, with_seq: bool = False) -> DataFrame:
    """Topic-shaped Parquet files in a folder, read as a stream in arrival order of files.

    ``with_seq`` adds the ``seq`` that ``publish_messages`` stores beside each record.
    """
    schema = T.StructType([*TOPIC_SCHEMA.fields, *[T.StructField("seq", T.LongType())] * with_seq])
    return bounded_reader(spark, schema, max_files_per_trigger).load(path)


def from_latest(records: DataFrame, start_at) -> DataFrame:
    """Records a subscriber that joined at ``start_at`` receives: later broker time only."""
    return records.where(F.col("timestamp") > F.lit(start_at).cast("timestamp"))


def as_strings(records: DataFrame) -> DataFrame:
    """partition, offset, timestamp, key and value, with key and value decoded as UTF-8."""
    return records.select(
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )
