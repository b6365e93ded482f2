"""Writers: routed line files, ordered text, newline-delimited JSON, topics.

Outputs are folders of part files, which a later run of the same job replaces. Jobs
that take both an input and an output path call ``guard_not_input`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def _resolved(spark: SparkSession, path: str) -> list[str]:
    """Full paths that a path or pattern names, in one spelling; links are followed on local disks."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in files.globStatus(path) or []] or [files.makeQualified(path)]
    uris = [p.toUri().normalize() for p in found]
    return [f"file:{jvm.java.io.File(u.getPath()).getCanonicalPath()}" if u.getScheme() == "file" else u.toString().rstrip("/") for u in uris]


def guard_not_input(spark: SparkSession, outputs: list[str], *inputs: str) -> None:
    """Refuse outputs that equal, contain or lie inside an input."""
    for out in (full for path in outputs for full in _resolved(spark, path)):
        for src in (full for path in inputs for full in _resolved(spark, path)):
            if f"{out}/".startswith(f"{src}/") or f"{src}/".startswith(f"{out}/"):
                raise ValueError(f"refusing to write {out}: it overlaps the input {src}")


def read_written(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """Read a folder of Parquet back with the columns written, even if it holds no file because there was no row."""
    return spark.read.schema(written.schema).parquet(path)


def write_routes(tagged: DataFrame, path: str, line_col: str = "line", route_col: str = "route") -> None:
    """Write accepted and banned lines in one pass, as ``route=accepted/`` and ``route=banned/``."""
    (
        tagged.select(F.col(route_col).alias("route"), F.col(line_col).alias("value"))
        .write.mode("overwrite")
        .partitionBy("route")
        .text(path)
    )


def write_ordered_text(df: DataFrame, order_col: str, text_col: str, path: str) -> None:
    """Write one text line per row; part files in name order hold rows in ``order_col`` order.

    The global sort range-partitions the rows, so the work spreads over all
    executors and concatenating the parts in name order gives the full order.
    """
    (
        df.select(order_col, text_col)
        .orderBy(order_col)
        .select(F.col(text_col).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def write_ndjson(df: DataFrame, path: str) -> None:
    """Newline-delimited JSON; null fields are written as JSON null, not omitted."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_topic_files(records: DataFrame, path: str) -> None:
    """Records with topic columns as Parquet, one folder per topic partition."""
    records.write.mode("overwrite").partitionBy("partition").parquet(path)


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """Read back topic-shaped Parquet written by ``write_topic_files``."""
    return spark.read.parquet(path)


def publish(records: DataFrame, servers: str, topic: str) -> None:
    """Send key/value records to a broker topic (needs the topic connector)."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_stream(records: DataFrame, servers: str, topic: str, checkpoint: str, trigger: dict | None = None):
    """Continuously send a stream of key/value records to a broker topic (needs the topic connector)."""
    writer = (
        records.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()
