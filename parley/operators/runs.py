"""Run statistics: broker benchmark logs and timed moderation runs.

Raw benchmark output is parsed with regular expressions into one typed row per
run, and summaries are grouped means over those rows. They are means of
per-run figures (a mean of percentiles, a mean of rates), as the benchmark
reports them, not pooled statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# The sizes the benchmarks run, in records.
STANDARD_SIZES = [1000, 10000, 100000, 1000000, 1600000]

# One finished producer run, e.g.
# "1000 records sent, 4381.19 records/sec (0.42 MB/sec), 15.69 ms avg latency,
#  430.00 ms max latency, 11 ms 50th, 39 ms 95th, 45 ms 99th, 430 ms 99.9th."
_NUM = r"([0-9]+(?:\.[0-9]+)?)"
PRODUCER_RESULT_PATTERN = (
    r"\A([0-9]+) records sent, " + _NUM + r" records/sec \(" + _NUM + r" MB/sec\), "
    + _NUM + r" ms avg latency, " + _NUM + r" ms max latency, "
    + _NUM + r" ms 50th, " + _NUM + r" ms 95th, " + _NUM + r" ms 99th, " + _NUM + r" ms 99\.9th\.\z"
)
# Consumer result lines start with two times such as 2025-03-10 21:49:16:000.
CONSUMER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss:SSS"
_CONSUMER_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}\z"
PERCENTILES = [("p50", "p50_ms"), ("p95", "p95_ms"), ("p99", "p99_ms"), ("p99.9", "p999_ms")]


def standard_size(n: Column) -> Column:
    """The largest standard size not above ``n``; null below the smallest."""
    expr = F.lit(None).cast("bigint")
    for size in STANDARD_SIZES:
        expr = F.when(n >= F.lit(size), F.lit(size).cast("bigint")).otherwise(expr)
    return expr


def parse_producer_perf_log(log_lines: DataFrame) -> DataFrame:
    """One typed row per finished producer run."""
    line = F.col("line")
    rows = log_lines.where(F.col("log_name").endswith("producer.log") & line.rlike(PRODUCER_RESULT_PATTERN))

    def g(i: int, t: str) -> Column:
        return F.regexp_extract(line, PRODUCER_RESULT_PATTERN, i).try_cast(t)

    return rows.select(
        "line_id",
        "log_name",
        g(1, "bigint").alias("n_records"),
        g(2, "double").alias("send_rate"),
        g(3, "double").alias("mb_per_sec"),
        g(4, "double").alias("avg_latency_ms"),
        g(5, "double").alias("max_latency_ms"),
        g(6, "double").alias("p50_ms"),
        g(7, "double").alias("p95_ms"),
        g(8, "double").alias("p99_ms"),
        g(9, "double").alias("p999_ms"),
    )


def _consumer_time(text: Column) -> Column:
    valid = text.rlike(_CONSUMER_TIME_PATTERN) & F.try_to_timestamp(text, F.lit(CONSUMER_TIME_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(CONSUMER_TIME_FORMAT)))


def parse_consumer_perf_log(log_lines: DataFrame) -> DataFrame:
    """One typed row per consumer run, with the standard size it was asked for."""
    parts = F.transform(F.split(F.col("line"), ","), lambda s: F.trim(s))
    staged = log_lines.where(F.col("log_name").endswith("consumer.log")).select(
        "line_id", "log_name", parts.alias("v")
    )
    v = F.col("v")
    typed = staged.where(F.size(v) == 10).select(
        "line_id",
        "log_name",
        _consumer_time(F.get(v, 0)).alias("start_time"),
        _consumer_time(F.get(v, 1)).alias("end_time"),
        F.get(v, 4).try_cast("bigint").alias("n_msg"),
        F.get(v, 2).try_cast("double").alias("mb"),
        F.get(v, 3).try_cast("double").alias("mb_per_sec"),
        F.get(v, 5).try_cast("double").alias("msg_rate"),
        F.get(v, 6).try_cast("bigint").alias("rebalance_ms"),
        F.get(v, 7).try_cast("bigint").alias("fetch_ms"),
        F.get(v, 8).try_cast("double").alias("fetch_mb_per_sec"),
        F.get(v, 9).try_cast("double").alias("fetch_rate"),
    ).where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    return typed.select(
        "line_id",
        "log_name",
        "start_time",
        "end_time",
        standard_size(F.col("n_msg")).alias("n_records"),
        "n_msg",
        "mb",
        "mb_per_sec",
        "msg_rate",
        "rebalance_ms",
        "fetch_ms",
        "fetch_mb_per_sec",
        "fetch_rate",
    )


def mean_fetch_rate_by_size(consumer_runs: DataFrame) -> DataFrame:
    """n_records, n_runs, avg_fetch_rate, avg_rate_with_rebalance (plain means per run)."""
    return (
        consumer_runs.where(F.col("n_records").isNotNull())
        .groupBy("n_records")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.avg("fetch_rate").alias("avg_fetch_rate"),
            F.avg("msg_rate").alias("avg_rate_with_rebalance"),
        )
    )


def mean_latency_by_percentile(producer_runs: DataFrame) -> DataFrame:
    """n_records, percentile, avg_ms: the mean of each reported percentile per size."""
    long = producer_runs.select(
        "n_records",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("percentile"), F.col(c).alias("ms")) for name, c in PERCENTILES])
        ).alias("p"),
    )
    return long.groupBy("n_records", F.col("p.percentile").alias("percentile")).agg(
        F.avg("p.ms").alias("avg_ms")
    )


def ingest_profile(producer_runs: DataFrame) -> DataFrame:
    """Per size: log10 of the size, runs, mean send rate, mean and max latency."""
    return producer_runs.groupBy("n_records").agg(
        F.log10(F.first("n_records").cast("double")).alias("log10_records"),
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("send_rate").alias("send_rate"),
        F.avg("avg_latency_ms").alias("avg_latency_ms"),
        F.avg("max_latency_ms").alias("max_latency_ms"),
    ).select("n_records", "log10_records", "n_runs", "send_rate", "avg_latency_ms", "max_latency_ms")


def _unique_runs(job_runs: DataFrame) -> DataFrame:
    # Rows with equal run_id are identical copies of one run.
    return job_runs.dropDuplicates(["run_id"])


def _finished_ms() -> Column:
    return F.when((F.col("status") == "FINISHED") & F.col("elapsed_ms").isNotNull(), F.col("elapsed_ms"))


def mean_runtime_by_size(job_runs: DataFrame) -> DataFrame:
    """job, n_records, n_runs, avg_ms over finished runs."""
    finished = _unique_runs(job_runs).where(_finished_ms().isNotNull())
    return finished.groupBy("job", "n_records").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("elapsed_ms").alias("avg_ms")
    )


def job_throughput_by_size(job_runs: DataFrame) -> DataFrame:
    """job, n_records, avg_ms, msgs_per_sec, failed_runs (runs not FINISHED)."""
    runs = _unique_runs(job_runs)
    agg = runs.groupBy("job", "n_records").agg(
        F.avg(_finished_ms()).alias("avg_ms"),
        F.count(F.when(F.col("status") != "FINISHED", F.col("run_id"))).alias("failed_runs"),
    )
    rate = F.when(F.col("avg_ms") != 0, F.col("n_records") * 1000.0 / F.col("avg_ms"))
    return agg.select("job", "n_records", "avg_ms", rate.alias("msgs_per_sec"), "failed_runs")


def benchmark_session_report(producer_runs: DataFrame, consumer_runs: DataFrame) -> DataFrame:
    """Per session and size: mean producer and consumer rates, alone and against the median session.

    A session is the folder of its logs. A rate or ratio is null without runs of its kind.
    """
    def rates(runs: DataFrame, kind: str, rate: str, name: str) -> DataFrame:
        session = F.regexp_replace("log_name", r"/[^/]*\z", "").alias("session")
        return runs.where("n_records is not null").groupBy(session, "n_records").agg(F.count("*").alias(f"{kind}_runs"), F.avg(rate).alias(name))

    produced = rates(producer_runs, "produce", "send_rate", "send_rate")
    both = produced.join(rates(consumer_runs, "consume", "msg_rate", "consume_rate"), ["session", "n_records"], "full")
    usual = both.groupBy("n_records").agg(F.median("send_rate").alias("usual_send"), F.median("consume_rate").alias("usual_consume"))
    return both.join(usual, "n_records").select(
        "session", "n_records", *[F.coalesce(f"{kind}_runs", F.lit(0)).cast("long").alias(f"{kind}_runs") for kind in ("produce", "consume")],
        "send_rate", "consume_rate", F.try_divide("send_rate", "usual_send").alias("send_vs_usual"), F.try_divide("consume_rate", "usual_consume").alias("consume_vs_usual"))
