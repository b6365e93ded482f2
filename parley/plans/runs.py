"""Jobs over benchmark output (``perf_log_lines``) and timed runs (``job_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.operators import runs
from parley.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "perf_log_lines")


def _job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_runs")


def parse_producer_perf_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per finished producer run."""
    return runs.parse_producer_perf_log(_log(spark, tables_dir))


def parse_consumer_perf_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per consumer run, with the standard size asked for."""
    return runs.parse_consumer_perf_log(_log(spark, tables_dir))


def mean_fetch_rate_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_records, n_runs, avg_fetch_rate, avg_rate_with_rebalance."""
    return runs.mean_fetch_rate_by_size(runs.parse_consumer_perf_log(_log(spark, tables_dir)))


def mean_latency_by_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_records, percentile, avg_ms."""
    return runs.mean_latency_by_percentile(runs.parse_producer_perf_log(_log(spark, tables_dir)))


def ingest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_records, log10_records, n_runs, send_rate, avg_latency_ms, max_latency_ms."""
    return runs.ingest_profile(runs.parse_producer_perf_log(_log(spark, tables_dir)))


def benchmark_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's producer and consumer rates against the median session of that size."""
    log = _log(spark, tables_dir)
    return runs.benchmark_session_report(runs.parse_producer_perf_log(log), runs.parse_consumer_perf_log(log))


def mean_runtime_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """job, n_records, n_runs, avg_ms over finished runs."""
    return runs.mean_runtime_by_size(_job_runs(spark, tables_dir))


MEAN_RUNTIME_BY_SIZE_SQL = """
SELECT job, n_records, count(*) AS n_runs, avg(elapsed_ms) AS avg_ms
FROM (SELECT DISTINCT * FROM job_runs)
WHERE status = 'FINISHED' AND elapsed_ms IS NOT NULL
GROUP BY job, n_records
"""


def job_throughput_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """job, n_records, avg_ms, msgs_per_sec, failed_runs."""
    return runs.job_throughput_by_size(_job_runs(spark, tables_dir))


JOB_THROUGHPUT_BY_SIZE_SQL = """
WITH r AS (SELECT DISTINCT * FROM job_runs),
g AS (
  SELECT job, n_records,
         avg(elapsed_ms) FILTER (WHERE status = 'FINISHED' AND elapsed_ms IS NOT NULL) AS avg_ms,
         count(DISTINCT run_id) FILTER (WHERE status <> 'FINISHED') AS failed_runs
  FROM r GROUP BY job, n_records
)
SELECT job, n_records, avg_ms,
       CASE WHEN avg_ms <> 0 THEN n_records * 1000.0 / avg_ms END AS msgs_per_sec,
       failed_runs
FROM g
"""

# Producer result lines, as the benchmark tool prints them.
_PRODUCER_LINE = (
    r"^([0-9]+) records sent, ([0-9.]+) records/sec \(([0-9.]+) MB/sec\), ([0-9.]+) ms avg latency, "
    r"([0-9.]+) ms max latency, ([0-9.]+) ms 50th, ([0-9.]+) ms 95th, ([0-9.]+) ms 99th, ([0-9.]+) ms 99\.9th\.$"
)

PARSE_PRODUCER_PERF_LOG_SQL = (
    "SELECT line_id, log_name, "
    + ", ".join(
        f"CAST(regexp_extract(line, '{_PRODUCER_LINE}', {i}) AS {t}) AS {n}"
        for i, (n, t) in enumerate(
            [
                ("n_records", "BIGINT"),
                ("send_rate", "DOUBLE"),
                ("mb_per_sec", "DOUBLE"),
                ("avg_latency_ms", "DOUBLE"),
                ("max_latency_ms", "DOUBLE"),
                ("p50_ms", "DOUBLE"),
                ("p95_ms", "DOUBLE"),
                ("p99_ms", "DOUBLE"),
                ("p999_ms", "DOUBLE"),
            ],
            start=1,
        )
    )
    + f" FROM perf_log_lines WHERE log_name LIKE '%producer.log' AND regexp_full_match(line, '{_PRODUCER_LINE}')"
)

MEAN_LATENCY_BY_PERCENTILE_SQL = (
    "WITH runs AS (" + PARSE_PRODUCER_PERF_LOG_SQL + ")\n"
    "SELECT n_records, percentile, avg(ms) AS avg_ms FROM (\n"
    "  SELECT n_records, 'p50' AS percentile, p50_ms AS ms FROM runs UNION ALL\n"
    "  SELECT n_records, 'p95', p95_ms FROM runs UNION ALL\n"
    "  SELECT n_records, 'p99', p99_ms FROM runs UNION ALL\n"
    "  SELECT n_records, 'p99.9', p999_ms FROM runs)\n"
    "GROUP BY n_records, percentile"
)

INGEST_PROFILE_SQL = (
    "WITH runs AS (" + PARSE_PRODUCER_PERF_LOG_SQL + ")\n"
    "SELECT n_records, log10(n_records) AS log10_records, count(*) AS n_runs, avg(send_rate) AS send_rate,\n"
    "       avg(avg_latency_ms) AS avg_latency_ms, avg(max_latency_ms) AS max_latency_ms\n"
    "FROM runs GROUP BY n_records"
)

# Consumer result lines: ten comma-separated values led by two times.
PARSE_CONSUMER_PERF_LOG_SQL = r"""
WITH v AS (
  SELECT line_id, log_name, list_transform(string_split(line, ','), lambda x: trim(x)) AS f
  FROM perf_log_lines WHERE log_name LIKE '%consumer.log'
),
t AS (
  SELECT line_id, log_name, f,
         try_strptime(f[1], '%Y-%m-%d %H:%M:%S:%g') AS start_time,
         try_strptime(f[2], '%Y-%m-%d %H:%M:%S:%g') AS end_time
  FROM v WHERE len(f) = 10
    AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
    AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
)
SELECT line_id, log_name, start_time, end_time,
       CASE WHEN TRY_CAST(f[5] AS BIGINT) >= 1600000 THEN 1600000
            WHEN TRY_CAST(f[5] AS BIGINT) >= 1000000 THEN 1000000
            WHEN TRY_CAST(f[5] AS BIGINT) >= 100000 THEN 100000
            WHEN TRY_CAST(f[5] AS BIGINT) >= 10000 THEN 10000
            WHEN TRY_CAST(f[5] AS BIGINT) >= 1000 THEN 1000 END::BIGINT AS n_records,
       TRY_CAST(f[5] AS BIGINT) AS n_msg, TRY_CAST(f[3] AS DOUBLE) AS mb, TRY_CAST(f[4] AS DOUBLE) AS mb_per_sec,
       TRY_CAST(f[6] AS DOUBLE) AS msg_rate, TRY_CAST(f[7] AS BIGINT) AS rebalance_ms,
       TRY_CAST(f[8] AS BIGINT) AS fetch_ms, TRY_CAST(f[9] AS DOUBLE) AS fetch_mb_per_sec,
       TRY_CAST(f[10] AS DOUBLE) AS fetch_rate
FROM t WHERE start_time IS NOT NULL AND end_time IS NOT NULL
"""

MEAN_FETCH_RATE_BY_SIZE_SQL = (
    "WITH runs AS (" + PARSE_CONSUMER_PERF_LOG_SQL + ")\n"
    "SELECT n_records, count(*) AS n_runs, avg(fetch_rate) AS avg_fetch_rate, "
    "avg(msg_rate) AS avg_rate_with_rebalance FROM runs WHERE n_records IS NOT NULL GROUP BY n_records"
)


BENCHMARK_SESSION_REPORT_SQL = (
    "WITH p AS (SELECT regexp_replace(log_name, '/[^/]*$', '') AS session, n_records, count(*) AS produce_runs, avg(send_rate) AS send_rate\n"
    "  FROM (" + PARSE_PRODUCER_PERF_LOG_SQL + ") GROUP BY ALL),\n"
    "c AS (SELECT regexp_replace(log_name, '/[^/]*$', '') AS session, n_records, count(*) AS consume_runs, avg(msg_rate) AS consume_rate\n"
    "  FROM (" + PARSE_CONSUMER_PERF_LOG_SQL + ") WHERE n_records IS NOT NULL GROUP BY ALL)\n"
    "SELECT session, n_records, coalesce(produce_runs, 0) AS produce_runs, coalesce(consume_runs, 0) AS consume_runs, send_rate, consume_rate,\n"
    "  send_rate / nullif(median(send_rate) OVER (PARTITION BY n_records), 0) AS send_vs_usual,\n"
    "  consume_rate / nullif(median(consume_rate) OVER (PARTITION BY n_records), 0) AS consume_vs_usual\n"
    "FROM p FULL JOIN c USING (session, n_records)"
)
