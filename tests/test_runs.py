"""Benchmark log parsing and run summaries on invented log lines and runs."""

import datetime as dt

from parley.operators import runs

# invented benchmark output: results, headers, blank lines, a warning and a failed run
LOG = [
    (0, "runs/s1/producer.log", "1000 records sent, 2000.0 records/sec (0.20 MB/sec), 10.00 ms avg latency, 400.00 ms max latency, 5 ms 50th, 20 ms 95th, 30 ms 99th, 400 ms 99.9th."),
    (1, "runs/s1/producer.log", ""),
    (2, "runs/s1/consumer.log", "start.time, end.time, data.consumed.in.MB, MB.sec, data.consumed.in.nMsg, nMsg.sec, rebalance.time.ms, fetch.time.ms, fetch.MB.sec, fetch.nMsg.sec"),
    (3, "runs/s1/consumer.log", "2025-03-10 21:49:16:000, 2025-03-10 21:49:16:703, 0.0954, 0.1357, 1000, 1422.4751, 500, 203, 0.4698, 4926.1084"),
    (4, "runs/s1/producer.log", "[2025-03-10 21:51:50,258] WARN [Producer clientId=p] Got error produce response, retrying"),
    (5, "runs/s1/producer.log", "org.apache.kafka.common.errors.TimeoutException: Expiring 12 record(s)"),
    (6, "runs/s1/producer.log", "1000 records sent, 4000.0 records/sec (0.40 MB/sec), 20.00 ms avg latency, 600.00 ms max latency, 7 ms 50th, 40 ms 95th, 50 ms 99th, 600 ms 99.9th."),
    (7, "runs/s1/consumer.log", "2025-03-10 21:50:00:000, 2025-03-10 21:50:01:000, 0.98, 2.0, 10453, 21000.0, 300, 100, 9.0, 95000.0"),
    (8, "runs/s1/consumer.log", "2025-13-10 21:50:00:000, 2025-03-10 21:50:01:000, 0.98, 2.0, 10453, 21000.0, 300, 100, 9.0, 95000.0"),
    (9, "runs/s1/consumer.log", "2025-03-10 21:50:00:000, 2025-03-10 21:50:01:000, 0.98, 2.0, 999, 21000.0, 300, 100, 9.0, 95000.0"),
]


def log_df(spark):
    return spark.createDataFrame(LOG, "line_id long, log_name string, line string")


def test_producer_runs(spark):
    got = {r.line_id: r for r in runs.parse_producer_perf_log(log_df(spark)).collect()}
    assert set(got) == {0, 6}
    assert (got[0].n_records, got[0].send_rate, got[0].p999_ms) == (1000, 2000.0, 400.0)
    lat = {(r.n_records, r.percentile): r.avg_ms for r in runs.mean_latency_by_percentile(runs.parse_producer_perf_log(log_df(spark))).collect()}
    assert lat == {(1000, "p50"): 6.0, (1000, "p95"): 30.0, (1000, "p99"): 40.0, (1000, "p99.9"): 500.0}
    prof = runs.ingest_profile(runs.parse_producer_perf_log(log_df(spark))).first()
    assert (prof.log10_records, prof.n_runs, prof.send_rate, prof.avg_latency_ms) == (3.0, 2, 3000.0, 15.0)


def test_consumer_runs(spark):
    got = {r.line_id: r for r in runs.parse_consumer_perf_log(log_df(spark)).collect()}
    assert set(got) == {3, 7, 9}
    assert got[3].start_time == dt.datetime(2025, 3, 10, 21, 49, 16)
    assert got[7].n_records == 10000 and got[7].n_msg == 10453 and got[9].n_records is None
    rates = {r.n_records: (r.n_runs, r.avg_fetch_rate) for r in runs.mean_fetch_rate_by_size(runs.parse_consumer_perf_log(log_df(spark))).collect()}
    assert rates == {1000: (1, 4926.1084), 10000: (1, 95000.0)}


def test_job_runs(spark):
    t = dt.datetime(2025, 3, 1)
    rows = [
        (1, "file_job", 1000, 200, "FINISHED", t),
        (1, "file_job", 1000, 200, "FINISHED", t),
        (2, "file_job", 1000, 300, "FINISHED", t),
        (3, "file_job", 1000, None, "FAILED", t),
        (4, "file_job", 10000, None, "CANCELED", t),
        (5, "checkpointed_job", 1000, 0, "FINISHED", t),
    ]
    df = spark.createDataFrame(rows, "run_id long, job string, n_records long, elapsed_ms long, status string, started_at timestamp")
    mean = {(r.job, r.n_records): (r.n_runs, r.avg_ms) for r in runs.mean_runtime_by_size(df).collect()}
    assert mean == {("file_job", 1000): (2, 250.0), ("checkpointed_job", 1000): (1, 0.0)}
    thr = {(r.job, r.n_records): (r.avg_ms, r.msgs_per_sec, r.failed_runs) for r in runs.job_throughput_by_size(df).collect()}
    assert thr[("file_job", 1000)] == (250.0, 4000.0, 1)
    assert thr[("checkpointed_job", 1000)] == (0.0, None, 0)
    assert thr[("file_job", 10000)] == (None, None, 1)
