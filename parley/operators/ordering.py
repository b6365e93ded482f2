"""Order-dependent operators that stay distributed.

Dense positions, running maxima and cuts over a total order are computed with
no single-partition window: rows are range-partitioned on the order key into
buckets, each bucket gets a small summary row (its count or maximum), an
exclusive prefix over those summaries is broadcast back (one row per bucket,
so its size is bounded by the bucket count), and each row combines it with its
place inside the bucket.

Bucket assignment comes from a range shuffle whose bounds are sampled, so the
bucketed rows are checkpointed once into ``spark.checkpoint.dir``; both the
summaries and the rows then read the same materialised buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from parley.session import cut_lineage

# Ranges counted at once when looking for the row where a cut ends.
COUNTED_RANGES = 4096

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _bucket_count(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets:
        return n_buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bucketed(df: DataFrame, order_cols: Sequence[str], n_buckets: int | None) -> DataFrame:
    n = _bucket_count(df, n_buckets)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("_bucket", F.spark_partition_id()).withColumn(
        "_row_id", F.monotonically_increasing_id()
    )
    return cut_lineage(tagged)


def global_positions(
    df: DataFrame, order_cols: Sequence[str], name: str = "position", n_buckets: int | None = None
) -> DataFrame:
    """Add a dense 0-based position in ``order_cols`` order (ties broken arbitrarily)."""
    b = _bucketed(df, order_cols, n_buckets)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = F.col("_row_id") - F.shiftleft(F.col("_bucket").cast("long"), _ROW_BITS)
    out = b.join(F.broadcast(bases), "_bucket").withColumn(name, (F.col("_base") + within).cast("bigint"))
    return out.drop("_bucket", "_row_id", "_base")


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, name: str, n_buckets: int | None = None
) -> DataFrame:
    """Add the greatest ``value_col`` over all rows earlier in ``order_col`` order.

    Nulls are ignored; a row with no non-null earlier value gets null.
    """
    b = _bucketed(df, [order_col], n_buckets).drop("_row_id")
    maxima = b.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    priors = maxima.select("_bucket", F.max("_bmax").over(before).alias("_prior"))
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = b.join(F.broadcast(priors), "_bucket").withColumn(
        name, F.greatest(F.col("_prior"), F.max(value_col).over(inside))
    )
    return out.drop("_bucket", "_prior")


def head(df: DataFrame, n: int, order_col: str = "seq") -> DataFrame:
    """The first ``n`` rows in ``order_col`` order; for negative ``n``, all but the last ``-n``.

    ``order_col`` must hold unique whole numbers. The value of the last row to keep is found
    by counting rows in ever narrower ranges of it, so only counts leave the tasks and the
    rows themselves are filtered where they are.
    """
    at = F.col(order_col)
    low, high, rows = df.agg(F.min(at), F.max(at), F.count(at)).first()
    keep = n if n >= 0 else rows + n
    if keep <= 0:
        return df.where(F.lit(False))
    if keep >= rows:
        return df
    while low < high:
        width = (high - low) // COUNTED_RANGES + 1
        ranges = df.where(at.between(low, high)).groupBy(F.floor((at - low) / width).alias("part")).count()
        for part, count in sorted(map(tuple, ranges.collect())):
            if keep <= count:
                break
            keep -= count
        low = low + part * width
        high = min(high, low + width - 1)
    return df.where(at <= low)
