"""What a stream has seen so far, kept per key in Spark's own streaming state.

Whether a message is blocked depends on its author's first offence, which may lie many
micro-batches back. ``run_with_history`` aggregates the stream per key in update mode,
so Spark's state store holds one small row per key, and each micro-batch gets the
current row of just the keys it holds. The rows themselves travel beside the aggregate
in the same query, and both are joined inside the batch.

Spark commits the state with the source's offsets. A batch that is delivered again
starts from the state before it, so it gives the same rows. No earlier output is read,
so the work of a batch depends on its own size alone. Rows are aggregated before they
are shuffled, so an author who writes a third of a batch costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from parley.functions.terms import contains_any
from parley.operators.bans import verdict_of
from parley.operators.matching import route_of

DEFAULT_TRIGGER = {"processingTime": "1 second"}


def run_with_history(
    rows: DataFrame,
    key: str,
    history: dict[str, Column],
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    write_plain: Callable[[DataFrame, int], None] | None = None,
    needed: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch of ``rows`` to ``write`` with aggregates over all rows of its key so far.

    ``history`` names the aggregates; a null key is one key. ``write`` gets the rows and
    the id of the batch and must overwrite what it wrote under the same id. ``write_plain``
    gets the same rows without history, for output that does not need the join. With the
    condition ``needed``, keys whose aggregates do not meet it count as keys without history.
    """
    totals = rows.groupBy(key).agg(F.struct(*[total.alias(name) for name, total in history.items()]).alias("_history"))
    both = rows.withColumn("_is_row", F.lit(True)).unionByName(totals.withColumn("_is_row", F.lit(False)), allowMissingColumns=True)

    def each(batch: DataFrame, batch_id: int) -> None:
        # kept once: reading the batch again would run the stateful steps again
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        known = batch.where("not _is_row").select(F.col(key).alias("_key"), "_history.*")
        if needed:
            known = known.where(needed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            given = batch.where("_is_row").select(*rows.columns)
            if write_plain:
                write_plain(given, batch_id)
            if needed:
                # plans are not adaptive here, so Spark sends a small table to the rows only if its size is known
                known.count()
            write(given.join(known, given[key].eqNullSafe(known["_key"]), "left").drop("_key"), batch_id)
        finally:
            known.unpersist()
            batch.unpersist()

    writer = both.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def run_judged(
    flagged: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    order: str = "seq",
    key: str = "user_name",
    **history: Column,
) -> StreamingQuery:
    """Ban on first offence over a stream of rows with ``hit``; ``write`` gets each batch with verdict and route.

    Bans are kept per ``key`` and never expire. ``order`` is the arrival order: each batch
    must hold later rows than the batches before it. ``history`` may name more aggregates.
    """
    def judge(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("verdict", verdict_of(order, "first_hit")).withColumn("route", route_of("hit"))
        write(judged, batch_id)

    first_hit = F.min(F.when(F.col("hit"), F.col(order)))
    # an author without an offence is judged like an unknown one, so only offenders are joined
    needed = None if history else "first_hit is not null"
    return run_with_history(flagged, key, {"first_hit": first_hit, **history}, judge, checkpoint, trigger, needed=needed)


def flagged_chat(chat: DataFrame, terms: list[str], *extra: str) -> DataFrame:
    """seq, user_name, hit and ``extra`` columns of a chat stream."""
    return chat.select("seq", "user_name", contains_any("text", terms).alias("hit"), *extra)


def batch_folder(out: str, *columns: str | Column) -> Callable[[DataFrame, int], None]:
    """A ``write`` that stores columns of each batch under ``out/batch_id=<id>``, overwritten when it comes again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write
