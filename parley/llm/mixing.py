"""Mixing document sources to target weights.

Each source gets a budget of words in proportion to its weight. A budget above the
size of its source first takes the whole source as often as it fits (complete epochs)
and only then a sample. The sample is weighted and without replacement
(Efraimidis-Spirakis): every document draws an exponential key divided by its quality
weight, the smallest keys go first, and a running sum of words stops at the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.session import cut_lineage, table_path

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_EPOCHS = 2.0
#: Rows whose running sum one task computes, about; a source of more rows is cut by key.
SLICE_ROWS = 20_000


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def budgets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """(source, source_size, rows, target) with one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``most_epochs`` times its source: the
    level at which the others fill up is found by filling sources in the order in
    which they reach their limit.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((turn - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", most_epochs * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    upto, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(upto), F.lit(0.0))) / F.sum("weight").over(onwards)
    sources = sources.withColumn("level", level).withColumn("place", F.row_number().over(order))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return sources.select("source", "source_size", "rows", target.alias("target"))


def mix(sized: DataFrame, seed: int = 0, slice_rows: int = SLICE_ROWS, row_key: str | None = None, **shares) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken): words the mix takes of each document.

    ``sized`` has doc_id, source, size in words and quality, a positive weight (null
    counts as 1). The last document of a source's sample is taken in part, so sources
    meet their targets to the word. The choice depends on ``seed`` and the ids alone.
    Empty documents take nothing; repeated rows count as documents of their own. The
    column ``row_key`` of ``sized`` tells rows with equal or null ids apart and is kept.
    """
    keys = [row_key] if row_key else []
    # hashes skip nulls, so the key has a say only where there is no id
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed), *(F.when(F.col("doc_id").isNull(), F.col(key)) for key in keys)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = sized.select("doc_id", *keys, "source", "size", (-F.log(uniform) / F.greatest(F.coalesce("quality", F.lit(1.0)), F.lit(1e-6))).alias("key"))
    shared = budgets(sized, **shares).withColumnRenamed("source", "of")
    rows = rows.join(shared, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # keys below a given value hold a known share of unit-weight documents, so slices stay even
    rows = rows.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("rows") / slice_rows)))
    slices = rows.groupBy(F.col("source").alias("of"), F.col("slice").alias("part")).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("of", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    rows = rows.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", *keys, "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("earlier") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sampled = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", sampled - before))
    return rows.select("doc_id", *keys, "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def sized_documents(documents: DataFrame, labels: DataFrame, row_key: str | None = None) -> DataFrame:
    """(doc_id, source, size, quality): documents labelled good weigh twice as much as the
    unlabelled, and these twice as much as documents labelled bad. ``row_key`` is kept."""
    keys = [row_key] if row_key else []
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    sized = documents.select("doc_id", *keys, "source", word_count().alias("size")).join(marks, "doc_id", "left")
    quality = F.when(F.col("good") == 1, 2.0).when(F.col("good") == 0, 0.5).otherwise(1.0)
    return cut_lineage(sized.select("doc_id", *keys, "source", "size", quality.alias("quality")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    sized = sized_documents(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels")))
    return mix(sized)
