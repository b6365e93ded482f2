"""Turn a table of raw documents into a cleaned, mixed training corpus.

``STAGES`` names the steps in order. Each takes (spark, documents, tables_dir) and
returns documents again, which are written as Parquet and read back before the next
step, so a lost executor never costs more than the step at hand.

Ids may be null or repeated: the first step gives each row a key of its own, by which
the others match rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import contamination, jaccard_join, mixing, personal_data, quality
from parley.session import new_run_dir, table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ROW_KEY = "row_key"


def _by_row(step: Callable[..., DataFrame], documents: DataFrame, *others: DataFrame) -> DataFrame:
    """The result of a step that takes the key of each row for its id."""
    keyed = documents.withColumnsRenamed({"doc_id": "given_id", ROW_KEY: "doc_id"})
    return step(keyed, *others).withColumnsRenamed({"doc_id": ROW_KEY, "given_id": "doc_id"}).select(*COLUMNS, ROW_KEY)


def keep_good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    good = quality.keep_good(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    return good.select(*COLUMNS, F.monotonically_increasing_id().alias(ROW_KEY))


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _by_row(jaccard_join.drop_near_copies, documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return _by_row(contamination.drop_contaminated, documents, spark.read.parquet(table_path(tables_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(documents).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS, ROW_KEY)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the mix takes; ``taken`` tells how many of their words, repeats counted."""
    sized = mixing.sized_documents(documents, spark.read.parquet(table_path(tables_dir, "labels")), ROW_KEY)
    taken = mixing.mix(sized, row_key=ROW_KEY).where("taken > 0").select(ROW_KEY, F.col("size").alias("n_words"), "taken")
    return documents.select(*COLUMNS, ROW_KEY).join(taken, ROW_KEY).drop(ROW_KEY)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is kept in a folder of the run."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
