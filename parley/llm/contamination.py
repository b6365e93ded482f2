"""Benchmark decontamination: find benchmark passages inside training documents.

Every run of ten consecutive words of a benchmark item is a window; an item of fewer
words is one window. The windows' hashes form a small set that every task holds. A
task slides over its documents' words, looks each run up and compares the words of a
hit before it counts. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.session import table_path

WINDOW_WORDS = 10
#: Bytes of benchmark windows that tasks hold at once. A larger benchmark is
#: scanned for in several passes, each over one part of the windows.
BLOCK_BYTES = 32 << 20


def _words_at(words: W.Words, first: int, count: int) -> bytes:
    """``count`` words from word number ``first``, joined by spaces."""
    return b" ".join(words.folded[a:b].tobytes() for a, b in zip(words.start[first : first + count], words.end[first : first + count], strict=True))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item, size, hash, words) of the distinct windows of every benchmark item."""
    def cut(batches):
        for batch in batches:
            found = []
            items = batch["item"].to_pylist()
            for first, data, offsets in W.text_slices(batch["text"]):
                words = W.hash_words(data, offsets, W.ALPHANUMERIC)
                counts = words.counts()
                for size in np.unique(np.minimum(counts[counts > 0], window)).tolist():
                    hashes, at = W.ngrams(words, size)
                    for h, i in zip(hashes.tolist(), at.tolist(), strict=True):
                        if size == min(counts[words.row[i]], window):
                            found.append((items[first + words.row[i]], size, h - (1 << 63), _words_at(words, i, size)))
            columns = list(zip(*found, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.binary()), strict=True)], ["item", "size", "hash", "words"])

    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    return items.mapInArrow(cut, "item string, size int, hash long, words binary").distinct()


def _scan(documents: DataFrame, windows: list) -> DataFrame:
    known: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    for item, size, number, text in windows:
        known[size][number + (1 << 63)].append((bytes(text), item))
    shared = documents.sparkSession.sparkContext.broadcast({size: dict(x) for size, x in known.items()})

    def run(batches):
        by_size = {size: (np.sort(np.array(list(x), np.uint64)), x) for size, x in shared.value.items()}
        for batch in batches:
            counts, hits, items = [], [], []
            for _, data, offsets in W.text_slices(batch["text"]):
                words = W.hash_words(data, offsets, W.ALPHANUMERIC)
                covered = np.zeros(len(words.hash) + 1, np.int64)
                seen = [set() for _ in range(words.rows)]
                for size, (hashes, windows_of) in by_size.items():
                    found, first = W.ngrams(words, size)
                    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                    for i in np.flatnonzero(hashes[at] == found):
                        start = first[i]
                        text = _words_at(words, start, size)
                        if same := [item for other, item in windows_of[int(found[i])] if other == text]:
                            covered[start] += 1
                            covered[start + size] -= 1
                            seen[words.row[start]].update(same)
                hit = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
                n = words.counts()
                begin = np.cumsum(n) - n
                cuts = np.searchsorted(words.row[hit], np.arange(1, words.rows))
                hits += [x - b for x, b in zip(np.split(hit, cuts), begin, strict=True)]
                counts += n.tolist()
                items += [sorted(x) for x in seen]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "hits", "items"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, hits array<int>, items array<string>")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, hits, items): positions of hit words and the items they come from.

    One row per document, clean ones with empty lists. Null texts have no words and
    null item ids are left out. ``doc_id`` must be unique if the benchmark takes more
    than one pass, since the passes are merged by it.
    """
    windows = benchmark_windows(benchmark, window)
    size = windows.agg(F.coalesce(F.sum(F.length("words") + 100), F.lit(0))).first()[0]
    passes = -(-size // block_bytes) or 1
    if passes == 1:
        return _scan(documents, windows.collect())
    parts = [_scan(documents, windows.where(F.pmod("hash", F.lit(passes)) == k).collect()) for k in range(passes)]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionAll(part)
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return merged.groupBy("doc_id").agg(F.first("n_words").alias("n_words"), union("hits"), union("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, all columns unchanged.

    Benchmark items without an id count too.
    """
    benchmark = benchmark.withColumn("item_id", F.coalesce(F.col("item_id").cast("string"), F.lit("")))
    hit = find_contamination(documents, benchmark).where(F.size("hits") > 0).select("doc_id")
    return documents.join(hit, "doc_id", "left_anti")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from."""
    found = find_contamination(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
