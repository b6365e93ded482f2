"""Removal of passages that repeat an earlier document.

In the de Bruijn graph of the corpus every run of 13 words is an edge. An edge that
occurs in several documents belongs to the one with the least id; the others lose the
words it covers.

Most edges occur once, so the graph is compacted before it is compared. Each edge is
represented by its anchor, the five-word run within it with the least hash. Successive
edges mostly have the same anchor and travel as one row. A join on anchors leaves the
paths that two documents may share; their edges are then read back from the source
texts by coordinates and compared themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.session import table_path

EDGE_WORDS = 13
ANCHOR_WORDS = 5
_SPAN = EDGE_WORDS - ANCHOR_WORDS + 1


def _anchored(words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first word, number of edges) of each run of edges with the same anchor."""
    hashes, first = W.ngrams(words, ANCHOR_WORDS)
    edges = W.ngrams(words, EDGE_WORDS)[1]
    if not len(edges):
        return np.zeros(0, np.uint64), edges, edges
    by_word = np.full(len(words.hash), np.iinfo(np.uint64).max, np.uint64)
    by_word[first] = hashes
    least = by_word[edges]
    for k in range(1, _SPAN):
        np.minimum(least, by_word[edges + k], out=least)
    new = np.ones(len(edges), bool)
    new[1:] = (least[1:] != least[:-1]) | (edges[1:] != edges[:-1] + 1)
    starts = np.flatnonzero(new)
    return least[starts], edges[starts], np.diff(np.append(starts, len(edges)))


def _paths(documents: DataFrame, kind: str) -> DataFrame:
    """(doc_id, first, edges): paths whose anchor occurs in more than one document."""
    def anchors(batches):
        for batch in batches:
            for at, data, offsets in W.text_slices(batch["text"]):
                words = W.hash_words(data, offsets, W.SPACED_CASED)
                anchor, first, edges = _anchored(words)
                rows = words.row[first]
                begin = np.cumsum(words.counts()) - words.counts()
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor.view(np.int64)), batch["doc_id"].take(pa.array(rows + at)),
                    pa.array((first - begin[rows]).astype(np.int32)), pa.array(edges.astype(np.int32))], ["anchor", "doc_id", "first", "edges"])

    same = Window.partitionBy("anchor")
    rows = documents.mapInArrow(anchors, f"anchor long, doc_id {kind}, first int, edges int")
    rows = rows.withColumn("least", F.min("doc_id").over(same)).withColumn("most", F.max("doc_id").over(same))
    return rows.where("least < most").select("doc_id", "first", "edges")


def repeated_words(documents: DataFrame) -> DataFrame:
    """(doc_id, edges): first words of the edges of each document that an earlier one has too.

    Documents without such edges have no row.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    paths = _paths(documents, kind).groupBy("doc_id").agg(F.collect_list(F.struct("first", "edges")).alias("paths"))

    def edges(batches):
        for batch in batches:
            paths = batch["paths"]
            flat, cuts = paths.flatten(), np.append(paths.offsets.to_numpy(), 0)
            starts, sizes = flat.field("first").to_numpy(), flat.field("edges").to_numpy()
            shift = paths.offsets[0].as_py()
            for at, data, offsets in W.text_slices(batch["text"]):
                words = W.hash_words(data, offsets, W.SPACED_CASED)
                hashes, first = W.ngrams(words, EDGE_WORDS)
                begin = np.cumsum(words.counts()) - words.counts()
                own = slice(cuts[at] - shift, cuts[at + len(offsets) - 1] - shift)
                rows = np.repeat(np.arange(len(offsets) - 1), np.diff(cuts[at : at + len(offsets)]))
                wanted = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(wanted, begin[rows] + starts[own], 1)
                np.add.at(wanted, begin[rows] + starts[own] + sizes[own], -1)
                take = np.cumsum(wanted)[first] > 0
                rows = words.row[first[take]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[take].view(np.int64)), batch["doc_id"].take(pa.array(rows + at)),
                    pa.array((first[take] - begin[rows]).astype(np.int32))], ["edge", "doc_id", "first"])

    found = documents.join(paths, "doc_id").mapInArrow(edges, f"edge long, doc_id {kind}, first int")
    found = found.withColumn("owner", F.min("doc_id").over(Window.partitionBy("edge"))).where("owner < doc_id")
    return found.groupBy("doc_id").agg(F.collect_list("first").alias("edges"))


def drop_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each document without the words that repeat an earlier one.

    The words left are joined by single spaces. What repeats is judged on the documents
    as given. Null texts have no words. Ids must be unique; rows without one are left out.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    # the same selection as in repeated_words, so that Spark shuffles the texts once for both
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    both = documents.join(repeated_words(documents), "doc_id", "left")

    def cut(batches):
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, edges in zip(batch["text"], batch["edges"], strict=True):
                text = text.as_py()
                words = split_words(text) if text else []
                lost = np.zeros(len(words) + 1, np.int64)
                if edges.is_valid:
                    at = edges.values.to_numpy()
                    np.add.at(lost, at, 1)
                    np.add.at(lost, at + EDGE_WORDS, -1)
                lost = np.cumsum(lost[:-1]) > 0
                counts.append(len(words))
                removed.append(int(lost.sum()))
                kept.append(" ".join(word for word, gone in zip(words, lost.tolist(), strict=True) if not gone) if removed[-1] else " ".join(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return both.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def split_words(text: str) -> list[str]:
    """Words between ASCII white space."""
    # str.split() without an argument would also split at non-ASCII spaces
    for space in "\t\n\x0b\f\r":
        text = text.replace(space, " ")
    return [word for word in text.split(" ") if word]


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    kept = drop_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
