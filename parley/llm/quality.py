"""Quality classifier: logistic regression over hashed word n-grams.

Two views of a text give its n-grams. The first is its lower-cased words. The second
is the shape of its words, where runs of letters, capitals or digits shrink to one
sign, so that shouting, scattered symbols and separators are visible in words never
seen in training. A word that repeats the one before it counts as the same token
whatever it is. A feature's value is its share of the view's n-grams, so a score is a
sparse dot product that does not depend on the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.llm.ftrl import Ftrl, labelled_sample, probability
from parley.session import table_path

#: Labelled documents that training reads at most, and features of the model.
TRAINING_DOCUMENTS = 6000
FEATURES = 1 << 18
EPOCHS = 4
THRESHOLD = 0.7
_SCALE = 6.0
_VIEWS = 4
_REPEATED = np.uint64(0x5851F42D4C957F2D)

# The sign that stands for a run of each byte: a letter, a capital, a digit; punctuation stands for itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = 97, 65, 48, 97


def _shapes(data: np.ndarray, offsets: np.ndarray) -> W.Words:
    signs = _SHAPE[data]
    keep = np.ones(len(data), bool)
    keep[1:] = signs[1:] != signs[:-1]
    cuts = offsets[1:-1]
    keep[cuts[cuts < len(data)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return W.hash_words(signs[keep], kept[offsets], W.SPACED_CASED)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each view: (row, feature, value) of every n-gram."""
    view = 0
    for words in (W.hash_words(data, offsets, W.SPACED), _shapes(data, offsets)):
        same = np.zeros(len(words.hash), bool)
        same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
        words.hash = np.where(same, _REPEATED, words.hash)
        for n in (1, 2):
            hashes, first = W.ngrams(words, n)
            rows = words.row[first]
            share = _SCALE / np.maximum(np.bincount(rows, minlength=words.rows), 1)
            salted = hashes + np.uint64(view)
            yield rows, 1 + (W.mix(salted) % np.uint64(FEATURES - 1)).astype(np.int64), share[rows]
            view += 1


def _examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, data, offsets in W.text_slices(texts):
        rows, ids, values = map(np.concatenate, zip(*features(data, offsets), strict=True))
        order = np.argsort(rows, kind="stable")
        bounds = np.searchsorted(rows[order], np.arange(len(offsets)))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            at, inverse = np.unique(ids[order[a:b]], return_inverse=True)
            yield np.concatenate([[0], at]), np.concatenate([[1.0], np.bincount(inverse, values[order[a:b]], len(at))])


def train(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> np.ndarray:
    """Weights from a sample of at most ``TRAINING_DOCUMENTS`` labelled documents.

    ``labels`` has doc_id and quality (1: good). Without any labelled document all
    weights are 0 and every text scores 0.5.
    """
    def fit(batches):
        examples, marks = [], []
        for batch in batches:
            examples += _examples(batch["text"])
            marks += batch["label"].to_pylist()
        weights = Ftrl(FEATURES, l1=0.02).fit(examples, np.array(marks), EPOCHS).weights()
        yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()]})

    sample = labelled_sample(documents, labels, "quality", F.lit(True) if usable is None else usable, TRAINING_DOCUMENTS)
    rows = sample.mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(rows[0].weights, np.float32) if rows else np.zeros(FEATURES, np.float32)


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    scores = np.full(len(texts), float(weights[0]))
    for first, data, offsets in W.text_slices(texts):
        for rows, ids, values in features(data, offsets):
            scores[first : first + len(offsets) - 1] += np.bincount(rows, weights[ids] * values, len(offsets) - 1)
    return probability(scores)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score): the probability that the whole text is of good quality.

    One output row for each input row, repeated rows included. A null text scores
    like an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(batch["text"], shared.value))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, all columns unchanged.

    Each row is judged by its own text, whether its id is null, repeated or neither.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], shared.value) >= threshold))

    return documents.mapInArrow(run, documents.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, learned from three quarters of the labels.

    Documents whose crc32 of the id leaves 2 when divided by 4 are held out of
    training, so their labels measure how well the model generalises.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score(documents, train(documents, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
