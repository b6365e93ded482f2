"""Log-likelihood of whole documents under a gated recurrent language model.

The output layer is factored: the network predicts the class of the next word, and the
word's share of its class comes from its count in the training documents. The most
frequent words are classes of their own. Further frequent words are grouped by the
company they keep, that is by the frequent word that dominates their documents, so that
classes tell languages and topics apart. All other words, unknown ones included, form
the last class. Counts cover every training document.

Each task trains a copy of the network on all of its documents by truncated
backpropagation through time; the copies are averaged. Scoring carries the state from
the first word of a document to its end, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.session import cut_lineage, table_path

#: Words with a class of their own, words grouped into classes, and words whose counts every task holds.
SINGLE_WORDS = 31
GROUPED_WORDS = 1 << 13
HELD_WORDS = 1 << 17
#: Classes: single words, the end of a text, groups, and the rest.
CLASSES = 2 * (SINGLE_WORDS + 1) + 1
STATE = 16
WINDOW = 16
SEGMENT = 256
STREAMS = 1024
_END = np.uint64(0xE17A1465)
_END_CLASS, _REST = SINGLE_WORDS, CLASSES - 1


class Network:
    """A recurrent unit with one gate, and a softmax over classes."""

    def __init__(self, class_shares: np.ndarray):
        draw = np.random.default_rng(5)
        self.inputs = draw.normal(0, 0.3, (CLASSES, 2 * STATE)).astype(np.float32)
        self.recurrent = draw.normal(0, 0.15, (STATE, 2 * STATE)).astype(np.float32)
        self.outputs = np.zeros((STATE, CLASSES), np.float32)
        self.bias = np.log(np.maximum(class_shares, 1e-9)).astype(np.float32)
        self.moments = [(np.zeros_like(x), np.zeros_like(x)) for x in self.weights]
        self.updates = 0

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def load(self, flat: np.ndarray) -> Network:
        at = 0
        for x in self.weights:
            x[...] = flat[at : at + x.size].reshape(x.shape)
            at += x.size
        return self

    def step(self, state: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """New state, gate and candidate after reading classes ``x``."""
        z = self.inputs[x] + state @ self.recurrent
        gate, new = 0.5 + 0.5 * np.tanh(0.5 * z[:, :STATE]), np.tanh(z[:, STATE:])
        return state + gate * (new - state), gate, new

    def log_shares(self, state: np.ndarray) -> np.ndarray:
        scores = state @ self.outputs + self.bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def train(self, x: np.ndarray, y: np.ndarray, used: np.ndarray, state: np.ndarray, rate: float = 0.01) -> np.ndarray:
        """One update from a window of (time, stream) classes; returns the state after it."""
        steps, errors = [], []
        for t in range(len(x)):
            before = state
            state, gate, new = self.step(state, x[t])
            steps.append((before, gate, new, state))
            error = np.exp(self.log_shares(state))
            error[np.arange(len(error)), y[t]] -= 1
            errors.append(error * used[t][:, None])
        total = max(float(used.sum()), 1.0)
        back = np.zeros_like(state)
        inner = [np.zeros(0)] * len(x)
        for t in reversed(range(len(x))):
            before, gate, new, _ = steps[t]
            back = back + errors[t] @ self.outputs.T
            inner[t] = np.concatenate([back * (new - before) * gate * (1 - gate), back * gate * (1 - new * new)], 1)
            back = back * (1 - gate) + inner[t] @ self.recurrent.T
        inner, errors = np.concatenate(inner), np.concatenate(errors)
        read = np.zeros((x.size, CLASSES), np.float32)
        read[np.arange(x.size), x.ravel()] = 1
        gradients = [read.T @ inner, np.concatenate([s[0] for s in steps]).T @ inner, np.concatenate([s[3] for s in steps]).T @ errors, errors.sum(0)]
        self.updates += 1
        for weight, gradient, (mean, square) in zip(self.weights, gradients, self.moments, strict=True):
            gradient = gradient / total
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            weight -= rate * (mean / (1 - 0.9**self.updates)) / (np.sqrt(square / (1 - 0.99**self.updates)) + 1e-6)
        return state


@dataclass
class Vocabulary:
    """Sorted hashes of the held words with their counts and classes, and totals of the training words."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    types: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, whether held) of each hash."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def classify(self, hashes: np.ndarray) -> np.ndarray:
        at, held = self.find(hashes)
        out = np.full(len(hashes), _REST, np.uint8)
        out[held] = self.classes[at[held]]
        out[hashes == _END] = _END_CLASS
        return out

    def class_sizes(self) -> np.ndarray:
        """Smoothed tokens of each class: every type counts once more than seen, and so does the unknown word."""
        sizes = np.bincount(self.classes, self.counts + 1.0, CLASSES)
        sizes[_REST] += self.tokens + self.types + 1 - sizes.sum()
        return sizes


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, cuts) of the words of whole texts, each text followed by its end."""
    for first, data, offsets in W.text_slices(texts):
        words = W.hash_words(data, offsets, W.SPACED)
        cuts = np.concatenate([[0], np.cumsum(words.counts())])
        yield first, np.insert(words.hash, cuts[1:], _END), cuts + np.arange(len(cuts))


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word, by its hash, occurs in all documents; the end of a text is a word."""
    def count(batches):
        for batch in batches:
            parts = [hashes for _, hashes, _ in _tokens(batch["text"])]
            if parts:
                word, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": n})

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(documents: DataFrame, counts: DataFrame) -> Vocabulary:
    """The held words, with classes from the company that frequent words keep in ``documents``."""
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toPandas()
    hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    rank = np.arange(len(hashes))
    words = hashes != _END
    place = np.cumsum(words) - 1  # among words proper
    classes = np.where(words & (place < SINGLE_WORDS), place, _REST)
    classes[~words] = _END_CLASS
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], n[order], classes[order].astype(np.uint8), tokens, types)
    grouped = np.flatnonzero((vocabulary.classes == _REST) & (rank[order] < GROUPED_WORDS))
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, vocabulary.hashes[grouped]))

    def company(batches):
        vocabulary, wanted = shared.value
        total = np.zeros((len(wanted), SINGLE_WORDS + 1), np.int64)
        for batch in batches if len(wanted) else ():
            for _, hashes, cuts in _tokens(batch["text"]):
                rows = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
                classes = vocabulary.classify(hashes)
                single = classes < SINGLE_WORDS
                seen = np.bincount(rows[single] * SINGLE_WORDS + classes[single], minlength=(len(cuts) - 1) * SINGLE_WORDS).reshape(-1, SINGLE_WORDS)
                leader = np.where(seen.any(1), seen.argmax(1), SINGLE_WORDS)
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                known = wanted[at] == hashes
                total += np.bincount(at[known] * (SINGLE_WORDS + 1) + leader[rows[known]], minlength=total.size).reshape(total.shape)
        word, leader = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"at": word, "leader": leader, "n": total[word, leader]})

    rows = documents.select("text").mapInArrow(company, "at long, leader long, n long").groupBy("at", "leader").agg(F.sum("n").alias("n"))
    for row in rows.groupBy("at").agg(F.max(F.struct("n", "leader"))["leader"].alias("leader")).collect():
        vocabulary.classes[grouped[row["at"]]] = SINGLE_WORDS + 1 + row.leader
    return vocabulary


def train(documents: DataFrame, vocabulary: Vocabulary) -> Network:
    """The average of the networks that the tasks train, each on all words of its documents."""
    sizes = vocabulary.class_sizes()
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, sizes / sizes.sum()))

    def fit(batches):
        vocabulary, shares = shared.value
        network = Network(shares)
        for batch in batches:
            for _, hashes, cuts in _tokens(batch["text"]):
                y = vocabulary.classify(hashes)
                x = np.concatenate([[_END_CLASS], y[:-1]]).astype(np.uint8)  # before a text stands the end of another
                lengths = np.diff(cuts)
                pieces = -(-lengths // SEGMENT)
                number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.repeat(cuts[:-1], pieces) + number * SEGMENT
                length = np.minimum(np.repeat(cuts[1:], pieces) - start, SEGMENT)
                order = np.argsort(-length, kind="stable")
                start, length = start[order], length[order]
                for a in range(0, len(start), STREAMS):
                    begin, size = start[a : a + STREAMS], length[a : a + STREAMS]
                    state = np.zeros((len(begin), STATE), np.float32)
                    for t in range(0, int(size[0]), WINDOW):
                        live = int((size > t).sum())
                        at = begin[:live] + t + np.arange(min(WINDOW, int(size[0]) - t))[:, None]
                        used = (at < (begin + size)[:live]).astype(np.float32)
                        at = np.minimum(at, len(y) - 1)
                        state = network.train(x[at], y[at], used, state[:live])
        flat = np.concatenate([w.ravel() for w in network.weights]).astype(np.float64)
        if network.updates:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(flat)), "weight": flat * network.updates, "updates": np.full(len(flat), network.updates)})

    rows = documents.select("text").mapInArrow(fit, "at long, weight double, updates long").groupBy("at").agg((F.sum("weight") / F.sum("updates")).alias("weight"))
    weights = sorted((row["at"], row.weight) for row in rows.collect())
    network = Network(sizes / sizes.sum())
    return network.load(np.array([w for _, w in weights])) if weights else network


def _class_scores(network: Network, classes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Natural log probability of the class sequence of each text, its state carried from start to end."""
    lengths = np.diff(cuts)
    order = np.argsort(-lengths, kind="stable")
    scores = np.zeros(len(lengths))
    for a in range(0, len(order), STREAMS):
        rows = order[a : a + STREAMS]
        begin, falling = cuts[rows], -lengths[rows]
        state, x = np.zeros((len(rows), STATE), np.float32), np.full(len(rows), _END_CLASS)
        total = np.zeros(len(rows))
        for t in range(int(-falling[0])):
            live = int(np.searchsorted(falling, -t))
            state = network.step(state[:live], x[:live])[0]
            x = classes[begin[:live] + t]
            total[:live] += network.log_shares(state)[np.arange(live), x]
        scores[rows] = total
    return scores


def score(documents: DataFrame, counts: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score), both scores as log10 probabilities of the whole text.

    ``base_score`` takes each word by its smoothed share of all training words alone. A
    null text is empty and consists of its end. Rows need a doc_id of their own.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, network.weights, np.log10(np.maximum(vocabulary.class_sizes(), 1))))
    kind = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", "text").where("doc_id is not null")

    def known(batches):
        vocabulary, weights, sizes = shared.value
        network = Network(np.ones(CLASSES)).load(np.concatenate([w.ravel() for w in weights]))
        for batch in batches:
            classes, lengths, sums, held_tokens = [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)], [np.zeros((2, 0))], [np.zeros(0, np.int64)]
            for _, hashes, cuts in _tokens(batch["text"]):
                rows = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
                at, held = vocabulary.find(hashes)
                own = vocabulary.classify(hashes)
                seen = np.bincount(rows[held], np.log10(vocabulary.counts[at[held]] + 1.0), len(cuts) - 1)
                sums.append(np.stack([seen, np.bincount(rows, sizes[own], len(cuts) - 1)]))
                held_tokens.append(np.bincount(rows[held], minlength=len(cuts) - 1))
                classes.append(own)
                lengths.append(np.diff(cuts))
            lengths = np.concatenate(lengths)
            seen, within = np.concatenate(sums, 1)
            model = _class_scores(network, np.concatenate(classes), np.concatenate([[0], np.cumsum(lengths)])) / np.log(10) - within
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (lengths, np.concatenate(held_tokens), seen, model))], ["doc_id", "n_tokens", "held", "seen", "model"])

    def others(batches):
        vocabulary = shared.value[0]
        for batch in batches:
            for first, hashes, cuts in _tokens(batch["text"]):
                rows = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
                rare = ~vocabulary.find(hashes)[1]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows[rare] + first)), pa.array(hashes[rare].view(np.int64))], ["doc_id", "word"])

    rare = documents.mapInArrow(others, f"doc_id {kind}, word long").join(counts, "word")
    rare = rare.groupBy("doc_id").agg(F.count("*").alias("rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_seen"))
    rows = documents.mapInArrow(known, f"doc_id {kind}, n_tokens long, held long, seen double, model double").join(rare, "doc_id", "left")
    seen = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    everything = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    return rows.select(
        "doc_id", "n_tokens", (F.col("held") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        (seen - F.col("n_tokens") * everything).alias("base_score"), (seen + F.col("model")).alias("score"))


def score_documents(documents: DataFrame, training: Column) -> tuple[DataFrame, Vocabulary]:
    """Scores of all documents by a model of those for which ``training`` holds."""
    learned = documents.where(training).select("text")
    counts = cut_lineage(count_words(learned))
    vocabulary = build_vocabulary(learned, counts)
    return score(documents, counts, vocabulary, train(learned, vocabulary)), vocabulary


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from six sevenths of them.

    Documents whose crc32 of the id leaves 2 when divided by 7 are held out of training.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores, vocabulary = score_documents(documents, ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
