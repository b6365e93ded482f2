"""Toxicity of texts whose insults may be disguised.

Writers hide a word by look-alike characters (``1d10t``), by spacing (``m o r o n``)
and by repetition (``stuuupid``). Each such span is read as a lattice of the letters
that its characters may stand for, and the likeliest path under a character trigram
model of the whole corpus restores the word. Letters set apart may hold several words
(``a m o r o n``); the likeliest path over known words tells where each ends. A sparse
logistic regression over the words of the text and their stems, restored words included,
gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.llm.ftrl import Ftrl, labelled_sample, probability
from parley.session import table_path

#: Labelled documents that training reads at most.
TRAINING_DOCUMENTS = 12_000
#: Training documents that must hold a word before it becomes a feature.
LEAST_DOCUMENTS = 5
#: Bytes at the start of a word that stand for all its forms.
STEM_BYTES = 4
_STEM = np.uint64(0x2545F4914F6CDD1D)
EPOCHS = 3
THRESHOLD = 0.7

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou",
}
_CHANGED = -1.0  # log probability of writing a look-alike for a letter
_NEW_LETTER = -2.5  # log probability of each letter of an unknown word among letters set apart
_REMEMBERED = 40  # letters of the longest span whose reading is kept for the next time
_MARKS = b".,;:!?'\"()[]|*"

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_SIGN = np.isin(np.arange(256), [ord(x) for x in LOOKALIKES])
_SOLID = W.ALPHANUMERIC != 0
_APART = np.isin(np.arange(256), [ord(x) for x in " ._*-"])


def letter_counts(documents: DataFrame) -> np.ndarray:
    """How often each letter follows each two others in all texts; 0 stands for any non-letter."""
    def count(batches):
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for _, data, offsets in W.text_slices(batch["text"]):
                letters = W.LETTERS[data]
                codes = np.where((letters >= 97) & (letters <= 122), letters - 96, 0).astype(np.int16)
                if len(codes) > 2:
                    total += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"letters": pa.array(at, pa.int32()), "n": total[at]})

    rows = documents.select("text").mapInArrow(count, "letters int, n long").groupBy("letters").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(27**3)
    for row in rows:
        counts[row.letters] = row.n
    return counts.reshape(27, 27, 27)


def disguised(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str]]:
    """(row, span) of what may be a disguised word, lower-cased.

    Look-alikes count next to letters, but a run of three or more after a word is
    ornament. Letters count as stretched from three in a row, and as set apart when
    three or more stand alone with one separator between them.
    """
    # white space between texts keeps spans within their text
    edge = np.full(4, 32, np.uint8)
    text = np.concatenate([edge, np.insert(data, offsets[1:-1], 32), edge])
    bounds = offsets + np.arange(len(offsets)) + 4
    near = lambda flags, k: flags[4 + k : len(flags) - 4 + k]
    letter, sign, folded = _LETTER[text], _SIGN[text], W.SPACED[text]
    alone = np.zeros(len(text), bool)
    alone[1:-1] = letter[1:-1] & ~_SOLID[text[:-2]] & ~_SOLID[text[2:]]
    lookalike = near(sign, 0) & (near(letter, 1) | near(letter, -1) & ~(near(sign, 1) & near(sign, 2)))
    stretched = near(letter, 0) & (near(folded, 0) == near(folded, 1)) & (near(folded, 0) == near(folded, 2))
    linked = alone[:-2] & alone[2:] & _APART[text[1:-1]]
    gaps = np.flatnonzero(folded == 0)
    after = np.unique(np.searchsorted(gaps, np.flatnonzero(lookalike | stretched) + 4))
    spans = list(zip(gaps[after - 1] + 1, gaps[after], strict=True))
    first = np.flatnonzero(linked[2:-2] & linked[4:] & ~linked[:-4]) + 2
    for start in first.tolist():
        end = start
        while linked[end] and text[end + 1] == text[start + 1]:
            end += 2
        spans.append((start, end + 1))
    found = []
    for start, end in spans:
        span = text[start:end].tobytes().strip(_MARKS).decode("utf-8", "replace").lower()
        found.append((int(np.searchsorted(bounds, start, side="right")) - 1, span))
    return found


class Restorer:
    """Restores disguised words with the likeliest reading under a letter model.

    ``known`` tells how often each word occurs; without it, letters set apart are one word.
    """

    def __init__(self, counts: np.ndarray, known: dict[str, int] | None = None):
        self.log = np.log((counts + 0.01) / (counts + 0.01).sum(2, keepdims=True)).tolist()
        known = known or {}
        self.new_word = -math.log(sum(known.values()) + 2)
        self.known = {word: math.log(n) + self.new_word for word, n in known.items()}
        self.longest = max(map(len, self.known), default=0)
        self.remembered = lru_cache(200_000)(self._restore)

    def restore(self, span: str) -> str:
        return self.remembered(span) if len(span) <= _REMEMBERED else self._restore(span)

    def _restore(self, span: str) -> str:
        if not re.fullmatch(r"[a-z](?:[ ._*-][a-z])+", span):
            return self._read(span)
        letters = span[::2]
        if re.search(r"(.)\1\1", letters):
            letters = self._read(letters)
        return " ".join(word if word in self.known else self._read(word) for word in self._words(letters))

    def _words(self, letters: str) -> list[str]:
        """The likeliest words that ``letters`` are made of."""
        ended, unknown = [(0.0, 0)], (-math.inf, 0)  # (score, start) of the last word up to each letter
        for end in range(1, len(letters) + 1):
            score, start = max(unknown, (ended[-1][0] + self.new_word, end - 1))
            unknown = score + _NEW_LETTER, start
            starts = range(max(0, end - self.longest), end)
            ended.append(max([unknown, *((ended[i][0] + self.known[letters[i:end]], i) for i in starts if letters[i:end] in self.known)]))
        words, end = [], len(letters)
        while end:
            start = ended[end][1]
            words.append(letters[start:end])
            end = start
        return words[::-1]

    def _read(self, signs: str) -> str:
        log, restored = self.log, []
        # a path is its score and its letters since all paths last agreed, linked from last to first
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for run in chain(re.finditer(r"(.)\1*", signs, re.DOTALL), [None]):
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            slot = _readings(run[0]) if run else [("`", 0.0)]  # the sign before "a" has code 0, the end of a word
            for (a, b), (score, done) in paths.items():
                for letters, cost in slot:
                    x, y, total = a, b, score + cost
                    for letter in letters:
                        code = ord(letter) - 96 if "`" <= letter <= "z" else 0
                        total += log[x][y][code]
                        x, y = y, code
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = total, (done, letters)
            paths = reached
            if len(paths) == 1 or not run:
                state, (score, done) = max(paths.items(), key=lambda path: path[1][0])
                piece = []
                while done:
                    done, letters = done
                    piece.append(letters)
                restored += reversed(piece)
                paths = {state: (score, None)}
        return "".join(restored).rstrip("`")


@lru_cache(10_000)
def _readings(run: str) -> list[tuple[str, float]]:
    """(letters, log probability) that a run of one sign may stand for."""
    letters = [(x, _CHANGED) for x in LOOKALIKES.get(run[0], "")] or [(run[0], 0.0)]
    # a double letter is seldom one letter; anything longer is stretching of one or two
    one = _CHANGED * 3 if len(run) == 2 else 0.0
    return [(x, cost + one) for x, cost in letters] + [(x * 2, cost) for x, cost in letters if len(run) > 1]


def _stems(data: np.ndarray, offsets: np.ndarray) -> W.Words:
    """The first ``STEM_BYTES`` bytes of each word, which its inflected forms share."""
    inside = W.LETTERS[data] != 0
    beyond = inside.copy()
    for k in range(1, STEM_BYTES + 1):
        beyond[k:] &= inside[:-k]
        beyond[:k] = False
    for cut in offsets[1:-1]:
        beyond[cut : cut + STEM_BYTES] = False
    return W.hash_words(np.where(beyond, np.uint8(32), data), offsets, W.LETTERS)


def _found(texts: pa.Array, restorer: Restorer) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice: first row, rows, and (row, word) of all words as written and as restored."""
    for first, data, offsets in W.text_slices(texts):
        written, stems = W.hash_words(data, offsets, W.LETTERS), _stems(data, offsets)
        rows, hashes = np.concatenate([written.row, stems.row]), np.concatenate([written.hash, stems.hash ^ _STEM])
        if spans := disguised(data, offsets):
            restored = [restorer.restore(span).encode() for _, span in spans]
            cuts = np.cumsum([0, *map(len, restored)])
            extra = W.hash_words(np.frombuffer(b"".join(restored), np.uint8), cuts, W.LETTERS)
            rows = np.concatenate([rows, np.array([row for row, _ in spans])[extra.row]])
            hashes = np.concatenate([hashes, extra.hash])
        yield first, len(offsets) - 1, rows, hashes


def _known_words(texts: list[pa.Array]) -> dict[str, int]:
    """How often each word of unaccented letters occurs, if at least ``LEAST_DOCUMENTS`` times."""
    total: Counter[bytes] = Counter()
    for _, data, offsets in chain.from_iterable(map(W.text_slices, texts)):
        words = W.hash_words(data, offsets, W.LETTERS)
        _, at, n = np.unique(words.hash, return_index=True, return_counts=True)
        for start, end, times in zip(words.start[at].tolist(), words.end[at].tolist(), n.tolist(), strict=True):
            total[words.folded[start:end].tobytes()] += times
    return {word.decode(): n for word, n in total.items() if n >= LEAST_DOCUMENTS and word.isascii()}


def train(documents: DataFrame, labels: DataFrame, counts: np.ndarray, usable: Column | None = None) -> tuple[dict[str, int], np.ndarray, np.ndarray, float]:
    """(known words, sorted word hashes, their weights, bias) from at most ``TRAINING_DOCUMENTS`` labelled documents.

    ``labels`` has doc_id and toxic (1: toxic). Without labelled documents no word
    has a weight and every text scores 0.5.
    """
    def fit(batches):
        batches, seen, marks = list(batches), [], []
        known = _known_words([batch["text"] for batch in batches])
        restorer = Restorer(counts, known)
        for batch in batches:
            marks += batch["label"].to_pylist()
            for _, n, rows, hashes in _found(batch["text"], restorer):
                order = np.lexsort((hashes, rows))
                bounds = np.searchsorted(rows[order], np.arange(n + 1))
                seen += [np.unique(hashes[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        vocabulary, holders = np.unique(np.concatenate(seen), return_counts=True)
        vocabulary = vocabulary[holders >= LEAST_DOCUMENTS]
        examples = []
        for x in seen:
            at = 1 + np.flatnonzero(np.isin(vocabulary, x, assume_unique=True))
            examples.append((np.concatenate([[0], at]), np.ones(len(at) + 1)))
        weights = Ftrl(len(vocabulary) + 1, l1=3.0, positive=True).fit(examples, np.array(marks), EPOCHS).weights()
        used = np.flatnonzero(weights[1:])
        yield pa.RecordBatch.from_pydict({
            "known": [" ".join(known)], "times": [list(known.values())], "words": [vocabulary[used].tobytes()], "weights": [weights[1:][used].tobytes()], "bias": [weights[0]]},
            pa.schema({"known": pa.string(), "times": pa.list_(pa.int64()), "words": pa.binary(), "weights": pa.binary(), "bias": pa.float64()}))

    sample = labelled_sample(documents, labels, "toxic", F.lit(True) if usable is None else usable, TRAINING_DOCUMENTS)
    rows = sample.mapInArrow(fit, "known string, times array<long>, words binary, weights binary, bias double").collect() if sample.head(1) else []
    if not rows:
        return {}, np.zeros(0, np.uint64), np.zeros(0), 0.0
    known = dict(zip(rows[0].known.split(), rows[0].times, strict=True))
    return known, np.frombuffer(rows[0].words, np.uint64), np.frombuffer(rows[0].weights), rows[0].bias


def score(documents: DataFrame, counts: np.ndarray, model: tuple[dict[str, int], np.ndarray, np.ndarray, float]) -> DataFrame:
    """(doc_id, score): the probability that the whole text is toxic.

    One output row for each input row, repeated rows included. Each distinct word
    counts once. A null text scores like an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast((counts, *model))

    def run(batches):
        counts, known, vocabulary, weights, bias = shared.value
        restorer = Restorer(counts, known)
        for batch in batches:
            scores = np.full(batch.num_rows, bias)
            for first, n, rows, hashes in _found(batch["text"], restorer):
                if len(vocabulary):
                    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                    used = vocabulary[at] == hashes
                    pairs = np.unique(rows[used] * len(vocabulary) + at[used])
                    scores[first : first + n] += np.bincount(pairs // len(vocabulary), weights[pairs % len(vocabulary)], n)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(probability(scores))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, learned from two thirds of the labels.

    Documents whose crc32 of the id leaves 1 when divided by 3 are held out of
    training, so their labels measure how well the model generalises.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    counts = letter_counts(documents)
    scores = score(documents, counts, train(documents, labels, counts, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
