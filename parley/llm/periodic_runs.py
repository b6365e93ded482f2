"""Stretches of text that repeat themselves: boilerplate loops and stuck generators.

A run is a longest stretch of words in which words one period apart are equal, for
three periods or more. Runs are found with a suffix automaton. Its states form a tree
by their suffix links, and the suffixes of the text read so far are a path to the root.
Each further word accesses the path of its own prefix and recolours it with its
position. The segments of old colour on the way tell where each suffix ended last. A
segment reaching as far back as its distance is a square, and the squares of one start
and distance make up a run.

The tree is known before the words are read again, so its preferred paths are fixed as
heavy paths, each with a stack of coloured segments. An access crosses few of them and
removes each segment once.

Only stretches in which every short word sequence recurs close by can hold runs. Those
are found for many documents at once, so most texts never reach the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.llm.substring_dedup import split_words

MIN_WORDS = 24
MIN_PERIODS = 3
#: In a run of MIN_WORDS words and three periods, each sequence of so many words recurs
#: one period further on or back.
_GRAM = MIN_WORDS // MIN_PERIODS


def _automaton(sequence: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(suffix link and longest length of each state, state of each prefix)."""
    link, length, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for symbol in sequence:
        state = len(link)
        link.append(0)
        length.append(length[last] + 1)
        steps.append({})
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] > length[at] + 1:
                copy = len(link)
                link.append(link[target])
                length.append(length[at] + 1)
                steps.append(steps[target].copy())
                link[target] = copy
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return link, length, prefixes


def _path_heads(link: list[int], length: list[int]) -> list[int]:
    """The top state of the heavy path that each state lies on."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        parent = link[state]
        size[parent] += size[state]
        if heavy[parent] < 0 or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    head = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state and link[state]:
            head[state] = head[link[state]]
    return head


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence, by start, then period."""
    numbers: dict = {}
    link, length, prefixes = _automaton([numbers.setdefault(word, len(numbers)) for word in words])
    head = _path_heads(link, length)
    colours: list[list[tuple[int, int]]] = [[] for _ in link]
    ends: dict[tuple[int, int], int] = {}
    for now, state in enumerate(prefixes):
        while state > 0:
            top, reach = head[state], length[state]
            segments, upto = colours[top], 0
            while segments and segments[-1][0] <= reach:
                upto, before = segments.pop()
                if upto >= (MIN_PERIODS - 1) * (now - before):
                    ends[before - upto + 1, now - before] = now
            if segments and upto < reach and reach >= (MIN_PERIODS - 1) * (now - segments[-1][1]):
                before = segments[-1][1]
                ends[before - reach + 1, now - before] = now
            segments.append((reach, now))
            state = link[top]
    runs = ((start, end - start + 1, period) for (start, period), end in ends.items())
    return sorted((run for run in runs if run[1] >= MIN_WORDS), key=lambda run: (run[0], run[2]))


def _stretches(words: W.Words) -> list[tuple[int, int, int]]:
    """(row, first word, end) of the stretches of a slice that can hold runs."""
    hashes, first = W.ngrams(words, _GRAM)
    if not len(first):
        return []
    rows = words.row[first]
    order = np.argsort(hashes ^ W.mix(rows.astype(np.uint64)), kind="stable")
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    gap = np.where(same, first[order[1:]] - first[order[:-1]], np.iinfo(np.int64).max)
    near = np.full(len(first), np.iinfo(np.int64).max)
    near[order[1:]] = gap
    near[order[:-1]] = np.minimum(near[order[:-1]], gap)
    keep = np.flatnonzero(near < np.iinfo(np.int64).max)
    while len(keep):
        new = np.ones(len(keep), bool)
        new[1:] = (first[keep[1:]] != first[keep[:-1]] + 1) | (rows[keep[1:]] != rows[keep[:-1]])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(keep)))
        spans = np.repeat(sizes + _GRAM - 1, sizes)
        fits = (spans >= MIN_WORDS) & (near[keep] <= spans // MIN_PERIODS)
        if fits.all():
            begin = np.cumsum(words.counts()) - words.counts()
            row, start = rows[keep[starts]], first[keep[starts]]
            return list(zip(row.tolist(), (start - begin[row]).tolist(), (start - begin[row] + sizes + _GRAM - 1).tolist(), strict=True))
        keep = keep[fits]
    return []


def collapse_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, text): the runs of each document, and its text with each run cut to one period.

    Runs give their first word, length and period in words, by start, then period. The
    words left are joined by single spaces. Null and empty texts have no runs and an
    empty text. Each row is treated by itself, whatever its id, and other columns are
    ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches):
        for batch in batches:
            for at, data, offsets in W.text_slices(batch["text"]):
                size = len(offsets) - 1
                stretches: dict[int, list[tuple[int, int]]] = {}
                for row, start, end in _stretches(W.hash_words(data, offsets, W.SPACED_CASED)):
                    stretches.setdefault(row, []).append((start, end))
                found, kept = [], []
                for row, text in enumerate(batch["text"].slice(at, size).to_pylist()):
                    words = split_words(text or "")
                    runs = [(start + first, length, period) for first, end in stretches.get(row, [])
                            for start, length, period in find_runs(words[first:end])]
                    if runs:
                        lost = np.zeros(len(words) + 1, np.int64)
                        for start, length, period in runs:
                            lost[start + period] += 1
                            lost[start + length] -= 1
                        words = [words[k] for k in np.flatnonzero(np.cumsum(lost[:-1]) == 0).tolist()]
                    found.append([dict(zip(("start", "length", "period"), values, strict=True)) for values in runs])
                    kept.append(" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, size), pa.array(found, pa.list_(run)), pa.array(kept, pa.string())], ["doc_id", "runs", "text"])

    return documents.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the most periods; of equal ones the first, then that of
    the least period, counts.
    """
    def more_periods(best, run):
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    rows = collapse_runs(documents)
    best = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), more_periods)
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period)), "\n")
    return rows.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
