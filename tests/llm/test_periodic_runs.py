"""Runs of repeated words against a brute-force search. All texts are made up."""

import random
import re
from hashlib import sha256

from parley.llm import periodic_runs


def runs_by_definition(words):
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(24, 3 * period):
                stretch = words[start : start + length]
                if not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(draw, letters):
    words = draw.choices(letters, k=draw.randint(0, 40))
    for _ in range(draw.randint(1, 4)):
        period = draw.choices(letters, k=draw.randint(1, 12))
        words += period * draw.randint(2, 7) + period[: draw.randint(0, len(period))] + draw.choices(letters, k=draw.randint(0, 9))
    return words * draw.choice((1, 1, 3))


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for letters in ("a", "ab", "abc", "abcdefghijklmnopqrstuvwxyz"):
        for _ in range(60):
            words = repetitive(draw, letters)
            assert periodic_runs.find_runs(words) == runs_by_definition(words)


def test_report(spark):
    draw = random.Random(6)
    texts = [None, "", " \t", "one two", "x " * 30_000, "A a " * 12, "é b " * 24]
    texts += ["  ".join(repetitive(draw, [f"w{k}" for k in range(k % 9 * 20 + 2)])) for k in range(60)]
    texts.append(" ".join(f"line of boilerplate text {k} " + "buy now " * k for k in range(40)))
    rows = [(k // 2 if k < 6 else None if k == 7 else k, text, "clash", "clash") for k, text in enumerate(texts)]  # some ids repeat
    schema = "doc_id long, text string, runs string, start string"
    got = periodic_runs.run_report(spark.createDataFrame(rows, schema).repartition(3)).collect()
    want = []
    for number, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_definition(words) if len(set(words)) > 1 or not words else [(0, len(words), 1)] * (len(words) >= 24)
        lost = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        kept = " ".join(word for k, word in enumerate(words) if k not in lost)
        want.append((number, len(runs), *best, runs and best[1] * 1000 // best[2] or None,
                     sha256(listed.encode()).hexdigest(), sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert periodic_runs.run_report(spark.createDataFrame([], schema)).count() == 0
