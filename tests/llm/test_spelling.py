"""Spelling variants against a brute-force search. All words are made up."""

import random
import re
from collections import Counter

from parley.llm import spelling


def deletions(word):
    return {word[:k] + word[k + 1 :] for k in range(len(word))}


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return min(a, b, key=len) in deletions(max(a, b, key=len))


def by_definition(texts):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    rows = {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        form = min(others, key=lambda other: (-counts[other], other), default=None)
        rows[word] = [form if form and counts[form] >= 2 * n else None, n, len(others)]
    out = []
    for word, (form, n, count) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out.append((word, form, root, n, count, form and counts[form]))
    return sorted(out)


def test_groups_equal_brute_force(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcÀé", k=draw.randint(3, 9))) for _ in range(350)]
    words += ["stretched" + "d" * k for k in range(9)] + ["a" * 3_000, "a" * 3_001, "a" * 2_999 + "b", "x" * 40]
    texts = [None, "", "12 .. ß", "Stretched,STRETCHED×stretched"]
    texts += [" ".join(draw.choices(words, [1 / (k % 50 + 1) for k in range(len(words))], k=400)) for _ in range(12)] + [" ".join(words[-5:])] * 3
    rows = [(k // 2, text, "clash", "clash") for k, text in enumerate(texts)]  # ids repeat
    schema = "doc_id long, text string, word string, n string"
    got = spelling.spelling_groups(spark.createDataFrame(rows, schema).repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == by_definition(texts)


def test_no_words(spark):
    schema = "doc_id long, text string"
    assert spelling.spelling_groups(spark.createDataFrame([], schema)).count() == 0
    assert spelling.spelling_groups(spark.createDataFrame([(1, "few words here")], schema)).count() == 0
