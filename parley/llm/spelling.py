"""Groups of spelling variants: words one letter apart, led by the most frequent.

Words at most one edit apart are found by walking all words at once through a trie. The
trie is a table of edges (node, label, child) without unbranched nodes, so a label may
hold many letters. A state (word, position, node, edits) says that the path to a node
spells the word up to a position with so many edits. Each step joins all states with the
edge table and keeps those whose label goes on spelling the word. States with one edit
that end with their word at the end of another word give a pair of neighbours.

Two words one edit apart agree in their first or in their last half. A second trie of
reversed words therefore lets each walk begin at a word's own nodes past its middle,
where nodes have few edges and no single node meets a large share of all words.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.session import new_run_dir

MIN_LETTERS = 5
MIN_COUNT = 3
#: A form must be so many times as frequent as the word it replaces.
LEAD = 2
WORD = re.compile("[a-zÀ-ÿ]+")
_HELD_WORDS = 1 << 18


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): the words of all texts with at least MIN_LETTERS letters and MIN_COUNT occurrences.

    Words are runs of Latin letters up to U+00FF with A-Z lower-cased. Null texts have none.
    """
    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    counts.update(WORD.findall(text.as_py().encode().lower().decode()))  # lower() of bytes changes A-Z alone
                if len(counts) > _HELD_WORDS:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    rows = documents.select("text").mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _counted(counts: Counter) -> pa.RecordBatch:
    long = [(word, n) for word, n in counts.items() if len(word) >= MIN_LETTERS]
    return pa.RecordBatch.from_arrays([pa.array([word for word, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])


def _letters(text: str, start: str, length: str = "1000000000") -> Column:
    """Letters of a text from a 0-based position on."""
    return F.expr(f"substring({text}, {start} + 1, {length})")


def _spelled_paths(words: DataFrame) -> DataFrame:
    """(reversed, letters, path): each word, and each word reversed, with the trie nodes it passes.

    A node is named by a hash of the letters up to it. It has its depth, whether a word
    ``ends`` there, the letters that go on from it (``heads``, bits of their code modulo 64)
    and whether this word is the one that tells of the edge leading to it (``leads``).
    """
    letters = words.select(F.inline(F.array(
        F.struct(F.lit(False).alias("reversed"), F.col("word").alias("letters")),
        F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("letters")))))
    letters = letters.withColumn("word_id", F.xxhash64("reversed", "letters"))
    # no walk begins above half the length of the shortest words
    prefixes = letters.select("*", F.explode(F.sequence(F.lit(MIN_LETTERS // 2), F.char_length("letters"))).alias("depth")).select(
        "word_id", "depth", F.xxhash64("reversed", _letters("letters", "0", "depth")).alias("node"), F.ascii(_letters("letters", "depth", "1")).alias("next"))
    same = Window.partitionBy("node")
    nodes = prefixes.select(
        "word_id", "depth", "node", F.min("next").over(same).alias("least"), F.max("next").over(same).alias("most"),
        F.bit_or(F.expr("if(next = 0, 0L, shiftleft(1L, next % 64))")).over(same).alias("heads"), (F.min("word_id").over(same) == F.col("word_id")).alias("leads"))
    nodes = nodes.where((F.col("depth") == MIN_LETTERS // 2) | (F.col("least") < F.col("most")) | (F.col("least") == 0))
    paths = nodes.groupBy("word_id").agg(F.sort_array(F.collect_list(F.struct("depth", "node", (F.col("least") == 0).alias("ends"), "heads", "leads"))).alias("path"))
    return letters.join(paths, "word_id").drop("word_id")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, other): all pairs of distinct words that one inserted, deleted or replaced letter makes equal, both ways round."""
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    paths = stored(_spelled_paths(words), "paths")
    edges = paths.select("letters", F.explode(F.expr("transform(slice(path, 2, size(path)), (below, i) -> struct(path[i] as above, below))")).alias("step"))
    edges = edges.where("step.below.leads").select(
        F.col("step.above.node").alias("node"), F.col("step.below.node").alias("child"),
        _letters("letters", "step.above.depth", "step.below.depth - step.above.depth").alias("label"), "step.below.ends", "step.below.heads")
    # each step joins the same edges, so they are dealt and sorted once
    edges = edges.repartition("node").sortWithinPartitions("node").persist(StorageLevel.DISK_ONLY)

    own = paths.select("reversed", "letters", F.inline("path")).where("depth >= if(reversed, ceil(char_length(letters) / 2), floor(char_length(letters) / 2))")
    states = own.where("heads != 0").select("reversed", "letters", "node", F.col("depth").alias("position"))
    # A word leaves its own path where another one has a different letter. It looks for
    # words that have a letter more or a greater letter there; the others look for it.
    edited = F.expr("""array(
        if(substring(letters, position + 1, char_length(label) - 1) = substring(label, 2), position + char_length(label) - 1, null),
        if(position < char_length(letters) and substring(letters, position + 1, 1) < label
           and substring(letters, position + 2, char_length(label) - 1) = substring(label, 2), position + char_length(label), null))""")
    level = states.join(edges, "node").where("not startswith(label, substring(letters, position + 1, 1)) or position = char_length(letters)").withColumn("position", F.explode(edited))
    spelled = "substring(letters, position + 1, char_length(label)) = label"
    ended = "ends and position = char_length(letters)"
    alive = "position < char_length(letters) and shiftright(heads, ascii(substring(letters, position + 1, 1)) % 64) & 1 = 1"
    found = []
    while True:
        level = level.select("reversed", "letters", F.col("child").alias("node"), "position", "ends", "heads").where(f"({ended}) or ({alive})")
        level = stored(level, f"level-{len(found)}")
        found.append(level.where(ended).select("reversed", "letters", "node"))
        states = level.where(alive).select("reversed", "letters", "node", "position")
        if states.isEmpty():
            break
        level = states.join(edges, "node").where(spelled).withColumn("position", F.expr("position + char_length(label)"))
    edges.unpersist()

    ends = words.select("word", F.explode(F.array(F.xxhash64(F.lit(False), "word"), F.xxhash64(F.lit(True), F.reverse("word")))).alias("node"))
    pairs = reduce(DataFrame.union, found).join(ends.withColumnRenamed("word", "other"), "node")
    pairs = pairs.select(F.expr("if(reversed, reverse(letters), letters)").alias("word"), "other").where(F.levenshtein("word", "other", 1) == 1).distinct()
    return pairs.select(F.inline(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))))


def spelling_groups(documents: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n): the spelling that each word of the texts most likely stands for.

    ``form`` is the most frequent word one letter away (of equal ones the first in
    code-point order) if it is at least LEAD times as frequent, ``root`` the last form when
    forms are followed from word to word, or the word itself. Rows may repeat and have any
    id; without words there are no rows.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "spelling-words")
    count_words(documents).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = neighbours(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    top = near.groupBy("word").agg(F.count("*").alias("n_near"), F.max("other_n").alias("form_n"))
    forms = near.join(top.select("word", F.col("form_n").alias("other_n")), ["word", "other_n"]).groupBy("word").agg(F.min("other").alias("form"))
    rows = words.join(top, "word", "left").join(forms, "word", "left")
    led = F.col("form_n") >= LEAD * F.col("n")
    rows = rows.select("word", F.when(led, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, F.col("form_n")).alias("form_n"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    # every form is LEAD times as frequent as its word, so chains are short; each round doubles what is followed
    links, level = rows.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        level += 1
        links.write.parquet(f"{folder}/links-{level}")
        links = spark.read.parquet(f"{folder}/links-{level}")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return rows.join(links.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
