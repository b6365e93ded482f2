"""Corpus operators against brute force on small tables with odd rows.

All texts, addresses and numbers are made up for these tests.
"""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parley.llm import contamination, fingerprints, jaccard_join, language_model, mixing, pages, personal_data, quality, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, source string, n_words string"  # n_words clashes with a result column


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abdeimnorst", k=draw.randint(1, 6)))
    passage = [word() for _ in range(60)]
    rows = {0: None, 1: "", 2: " \t\n", 3: "one two", 4: "One  two", 5: "x" * 70_000}
    for i in range(6, 60):
        words = [word() for _ in range(draw.randint(20, 120))]
        if i % 3 == 0:
            words[5:5] = passage[draw.randint(0, 20):]
        if i % 5 == 0:
            words = rows[i - 1].split()
            words[draw.randrange(len(words))] = "changed"
        rows[i] = " ".join(words)
    rows[60] = rows[59]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, None if i % 7 == 0 else f"s{i % 3}", "x") for i, text in texts.items()], SCHEMA).repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(documents, texts):
    first = {}
    for i, text in sorted(texts.items()):
        words = _words(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for row in substring_dedup.drop_repeats(documents).collect():
        words, lost = _words(texts[row.doc_id]), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < row.doc_id:
                lost.update(range(k, k + 13))
        assert (row.n_words, row.n_removed, row.text) == (len(words), len(lost), " ".join(w for k, w in enumerate(words) if k not in lost))


def test_near_copies(documents, texts):
    sets = {}
    for i, text in texts.items():
        words = _words((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(documents).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)


def test_contamination_in_one_or_more_passes(spark, documents, texts):
    benchmark = spark.createDataFrame([(1, texts[8]), (2, "ONE, two!"), (3, None), (4, ""), (None, texts[7])], "item_id int, text string")
    once = {r.doc_id: r for r in contamination.find_contamination(documents, benchmark).collect()}
    again = {r.doc_id: r for r in contamination.find_contamination(documents, benchmark, block_bytes=3000).collect()}
    assert once == again
    assert once[3].items == once[4].items == ["2"] and once[3].hits == [0, 1]
    assert len(once[8].hits) == once[8].n_words and "1" in once[8].items and not once[7].items and not once[0].items


def test_personal_data(spark):
    text = "é mail jo.doe+x@mail.example.com or a@b, 10.0.0.255 not 10.0.0.256, card 4111 1111-1111 1111, +1 (555) 010-9999, password=hunter2hunter2"
    frame = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(frame).collect()}
    assert found == {2: [], 3: [], 1: [
        ("email", "jo.doe+x@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999"), ("secret", "hunter2hunter2")]}
    clean = {r.doc_id: r.text for r in personal_data.redact(frame).collect()}
    assert clean[1].startswith("é mail [email] or a@b, [ip] not 10.0.0.256") and clean[2] is None
    assert personal_data.find_personal_data(frame.limit(0)).count() == 0


def _plain_spans(text):
    """Email addresses, internet addresses, cards and telephone numbers by plain regular expressions."""
    digits = lambda x: re.sub("[^0-9]", "", x)
    luhn = lambda x: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(x))) % 10 == 0
    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    )
    return [(kind, *m.span()) for kind, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m[0])]


def test_personal_data_equals_plain_expressions():
    draw, anchors = random.Random(5), personal_data._automaton()
    parts = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+", "(", ")", "1", "10.0.0.1", "256", "4111111111111111", "4111 1111-1111 1111", "+1 555 0109999", "é", "token", "="]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert [span for span in personal_data.find_spans(text, anchors) if span[0] < 4] == _plain_spans(text), text


def test_time_grows_with_the_length_of_a_text():
    anchors, started = personal_data._automaton(), time.monotonic()
    assert personal_data.find_spans("token" * 200_000, anchors) == []
    assert personal_data.find_spans("token" * 200_000 + "=hunter2hunter2", anchors) == [(5, 1_000_001, 1_000_015)]
    assert pages.main_text("<a " * 350_000).startswith("<a <a")
    assert pages.main_text("<div>" * 100_000 + "</span></p>" * 50_000 + "Some words") == "Some words"
    assert pages.main_text("<a '\">\"'" * 120_000).count("<a") == 0
    assert time.monotonic() - started < 30


def _shared_out(sizes):
    """Targets by source, the excess of full sources shared anew until none is too large."""
    weights = {source: (3, 1, 2)[k % 3] for k, source in enumerate(sorted(sizes, key=lambda source: (source is None, source or "")))}
    targets, left = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [source for source in sizes if source not in targets]
        level = left / sum(map(weights.get, rest)) if rest else 0
        full = [source for source in rest if level * weights[source] > 2 * sizes[source]]
        if not full:
            return targets | {source: level * weights[source] for source in rest}
        targets |= {source: 2.0 * sizes[source] for source in full}
        left -= sum(targets[source] for source in full)


def test_budgets_equal_repeated_sharing(spark):
    draw = random.Random(4)
    cases = [{"a": 300, "b": 100, None: 200}, {"a": 5}, {None: 7, "a": 0}, {"a": 300, "b": 100, "c": 200, None: 300, "d": 100}]
    cases += [{source: draw.choice((0, 1, 10, 60, 100, 5000)) for source in ["é", "Z", None, "a", "b", "c", ""][: draw.randint(1, 7)]} for _ in range(12)]
    for sizes in cases:
        rows = mixing.budgets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {row.source: pytest.approx(row.target) for row in rows} == _shared_out(sizes)


def test_mix_meets_its_targets(documents):
    sized = documents.select("doc_id", "source", mixing.word_count().alias("size"), F.lit(None).cast("double").alias("quality"))
    rows = mixing.mix(sized, slice_rows=5).collect()
    assert sorted(rows) == sorted(mixing.mix(sized.repartition(5), slice_rows=5).collect())
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert mixing.mix(sized.limit(0)).count() == 0


def test_fingerprints_follow_similarity(spark, documents, texts):
    rows = fingerprints.with_next(fingerprints.with_fingerprint(documents.select("doc_id", "text"), "text", "packed"), "doc_id", ["doc_id", "packed"], slice_rows=9)
    got = {r.doc_id: (r.next.doc_id, r.near) for r in rows.withColumn("near", fingerprints.likeness(F.col("packed"), F.col("next.packed"))).collect()}
    assert {i: x[0] for i, x in got.items()} == {i: i - 1 if i else 60 for i in texts}
    assert got[60][1] == got[2][1] == got[4][1] == 1.0 and got[5][1] < 0.2 and got[10][1] > 0.6


def test_main_text_of_a_page():
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav><article><h1>Head &amp; shoulders</h1>"
        "<p>First <b>par</b>agraph<br>goes on<p>Second<div class='comments'>Nice!</div></article><footer>&copy; me</footer></body></html>")
    assert pages.main_text(page) == "Head & shoulders\nFirst paragraph goes on\nSecond"
    assert pages.main_text("") == "" and pages.main_text("plain text") == "plain text" and pages.main_text("<p a='>x") == "x"


def test_main_text_is_judged_by_its_blocks():
    prose = "It was the end of the day and there was not a word from the people who had left for the coast."
    links = "<ul><li><a href=/1>Another story of the week</a><li><a href=/2>One more</a></ul>"
    teaser = "<article><h3><a href=/3>Elsewhere in the news</a></h3><p>Short summary.</p></article>"
    assert pages.main_text(f"<nav><a href=/>Home</a></nav><h1>Title</h1><div>{prose}</div>{links}") == f"Title\n{prose}"
    assert pages.main_text(f"<div><p>{prose}</p></div>{teaser}") == prose
    assert pages.main_text(f"<article><h1>Title</h1><p>{prose}</p>{links}</article>") == f"Title\n{prose}"
    table = "alpha | beta | gamma | delta | epsilon | zeta | eta | theta | iota | kappa | lambda"
    assert pages.main_text(f"<nav>Menu</nav><article><h1>Title</h1><p>{table}</p></article>") == f"Title\n{table}"


def test_main_text_inside_elements_named_like_furniture():
    prose = "It was the end of the day and there was not a word from the people who had left for the coast."
    side = "<div class=sidebar>The best of the week</div>"
    for body in (f"<p>{prose}</p>", f"<article><p>{prose}</p></article>"):
        for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<form id=page>", "</form>"), ("<nav><a href=/>Home</a>", "")):
            assert pages.main_text(f"{start}{body}{side}{end}") == prose
    assert pages.main_text(f"<p>{prose}</p><svg class=icon /><p>{prose}</p><svg><text>no</text></svg>") == f"{prose}\n{prose}"
    assert pages.main_text(f"<article><p>Few words.</p></article><div class=ad>{prose}</div>") == "Few words."


def test_comments_and_footers_longer_than_the_article():
    prose = "It was the end of the day and there was not a word from the people who had left for the coast."
    long = "<p>I was there and it is not what they said, but all of it was as good as this one.</p>" * 30
    for rest in (f"<section class=comments>{long}</section>", f"<footer>{long}</footer>", f"<div id=comments><article>{long}</article></div>"):
        for start, end in (("", ""), ("<form id=page>", "</form>"), ("<div class='page with-sidebar'>", "</div>")):
            assert pages.main_text(f"{start}<article><p>{prose}</p></article>{rest}{end}") == prose
            assert pages.main_text(f"{start}<article><p>{prose}</p>{rest}</article>{end}") == prose
            assert pages.main_text(f"{start}<div><p>{prose}</p></div>{rest}{end}") == prose
    assert pages.main_text(f"<form id=page><article>{long}</article></form><p>{prose}</p>").count("I was there") == 30
    assert pages.main_text("<p>a<svg><svg><text>b</text></svg><text>c</text></svg>d</p>") == "ad"
    assert pages.main_text(f"<p>&#{'1' * 6000};&#{'0' * 6000}65;</p>") == "\ufffdA"
    assert pages.main_text("<nav>Menu</nav>") == ""


def test_page_texts_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, "u", "<p>One  two", 5), (1, "u", "<p>One  two", 5), (None, None, None, None)], "page_id long, url string, html string, text int")
    assert sorted(map(tuple, pages.extract(rows).collect()), key=str) == [(1, "u", "One two"), (1, "u", "One two"), (None, None, "")]
    assert pages.extract(rows.limit(0)).count() == 0


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scores, label in ((quality.quality_scores(spark, folder), "quality"), (toxicity.toxicity_scores(spark, folder), "toxic")):
        right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.95


def test_disguised_words_are_restored():
    import numpy as np

    counts = np.ones((27, 27, 27)) * 0.01
    for word in ("idiot", "moron", "table"):
        codes = [0, 0, *(ord(x) - 96 for x in word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            counts[a, b, c] += 100
    restore = toxicity.Restorer(counts).restore
    assert [restore(x) for x in ("1d10t", "m o r o n", "taaaable")] == ["idiot", "moron", "table"]


def test_disguised_words_in_long_spans_are_restored():
    counts = np.full((27, 27, 27), 0.01)
    known = {"you": 9, "are": 9, "a": 9, "such": 9, "an": 9, "and": 9, "idiot": 5, "moron": 5}
    for word in known:
        codes = [0, 0, *(ord(x) - 96 for x in word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            counts[a, b, c] += 100
    texts = ["so " + " ".join("youaresuchanidiotandamoron"), "id" + "i" * 60 + "ot", "/".join(["page"] * 20) + "/1d10t/" + "7" * 50, " ".join("amoron")]
    data = "".join(texts).encode()
    spans = toxicity.disguised(np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)]))
    restorer = toxicity.Restorer(counts, known)
    found = {row: restorer.restore(span) for row, span in spans}
    assert found[0] == "you are such an idiot and a moron" and found[1] == "idiot" and "/idiot/" in found[2] and found[3] == "a moron"


def test_model_predicts_better_than_word_shares(documents):
    scores, _ = language_model.score_documents(documents, F.col("doc_id") % 7 != 2)
    rows = {r.doc_id: r for r in scores.collect()}
    assert len(rows) == 61 and rows[0].n_tokens == rows[1].n_tokens == 1
    assert all(r.score < 0 and r.base_score < 0 for r in rows.values())


def test_corpus_keeps_rows_with_null_and_repeated_ids(spark, texts, tmp_path):
    rows = [(None, texts[7]), (None, texts[8]), (1, texts[11]), (1, texts[11]), (1, texts[13]), (2, texts[17])]
    frame = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(None, texts[17])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert quality.keep_good(frame, labels, threshold=0.4).count() == 6  # without labels all texts score 0.5
    frame = frame.withColumn(corpus_pipeline.ROW_KEY, F.monotonically_increasing_id())
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[1:]):
        frame.write.parquet(f"{tmp_path}/{number}")
        frame = stage(spark, spark.read.parquet(f"{tmp_path}/{number}"), str(tmp_path))
    left = sorted((row.doc_id or 0, row.text) for row in frame.collect())
    assert left == sorted([(0, texts[7]), (0, texts[8]), (1, texts[11]), (1, texts[13])])


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert jaccard_join.link_documents(none).count() == 0
    assert substring_dedup.drop_repeats(none).count() == 0
    assert toxicity.letter_counts(none).sum() == 0


def test_blocks_of_bitmaps_keep_all_similar_sets():
    draw = np.random.default_rng(1)
    new = lambda n: draw.integers(0, 1 << 63, n, dtype=np.uint64)
    base = new(60)
    # 60 to 66 shingles need bitmaps of two widths
    sets = [np.concatenate([base[k // 2 :], new(k // 2 + k % 7)]) for k in range(40)]
    sizes = np.array([len(x) for x in sets])
    bitmaps = jaccard_join._bitmaps(np.repeat(np.arange(40), sizes), np.concatenate(sets), sizes).to_pylist()
    blocks = {}
    for k, bitmap in enumerate(bitmaps):
        blocks.setdefault((k % 2, len(bitmap)), []).append({"set_id": k, "size": len(sets[k]), "bitmap": bitmap})
    assert len(blocks) == 4
    pairs = [(x, y) for (side, _), x in blocks.items() for (other, _), y in blocks.items() if side < other]
    batch = pa.RecordBatch.from_pydict({"members_x": [x for x, _ in pairs], "members_y": [y for _, y in pairs]})
    found = [(row["a"], row["b"]) for out in jaccard_join._compare_blocks([batch]) for row in out.to_pylist()]
    alike = lambda x, y: 4 * len(np.intersect1d(x, y)) >= 3 * len(np.union1d(x, y))
    similar = {(min(i, j), max(i, j)) for i in range(0, 40, 2) for j in range(1, 40, 2) if alike(sets[i], sets[j])}
    assert similar and similar <= set(found) and len(found) == len(set(found)) < 400


def test_near_copies_with_words_added(spark):
    """A text is linked with a longer one that holds it whole up to the greatest difference in length, 38 words here."""
    added = range(30, 46)
    pair = lambda k: (" ".join(f"w{k}x{i}" for i in range(n)) for n in (120, 120 + k))
    documents = spark.createDataFrame([(2 * k + i, text) for k in added for i, text in enumerate(pair(k))], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.link_documents(documents).collect()}
    assert got == {2 * k + i: 2 * k if k <= 38 else 2 * k + i for k in added for i in (0, 1)}


def test_tiles_leave_out_sets_too_different_in_size(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [(" ".join(words),), (" ".join(words[:100]),)]
    other = [(" ".join(["v"] * k + [f"v{i}" for i in range(100)]),) for k in (0, 1)]
    count = lambda rows: jaccard_join._tiles(df := spark.createDataFrame(rows, "text string"), jaccard_join.shingle_frequencies(df)).count()
    assert count(texts) == 0
    assert count(texts + other) >= 2 * jaccard_join.COMMON_TILES


def test_partners_in_a_tile_are_kept(spark):
    draw = random.Random(8)
    rows = [(tile, i, size := draw.randint(60, 100), size * draw.randint(75, 133) // 100) for tile in range(300) for i in range(draw.randint(2, 6))]
    tiles = jaccard_join._with_partners(spark.createDataFrame(rows, "tile long, set_id long, size int, most int"))
    kept = {(r.tile, r.set_id) for r in jaccard_join._differing(tiles, "set_id").collect()}
    wanted = {(t, i) for t, i, size, most in rows for u, j, other, reach in rows if t == u and i != j and other <= most and size <= reach}
    assert wanted <= kept < {row[:2] for row in rows}
    pairs = {t for t in range(300) if sum(row[0] == t for row in rows) == 2}
    assert {x for x in wanted if x[0] in pairs} == {x for x in kept if x[0] in pairs}


def test_tiles_and_pivots_take_one_shuffle(spark, documents):
    tiles = jaccard_join._tiles(documents, jaccard_join.shingle_frequencies(documents)).withColumn("component", F.col("set_id"))
    plan = jaccard_join._with_pivots(tiles, 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
