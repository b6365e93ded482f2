"""Output jobs checked by exact round trips over sf0.01."""

import json
import os

import pytest

import model
from parley.plans import chat


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, tables):
    return {r.seq: r for r in spark.read.parquet(f"{tables}/chat_messages.parquet").collect()}


def _fields(r):
    return (r.target, r.msg_id, r.date_text, r.flag, r.user_name, r.text)


def test_ndjson_round_trip(spark, tables, rows, scratch):
    back = chat.sink_ndjson(spark, tables, scratch).collect()
    expected = sorted((_fields(r) for r in rows.values()), key=repr)
    assert sorted((tuple(r) for r in back), key=repr) == expected
    written = spark.read.text(scratch + "/ndjson").collect()
    assert len(written) == len(rows)
    assert all(set(json.loads(w.value)) == {"target", "id", "date", "flag", "user", "text"} for w in written[:50])


def test_publish_keeps_author_order(spark, tables, rows, scratch):
    chat.publish_chat_to_topic(spark, tables, scratch, partitions=4).collect()
    records = spark.read.parquet(scratch + "/topic").collect()
    assert len(records) == len(rows)
    parts_of = {}
    for rec in records:
        parts_of.setdefault(rec.key, set()).add(rec.partition)
        value = json.loads(bytes(rec.value).decode("utf-8"))
        src = rows[rec.seq]
        assert value["text"] == (None if src.text is None else "".join(c if ord(c) <= 0xFF else "?" for c in src.text))
        assert (value["user"], value["id"]) == (src.user_name, src.msg_id)
        assert rec.key == (None if src.user_name is None else src.user_name.encode("utf-8"))
    assert all(len(p) == 1 for p in parts_of.values())
    by_partition = {}
    for rec in records:
        by_partition.setdefault(rec.partition, []).append((rec.offset, rec.seq))
    for entries in by_partition.values():
        entries.sort()
        assert [o for o, _ in entries] == list(range(len(entries)))
        assert [s for _, s in entries] == sorted(s for _, s in entries)


def test_routes_transcript_and_head_outputs(spark, tables, rows, scratch):
    routes = {r.seq: r.route for r in chat.route_messages(spark, tables, scratch + "/r").collect()}
    assert set(routes) == set(rows)
    written = chat.render_transcript(spark, tables, scratch + "/t")
    lines = [r.value for r in spark.read.text(scratch + "/t/transcript").collect()]
    ordered = [r.line for r in written.orderBy("seq").collect()]
    assert "\n".join(lines) == "\n".join(ordered)
    head = chat.head_messages(spark, tables, n=-25, out_dir=scratch + "/h")
    assert sorted(r.seq for r in head.collect()) == sorted(rows)[:-25]
