"""Jobs keep their input, and cope with lines, payloads and tables at the edge of the rules."""

import os

import pytest
from parley.operators.lines import quarantine_lines
from parley.plans import chat, lines
from parley.functions.text import csv_fields


def _corpus(scratch, name):
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    with open(os.path.join(folder, "chat-1.csv"), "wb") as f:
        f.write(b"one\ntwo\n")
    return folder


@pytest.mark.parametrize("source, target", [
    ("corpus", "."), ("a/corpus/inner", "a"), ("x", "x/../x"), ("table", "."), ("data", "data/out")])
def test_repair_refuses_to_touch_its_input(spark, scratch, source, target):
    folder = _corpus(scratch, source)
    if target == "x/../x":
        target = "x/../x/table/.."
    with pytest.raises(ValueError, match="overlaps the input"):
        lines.repair_utf8_files(spark, folder, os.path.join(scratch, target))
    with open(os.path.join(folder, "chat-1.csv"), "rb") as f:
        assert f.read() == b"one\ntwo\n"


def test_repair_writes_beside_its_input(spark, scratch):
    folder = _corpus(scratch, "in")
    table = lines.repair_utf8_files(spark, folder, scratch)
    assert [r.line_text for r in table.orderBy("line_id").collect()] == ["one", "two"]
    parts = sorted(p for p in os.listdir(os.path.join(scratch, "corpus")) if p.startswith("part-"))
    assert "".join(open(os.path.join(scratch, "corpus", p)).read() for p in parts) == "one\ntwo\n"


def test_empty_fields_split_like_others(spark):
    given = [",1,d,f,u,hello", ",a,b,c,d,e,g", ",,,", '"",x', "", "a,", '"a,b",c']
    rows = spark.createDataFrame([(x,) for x in given], "line string").select(csv_fields("line").alias("f")).collect()
    assert [r.f for r in rows] == [
        ["", "1", "d", "f", "u", "hello"], ["", "a", "b", "c", "d", "e", "g"], ["", "", "", ""], ['""', "x"], [""], ["a", ""], ['"a,b"', "c"]]


def test_load_returns_no_row_when_all_lines_are_rejected(spark, scratch):
    bad = spark.createDataFrame([(1, "chat-1.csv", b"torn line")], "line_id long, file_name string, line binary")
    bad.write.parquet(f"{scratch}/chat_lines.parquet")
    loaded = lines.load_chat_table(spark, scratch)
    assert loaded.count() == 0 and "user_name" in loaded.columns
    assert quarantine_lines(bad).first().reason == "too_few_fields"
