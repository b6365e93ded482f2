"""Reading chat files: lines numbered in file order across many splits, and CSV."""

import os

import pytest

import model
from parley.operators import lines as line_ops
from parley.sources.files import read_chat_csv, read_lines_numbered


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def _write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_lines_are_numbered_in_file_order(spark, scratch, small_splits):
    # invented CSV files: CRLF ends, a Latin-1 byte, a blank line, a cut-short line
    files = {
        "chat-00000.csv": b'"4","1","d","f","ana","hello"\r\n"0","2","d","f","bo","caf\xe9"\n\n"4","3","d","f","cy",\n',
        "chat-00001.csv": b"".join(b'"4","%d","d","f","u%d","line %d"\n' % (i, i % 3, i) for i in range(40)),
        "chat-00002.csv": b'"0","99","d","f","di","cut',
    }
    for name, data in files.items():
        _write(scratch, name, data)
    got = read_lines_numbered(spark, scratch).collect()
    expected = []
    for name in sorted(files):
        parts = files[name].split(b"\n")
        if parts and parts[-1] == b"":
            parts = parts[:-1]
        expected += [(name, p) for p in parts]
    assert sorted((r.line_id, r.file_name, bytes(r.line)) for r in got) == [
        (i, n, p) for i, (n, p) in enumerate(expected)
    ]
    scanned = {r.seq: r.line for r in line_ops.scan_chat_lines(read_lines_numbered(spark, scratch)).collect()}
    assert scanned == {i: model.decode_line(p) for i, (_, p) in enumerate(expected)}


def test_read_chat_csv(spark, scratch, small_splits):
    # invented CSV rows with doubled quotes, an empty quoted text and a comma inside quotes
    data = b'"4","1007","Tue","NO_QUERY","di","say ""hi"", ok"\n"0","8","Wed","NO_QUERY","bo",""\n' + b"".join(
        b'"4","%d","d","f","u","t %d"\n' % (i, i) for i in range(20)
    )
    _write(scratch, "chat.csv", data)
    rows = read_chat_csv(spark, scratch).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(22))
    assert rows[0].text == 'say "hi", ok' and rows[0].msg_id == 1007 and rows[1].text == ""
    with_header = read_chat_csv(spark, scratch, header=True).collect()
    assert len(with_header) == 21


def test_file_job_from_files(spark, scratch):
    from parley.plans.lines import file_moderation_files, repair_utf8_files

    # invented chat file and term file
    chat = scratch + "/chat"
    os.makedirs(chat)
    _write(chat, "chat.csv", b'"4","1","d","f","ana","a boat"\r\n"4","2","d","f","ana","fine"\n"4","3","d","f","bo","caf\xe9"\nshort\n')
    _write(scratch, "terms.txt", b"boat \n\tcaf\n")
    judged = {r.line_id: (r.verdict, r.route) for r in file_moderation_files(spark, chat, scratch + "/terms.txt", scratch + "/out").collect()}
    assert judged == {0: ("banned_word", "banned"), 1: ("user_banned", "accepted"), 2: ("banned_word", "banned")}
    routes = {r.route: r["count"] for r in spark.read.text(scratch + "/out/routes").groupBy("route").count().collect()}
    assert routes == {"banned": 2, "accepted": 1}
    repaired = {r.line_id: r.line_text for r in repair_utf8_files(spark, chat, scratch + "/repaired").collect()}
    assert repaired[2].endswith('"caf�"') and repaired[0].endswith('"a boat"')
    with pytest.raises(ValueError):
        repair_utf8_files(spark, chat, chat)
