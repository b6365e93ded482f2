"""The command-line runner lists every batch job and writes a job's result."""

import os
import shutil
from pathlib import Path

import pytest

from parley.__main__ import main


def test_runs_a_job_to_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "verdicts")
    assert main(["moderate_batch", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["seq", "user_name", "hit", "verdict", "route"]
    assert written.count() == spark.read.parquet(os.path.join(data_dir, "sf0.001", "chat_messages.parquet")).count()


@pytest.mark.parametrize("out", ["", "chat_messages.parquet", "..", "new"])
def test_output_never_replaces_the_tables(data_dir, scratch, out):
    tables = f"{scratch}/all/tables"
    shutil.copytree(os.path.join(data_dir, "sf0.001"), tables)
    before = {path: path.stat().st_size for path in Path(scratch).rglob("*")}
    with pytest.raises(ValueError, match="overlaps the input"):
        main(["moderate_batch", tables, "--out", os.path.join(tables, out)])
    assert {path: path.stat().st_size for path in Path(scratch).rglob("*")} == before


def test_produce_then_consume_prints_the_transcript(spark, scratch, capsys):
    # made-up chat and terms
    Path(scratch, "terms.txt").write_text("spam\n")
    Path(scratch, "chat-1.csv").write_text('"4","1","Mon","f","ann","hi, all"\n"4","2","Mon","f","ann","spam"\nbad\n')
    Path(scratch, "chat-2.csv").write_text('"4","3","Tue","f","ann","sorry"\n')
    consume = ["consume", f"{scratch}/terms.txt", "--topic", f"{scratch}/topic", "--out", f"{scratch}/run", "--once"]
    main(["produce", f"{scratch}/chat-*.csv", "--topic", f"{scratch}/topic", "--rejects", f"{scratch}/checked"])
    capsys.readouterr()
    main(consume)
    printed = capsys.readouterr().out.splitlines()
    assert printed == ["Mon || ann: hi, all", "\x1b[31mMon || ann: Message contains banned word\x1b[0m", "\x1b[31mTue || ann: User Banned\x1b[0m"]
    main(consume)  # everything was consumed before
    assert capsys.readouterr().out == ""
    assert [row.reason for row in spark.read.parquet(f"{scratch}/checked").where("reason is not null").collect()] == ["too_few_fields"]
