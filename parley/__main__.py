"""Run parley from the command line.

    python -m parley moderate_batch /data/tables --out /data/out/verdicts
    spark-submit parley/__main__.py file_moderation_job /data/tables --show 20

Every job of ``parley.plans`` that takes ``(spark, tables_dir)`` can be named.
With ``--out`` the result is written as Parquet (overwriting that folder); with
``--show`` the first rows are printed. Jobs that write their own outputs put
them under ``spark.checkpoint.dir``, which must be set on a cluster.

    python -m parley produce '/data/chat-*.csv' --topic /shared/topic --rejects /shared/checked
    python -m parley consume /data/terms.txt --topic /shared/topic --out /shared/run

``produce`` publishes raw chat files and ``consume`` judges the topic and prints its
transcript until it is stopped; started again with the same ``--out``, it goes on where it
was. With ``--servers`` both use the topic of that name on a broker instead of a folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from parley.plans import audits, chat, lines, live, runs, topic
from parley.session import build_session
from parley.sinks.files import guard_not_input
from parley.sources.files import read_lines_numbered
from parley.sources.tables import load_terms_file

MODULES = (chat, lines, topic, runs, audits, live)


def available_jobs() -> dict:
    """Job name to function, for every plan function of (spark, tables_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def run_job(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    if args.out:
        guard_not_input(spark, [args.out], args.tables_dir)
    result = available_jobs()[args.command](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()


def produce(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    guard_not_input(spark, [args.rejects, *([] if args.servers else [args.topic])], args.chat)
    target = {"servers": args.servers, "topic": args.topic} if args.servers else {"folder": args.topic}
    live.publish_lines(read_lines_numbered(spark, args.chat), args.rejects, **target)


def consume(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    source = {"servers": args.servers, "topic": args.topic, "starting": args.starting} if args.servers else {"folder": args.topic}
    guard_not_input(spark, [args.out], args.terms, *([] if args.servers else [args.topic]))
    terms = load_terms_file(spark, args.terms, normalized=False)
    trigger = {"availableNow": True} if args.once else None
    live.consume(spark, terms, f"{args.out}/transcript", f"{args.out}/checkpoint", trigger=trigger, printed=True, **source).awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parley", description="Run a chat moderation job.")
    commands = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name in sorted(available_jobs()):
        job = commands.add_parser(name)
        job.add_argument("tables_dir", help="folder of Parquet tables (chat_messages.parquet, ...)")
        job.add_argument("--out", help="write the result to this folder as Parquet")
        job.add_argument("--show", type=int, default=0, help="print this many rows of the result")
        job.set_defaults(run=run_job)
    for name, run in (("produce", produce), ("consume", consume)):
        part = commands.add_parser(name)
        part.set_defaults(run=run)
        part.add_argument("--topic", required=True, help="folder of the topic, or its name on a broker")
        part.add_argument("--servers", help="servers of a broker")
    commands.choices["produce"].add_argument("chat", help="raw chat files")
    commands.choices["produce"].add_argument("--rejects", required=True, help="folder for the checked lines and the reasons of bad ones")
    commands.choices["consume"].add_argument("terms", help="file with one forbidden term a line")
    commands.choices["consume"].add_argument("--out", required=True, help="folder for the transcript and the checkpoint")
    commands.choices["consume"].add_argument("--starting", default="earliest", choices=("earliest", "latest"))
    commands.choices["consume"].add_argument("--once", action="store_true", help="stop at the end of the topic")
    for command in commands.choices.values():
        command.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    args.run(args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
