r"""Run one streaming job until it is stopped.

    python -m visitflow.streaming document_index s3://bucket/index s3://bucket/checkpoints/index \
        --source kafka --source-option kafka.bootstrap.servers=broker:9092 \
        --mapping visit_session.json --quarantine s3://bucket/quarantine

Messages that are not visits go to the quarantine folder. With a file format as
``--source``, ``--landing`` names the folder that messages are landed in.
"""

from __future__ import annotations

import argparse
from pathlib import Path

from visitflow.operators.mapping import parse_mapping
from visitflow.schemas import LINES_TOPIC, VISIT_TOPICS
from visitflow.session import build_session
from visitflow.sources.broker import read_topic_stream
from visitflow.streaming.common import RunOptions, StreamTargets
from visitflow.streaming.feeds import start_envelope_ingest, start_offset_report
from visitflow.streaming.ingest import start_document_index, start_topic_archive, start_visit_ingest
from visitflow.streaming.sessions import start_visitor_sessions
from visitflow.streaming.upserts import start_visit_table

# Jobs by name, and the topics each reads when none are given.
JOBS = {
    "document_index": (start_document_index, VISIT_TOPICS),
    "visit_ingest": (start_visit_ingest, VISIT_TOPICS),
    "visit_table": (start_visit_table, VISIT_TOPICS),
    "visitor_sessions": (start_visitor_sessions, VISIT_TOPICS),
    "envelope_ingest": (start_envelope_ingest, (LINES_TOPIC,)),
    "offset_report": (start_offset_report, (*VISIT_TOPICS, LINES_TOPIC)),
    "topic_archive": (start_topic_archive, (*VISIT_TOPICS, LINES_TOPIC)),
}


def _pair(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m visitflow.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("output")
    parser.add_argument("checkpoint")
    parser.add_argument("--quarantine")
    parser.add_argument("--topic", action="append", help="may be repeated")
    parser.add_argument("--source", default="kafka")
    parser.add_argument("--source-option", action="append", type=_pair, default=[], metavar="NAME=VALUE")
    parser.add_argument("--landing", help="folder of landed messages, for a file source")
    parser.add_argument("--mapping", help="JSON file with the index mapping")
    parser.add_argument("--format", default="parquet", help="sink format of document_index")
    parser.add_argument("--option", action="append", type=_pair, default=[], metavar="NAME=VALUE", help="sink option of document_index")
    parser.add_argument("--interval", default="5 seconds")
    parser.add_argument("--once", action="store_true", help="read what is there, then stop")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    start, topics = JOBS[args.job]
    extra = {}
    if args.mapping:
        extra["mapping"] = parse_mapping(Path(args.mapping).read_text(encoding="utf-8"))
        if args.job not in ("document_index", "visit_ingest"):
            parser.error(f"{args.job} takes no mapping")
    if args.job == "document_index":
        if not args.mapping:
            parser.error("document_index needs --mapping")
        extra |= {"fmt": args.format, "target_options": dict(args.option)}
    spark = build_session(args.master, app_name=f"visitflow-{args.job}")
    messages = read_topic_stream(
        spark, args.topic or topics, source_format=args.source, path=args.landing, options=dict(args.source_option)
    )
    targets = StreamTargets(args.output, args.checkpoint, args.quarantine)
    options = RunOptions(available_now=args.once, interval=args.interval)
    start(messages, targets, options=options, **extra).awaitTermination()


if __name__ == "__main__":
    main()
