"""Command-line entry points, for a scheduler or spark-submit.

    python -m dockwise ingest --responses PATH --out ROOT [--feeds all] [--now LABEL] [--strict]
    python -m dockwise run --responses PATH --out ROOT --processed ROOT [--strict]
    python -m dockwise transform --status-path P --info-path P --weather-path P --processed ROOT
    python -m dockwise incremental --raw ROOT --processed ROOT
    python -m dockwise stream --raw ROOT --processed ROOT --state ROOT
    python -m dockwise backfill --raw ROOT --out ROOT
    python -m dockwise dedupe --processed ROOT
    python -m dockwise compact --processed ROOT
    python -m dockwise repair --raw ROOT --processed ROOT
    python -m dockwise recover --raw ROOT --processed ROOT
    python -m dockwise correct-weather --raw ROOT --processed ROOT

`--raw` is a raw zone with one folder per feed (`status/`, `info/`,
`weather/`) of stored JSON documents, in either file layout.  Paths may be
any Hadoop-compatible location.
"""

from __future__ import annotations

import argparse
import uuid

from dockwise.operators.ingest import FEED_CHOICES
from dockwise.schemas import FEEDS, RESPONSES
from dockwise.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockwise", description="Bike-share and weather feeds on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="validate logged fetches and store accepted documents")
    ingest.add_argument("--responses", required=True, help="Parquet table of logged fetches")
    ingest.add_argument("--out", required=True, help="root for raw/ and quarantine/")
    ingest.add_argument("--feeds", default="all", choices=sorted(FEED_CHOICES))
    ingest.add_argument("--now", help="label for fetches logged without one (default: current time)")
    ingest.add_argument("--strict", action="store_true", help="store nothing if any fetch is rejected")

    run = sub.add_parser("run", help="the whole scheduled run: store logged fetches and append their new runs")
    run.add_argument("--responses", required=True, help="Parquet table of logged fetches")
    run.add_argument("--out", required=True, help="root for raw/ and quarantine/")
    run.add_argument("--processed", required=True, help="processed table root")
    run.add_argument("--strict", action="store_true", help="store nothing if any fetch is rejected")

    transform = sub.add_parser("transform", help="enrich one run and append it unless stored")
    transform.add_argument("--status-path", required=True)
    transform.add_argument("--info-path", required=True)
    transform.add_argument("--weather-path", required=True)
    transform.add_argument("--processed", required=True, help="processed table root")

    incremental = sub.add_parser("incremental", help="append every complete run not yet stored")
    incremental.add_argument("--raw", required=True)
    incremental.add_argument("--processed", required=True)

    stream = sub.add_parser("stream", help="append runs as their files land, then stop when caught up")
    stream.add_argument("--raw", required=True)
    stream.add_argument("--processed", required=True)
    stream.add_argument("--state", required=True, help="folder for the stream's checkpoint and pending files")

    backfill = sub.add_parser("backfill", help="rebuild the processed table from the raw zone")
    backfill.add_argument("--raw", required=True)
    backfill.add_argument("--out", required=True)

    for name, what in (("repair", "append the station rows that stored snapshots lost"),
                       ("recover", "append runs that lack a feed, with the nearest station information and forecast"),
                       ("correct-weather", "rewrite the processed table with forecasts matched in local time")):
        command = sub.add_parser(name, help=what)
        command.add_argument("--raw", required=True)
        command.add_argument("--processed", required=True)
    for name, what in (("dedupe", "without repeated rows"), ("compact", "into few files per hour")):
        sub.add_parser(name, help=f"rewrite the processed table {what}").add_argument("--processed", required=True)
    return parser


def main(argv: list[str] | None = None) -> str:
    """Run one command; returns (and prints) a one-line summary.  `ingest`
    first prints the path of each stored document, for the next step."""
    from dockwise.plans import incremental as jobs
    from dockwise.plans.ingest_jobs import ingest_to, run_pipeline, stored_folders
    from dockwise.plans.recovery import correct_weather, recover_runs
    from dockwise.sources.processed import replace_processed, scan_processed
    from dockwise.sources.raw_zone import scan_raw
    from dockwise.streaming.jobs import incremental_stream
    from dockwise.streaming.sources import raw_json_stream

    args = _parser().parse_args(argv)
    for name, value in vars(args).items():
        if isinstance(value, str) and value.startswith("s3://"):
            setattr(args, name, "s3a://" + value.removeprefix("s3://"))
    spark = build_session(app_name=f"dockwise-{args.command}")

    def raw(feed: str):
        return scan_raw(spark, f"{args.raw.rstrip('/')}/{feed}", feed)

    if args.command == "ingest":
        logged = spark.read.schema(RESPONSES).parquet(args.responses)
        out = ingest_to(spark, logged, args.out.rstrip("/"), args.feeds, args.now, args.strict)
        for row in stored_folders(out, args.out.rstrip("/")).toLocalIterator():
            print(row.path)
        summary = f"validated {out.count()} fetches into {args.out}"
    elif args.command == "run":
        written = run_pipeline(spark, spark.read.schema(RESPONSES).parquet(args.responses), args.out.rstrip("/"),
                               scan_processed(spark, args.processed), args.processed, args.strict)
        summary = f"appended {written.count()} rows to {args.processed}"
    elif args.command == "transform":
        written = jobs.transform_run(
            spark, scan_raw(spark, args.status_path, "status"), scan_raw(spark, args.info_path, "info"),
            scan_raw(spark, args.weather_path, "weather"), scan_processed(spark, args.processed), args.processed)
        summary = f"appended {written.count()} rows to {args.processed}"
    elif args.command == "incremental":
        written = jobs.process_new_runs(spark, raw("status"), raw("info"), raw("weather"),
                                        scan_processed(spark, args.processed), args.processed)
        summary = f"appended {written.count()} rows to {args.processed}"
    elif args.command == "stream":
        state = args.state.rstrip("/")
        streams = {f: raw_json_stream(spark, f"{args.raw.rstrip('/')}/{f}", f) for f in FEEDS}
        table = incremental_stream(spark, streams, [args.processed], args.processed,
                                   f"{state}/pending", f"{state}/checkpoint")
        summary = f"processed table holds {table.count()} rows"
    elif args.command == "repair":
        written = jobs.repair_runs(spark, raw("status"), raw("info"), raw("weather"),
                                   scan_processed(spark, args.processed), args.processed)
        summary = f"appended {written.count()} lost rows to {args.processed}"
    elif args.command == "recover":
        written = recover_runs(spark, raw("status"), raw("info"), raw("weather"),
                               scan_processed(spark, args.processed), args.processed)
        summary = f"appended {written.count()} rows of incomplete runs to {args.processed}"
    else:
        root = (args.out if args.command == "backfill" else args.processed).rstrip("/")
        fresh = f"{root}-rebuilt-{uuid.uuid4().hex}"
        if args.command == "backfill":
            jobs.backfill(spark, raw("status"), raw("info"), raw("weather"), fresh)
        elif args.command == "correct-weather":
            correct_weather(spark, scan_processed(spark, root), raw("weather"), fresh)
        else:
            rewrite = jobs.dedupe if args.command == "dedupe" else jobs.compact
            rewrite(spark, scan_processed(spark, root), fresh)
        replace_processed(spark, fresh, root)
        summary = f"rebuilt {root} with {scan_processed(spark, root).count()} rows"
    print(summary)
    return summary
