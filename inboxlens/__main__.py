"""Command line: run a report job over a folder of extract tables.

    spark-submit --py-files inboxlens.zip inboxlens/__main__.py email-report --input /data/extracts
    python -m inboxlens ltv-report --input /data/extracts --output /data/reports
    python -m inboxlens refresh-fact --input /data/extracts --state /data/state --up-to 2023-02-01T03:00:00
    python -m inboxlens stream-summary --landing /data/landing --input /data/extracts --state /data/state
    python -m inboxlens query engagement_fact --input /data/extracts --show 20

``--input`` is a folder holding ``<table>.parquet`` for each extract;
``--output`` is where stored tables go (default: the session's warehouse).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from inboxlens.config import CLUSTER_DEFAULTS, DEFAULT_AS_OF, as_date


def session(app: str) -> SparkSession:
    """The job's session: the cluster's settings, plus ``CLUSTER_DEFAULTS`` for
    any key it leaves unset (adaptive execution, skew handling, UTC display)."""
    from pyspark import SparkConf

    submitted = SparkConf()
    builder = SparkSession.builder.appName(app)
    for key, value in CLUSTER_DEFAULTS.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


def _option(text: str) -> tuple[str, object]:
    """``name=value``; the value is a number where it reads as one, else text."""
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            pass
    return name, value


def _add_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--set", type=_option, action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as start=2022-06-01, t1=40 or customer=buyer_id")


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="inboxlens", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="cmd", required=True)
    for name in ("email-report", "ltv-report", "load-extracts"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True)
        s.add_argument("--output")
        s.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())
        if name != "load-extracts":
            _add_options(s)
    r = sub.add_parser("refresh-fact")
    r.add_argument("--input", required=True)
    r.add_argument("--state", required=True)
    r.add_argument("--up-to", required=True, help="take rows extracted at or before this UTC time")
    r.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())
    st = sub.add_parser("stream-summary")
    st.add_argument("--landing", required=True)
    st.add_argument("--input", required=True, help="folder with send_jobs.parquet")
    st.add_argument("--state", required=True)
    st.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())
    st.add_argument("--continuous", action="store_true", help="keep running instead of catching up once")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--input", required=True)
    q.add_argument("--show", type=int, default=20)
    _add_options(q)
    args = p.parse_args(argv)

    spark = session(f"inboxlens-{args.cmd}")
    from inboxlens.plans import jobs, reports
    from inboxlens.sources import extracts

    if args.cmd == "email-report":
        reports.run_email_segments_report(spark, args.input, as_date(args.as_of), root=args.output,
                                          **dict(args.set)).show(100, False)
    elif args.cmd == "ltv-report":
        reports.run_ltv_segments_report(spark, args.input, as_date(args.as_of), root=args.output,
                                        **dict(args.set)).show(100, False)
    elif args.cmd == "load-extracts":
        jobs.run_load_email_extracts(spark, args.input, root=args.output).show(100, False)
    elif args.cmd == "refresh-fact":
        from inboxlens.plans.incremental import IncrementalEngagement

        ex = extracts.read_email_extracts(spark, args.input)
        inc = IncrementalEngagement(spark, args.state, as_date(args.as_of))
        inc.refresh(ex.events(), ex.send_jobs, dt.datetime.fromisoformat(args.up_to))
        print(f"took batch {inc.last_batch()[0]}; {len(inc.live_parts())} parts are live")
    elif args.cmd == "stream-summary":
        from inboxlens.streaming import campaign_stream

        def send_jobs():
            return extracts.read_table(spark, args.input, extracts.SEND_JOBS)

        if args.continuous:
            campaign_stream.start_campaign_summary_stream(
                spark, args.landing, send_jobs, args.state, as_date(args.as_of)).awaitTermination()
        else:
            campaign_stream.run_campaign_summary_stream(
                spark, args.landing, send_jobs, args.state, as_date(args.as_of)).show(20, False)
    elif args.cmd == "query":
        fn = getattr(jobs, f"run_{args.name}", None) or getattr(reports, f"run_{args.name}", None)
        if fn is None:
            p.error(f"unknown query {args.name!r}")
        fn(spark, args.input, **dict(args.set)).show(args.show, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
