"""Command line: run one report or the dashboard refresh over a folder of
tables, or make that folder from the raw sources.

    python -m bayledger report kpi_scorecard /data/lube /out/scorecard
    python -m bayledger report store_leaderboards /data/lube /out/boards \\
        --location "1001 - Harborview Flagship" --start 2024-01 --end 2024-12
    python -m bayledger refresh /data/lube
    python -m bayledger import /landing/lube /data/lube

Reports are written as Parquet to a new output folder (an existing folder is
never overwritten). Under spark-submit the cluster decides the master.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from .operators.scope import Scope
from .plans import refresh, reports, source_import
from .session import build_session


def _month(text: str) -> dt.date:
    return dt.datetime.strptime(text, "%Y-%m").date()


def _scope(args) -> Scope | None:
    if not (args.location or args.start or args.end):
        return None
    return Scope(locations=tuple(args.location) if args.location else None,
                 start=_month(args.start) if args.start else None,
                 end=_month(args.end) if args.end else None)


def main(argv=None) -> None:
    """Parse the command line and run the report or the refresh."""
    parser = argparse.ArgumentParser(prog="bayledger")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report and write it as Parquet")
    rep.add_argument("name")
    rep.add_argument("folder", help="folder holding the input tables")
    rep.add_argument("out", help="new output folder")
    for p in (rep, sub.add_parser("refresh", help="recompute every dashboard output")):
        p.add_argument("--location", action="append", help="selected store label (repeatable)")
        p.add_argument("--start", help="first month, YYYY-MM")
        p.add_argument("--end", help="last month, YYYY-MM")
    sub.choices["refresh"].add_argument("folder")
    sub.choices["refresh"].add_argument("--root", help="output root (default: checkpoint folder)")
    imp = sub.add_parser("import", help="turn raw sources into the input tables")
    imp.add_argument("landing", help="folder holding the raw sources")
    imp.add_argument("folder", help="folder for the tables; existing ones are kept")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "import":
        source_import.import_sources(spark, args.landing, args.folder).show(100, truncate=False)
        return
    sel = _scope(args)
    if args.command == "refresh":
        refresh.dashboard_refresh(spark, args.folder, args.root, sel).show(truncate=False)
        return
    job = getattr(reports, args.name, None)
    if job is None or not callable(job) or args.name.startswith("_"):
        parser.error(f"unknown report {args.name!r}")
    kwargs = {"sel": sel} if sel is not None and "sel" in inspect.signature(job).parameters else {}
    job(spark, args.folder, **kwargs).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
