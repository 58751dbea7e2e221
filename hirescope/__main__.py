"""Command line for the batch jobs.

    python -m hirescope setup     --root R [--reset]
    python -m hirescope ingest    --pages P --watchlist W --bronze B
    python -m hirescope refine    --bronze B --silver S
    python -m hirescope repair    --late L --silver S
    python -m hirescope publish   --silver S --gold G
    python -m hirescope cycles    --pages P --watchlist W --bronze B --silver S --gold G --run-log L
    python -m hirescope reprocess --bronze B --silver S --gold G

On a cluster, submit ``hirescope/__main__.py`` with the package on ``--py-files``.

Paths are Parquet folders (or files for inputs). ``--responses`` reads landed
responses with their raw JSON bodies in a column, ``--pages-json`` one file for each,
laid out as run_id=/company_name_searched=/page= folders.
``setup`` creates missing tables; with ``--reset`` all of them lose their rows.
``--late`` holds Bronze rows that arrived after newer ones were refined.
Each command prints its run counts as one JSON line.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas
from hirescope.plans import jobs, refining, upkeep
from hirescope.plans.landing import ingest_responses
from hirescope.sources.inputs import RESPONSE, scan_pages, scan_pages_json
from hirescope.sources.tables import GoldTable, ParquetTable, create_tables, table_layouts
from hirescope.workspace import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hirescope")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="load landed search pages into Bronze")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--pages", help="landed pages stored as Parquet")
    source.add_argument("--responses", help="landed responses stored as Parquet, bodies as raw JSON")
    source.add_argument("--pages-json", help="landed raw JSON responses, one file each")
    ingest.add_argument("--watchlist", required=True)
    ingest.add_argument("--bronze", required=True)
    ingest.add_argument("--max-pages", type=int, default=10)
    refine = sub.add_parser("refine", help="refine new Bronze rows into Silver")
    refine.add_argument("--bronze", required=True)
    refine.add_argument("--silver", required=True)
    repair = sub.add_parser("repair", help="append late Bronze rows that refine runs missed to Silver")
    repair.add_argument("--late", required=True)
    repair.add_argument("--silver", required=True)
    publish = sub.add_parser("publish", help="publish Silver into Gold, replacing months")
    publish.add_argument("--silver", required=True)
    publish.add_argument("--gold", required=True)
    setup = sub.add_parser("setup", help="create missing Bronze, Silver and Gold tables")
    setup.add_argument("--root", required=True)
    setup.add_argument("--reset", action="store_true", help="also remove all rows of the tables that exist")
    cycles = sub.add_parser("cycles", help="load, refine and publish each landed run not done yet")
    reprocess = sub.add_parser("reprocess", help="rebuild Silver and Gold from all of Bronze")
    for name in ("pages", "watchlist", "run-log"):
        cycles.add_argument(f"--{name}", required=True)
    for command in (cycles, reprocess):
        for name in ("bronze", "silver", "gold"):
            command.add_argument(f"--{name}", required=True)
    return parser


def _bronze(spark: SparkSession, args: argparse.Namespace) -> ParquetTable:
    return ParquetTable(spark, args.bronze, schemas.BRONZE, merge_columns=True)


def _silver(spark: SparkSession, args: argparse.Namespace) -> ParquetTable:
    return ParquetTable(spark, args.silver, schemas.SILVER, merge_columns=True)


def _watchlist(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.WATCHLIST).parquet(args.watchlist)


def _setup(spark: SparkSession, args: argparse.Namespace) -> dict:
    layouts = table_layouts(create_tables(spark, args.root, args.reset))
    return {"rows": {row["layer"]: row["row_count"] for row in layouts}}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    if args.responses:
        loaded = ingest_responses(spark.read.schema(RESPONSE).parquet(args.responses), _watchlist(spark, args),
                                  _bronze(spark, args), args.max_pages)
        report, more = loaded.ingested, {"failures": loaded.failures}
    else:
        pages = scan_pages(spark, args.pages) if args.pages else scan_pages_json(spark, args.pages_json)
        report, more = jobs.ingest(pages, _watchlist(spark, args), _bronze(spark, args), args.max_pages), {}
    return {"loaded": report.loaded, "written": report.written, "runs": report.runs, **more}


def _refine(spark: SparkSession, args: argparse.Namespace) -> dict:
    report = jobs.refine(_bronze(spark, args), _silver(spark, args))
    return {"mark": str(report.mark), "read": report.read, "loaded": report.loaded,
            "written": report.written, "domains": dict(report.domains)}


def _repair(spark: SparkSession, args: argparse.Namespace) -> dict:
    late = ParquetTable(spark, args.late, schemas.BRONZE, merge_columns=True)
    return {"appended": refining.repair(late.read(), _silver(spark, args)).count()}


def _publish(spark: SparkSession, args: argparse.Namespace) -> dict:
    report = jobs.publish(_silver(spark, args), GoldTable(spark, args.gold))
    return {"rows": report.rows, "months": report.months, "companies": report.companies, "written": report.written}


def _cycles(spark: SparkSession, args: argparse.Namespace) -> dict:
    done = upkeep.run_cycles(scan_pages(spark, args.pages), _watchlist(spark, args), _bronze(spark, args),
                             _silver(spark, args), GoldTable(spark, args.gold),
                             ParquetTable(spark, args.run_log, upkeep.RUN_LOG))
    return {"runs": [row.asDict() for row in done.orderBy("run_id").collect()]}


def _reprocess(spark: SparkSession, args: argparse.Namespace) -> dict:
    return {"domains": dict(upkeep.reprocess(_bronze(spark, args), _silver(spark, args), GoldTable(spark, args.gold)))}


_COMMANDS = {"setup": _setup, "ingest": _ingest, "refine": _refine, "repair": _repair, "publish": _publish,
             "cycles": _cycles, "reprocess": _reprocess}


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = build_session("hirescope-" + args.command)
    result = _COMMANDS[args.command](spark, args)
    print(json.dumps({"command": args.command, **result}))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
