"""Command line: run landing loads (under spark-submit, or locally with python -m).

    python -m docland land --sources /data/exports --control /data/control \\
        --landing /data/landing --marks /data/control/marks --tables campaign contact mailing

Each table named is loaded from ``<sources>/<table>_docs.parquet`` with the
column list ``<control>/table_column_list.parquet``; marks live in the
append-only table at ``--marks`` (initialised from
``<control>/last_processed_date.parquet`` on first use). Landing tables are
``<landing>/<table>``, quarantined rows ``<landing>/_quarantine/<table>``.
JSON schemas are inferred over the whole source unless ``--schemas`` names a
folder of pinned schemas, which is written on first use. A load whose new rows
have keys that the pinned schemas lack stops and names them.
Tables load as concurrent Spark jobs; a failing table is reported and the
others still load; the exit status is non-zero when any table failed.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from docland.operators.incremental import new_json_keys, pinned_json_schemas, select_since, stored_json_schemas
from docland.plans.landing import run_landing_load
from docland.plans.loads import SOURCES
from docland.runtime import existing_table
from docland.sources.control import MarkStore, configured_columns

log = logging.getLogger("docland")


def _marks(spark: SparkSession, path: str, control: str) -> MarkStore:
    store = MarkStore(spark, path)
    if existing_table(spark, path) is None:
        store.initialise(spark.read.parquet(f"{control}/last_processed_date.parquet"))
    return store


def _land_one(spark: SparkSession, args: argparse.Namespace, table: str, column_list, marks: MarkStore) -> dict:
    source_name, spec = SOURCES[table]
    source = spark.read.parquet(f"{args.sources}/{source_name}.parquet")
    columns = configured_columns(column_list, spec.name)
    schemas = None
    if args.schemas:
        schemas = stored_json_schemas(spark, f"{args.schemas}/{table}", source, columns)
        increment = source if args.mode.lower() != "append" else select_since(source, spec, marks.latest_floored(spec.name))
        missing = new_json_keys(schemas, pinned_json_schemas(increment, columns))
        if missing:
            raise ValueError(f"keys that the stored schemas lack: {', '.join(missing)}; name a new folder to include them")
    result = run_landing_load(spark, source, spec, column_list, marks, f"{args.landing}/{table}",
                              mode=args.mode, json_schemas=schemas, columns=columns,
                              skip_landed_versions=args.skip_landed,
                              landed=existing_table(spark, f"{args.landing}/{table}") if args.skip_landed else None,
                              quarantine_path=f"{args.landing}/_quarantine/{table}")
    return {"rows_written": result.rows_written, "versions": result.versions_selected,
            "skipped": result.versions_skipped, "quarantined": result.quarantined,
            "new_mark_micros": result.new_mark_micros}


def land(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load every named table as a concurrent Spark job; one failure leaves the others intact."""
    column_list = spark.read.parquet(f"{args.control}/table_column_list.parquet")
    marks = _marks(spark, args.marks, args.control)

    def one(table: str):
        try:
            return table, _land_one(spark, args, table, column_list, marks)
        except Exception as error:
            log.error("load of %s failed: %s", table, error)
            return table, {"error": str(error)}

    with ThreadPoolExecutor(max_workers=max(1, len(args.tables))) as pool:
        return dict(pool.map(one, args.tables))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="docland", description="Incremental landing of nested documents.")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("land", help="load tables since their marks and advance the marks")
    p.add_argument("--sources", required=True, help="folder of exported document tables")
    p.add_argument("--control", required=True, help="folder of the control tables")
    p.add_argument("--landing", required=True, help="folder of the landing tables")
    p.add_argument("--marks", required=True, help="append-only marks table")
    p.add_argument("--tables", nargs="+", default=["campaign", "contact", "mailing"], choices=sorted(SOURCES))
    p.add_argument("--mode", default="append", help="append or overwrite")
    p.add_argument("--schemas", help="folder of pinned JSON schemas, written on first use")
    p.add_argument("--skip-landed", action="store_true", help="skip (id, cursor) pairs already landed")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("docland-land").getOrCreate()
    report = land(spark, args)
    print(json.dumps(report, sort_keys=True))
    return 1 if any("error" in r for r in report.values()) else 0


if __name__ == "__main__":
    sys.exit(main())
