"""Jobs that put landing tables right after the incremental loads.

Loads go by a mark: they miss versions that are exported after the mark has passed them, and
they never learn of documents deleted at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docland.operators.child_tables import split_arrays
from docland.operators.flatten import JsonSchemas
from docland.operators.incremental import CAMPAIGN, TableSpec, flatten_increment, missing_versions
from docland.plans.campaigns import source_delete_detection
from docland.plans.loads import monthly_campaign_loads
from docland.runtime import new_run_dir, read_table, stored
from docland.sinks.table_set import TableSet


def repair_landing(source: DataFrame, spec: TableSpec, columns: list[str], json_schemas: JsonSchemas, landing_path: str) -> DataFrame:
    """Append the source's versions that the landing table lacks, and return the appended rows.

    Marks play no part and stay as they are, and landed rows aren't touched.  The append is one
    write, so a run that fails has added nothing and can be repeated.
    """
    landed = source.sparkSession.read.parquet(landing_path)
    rows = stored(flatten_increment(missing_versions(source, landed, spec), spec, columns, json_schemas, infer_missing=False),
                  f"{spec.name}-repair")
    rows.write.mode("append").parquet(landing_path)
    return rows


def campaign_landing_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign versions that the monthly loads missed, appended to the landing table."""
    run, _ = monthly_campaign_loads(spark, tables_dir, "campaign_landing_repair")
    return repair_landing(read_table(spark, tables_dir, "campaign_docs"), CAMPAIGN, run.columns("campaign"),
                          run.json_schemas("campaign"), run.landing("campaign"))


def retire_deleted(tables: TableSet, deleted: DataFrame, key: str = "_id") -> None:
    """Move all landed rows of ``deleted`` documents from the set's ``landing`` table to its ``archive``.

    ``deleted`` has the key and the columns that the archive adds.  Both tables are published
    at once, so a failed run moves nothing.
    """
    landing = tables.read("landing")
    gone = landing.join(deleted, key).select(*landing.columns, *(c for c in deleted.columns if c != key))
    tables.write({"landing": landing.join(deleted, key, "left_anti").select(*landing.columns),
                  "archive": tables.read("archive").unionByName(gone)})


def campaign_landing_retire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows of campaigns deleted at the source, moved to an archive table and read back."""
    run, _ = monthly_campaign_loads(spark, tables_dir, "campaign_landing_retire")
    deleted = source_delete_detection(spark, tables_dir).select("_id", "missing_since")
    landing = run.read_landing("campaign")
    tables = TableSet(spark, f"{run.root}/campaigns")
    tables.write({"landing": landing, "archive": landing.withColumn("missing_since", F.lit(None).cast("timestamp")).limit(0)})
    retire_deleted(tables, deleted)
    return tables.read("archive")


def contact_child_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts loaded as a parent table and a child table for each array, published together.

    Returns the elements of all child tables, read back.
    """
    parent, children = split_arrays(read_table(spark, tables_dir, "contact_docs"))
    tables = TableSet(spark, new_run_dir(spark, "contact_child_tables_load"))
    tables.write({"contacts": parent, **{f"contact_{name}": child for name, child in children.items()}})

    def elements(array: str, kind: str | None) -> DataFrame:
        flag = (lambda c: F.col(c)) if kind else (lambda c: F.lit(None).cast("boolean").alias(c))
        return tables.read(f"contact_{array}").select(
            "_id", F.lit(array).alias("array_name"), "position", "value", flag("isPrimary"), flag("invalid"),
            (F.col(kind) if kind else F.lit(None).cast("string")).alias("kind"))

    return elements("emails", "type").unionByName(elements("phones", "kind")).unionByName(elements("campaign_ids", None))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

CONTACT_CHILD_TABLES_LOAD_SQL = """
WITH e AS (SELECT _id, unnest(emails) AS x, unnest(range(1, len(emails) + 1)) AS position FROM contact_docs),
     p AS (SELECT _id, unnest(phones) AS x, unnest(range(1, len(phones) + 1)) AS position FROM contact_docs),
     c AS (SELECT _id, unnest(campaign_ids) AS x, unnest(range(1, len(campaign_ids) + 1)) AS position FROM contact_docs)
SELECT _id, 'emails' AS array_name, position, x.value AS value, x.isPrimary AS isPrimary, x.invalid AS invalid, x.type AS kind FROM e
UNION ALL SELECT _id, 'phones', position, x.value, x.isPrimary, x.invalid, x.kind FROM p
UNION ALL SELECT _id, 'campaign_ids', position, x, NULL, NULL, NULL FROM c
"""
