"""Repairs, retirements and table sets: nothing lost, nothing doubled, failed runs invisible."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from docland.operators.incremental import CAMPAIGN
from docland.plans import campaigns
from docland.plans.landing_care import repair_landing, retire_deleted
from docland.plans.loads import monthly_campaign_loads
from docland.runtime import new_run_dir, read_table
from docland.sinks.table_set import TableSet


def _versions(df):
    return {(r[0], r[1]) for r in df.select("_id", F.unix_micros("updatedAt")).collect()}


def _rows(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_repair_lands_every_version_once(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    run, _ = monthly_campaign_loads(spark, tables_dir, "test-repair")
    source, marks = read_table(spark, tables_dir, "campaign_docs"), _rows(run.marks.read())
    before, landed = _rows(run.read_landing("campaign")), _versions(run.read_landing("campaign"))

    def repair():
        return repair_landing(source, CAMPAIGN, run.columns("campaign"), run.json_schemas("campaign"), run.landing("campaign"))

    added = repair()
    assert _versions(added) == _versions(source) - landed != set()
    assert _versions(run.read_landing("campaign")) == _versions(source)
    assert _rows(run.read_landing("campaign")) == before + _rows(added)
    assert repair().isEmpty() and _rows(run.marks.read()) == marks


def test_retired_rows_move_to_the_archive(spark, sf001):
    landing = read_table(spark, sf001, "campaign_docs").select("_id", "updatedAt", "name")
    deleted = campaigns.source_delete_detection(spark, sf001).select("_id", "missing_since")
    tables = TableSet(spark, new_run_dir(spark, "test-retire"))
    tables.write({"landing": landing, "archive": landing.withColumn("missing_since", F.lit(None).cast("timestamp")).limit(0)})
    gone = {r[0] for r in deleted.collect()}
    for _ in range(2):  # the second run moves nothing
        retire_deleted(tables, deleted)
        kept, archive = tables.read("landing"), tables.read("archive")
        assert _rows(kept) + _rows(archive.drop("missing_since")) == _rows(landing)
        assert not gone & {r[0] for r in kept.select("_id").collect()}
        assert archive.where("missing_since IS NULL").isEmpty() and not archive.isEmpty()


def test_a_failed_run_leaves_the_published_tables(spark):
    tables = TableSet(spark, new_run_dir(spark, "test-set"))
    with pytest.raises(FileNotFoundError):
        tables.read("a")
    tables.write({"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        tables.write({"a": spark.range(9), "b": broken})
    assert (tables.read("a").count(), tables.read("b").count()) == (3, 4)
    tables.write({"a": tables.read("a").union(tables.read("b"))})
    assert tables.read("a").count() == 7
