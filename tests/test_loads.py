"""Landing runs on small built tables: modes, marks, skips, quarantine, failures."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from docland.functions.timestamps import text_to_instant
from docland.operators.incremental import CAMPAIGN, CONTACT
from docland.plans.landing import run_landing_load
from docland.runtime import checkpoint_root
from docland.sinks.writer import WriteModeError, align_to_target, check_write_mode, SchemaMismatchError
from docland.sources.control import MARK_SCHEMA, MarkStore, column_positions, configured_columns

UTC = dt.timezone.utc


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def _scratch(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


@pytest.fixture()
def run_dir(spark):
    return _scratch(spark, "load")


def _column_list(spark, rows):
    path = _scratch(spark, "columns")
    spark.createDataFrame(rows, "table_name string, column_name string").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def _campaigns(spark):
    rows = [
        ("c1", _ts("2025-01-01T00:00:00"), '{"cap":1}', ["a"]),
        ("c2", _ts("2025-02-01T00:00:00.250"), '{"cap":2}', ["a", "b"]),
        ("c2", _ts("2025-02-01T00:00:00.250"), '{"cap":2}', ["a", "b"]),  # exact repeat
        ("c3", None, None, None),
    ]
    return spark.createDataFrame(rows, "_id string, updatedAt timestamp, settings string, tags array<string>")


def test_write_modes_are_checked_case_insensitively_without_trimming():
    assert check_write_mode("APPEND") == "append"
    assert check_write_mode("Overwrite") == "overwrite"
    for bad in ["ignore", "errorifexists", "merge", " append", "", None]:
        with pytest.raises(WriteModeError):
            check_write_mode(bad)


def test_refused_mode_writes_nothing(spark, run_dir):
    columns = _column_list(spark, [("campaign", "_id")])
    marks = MarkStore(spark, f"{run_dir}/marks").initialise()
    with pytest.raises(WriteModeError):
        run_landing_load(spark, _campaigns(spark), CAMPAIGN, columns, marks, f"{run_dir}/landing", mode="ignore")
    assert not os.path.exists(f"{run_dir}/landing".replace("file:", ""))
    assert marks.read().count() == 0


def test_first_load_takes_everything_then_the_mark_advances(spark, run_dir):
    columns = _column_list(spark, [("campaign", "_id"), ("campaign", "updatedAt"), ("campaign", "tags"),
                                   ("campaign", "tags")])
    marks = MarkStore(spark, f"{run_dir}/marks").initialise()
    result = run_landing_load(spark, _campaigns(spark), CAMPAIGN, columns, marks, f"{run_dir}/landing")
    landed = spark.read.parquet(f"{run_dir}/landing")
    assert landed.columns == ["_id", "updatedAt", "tags"]
    assert result.rows_written == landed.count() == 1 + 2 + 2 + 1
    stored = marks.read().select("table_name", F.unix_micros("last_processed_datetime").alias("us")).collect()
    assert [tuple(r) for r in stored] == [("campaign", result.new_mark_micros)]
    assert result.new_mark_micros == int(_ts("2025-02-01T00:00:00.250").timestamp() * 1_000_000)

    # The second run sees the mark floored to 00:00:00 and re-selects c2 (same
    # second); with the skip of landed versions nothing new lands.
    again = run_landing_load(spark, _campaigns(spark), CAMPAIGN, columns, marks, f"{run_dir}/landing",
                             skip_landed_versions=True, landed=spark.read.parquet(f"{run_dir}/landing"))
    assert again.rows_written == 0
    assert again.new_mark_micros is None
    assert marks.read().count() == 1


def test_without_skip_the_mark_second_lands_again(spark, run_dir):
    columns = _column_list(spark, [("campaign", "_id"), ("campaign", "updatedAt")])
    marks = MarkStore(spark, f"{run_dir}/marks").initialise()
    run_landing_load(spark, _campaigns(spark), CAMPAIGN, columns, marks, f"{run_dir}/landing")
    second = run_landing_load(spark, _campaigns(spark), CAMPAIGN, columns, marks, f"{run_dir}/landing")
    assert second.rows_written == 2  # both copies of c2 sit in the mark's second


def test_unreadable_text_cursors_go_to_quarantine(spark, run_dir):
    # Made-up contact rows with the textual cursor forms found in exports.
    rows = [("k1", 1, "2025-05-20T10:00:00.000Z"), ("k2", 2, "2025-05-20T12:00:00+02:00"),
            ("k3", 3, "2025-05-20 10:00:00"), ("k4", 4, "1747735200000"), ("k5", 5, "n/a"),
            ("k6", 6, None), ("k7", 7, " 2025-05-20 10:00:00"), ("k8", 8, "2025-01-01T00:00:00Z")]
    contacts = spark.createDataFrame(rows, "_id string, id bigint, updatedAt string")
    columns = _column_list(spark, [("contact", "_id"), ("contact", "updatedAt")])
    marks = MarkStore(spark, f"{run_dir}/marks").initialise(
        spark.createDataFrame([("contact", _ts("2025-05-15T00:00:00"))], MARK_SCHEMA))
    result = run_landing_load(spark, contacts, CONTACT, columns, marks, f"{run_dir}/landing",
                              quarantine_path=f"{run_dir}/quarantine")
    landed = sorted(r._id for r in spark.read.parquet(f"{run_dir}/landing").collect())
    assert landed == ["k1", "k2", "k3", "k4"]
    assert sorted(r._id for r in spark.read.parquet(f"{run_dir}/quarantine").collect()) == ["k5", "k7"]
    assert result.quarantined == 2
    assert result.new_mark_micros == int(_ts("2025-05-20T10:00:00").timestamp() * 1_000_000)


def test_cursor_forms_agree(spark):
    texts = ["1441097843000", "2015-09-01T10:57:23+02:00", "2015-09-01 08:57:23", "2015-09-01T08:57:23.000Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r[0] for r in df.select(F.unix_micros(text_to_instant(F.col("t")))).collect()}
    assert got == {1441097843000000}


def test_column_list_keeps_first_position_and_exact_names(spark):
    columns = _column_list(spark, [("campaign", "b"), ("campaign", "a"), ("campaign", "b"), ("Campaign", "x")])
    assert configured_columns(columns, "campaign") == ["b", "a"]
    assert configured_columns(columns, "unknown") == []
    positions = sorted(tuple(r) for r in column_positions(columns).collect())
    assert positions == [("Campaign", "x", 1), ("campaign", "a", 2), ("campaign", "b", 1)]


def test_alignment_fills_missing_and_refuses_new_columns(spark):
    df = spark.createDataFrame([(1, "n")], "a int, notes string")
    target = spark.createDataFrame([], "a bigint, archived boolean").schema
    with pytest.raises(SchemaMismatchError) as refused:
        align_to_target(df, target)
    assert refused.value.columns == ["notes"]
    aligned = align_to_target(df, target, drop_new=True)
    assert aligned.schema == target
    assert tuple(aligned.first()) == (1, None)


def test_pinned_json_schemas_round_trip_as_text(spark):
    from docland.operators.incremental import json_schemas_from_text, json_schemas_to_text, pinned_json_schemas

    df = spark.createDataFrame([("a", '{"x":1,"y":{"z":"q"}}', "plain")], "_id string, j string, t string")
    schemas = pinned_json_schemas(df, ["_id", "j", "t"])
    assert json_schemas_from_text(json_schemas_to_text(schemas)) == schemas


def test_a_failing_table_leaves_the_other_loads_intact(spark, sf001):
    from docland.plans.loads import all_tables_landing_run

    tables = _scratch(spark, "tables")
    for name in ("campaign_docs", "contact_docs", "mailing_docs", "last_processed_date"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    configured = spark.read.parquet(f"{sf001}/table_column_list.parquet")
    broken = configured.unionByName(spark.createDataFrame([("contact", "no_such_column")],
                                                          "table_name string, column_name string"))
    broken.coalesce(1).write.parquet(f"{tables}/table_column_list.parquet")
    report = {r.table_name: (r.rows_written, r.new_mark) for r in all_tables_landing_run(spark, tables).collect()}
    assert report["contact"] == (0, None)
    assert report["campaign"][0] > 0 and report["campaign"][1] is not None
    assert report["mailing"][0] > 0 and report["mailing"][1] is not None


def test_scan_since_reads_json_and_parquet_and_compares_cursors_in_their_type(spark, tmp_path):
    from docland.sources.documents import scan_since

    folder = str(tmp_path)
    (tmp_path / "docs.jsonl").write_text('{"_id":"a","ms":1000,"t":"1970-01-01T00:00:02Z"}\n'
                                         '{"_id":"b","ms":3000,"t":"1970-01-01T00:00:04Z"}\n')
    by_number = scan_since(spark, "ms", 2_000_000, f"{folder}/docs.jsonl", fmt="json")
    by_text = scan_since(spark, "t", 3_000_000, f"{folder}/docs.jsonl", fmt="json",
                         schema="_id string, ms bigint, t string")
    assert [r._id for r in by_number.collect()] == ["b"]
    assert [r._id for r in by_text.collect()] == ["b"]
    with pytest.raises(ValueError):
        scan_since(spark, "ms", None, f"{folder}/docs.jsonl", fmt="json", pipeline='[{"$match": {}}]')


def test_out_of_range_cursor_text_is_unreadable_rather_than_an_error(spark):
    df = spark.createDataFrame([("999999999999999",), ("9999999999999999",), ("99999999999999999999",)], "t string")
    got = [r[0] for r in df.select(text_to_instant(F.col("t")).isNull()).collect()]
    assert got == [False, True, True]


def test_command_line_loads_tables_and_pins_schemas(spark, sf001):
    from docland.cli import main

    root = _scratch(spark, "cli")
    args = ["land", "--sources", sf001, "--control", sf001, "--landing", f"{root}/landing",
            "--marks", f"{root}/marks", "--schemas", f"{root}/schemas", "--tables", "campaign", "mailing"]
    assert main(args) == 0
    first = spark.read.parquet(f"{root}/landing/campaign").count()
    assert first > 0
    # A second run starts at the advanced mark, reuses the pinned schemas and
    # skips what it already landed.
    assert main(args + ["--skip-landed"]) == 0
    assert spark.read.parquet(f"{root}/landing/campaign").count() == first
    marks = {r.table_name for r in spark.read.parquet(f"{root}/marks").collect()}
    assert {"campaign", "mailing"} <= marks


def test_column_list_from_a_non_file_source_keeps_its_row_order(spark):
    rows = [("campaign", "b"), ("campaign", "a"), ("campaign", "b")]
    in_memory = spark.createDataFrame(rows, "table_name string, column_name string").coalesce(1)
    assert configured_columns(in_memory, "campaign") == ["b", "a"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_a_plain_join(spark, how):
    from docland.operators.joins import skew_safe_join

    left = spark.createDataFrame([(f"m{i}", "hot" if i % 3 else f"k{i}") for i in range(60)] + [("mx", None)],
                                 "_id string, key string")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k3", 3), ("other", 4)], "key string, v int")
    plain = sorted(map(tuple, left.join(right, "key", how).select("_id", "key", "v").collect()), key=repr)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        salted = skew_safe_join(left, right, "key", how, spread_by="_id").select("_id", "key", "v")
        assert sorted(map(tuple, salted.collect()), key=repr) == plain
    finally:
        spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")


def test_rows_are_prepared_for_a_relational_table(spark, sf001):
    import json as json_module

    from docland.plans.campaigns import campaign_flatten_recursive
    from docland.sinks.writer import prepare_for_warehouse

    flat = campaign_flatten_recursive(spark, sf001)
    ready = prepare_for_warehouse(flat)
    assert ready.columns == flat.columns
    assert dict((f.name, f.dataType.simpleString()) for f in ready.schema.fields)["custom_fields"] == "string"
    assert all(f.nullable for f in ready.schema.fields)
    def pairs(value):
        return None if value is None else tuple(sorted(value.items()))

    from collections import Counter

    original = Counter((r._id, pairs(r.custom_fields)) for r in flat.select("_id", "custom_fields").collect())
    written = Counter((r._id, pairs(json_module.loads(r.custom_fields)) if r.custom_fields is not None else None)
                      for r in ready.select("_id", "custom_fields").collect())
    assert written == original


def test_jdbc_write_refuses_a_bad_mode_before_connecting(spark):
    from docland.sinks.writer import write_jdbc

    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(WriteModeError):
        write_jdbc(df, "jdbc:unused://nowhere", "t", "ignore")
