"""Loads that must not lose, repeat or change values."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql.types import DecimalType, DoubleType, LongType

from docland.plans.accounts import load_account_lines
from docland.operators.flatten import flatten, infer_json_schemas
from docland.operators.incremental import CAMPAIGN, CONTACT, MAILING, new_json_keys
from docland.plans.campaigns import deleted_at_source
from docland.plans.landing import run_landing_load
from docland.runtime import checkpoint_root, existing_table
from docland.sources.account_lines import scan_documents
from docland.sources.control import MarkStore
from docland.streaming.landing import await_all, land_stream, read_exports

UTC = dt.timezone.utc


def _day(day: int) -> dt.datetime:
    return dt.datetime(2025, 5, 1, tzinfo=UTC) + dt.timedelta(days=day)


@pytest.fixture()
def root(spark):
    return f"{checkpoint_root(spark)}/tests/lossless-{uuid.uuid4().hex[:8]}"


def _texts(spark, *values):
    return spark.createDataFrame([(k, v) for k, v in enumerate(values)], "id int, j string")


@pytest.mark.parametrize("values, kind, expected", [
    (['{"a":5.0}', '{"a":7.0}'], DoubleType(), [5.0, 7.0]),
    (['{"a":5}', '{"a":6.0}'], DoubleType(), [5.0, 6.0]),
    (['{"a":5}', '{"a":12345678901234567890}'], DecimalType(38, 0), [5, 12345678901234567890]),
    (['{"a":5}', '{"a":7}'], LongType(), [5, 7]),
])
def test_numbers_keep_their_values(spark, values, kind, expected):
    flat = flatten(_texts(spark, *values))
    assert flat.schema["j_a"].dataType == kind
    assert [r.j_a for r in flat.orderBy("id").collect()] == expected


def test_overwrite_after_append_keeps_every_row(spark, root):
    source = spark.createDataFrame([("a", _day(0)), ("b", _day(1))], "_id string, updatedAt timestamp")
    columns = spark.createDataFrame([("campaign", "_id"), ("campaign", "updatedAt")], "table_name string, column_name string")
    marks = MarkStore(spark, f"{root}/marks").initialise(
        spark.createDataFrame([("campaign", None)], "table_name string, last_processed_datetime timestamp"))
    for mode in ("append", "overwrite"):
        run_landing_load(spark, source, CAMPAIGN, columns, marks, f"{root}/landing", mode=mode)
    assert sorted(r._id for r in spark.read.parquet(f"{root}/landing").collect()) == ["a", "b"]


def test_unreadable_cursors_are_quarantined_once(spark, root):
    source = spark.createDataFrame([("a", "2025-05-20T00:00:00.000Z"), ("b", "n/a")], "_id string, updatedAt string")
    spec = type(CONTACT)("contact", cursor_is_text=True)
    for _ in range(3):
        run_landing_load(spark, source, spec, None, None, f"{root}/landing", columns=["_id", "updatedAt"],
                         quarantine_path=f"{root}/quarantine")
    assert [tuple(r) for r in spark.read.parquet(f"{root}/quarantine").collect()] == [("b", "n/a")]


def test_only_a_missing_table_counts_as_missing(spark, root):
    assert existing_table(spark, f"{root}/nothing") is None
    with pytest.raises(Exception) as failure:
        existing_table(spark, "nosuchstore://bucket/table")
    assert not isinstance(failure.value, AssertionError)


def test_new_keys_are_named(spark):
    pinned = infer_json_schemas(_texts(spark, '{"a":1}'))
    assert new_json_keys(pinned, infer_json_schemas(_texts(spark, '{"a":1,"b":{"c":2}}'))) == ["j.b", "j.b.c"]
    assert new_json_keys(pinned, pinned) == []


def test_late_and_repeated_exports_land_once(spark, root):
    schema = "_id string, updatedAt timestamp, _exported_at timestamp, subject string"
    batches = [[("a", _day(9), _day(30), "x"), ("b", _day(8), _day(30), "x")],
               [("a", _day(9), _day(31), "x"), ("c", _day(1), _day(22), "late")]]
    for batch in batches:
        spark.createDataFrame(batch, schema).write.mode("append").parquet(f"{root}/exports")
        stream = read_exports(spark, f"{root}/exports", spark.createDataFrame(batch, schema).schema)
        await_all(land_stream(stream, MAILING, ["_id", "updatedAt", "subject"], {}, None, f"{root}/landing",
                              f"{root}/checkpoint", drop_repeated_versions=True))
    assert sorted(r._id for r in spark.read.parquet(f"{root}/landing").collect()) == ["a", "b", "c"]


def test_account_fields_keep_every_value(spark):
    lines = [{"name": "Acme", "employees": 12.5, "updatedAt": "2025-05-01T02:00:00+02:00"},
             {"name": {"$date": "2025-05-01T00:00:00Z"}, "employees": {"$numberLong": "7"}, "updatedAt": "2025-05-02T00:00:00Z"}]
    table = spark.createDataFrame([(k, json.dumps(line)) for k, line in enumerate(lines)], "line_no long, line string")
    docs, quarantine = scan_documents(table)
    rows = docs.orderBy("line_no").collect()
    assert rows[0].name == "Acme" and "2025-05-01" in rows[1].name and quarantine.isEmpty()
    assert [r.employees for r in rows] == [12.5, 7.0]
    assert docs.schema["updatedAt"].dataType.typeName() == "timestamp" and None not in [r.updatedAt for r in rows]


def test_repeated_keys_keep_a_value(spark):
    lines = spark.createDataFrame([(1, '{"name":"old","name":"new","size":3}')], "line_no long, line string")
    docs, quarantine = scan_documents(lines)
    assert [(r.name, r.size) for r in docs.collect()] == [("new", 3)] and quarantine.isEmpty()
    flat = flatten(_texts(spark, '{"a":1,"a":2,"only_here":3}', '{"a":4}'))
    assert [(r.j_a, r.j_only_here) for r in flat.orderBy("id").collect()] == [(2, 3), (4, None)]


def test_deletes_show_in_the_newest_listing_only(spark):
    exports = spark.createDataFrame([("kept", _day(0)), ("gone", _day(0)), ("back", _day(0)), ("new", _day(70)), ("gone", _day(1))],
                                    "_id string, _exported_at timestamp")
    listed = [("kept", 10), ("gone", 10), ("back", 10), ("kept", 40), ("kept", 60), ("back", 60), ("other", 60), ("kept", 60)]
    listings = spark.createDataFrame([(k, _day(d)) for k, d in listed], "_id string, listed_at timestamp")
    (row,) = deleted_at_source(exports, listings).selectExpr("_id", "unix_seconds(missing_since) AS since").collect()
    assert (row._id, row.since) == ("gone", int(_day(40).timestamp()))


def test_key_names_that_hold_numbers_stay(spark):
    flat = flatten(_texts(spark, '{"v 5.0, beta": 7, "s": "x: 6.0, ", "r\\": 2.0, ": 2, "n": 6.0}', '{"n": 1}'))
    row = flat.orderBy("id").first().asDict()
    assert (row["j_v_5_0__beta"], row["j_s"], row["j_n"]) == (7, "x: 6.0, ", 6.0) and 2 in row.values()


def test_account_dates_that_cannot_be_read_and_other_texts(spark, root):
    # Made-up documents: one unreadable cursor, and a text field that holds a date with an offset.
    texts = [{"_id": {"$oid": "a"}, "updatedAt": "n/a", "note": "2025-05-01T02:00:00+02:00"},
             {"_id": {"$oid": "b"}, "updatedAt": {"$date": "2025-05-02T00:00:00Z"}}, {"_id": {"$oid": "c"}, "updatedAt": None}]
    lines = spark.createDataFrame([("f", k, json.dumps(text)) for k, text in enumerate(texts)] + [("f", 9, "{broken")],
                                  "file_name string, line_no long, line string")
    for _ in range(2):
        load_account_lines(spark, lines, f"{root}/landing", f"{root}/quarantine", mode="overwrite")
    landed = {r["_id"]: r for r in spark.read.parquet(f"{root}/landing").collect()}
    assert len(landed) == 3 and [k for k in sorted(landed) if landed[k].updatedAt] == ["b"]
    assert landed["a"].note == "2025-05-01T02:00:00+02:00"
    assert sorted(r.line_no for r in spark.read.parquet(f"{root}/quarantine").collect()) == [0, 9]
