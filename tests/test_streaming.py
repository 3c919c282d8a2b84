"""Streams over small export folders written by the tests, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest

from docland.operators.incremental import CAMPAIGN, MAILING, flatten_increment, pinned_json_schemas, select_since
from docland.runtime import checkpoint_root
from docland.streaming.landing import await_all, land_stream, read_exports
from docland.streaming.state import current_state_stream, hourly_event_stream, read_current_state, read_hourly_events

UTC = dt.timezone.utc

CAMPAIGN_SCHEMA = "_id string, updatedAt timestamp, _exported_at timestamp, name string, " \
                  "owner struct<id:bigint>, archived boolean, tags array<string>, settings string"
MAILING_SCHEMA = "_id string, updatedAt timestamp, _exported_at timestamp, " \
                 "events array<struct<type:string, at:timestamp>>, headers string"


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture()
def root(spark):
    return f"{checkpoint_root(spark)}/tests/stream-{uuid.uuid4().hex[:8]}"


def _export(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _campaign_rows():
    return [
        ("c1", _ts("2025-06-01T10:00:00"), _ts("2025-06-01T10:05:00"), "one", (1,), False, ["a", "b"], '{"cap":1}'),
        ("c2", _ts("2025-05-01T00:00:00"), _ts("2025-06-02T00:00:00"), "two", (2,), False, None, None),
        ("c1", _ts("2025-06-03T10:00:00"), _ts("2025-06-03T10:01:00"), "one b", (1,), True, [], '{"cap":2}'),
    ]


def test_landing_stream_resumes_without_loss_or_repeats(spark, root):
    rows = _campaign_rows()
    reference = spark.createDataFrame(rows, CAMPAIGN_SCHEMA)
    columns = ["_id", "updatedAt", "tags", "settings"]
    schemas = pinned_json_schemas(reference, columns)
    mark = int(_ts("2025-06-01T00:00:00").timestamp() * 1_000_000)

    def run():
        stream = read_exports(spark, f"{root}/exports", reference.schema)
        await_all(land_stream(stream, CAMPAIGN, columns, schemas, mark, f"{root}/landing", f"{root}/ckpt"))

    _export(spark, rows[:2], CAMPAIGN_SCHEMA, f"{root}/exports")
    run()
    run()  # a restart with nothing new lands nothing
    _export(spark, rows[2:], CAMPAIGN_SCHEMA, f"{root}/exports")
    run()
    landed = spark.read.parquet(f"{root}/landing")
    expected = flatten_increment(select_since(reference, CAMPAIGN, mark), CAMPAIGN, columns, schemas)
    assert landed.columns == ["_id", "updatedAt", "tags", "settings_cap"]
    assert Counter(map(tuple, landed.collect())) == Counter(map(tuple, expected.collect()))


def test_dedup_stream_lands_each_version_once(spark, root):
    rows = [
        ("m1", _ts("2025-06-21T00:00:00"), _ts("2025-06-21T01:00:00"), [("open", _ts("2025-06-21T00:30:00"))],
         '{"list":"x"}'),
        ("m1", _ts("2025-06-21T00:00:00"), _ts("2025-06-21T01:00:00"), [("open", _ts("2025-06-21T00:30:00"))],
         '{"list":"x"}'),
        ("m2", _ts("2025-06-21T02:00:00"), _ts("2025-06-21T03:00:00"), None, None),
    ]
    reference = spark.createDataFrame(rows, MAILING_SCHEMA)
    columns = ["_id", "updatedAt", "events", "headers"]
    schemas = pinned_json_schemas(reference, columns)

    def run():
        stream = read_exports(spark, f"{root}/exports", reference.schema)
        await_all(land_stream(stream, MAILING, columns, schemas, None, f"{root}/landing", f"{root}/ckpt",
                              drop_repeated_versions=True))

    _export(spark, rows[:1], MAILING_SCHEMA, f"{root}/exports")
    run()
    _export(spark, rows[1:], MAILING_SCHEMA, f"{root}/exports")  # the repeat arrives after a restart
    run()
    landed = sorted(tuple(r) for r in spark.read.parquet(f"{root}/landing").select("_id", "events_type").collect())
    assert landed == [("m1", "open"), ("m2", None)]


def test_current_state_stream_ignores_older_versions_arriving_late(spark, root):
    rows = _campaign_rows()
    newer_first = [rows[2], rows[1]]
    older_late = [rows[0]]
    reference = spark.createDataFrame(rows, CAMPAIGN_SCHEMA)

    def run():
        stream = read_exports(spark, f"{root}/exports", reference.schema)
        await_all([current_state_stream(stream, f"{root}/state", f"{root}/ckpt")])

    _export(spark, newer_first, CAMPAIGN_SCHEMA, f"{root}/exports")
    run()
    _export(spark, older_late, CAMPAIGN_SCHEMA, f"{root}/exports")
    run()
    state = {r._id: (r.name, r.owner_id, r.archived) for r in read_current_state(spark, f"{root}/state").collect()}
    assert state == {"c1": ("one b", 1, True), "c2": ("two", 2, False)}


def test_hourly_events_count_each_event_once(spark, root):
    event = ("Open ", _ts("2025-06-21T00:30:00"))
    rows = [
        ("m1", _ts("2025-06-21T00:00:00"), _ts("2025-06-21T01:00:00"), [event, None, ("click", None)], None),
        ("m1", _ts("2025-06-22T00:00:00"), _ts("2025-06-22T01:00:00"), [event, ("click", _ts("2025-06-21T00:40:00"))],
         None),
        ("m2", _ts("2025-06-21T00:00:00"), _ts("2025-06-21T02:00:00"), [("open", _ts("2025-06-21T00:59:59"))], None),
    ]
    reference = spark.createDataFrame(rows, MAILING_SCHEMA)

    def run():
        stream = read_exports(spark, f"{root}/exports", reference.schema)
        await_all([hourly_event_stream(stream, f"{root}/hourly", f"{root}/ckpt")])

    _export(spark, rows[:1], MAILING_SCHEMA, f"{root}/exports")
    run()
    _export(spark, rows[1:], MAILING_SCHEMA, f"{root}/exports")
    run()
    counts = {(r.window_start.astimezone(UTC).hour, r.event_type): r.n_events
              for r in read_hourly_events(spark, f"{root}/hourly").collect()}
    assert counts == {(0, "open"): 2, (0, "click"): 1}


def test_compacted_keyed_table_reads_the_same(spark, root):
    from docland.streaming.state import compact_keyed

    rows = _campaign_rows()
    reference = spark.createDataFrame(rows, CAMPAIGN_SCHEMA)

    def run():
        stream = read_exports(spark, f"{root}/exports", reference.schema, max_files_per_trigger=1)
        await_all([current_state_stream(stream, f"{root}/state", f"{root}/ckpt")])

    def state():
        return {r._id: (r.name, r.archived) for r in read_current_state(spark, f"{root}/state").collect()}

    _export(spark, rows[:1], CAMPAIGN_SCHEMA, f"{root}/exports")
    _export(spark, rows[1:2], CAMPAIGN_SCHEMA, f"{root}/exports")
    run()
    before = state()
    upto = compact_keyed(spark, f"{root}/state", ["_id"])
    assert upto is not None
    assert compact_keyed(spark, f"{root}/state", ["_id"]) == upto  # nothing new to fold in
    assert state() == before
    _export(spark, rows[2:], CAMPAIGN_SCHEMA, f"{root}/exports")
    run()
    assert state() == {"c1": ("one b", True), "c2": ("two", False)}
