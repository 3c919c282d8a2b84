"""Reporting tables and erasure: keys stay, nothing else is lost."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from docland.operators import dimensions
from docland.plans.erasure import erase_people, landed_people
from docland.plans.warehouse import MAILING_FACTS_SQL, MILESTONES, load_star, warehouse_star_load
from docland.runtime import new_run_dir, read_table
from docland.sinks.table_set import TableSet
from tests.oracle import assert_same_rows, duck


def _rows(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_facts_match_reference_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    facts = warehouse_star_load(spark, tables_dir)
    known = facts.select("_id", (F.col("campaign_key") > 0).alias("campaign_known"), (F.col("contact_key") > 0).alias("contact_known"),
                         "campaign_id", "contact_id", "state", "sentAt", *MILESTONES.values())
    assert_same_rows(known, duck(tables_dir), MAILING_FACTS_SQL)
    assert facts.where("campaign_key IS NULL OR contact_key IS NULL").isEmpty()


def test_dimension_keys_stay_over_loads(spark, monkeypatch):
    monkeypatch.setattr(dimensions, "NUMBERED_TOGETHER", 7)  # several parts even for a few rows

    def members(*ids, name="a"):
        return spark.createDataFrame([(i, name) for i in ids], "id string, name string")

    first = dimensions.dimension(members(*map(str, range(50)), None), "id", "key")
    keys = {r.id: r.key for r in first.collect()}
    assert keys.pop(None) == 0 and sorted(keys.values()) == list(range(1, 51))
    second = dimensions.dimension(members("new", *map(str, range(10, 60)), name="b"), "id", "key", first)
    rows = {r.id: (r.key, r.name) for r in second.collect()}
    assert second.count() == len(rows) == 62 and rows.pop(None) == (0, None)
    assert sorted(key for key, _ in rows.values()) == list(range(1, 62))
    assert all(rows[i] == (key, "a" if int(i) < 10 else "b") for i, key in keys.items())
    assert dimensions.dimension(members(), "id", "key").collect() == [(0, None, None)]


def test_facts_point_to_the_rows_of_their_dimensions(spark):
    tables = TableSet(spark, new_run_dir(spark, "test-star"))
    mailings = spark.createDataFrame(
        [("m1", "c1", 7), ("m2", "c2", None), ("m3", None, 8), ("m4", "gone", 7)], "_id string, campaign_id string, contact_id long").selectExpr(
        "*", "'Sent ' AS state", "current_timestamp() AS sentAt", "current_timestamp() AS updatedAt", "current_timestamp() AS _exported_at",
        "CAST(NULL AS array<struct<type:string,at:timestamp>>) AS events")
    for campaigns in (["c1"], ["c0", "c1", "c2"]):
        load_star(tables, spark.createDataFrame([(c,) for c in campaigns], "_id string"), spark.createDataFrame([(7,), (8,)], "id long"), mailings)
        campaign, contact = ({r[1]: r[0] for r in tables.read(t).collect()} for t in ("campaigns", "contacts"))
        assert campaign["c1"] == 1 and campaign[None] == contact[None] == 0
        got = {r._id: (r.campaign_key, r.contact_key) for r in tables.read("mailings").collect()}
        assert got == {"m1": (1, contact[7]), "m2": (campaign.get("c2", 0), 0), "m3": (0, contact[8]), "m4": (0, contact[7])}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_erasure_removes_requested_people_only(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    landed = landed_people(spark, tables_dir, "test-erasure")
    contacts = read_table(spark, tables_dir, "contact_docs")
    unreadable = contacts.where("updatedAt = 'n/a'").select("id")
    asked = contacts.where("optedOut").select("id").union(unreadable.limit(1)).union(spark.createDataFrame([(-5,)], "id long"))
    ids = {r.id for r in asked.collect()}
    keys = {"contacts": "id", "quarantine": "id", "mailings": "contact_id"}
    before = {name: landed.read(name).collect() for name in keys}
    receipts = erase_people(landed, asked)
    for name, key in keys.items():
        assert _rows(landed.read(name)) == Counter(str(r) for r in before[name] if r[key] not in ids)
    assert any(r.contact_id is None for r in before["mailings"])
    contact_rows, quarantined = (Counter(r.id for r in before[name]) for name in ("contacts", "quarantine"))
    mailed = Counter(contact for contact, _ in {(r.contact_id, r._id) for r in before["mailings"]})
    expected = {(i, contact_rows[i], quarantined[i], mailed[i]) for i in ids}
    assert {tuple(r) for r in receipts.collect()} == expected and (-5, 0, 0, 0) in expected
    assert not set(contact_rows) & set(quarantined)
    after = {name: _rows(landed.read(name)) for name in keys}
    assert {tuple(r) for r in erase_people(landed, asked).collect()} == expected
    assert {name: _rows(landed.read(name)) for name in keys} == after
