"""Queries without one reference SQL, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from docland.plans import accounts, loads
from tests.json_model import _kind
from tests.oracle import assert_same_rows, duck

UTC = dt.timezone.utc


def _table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def _refuse_constant(name):
    raise ValueError(f"not JSON: {name}")


def _object(text):
    """The parsed value when the text is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_refuse_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


# ---------------------------------------------------------------------------
# JSON schema inference and kind conflicts
# ---------------------------------------------------------------------------


def _paths(value, prefix, out):
    for key, v in value.items():
        path = key if prefix is None else f"{prefix}.{key}"
        kind = _kind(v)
        if kind is not None:
            out.add((path, kind))
        if kind == "object":
            _paths(v, path, out)


# ---------------------------------------------------------------------------
# Account export lines
# ---------------------------------------------------------------------------


def _instant(text):
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    return dt.datetime.fromisoformat(text).astimezone(UTC)


def _account_docs(tables_dir):
    docs = []
    for row in _table(tables_dir, "account_export_lines"):
        text = row["line"].lstrip("﻿").strip()
        if not text:
            continue
        value = _object(text)
        if value is None:
            continue
        docs.append((row, value))
    return docs


def _unwrap_date(v):
    if isinstance(v, dict) and "$date" in v:
        inner = v["$date"]
        if isinstance(inner, dict):
            return "date_long", dt.datetime.fromtimestamp(int(inner["$numberLong"]) / 1000, UTC)
        return "date_text", _instant(inner)
    if isinstance(v, str):
        return "text", _instant(v)
    return "absent", None


def _micros(t):
    return None if t is None else round(t.timestamp() * 1_000_000)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_account_dates_match_python(spark, which):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], which)
    expected = Counter()
    for row, value in _account_docs(sf001):
        form, instant = _unwrap_date(value.get("updatedAt"))
        expected[(row["line_id"], form, _micros(instant))] += 1
    got = Counter((r.line_id, r.form, r.updated_us) for r in accounts.account_date_coerce(spark, sf001)
                  .selectExpr("line_id", "form", "unix_micros(updated) AS updated_us").collect())
    assert got == expected


def _long(v):
    if isinstance(v, dict) and "$numberLong" in v:
        return int(v["$numberLong"])
    return v


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_account_documents_match_python(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    expected = Counter()
    for row, value in _account_docs(tables_dir):
        oid = value.get("_id")
        expected[(row["file_name"], row["line_no"], oid["$oid"] if isinstance(oid, dict) else oid,
                  _long(value.get("employees")), value.get("domain"), value.get("name"),
                  tuple(value["tags"]) if value.get("tags") is not None else None, value.get("custom"),
                  _micros(_unwrap_date(value.get("updatedAt"))[1]))] += 1
    df = accounts.account_scan_documents(spark, tables_dir).selectExpr(
        "file_name", "line_no", "_id", "employees", "domain", "name", "tags", "custom",
        "unix_micros(updatedAt) AS updated")
    got = Counter((r.file_name, r.line_no, r._id, r.employees, r.domain, r.name,
                   tuple(r.tags) if r.tags is not None else None, r.custom, r.updated) for r in df.collect())
    assert got == expected


def test_account_load_explodes_tags_and_parses_custom(spark, sf001):
    docs = _account_docs(sf001)
    expected_rows = sum(max(1, len(v.get("tags") or [])) for _, v in docs)
    loaded = accounts.account_lines_load(spark, sf001)
    assert loaded.count() == expected_rows
    assert loaded.columns == ["_id", "address_city", "address_zip", "custom_region", "custom_tier", "domain",
                              "employees", "legacyId", "name", "tags", "updatedAt"]


# ---------------------------------------------------------------------------
# Approximate reports against exact answers
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Multi-run loads against step-by-step SQL
# ---------------------------------------------------------------------------


def _step_by_step(con, runs) -> str:
    """Expected landing rows of consecutive loads, each run materialised in DuckDB.

    ``runs`` yields (visible-rows predicate, use_mark); every run keeps rows at
    or after the floored previous mark, drops (id, cursor) pairs already
    landed, and sets the mark to its greatest selected cursor.
    """
    con.execute("CREATE OR REPLACE TEMP TABLE landed AS SELECT _id, updatedAt FROM campaign_docs WHERE false")
    con.execute(f"CREATE OR REPLACE TEMP TABLE expected AS SELECT * FROM ({loads.CAMPAIGN_FULL_RELOAD_SQL}) WHERE false")
    mark = None
    for visible, use_mark in runs(lambda: mark):
        where = visible
        if use_mark and mark is not None:
            where += f" AND updatedAt >= date_trunc('second', TIMESTAMPTZ '{mark.isoformat()}')"
        where += (" AND NOT EXISTS (SELECT 1 FROM landed l WHERE l._id = c0._id AND l.updatedAt = c0.updatedAt)")
        con.execute(f"CREATE OR REPLACE TEMP TABLE run_rows AS SELECT * FROM campaign_docs c0 WHERE {where}")
        con.execute(f"INSERT INTO expected {loads._campaign_flat_sql('true', False, 'run_rows')}")
        con.execute("INSERT INTO landed SELECT _id, updatedAt FROM run_rows WHERE updatedAt IS NOT NULL")
        new_mark = con.sql("SELECT max(updatedAt) FROM run_rows").fetchall()[0][0]
        mark = new_mark if new_mark is not None else mark
    return "SELECT * FROM expected"


def test_rerun_equals_two_loads_computed_step_by_step(spark, sf001):
    con = duck(sf001)
    stored = con.sql(f"SELECT {loads._mark_sql('campaign')}").fetchall()[0][0]

    def runs(current_mark):
        yield (f"_exported_at < TIMESTAMPTZ '{loads.RERUN_VISIBLE_BEFORE}+00' "
               f"AND updatedAt >= TIMESTAMPTZ '{stored.isoformat()}'"), False
        yield "true", True

    assert_same_rows(loads.campaign_landing_rerun(spark, sf001), con, _step_by_step(con, runs))


def test_monthly_runs_equal_step_by_step_loads(spark, sf001):
    con = duck(sf001)
    ends = [r[0] for r in con.sql(
        "SELECT DISTINCT date_trunc('month', _exported_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS e "
        "FROM campaign_docs ORDER BY e").fetchall()]

    def runs(current_mark):
        for k, end in enumerate(ends):
            visible = "true" if k == len(ends) - 1 else f"_exported_at < TIMESTAMPTZ '{end.isoformat()}+00'"
            yield visible, True

    assert_same_rows(loads.incremental_runs_converge(spark, sf001), con, _step_by_step(con, runs))


def test_all_tables_report_counts_and_marks(spark, sf001):
    con = duck(sf001)
    expected = {
        "campaign": (con.sql(f"SELECT count(*) FROM ({loads.CAMPAIGN_INCREMENTAL_EXTRACT_SQL})").fetchall()[0][0],
                     con.sql(f"SELECT epoch_us(max(updatedAt)) FROM campaign_docs "
                             f"WHERE updatedAt >= {loads._mark_sql('campaign')}").fetchall()[0][0]),
        "contact": (con.sql(f"SELECT count(*) FROM ({loads.CONTACT_INCREMENTAL_EXTRACT_SQL})").fetchall()[0][0],
                    con.sql(f"SELECT epoch_us(max(c)) FROM (SELECT {loads.CONTACT_CURSOR_SQL} AS c FROM contact_docs) "
                            f"WHERE c >= {loads._mark_sql('contact')}").fetchall()[0][0]),
        "mailing": (con.sql(f"SELECT count(*) FROM ({loads.MAILING_INCREMENTAL_EXTRACT_SQL})").fetchall()[0][0],
                    con.sql(f"SELECT epoch_us(max(updatedAt)) FROM mailing_docs "
                            f"WHERE updatedAt >= {loads._mark_sql('mailing')}").fetchall()[0][0]),
    }
    got = {r.table_name: (r.rows_written, r.mark_us) for r in loads.all_tables_landing_run(spark, sf001)
           .selectExpr("table_name", "rows_written", "unix_micros(new_mark) AS mark_us").collect()}
    assert got == expected


# ---------------------------------------------------------------------------
# Load audit, export lateness, JSON drift
# ---------------------------------------------------------------------------


def test_load_audit_matches_step_by_step_runs(spark, sf001):
    con = duck(sf001)
    ends = [r[0] for r in con.sql(
        "SELECT DISTINCT date_trunc('month', _exported_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS e "
        "FROM campaign_docs ORDER BY e").fetchall()]
    con.execute("CREATE OR REPLACE TEMP TABLE landed AS SELECT _id, updatedAt FROM campaign_docs WHERE false")
    expected, mark = [], None
    for k, end in enumerate(ends):
        visible = "true" if k == len(ends) - 1 else f"_exported_at < TIMESTAMPTZ '{end.isoformat()}+00'"
        since = visible if mark is None else (
            f"{visible} AND updatedAt >= date_trunc('second', TIMESTAMPTZ '{mark.isoformat()}')")
        con.execute(f"CREATE OR REPLACE TEMP TABLE since_mark AS SELECT * FROM campaign_docs c0 WHERE {since}")
        con.execute("CREATE OR REPLACE TEMP TABLE run_rows AS SELECT * FROM since_mark c0 WHERE NOT EXISTS "
                    "(SELECT 1 FROM landed l WHERE l._id = c0._id AND l.updatedAt = c0.updatedAt)")
        selected = con.sql("SELECT count(*) FROM run_rows").fetchall()[0][0]
        skipped = con.sql("SELECT count(*) FROM since_mark").fetchall()[0][0] - selected
        written = con.sql(f"SELECT count(*) FROM ({loads._campaign_flat_sql('true', False, 'run_rows')})").fetchall()[0][0]
        new_mark = con.sql("SELECT max(updatedAt) FROM run_rows").fetchall()[0][0]
        mark = new_mark if new_mark is not None else mark
        expected.append((k + 1, selected, skipped if k else 0, written, round(mark.timestamp() * 1_000_000)))
        con.execute("INSERT INTO landed SELECT _id, updatedAt FROM run_rows WHERE updatedAt IS NOT NULL")
    got = [tuple(r) for r in loads.landing_load_audit(spark, sf001).selectExpr(
        "run", "versions_selected", "versions_skipped", "rows_written", "unix_micros(mark_after)").orderBy("run")
        .collect()]
    assert got == expected


def test_export_lateness_by_day(spark, sf001):
    from docland.plans import mailings

    rows = _table(sf001, "mailing_docs")
    by_day: dict = {}
    for r in rows:
        day = r["_exported_at"].astimezone(UTC).date()
        by_day.setdefault(day, []).append((r["_exported_at"] - r["updatedAt"]).total_seconds())
    got = {r.export_day: r for r in mailings.mailing_export_lateness_by_day(spark, sf001).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        r = got[day]
        values.sort()
        assert r.n_versions == len(values)
        assert r.n_late == sum(1 for v in values if v > mailings.LATE_AFTER_SECONDS)
        assert abs(r.max_lateness_seconds - values[-1]) < 1e-6
        for q, est in ((0.5, r.p50_lateness_seconds), (0.99, r.p99_lateness_seconds)):
            rank = sum(1 for v in values if v <= est + 1e-9)
            assert rank >= math.floor(q * len(values)) - 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quarantine_report_matches_python(spark, which):
    import re

    from docland.plans.quarantine import load_quarantine_report

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    forms = [r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})",
             r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?", r"\d{1,15}"]

    def readable(text):
        if not any(re.fullmatch(f, text) for f in forms):
            return False
        if text.isdigit():
            return True
        try:
            _instant(text if "T" in text else text.replace(" ", "T") + "Z")
            return True
        except ValueError:
            return False

    expected = Counter()
    for row in _table(tables_dir, "contact_docs"):
        if row["updatedAt"] is not None and not readable(row["updatedAt"]):
            expected[("contact_docs", row["_id"], row["updatedAt"], "unreadable_cursor")] += 1
    for row in _table(tables_dir, "account_export_lines"):
        text = row["line"].lstrip("﻿").strip()
        if text and _object(text) is None:
            expected[("account_export_lines", f"{row['file_name']}:{row['line_no']}", row["line"],
                      "not_one_json_object")] += 1
    got = Counter(tuple(r) for r in load_quarantine_report(spark, tables_dir).collect())
    assert got == expected


def test_account_load_advances_the_account_mark(spark, sf001):
    from docland.plans.accounts import load_account_lines
    from docland.runtime import new_run_dir
    from docland.sources.control import MarkStore

    run = new_run_dir(spark, "account-mark-test")
    marks = MarkStore(spark, f"{run}/marks").initialise()
    lines = spark.read.parquet(f"{sf001}/account_export_lines.parquet")
    new_mark = load_account_lines(spark, lines, f"{run}/landing", f"{run}/quarantine", marks)
    latest = max(_micros(_unwrap_date(v.get("updatedAt"))[1]) or 0 for _, v in _account_docs(sf001))
    assert new_mark == latest
    assert [tuple(r) for r in marks.read().selectExpr("table_name", "unix_micros(last_processed_datetime)").collect()] \
        == [("account", latest)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_state_transitions_match_python(spark, which):
    from docland.plans import mailings

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    versions: dict = {}
    for row in _table(tables_dir, "mailing_docs"):
        state = row["state"].strip().lower() if row["state"] is not None else None
        versions.setdefault(row["_id"], {})[row["updatedAt"]] = state
    transitions: Counter = Counter()
    mailing_sets: dict = {}
    for mailing, by_cursor in versions.items():
        ordered = [by_cursor[c] for c in sorted(by_cursor)]
        for a, b in zip(ordered, ordered[1:]):
            transitions[(a, b)] += 1
            mailing_sets.setdefault((a, b), set()).add(mailing)
    expected = {(a, b, n, len(mailing_sets[(a, b)])) for (a, b), n in transitions.items()}
    got = {tuple(r) for r in mailings.mailing_state_transitions(spark, tables_dir).collect()}
    assert got == expected
