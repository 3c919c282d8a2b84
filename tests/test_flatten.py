"""Flattening rules on small documents built by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from docland.operators.flatten import (
    MissingFlagError,
    NameCollisionError,
    explode_rows,
    flatten,
    infer_json_schemas,
)
from docland.operators.incremental import CAMPAIGN, incremental_extract

UTC = dt.timezone.utc


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def _micros(text: str) -> int:
    return int(_ts(text).timestamp() * 1_000_000)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


# ---------------------------------------------------------------------------
# Campaign documents: mark, projection, structs, arrays, JSON
# ---------------------------------------------------------------------------

CAMPAIGN_SCHEMA = ("_id string, updatedAt timestamp, owner struct<id:bigint, geo:struct<city:string>>, "
                   "tags array<string>, steps array<struct<n:bigint, channel:string>>, settings string, notes string")


@pytest.fixture(scope="module")
def campaign_docs(spark):
    rows = [
        ("c1", _ts("2015-09-01T08:57:22.999"), None, ["old"], None, None, None),
        ("c2", _ts("2015-09-01T08:57:23.000"), (7, ("Oslo",)), ["a", "b"], [(1, "email"), (2, "call")],
         '{"cap":5}', "not configured"),
        ("c3", _ts("2015-09-01T08:57:23.500"), None, [], None, '{"mode":"x"}', None),
        ("c4", _ts("2015-09-02T00:00:00.000"), (8, None), [None], [], None, None),
        ("c5", None, None, ["undated"], None, None, None),
    ]
    return spark.createDataFrame(rows, CAMPAIGN_SCHEMA)


def test_incremental_extract_floors_the_mark_and_flattens(campaign_docs):
    mark = _micros("2015-09-01T08:57:23")  # 08:57:23.987 floored to the second
    flat = incremental_extract(campaign_docs, CAMPAIGN, [], mark)
    assert flat.columns == ["_id", "updatedAt", "owner_id", "owner_geo_city", "tags", "steps_n", "steps_channel",
                            "settings_cap", "settings_mode", "notes"]
    assert dict((f.name, f.dataType) for f in flat.schema.fields)["settings_cap"] == LongType()
    got = _rows(flat, "_id", "owner_id", "owner_geo_city", "tags", "steps_n", "steps_channel", "settings_cap",
                "settings_mode")
    assert got == sorted([
        ("c2", 7, "Oslo", "a", 1, "email", 5, None),
        ("c2", 7, "Oslo", "a", 2, "call", 5, None),
        ("c2", 7, "Oslo", "b", 1, "email", 5, None),
        ("c2", 7, "Oslo", "b", 2, "call", 5, None),
        ("c3", None, None, None, None, None, None, "x"),
        ("c4", 8, None, None, None, None, None, None),
    ], key=repr)


def test_no_mark_loads_everything_including_null_cursors(campaign_docs):
    flat = incremental_extract(campaign_docs, CAMPAIGN, ["_id", "tags"], None)
    assert flat.columns == ["_id", "tags"]
    assert ("c5", "undated") in _rows(flat, "_id", "tags")
    assert flat.count() == 1 + 2 + 1 + 1 + 1


def test_configured_columns_keep_their_listed_order(campaign_docs):
    flat = incremental_extract(campaign_docs, CAMPAIGN, ["notes", "_id"], None)
    assert flat.columns == ["notes", "_id"]


# ---------------------------------------------------------------------------
# Contact arrays spread into primary rows and four slots
# ---------------------------------------------------------------------------

EMAIL = "struct<value:string, isPrimary:boolean, invalid:boolean>"


@pytest.fixture(scope="module")
def contact_docs(spark):
    def e(v, p, i):
        return (v, p, i)

    rows = [
        (1, [e("a", True, False), e("b", False, False)]),
        (2, [e("a", True, False), e("b", True, False), e("c", False, False)]),
        (3, [e(x, False, False) for x in "abcde"]),
        (4, [e("a", True, True), e("b", False, True), e("c", False, False)]),
        (5, [e("a", True, None), e("b", None, False), None]),
        (6, []),
        (7, None),
    ]
    return spark.createDataFrame(rows, f"id int, emails array<{EMAIL}>")


def test_contact_arrays_spread_into_primary_rows_and_slots(contact_docs):
    flat = flatten(contact_docs, spread=["emails"])
    assert len(flat.columns) == 16
    assert flat.columns[:4] == ["id", "emails_primary_value", "emails_primary_isPrimary", "emails_primary_invalid"]
    got = _rows(flat, "id", "emails_primary_value", "emails_other_1_value", "emails_other_2_value",
                "emails_other_3_value", "emails_other_4_value")
    assert got == sorted([
        (1, "a", "b", None, None, None),
        (2, "a", "c", None, None, None),
        (2, "b", "c", None, None, None),
        (3, None, "a", "b", "c", "d"),
        (4, None, "c", None, None, None),
        (5, None, None, None, None, None),
        (6, None, None, None, None, None),
        (7, None, None, None, None, None),
    ], key=repr)


@pytest.mark.parametrize("dropped, expected", [({"invalid"}, "invalid"), ({"isPrimary"}, "isPrimary"),
                                               ({"invalid", "isPrimary"}, "invalid")])
def test_missing_flag_is_refused_naming_the_field(contact_docs, dropped, expected):
    kept = [n for n in ("value", "isPrimary", "invalid") if n not in dropped]
    df = contact_docs.withColumn("emails", F.transform("emails", lambda x: F.struct(*[x[n].alias(n) for n in kept])))
    with pytest.raises(MissingFlagError) as refused:
        flatten(df, spread=["emails"])
    assert refused.value.flag == expected


# ---------------------------------------------------------------------------
# Plain arrays
# ---------------------------------------------------------------------------


@pytest.fixture(scope="module")
def scalar_arrays(spark):
    return spark.createDataFrame([(1, [1, 2, 3, 4, 5]), (2, [1, None, 1]), (3, []), (4, None)], "k int, v array<int>")


def test_scalar_arrays_explode_outer(scalar_arrays):
    flat = flatten(scalar_arrays)
    counts = {r.k: r["count"] for r in flat.groupBy("k").count().collect()}
    assert counts == {1: 5, 2: 3, 3: 1, 4: 1}
    assert _rows(flat.where("k in (3, 4)"), "k", "v") == [(3, None), (4, None)]


def test_scalar_arrays_spread_into_four_slots(scalar_arrays):
    flat = flatten(scalar_arrays, spread=["v"])
    assert flat.columns == ["k", "v_other_1", "v_other_2", "v_other_3", "v_other_4"]
    assert _rows(flat, *flat.columns) == [(1, 1, 2, 3, 4), (2, 1, None, 1, None), (3, None, None, None, None),
                                          (4, None, None, None, None)]


def test_nested_arrays_explode_once_per_level(spark):
    df = spark.createDataFrame([(1, [[1, 2], []])], "k int, v array<array<int>>")
    assert sorted(r.v for r in flatten(df).collect() if r.v is not None) == [1, 2]
    assert flatten(df).count() == 3


def test_sibling_arrays_multiply(spark):
    df = spark.createDataFrame([(1, ["a", "b"], [1, 2, 3])], "k int, x array<string>, y array<int>")
    assert flatten(df).count() == 6


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 9), max_size=4), st.lists(st.none() | st.integers(0, 9),
                                                                             max_size=3)),
                min_size=1, max_size=6))
def test_row_count_is_product_of_array_lengths(spark, docs):
    rows = [(i, a, b) for i, (a, b) in enumerate(docs)]
    df = spark.createDataFrame(rows, "k int, a array<int>, b array<int>")
    flat = flatten(df, json_schemas={}, infer_missing=False)
    assert flat.count() == sum(max(1, len(a)) * max(1, len(b)) for _, a, b in rows)
    again = flatten(flat, json_schemas={}, infer_missing=False)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)


def test_explode_rows_keeps_empty_arrays_as_one_null_row(spark):
    df = spark.createDataFrame([(1, []), (2, None), (3, [None])], "k int, v array<string>")
    assert _rows(explode_rows(df, "v"), "k", "v") == [(1, None), (2, None), (3, None)]


# ---------------------------------------------------------------------------
# JSON text
# ---------------------------------------------------------------------------


def _json_frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, j string")


@pytest.mark.parametrize("values, expected", [
    (['{"a":1}', '{"b":"x"}', None], [("j_a", LongType()), ("j_b", StringType())]),
    (['{"a":1}', '{"a":1.5}'], [("j_a", DoubleType())]),
    (['{"a":1}', '{"a":"x"}'], [("j_a", StringType())]),
    (['{"a":null}'], [("j_a", StringType())]),
    (['{"a":"2024-01-01"}'], [("j_a", StringType())]),
    (['{"a":{"b":[1,2]}}'], [("j_a_b", LongType())]),
    (['{"a":"{\\"b\\":1}"}'], [("j_a_b", LongType())]),
    (['{"x-prio": 3}'], [("j_x_prio", LongType())]),
    (['{"flag": true}', "  {\"flag\": false}\t"], [("j_flag", BooleanType())]),
])
def test_json_objects_are_parsed_with_a_merged_schema(spark, values, expected):
    flat = flatten(_json_frame(spark, values))
    got = [(f.name, f.dataType) for f in flat.schema.fields if f.name != "id"]
    assert got == expected
    assert "_corrupt_record" not in flat.columns


def test_empty_objects_make_the_column_disappear(spark):
    assert flatten(_json_frame(spark, ["{}", "{}"])).columns == ["id"]


@pytest.mark.parametrize("values", [["[1,2]"], ["7"], ["hello"], [None], ['{"a":1}', "{bad"],
                                    ['{"a":1} trailing'], ['{"a":1}', '{"a":2}, {"b":3}']])
def test_other_text_stays_a_string(spark, values):
    flat = flatten(_json_frame(spark, values))
    assert [(f.name, f.dataType) for f in flat.schema.fields] == [("id", IntegerType()), ("j", StringType())]


def test_conflicting_values_keep_their_json_text(spark):
    flat = flatten(_json_frame(spark, ['{"a":5}', '{"a":"x"}', '{"a":{"b":1}}']))
    assert sorted(r.j_a for r in flat.collect()) == ['5', 'x', '{"b":1}']


def test_pinned_schema_parses_text_the_same_way_every_time(spark):
    reference = _json_frame(spark, ['{"a":1,"b":"x"}'])
    pinned = infer_json_schemas(reference)
    later = _json_frame(spark, ['{"a":2}'])
    flat = flatten(later, json_schemas=pinned, infer_missing=False)
    assert flat.columns == ["id", "j_a", "j_b"]
    assert _rows(flat, "j_a", "j_b") == [(2, None)]


# ---------------------------------------------------------------------------
# Names and pass-through types
# ---------------------------------------------------------------------------


def test_case_insensitive_collisions_are_refused_before_any_row(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, A_B int")
    with pytest.raises(NameCollisionError) as refused:
        flatten(df)
    assert refused.value.pairs == [("A_B", "a.b")]


def test_field_names_with_dots_and_blanks(spark):
    df = spark.createDataFrame([((1, 2),)], StructType([StructField("s", StructType([
        StructField("x.y", IntegerType()), StructField("first name", IntegerType())]))]))
    flat = flatten(df)
    assert flat.columns == ["s_x_y", "s_first_name"]
    assert tuple(flat.first()) == (1, 2)


def test_maps_decimals_and_binary_pass_through(spark):
    schema = StructType([StructField("m", MapType(StringType(), IntegerType())),
                         StructField("d", DecimalType(10, 2)), StructField("b", BinaryType())])
    df = spark.createDataFrame([({"k": 1}, decimal.Decimal("1.50"), b"\x00\x01")], schema)
    flat = flatten(df)
    assert flat.schema == df.schema
    assert flat.first().m == {"k": 1}


def test_null_struct_gives_null_children_and_empty_struct_disappears(spark):
    schema = StructType([StructField("k", IntegerType()),
                         StructField("s", StructType([StructField("a", IntegerType())])),
                         StructField("e", StructType([]))])
    df = spark.createDataFrame([(1, None, None)], schema)
    flat = flatten(df)
    assert flat.columns == ["k", "s_a"]
    assert tuple(flat.first()) == (1, None)


# ---------------------------------------------------------------------------
# Plans
# ---------------------------------------------------------------------------


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_plan_has_no_shuffle_and_no_python(campaign_docs):
    plan = _plan(flatten(campaign_docs, json_schemas=infer_json_schemas(campaign_docs)))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "Generate" in plan


def test_mark_filter_reaches_the_parquet_scan(spark, sf001):
    from docland.plans.loads import campaign_pushdown_scan

    plan = _plan(campaign_pushdown_scan(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(updatedAt), GreaterThanOrEqual(updatedAt," in scan


def test_documents_round_trip_through_json_files(spark, tmp_path):
    docs = [{"_id": "c1", "owner": {"id": 7, "geo": {"city": "Oslo"}}, "tags": ["a", "b"], "settings": '{"cap":5}'}]
    path = tmp_path / "docs.jsonl"
    path.write_text("\n".join(json.dumps(d) for d in docs))
    df = spark.read.schema("_id string, owner struct<id:bigint, geo:struct<city:string>>, tags array<string>, "
                           "settings string").json(str(path))
    flat = flatten(df)
    assert flat.columns == ["_id", "owner_id", "owner_geo_city", "tags", "settings_cap"]
    assert _rows(flat, *flat.columns) == [("c1", 7, "Oslo", "a", 5), ("c1", 7, "Oslo", "b", 5)]


def test_array_type_nested_in_json(spark):
    flat = flatten(_json_frame(spark, ['{"d":[1,2]}', '{"d":[]}']))
    assert [(f.name, f.dataType) for f in flat.schema.fields][1] == ("j_d", LongType())
    assert sorted((r.id, r.j_d) for r in flat.collect()) == [(0, 1), (0, 2), (1, None)]


def test_json_array_leaf_types(spark):
    schemas = infer_json_schemas(_json_frame(spark, ['{"d":[1,2]}']))
    assert schemas[("j",)].fields[0].dataType == ArrayType(LongType(), True)


def test_partitioning_does_not_change_the_flat_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/campaign_docs.parquet")
    schemas = infer_json_schemas(docs)
    one = flatten(docs.coalesce(1), json_schemas=schemas).withColumn("custom_fields", F.to_json("custom_fields"))
    many = flatten(docs.repartition(13, "_id"), json_schemas=schemas) \
        .withColumn("custom_fields", F.to_json("custom_fields"))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


_scalars = st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(-1e6, 1e6, allow_nan=False).map(
    lambda f: round(f, 3)) | st.text("abcxyz ", max_size=5)
_values = st.recursive(_scalars, lambda inner: st.lists(inner, max_size=3)
                       | st.dictionaries(st.sampled_from(["a", "b", "c"]), inner, max_size=3), max_leaves=8)


@pytest.mark.parametrize("table, spread", [("campaign_docs", []), ("mailing_docs", []),
                                           ("contact_docs", ["emails", "phones"])])
def test_no_struct_or_array_survives_and_a_second_pass_changes_nothing(spark, sf001, table, spread):
    flat = flatten(spark.read.parquet(f"{sf001}/{table}.parquet"), spread=spread)
    assert not [f.name for f in flat.schema.fields if isinstance(f.dataType, (StructType, ArrayType))]
    again = flatten(flat)
    assert again.schema == flat.schema


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 100))
def test_merging_a_later_increment_equals_rebuilding_the_current_state(spark, sf001, percentile):
    from docland.operators.versions import campaign_current_rows, merge_current

    docs = spark.read.parquet(f"{sf001}/campaign_docs.parquet")
    micros = docs.selectExpr(
        f"percentile_disc({percentile / 100}) WITHIN GROUP (ORDER BY unix_micros(_exported_at))").first()[0]
    cutoff = F.timestamp_micros(F.lit(int(micros)))
    before = docs.where(F.col("_exported_at") < cutoff)
    after = docs.where(F.col("_exported_at") >= cutoff).select(
        "_id", "updatedAt", "_exported_at", "name", F.col("owner.id").alias("owner_id"), "archived")
    merged = merge_current(campaign_current_rows(before), after)
    rebuilt = campaign_current_rows(docs)
    assert merged.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(merged).isEmpty()
