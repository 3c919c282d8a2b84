"""Load runs over the document tables: extracts, landing appends, reloads.

Every run that writes uses a fresh folder under the session's shared
checkpoint directory: its own copy of the marks, its landing tables and its
quarantine. The functions return the landing table read back.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from docland.functions.timestamps import utc_month_start_after
from docland.operators.incremental import CAMPAIGN, CONTACT, MAILING, incremental_extract, \
    pinned_json_schemas, quarantine_unreadable
from docland.plans.landing import LoadResult, run_landing_load
from docland.runtime import new_run_dir, read_table, table_path
from docland.sinks.writer import SchemaMismatchError, WriteModeError, append_aligned, write_table
from docland.sources.control import MarkStore, configured_columns, latest_mark_micros, mark_literal
from docland.sources.documents import scan_since

log = logging.getLogger(__name__)

SOURCES = {"campaign": ("campaign_docs", CAMPAIGN), "contact": ("contact_docs", CONTACT),
           "mailing": ("mailing_docs", MAILING)}

RERUN_VISIBLE_BEFORE = "2025-06-15 00:00:00"
"""Export instant (UTC) up to which the first of two consecutive loads sees the source."""

SLICE_BOUNDARY = "2025-01-01 00:00:00"
"""Export instant (UTC) splitting mailings into the two slices of the sink round trips."""

WRITE_MODES_TRIED = ["append", "APPEND", "Overwrite", "overwrite", "ignore", "errorifexists", "merge", " append", "",
                     None]
"""Modes exercised by the write-mode check."""


def _utc(text: str):
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ssX")


def _extract(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    source_name, spec = SOURCES[table]
    source = read_table(spark, tables_dir, source_name)
    column_list = read_table(spark, tables_dir, "table_column_list")
    mark = latest_mark_micros(read_table(spark, tables_dir, "last_processed_date"), spec.name)
    return incremental_extract(source, spec, configured_columns(column_list, spec.name), mark)


def campaign_incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign versions changed since the campaign mark, configured columns, flattened."""
    return _extract(spark, tables_dir, "campaign")


def contact_incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts changed since the contact mark, emails and phones spread into slots.

    Contacts whose cursor text can't be read are set aside in a quarantine table.
    """
    quarantine_unreadable(spark, read_table(spark, tables_dir, "contact_docs"), SOURCES["contact"][1],
                          f"{new_run_dir(spark, 'contact_incremental_extract')}/quarantine")
    return _extract(spark, tables_dir, "contact")


def mailing_incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mailing versions changed since the mailing mark, events exploded, headers parsed."""
    return _extract(spark, tables_dir, "mailing")


def campaign_pushdown_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign versions at or after the floored mark, the predicate evaluated by the scan."""
    mark = latest_mark_micros(read_table(spark, tables_dir, "last_processed_date"), "campaign")
    return scan_since(spark, "updatedAt", mark, table_path(tables_dir, "campaign_docs"))


class LoadRun:
    """A scratch area for one load scenario: marks, landing and quarantine tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str, with_marks: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = new_run_dir(spark, name)
        self.marks = MarkStore(spark, f"{self.root}/marks").initialise(
            read_table(spark, tables_dir, "last_processed_date") if with_marks else None)
        self.column_list = read_table(spark, tables_dir, "table_column_list")
        self._schemas: dict = {}
        self._columns: dict = {}
        self._written: set = set()

    def columns(self, table: str) -> list[str]:
        """Configured columns of a table, read once per run area."""
        if table not in self._columns:
            self._columns[table] = configured_columns(self.column_list, SOURCES[table][1].name)
        return self._columns[table]

    def json_schemas(self, table: str):
        """JSON decisions pinned to the whole source table, inferred once per run."""
        if table not in self._schemas:
            full = read_table(self.spark, self.tables_dir, SOURCES[table][0])
            self._schemas[table] = pinned_json_schemas(full, self.columns(table))
        return self._schemas[table]

    def landing(self, table: str) -> str:
        return f"{self.root}/landing/{table}"

    def quarantine(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    def load(self, table: str, source: DataFrame | None = None, **kwargs) -> LoadResult:
        source_name, spec = SOURCES[table]
        full = read_table(self.spark, self.tables_dir, source_name)
        kwargs.setdefault("json_schemas", self.json_schemas(table))
        kwargs.setdefault("columns", self.columns(table))
        if kwargs.get("skip_landed_versions") and table in self._written:
            kwargs["landed"] = self.read_landing(table)
        result = run_landing_load(self.spark, full if source is None else source, spec, self.column_list,
                                  self.marks, self.landing(table), quarantine_path=self.quarantine(table), **kwargs)
        self._written.add(table)
        return result

    def read_landing(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.landing(table))


def campaign_landing_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign increment appended to an empty landing table; the mark advances."""
    run = LoadRun(spark, tables_dir, "campaign_landing_append")
    run.load("campaign", mode="append")
    return run.read_landing("campaign")


def contact_landing_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact increment appended (unreadable cursors quarantined); the mark advances."""
    run = LoadRun(spark, tables_dir, "contact_landing_append")
    run.load("contact", mode="append")
    return run.read_landing("contact")


def mailing_landing_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mailing increment appended to an empty landing table; the mark advances."""
    run = LoadRun(spark, tables_dir, "mailing_landing_append")
    run.load("mailing", mode="append")
    return run.read_landing("mailing")


def campaign_landing_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two consecutive campaign loads; the second skips versions already landed."""
    run = LoadRun(spark, tables_dir, "campaign_landing_rerun")
    campaigns = read_table(spark, tables_dir, "campaign_docs")
    run.load("campaign", source=campaigns.where(F.col("_exported_at") < _utc(RERUN_VISIBLE_BEFORE)))
    run.load("campaign", source=campaigns, skip_landed_versions=True)
    return run.read_landing("campaign")


def campaign_full_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-run or repair load: every campaign document replaces the landing table's contents.

    The landing table first receives an ordinary incremental load, which the
    reload then overwrites.
    """
    run = LoadRun(spark, tables_dir, "campaign_full_reload")
    run.load("campaign", mode="append")
    run.load("campaign", mode="Overwrite", use_mark=False)
    return run.read_landing("campaign")


def monthly_campaign_loads(spark: SparkSession, tables_dir: str, name: str) -> tuple[LoadRun, list]:
    """Campaign loads over what had been exported by the end of each month of exports.

    The first run has no mark and loads everything visible; each later run
    starts at the floored previous mark and skips versions already landed.
    Returns the run area and, per run, (window end or None, load result).
    """
    run = LoadRun(spark, tables_dir, name, with_marks=False)
    campaigns = read_table(spark, tables_dir, "campaign_docs")
    ends = [r[0] for r in campaigns.select(F.unix_micros(utc_month_start_after(F.col("_exported_at"))).alias("end"))
            .distinct().orderBy("end").collect()]
    results = []
    for k, end in enumerate(ends):
        last = k == len(ends) - 1
        visible = campaigns if last else campaigns.where(F.col("_exported_at") < mark_literal(end))
        results.append((None if last else end, run.load("campaign", source=visible, skip_landed_versions=True)))
    return run, results


def incremental_runs_converge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sequence of campaign loads over what had been exported by each month's end."""
    run, _ = monthly_campaign_loads(spark, tables_dir, "incremental_runs_converge")
    return run.read_landing("campaign")


def landing_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per run of the monthly campaign load sequence.

    Per run: the export window's end (NULL for the last run, which sees
    everything), the floored mark it started from, the document versions it
    selected and landed, those it skipped as already landed, the flat rows it
    wrote and the mark it left. The figures are observed while each run
    writes, so auditing costs no extra pass.
    """
    _, results = monthly_campaign_loads(spark, tables_dir, "landing_load_audit")
    rows, mark = [], None
    for k, (end, result) in enumerate(results):
        after = result.new_mark_micros if result.new_mark_micros is not None else mark
        rows.append((k + 1, end, result.mark_before_micros, result.versions_selected, result.versions_skipped,
                     result.rows_written, after))
        mark = after
    report = spark.createDataFrame(rows, "run int, visible_before bigint, mark_before bigint, versions_selected bigint, "
                                         "versions_skipped bigint, rows_written bigint, mark_after bigint")
    return report.select("run", F.timestamp_micros("visible_before").alias("visible_before"),
                         F.timestamp_micros("mark_before").alias("mark_before"), "versions_selected",
                         "versions_skipped", "rows_written", F.timestamp_micros("mark_after").alias("mark_after"))


def landing_schema_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign increment appended to a landing table with different columns.

    The target lacks ``notes`` and has an extra ``archived`` column: the
    default append is refused naming ``notes``; with the drop option the
    increment lands with ``notes`` dropped and ``archived`` NULL.
    """
    run = LoadRun(spark, tables_dir, "landing_schema_align")
    increment = campaign_incremental_extract(spark, tables_dir)
    target = StructType([f for f in increment.schema.fields if f.name != "notes"]
                        + [StructField("archived", BooleanType(), True)])
    spark.createDataFrame([], target).write.parquet(run.landing("campaign"))
    try:
        append_aligned(spark, increment, run.landing("campaign"))
    except SchemaMismatchError as refused:
        if refused.columns != ["notes"]:
            raise
    else:
        raise AssertionError("an increment with a column unknown to the target was appended")
    append_aligned(spark, increment, run.landing("campaign"), drop_new=True)
    return run.read_landing("campaign")


def all_tables_landing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load campaign, contact and mailing in one run; report rows written and new marks.

    Each table has its own mark and column list. The three loads run as
    concurrent Spark jobs (they write different landing tables; the shared
    marks table serialises its own reads and appends), and a failure in one
    table is reported and leaves the other loads and marks intact.
    """
    run = LoadRun(spark, tables_dir, "all_tables_landing_run")
    tables = ("campaign", "contact", "mailing")

    def load(table: str):
        try:
            result = run.load(table, mode="append")
            return table, result.rows_written, result.new_mark_micros, None
        except Exception as error:
            return table, 0, None, error

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        outcomes = list(pool.map(load, tables))
    for table, _, _, error in outcomes:
        if error is not None:
            log.warning("load of %s failed; other tables are unaffected: %s", table, error)
    rows = [(table, written, mark) for table, written, mark, _ in outcomes]
    report = spark.createDataFrame(rows, "table_name string, rows_written bigint, new_mark_micros bigint")
    return report.select("table_name", "rows_written", F.timestamp_micros("new_mark_micros").alias("new_mark"))


def _mailing_slices(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    cols = ["_id", "campaign_id", "contact_id", "state", "updatedAt"]
    mailings = read_table(spark, tables_dir, "mailing_docs")
    boundary = _utc(SLICE_BOUNDARY)
    return (mailings.where(F.col("_exported_at") < boundary).select(*cols),
            mailings.where(~(F.col("_exported_at") < boundary)).select(*cols))


def sink_append_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two mailing slices appended to one table, read back."""
    path = f"{new_run_dir(spark, 'sink_append_roundtrip')}/mailings"
    first, second = _mailing_slices(spark, tables_dir)
    write_table(first, path, "append")
    write_table(second, path, "append")
    return spark.read.parquet(path)


def sink_overwrite_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mailing slice written, then replaced by the second; only the second is read back."""
    path = f"{new_run_dir(spark, 'sink_overwrite_roundtrip')}/mailings"
    first, second = _mailing_slices(spark, tables_dir)
    write_table(first, path, "append")
    write_table(second, path, "Overwrite")
    return spark.read.parquet(path)


def write_mode_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested write mode tried on a fresh table: accepted or refused before writing."""
    root = new_run_dir(spark, "write_mode_check")
    column_list = read_table(spark, tables_dir, "table_column_list")
    rows = []
    for i, mode in enumerate(WRITE_MODES_TRIED):
        path = f"{root}/target_{i}"
        try:
            write_table(column_list, path, mode)
            accepted = True
        except WriteModeError:
            accepted = False
        written = spark.read.parquet(path).count() if accepted else 0
        rows.append((mode, accepted, written))
    return spark.createDataFrame(rows, "mode string, accepted boolean, rows_in_target bigint")




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names). The
# JSON paths spell out the schemas the inference gives on these tables.
# ---------------------------------------------------------------------------


def _mark_sql(table: str) -> str:
    return (f"(SELECT date_trunc('second', max(last_processed_datetime)) FROM last_processed_date "
            f"WHERE table_name = '{table}')")


def _campaign_flat_sql(where: str, with_all_columns: bool, source: str = "campaign_docs") -> str:
    extra_head = "createdAt, " if with_all_columns else ""
    extra_tail = ", archived, custom_fields, _exported_at" if with_all_columns else ""
    return f"""
WITH c AS (SELECT * FROM {source} WHERE {where}),
     t1 AS (SELECT *, unnest(CASE WHEN coalesce(len(tags), 0) = 0 THEN [NULL]::VARCHAR[] ELSE tags END) AS tag FROM c),
     t2 AS (SELECT *, unnest(CASE WHEN coalesce(len(steps), 0) = 0 THEN [NULL] ELSE steps END) AS st FROM t1),
     t3 AS (SELECT *, unnest(CASE WHEN coalesce(json_array_length(settings, '$.window.days'), 0) = 0
                                  THEN [NULL]::BIGINT[]
                                  ELSE CAST(json_extract(settings, '$.window.days') AS BIGINT[]) END) AS day FROM t2)
SELECT _id, updatedAt, {extra_head}name, owner.id AS owner_id, owner.email AS owner_email, owner.name AS owner_name,
       owner.geo.city AS owner_geo_city, owner.geo.country AS owner_geo_country, tag AS tags,
       st.n AS steps_n, st.channel AS steps_channel, st.delay_days AS steps_delay_days,
       st.template_id AS steps_template_id, st.body AS steps_body,
       json_extract_string(settings, '$.cap') AS settings_cap, json_extract_string(settings, '$.mode') AS settings_mode,
       json_extract_string(settings, '$.startsOn') AS settings_startsOn,
       CAST(json_extract(json_extract_string(settings, '$.throttle'), '$.burst') AS BOOLEAN) AS settings_throttle_burst,
       CAST(json_extract(json_extract_string(settings, '$.throttle'), '$.per_hour') AS BIGINT)
           AS settings_throttle_per_hour,
       json_extract_string(settings, '$.tz') AS settings_tz, day AS settings_window_days,
       json_extract_string(settings, '$.window.end') AS settings_window_end,
       json_extract_string(settings, '$.window.start') AS settings_window_start,
       integration, notes{extra_tail}
FROM t3
"""


CAMPAIGN_INCREMENTAL_EXTRACT_SQL = _campaign_flat_sql(f"updatedAt >= {_mark_sql('campaign')}", False)
CAMPAIGN_FULL_RELOAD_SQL = _campaign_flat_sql("true", False)
CAMPAIGN_FLATTEN_RECURSIVE_SQL = _campaign_flat_sql("true", True)


def _mailing_flat_sql(where: str, with_all_columns: bool, distinct: bool = False) -> str:
    head = "_id, campaign_id, contact_id, step, state, subject, bodyPreview, sentAt, updatedAt" if with_all_columns \
        else "_id, campaign_id, contact_id, state, sentAt, updatedAt"
    tail = ", error, _exported_at" if with_all_columns else ""
    source = "(SELECT DISTINCT * FROM mailing_docs)" if distinct else "mailing_docs"
    return f"""
WITH m AS (SELECT * FROM {source} WHERE {where}),
     e AS (SELECT *, unnest(CASE WHEN coalesce(len(events), 0) = 0 THEN [NULL] ELSE events END) AS ev FROM m)
SELECT {head}, ev.type AS events_type, ev.at AS events_at, ev.ua AS events_ua,
       json_extract_string(headers, '$.list') AS headers_list, json_extract_string(headers, '$.msgId') AS headers_msgId,
       CAST(json_extract(headers, '$.thread.depth') AS BIGINT) AS headers_thread_depth,
       json_extract_string(headers, '$.thread.root') AS headers_thread_root,
       CAST(json_extract(headers, '$."x-prio"') AS BIGINT) AS headers_x_prio{tail}
FROM e
"""


MAILING_INCREMENTAL_EXTRACT_SQL = _mailing_flat_sql(f"updatedAt >= {_mark_sql('mailing')}", False)
MAILING_DEDUP_LANDING_SQL = _mailing_flat_sql(f"updatedAt >= {_mark_sql('mailing')}", False, distinct=True)
MAILING_FLATTEN_RECURSIVE_SQL = _mailing_flat_sql("true", True)

CONTACT_CURSOR_SQL = r"""
CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
          THEN TRY_CAST(updatedAt AS TIMESTAMPTZ)
     WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
          THEN TRY_CAST(updatedAt || '+00' AS TIMESTAMPTZ)
     WHEN regexp_full_match(updatedAt, '\d{1,15}')
          THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(CAST(updatedAt AS BIGINT)) END
"""


def _slot_columns(array: str, fields: tuple) -> str:
    return ",\n       ".join(f"{array}_o[{k}].{f} AS {array}_other_{k}_{f}" for k in range(1, 5) for f in fields)


def _contact_flat_sql(where: str, incremental: bool) -> str:
    email_fields = ("value", "isPrimary", "invalid", "type")
    phone_fields = ("value", "isPrimary", "invalid", "kind")
    head = "_id, id, updatedAt, firstName, lastName, owner_id" if incremental \
        else "_id, id, updatedAt, createdAt, owner_id, firstName, lastName, company, title"
    campaign = "" if incremental else "cid AS campaign_ids,"
    explode_campaigns = "SELECT * FROM u2" if incremental else (
        "SELECT *, unnest(CASE WHEN coalesce(len(campaign_ids), 0) = 0 THEN [NULL]::VARCHAR[] "
        "ELSE campaign_ids END) AS cid FROM u2")
    tail = "stage" if incremental else "stage, optedOut"
    return f"""
WITH c AS (SELECT *, {CONTACT_CURSOR_SQL} AS cursor,
                  list_filter(emails, lambda x: x.invalid = false AND x.isPrimary = true) AS emails_p,
                  list_filter(emails, lambda x: x.invalid = false AND x.isPrimary = false) AS emails_o,
                  list_filter(phones, lambda x: x.invalid = false AND x.isPrimary = true) AS phones_p,
                  list_filter(phones, lambda x: x.invalid = false AND x.isPrimary = false) AS phones_o
           FROM contact_docs),
     s AS (SELECT * FROM c WHERE {where}),
     u1 AS (SELECT *, unnest(CASE WHEN coalesce(len(emails_p), 0) = 0 THEN [NULL] ELSE emails_p END) AS e1 FROM s),
     u2 AS (SELECT *, unnest(CASE WHEN coalesce(len(phones_p), 0) = 0 THEN [NULL] ELSE phones_p END) AS p1 FROM u1),
     u3 AS ({explode_campaigns})
SELECT {head},
       {", ".join(f"e1.{f} AS emails_primary_{f}" for f in email_fields)},
       {_slot_columns("emails", email_fields)},
       {", ".join(f"p1.{f} AS phones_primary_{f}" for f in phone_fields)},
       {_slot_columns("phones", phone_fields)},
       {campaign}
       json_extract_string(custom, '$.linkedin') AS custom_linkedin,
       CAST(json_extract(json_extract_string(custom, '$.prefs'), '$.digest') AS BOOLEAN) AS custom_prefs_digest,
       json_extract_string(json_extract_string(custom, '$.prefs'), '$.lang') AS custom_prefs_lang,
       CAST(json_extract(custom, '$.score') AS DOUBLE) AS custom_score,
       json_extract_string(custom, '$.source') AS custom_source,
       {tail}
FROM u3
"""


CONTACT_INCREMENTAL_EXTRACT_SQL = _contact_flat_sql(f"cursor >= {_mark_sql('contact')}", True)
CONTACT_FLATTEN_WITH_SLOTS_SQL = _contact_flat_sql("true", False)

CAMPAIGN_PUSHDOWN_SCAN_SQL = f"SELECT * FROM campaign_docs WHERE updatedAt >= {_mark_sql('campaign')}"

_SLICE_COLUMNS = "_id, campaign_id, contact_id, state, updatedAt"
SINK_APPEND_ROUNDTRIP_SQL = f"SELECT {_SLICE_COLUMNS} FROM mailing_docs"
SINK_OVERWRITE_ROUNDTRIP_SQL = (f"SELECT {_SLICE_COLUMNS} FROM mailing_docs "
                                f"WHERE NOT coalesce(_exported_at < TIMESTAMPTZ '{SLICE_BOUNDARY}+00', false)")

LANDING_SCHEMA_ALIGN_SQL = f"""
SELECT * EXCLUDE (notes), CAST(NULL AS BOOLEAN) AS archived
FROM ({CAMPAIGN_INCREMENTAL_EXTRACT_SQL})
"""

WRITE_MODE_CHECK_SQL = """
SELECT mode, accepted, CASE WHEN accepted THEN (SELECT count(*) FROM table_column_list) ELSE 0 END AS rows_in_target
FROM (VALUES ('append', true), ('APPEND', true), ('Overwrite', true), ('overwrite', true), ('ignore', false),
             ('errorifexists', false), ('merge', false), (' append', false), ('', false), (NULL, false))
     AS modes(mode, accepted)
"""
