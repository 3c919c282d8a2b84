"""Stream jobs for the document tables, configured from the control tables.

``reference`` is the full source table (or a recent full export): it fixes
the stream's input schema and the JSON schemas, which a stream cannot infer
batch by batch without changing its output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docland.operators.incremental import CAMPAIGN, CONTACT, MAILING, stored_json_schemas
from docland.sources.control import configured_columns, latest_mark_micros
from docland.streaming.contact_changes import contact_change_stream
from docland.streaming.landing import land_stream, read_exports
from docland.streaming.silence import silence_stream
from docland.streaming.state import current_state_stream, hourly_event_stream

SPECS = {"campaign": CAMPAIGN, "contact": CONTACT, "mailing": MAILING}


def start_landing_stream(spark: SparkSession, table: str, export_dir: str, reference: DataFrame,
                         column_list: DataFrame, marks: DataFrame, landing_path: str, checkpoint_dir: str,
                         quarantine_path: str | None = None, drop_repeated_versions: bool = False,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Land new exports of ``table`` continuously (see :func:`land_stream`)."""
    spec = SPECS[table]
    columns = configured_columns(column_list, spec.name)
    # A restarted stream has to go on with the columns that it began with.
    schemas = stored_json_schemas(spark, f"{checkpoint_dir}/json-schemas", reference, columns)
    mark = latest_mark_micros(marks, spec.name)
    stream = read_exports(spark, export_dir, reference.schema)
    return land_stream(stream, spec, columns, schemas, mark, landing_path, checkpoint_dir,
                       quarantine_path=quarantine_path, drop_repeated_versions=drop_repeated_versions,
                       available_now=available_now)


def start_current_state_stream(spark: SparkSession, export_dir: str, reference: DataFrame, table_path: str,
                               checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the campaign current-state table up to date from the export stream."""
    return current_state_stream(read_exports(spark, export_dir, reference.schema), table_path, checkpoint_dir,
                                available_now)


def start_hourly_events_stream(spark: SparkSession, export_dir: str, reference: DataFrame, table_path: str,
                               checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Hourly distinct mailing events by type from the mailing export stream."""
    return hourly_event_stream(read_exports(spark, export_dir, reference.schema), table_path, checkpoint_dir,
                               available_now)


def start_contact_change_stream(spark: SparkSession, mailing_dir: str, change_dir: str, mailings: DataFrame, changes: DataFrame,
                                table_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Match contact changes to the mailings before them from both export streams."""
    return contact_change_stream(read_exports(spark, mailing_dir, mailings.schema), read_exports(spark, change_dir, changes.schema),
                                 table_path, checkpoint_dir, available_now)


def start_silence_stream(spark: SparkSession, export_dir: str, reference: DataFrame, table_path: str,
                         checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep alerts on mailings without any event up to date from the mailing export stream."""
    return silence_stream(read_exports(spark, export_dir, reference.schema), table_path, checkpoint_dir, available_now)
