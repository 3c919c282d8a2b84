"""Landing loads: extract, append (or overwrite), then advance the mark.

A run writes its data first and its mark second: if the job dies between the
two, the next run repeats rows rather than losing them, and the optional
skip of landed versions removes those repeats. Row counts and the new mark
are observed while the data is written, so no extra pass over the source is
needed for them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docland.operators.incremental import (
    TableSpec,
    flatten_increment,
    pinned_json_schemas,
    quarantine_unreadable,
    select_since,
    skip_landed,
)
from docland.operators.flatten import JsonSchemas
from docland.sinks.writer import check_write_mode
from docland.sources.control import MarkStore, configured_columns


@dataclass
class LoadResult:
    """What one load did, gathered while its data was written."""

    table_name: str
    rows_written: int
    new_mark_micros: int | None
    quarantined: int = 0
    versions_selected: int = 0
    versions_skipped: int = 0
    mark_before_micros: int | None = None


def run_landing_load(spark: SparkSession, source: DataFrame, spec: TableSpec, column_list: DataFrame,
                     marks: MarkStore | None, landing_path: str, mode: str = "append",
                     json_schemas: JsonSchemas | None = None, skip_landed_versions: bool = False,
                     quarantine_path: str | None = None, use_mark: bool = True,
                     landed: DataFrame | None = None, columns: list[str] | None = None) -> LoadResult:
    """One load of ``spec`` from ``source`` into the file table at ``landing_path``.

    * the write mode is checked before anything else happens;
    * the mark is the latest non-NULL mark of the table floored to the second
      (no mark, ``use_mark=False`` or an overwrite: every row, NULL cursors included);
    * columns are the configured ones (read from ``column_list`` unless
      given), JSON schemas are pinned to the whole source unless given;
    * with ``skip_landed_versions``, (key, cursor) pairs already in ``landed``
      (the landing table's current rows) are dropped before flattening;
    * unreadable text cursors go to ``quarantine_path`` when given, each once
      however often the source is loaded;
    * after a successful write the mark advances to the greatest selected
      cursor; an empty increment leaves it alone.
    """
    checked_mode = check_write_mode(mode)
    if columns is None:
        columns = configured_columns(column_list, spec.name)
    # An overwrite replaces the whole table, so it has to load every row.
    use_mark = use_mark and checked_mode == "append"
    mark = marks.latest_floored(spec.name) if (marks is not None and use_mark) else None
    if json_schemas is None:
        json_schemas = pinned_json_schemas(source, columns)

    tag = f"{spec.name}_{uuid.uuid4().hex[:8]}"  # observations of concurrent runs stay apart
    selected = select_since(source, spec, mark)
    skipping = skip_landed_versions and checked_mode == "append" and landed is not None
    if skipping:
        before_skip = Observation(f"{tag}_before_skip")
        selected = skip_landed(selected.observe(before_skip, F.count(F.lit(1)).alias("versions")), landed, spec, mark)

    source_stats = Observation(f"{tag}_selected")
    selected = selected.observe(source_stats, F.unix_micros(F.max(spec.cursor_instant())).alias("new_mark"),
                                F.count(F.lit(1)).alias("versions"))
    flat = flatten_increment(selected, spec, columns, json_schemas, infer_missing=False)
    flat_stats = Observation(f"{tag}_written")
    flat = flat.observe(flat_stats, F.count(F.lit(1)).alias("rows"))

    flat.write.mode(checked_mode).parquet(landing_path)
    new_mark = source_stats.get.get("new_mark")
    rows = flat_stats.get.get("rows", 0)
    versions = source_stats.get.get("versions", 0)
    skipped = before_skip.get.get("versions", 0) - versions if skipping else 0

    quarantined = 0
    if quarantine_path is not None and spec.cursor_is_text:
        quarantined = quarantine_unreadable(spark, source, spec, quarantine_path)

    if marks is not None:
        marks.advance(spec.name, new_mark)
    return LoadResult(spec.name, rows, new_mark, quarantined, versions, skipped, mark)
