"""Import and export alert logs as JSON files, each containing one array of alert objects."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from oddspend.functions.numbers import finite
from oddspend.functions.times import ISO_MICROS
from oddspend.operators.relational import join_lookup, literal_table
from oddspend.sources import files, schemas
from oddspend.sources.alert_log import AlertLog
from oddspend.sources.scratch import materialize

log = logging.getLogger(__name__)

_CORRUPT_RECORD_COLUMN = "_unreadable"
# Legacy logs have no entry numbers, and use "timestamp" for all time fields and "text" for the note body.
_NOTE_COMPAT_SCHEMA = (
    "noted_at timestamp_ntz, note string, timestamp timestamp_ntz, text string"
)


def export_alert_files(
    entries: DataFrame, output_dir: str, entries_per_file: int = 2_000
) -> None:
    """Write entries to a new directory, one per line and about ``entries_per_file`` per file."""
    file_count = math.ceil(entries.count() / entries_per_file) or 1
    entry_json = to_json(struct(*entries.columns), {"timestampNTZFormat": ISO_MICROS})
    by_file = entries.groupBy(pmod(xxhash64("entry_no"), lit(file_count)))
    grouped = by_file.agg(
        sort_array(collect_list(struct("entry_no", entry_json.alias("text")))).alias(
            "entries"
        )
    )
    documents = grouped.select(
        concat(lit("[\n"), array_join("entries.text", ",\n"), lit("\n]"))
    )
    documents.write.option("maxRecordsPerFile", 1).text(output_dir)


def import_alert_files(alert_log: AlertLog, input_dir: str) -> DataFrame:
    """Import entries that are not yet in the log, and return the ``file_path`` of each corrupt file.

    Corrupt files are skipped entirely and left unchanged. A missing directory is treated as empty.
    """
    spark = alert_log.spark
    if not files.exists(spark, input_dir):
        return literal_table(spark, [], "file_path string")
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(schemas.ALERT_LOG)
            if field.name != "notes"
        ]
    )
    schema.add("notes", ArrayType(StructType.fromDDL(_NOTE_COMPAT_SCHEMA)))
    schema.add("timestamp", "timestamp_ntz").add(_CORRUPT_RECORD_COLUMN, "string")
    parsed = (
        spark.read.schema(schema)
        .options(multiLine=True, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
        .json(input_dir)
    )

    def normalize_note(note: Column) -> Column:
        noted_at = coalesce(note["noted_at"], note["timestamp"])
        text = coalesce(note["note"], note["text"])
        return when(
            note.isNotNull(), struct(noted_at.alias("noted_at"), text.alias("note"))
        )

    normalized_cols = {
        "raised_at": coalesce("raised_at", "timestamp"),
        "amount": finite("amount"),
        "notes": transform("notes", normalize_note),
        _CORRUPT_RECORD_COLUMN: col(_CORRUPT_RECORD_COLUMN).isNotNull(),
    }
    rows = materialize(
        parsed.select("*", "_metadata.file_path").withColumns(normalized_cols)
    )
    corrupt_files = rows.filter(_CORRUPT_RECORD_COLUMN).select("file_path").distinct()
    valid_rows = join_lookup(rows, corrupt_files, ["file_path"], "left_anti")
    alert_log.add_entries(
        valid_rows.filter("entry_no is not null").dropDuplicates(["entry_no"])
    )

    bad_file = when(col(_CORRUPT_RECORD_COLUMN), col("file_path"))
    unnumbered = count_if(isnull("entry_no") & ~col(_CORRUPT_RECORD_COLUMN))
    corrupt_count, example, unnumbered_count = rows.agg(
        count_distinct(bad_file), F.min(bad_file), unnumbered
    ).first()
    if unnumbered_count:
        alert_log.append(valid_rows.filter("entry_no is null"))
    if corrupt_count:
        log.warning(
            "Skipped %d corrupt alert files, such as %s", corrupt_count, example
        )
    return corrupt_files
