"""Ingest uploaded transaction CSV files, which may have different headers and malformed records.

Spark's CSV reader requires the same column order in all files, cannot distinguish missing fields from empty
ones, and reads a file with quoted line breaks in a single task. Instead, files are read as splittable text,
lines are assembled into records, and fields are mapped by name using each file's header.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    when,
)

from oddspend.functions.times import parse_moment
from oddspend.operators.ordering import with_running_totals
from oddspend.operators.relational import join_lookup, find_new_rows
from oddspend.session import clone_session
from oddspend.sources import files
from oddspend.sources.scratch import materialize, materialize_with_count
from oddspend.sources.table import Table

# Declared schema: maps each header name to (output column, parser). Unparseable values become null.
FIELDS = {
    "transaction_id": ("transaction_id", lambda text: text),
    "customer_id": ("customer_id", lambda text: text),
    "merchant_id": ("merchant_id", lambda text: text),
    "date": ("txn_date", parse_moment),
    "amount": (
        "amount",
        lambda text: when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.try_cast("double")),
    ),
    "description": ("description", lambda text: text),
    "category": ("category", lambda text: text),
    "is_fraud": (
        "is_fraud",
        lambda text: when(text.isin("True", "False"), text == "True"),
    ),
}
REQUIRED_FIELDS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "date",
    "amount",
    "description",
)
CONTINUATION = "continuation"

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD = rf'{_OPEN_QUOTE}"|[^,"][^,]*+|'
_ENDS_INSIDE_QUOTES = rf"\A(?:(?:{_FIELD}),)*+{_OPEN_QUOTE}\z"


def land_uploads(uploads: DataFrame, landing_dir: str) -> None:
    """Write each ``(file_name, content)`` row to the landing directory, skipping files that already exist.

    File names are not always valid paths, so files are partitioned by name hash, with the names in a lookup table.
    """
    spark = uploads.sparkSession
    names_table = upload_names_table(spark, landing_dir)
    new_df = uploads.select(md5("file_name").alias("upload"), "file_name", "content")
    num_partitions = max(
        new_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    if files.exists(spark, landing_dir):
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(landing_dir)
        )
        new_df = new_df.join(
            listing.select(_extract_upload_hash(col("_metadata.file_path"))),
            "upload",
            "left_anti",
        )
    names_table.add(
        find_new_rows(names_table.read(), new_df.drop("content"), ["upload"])
    )
    new_df.drop("file_name").repartition(num_partitions, "upload").write.mode(
        "append"
    ).partitionBy("upload").text(landing_dir)


def upload_names_table(spark: SparkSession, landing_dir: str) -> Table:
    return Table(
        spark, f"{landing_dir}/_names", schema="upload string, file_name string"
    )


def stream_lines(
    spark: SparkSession, landing_dir: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream lines from files in the landing directory, with their file path and split offset."""
    # By default Spark starts one task per file just to list them, which takes longer than reading small files.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
        * spark.sparkContext.defaultParallelism
    }
    lines = (
        clone_session(spark, settings)
        .readStream.options(lineSep="\n", **options)
        .text(landing_dir)
    )
    return lines.select("value", "_metadata.file_path", "_metadata.file_block_start")


def add_line_positions(lines: DataFrame) -> DataFrame:
    """Add a ``position`` that increases monotonically within each file. Lines must still be in scan order."""
    position = struct(
        col("file_block_start").alias("part"),
        monotonically_increasing_id().alias("line"),
    )
    return lines.select("file_path", position.alias("position"), "value")


def parse_uploads(lines: DataFrame, upload_names: DataFrame) -> DataFrame:
    """Return one row per data record, with its ``file_name``, ``outcome``, raw ``record`` and typed fields.

    The outcome is ``missing_column`` if the header lacks a required column, ``malformed`` if the record has
    the wrong field count or an unparseable value, and ``ok`` otherwise. Only ``ok`` rows have typed fields.
    An unclosed quote produces one malformed record, and each subsequent line becomes a row with the outcome
    ``continuation``. Files missing from ``upload_names`` use their base name as ``file_name``.
    """
    records = materialize(_records(lines))
    headers = records.groupBy("file_path").agg(
        _parse_fields(min_by("record", "position")).alias("names"),
        F.min("position").alias("header_position"),
    )
    base_name = url_decode(
        replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    )
    headers = join_lookup(
        headers.select("*", _extract_upload_hash(col("file_path"))),
        upload_names,
        ["upload"],
    )
    headers = headers.withColumn("file_name", coalesce("file_name", base_name))
    body = join_lookup(records, headers, ["file_path"]).filter(
        col("position") != col("header_position")
    )
    body = body.withColumn("fields", _parse_fields(col("record")))

    def get_raw_field(name: str) -> Column:
        return nullif(
            get("fields", (array_position("names", name) - 1).cast("int")), lit("")
        )

    body = body.withColumns(
        {f"_{column}": get_raw_field(name) for name, (column, _) in FIELDS.items()}
    )
    body = body.withColumns(
        {column: parse(col(f"_{column}")) for column, parse in FIELDS.values()}
    )
    valid_header = reduce(
        and_, (array_contains("names", name) for name in REQUIRED_FIELDS)
    )
    parse_failed = reduce(
        or_, (isnotnull(f"_{column}") & isnull(column) for column, _ in FIELDS.values())
    )
    field_count_mismatch = ~array_size("fields").eqNullSafe(array_size("names"))
    outcome = when(col("continues"), CONTINUATION).when(
        ~valid_header.eqNullSafe(True), "missing_column"
    )
    outcome = outcome.when(field_count_mismatch | parse_failed, "malformed")
    typed_cols = (
        when(col("outcome") == "ok", col(column)).alias(column)
        for column, _ in FIELDS.values()
    )
    classified = body.withColumn("outcome", outcome.otherwise("ok"))
    return classified.select("file_name", "outcome", "record", *typed_cols)


def _records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records that contain quoted line breaks, and drop empty records.

    Each line is evaluated for both starting states: outside and inside quotes. A running count of the lines that
    toggle the quote state then identifies the lines inside a quoted field. A line that ends outside quotes
    from either state resets the count, so a stray quote does not consume the rest of the file.
    """
    quote_count = length("value") - length(replace("value", lit('"')))
    opens = (quote_count > 0) & col("value").rlike(_ENDS_INSIDE_QUOTES)
    closes = (quote_count > 0) & ~concat(lit('"'), "value").rlike(_ENDS_INSIDE_QUOTES)
    # A line that ends inside quotes from either state started outside them if its quote count is odd.
    toggles = (opens & (closes | (quote_count % 2 == 1))).cast("int")
    resets = (~opens & closes).cast("int")

    segmented = with_running_totals(
        lines, ["file_path"], ["position"], {"stretch": resets}
    )
    state_cols = {
        "stretch": col("stretch") - resets,
        "flips": toggles,
        "restarts": resets,
    }
    flagged, line_count = materialize_with_count(segmented.withColumns(state_cols))
    segment_keys = ["file_path", "stretch"]
    totals = {"all_flips": col("flips"), "all_restarts": col("restarts")}
    quote_states = with_running_totals(
        flagged,
        segment_keys,
        ["position"],
        {"flipped": col("flips")},
        totals,
        line_count,
    )
    prior_toggles = col("flipped") - col("flips")
    is_unclosed = expr("all_restarts = 0 and flipped = all_flips and flipped % 2 = 1")
    is_multiline = ((prior_toggles % 2 == 1) | (col("flips") == 1)) & ~is_unclosed

    is_continuation = (is_unclosed & (col("flips") == 0)).alias("continues")
    singles = quote_states.filter(~is_multiline).select(
        "file_path", "position", "value", is_continuation
    )
    by_record = quote_states.filter(is_multiline).groupBy(
        *segment_keys, shiftright(prior_toggles, 1)
    )
    text = array_join(
        sort_array(collect_list(struct("position", "value")))["value"], "\n"
    )
    merged = by_record.agg(
        F.min("position").alias("position"),
        text.alias("value"),
        lit(False).alias("continues"),
    )
    record = regexp_replace("value", r"\r\z", "").alias("record")
    records = singles.union(merged.select(*singles.columns)).select(
        "file_path", "position", record, "continues"
    )
    return records.filter("record != '' or continues")


def _parse_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Return null for an unclosed quote or text after a closing quote."""
    has_valid_quoting = record.rlike(rf"\A(?:(?:{_FIELD}),)*+(?:{_FIELD})\z")
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    return when(~record.contains('"'), split(record, ",")).when(
        has_valid_quoting, transform(raw_fields, unquote)
    )


def _extract_upload_hash(path: Column) -> Column:
    """Extract the partition hash from a path written by :func:`land_uploads`, or null for any other path."""
    return nullif(
        regexp_extract(path, "/upload=([0-9a-f]{32})/[^/]+$", 1), lit("")
    ).alias("upload")
