"""Read directories of CSV extracts in which each file has its own header and may contain malformed lines.

Parsing starts from a DataFrame of lines (``file_name``, 1-based ``line_no``, ``line_text``). Headers are broadcast
and lines are parsed without a shuffle, so even a very large file is split across tasks.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.literals import literal
from tripmart.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    split_csv_line,
    matches,
    parse_value,
)
from tripmart.schemas import ABSENT_COLUMN_DEFAULTS, TRIP_TYPES
from tripmart.sources import folders
from tripmart.workspace import broadcast_if_small, materialize

log = logging.getLogger(__name__)

EXTRACT_TYPES = {**TRIP_TYPES, "year": "int", "month": "int"}
MAX_BROADCAST_FILES = 200_000
CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")

_STRIP_BOM_EXPR = r"regexp_replace(line_text, r'\A\x{FEFF}', '')"
_REJECTION_REASON_EXPR = """CASE
    WHEN width IS NULL THEN 'no_header'
    WHEN line_text = '' THEN 'blank'
    WHEN fields IS NULL THEN 'unclosed_quote'
    WHEN size(fields) <> width THEN 'field_count'
END"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number the lines of a CSV file, or of all CSV files under a directory, without shuffling them.

    Each task numbers the lines in its block, and per-block line counts give each block's offset. The blocks are
    checkpointed first, because a rescan could split the files differently after executors are added or removed.
    Files that do not end in one of the ``CSV_EXTENSIONS`` (case-insensitive) are skipped with a warning.
    """
    files = []
    for file in folders.list_data_files(spark, path):
        if file.lower().endswith(CSV_EXTENSIONS):
            files.append(folders.escape_glob(file))
        else:
            log.warning("Skipping %s, which is not named as a CSV file.", file)
    block_keys = ["file_name", "block_start"]
    raw_lines = spark.read.text(files).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    lines = materialize(raw_lines)
    block_stats = lines.groupBy(block_keys).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_keys, (last_line_no - F.col("last_serial")).alias("shift")
    )
    lines_with_offsets = lines.join(
        broadcast_if_small(offsets, MAX_BROADCAST_FILES), block_keys
    )
    return lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def parse_extracts(
    lines: DataFrame, column_types: Mapping[str, str] = EXTRACT_TYPES
) -> tuple[DataFrame, DataFrame]:
    """Split data lines into typed rows and rejected lines, both with their file name and line number.

    A line is rejected, with a ``reason``, unless its field count matches its header. An unparseable value becomes
    null without rejecting the line. Columns are matched by name, regardless of case and order.
    """
    positions_sql = ", ".join(
        f"int(array_position(names, {literal(name)})) - 1" for name in column_types
    )
    parsed_lines = _split_and_validate_lines(
        lines,
        _parse_headers(lines).selectExpr(
            "file_name", "width", f"array({positions_sql}) AS positions"
        ),
    )
    value_exprs = (
        f"IF(positions[{index}] < 0, {literal(ABSENT_COLUMN_DEFAULTS.get(name))}, "
        f"{parse_value(f'get(fields, positions[{index}])', dtype)}) AS {name}"
        for index, (name, dtype) in enumerate(column_types.items())
    )
    valid_rows = parsed_lines.filter("reason IS NULL").selectExpr(
        "file_name", "line_no", *value_exprs
    )
    return valid_rows, parsed_lines.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Count each column's values by type, and infer the narrowest type that fits them all."""
    headers = materialize(
        _parse_headers(lines).selectExpr("*", "xxhash64(names) AS layout")
    )
    value_type_expr = f"""CASE
        WHEN field = '' THEN 'empty'
        WHEN {matches("field", INTEGER_PATTERN)} THEN 'integer'
        WHEN {matches("field", DECIMAL_PATTERN)} THEN 'decimal'
        WHEN {parse_value("field", "timestamp_ntz")} IS NOT NULL THEN 'timestamp'
        ELSE 'text'
    END"""
    type_counts = (
        _split_and_validate_lines(lines, headers.select("file_name", "width", "layout"))
        .filter("reason IS NULL")
        .selectExpr("layout", "posexplode(fields) AS (position, field)")
        .groupBy("layout", "position", F.expr(value_type_expr).alias("kind"))
        .count()
    )
    distinct_headers = headers.select("layout", "names").distinct()
    columns = distinct_headers.selectExpr(
        "layout", "posexplode(names) AS (position, column_name)"
    )
    value_types = ("empty", "integer", "decimal", "timestamp", "text")
    totals = (
        columns.join(type_counts, ["layout", "position"], "left")
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(IF(kind = '{name}', count, 0)) AS {name}_values")
                for name in value_types
            )
        )
    )
    detected_type_expr = """CASE
        WHEN text_values > 0 THEN 'string'
        WHEN timestamp_values > 0 THEN IF(integer_values + decimal_values = 0, 'timestamp', 'string')
        WHEN decimal_values > 0 THEN 'double'
        WHEN integer_values > 0 THEN 'bigint'
        ELSE 'string'
    END"""
    return totals.selectExpr(
        "column_name",
        f"{detected_type_expr} AS detected_type",
        *(f"{name}_values" for name in value_types),
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = lines.filter("line_no = 1").selectExpr(
        "file_name", f"lower({_STRIP_BOM_EXPR}) AS header"
    )
    headers = header_lines.filter("header <> ''").selectExpr(
        "file_name", f"{split_csv_line('header')} AS names"
    )
    return headers.selectExpr("*", "array_size(names) AS width")


def _split_and_validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown, so each line is split once rather than once per condition.
    data_lines = lines.filter("line_no > 1").selectExpr(
        "*", f"explode_outer(array({split_csv_line('line_text')})) AS fields"
    )
    lines_with_headers = data_lines.join(
        broadcast_if_small(headers, MAX_BROADCAST_FILES), "file_name", "left"
    )
    return lines_with_headers.selectExpr("*", f"{_REJECTION_REASON_EXPR} AS reason")
