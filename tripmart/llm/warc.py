"""Read WARC files (ISO 28500) into DataFrames and parse the records with built-in Spark functions."""

import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.batches import SLICE_BYTES
from tripmart.llm.storage import resolve_filesystem

_BLANK_LINE = "\r\n\r\n"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a binary ``record`` column. Each task streams one file.

    Truncated or non-WARC files raise an error.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, file_path = resolve_filesystem(file_uri)
            with filesystem.open_input_stream(file_path) as stream:
                records, batch_bytes = [], 0
                for record in _iter_raw_records(io.BufferedReader(stream), file_uri):
                    records.append(record)
                    batch_bytes += len(record)
                    if batch_bytes > SLICE_BYTES:
                        yield pa.record_batch({"record": records})
                        records, batch_bytes = [], 0
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return files_df.repartitionByRange(max(files_df.count(), 1), "path").mapInArrow(
        read_partition, "record binary"
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse ``record`` into record_id, warc_type, target_uri, captured_at, profile, truncated, status, headers, payload.

    ``headers`` lists the HTTP fields (name, value) in order, with lowercase names and folded lines joined. The
    payload bytes are unchanged. Missing or malformed fields are null, as are all fields of a null record.
    """
    warc_parts_df = records_df.select(
        *_split_header_and_body(F.col("record").cast("binary"), "warc_head", "block")
    )
    warc_df = warc_parts_df.select(
        _parse_header_fields(F.col("warc_head")).alias("warc"), "block"
    )
    content_length = get_header(F.col("warc"), "content-length").try_cast("int")
    message_df = warc_df.select(
        "warc", F.substring("block", F.lit(1), content_length).alias("block")
    )
    http_parts_df = message_df.select(
        "warc", "block", *_split_header_and_body(F.col("block"), "http_head", "body")
    )

    warc_headers = F.col("warc")
    is_http = F.col("http_head").startswith("HTTP/")
    return http_parts_df.select(
        get_header(warc_headers, "warc-record-id").alias("record_id"),
        F.lower(get_header(warc_headers, "warc-type")).alias("warc_type"),
        get_header(warc_headers, "warc-target-uri").alias("target_uri"),
        get_header(warc_headers, "warc-date")
        .try_cast("timestamp")
        .alias("captured_at"),
        get_header(warc_headers, "warc-profile").alias("profile"),
        F.exists(
            warc_headers,
            lambda field: field["name"].isin("warc-truncated", "warc-segment-number"),
        ).alias("truncated"),
        F.regexp_extract("http_head", r"^HTTP/\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.when(is_http, _parse_header_fields(F.col("http_head"))).alias("headers"),
        F.when(is_http, F.col("body")).otherwise(F.col("block")).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given lowercase name, or null if there is none."""
    return F.get(
        headers["value"], (F.array_position(headers["name"], name) - 1).cast("int")
    )


def _iter_raw_records(stream: BinaryIO, file_uri: str) -> Iterator[bytes]:
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"{file_uri} holds something other than a WARC record.")
        header_lines, content_length = [version_line], -1
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
            name, _, value = header_lines[-1].partition(b":")
            content_length = (
                int(value) if name.lower() == b"content-length" else content_length
            )
        block = stream.read(max(content_length, 0))
        if len(block) != content_length:
            raise ValueError(f"A record of {file_uri} is cut short or has no length.")
        yield b"".join([*header_lines, block, _BLANK_LINE.encode()])


def _split_header_and_body(
    message: Column, header_alias: str, body_alias: str
) -> list[Column]:
    """Split a message at the first blank line into header text and body bytes."""
    header = F.substring_index(message.cast("string"), _BLANK_LINE, 1)
    body = F.substr(message, F.octet_length(header) + len(_BLANK_LINE) + 1)
    return [F.make_valid_utf8(header).alias(header_alias), body.alias(body_alias)]


def _parse_header_fields(header: Column) -> Column:
    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.lower(F.trim(name)).alias("name"),
            F.btrim(value, F.lit(" \t")).alias("value"),
        )

    lines = F.split(F.regexp_replace(header, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_field,
    )
