"""Resolve "not modified" WARC revisit records to their original payloads.

When a server responds to a crawler with status 304, the archive stores only headers. The payload comes from the latest
prior full response for that URL, provided that the cache validators match. The stored headers are then updated as an
HTTP cache would update them (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.columns import evaluate_once
from tripmart.llm.scratch import Scratch, materialize_result
from tripmart.llm.urls import canonicalize_url
from tripmart.llm.warc import get_header, parse_records

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 response must not update: hop-by-hop headers and those that describe the stored payload.
NON_UPDATABLE_HEADERS = (
    *(
        "connection",
        "keep-alive",
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
    ),
    *("proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"),
    *(
        "content-digest",
        "content-encoding",
        "content-length",
        "content-md5",
        "content-range",
        "content-type",
    ),
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit among the WARC records in the ``record`` column.

    The output columns are record_id, url (canonical), captured_at, outcome, original_id, original_at, headers and
    payload. A full response has status 200 and is not truncated. The outcome is ``resolved``, ``validator_mismatch``,
    ``no_validator`` or ``no_earlier_response``; headers and payload are null unless it is ``resolved``. A mismatch
    does not fall back to an older response, since the crawler has already seen a newer page.

    The response must be strictly earlier than the revisit. Ties between responses are broken by the highest record
    id. A revisit without a URL or timestamp has no earlier response, and duplicate revisits each get a row. Null and
    malformed records are ignored. Empty input produces an empty result.
    """
    is_full_response = F.expr(
        "warc_type = 'response' AND status = 200 AND NOT truncated"
    )
    is_revisit = (F.col("warc_type") == "revisit") & F.coalesce(
        F.col("profile").endswith(NOT_MODIFIED_PROFILE), F.col("status") == 304
    )
    parsed = parse_records(records).select(
        F.monotonically_increasing_id().alias("key"),
        F.when(is_full_response, "response").when(is_revisit, "revisit").alias("kind"),
        canonicalize_url(F.col("target_uri")).alias("url"),
        *("record_id", "captured_at", "headers"),
        F.when(is_full_response, F.col("payload")).alias("payload"),
    )
    captures = materialize_result(parsed, "captures").filter("kind IS NOT NULL")
    with Scratch(records.sparkSession) as scratch:
        prior_responses = scratch.save(_find_latest_prior_response(captures))
        revisits = captures.filter("kind = 'revisit'").join(
            prior_responses, ["url", "captured_at"], "left"
        )
        # Unmatched revisits fall back to their own key, which matches no response and avoids skew on a null join key.
        join_key = F.coalesce("original.key", "key").alias("key")
        keyed_revisits = materialize_result(
            revisits.select(join_key, "record_id", "url", "captured_at", "headers"),
            "revisits",
        )

    originals = captures.filter("kind = 'response'").selectExpr(
        "key",
        "record_id AS original_id",
        "captured_at AS original_at",
        "headers AS stored_headers",
        "payload",
    )
    revisit_headers = F.col("headers")
    stored_headers = F.col("stored_headers")
    validators_match = _validators_match(revisit_headers, stored_headers)
    outcome = F.when(F.col("original_at").isNull(), "no_earlier_response").otherwise(
        evaluate_once(
            validators_match,
            lambda is_match: F.when(is_match, "resolved")
            .when(~is_match, "validator_mismatch")
            .otherwise("no_validator"),
        )
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        keyed_revisits.join(originals, "key", "left")
        .withColumn("outcome", outcome)
        .select(
            *(
                "record_id",
                "url",
                "captured_at",
                "outcome",
                "original_id",
                "original_at",
            ),
            F.when(is_resolved, _merge_headers(revisit_headers, stored_headers)).alias(
                "headers"
            ),
            F.when(is_resolved, F.col("payload")).alias("payload"),
        )
    )


def _find_latest_prior_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit's (url, captured_at) to the latest prior response, returned as ``original``.

    A crawl can be heavily skewed towards one URL. To keep window partitions small, captures are aggregated to one row
    per URL and timestamp and ordered only within each day. The latest response from prior days comes from a daily
    aggregate.
    """
    response = F.when(
        F.col("kind") == "response", F.struct("captured_at", "record_id", "key")
    )
    by_timestamp = (
        captures.dropna(subset=["url", "captured_at"])
        .groupBy("url", "captured_at")
        .agg(
            F.max(response).alias("response"),
            F.bool_or(F.col("kind") == "revisit").alias("revisited"),
        )
        .withColumn("day", F.floor(F.unix_seconds("captured_at") / 86400))
    )

    def get_prior_response(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("response").over(window)

    by_day = by_timestamp.groupBy("url", "day").agg(F.max("response").alias("response"))
    prior_day_responses = by_day.select(
        "url", "day", get_prior_response(["url"], "day").alias("carried")
    )
    return (
        by_timestamp.withColumn(
            "same_day", get_prior_response(["url", "day"], "captured_at")
        )
        .filter("revisited")
        .join(prior_day_responses, ["url", "day"])
        .select(
            "url", "captured_at", F.coalesce("same_day", "carried").alias("original")
        )
    )


def _validators_match(revisit_headers: Column, stored_headers: Column) -> Column:
    """Compare ETags if both sides have one, otherwise Last-Modified. Return null if neither can be compared.

    A weak ETag in the revisit matches a weak or strong stored ETag; a strong ETag matches only a strong one.
    """
    etag = get_header(revisit_headers, "etag")
    stored_etag = get_header(stored_headers, "etag")
    etags_match = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    return F.coalesce(
        etags_match,
        get_header(revisit_headers, "last-modified")
        == get_header(stored_headers, "last-modified"),
    )


def _merge_headers(revisit_headers: Column, stored_headers: Column) -> Column:
    """Return the stored headers that the revisit does not override, followed by the revisit's updatable headers."""
    connection = F.array_join(
        F.filter(revisit_headers, lambda header: header["name"] == "connection")[
            "value"
        ],
        ",",
    )

    def filter_updatable(hop_by_hop_names: Column) -> Column:
        return F.filter(
            revisit_headers,
            lambda header: ~header["name"].isin(*NON_UPDATABLE_HEADERS)
            & ~F.array_contains(hop_by_hop_names, header["name"]),
        )

    def apply_updates(updates: Column) -> Column:
        return F.concat(
            F.filter(
                stored_headers,
                lambda header: ~F.array_contains(updates["name"], header["name"]),
            ),
            updates,
        )

    return evaluate_once(
        evaluate_once(F.split(F.lower(connection), r"\s*,\s*"), filter_updatable),
        apply_updates,
    )
