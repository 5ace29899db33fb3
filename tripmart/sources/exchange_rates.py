"""Parse saved exchange-rate API responses (``fetch_id``, ``fetched_at``, ``body``). Any body may be malformed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.literals import literal
from tripmart.functions.text import matches
from tripmart.session import using
from tripmart.sources import folders
from tripmart.sources.files import create_small_dataframe
from tripmart.sources.tables import TABLE_TYPES, has_table, read_table
from tripmart.workspace import materialize

SNAPSHOT_FILE = "exchange_rate.json"

# Prices are converted to Mexican pesos; the fallback rate (MXN per USD) applies when no rate is available.
CURRENCY = "MXN"
FALLBACK_RATE = 17.5

# Allow duplicate JSON keys, keeping the last value. This must be set during both planning and execution.
_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


@dataclass(frozen=True)
class Quote:
    """The USD/MXN rate for a run, with the API response body used for the lookup."""

    rate: float = FALLBACK_RATE
    used_fallback: bool = True
    body: str | None = None


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``fx_snapshots`` table, falling back to a saved JSON response dated by its file modification time.

    Return an empty DataFrame if neither exists.
    """
    if has_table(spark, data_dir, "fx_snapshots"):
        return read_table(spark, data_dir, "fx_snapshots")
    path = f"{data_dir}/{SNAPSHOT_FILE}"
    if not folders.exists(spark, path):
        return create_small_dataframe(spark, [], TABLE_TYPES["fx_snapshots"])
    return spark.read.text(path, wholetext=True).selectExpr(
        "1L AS fetch_id",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS fetched_at",
        "value AS body",
    )


def extract_all_rates(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and currency, keeping only rates that are JSON numbers."""
    entries = _parse_snapshots(snapshots).selectExpr(
        "fetch_id",
        "base",
        "rate_date",
        "explode_outer(try_variant_get(answer, '$.rates', 'map<string, variant>')) AS (currency, entry)",
    )
    rates = entries.selectExpr(
        "fetch_id",
        "currency",
        "base",
        "rate_date",
        f"{_variant_number_expr('entry')} AS rate",
    )
    return rates.filter("rate IS NOT NULL")


def extract_peso_rates(snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's ``rate_date`` and peso ``rate``, which is null if the response is invalid."""
    rate_expr = f"try_variant_get(answer, '$.rates.{CURRENCY}')"
    return _parse_snapshots(snapshots).selectExpr(
        *snapshots.columns, "rate_date", f"{_variant_number_expr(rate_expr)} AS rate"
    )


def extract_peso_rates_with_fallback(
    snapshots: DataFrame, fallback_rate: float = FALLBACK_RATE
) -> DataFrame:
    """Return each snapshot's peso rate, using the fallback rate where it is missing or invalid."""
    return extract_peso_rates(snapshots).selectExpr(
        "fetch_id",
        "IF(rate IS NULL, NULL, rate_date) AS rate_date",
        f"coalesce(rate, {literal(fallback_rate)}) AS usd_mxn_rate",
        "rate IS NULL AS used_fallback",
    )


def get_current_quote(
    snapshots: DataFrame, fallback_rate: float = FALLBACK_RATE
) -> Quote:
    """Return a quote with the latest snapshot's rate, or the fallback rate. Older snapshots are ignored."""
    latest = extract_peso_rates(snapshots.orderBy(F.desc("fetch_id")).limit(1)).first()
    if latest is None:
        return Quote(fallback_rate)
    if latest.rate is None:
        return Quote(fallback_rate, body=latest.body)
    return Quote(latest.rate, used_fallback=False, body=latest.body)


def _parse_snapshots(snapshots: DataFrame) -> DataFrame:
    # The JSON parser stops after the first value, so append a sentinel to detect trailing content in the body.
    # The sentinel is the body's own hash, which the body cannot forge.
    sentinel_expr = "sha2(body, 256)"
    with using(snapshots.sparkSession, _ALLOW_DUPLICATE_KEYS_SETTINGS):
        parse_expr = f"""try_parse_json(concat('[', body, ', "', {sentinel_expr}, '"]')) AS wrapped"""
        wrapped = materialize(snapshots.selectExpr("*", parse_expr))
    is_fully_parsed = f"try_variant_get(wrapped, '$[1]', 'string') = {sentinel_expr}"
    responses = wrapped.selectExpr(
        "*", f"IF({is_fully_parsed}, try_variant_get(wrapped, '$[0]'), NULL) AS answer"
    )
    date_expr = _variant_string_expr("try_variant_get(answer, '$.date')")
    base_expr = _variant_string_expr("try_variant_get(answer, '$.base')")
    is_date = matches(date_expr, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return responses.selectExpr(
        "*",
        f"{base_expr} AS base",
        f"try_cast(IF({is_date}, {date_expr}, NULL) AS DATE) AS rate_date",
    )


def _variant_number_expr(expr: str) -> str:
    return f"IF(schema_of_variant({expr}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({expr} AS DOUBLE), NULL)"


def _variant_string_expr(expr: str) -> str:
    return f"IF(schema_of_variant({expr}) = 'STRING', try_cast({expr} AS STRING), NULL)"
