"""Load the star schema (one fact table, four dimensions) and write the reports derived from it."""

import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import IntegrityError
from tripmart.functions.literals import literal, quoted
from tripmart.operators import warehouse_reports as reports
from tripmart.operators.audits import foreign_key_violations, star_schema_integrity
from tripmart.operators.cleaning import DEFAULT_RULES, TripRules
from tripmart.operators.facts import conform_facts
from tripmart.operators.lookups import enrich_facts
from tripmart.operators.outliers import top_fare_outliers
from tripmart.plans.fact_table import FACT_TABLE, PARTITIONS, FactTable
from tripmart.plans.run_log import get_last_run_number
from tripmart.schemas import DIMENSION_TYPES, FACT_TABLE_TYPES, to_ddl
from tripmart.sources import folders
from tripmart.sources.files import (
    create_small_dataframe,
    write_and_read_parquet,
    write_and_read_tables,
)
from tripmart.sources.layouts import conform_to_schema
from tripmart.sources.tables import list_file_months
from tripmart.workspace import materialize

log = logging.getLogger(__name__)

LABELLED_VIEW = "labelled_trips"

_MAX_REPORTED_ORPHAN_KEYS = 100


class StarSchema:
    """The five warehouse tables, one per subdirectory. Incremental fact loads must pass foreign key validation."""

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: TripRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._folder = base_dir
        self.fact_table = FactTable(spark, base_dir, rules, admit=self._refuse_orphans)

    def store_dimensions(
        self, dimensions: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Conform each dimension to its declared schema, overwrite it, and return the written tables."""
        conformed_dimensions = {
            name: conform_to_schema(df, DIMENSION_TYPES[name])
            for name, df in dimensions.items()
        }
        return write_and_read_tables(self._spark, conformed_dimensions, self._folder)

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table by name."""
        return self._spark.read.schema(to_ddl(DIMENSION_TYPES[name])).parquet(
            f"{self._folder}/{name}"
        )

    def dimensions(self) -> dict[str, DataFrame]:
        """Read all dimension tables, keyed by name."""
        return {name: self.dimension(name) for name in DIMENSION_TYPES}

    def facts(self) -> DataFrame:
        """Read the fact table. Raise ``IntegrityError`` if any file is only partially loaded."""
        if incomplete_files := self.fact_table.unfinished_files():
            raise IntegrityError(
                f"The load of {', '.join(incomplete_files)} was interrupted; run it again."
            )
        return self.fact_table.read()

    def register_views(self) -> None:
        """Register the five tables and the enriched facts as temporary views."""
        _register_views(self.facts(), self.dimensions())

    def register_in_catalog(self, database: str) -> None:
        """Drop and recreate the five tables as external tables, visible to all sessions sharing the metastore."""
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for name, column_types in {
            **DIMENSION_TYPES,
            FACT_TABLE: FACT_TABLE_TYPES,
        }.items():
            table = f"{quoted(database)}.{name}"
            partition_clause = (
                f"PARTITIONED BY ({', '.join(PARTITIONS)})"
                if name == FACT_TABLE
                else ""
            )
            location = literal(
                folders.qualify_path(self._spark, f"{self._folder}/{name}")
            )
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
            self._spark.sql(
                f"CREATE TABLE {table} ({to_ddl(column_types)}) USING parquet {partition_clause} LOCATION {location}"
            )
        self._spark.catalog.recoverPartitions(f"{quoted(database)}.{FACT_TABLE}")

    def _refuse_orphans(self, clean: DataFrame) -> None:
        violations_df = foreign_key_violations(clean, self.dimensions())
        if top_violations := violations_df.orderBy(
            F.desc("trips"), "key_name", "key_value"
        ).take(_MAX_REPORTED_ORPHAN_KEYS):
            details = ", ".join(
                f"{key} {value} ({trip_count} trips)"
                for key, value, trip_count in top_violations
            )
            raise IntegrityError(
                f"The delivery is refused, because the dimensions lack {details}."
            )


class LoadResult(NamedTuple):
    """Row and key counts for the five written tables, and any tables whose key violations blocked publishing."""

    integrity: DataFrame
    broken_tables: list[str]


class Warehouse:
    """Blue-green pair of star schemas. A load writes the inactive one and publishes it only if key checks pass.

    Readers continue to see the previous tables during a load, and after a load is interrupted or fails validation.
    """

    def __init__(
        self, spark: SparkSession, warehouse_dir: str, rules: TripRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._sides = [
            StarSchema(spark, f"{warehouse_dir}/{slot}", rules)
            for slot in ("even", "odd")
        ]
        self._published = f"{warehouse_dir}/published"

    def current(self) -> StarSchema:
        """Return the most recently published star schema."""
        run_number = get_last_run_number(self._spark, self._published)
        if not run_number:
            raise FileNotFoundError(f"No load is recorded in {self._published}.")
        return self._sides[run_number % 2]

    def load(
        self,
        clean: DataFrame,
        dimensions: Mapping[str, DataFrame],
        months: Collection[str] | None = None,
    ) -> LoadResult:
        """Rebuild all tables from clean trips. If integrity checks pass, publish them and register temporary views.

        ``months`` lists the cleaned source files, so files with no valid trips are also marked as loaded.
        """
        run_number = get_last_run_number(self._spark, self._published) + 1
        staging = self._sides[run_number % 2]
        dimensions = staging.store_dimensions(dimensions)
        staging.fact_table.overwrite(
            conform_facts(clean, staging.fact_table.rules),
            months or list_file_months(clean),
        )

        facts_df = staging.fact_table.read()
        checks_df = star_schema_integrity(facts_df, dimensions)
        check_rows = checks_df.collect()
        integrity_df = create_small_dataframe(
            self._spark, check_rows, dict(checks_df.dtypes)
        )
        if failed_checks := [
            row
            for row in check_rows
            if row.distinct_keys < row.row_count or row.orphan_rows
        ]:
            log.error(
                "The load is not published, because keys do not hold: %s", failed_checks
            )
            return LoadResult(integrity_df, [row.table_name for row in failed_checks])
        integrity_df = write_and_read_parquet(
            integrity_df, f"{self._published}/run={run_number}"
        )
        _register_views(facts_df, dimensions)
        return LoadResult(integrity_df, [])


def register_labelled_view(
    facts_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Register and return ``labelled_trips``, a temporary view of the facts enriched with dimension labels."""
    enrich_facts(facts_df, dimensions).createOrReplaceTempView(LABELLED_VIEW)
    return facts_df.sparkSession.table(LABELLED_VIEW)


def write_reports(star_schema: StarSchema, output_dir: str) -> dict[str, DataFrame]:
    """Write each of the ten analytical reports to its own subdirectory, overwriting existing output.

    All reports share one listing of the fact files. Totals by zone and month are computed once and reused by six.
    """
    facts_df = star_schema.facts()
    zones_df = star_schema.dimension("dim_zone")
    totals_df = materialize(
        reports.aggregate_totals(facts_df, "pu_location_id", "year", "month")
    )
    results = {
        "tip_percentiles_top_zones": reports.tip_percentiles_top_zones(
            facts_df, zones_df
        ),
        "fare_outliers": top_fare_outliers(facts_df),
        "hour_rank_by_weekday": reports.hour_rank_by_weekday(facts_df),
        "distance_segments": reports.distance_segments(facts_df),
        "revenue_by_month": reports.revenue_by_month(totals_df),
        "cumulative_revenue": reports.cumulative_revenue(totals_df),
        "month_over_month": reports.month_over_month(totals_df),
        "top_zones_by_revenue": reports.top_zones_by_revenue(totals_df, zones_df),
        "zone_rank_in_borough": reports.zone_rank_in_borough(totals_df, zones_df),
        "borough_by_year": reports.borough_by_year(totals_df, zones_df),
    }
    return write_and_read_tables(facts_df.sparkSession, results, output_dir)


def _register_views(facts_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    for name, df in {FACT_TABLE: facts_df, **dimensions}.items():
        df.createOrReplaceTempView(name)
    register_labelled_view(facts_df, dimensions)
