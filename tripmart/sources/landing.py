"""Landing zone sources for raw monthly trip files, stored in year directories or consolidated in a table."""

import logging
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.literals import is_in, literal, quoted
from tripmart.functions.times import YearRange, year_from_label
from tripmart.schemas import RAW_TRIP_TYPES
from tripmart.sources import folders
from tripmart.sources.files import overwrite_partitions
from tripmart.sources.layouts import union_conformed
from tripmart.workspace import map_concurrently

log = logging.getLogger(__name__)

READ_ERRORS = (PySparkException, Py4JJavaError)
LANDED_TRIP_TYPES = {
    **RAW_TRIP_TYPES,
    "source_year": "int",
    "source_file": "string",
    "source_row": "bigint",
}

# Trips have no natural key, but the source file and row index uniquely identify even exact duplicates.
ROW_ID_COLUMNS = ("source_file", "source_row")

_LINEAGE_COLUMNS = ("file_month", "source_year", *ROW_ID_COLUMNS)
_YEAR_FOLDER_PATTERN = r"(?:source_year=)?([0-9]{4})"
_FILE_MONTH_PATTERN = r"([0-9]{4}-(?:0[1-9]|1[0-2]))"


class Scan(NamedTuple):
    """Rows from files that share a schema, including lineage columns, and the months they cover."""

    rows: DataFrame
    months: frozenset[str]

    @property
    def columns(self) -> list[str]:
        """The lowercase source column names, excluding lineage columns."""
        return [
            name.lower()
            for name in self.rows.columns
            if name.lower() not in _LINEAGE_COLUMNS
        ]

    def only(self, months: Collection[str]) -> "Scan":
        """Filter the scan to the given months."""
        selected_months = self.months.intersection(months)
        return Scan(
            self.rows.filter(is_in("file_month", sorted(selected_months))),
            selected_months,
        )


class Landing(ABC):
    """Source interface for ingesting a set of monthly files."""

    locations: Mapping[str, str]
    """The file location for each month."""

    @abstractmethod
    def scans(self, months: Collection[str]) -> list[Scan]:
        """Return scans of the given months, grouped by schema."""

    @abstractmethod
    def unreadable(
        self, months: Collection[str], full_scan: bool = False
    ) -> dict[str, str]:
        """Return the error for each month that cannot be opened or, with ``full_scan``, read in full."""

    def read(self, months: Collection[str]) -> DataFrame:
        """Read one or more months, conformed to ``LANDED_TRIP_TYPES``."""
        return union_conformed(
            [scan.rows for scan in self.scans(months)], LANDED_TRIP_TYPES
        )

    def read_as_delivered(
        self, months: Collection[str]
    ) -> tuple[DataFrame, dict[str, tuple[str, ...]]]:
        """Read one or more months with a merged schema, and return the rows and each month's source columns.

        No defaults are applied. Known columns are cast to their declared types, and unknown ones to string.
        """
        scans = self.scans(months)
        columns_by_month = defaultdict(dict)
        for scan in scans:
            for month in scan.months:
                columns_by_month[month] |= dict.fromkeys(scan.columns)
        typed_dfs = (
            scan.rows.selectExpr(
                *(_source_column_expr(*column) for column in scan.rows.dtypes)
            )
            for scan in scans
        )
        merged_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), typed_dfs
        )
        return merged_df, {month: tuple(columns_by_month[month]) for month in months}


def with_row_id_columns(df: DataFrame, root: str) -> DataFrame:
    """Add ``source_file`` and ``source_row`` to a batch or streaming scan of Parquet files at or under ``root``.

    File paths are relative to ``root``, so row IDs stay stable when the whole directory is moved.
    """
    spark = df.sparkSession
    file_expr = "_metadata.file_name"
    if folders.is_folder(spark, root):
        file_expr = f"substring_index(_metadata.file_path, {literal(folders.encode_path(spark, root).rstrip('/') + '/')}, -1)"
    return df.withColumns(
        {"source_file": F.expr(file_expr), "source_row": F.col("_metadata.row_index")}
    )


class LandingFolder(Landing):
    """Landing source for Parquet files stored as ``<year>/<any name containing yyyy-MM>``.

    A month may be a single file or a directory of part files, and schemas may differ between files. Only the
    selected years' directories are listed, and files are opened lazily when their month is requested.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, years: YearRange | None = None
    ):
        self._spark = spark
        self._folder = landing_dir
        self._paths = _list_monthly_files(spark, landing_dir, years)
        self._layouts_at: dict[str, dict[str, str]] = {}
        self._schemas: dict[str, StructType] = {}
        self._description = (
            f"{landing_dir} for {years[0]} to {years[1]}" if years else landing_dir
        )
        self.locations = {
            month: ", ".join(paths) for month, paths in self._paths.items()
        }

    def read_all(self) -> DataFrame:
        """Read all monthly files, raising ``FileNotFoundError`` if there are none."""
        if not self._paths:
            raise FileNotFoundError(
                f"There are no monthly trip files in {self._description}."
            )
        return self.read(self._paths)

    def scans(self, months: Collection[str]) -> list[Scan]:
        """Return one scan per path pattern and schema, deriving each row's month and year from its file path.

        Years share a scan, because each scan's generated code runs slowly until the JVM has JIT-compiled it.
        """
        month_by_path = {path: month for month in months for path in self._paths[month]}
        files_by_key = defaultdict(list)
        months_by_key = defaultdict(set)
        for path, file_schemas in zip(
            month_by_path, map_concurrently(self._spark, month_by_path, self._layouts)
        ):
            year_dir, name = folders.encode_path(self._spark, path).split("/")[-2:]
            year_position = len(year_dir) - len("yyyy") + 1
            month_position = len(year_dir) + name.index(month_by_path[path]) + 2
            for file, parquet_schema in file_schemas.items():
                key = year_position, month_position, parquet_schema
                files_by_key[key].append(folders.escape_glob(file))
                months_by_key[key].add(month_by_path[path])
        return [
            Scan(self._scan(files_by_key[key], *key), frozenset(months_by_key[key]))
            for key in files_by_key
        ]

    def unreadable(
        self, months: Collection[str], full_scan: bool = False
    ) -> dict[str, str]:
        """Check each month independently and return the read errors by month."""
        errors = map_concurrently(
            self._spark, months, lambda month: self._read_error(month, full_scan)
        )
        return {month: error for month, error in zip(months, errors) if error}

    def _layouts(self, path: str) -> dict[str, str]:
        """Return the schema of each file at a month's path. A path with no data fails like a corrupt file."""
        if path not in self._layouts_at:
            files = (
                folders.is_folder(self._spark, path)
                and folders.list_data_files(self._spark, path)
                or [path]
            )
            self._layouts_at[path] = {
                file: folders.read_parquet_schema(self._spark, file) for file in files
            }
        return self._layouts_at[path]

    def _scan(
        self,
        files: Sequence[str],
        year_position: int,
        month_position: int,
        parquet_schema: str,
    ) -> DataFrame:
        if parquet_schema not in self._schemas:
            self._schemas[parquet_schema] = self._spark.read.parquet(files[0]).schema
        df = with_row_id_columns(
            self._spark.read.schema(self._schemas[parquet_schema]).parquet(*files),
            self._folder,
        )
        month = F.substring("source_file", month_position, len("yyyy-MM"))
        year = F.substring("source_file", year_position, len("yyyy")).cast("int")
        return df.withColumns({"file_month": month, "source_year": year})

    def _read_error(self, month: str, full_scan: bool) -> str | None:
        try:
            for path in self._paths[month]:
                self._layouts(path)
            for scan in self.scans([month]) if full_scan else ():
                scan.rows.write.format("noop").mode("append").save()
        except READ_ERRORS as error:
            message = (
                error.java_exception.toString()
                if isinstance(error, Py4JJavaError)
                else str(error)
            )
            return message.partition("\n")[0]
        return None


@dataclass(frozen=True)
class LandedTable(Landing):
    """Landing source for monthly files consolidated in a Parquet table and identified by ``file_month``."""

    parts: Sequence[Scan]
    locations: Mapping[str, str]
    damaged: Collection[str] = ()

    def scans(self, months: Collection[str]) -> list[Scan]:
        """Return the table's scans, filtered to the given months."""
        return [
            scan.only(months) for scan in self.parts if scan.months.intersection(months)
        ]

    def unreadable(
        self, months: Collection[str], full_scan: bool = False
    ) -> dict[str, str]:
        """Return an error for each requested month whose file could not be loaded into the table."""
        return {
            month: f"{self.locations[month]} is damaged"
            for month in months
            if month in self.damaged
        }

    def updated_by(self, incoming: "LandedTable") -> "LandedTable":
        """Merge two deliveries by month, with ``incoming`` taking precedence for months present in both."""
        unchanged_months = self.locations.keys() - incoming.locations.keys()
        corrupt_months = unchanged_months.intersection(self.damaged).union(
            incoming.damaged
        )
        return LandedTable(
            [*self.scans(unchanged_months), *incoming.parts],
            {**self.locations, **incoming.locations},
            corrupt_months,
        )


def build_table_scan(df: DataFrame, path: str, months: Collection[str]) -> Scan:
    """Build a ``LandedTable`` scan covering ``months`` by adding lineage columns to ``df``, read from ``path``."""
    lineage_df = with_row_id_columns(df, path).withColumn(
        "source_year", F.expr(year_from_label("file_month"))
    )
    return Scan(lineage_df, frozenset(months))


def write_monthly_files(trips_df: DataFrame, landing_dir: str) -> None:
    """Write trips partitioned by year and month for ``LandingFolder``. Each task writes its own files, with no shuffle."""
    with_year_df = trips_df.withColumn("source_year", F.substring("file_month", 1, 4))
    overwrite_partitions(with_year_df, landing_dir, ["source_year", "file_month"])


def _source_column_expr(name: str, dtype: str) -> str:
    value_expr = (
        f"IF(isnan({quoted(name)}), NULL, {quoted(name)})"
        if dtype in ("float", "double")
        else quoted(name)
    )
    return f"try_cast({value_expr} AS {LANDED_TRIP_TYPES.get(name.lower(), 'string')}) AS {quoted(name.lower())}"


def _list_monthly_files(
    spark: SparkSession, landing_dir: str, years: YearRange | None
) -> dict[str, list[str]]:
    paths_by_month = defaultdict(list)
    for year_dir in folders.list_children(spark, landing_dir):
        year_match = re.fullmatch(_YEAR_FOLDER_PATTERN, year_dir)
        if not year_match:
            log.warning(
                "Skipping %s/%s, which is not named for a year.", landing_dir, year_dir
            )
        elif not years or years[0] <= int(year_match[1]) <= years[1]:
            for name in folders.list_children(spark, f"{landing_dir}/{year_dir}"):
                month_match = re.search(_FILE_MONTH_PATTERN, name)
                path = f"{landing_dir}/{year_dir}/{name}"
                if month_match and (
                    name.lower().endswith(".parquet") or "." not in name
                ):
                    paths_by_month[month_match[1]].append(path)
                else:
                    log.warning(
                        "Skipping %s, which is not named as a monthly Parquet file.",
                        path,
                    )
    return dict(paths_by_month)
