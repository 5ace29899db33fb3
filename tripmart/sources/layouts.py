"""Handle schema drift in trip files. Publishers reorder, retype, rename and add columns over the years."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.literals import Constant, literal, quoted
from tripmart.schemas import ABSENT_COLUMN_DEFAULTS, RAW_TRIP_TYPES
from tripmart.sources import folders
from tripmart.workspace import map_concurrently


def scan_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return one DataFrame per distinct schema among the Parquet files at ``path``.

    A single scan would infer its schema from one file, and drop or misread columns in the others.
    """
    files = folders.list_data_files(spark, path) if folders.exists(spark, path) else []
    if not files:
        raise FileNotFoundError(f"There are no input files at {path}.")
    files_by_schema = defaultdict(list)
    for file, schema in zip(
        files,
        map_concurrently(
            spark, files, lambda file: folders.read_parquet_schema(spark, file)
        ),
    ):
        files_by_schema[schema].append(folders.escape_glob(file))
    if len(files_by_schema) == 1:
        return [spark.read.parquet(path)]
    return [
        spark.read.option("basePath", path).parquet(*file_group)
        for file_group in files_by_schema.values()
    ]


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str] = RAW_TRIP_TYPES,
    defaults: Mapping[str, Constant] = ABSENT_COLUMN_DEFAULTS,
) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, matching them by case-insensitive name.

    Values that cannot be cast become null. Missing columns are filled with their default, or null;
    nulls in existing columns are never filled.
    """
    source_columns = {name.lower(): quoted(name) for name in df.columns}
    source_exprs = {
        name: source_columns.get(name, literal(defaults.get(name))) for name in schema
    }
    return df.selectExpr(
        *(
            f"try_cast({source_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark treats NaN as greater than any other number."""
    columns = [(quoted(name), dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in columns
        )
    )


def union_conformed(
    dfs: Sequence[DataFrame], schema: Mapping[str, str] = RAW_TRIP_TYPES
) -> DataFrame:
    """Conform DataFrames to ``schema`` and union them, keeping every row and replacing NaN with null."""
    return nan_to_null(
        reduce(DataFrame.union, (conform_to_schema(df, schema) for df in dfs))
    )


def union_sources(sources: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Union the DataFrames of several sources, tagging each row with its source name in ``origin``."""
    tagged_dfs = (
        union_conformed(dfs).selectExpr(f"{literal(name)} AS origin", "*")
        for name, dfs in sources.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
