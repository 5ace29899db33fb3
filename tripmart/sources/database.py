"""Bulk loads into and parallel reads from a relational database over JDBC."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from itertools import compress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import ReconciliationError
from tripmart.workspace import is_local_session

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tripmart.jdbc."

_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Constraints:
    """Table constraints enforced by the database. Foreign keys map a column to the table it references."""

    primary_key: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    text_lengths: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a URL, Spark JDBC options such as ``user``, and a concurrent connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        expected_count: int,
        constraints: Constraints = Constraints(),
    ) -> None:
        """Drop and recreate the table with the schema of ``df``, insert in batches and verify the row count.

        Each task is one transaction, so a lost executor normally leaves no partial writes. If it is lost just after
        committing, the task retry duplicates its rows or violates the primary key, and the table is fully reloaded.
        """
        if self._would_shift_times():
            timestamp_columns = [
                column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
            ]
            df = df.withColumns(
                {column: F.col(column).cast("string") for column in timestamp_columns}
            )
            constraints = replace(
                constraints,
                text_lengths={
                    **constraints.text_lengths,
                    **dict.fromkeys(timestamp_columns, 26),
                },
            )
        for attempts_left in reversed(range(_LOAD_ATTEMPTS)):
            self.drop_table(name)
            self._create_table(name, df, constraints)
            try:
                self._append(name, df)
            except Py4JJavaError:
                if not attempts_left:
                    raise
            if (actual_count := self.count(name)) == expected_count:
                return
            log.warning(
                "%s holds %d rows, but %d were sent.",
                name,
                actual_count,
                expected_count,
            )
        raise ReconciliationError(
            f"{name} holds {actual_count} rows, but {expected_count} were sent."
        )

    def drop_table(self, name: str) -> None:
        """Drop a table if it exists."""
        if self.describe("getColumns", name, ["TABLE_NAME"], None):
            self.execute(f"DROP TABLE {name}")

    def create_index(self, table: str, columns: Sequence[str]) -> None:
        """Create an index on the given columns."""
        self.execute(
            f"CREATE INDEX {'_'.join([table, *columns])} ON {table} ({', '.join(map(self._quoted, columns))})"
        )

    def execute(self, statement: str) -> None:
        """Execute a single SQL statement."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def describe(
        self, method_name: str, table: str, fields: Sequence[str], *args
    ) -> list[tuple[str, ...]]:
        """Call a JDBC ``DatabaseMetaData`` method for a table and return the given fields of each result row."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            table_identifier = (
                connection.getCatalog(),
                connection.getSchema(),
                stored_name,
            )
            result_set = getattr(metadata, method_name)(*table_identifier, *args)
            return [
                tuple(map(result_set.getString, fields))
                for _ in iter(result_set.next, False)
            ]

    def count(self, name: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(
            self.read(f"(SELECT count(*) AS row_count FROM {name}) counted").first()[0]
        )

    def read(self, name: str, **options) -> DataFrame:
        """Read a table, using a single connection unless partitioning options are given."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ=True, **self.options
        )
        return reader.load(dbtable=name, fetchsize=self.batch_rows, **options)

    def read_in_ranges(
        self, name: str, partition_column: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        """Read a whole table in parallel over all connections, range-partitioned on an integer column."""
        bounds = {
            "lowerBound": lower_bound,
            "upperBound": max(lower_bound, upper_bound) + 1,
        }
        return self.read(
            name,
            partitionColumn=partition_column,
            numPartitions=self.connections,
            **bounds,
        )

    @property
    def _dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def _connection(self) -> closing:
        """Open a connection through Spark's connection factory, so the same options and JARs apply as for its readers."""
        jvm = self.spark._jvm
        options = jvm.PythonUtils.toScalaMap(
            {"url": self.url, "dbtable": "unused", **self.options}
        )
        jdbc_options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(options)
        return closing(self._dialect.createConnectionFactory(jdbc_options).apply(-1))

    def _create_table(self, name: str, df: DataFrame, constraints: Constraints) -> None:
        jdbc_utils = getattr(
            self.spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
        )
        column_definitions = []
        for (column, type_ddl), struct_field in zip(
            df.dtypes, df._jdf.schema().fields()
        ):
            if column in constraints.text_lengths:
                type_ddl = f"VARCHAR({constraints.text_lengths[column]})"
            elif not type_ddl.startswith(("smallint", "decimal")):
                type_ddl = jdbc_utils.getJdbcType(
                    struct_field.dataType(), self._dialect
                ).databaseTypeDefinition()
            if column == constraints.primary_key:
                type_ddl += " NOT NULL PRIMARY KEY"
            if column in constraints.foreign_keys:
                type_ddl += f" REFERENCES {constraints.foreign_keys[column]}"
            column_definitions.append(f"{self._quoted(column)} {type_ddl}")
        self.execute(f"CREATE TABLE {name} ({', '.join(column_definitions)})")

    def _append(self, name: str, df: DataFrame) -> None:
        for subset in _split_by_null_string_columns(df) if self._is_derby else [df]:
            writer = (
                subset.write.format("jdbc")
                .mode("append")
                .options(url=self.url, dbtable=name, **self.options)
            )
            writer.save(batchsize=self.batch_rows, numPartitions=self.connections)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _would_shift_times(self) -> bool:
        """Return whether Derby would shift timestamps via a non-UTC JVM time zone, requiring storage as ISO strings."""
        time_zone_class = self.spark._jvm.java.util.TimeZone
        return self._is_derby and not time_zone_class.getDefault().hasSameRules(
            time_zone_class.getTimeZone("UTC")
        )


def get_session_database(spark: SparkSession) -> Database:
    """The database that the settings ``spark.tripmart.jdbc.<option>`` describe.

    Without a ``url`` this is an in-memory Derby. It needs no server, but only a local session can use it, since no
    other process sees it.
    """
    settings = spark.conf.getAll
    options = {
        key.removeprefix(SETTINGS_PREFIX): settings[key]
        for key in settings
        if key.startswith(SETTINGS_PREFIX)
    }
    max_connections = int(options.pop("connections", Database.connections))
    url = options.pop("url", None) or _build_embedded_derby_url(spark)
    return Database(spark, url, options, max_connections)


def _build_embedded_derby_url(spark: SparkSession) -> str:
    if not is_local_session(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that every executor can reach."
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return (
        f"jdbc:derby:memory:tripmart-{spark._jsparkSession.sessionUUID()};create=true"
    )


def _split_by_null_string_columns(df: DataFrame) -> Iterator[DataFrame]:
    """Split rows by which string columns are null, and drop those columns from each subset.

    Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR column.
    """
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    if not string_columns:
        yield df
        return
    null_flags = F.array(*map(F.isnull, string_columns))
    for (null_mask,) in df.select(null_flags).distinct().collect():
        yield df.filter(null_flags == F.lit(null_mask)).drop(
            *compress(string_columns, null_mask)
        )
