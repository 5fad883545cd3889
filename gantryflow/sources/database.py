"""JDBC access to the relational database that stores areas and user-facing reports."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gantryflow.session import SETTINGS_PREFIX, get_setting
from gantryflow.sources.frames import cached

WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database client. Database errors always propagate to the caller."""

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """The database named in ``spark.gantryflow.database.url``, ``.user`` and ``.password``.

        A local session without these settings gets a private in-memory Derby database, which
        ships with Spark and opens no port. Executors of a cluster could not see that one.
        """
        url = get_setting(spark, "database.url")
        if url is None:
            if spark.sparkContext.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SETTINGS_PREFIX}database.url to a database on the network"
                )
            spark._jvm.System.setProperty(
                "derby.stream.error.field", "java.lang.System.err"
            )
            url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        user = get_setting(spark, "database.user")
        password = get_setting(spark, "database.password")
        return cls(
            spark,
            url,
            user,
            password,
            int(get_setting(spark, "database.connections", "8")),
        )

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._connection() as connection:
            catalog = connection.getCatalog()
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            with closing(
                metadata.getTables(catalog, connection.getSchema(), name, None)
            ) as tables:
                return tables.next()

    def create(self, table: str, empty_df: DataFrame) -> None:
        """Create a table with the schema of ``empty_df``."""
        self._write(table, empty_df, "errorifexists")

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, using parallel connections if an integer partition column is given."""
        if partition_column is None:
            return (
                self.spark.read.format("jdbc")
                .options(dbtable=table, **self._options())
                .load()
            )
        bucket = f"MOD(ABS(COALESCE({self._names(table)[partition_column]}, 0)), {self.connections})"
        predicates = [f"{bucket} = {index}" for index in range(self.connections)]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def replace(
        self, table: str, df: DataFrame, task_ids: Sequence[int] | None = None
    ) -> None:
        """Overwrite the table with ``df``, or only the rows for ``task_ids`` if given.

        Executors load a staging table, then a single transaction swaps the rows in, so readers
        never see a partial report. An existing table keeps its schema; columns are matched by name.
        """
        if not self.has_table(table):
            self.create(table, df.limit(0))
        target_names = self._names(table)
        if missing := [name for name in df.columns if name not in target_names]:
            raise ValueError(f"table {table} lacks the columns {', '.join(missing)}")
        staging = f"{table}_{uuid.uuid4().hex[:8]}"
        self.create(staging, df.limit(0))
        try:
            self._fill(staging, df)
            insert_columns, select_columns = (
                ", ".join(map(names.get, df.columns))
                for names in (target_names, self._names(staging))
            )
            self._transact(
                f"DELETE FROM {table} {self._only(table, task_ids)}",
                f"INSERT INTO {table} ({insert_columns}) SELECT {select_columns} FROM {staging}",
            )
        finally:
            self._transact(f"DROP TABLE {staging}")

    def count_by_task(self, table: str, task_ids: Sequence[int]) -> dict[int, int]:
        """Return the row count for each given task, omitting tasks with no rows."""
        key = self._names(table)["task_id"]
        where = self._only(table, task_ids)
        return dict(
            self._numbers(f"SELECT {key}, COUNT(*) FROM {table} {where} GROUP BY {key}")
        )

    def _fill(self, staging: str, df: DataFrame) -> None:
        """Load the staging table, retrying on a row count mismatch.

        A Spark task that is retried after committing inserts duplicate rows.
        """
        with cached(df):
            expected = df.count()
            for attempt in range(WRITE_ATTEMPTS):
                self._write(staging, df, "overwrite" if attempt else "append")
                if self._numbers(f"SELECT COUNT(*) FROM {staging}") == [(expected,)]:
                    return
        raise RuntimeError(
            f"{staging} does not hold the {expected} rows that were written to it"
        )

    def _names(self, table: str) -> dict[str, str]:
        """Map each lowercase column name to its quoted SQL identifier."""
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return {
            name.lower(): f"{quote}{name}{quote}" for name in self.read(table).columns
        }

    def _only(self, table: str, task_ids: Sequence[int] | None) -> str:
        if task_ids is None:
            return ""
        return f"WHERE {self._names(table)['task_id']} IN ({', '.join(f'{n:d}' for n in task_ids)})"

    def _numbers(self, query: str) -> list[tuple[int, ...]]:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(tuple(map(result_set.getLong, column_indexes)))
            return rows

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(dbtable=table, **self._options()).mode(
            mode
        ).save()

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a connection and roll back any uncommitted changes on exit."""
        manager = self.spark._jvm.java.sql.DriverManager
        with closing(
            manager.getConnection(self.url, self.user, self.password)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def _options(self) -> dict[str, str]:
        options = {"url": self.url, "user": self.user, "password": self.password}
        configured = {
            name: value for name, value in options.items() if value is not None
        }
        return {
            **configured,
            "numPartitions": str(self.connections),
            "preferTimestampNTZ": "true",
        }
