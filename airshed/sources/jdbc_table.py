"""A JDBC table with the same idempotent write operations as a Parquet table."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.session import create_local_dataframe
from airshed.sources.layout import TableSpec

_DEFAULT_CONNECTIONS = 8
_MAX_TEXT_LENGTH = 32_000


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection properties such as user and password."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)


class JdbcTable:
    """A table written by loading a staging table in parallel, then merging in one transaction.

    Readers never see a partial batch, and task retries and batch replays create no duplicates.
    The database must compare strings exactly, as PostgreSQL does, since names that differ in case
    or trailing spaces are different cities.
    """

    def __init__(self, spark: SparkSession, database: Database, spec: TableSpec):
        self.layout = spec
        self._spark = spark
        self._database = database
        self._staging = f"{spec.name}_staging"

    def prepare(self) -> None:
        """Create the table and a unique index on its key if they do not exist."""
        name = self.layout.name
        self._load(
            create_local_dataframe(self._spark, [], self.layout.ddl), name, "ignore"
        )
        if not self._has_unique_index():
            self._execute(
                f"CREATE UNIQUE INDEX {name}_key ON {name} ({_quote_columns(self.layout.key)})"
            )

    def read(self) -> DataFrame:
        """Read all rows, partitioning on a bigint column if there is one, preferably a key."""
        reader = self._spark.read.format("jdbc").options(
            url=self._database.url,
            dbtable=self.layout.name,
            fetchsize=10_000,
            **self._database.properties,
        )
        columns = self.layout.columns
        partition_col = next(
            (c for c in (*self.layout.key, *columns) if columns[c] == "bigint"), None
        )
        if partition_col:
            lower_bound, upper_bound = self._range_of(partition_col)
            reader = reader.options(
                partitionColumn=partition_col,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self._connections(),
            )
        return reader.load().select(*self.layout.columns)

    def append_batch(self, df: DataFrame, batch_id: str) -> None:
        """Append a micro-batch. Replays are deduplicated by key, so `batch_id` is not stored."""
        self.append_new(df)

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose key is not already in the table."""
        self._load(df, self._staging, "overwrite")
        self._execute(f"{self._insert()} WHERE NOT {self._key_is_in(self.layout.name)}")

    def upsert(self, df: DataFrame) -> None:
        """Insert `df`, replacing existing rows with matching keys."""
        self._load(df, self._staging, "overwrite")
        delete_sql = (
            f"DELETE FROM {self.layout.name} WHERE {self._key_is_in(self._staging)}"
        )
        self._execute(delete_sql, self._insert())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with `df`."""
        self._load(df, self._staging, "overwrite")
        self._execute(f"DELETE FROM {self.layout.name}", self._insert())

    def _insert(self) -> str:
        """Build the INSERT statement. DISTINCT drops rows staged twice after an executor loss."""
        clob_columns = self._large_objects()
        select_list = ", ".join(
            (
                f'CAST("{name}" AS VARCHAR({_MAX_TEXT_LENGTH}))'
                if name in clob_columns
                else f'"{name}"'
            )
            for name in self.layout.columns
        )
        return (
            f"INSERT INTO {self.layout.name} ({_quote_columns(self.layout.columns)}) "
            f"SELECT DISTINCT {select_list} FROM {self._staging}"
        )

    def _large_objects(self) -> list[str]:
        """Return the string columns if the dialect maps them to CLOB, which is not comparable."""
        string_type = self._spark._jvm.org.apache.spark.sql.types.DataTypes.StringType
        jdbc_type = self._dialect().getJDBCType(string_type)
        if jdbc_type.isDefined() and jdbc_type.get().databaseTypeDefinition() == "CLOB":
            return [
                name for name, dtype in self.layout.columns.items() if dtype == "string"
            ]
        return []

    def _key_is_in(self, table: str) -> str:
        join_condition = " AND ".join(
            f'{self.layout.name}."{column}" = {self._staging}."{column}"'
            for column in self.layout.key
        )
        return f"EXISTS (SELECT 1 FROM {table} WHERE {join_condition})"

    def _load(self, df: DataFrame, table: str, mode: str) -> None:
        """Write `df` to `table`. Strings are unbounded unless the spec or index needs a limit."""
        string_keys = [
            name for name in self.layout.key if self.layout.columns[name] == "string"
        ]
        lengths = dict.fromkeys(string_keys, _MAX_TEXT_LENGTH) | self.layout.max_lengths
        length_checks = {
            name: _enforce_max_length(name) for name in self._large_objects()
        }
        validated_df = self.layout.conform(df).withColumns(length_checks)
        writer = validated_df.write.option("numPartitions", self._connections())
        if lengths:
            column_types = ", ".join(
                f"{name} VARCHAR({length})" for name, length in lengths.items()
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self._database.url, table, mode, self._database.properties)

    def _dialect(self) -> JavaObject:
        return self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._database.url
        )

    def _connections(self) -> int:
        return int(self._database.properties.get("numPartitions", _DEFAULT_CONNECTIONS))

    def _range_of(self, column: str) -> tuple[int, int]:
        query = f'SELECT MIN("{column}"), MAX("{column}") FROM {self.layout.name}'
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1), result.getLong(2)

    def _has_unique_index(self) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            name = self.layout.name
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getIndexInfo(None, None, stored_name, True, True).next()

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Open a transaction via Spark's connection factory, so spark-submit JARs are visible."""
        jvm = self._spark._jvm
        url = self._database.url
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            url, self.layout.name, jvm.PythonUtils.toScalaMap(self._database.properties)
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _enforce_max_length(name: str) -> Column:
    """Raise on values that would be truncated. Counts UTF-16 code units, as some databases do."""
    utf16_length = F.length(F.encode(name, "UTF-16BE")) / 2
    error = F.raise_error(
        f"this database would cut {name} to {_MAX_TEXT_LENGTH} characters"
    )
    return F.when(utf16_length > _MAX_TEXT_LENGTH, error).otherwise(F.col(name))


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)
