"""JDBC access to a relational database that generates ids and enforces the declared constraints."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from starmart.model import Field, TableSpec
from starmart.sources.scratch import is_local_mode

BATCH_SIZE = 2000
ISOLATION_LEVEL = "READ_COMMITTED"
MAX_CONNECTIONS = 32

# Session settings under this prefix are JDBC options: url, user, password and so on.
JDBC_SETTINGS_PREFIX = "spark.starmart.jdbc."

_IDS_PER_READ_PARTITION = 50_000
_PRIMITIVE_SQL_TYPES = {
    LongType: "BIGINT",
    IntegerType: "INT",
    DoubleType: "DOUBLE",
    DateType: "DATE",
    BooleanType: "BOOLEAN",
}
_UNIQUE = "UNIQUE ({})"
_DERBY_DROPPED_SQLSTATE = "08006"
_DERBY_BULK_SETTINGS = {
    "derby.storage.pageSize": "32768",
    "derby.storage.indexStats.auto": "false",
    "derby.language.sequence.preallocator": "10000",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL and settings. In text types, ``{}`` is the field width times ``units_per_character``."""

    identity: str
    quoted: Callable[[str], str]
    required_text: str = "VARCHAR({})"
    optional_text: str = "VARCHAR({})"
    long_text: str = "TEXT"
    units_per_character: int = 1
    unique_text: str = _UNIQUE
    table_options: str = ""
    connection_defaults: Mapping[str, str] | None = None

    def statements(self, table: TableSpec) -> list[str]:
        """Return the DDL statements that create a table with its constraints and index."""
        index_ddl = f"CREATE INDEX {table.name}_search ON {table.name} ({', '.join(table.searched_by)})"
        return (
            [self._create_table(table), index_ddl]
            if table.searched_by
            else [self._create_table(table)]
        )

    def _create_table(self, table: TableSpec) -> str:
        clauses = [f"{table.id_column} BIGINT NOT NULL {self.identity} PRIMARY KEY"]
        for field in table.fields[1:]:
            clauses.append(
                f"{self.quoted(field.name)} {self._type(field)}{' NOT NULL' if field.required else ''}"
            )
        if table.natural_key:
            is_text = isinstance(table.schema[table.natural_key].dataType, StringType)
            clauses.append(
                (self.unique_text if is_text else _UNIQUE).format(table.natural_key)
            )
        for key in table.foreign_keys:
            clauses.append(
                f"FOREIGN KEY ({key.name}) REFERENCES {key.refers_to.name} ({key.refers_to.id_column})"
            )
        return f"CREATE TABLE {table.name} ({', '.join(clauses)}) {self.table_options}".rstrip()

    def _type(self, field: Field) -> str:
        if not isinstance(field.kind, StringType):
            return _PRIMITIVE_SQL_TYPES[type(field.kind)]
        if field.width is None:
            return self.long_text
        type_template = self.required_text if field.required else self.optional_text
        return type_template.format(field.width * self.units_per_character)


DIALECTS = {
    # Use a binary collation so that codes differing only in case remain distinct keys.
    "mysql": Dialect(
        identity="AUTO_INCREMENT",
        quoted=lambda name: f"`{name}`",
        long_text="LONGTEXT",
        table_options="CHARSET utf8mb4 COLLATE utf8mb4_0900_bin",
        connection_defaults={
            "characterEncoding": "UTF-8",
            "rewriteBatchedStatements": "true",
            "useCursorFetch": "true",
        },
    ),
    # Derby measures length in UTF-16 code units, accepts Spark's null strings only in CLOB columns, and
    # ignores trailing spaces when comparing keys.
    "derby": Dialect(
        identity="GENERATED ALWAYS AS IDENTITY",
        quoted=lambda name: f'"{name.upper()}"',
        optional_text="CLOB({})",
        long_text="CLOB",
        units_per_character=2,
        unique_text="key_length INT NOT NULL GENERATED ALWAYS AS (LENGTH({0})), UNIQUE ({0}, key_length)",
    ),
}


class Database:
    """Access to the mart's tables at a JDBC ``url``, using at most ``connections`` concurrent connections.

    ``properties`` holds additional JDBC options, such as user and password. The library does not persist them.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self._product = url.split(":")[1]
        defaults = (
            DIALECTS[self._product].connection_defaults
            if self._product in DIALECTS
            else None
        )
        self._properties = {**(defaults or {}), **(properties or {})}
        self._connections = connections

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured in the session, or None if no JDBC URL is set."""
        options = {
            name.removeprefix(JDBC_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    def create_missing(self, tables: Sequence[TableSpec]) -> list[TableSpec]:
        """Create any missing tables with their constraints and return their specs."""
        with closing(self._connect(self.url)) as connection, closing(
            connection.createStatement()
        ) as statement:
            existing_names = _list_table_names(connection)
            missing_tables = [
                table for table in tables if table.name not in existing_names
            ]
            for table in missing_tables:
                for ddl in self._dialect().statements(table):
                    statement.executeUpdate(ddl)
        return missing_tables

    def drop(self, tables: Sequence[TableSpec]) -> None:
        """Drop the given tables if they exist, in reverse order so that referencing tables are dropped first."""
        with closing(self._connect(self.url)) as connection, closing(
            connection.createStatement()
        ) as statement:
            existing_names = _list_table_names(connection)
            for table in reversed(tables):
                if table.name in existing_names:
                    statement.executeUpdate(f"DROP TABLE {table.name}")

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table in parallel, partitioned by id range, and conform it to its declared schema."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=BATCH_SIZE, **self._properties
        )
        bounds_query = f"(SELECT MIN({table.id_column}) AS low_id, MAX({table.id_column}) AS high_id FROM {table.name}) ids"
        min_id, max_id = reader.load(dbtable=bounds_query).first()
        if min_id is None:
            df = reader.load(dbtable=table.name).limit(0)
        else:
            num_partitions = min(
                self._connections,
                math.ceil((max_id - min_id + 1) / _IDS_PER_READ_PARTITION),
            )
            partition_options = {
                "partitionColumn": table.id_column,
                "lowerBound": min_id,
                "upperBound": max_id + 1,
            }
            df = reader.load(
                dbtable=table.name, numPartitions=num_partitions, **partition_options
            )
        return df.toDF(*map(_normalize_identifier, df.columns)).to(table.schema)

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Batch-insert rows evenly across connections, writing each partition in key order in one transaction.

        The database generates the id.
        """
        target_columns = self.spark.read.jdbc(
            self.url, table.name, properties=self._properties
        ).columns
        options = {
            "batchsize": BATCH_SIZE,
            "isolationLevel": ISOLATION_LEVEL,
            "numPartitions": self._connections,
        }
        partitioned = df.repartition(self._connections)
        partitioned = (
            partitioned.sortWithinPartitions(table.natural_key)
            if table.natural_key in df.columns
            else partitioned
        )
        renamed = partitioned.withColumnsRenamed(
            {_normalize_identifier(name): name for name in target_columns}
        )
        renamed.write.options(**options).jdbc(
            self.url, table.name, mode="append", properties=self._properties
        )

    def _dialect(self) -> Dialect:
        if self._product not in DIALECTS:
            raise ValueError(
                f"cannot create tables in {self._product}; create them first or use {sorted(DIALECTS)}"
            )
        return DIALECTS[self._product]

    def _connect(self, url: str):
        jvm = self.spark._jvm
        if "driver" in self._properties:
            # Register a driver class from --jars with JDBC, as Spark does for its own connections.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self._properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.update(self._properties)
        return jvm.java.sql.DriverManager.getConnection(url, properties)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database for local trial runs. It opens no port and is dropped on exit."""
    if not is_local_mode(spark):
        raise ValueError(
            f"executors cannot see an embedded database; set {JDBC_SETTINGS_PREFIX}url"
        )
    url = f"jdbc:derby:memory:starmart{uuid.uuid4().hex}"
    database = Database(
        spark,
        url,
        {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        connections=4,
    )
    with closing(database._connect(f"{url};create=true")) as connection:
        for name, value in _DERBY_BULK_SETTINGS.items():
            connection.createStatement().execute(
                f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{name}', '{value}')"
            )
    try:
        yield database
    finally:
        try:
            database._connect(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


def _list_table_names(connection) -> set[str]:
    names = set()
    table_metadata = connection.getMetaData().getTables(
        connection.getCatalog(), connection.getSchema(), "%", None
    )
    with closing(table_metadata) as result_set:
        while result_set.next():
            names.add(result_set.getString("TABLE_NAME").lower())
    return names


def _normalize_identifier(stored_name: str) -> str:
    """Databases change the case of names, and older schemas spell ``saturated-fat_100g`` with its hyphen."""
    return stored_name.lower().replace("-", "_")
