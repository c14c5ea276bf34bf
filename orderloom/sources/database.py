"""JDBC source and load target for an external relational warehouse.

Executors write rows to a staging table in parallel. A single transaction then merges them into the
target table and updates the ledger; no rows pass through the Spark driver. The SQL works on any
database with standard quoting, such as PostgreSQL, provided its JDBC jar is on Spark's classpath.
"""

from __future__ import annotations

import contextlib
import dataclasses
import json
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from orderloom.scratch import materialize, new_scratch_path
from orderloom.session import create_small_df
from orderloom.sources.targets import Outcome
from orderloom.tables import AUDIT_COLUMNS, TABLES, TEXT, Table

URL_CONF_KEY = "spark.orderloom.jdbc.url"
CONNECTIONS_CONF_KEY = "spark.orderloom.jdbc.connections"
CREDENTIAL_ENV_VARS = {
    "user": "ORDERLOOM_JDBC_USER",
    "password": "ORDERLOOM_JDBC_PASSWORD",
}

# Every row stores a key hash in [0, HASH_LIMIT). It partitions JDBC reads evenly and distinguishes
# keys that the database's collation treats as equal, such as "a" and "a ". It is therefore part
# of the primary key, and each foreign key has a matching hash column.
KEY_HASH = "key_hash"
HASH_LIMIT = 2**62
MAX_KEY_LENGTH = 1000
STAGING_ATTEMPTS = 3
LEDGER_TABLE = "load_ledger"


@dataclass(frozen=True)
class Database:
    """A JDBC database. `connections` limits the parallel readers or writers per table."""

    spark: SparkSession
    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    max_key_length = MAX_KEY_LENGTH

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database set in the Spark config, if any, using environment credentials."""
        url = spark.conf.get(URL_CONF_KEY, None)
        if not url:
            return None
        credentials = {
            k: os.environ[name]
            for k, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return cls(
            spark, url, credentials, int(spark.conf.get(CONNECTIONS_CONF_KEY, "4"))
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in Spark's JVM, for testing in local mode."""
        if not spark.sparkContext._jsc.isLocal():
            raise RuntimeError(
                f"Executors can't reach an embedded database. Set {URL_CONF_KEY}."
            )
        path = new_scratch_path(spark, "database").removeprefix("file:")
        spark._jvm.System.setProperty(
            "derby.stream.error.field", "java.lang.System.err"
        )
        return cls(spark, f"jdbc:derby:{path};create=true")

    def create_tables(self) -> None:
        """Create the ledger and the eight tables with their constraints, if they don't exist.

        Raises ValueError if an existing table is missing a required column.
        """
        with self.transaction() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            existing_tables = {
                name.lower() for name in _fetch_strings(result_set, "TABLE_NAME")
            }
        if LEDGER_TABLE not in existing_tables:
            columns = "table_name VARCHAR(128), batch_no INTEGER, outcome VARCHAR(4000)"
            self.execute(
                f"CREATE TABLE {LEDGER_TABLE} ({columns}, PRIMARY KEY (table_name, batch_no))"
            )
        for table in TABLES.values():
            expected_df = _with_key_hashes(
                create_small_df(self.spark, [], table.stored_ddl), table
            )
            if table.name not in existing_tables:
                # Rename the table and add its constraints in the same transaction.
                temp_table = f"draft_{table.name}_{uuid.uuid4().hex[:12]}"
                self.write(expected_df, temp_table, self.bounded_types(table))
                self.execute(
                    self._rename_sql(temp_table, table.name),
                    *self._constraints_sql(table),
                )
                continue
            actual_df = self.spark.read.jdbc(
                self.url, table.name, properties=dict(self.credentials)
            )
            if missing := [
                c for c in expected_df.columns if c not in actual_df.columns
            ]:
                raise ValueError(
                    f"The database's table {table.name} lacks the columns {missing}."
                )

    def read(self, table: Table, after_load: int = 0) -> DataFrame:
        """Read the rows written after load number `after_load`, using parallel connections."""
        return (
            self._scan(table)
            .filter(col("last_load") > after_load)
            .select(*table.columns)
        )

    def look_up(self, df: DataFrame, table: Table, columns: Sequence[str]) -> DataFrame:
        lookup_df = self._scan(table).select(
            *table.key, struct(*columns).alias("known")
        )
        return df.join(lookup_df, list(table.key), "left")

    def recover(self) -> None:
        """Do nothing, as there are no post-commit steps to recover."""

    def ledger(self, table: Table) -> list[Outcome]:
        sql = f"SELECT outcome FROM {LEDGER_TABLE} WHERE table_name = '{table.name}' ORDER BY batch_no"
        return [Outcome(**json.loads(entry)) for entry in self.values(sql)]

    def writer(self, table: Table) -> DatabaseWriter:
        return DatabaseWriter(self, table)

    def bounded_types(self, table: Table) -> dict[str, str]:
        """Return VARCHAR types for length-limited text columns: keys, foreign keys and states."""
        text_keys = (
            column
            for column in (*table.key, *table.parents)
            if table.types[column] == TEXT
        )
        limits = dict.fromkeys(text_keys, MAX_KEY_LENGTH) | dict(table.max_lengths)
        # Derby measures length in UTF-16 code units, and a character can take two.
        units_per_char = 2 if self._is_derby else 1
        return {
            column: f"VARCHAR({units_per_char * limit})"
            for column, limit in limits.items()
        }

    def write(self, df: DataFrame, name: str, column_types: Mapping[str, str]) -> None:
        """Create table `name` with `column_types` overrides and write `df` from the executors."""
        types_ddl = ", ".join(
            f"{column} {sql_type}" for column, sql_type in column_types.items()
        )
        options = {"createTableColumnTypes": types_ddl, "batchsize": "10000"}
        df.write.jdbc(self.url, name, properties={**self.credentials, **options})

    def values(self, sql: str) -> list[str]:
        """Run a query and return its first column. Intended for small results."""
        with self.transaction() as connection:
            return _fetch_strings(connection.createStatement().executeQuery(sql), 1)

    def execute(self, *statements: str) -> None:
        with self.transaction() as connection:
            for sql in statements:
                connection.createStatement().executeUpdate(sql)

    @contextlib.contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC connection; commit on success, roll back on error and always close it."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _rename_sql(self, old_name: str, new_name: str) -> str:
        if self._is_derby:
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _constraints_sql(self, table: Table) -> Iterator[str]:
        name, key = table.name, (KEY_HASH, *table.key)
        yield from (
            f'ALTER TABLE {name} ALTER COLUMN "{column}" SET NOT NULL' for column in key
        )
        yield f"ALTER TABLE {name} ADD PRIMARY KEY ({_quote_columns(key)})"
        yield f'CREATE INDEX {name}_last_load ON {name} ("last_load")'
        for column, parent in table.parents.items():
            foreign_key = _quote_columns([f"{column}_hash", column])
            parent_key = _quote_columns([KEY_HASH, column])
            yield f"ALTER TABLE {name} ADD FOREIGN KEY ({foreign_key}) REFERENCES {parent} ({parent_key})"

    def _scan(self, table: Table) -> DataFrame:
        options = {
            **self.credentials,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        return self.spark.read.jdbc(
            self.url,
            table.name,
            KEY_HASH,
            0,
            HASH_LIMIT,
            self.connections,
            properties=options,
        )


class DatabaseWriter:
    """`TableWriter` implementation for a JDBC database."""

    def __init__(self, database: Database, table: Table):
        self._database = database
        self._table = table
        self._types = database.bounded_types(table)
        self._stage: str | None = None
        self.ledger = database.ledger(table)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Write `df` to a staging table, retrying if the row count doesn't match.

        A task that is lost after committing is rerun and writes duplicates, which the count detects.
        """
        database = self._database
        df = materialize(_with_key_hashes(df, self._table))
        expected_count = [str(df.count())]
        key_types = {
            c: sql_type for c, sql_type in self._types.items() if c in self._table.key
        }
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"stage_{self._table.name}_{uuid.uuid4().hex[:12]}"
            database.write(
                df.repartition(database.connections, KEY_HASH), staging_table, key_types
            )
            if (
                database.values(f"SELECT count(*) FROM {staging_table}")
                == expected_count
            ):
                self._stage = staging_table
                return df
            database.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not stage the rows of {self._table.name} exactly once."
        )

    def commit(self, ledger: Sequence[Outcome]) -> None:
        """Merge the staged rows into the table and replace its ledger in one transaction."""
        try:
            with self._database.transaction() as connection:
                for sql in self._merge_sql():
                    connection.createStatement().executeUpdate(sql)
                self._write_ledger(connection, ledger)
        finally:
            if self._stage:
                self._database.execute(f"DROP TABLE {self._stage}")

    def _merge_sql(self) -> list[str]:
        """Build the upsert SQL. Rows are updated in place, as foreign keys may reference them."""
        if not self._stage:
            return []
        table = self._table
        target = self._table.name
        staging = self._stage
        key = (KEY_HASH, *table.key)
        value_columns = [
            *table.values,
            *AUDIT_COLUMNS,
            *(f"{c}_hash" for c in table.parents),
        ]
        join_condition = " AND ".join(f'{staging}."{c}" = {target}."{c}"' for c in key)
        select_exprs = {c: f'"{c}"' for c in (*key, *value_columns)}
        select_exprs |= {
            c: f'CAST("{c}" AS {sql_type})' for c, sql_type in self._types.items()
        }
        from_clause = f"FROM {staging} WHERE {join_condition}"
        assignments = ", ".join(
            f'"{c}" = (SELECT {select_exprs[c]} {from_clause})' for c in value_columns
        )
        return [
            f"CREATE UNIQUE INDEX {staging}_key ON {staging} ({_quote_columns(key)})",
            f"UPDATE {target} SET {assignments} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})",
            f"INSERT INTO {target} ({_quote_columns(select_exprs)}) SELECT {', '.join(select_exprs.values())} "
            f"FROM {staging} WHERE NOT EXISTS (SELECT 1 FROM {target} WHERE {join_condition})",
        ]

    def _write_ledger(self, connection, ledger: Sequence[Outcome]) -> None:
        name = self._table.name
        delete_sql = f"DELETE FROM {LEDGER_TABLE} WHERE table_name = '{name}'"
        connection.createStatement().executeUpdate(delete_sql)
        insert = connection.prepareStatement(
            f"INSERT INTO {LEDGER_TABLE} VALUES ('{name}', ?, ?)"
        )
        for outcome in ledger:
            insert.setInt(1, outcome.batch_no)
            insert.setString(2, json.dumps(dataclasses.asdict(outcome)))
            insert.executeUpdate()


def _with_key_hashes(df: DataFrame, table: Table) -> DataFrame:
    def hash_columns(*columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(HASH_LIMIT))

    foreign_key_hashes = {
        f"{column}_hash": hash_columns(column) for column in table.parents
    }
    return df.withColumns({KEY_HASH: hash_columns(*table.key), **foreign_key_hashes})


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _fetch_strings(result_set, column: int | str) -> list[str]:
    values = []
    while result_set.next():
        values.append(result_set.getString(column))
    return values
