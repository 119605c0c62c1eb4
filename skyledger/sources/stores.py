"""Read and overwrite whole tables in a folder, the Spark catalog or a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import Schema, conform_to_schema
from skyledger.sources.tables import Table


@dataclass(frozen=True)
class FolderStore:
    """A Parquet table in a folder."""

    path: str

    def write(self, rows: DataFrame, schema: Schema) -> None:
        Table(rows.sparkSession, self.path, schema).replace(rows)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        return Table(spark, self.path, schema).read()


@dataclass(frozen=True)
class CatalogStore:
    """A table in the session's catalog."""

    name: str

    def write(self, rows: DataFrame, schema: Schema) -> None:
        conform_to_schema(rows, schema).write.saveAsTable(self.name, mode="overwrite")

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        return conform_to_schema(spark.table(self.name), schema)


@dataclass(frozen=True)
class JdbcStore:
    """A table in a relational database.

    `options` are Spark's JDBC options and the only source of credentials. Reads are partitioned
    into `connections` parallel ranges of the integer column `split_by`.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: str = "id"
    connections: int = 8

    def write(self, rows: DataFrame, schema: Schema) -> None:
        options = {
            "truncate": "true",
            "numPartitions": str(self.connections),
            **self.options,
        }
        conform_to_schema(rows, schema).write.jdbc(
            self.url, self.table, "overwrite", options
        )

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        options = {"fetchsize": "10000", **self.options}
        lower, upper = self._bounds(spark, options)
        df = spark.read.jdbc(
            self.url,
            self.table,
            self.split_by,
            lower,
            upper + 1,
            self.connections,
            None,
            options,
        )
        return conform_to_schema(df, schema)

    def _bounds(self, spark: SparkSession, options: dict[str, str]) -> tuple[int, int]:
        """Compute the min and max of `split_by` in the database to avoid transferring rows."""
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        column = f"{quote}{self.split_by}{quote}"
        query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.table}) bounds"
        lower, upper = spark.read.jdbc(self.url, query, properties=options).first()
        return int(lower or 0), int(upper or 0)


Store = FolderStore | CatalogStore | JdbcStore


def replace_table(rows: DataFrame, store: Store, schema: Schema) -> None:
    """Overwrite the store's table with `rows`."""
    store.write(rows, schema)


def read_table(spark: SparkSession, store: Store, schema: Schema) -> DataFrame:
    """Read the store's table with its declared column order and types."""
    return store.read(spark, schema)
