"""Reading the extracts from a catalog or a relational warehouse.

The folder reader in :mod:`inboxlens.sources.extracts` covers Parquet exports.
Where the platform's tables live in a metastore, :func:`extracts_from_catalog`
reads them by name; where they sit in a relational warehouse,
:func:`read_jdbc_table` reads one table over JDBC in parallel slices of a
numeric column, so no single connection carries the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlens.sources.extracts import (
    EMAIL_TABLES,
    PURCHASES,
    EmailExtracts,
    declare,
    require_columns,
)


def extracts_from_catalog(spark: SparkSession, names: dict[str, str] | None = None) -> EmailExtracts:
    """The six email tables from the session catalog; ``names`` maps the standard
    table names to the catalog's (default: the same names)."""
    names = names or {}
    frames = []
    for t in EMAIL_TABLES:
        df = spark.table(names.get(t, t))
        frames.append(declare(require_columns(df, t)))
    return EmailExtracts(*frames)


def purchases_from_catalog(spark: SparkSession, name: str = PURCHASES, customer: str = "member_id",
                           date: str = "checkdate", amount: str = "netsalesamount") -> DataFrame:
    df = spark.table(name)
    return require_columns(df, PURCHASES, (customer, date, amount))


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int = 64, fetch_size: int = 10_000,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a warehouse table over JDBC.

    With ``partition_column`` (numeric, e.g. a send id) and its bounds the read
    is split into ``num_partitions`` range queries run by as many tasks; the
    bounds only shape the slices, rows outside them are still read.
    Filters and column selections applied to the result are pushed into the
    queries by Spark's JDBC source.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
