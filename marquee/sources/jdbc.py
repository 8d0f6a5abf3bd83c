"""Publish store snapshots to a relational database over JDBC.

The store's three tables are written with Spark's JDBC writer in parallel batches, one
connection per task. Films and genres go first, links last, so a database enforcing
foreign keys accepts every batch. ``mode='overwrite'`` with ``truncate`` keeps the
database's own table definitions, keys and indexes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PUBLISH_ORDER = ("genres", "films", "film_genres")


def publish(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
            num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Write each snapshot to the table of the same name at ``url``."""
    for name in PUBLISH_ORDER:
        if name not in tables:
            continue
        (
            tables[name]
            .repartition(num_partitions)
            .write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", batch_size)
            .jdbc(url, name, properties=properties)
        )


def read_table(spark, url: str, table: str, properties: dict[str, str],
               key: str | None = None, lower: int = 0, upper: int = 0, partitions: int = 1) -> DataFrame:
    """Read a table back, split on a numeric ``key`` range when one is given."""
    if key is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)
