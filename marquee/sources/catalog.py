"""The store as lasting tables and a view in a database of the session's catalog.

Any session that shares the catalog can query them by name. Creating them again is safe:
missing tables are added empty, existing ones keep their rows, and the view is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.store import STORE_TABLES

VIEW = "v_films_enriched"

# The enriched view: each film with profit, return multiple and its sorted genre names.
_VIEW_SQL = """
SELECT f.film_id, f.tmdb_id, f.imdb_id, f.title, f.release_date, f.release_year, f.budget, f.revenue,
       f.revenue - f.budget AS profit,
       CASE WHEN f.budget > 0 THEN CAST(f.revenue AS DOUBLE) / CAST(f.budget AS DOUBLE) END AS roi,
       f.runtime, f.vote_count, f.vote_average, f.popularity, f.original_language, named.genres
FROM {db}.films f LEFT JOIN (
    SELECT film_id, array_join(array_sort(collect_list(name)), ', ') AS genres
    FROM {db}.film_genres JOIN {db}.genres USING (genre_id) GROUP BY film_id
) named ON named.film_id = f.film_id
"""


class StoreCatalog:
    """Films, genres, their links and the enriched view in one database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = "`" + database.replace("`", "``") + "`"

    def create(self) -> None:
        """Create what is missing and replace the view; rows are never touched."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name, schema in STORE_TABLES.items():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.database}.{name} ({columns}) USING parquet")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{VIEW} AS {_VIEW_SQL.format(db=self.database)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def add(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table, columns matched by name."""
        rows.select(*STORE_TABLES[name].names).write.insertInto(f"{self.database}.{name}")

    def objects(self) -> list[tuple[str, str, list[str], int]]:
        """Name, kind, columns and number of rows of each table and view."""
        out = []
        for name in (*STORE_TABLES, VIEW):
            entry = self.spark.catalog.getTable(f"{self.database}.{name}")
            table = self.table(name)
            out.append((name, "view" if entry.tableType == "VIEW" else "table", table.columns, table.count()))
        return out
