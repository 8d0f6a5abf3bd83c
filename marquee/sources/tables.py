"""Reads the catalogue's tables from a folder that holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import TABLES


class TableFolder:
    """A folder of Parquet tables named ``<name>.parquet``, read with declared schemas.

    Parquet keeps its own footer statistics, so filters on these frames reach the scan
    as pushed filters and only the selected columns are read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = TABLES.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def raw_films(self) -> DataFrame:
        return self.read("raw_films")

    def genre_lookup(self) -> DataFrame:
        return self.read("genre_lookup")

    def listing_pages(self) -> DataFrame:
        return self.read("listing_pages")

    def detail_responses(self) -> DataFrame:
        return self.read("detail_responses")

    def stored_films(self) -> DataFrame:
        return self.read("stored_films")

    def stored_genres(self) -> DataFrame:
        return self.read("stored_genres")

    def stored_film_genres(self) -> DataFrame:
        return self.read("stored_film_genres")
