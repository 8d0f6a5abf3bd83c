"""The landing zone: one JSON array of film records per extraction year.

A year is written as a single file holding the run's kept records in listing order,
and a fetched year with no kept record is written as ``[]`` so that it counts as landed.
Writes use dynamic partition overwrite, so only the years a run fetched are replaced and
Spark's commit protocol makes a year visible only once its file is complete.

A year's array is bounded by the listing's page cap (``FilmRules.max_pages`` pages per
year), which is what makes one file per year, and one task per year, safe.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import FILM_RECORD, GENRE_LOOKUP, RAW_FILMS, RECORD_COLUMNS


def _json_array(records: DataFrame, group: list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per group holding its records as a JSON array text, in ``order``."""
    item = F.struct(F.col(order).alias("_o"), F.to_json(F.struct(*columns)).alias("_j"))
    return records.groupBy(*group).agg(
        F.concat(
            F.lit("["),
            F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["_j"]), ","),
            F.lit("]"),
        ).alias("value")
    )


def write_years(
    records: DataFrame, fetched_years: DataFrame, landing: str, columns: list[str] = RECORD_COLUMNS
) -> None:
    """Replace the landing of every fetched year with that year's records.

    ``records`` needs ``extract_year``, ``src_pos`` and the record columns; a year in
    ``fetched_years`` without records is written as an empty array.
    """
    arrays = _json_array(records, ["extract_year"], "src_pos", columns)
    empty = fetched_years.select("extract_year").join(arrays, "extract_year", "left_anti").select(
        "extract_year", F.lit("[]").alias("value")
    )
    (
        arrays.unionByName(empty)
        .repartition("extract_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_year")
        .text(f"{landing}/films")
    )


def write_genres(genres: DataFrame, landing: str) -> None:
    """Land the genre lookup as one JSON array (a small, fixed list)."""
    arr = genres.select(F.lit(0).alias("_k"), F.col("genre_id").alias("id"), "name")
    (
        _json_array(arr, ["_k"], "id", ["id", "name"])
        .select("value")
        .coalesce(1)
        .write.mode("overwrite")
        .text(f"{landing}/genres")
    )


def read_films(spark: SparkSession, landing: str) -> DataFrame:
    """Landed film records as rows of the raw films table, in (file, position) order.

    ``src_file`` is ``films_<year>.json``; ``landed_at`` is the file's write time.
    """
    raw = (
        spark.read.schema(
            T.StructType([T.StructField("value", T.StringType()), T.StructField("extract_year", T.IntegerType())])
        )
        .text(f"{landing}/films", wholetext=True)
        .select("value", "extract_year", F.col("_metadata.file_modification_time").alias("landed_at"))
    )
    rows = raw.select(
        "extract_year",
        "landed_at",
        F.posexplode(F.from_json("value", T.ArrayType(FILM_RECORD))).alias("src_pos", "r"),
    )
    return rows.select(
        F.concat(F.lit("films_"), F.col("extract_year").cast("string"), F.lit(".json")).alias("src_file"),
        F.col("src_pos").cast("int").alias("src_pos"),
        "extract_year",
        "landed_at",
        *[F.col("r")[c].alias(c) for c in RECORD_COLUMNS],
    ).select(*[F.col(f.name).cast(f.dataType) for f in RAW_FILMS.fields])


def scan_json_arrays(spark: SparkSession, paths: str) -> DataFrame:
    """Landing files named ``films_<year>[_<batch>].json``, each one JSON array of records.

    Rows come out as the raw films table: ``src_file`` is the file name, ``src_pos`` the
    position in its array, ``extract_year`` the year in the name and ``landed_at`` the
    file's write time. Each file is read whole, so a file must fit one task; files are
    one extraction batch, which the listing's page cap bounds.
    """
    raw = spark.read.text(paths, wholetext=True).select(
        "value",
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    rows = raw.select(
        "src_file",
        "landed_at",
        F.regexp_extract("src_file", r"^films_([0-9]{4})", 1).cast("int").alias("extract_year"),
        F.posexplode(F.from_json("value", T.ArrayType(FILM_RECORD))).alias("src_pos", "r"),
    )
    return rows.select(
        "src_file",
        F.col("src_pos").cast("int").alias("src_pos"),
        "extract_year",
        "landed_at",
        *[F.col("r")[c].alias(c) for c in RECORD_COLUMNS],
    ).select(*[F.col(f.name).cast(f.dataType) for f in RAW_FILMS.fields])


def read_genres(spark: SparkSession, landing: str) -> DataFrame:
    raw = spark.read.text(f"{landing}/genres", wholetext=True)
    item = T.ArrayType(T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]))
    return raw.select(F.explode(F.from_json("value", item)).alias("g")).select(
        F.col("g.id").alias("genre_id"), F.col("g.name").alias("name")
    ).select(*[F.col(f.name).cast(f.dataType) for f in GENRE_LOOKUP.fields])


def landed_years(spark: SparkSession, landing: str) -> DataFrame:
    """Years with a landed file, empty arrays included; none if nothing has landed yet."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("extract_year", T.IntegerType())])
    try:
        raw = spark.read.schema(schema).text(f"{landing}/films", wholetext=True)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(F.col("id").cast("int").alias("extract_year"))
    return raw.select("extract_year").distinct()
