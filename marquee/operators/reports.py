"""Reports over the store: the enriched view, top-k lists, profiles and counts.

Top-k reports sort with ``orderBy(...).limit(k)``, which Spark runs as a per-task top-k
followed by one small merge, so no task sorts the whole table. Ties are broken by the
surrogate key so every report is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.rounding import mean_half_up
from marquee.operators.links import MAX_BROADCAST_GENRES
from marquee.session import bounded_broadcast, durable, literal_rows

VIEW_COLUMNS = [
    "film_id",
    "tmdb_id",
    "imdb_id",
    "title",
    "release_date",
    "release_year",
    "budget",
    "revenue",
    "profit",
    "roi",
    "runtime",
    "vote_count",
    "vote_average",
    "popularity",
    "original_language",
    "genres",
]


def exact_roi(revenue: str = "revenue", budget: str = "budget"):
    """Unrounded revenue / budget in double; null unless budget > 0."""
    return F.when(F.col(budget) > 0, F.col(revenue).cast("double") / F.col(budget).cast("double"))


def films_view(films: DataFrame, links: DataFrame, genres: DataFrame) -> DataFrame:
    """Each stored film with profit, unrounded roi and the sorted names of all its genres.

    Stale links are included; links to genres missing from the store are ignored.
    Names are aggregated per film before the join, so the join stays one-to-one.
    """
    dim = bounded_broadcast(genres.select("genre_id", "name"), MAX_BROADCAST_GENRES)
    names = links.join(dim, "genre_id").groupBy("film_id").agg(
        F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("genres")
    )
    return (
        films.withColumn("profit", F.col("revenue") - F.col("budget"))
        .withColumn("roi", exact_roi())
        .join(names, "film_id", "left")
        .select(*VIEW_COLUMNS)
    )


def top_revenue(films: DataFrame, k: int = 5) -> DataFrame:
    return films.orderBy(F.col("revenue").desc(), F.col("film_id").asc()).limit(k).select(
        "film_id", "title", "release_year", "revenue", "vote_average"
    )


def top_revenue_by_year(films: DataFrame, years=(2025, 2026), k: int = 10) -> DataFrame:
    """Up to ``k`` highest-grossing films of each listed year, ranked 1..k."""
    w = Window.partitionBy("release_year").orderBy(F.col("revenue").desc(), F.col("film_id").asc())
    ranked = films.filter(F.col("release_year").isin(list(years))).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "release_year", F.col("rank").cast("int").alias("rank"), "film_id", "title", "release_date",
        "budget", "revenue", "vote_average", "vote_count",
    )


def loved_but_lost(films: DataFrame, k: int = 5, min_rating: str = "7.5") -> DataFrame:
    """Best-rated films that earned less than they cost, on the stored two-decimal rating."""
    return (
        films.filter((F.col("vote_average") >= F.lit(min_rating).cast("decimal(4,2)")) & (F.col("revenue") < F.col("budget")))
        .orderBy(F.col("vote_average").desc(), F.col("vote_count").desc(), F.col("film_id").asc())
        .limit(k)
        .select("film_id", "title", "release_year", "vote_average", "budget", "revenue",
                (F.col("revenue") - F.col("budget")).alias("profit"))
    )


def films_per_language(films: DataFrame, k: int = 8) -> DataFrame:
    return (
        films.groupBy("original_language").agg(F.count("*").alias("n"))
        .orderBy(F.col("n").desc(), F.col("original_language").asc_nulls_last())
        .limit(k)
    )


def films_per_year(films: DataFrame) -> DataFrame:
    return films.groupBy("release_year").agg(F.count("*").alias("n")).orderBy(
        F.col("release_year").asc_nulls_last()
    )


def release_date_profile(films: DataFrame, year: int = 2026) -> DataFrame:
    return (
        films.filter(F.col("release_year") == year)
        .groupBy("release_date")
        .agg(F.count("*").alias("n"), F.min("revenue").alias("min_revenue"), F.max("revenue").alias("max_revenue"))
        .orderBy("release_date")
    )


def dataset_profile(films: DataFrame) -> DataFrame:
    """One row: year range, exact money totals, rounded mean rating and runtime, languages.

    Means are rounded half away from zero from exact integer sums, so no binary fraction
    can move a tie.
    """
    rating_cents = (F.col("vote_average") * 100).cast("bigint")
    agg = films.agg(
        F.min("release_year").alias("min_year"),
        F.max("release_year").alias("max_year"),
        F.sum(F.col("budget").cast("decimal(38,0)")).alias("sum_budget"),
        F.sum(F.col("revenue").cast("decimal(38,0)")).alias("sum_revenue"),
        F.sum(rating_cents).alias("_rating_sum"),
        F.count("vote_average").alias("_rating_n"),
        F.sum(F.col("runtime").cast("bigint")).alias("_runtime_sum"),
        F.count("runtime").alias("_runtime_n"),
        F.count_distinct("original_language").alias("n_languages"),
    )
    return agg.select(
        "min_year",
        "max_year",
        F.col("sum_budget").cast("decimal(38,0)").alias("sum_budget"),
        F.col("sum_revenue").cast("decimal(38,0)").alias("sum_revenue"),
        (F.col("sum_revenue") - F.col("sum_budget")).cast("decimal(38,0)").alias("sum_profit"),
        (mean_half_up(F.col("_rating_sum"), F.col("_rating_n")).cast("decimal(20,0)") / 100)
        .cast("decimal(4,2)").alias("avg_rating"),
        mean_half_up(F.col("_runtime_sum"), F.col("_runtime_n")).alias("avg_runtime"),
        F.col("n_languages").cast("bigint").alias("n_languages"),
    )


def table_counts(spark: SparkSession, films: DataFrame, genres: DataFrame, links: DataFrame) -> DataFrame:
    n_f = films.select(F.count("*")).scalar()
    n_g = genres.select(F.count("*")).scalar()
    n_l = links.select(F.count("*")).scalar()
    return spark.range(1).select(
        n_f.alias("films"), n_g.alias("genres"), n_l.alias("film_genres"),
        F.when(n_f > 0, n_l / n_f).alias("links_per_film"),
    )


def genre_coverage(genres: DataFrame, links: DataFrame) -> DataFrame:
    """Films per stored genre as a left join counts them (an unused genre counts 1),
    beside the true number of links."""
    per = links.groupBy("genre_id").agg(F.count("*").alias("_links"))
    return (
        genres.join(per, "genre_id", "left")
        .select(
            "name",
            F.greatest(F.coalesce(F.col("_links"), F.lit(0)), F.lit(1)).cast("bigint").alias("n_films"),
            F.coalesce(F.col("_links"), F.lit(0)).cast("bigint").alias("n_links"),
        )
        .orderBy(F.col("n_films").desc(), F.col("name").asc())
    )


def roi_by_genre(films: DataFrame, links: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """Genres with the highest mean unrounded roi, rounded half away from zero to 2 dp."""
    dim = bounded_broadcast(genres.select("genre_id", F.col("name").alias("genre")), MAX_BROADCAST_GENRES)
    rows = films.select(
        "film_id", F.try_divide(F.col("revenue").cast("double"), F.col("budget").cast("double")).alias("r")
    )
    joined = links.join(dim, "genre_id").join(rows, "film_id")
    return (
        joined.groupBy("genre")
        .agg(F.round(F.avg("r"), 2).alias("avg_roi"), F.count("*").alias("n_films"))
        .orderBy(F.col("avg_roi").desc(), F.col("genre").asc())
        .limit(k)
    )


def constraint_audit(films: DataFrame) -> DataFrame:
    bad = (F.col("budget") <= 0) | (F.col("revenue") <= 0) | (F.col("vote_count") < 100)
    return films.agg(F.count_if(F.coalesce(bad, F.lit(False))).cast("bigint").alias("violations"))


def describe_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names and Spark type names of ``df`` in declared order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return literal_rows(spark, "ordinal int, column_name string, data_type string", rows)


ORDERED_EXPORT_COLUMNS = ["row_no", "film_id", "tmdb_id", "title", "release_year", "budget", "revenue", "profit", "roi", "genres"]


def ordered_export(view: DataFrame) -> DataFrame:
    """The whole view numbered by release year (nulls last), title, then film id.

    A range-partitioned sort puts consecutive rows in consecutive partitions; within a
    partition ``monotonically_increasing_id`` follows the sorted order. The sorted rows are
    written once, and both the partition offsets (one small row per partition) and the rows
    come from that copy, so they agree however the shuffle was split.
    """
    order = [F.col("release_year").asc_nulls_last(), F.col("title").asc(), F.col("film_id").asc()]
    tagged = (
        view.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = durable(tagged, "sorted-view")
    per_part = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_off") + local + 1).cast("bigint").alias("row_no"), *ORDERED_EXPORT_COLUMNS[1:]
    )
