"""What a series of extraction runs tells about films: dated versions of their figures, and growth with age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.summary import exact_median

FIGURES = ["budget", "revenue", "vote_count", "vote_average"]


def film_versions(films: DataFrame) -> DataFrame:
    """One row per film and longest series of consecutive runs with equal figures.

    ``films`` has a row for each film that a run keeps: ``tmdb_id``, ``run_no`` (the order of the runs),
    ``started_at`` and the figures. Nulls equal each other. A run without the film neither ends
    nor changes a version; figures that return to earlier values start a new one. Windows span
    one film's runs.
    """
    by_run = Window.partitionBy("tmdb_id").orderBy("run_no")
    figures = F.struct(*FIGURES)
    same = F.lag(figures).over(by_run).eqNullSafe(figures)
    marked = films.withColumn("_new", F.when(same, 0).otherwise(1))
    versioned = marked.withColumn("version", F.sum("_new").over(by_run).cast("int"))
    series = versioned.groupBy("tmdb_id", "version").agg(
        F.min("started_at").alias("valid_from"),
        *[F.first(c).alias(c) for c in FIGURES],
        F.count("*").cast("int").alias("runs"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("tmdb_id").orderBy("version"))
    return series.select("tmdb_id", "version", "valid_from", following.alias("valid_to"), *FIGURES, "runs")


def revenue_maturity(films: DataFrame) -> DataFrame:
    """How revenue grows from one run to the film's next, by the film's age in years.

    ``films`` as for ``film_versions``, with ``release_year``. The age is that at the start of the earlier run, in
    UTC; it is negative before the release. Films without a release year are left out.
    """
    by_run = Window.partitionBy("tmdb_id").orderBy("run_no")
    started = F.year(F.to_utc_timestamp("started_at", F.current_timezone()))
    pairs = films.withColumn("later", F.lead("revenue").over(by_run)).where("later IS NOT NULL AND release_year IS NOT NULL")
    pairs = pairs.select(
        (started - F.col("release_year")).cast("int").alias("age"), "revenue", "later", (F.col("later") / F.col("revenue")).alias("ratio")
    )
    ages = pairs.groupBy("age").agg(
        F.count("*").alias("films"),
        F.count_if(F.col("later") > F.col("revenue")).alias("grown"),
        F.count_if(F.col("later") < F.col("revenue")).alias("shrunk"),
        F.sum("revenue").alias("revenue_before"),
        F.sum("later").alias("revenue_after"),
        (F.sum("later") / F.sum("revenue")).alias("growth"),
    )
    return ages.join(exact_median(pairs, ["age"], "ratio", "median_growth"), "age")
