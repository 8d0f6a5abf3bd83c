"""Extraction jobs: replay recorded catalogue responses into landed film records.

A run pages through each year's listing, resolves one detail response per candidate,
keeps candidates with a found detail and non-zero financials, and lands each finished
year as one JSON array. Years already landed are skipped unless a refresh is forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.rules import DEFAULT_RULES, FilmRules
from marquee.session import JobFailure, durable, fail_if_any, new_run_dir
from marquee.sources import landing as landing_io
from marquee.sources import recorded
from marquee.sources.tables import TableFolder

EXTRACT_COLUMNS = [
    "run_id",
    "extract_year",
    "src_pos",
    "id",
    "title",
    "original_title",
    "original_language",
    "release_date",
    "vote_count",
    "vote_average",
    "popularity",
    "genre_ids",
    "imdb_id",
    "budget",
    "revenue",
    "runtime",
    "genres",
]


def all_years(spark: SparkSession, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    lo, hi = rules.year_range
    return spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("extract_year"))


def years_to_fetch(spark: SparkSession, landed: DataFrame, force: bool = False,
                   rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Years that still need fetching: all when forced, else those with nothing landed."""
    years = all_years(spark, rules)
    if force:
        return years
    return years.join(landed.select("extract_year").distinct(), "extract_year", "left_anti")


def fetched_years(listing_pages: DataFrame) -> DataFrame:
    """``(run_id, extract_year)`` pairs whose run has a page 1 recorded."""
    return listing_pages.filter(F.col("page") == 1).select("run_id", "extract_year").distinct()


def merged_candidates(listing_pages: DataFrame, detail_responses: DataFrame,
                      rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Listing candidates joined to their resolved details, before validation."""
    cands = recorded.listing_candidates(listing_pages, rules)
    details = recorded.resolve_details(detail_responses, rules)
    return recorded.merge_detail(cands, details)


def require_complete(listing_pages: DataFrame, merged: DataFrame, years: DataFrame | None = None,
                     rules: FilmRules = DEFAULT_RULES) -> None:
    """Fail unless every fetched year (of ``years``) pages cleanly and every candidate
    has a resolved detail."""
    recorded.require_plan(recorded.listing_pages_read(listing_pages, rules), years)
    bad = recorded.unresolved(merged)
    if years is not None:
        bad = bad.join(years, ["run_id", "extract_year"], "left_semi")
    fail_if_any(bad.select("run_id", "extract_year", "id", "_detail"), "candidate without a usable detail")


def extract_rows(merged: DataFrame) -> DataFrame:
    """Kept records numbered from 0 per (run, year) in listing order.

    The window spans one year of one run, which the listing's page cap bounds.
    """
    kept = recorded.found(merged).filter(recorded.has_financials())
    w = Window.partitionBy("run_id", "extract_year").orderBy("page", "pos_in_page")
    return kept.withColumn("src_pos", (F.row_number().over(w) - 1).cast("int")).select(*EXTRACT_COLUMNS)


def yield_per_year(spark: SparkSession, listing_pages: DataFrame, merged: DataFrame,
                   rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Per run and year 2000..2026: fetched flag, candidates and kept records."""
    lo, hi = rules.year_range
    grid = listing_pages.select("run_id").distinct().select(
        "run_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("extract_year")
    )
    fetched = fetched_years(listing_pages).withColumn("fetched", F.lit(True))
    counts = merged.groupBy("run_id", "extract_year").agg(
        F.count("*").alias("candidates"),
        F.count_if((F.col("_detail") == "ok") & recorded.has_financials()).alias("kept"),
    )
    return grid.join(fetched, ["run_id", "extract_year"], "left").join(
        counts, ["run_id", "extract_year"], "left"
    ).select(
        "run_id",
        "extract_year",
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
    )


class Extraction:
    """One extraction run over the recorded responses of a folder."""

    def __init__(self, spark: SparkSession, root: str, rules: FilmRules = DEFAULT_RULES):
        t = TableFolder(spark, root)
        self.spark = spark
        self.rules = rules
        self.tables = t
        self.listing = t.listing_pages()
        self.details = t.detail_responses()
        self.merged = merged_candidates(self.listing, self.details, rules)

    def latest_run(self) -> int:
        row = self.listing.agg(F.max("run_id").alias("r")).collect()[0]
        if row.r is None:
            raise JobFailure("no recorded listing responses")
        return int(row.r)

    def run_years(self, run_id: int, landed: DataFrame, force: bool) -> DataFrame:
        """(run_id, extract_year) the run fetches: years to fetch with a recorded page 1."""
        wanted = years_to_fetch(self.spark, landed, force, self.rules)
        return fetched_years(self.listing).filter(F.col("run_id") == run_id).join(wanted, "extract_year")

    def run(self, run_id: int | None = None, force: bool = False, landed: DataFrame | None = None,
            landing: str | None = None) -> DataFrame:
        """Replay one run into the landing and return the kept records it landed.

        Years are validated first; years before the first failing one are landed, each on
        its own, and then the failure is raised. A rerun with the same ``landing`` folder
        resumes after them: every year that has a file there counts as landed.
        """
        run_id = self.latest_run() if run_id is None else run_id
        landed = self.tables.raw_films() if landed is None else landed
        landed = landed.select("extract_year")
        if landing is None:
            landing = new_run_dir(self.spark, "landing")
        else:
            landed = landed.union(landing_io.landed_years(self.spark, landing))
        years = self.run_years(run_id, landed, force).cache()
        plan = recorded.listing_pages_read(self.listing, self.rules).join(years, ["run_id", "extract_year"], "left_semi")
        unresolved = recorded.unresolved(self.merged).join(years, ["run_id", "extract_year"], "left_semi")
        failing = plan.filter(F.col("failure").isNotNull()).select("extract_year").unionByName(
            unresolved.select("extract_year")
        )
        first_bad = failing.agg(F.min("extract_year").alias("y")).collect()[0].y
        good_years = years if first_bad is None else years.filter(F.col("extract_year") < first_bad)
        rows = durable(extract_rows(self.merged.join(good_years, ["run_id", "extract_year"], "left_semi")), "extracted")
        landing_io.write_genres(self.tables.genre_lookup(), landing)
        for year in sorted(r.extract_year for r in good_years.select("extract_year").collect()):
            this = F.col("extract_year") == year
            landing_io.write_years(rows.where(this), good_years.where(this), landing)
        self.yields().join(good_years, ["run_id", "extract_year"], "left_semi").write.mode(
            "append"
        ).parquet(f"{landing}/_reports/extract_yield")
        self.landing = landing
        self.years = good_years
        if first_bad is not None:
            require_complete(self.listing, self.merged, years.filter(F.col("extract_year") == first_bad), self.rules)
            raise JobFailure(f"extraction stopped at year {first_bad}")
        return rows

    def yields(self) -> DataFrame:
        return yield_per_year(self.spark, self.listing, self.merged, self.rules)


def check_payload(spark: SparkSession, root: str) -> DataFrame:
    """Per recorded listing response: is it a JSON object holding ``results``?"""
    return recorded.check_payload(TableFolder(spark, root).listing_pages())


def paged_source(spark: SparkSession, root: str) -> DataFrame:
    """Candidate film records of every run's listing pages, in listing order."""
    return recorded.paged_source(TableFolder(spark, root).listing_pages())


def keyed_fetch(spark: SparkSession, root: str) -> DataFrame:
    """One resolved detail outcome per requested film and run."""
    return recorded.keyed_fetch(TableFolder(spark, root).detail_responses())


def merge_detail(spark: SparkSession, root: str) -> DataFrame:
    """Listing candidates with found details attached; fails on unresolved candidates."""
    ex = Extraction(spark, root)
    require_complete(ex.listing, ex.merged)
    return recorded.found(ex.merged)


def extract_yield(spark: SparkSession, root: str) -> DataFrame:
    """Candidates and kept records per run and year."""
    return Extraction(spark, root).yields()


def resume_extract(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Years that still need fetching given what the landing holds."""
    landed = TableFolder(spark, root).raw_films().select("extract_year")
    return years_to_fetch(spark, landed, force).orderBy("extract_year")


def run_extract(spark: SparkSession, root: str, run_id: int | None = None, force: bool = False,
                landing: str | None = None) -> DataFrame:
    """Replay the latest (or given) run for the years still missing.

    The years go to ``landing``, or to a fresh folder; give the same folder to resume.
    """
    return Extraction(spark, root).run(run_id, force, landing=landing)


def landing_write(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Land one run's kept records per fetched year and read the landing back."""
    ex = Extraction(spark, root)
    ex.run(run_id, force=True)
    films = landing_io.read_films(spark, ex.landing)
    counts = films.groupBy("extract_year").agg(F.count("*").alias("records"))
    years = landing_io.landed_years(spark, ex.landing)
    return years.join(counts, "extract_year", "left").select(
        "extract_year", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
    )
