"""Jobs over the landing: cleaning, links, metrics, the genre-by-decade summary and kin.

Each function takes ``(spark, root)`` and reads the tables it needs from ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, confidence, links, loader, metrics, summary, trends
from marquee.operators import links as links_ops
from marquee.session import durable, new_run_dir
from marquee.sources.csv import read_csv_lines, write_csv
from marquee.sources.tables import TableFolder


class FilmBatch:
    """The cleaned batch of one landing and the frames derived from it, built lazily.

    The per-film aggregation behind cleaning is shared by the cleaned films, the cleaning
    report and the audit trail; callers that run several actions persist it once.
    """

    def __init__(self, raw: DataFrame, genres: DataFrame):
        self.raw = raw
        self.genres = genres
        self.candidates = cleaning.film_candidates(raw)
        self.films = cleaning.clean_from_candidates(self.candidates)
        self.links = links.explode_links(raw)
        self.pruned = links.prune_links(self.links, self.films)

    def materialize(self, links: bool = True) -> "FilmBatch":
        """Write the cleaned films (and the pruned links) once to the shared checkpoint folder.

        Jobs that run several actions over the batch (merges, checks, exports) read the
        written copy instead of recomputing the cleaning plan for each action.
        """
        self.films = durable(self.films, "films")
        self.pruned = links_ops.prune_links(self.links, self.films)
        if links:
            self.pruned = durable(self.pruned, "pruned")
        return self

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "FilmBatch":
        t = TableFolder(spark, root)
        return cls(t.raw_films(), t.genre_lookup())

    def report(self) -> DataFrame:
        return cleaning.cleaning_report(self.candidates)

    def rejected(self) -> DataFrame:
        return cleaning.rejected_rows(self.raw, self.candidates)

    def enriched(self) -> DataFrame:
        return metrics.enriched_films(self.films, self.pruned, self.genres)

    def fanout(self, enriched: DataFrame | None = None) -> DataFrame:
        """Film-genre rows with the film's metrics.

        Without an enriched frame the metrics come straight from the cleaned films, so
        the per-film genre names (not needed here) are never aggregated.
        """
        source = enriched if enriched is not None else metrics.with_metrics(self.films)
        return metrics.film_genre_fanout(source, self.pruned, self.genres)

    def summary(self, enriched: DataFrame | None = None) -> DataFrame:
        return summary.genre_decade_summary(self.fanout(enriched))


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return TableFolder(spark, root).raw_films()


def flatten_films(spark: SparkSession, root: str) -> DataFrame:
    """Landed records projected onto the film columns, measures still text."""
    return cleaning.flatten_films(_raw(spark, root))


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Landed records with typed measures and parsed release dates."""
    return cleaning.typed_films(_raw(spark, root))


def drop_null_required(spark: SparkSession, root: str) -> DataFrame:
    """Typed records that hold every required field."""
    return cleaning.drop_null_required(cleaning.typed_films(_raw(spark, root)))


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    """The first complete record per film in source order."""
    batch = FilmBatch.from_folder(spark, root)
    return batch.candidates.filter(F.col("n_complete") > 0).select(*cleaning.TYPED_COLUMNS)


def clean_films(spark: SparkSession, root: str) -> DataFrame:
    """One valid row per surviving film after the ordered cleaning rules."""
    return FilmBatch.from_folder(spark, root).films


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and out of each of the eight cleaning stages."""
    return FilmBatch.from_folder(spark, root).report()


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row cleaning removes, with its stage, written to a quarantine table."""
    batch = FilmBatch.from_folder(spark, root)
    path = new_run_dir(spark, "quarantine")
    batch.rejected().write.parquet(path)
    return spark.read.parquet(path)


def explode_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct film-genre links of every landed record."""
    return links.explode_links(_raw(spark, root))


def prune_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of films that survived cleaning."""
    return FilmBatch.from_folder(spark, root).pruned


def derive_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Profit, return multiple, margin, tier, performance and decade per cleaned film."""
    return metrics.derive_metrics(FilmBatch.from_folder(spark, root).films)


def enriched_films(spark: SparkSession, root: str) -> DataFrame:
    """One analysis-ready row per cleaned film, also written as the enriched CSV export."""
    enriched = durable(FilmBatch.from_folder(spark, root).enriched())
    write_csv(enriched, new_run_dir(spark, "enriched-csv"))
    return enriched


def film_genre_fanout(spark: SparkSession, root: str) -> DataFrame:
    """One row per cleaned film and each of its known genres."""
    return FilmBatch.from_folder(spark, root).fanout()


def genre_decade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rating against return by genre and decade, also written as the summary CSV."""
    # One row per genre and decade: small enough to keep in memory for the export.
    result = FilmBatch.from_folder(spark, root).summary().persist()
    write_csv(result, new_run_dir(spark, "summary-csv"))
    return result


def summary_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The genre-by-decade summary written as CSV and read back line by line."""
    result = FilmBatch.from_folder(spark, root).summary()
    path = write_csv(result, new_run_dir(spark, "summary-csv"))
    return read_csv_lines(spark, path, ",".join(result.columns))


def orphan_links(spark: SparkSession, root: str) -> DataFrame:
    """Links to no cleaned film, and links to a genre the lookup lacks."""
    batch = FilmBatch.from_folder(spark, root)
    return links.orphan_links(batch.links, batch.films, batch.genres)


def tier_performance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned films by budget tier and performance, with mean rating and share."""
    return summary.tier_performance_matrix(FilmBatch.from_folder(spark, root).enriched())


def approx_genre_decade_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary with sketch-based distinct counts and medians."""
    return summary.approx_genre_decade_summary(FilmBatch.from_folder(spark, root).fanout())


def rating_roi_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of rating and return multiple per genre and decade."""
    return summary.rating_roi_correlation(FilmBatch.from_folder(spark, root).fanout())


def rating_roi_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of rating on log return multiple per genre."""
    batch = FilmBatch.from_folder(spark, root)
    fan = batch.fanout().join(
        batch.films.select(
            "tmdb_id", F.try_divide(F.col("revenue").cast("double"), F.col("budget").cast("double")).alias("ratio")
        ),
        "tmdb_id",
    )
    return summary.rating_roi_fit(fan)


def genre_gap_trend(spark: SparkSession, root: str) -> DataFrame:
    """Which genres rate better or worse than they earn, and how that changes by decade."""
    batch = FilmBatch.from_folder(spark, root).materialize()
    return trends.genre_gap_trend(metrics.with_metrics(batch.films), batch.pruned, batch.genres)


def catalogue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Films, money and ratings for every combination of genre, decade and language."""
    batch = FilmBatch.from_folder(spark, root).materialize()
    return trends.catalogue_cube(metrics.with_metrics(batch.films), batch.pruned, batch.genres)


def summary_confidence(spark: SparkSession, root: str) -> DataFrame:
    """How far the mean and median return of each genre and decade can be trusted."""
    return confidence.summary_confidence(FilmBatch.from_folder(spark, root).fanout())


def approx_distinct_films(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Rows and an estimate of distinct films per extraction year."""
    raw = _raw(spark, root)
    return raw.groupBy("extract_year").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_films"),
    )


def conflicting_copies(spark: SparkSession, root: str) -> DataFrame:
    """Films landed more than once, and how far their copies disagree."""
    return loader.conflicting_copies(_raw(spark, root))


def loader_projection(spark: SparkSession, root: str) -> DataFrame:
    """Landed records as the direct loader projects them, with a validity flag."""
    return loader.loader_projection(_raw(spark, root))


def dedup_last(spark: SparkSession, root: str) -> DataFrame:
    """The last landed copy per film, as sequential upserts leave it."""
    return loader.dedup_last(loader.loader_projection(_raw(spark, root)))


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: records and genre links the direct loader attempts."""
    return loader.load_counts(_raw(spark, root))

