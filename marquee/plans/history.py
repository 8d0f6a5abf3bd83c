"""The history of films' figures: every recorded extraction run replayed in turn.

The store keeps only the latest figures of a film. This job lands the runs one after the
other and keeps what each of them said, as dated versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import cleaning, drift, history as versions
from marquee.plans.extract import extract_rows, fetched_years, merged_candidates, require_complete
from marquee.rules import DEFAULT_RULES, FilmRules
from marquee.schemas import FILM_RECORD
from marquee.session import durable, new_run_dir
from marquee.sources import landing as landing_io
from marquee.sources import recorded
from marquee.sources.tables import TableFolder


class RunHistory:
    """Recorded runs in the order in which they started.

    ``recordings`` are pairs of listing pages and detail responses; a run is one ``run_id`` of
    one pair. A run that cannot be read whole fails the replay before anything is landed.
    ``select`` takes the rows of a run from its candidates: those to land, or all found ones.
    """

    def __init__(
        self,
        recordings: list[tuple[DataFrame, DataFrame]],
        rules: FilmRules = DEFAULT_RULES,
        select: Callable[[DataFrame], DataFrame] = extract_rows,
    ):
        self.rules = rules
        runs, rows, years = [], [], []
        for source, (listing, details) in enumerate(recordings):
            merged = merged_candidates(listing, details, rules)
            require_complete(listing, merged, rules=rules)
            of = F.lit(source).alias("source")
            runs.append(listing.groupBy("run_id").agg(F.min("requested_at").alias("started_at")).select(of, "*"))
            rows.append(select(merged).select(of, "*"))
            years.append(fetched_years(listing).select(of, "*"))
        # One row per run.
        started = Window.orderBy("started_at", "run_id", "source")
        self.runs = _union(runs).withColumn("run_no", F.row_number().over(started))
        self.runs = durable(self.runs, "runs")
        self.rows = durable(_union(rows).join(F.broadcast(self.runs), ["source", "run_id"]), "extracted")
        self.years = _union(years).join(F.broadcast(self.runs), ["source", "run_id"])

    def land(self, landing: str) -> None:
        """Land each run's fetched years, replacing what earlier runs landed for those years."""
        for run in self.runs.orderBy("run_no").collect():
            this = F.col("run_no") == run.run_no
            landing_io.write_years(self.rows.where(this), self.years.where(this).select("run_id", "extract_year"), landing)

    def films(self) -> DataFrame:
        """The films that each run keeps after cleaning, with ``run_no`` and ``started_at``."""
        measures = [f.name if f.dataType.simpleString() != "string" else F.col(f.name).cast("string").alias(f.name) for f in FILM_RECORD]
        raw = self.rows.select(F.format_string("films_%d.json", "extract_year").alias("src_file"), "src_pos", "run_no", *measures)
        candidates = cleaning.film_candidates(raw, self.rules, ("run_no",))
        kept = cleaning.clean_from_candidates(candidates, self.rules, ("run_no",))
        return kept.join(F.broadcast(self.runs.select("run_no", "started_at")), "run_no")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def recordings(spark: SparkSession, root: str) -> list[tuple[DataFrame, DataFrame]]:
    """The first and the later recorded responses of a folder."""
    t = TableFolder(spark, root)
    return [
        (t.read("listing_pages"), t.read("detail_responses")),
        (t.read("later_listing_pages"), t.read("later_detail_responses")),
    ]


def run_film_history(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Replay all recorded runs into ``landing`` and return the versions of every film's figures.

    The history is written as a Parquet table and read back.
    """
    history = RunHistory(recordings(spark, root))
    history.land(landing or new_run_dir(spark, "landing"))
    return durable(versions.film_versions(history.films()), "film-history")


def revenue_maturity(spark: SparkSession, root: str) -> DataFrame:
    """How much revenue still grows after release, by film age."""
    return versions.revenue_maturity(RunHistory(recordings(spark, root)).films())


def run_drift(spark: SparkSession, root: str, profiles: str | None = None) -> DataFrame:
    """Compare each run's figures, as extracted, with those of the run before it.

    The runs' profiles are kept in ``profiles``, a new folder, as a Parquet table.
    """
    history = RunHistory(recordings(spark, root), select=recorded.found)
    path = profiles or new_run_dir(spark, "run-profiles")
    drift.run_profiles(history.rows, history.runs, history.rules).write.parquet(path)
    return drift.run_drift(spark.read.parquet(path))
