"""The batch jobs: full load, export-only, refresh, direct load and year-by-year load.

The full job reads the landing with a declared schema, cleans it, gates on quality
before any write, merges the store as new snapshots, reconciles, and exports the
enriched films and the genre-by-decade summary as CSV. Frames read by several actions
are written once to the shared checkpoint folder.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import cleaning, links, loader, quality, reports
from marquee.operators import store as store_ops
from marquee.plans.extract import Extraction
from marquee.plans.films import FilmBatch
from marquee.plans.store import DEFAULT_RUN_TS, StoreMerge, open_store
from marquee.session import JobFailure, durable, fail_if_any, literal_rows, new_run_dir
from marquee.sources import landing as landing_io
from marquee.sources.csv import write_csv, write_ordered_csv
from marquee.sources.store import SnapshotStore, new_version
from marquee.sources.tables import TableFolder

log = logging.getLogger(__name__)

STAGES_SCHEMA = "extracted bigint, cleaned bigint, loaded bigint, exported bigint, status string"
REPORT_SCHEMA = "stage string, rows_in bigint, rows_out bigint, dropped bigint, reason string"


class BatchJob:
    """One run of the full batch job over a landing and a store."""

    def __init__(self, spark: SparkSession, raw: DataFrame, genres: DataFrame,
                 store: SnapshotStore | None, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None):
        self.spark = spark
        self.raw = raw
        self.genres = genres
        self.store = store
        self.run_ts = run_ts
        self.out = out_dir or new_run_dir(spark, "batch")
        self.batch = FilmBatch(raw, genres)
        self.stages = None

    def _report(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.out}/reports/{name}")

    def run(self) -> dict[str, DataFrame]:
        spark, batch = self.spark, self.batch
        batch.candidates = durable(batch.candidates, "candidates")
        batch.films = cleaning.clean_from_candidates(batch.candidates)
        batch.pruned = durable(links.prune_links(batch.links, batch.films), "pruned")
        gate = quality.enforce_quality(spark, quality.quality_checks(batch.films, batch.pruned, batch.genres))
        report = batch.report().collect()
        self._report("cleaning_report", literal_rows(spark, REPORT_SCHEMA, [tuple(r) for r in report]))
        self._report("quality_gate", gate)
        extracted = report[0].rows_in
        cleaned = report[-1].rows_out

        loaded = None
        if self.store is not None:
            merge = StoreMerge(batch, self.store, self.run_ts)
            try:
                written = merge.write()
            except (JobFailure, PySparkException, Py4JError) as exc:
                log.warning("store not written: %s", exc)
                written = None
            if written is not None:
                rec = store_ops.reconcile_load(batch.films, written["films"])
                self._report("reconcile_load", rec)
                row = rec.collect()[0]
                if row.status == "FAIL":
                    raise JobFailure(f"store misses {row.missing} batch films, e.g. {row.sample}")
                if row.status == "WARN":
                    log.warning("store holds %s films beyond the batch", row.extra)
                loaded = cleaned

        enriched = durable(batch.enriched())
        # One row per genre and decade: small enough to keep in memory for the export.
        summary = batch.summary(enriched).persist()
        written = Observation("export")
        write_csv(enriched.observe(written, F.count("*").alias("rows")), f"{self.out}/exports/films_enriched")
        write_csv(summary, f"{self.out}/exports/genre_decade_summary")
        exported = written.get["rows"]
        status = "PASS" if exported == cleaned else "FAIL"
        self.stages = literal_rows(spark, STAGES_SCHEMA, [(extracted, cleaned, loaded, exported, status)])
        self._report("stages", self.stages)
        if status == "FAIL":
            raise JobFailure(f"exported {exported} enriched rows for {cleaned} cleaned films")
        return {"enriched": enriched, "summary": summary, "stages": self.stages, "gate": gate}


def _job(spark: SparkSession, root: str, with_store: bool, run_ts=DEFAULT_RUN_TS) -> BatchJob:
    t = TableFolder(spark, root)
    store = open_store(spark, root) if with_store else None
    return BatchJob(spark, t.raw_films(), t.genre_lookup(), store, run_ts)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The eight post-cleaning checks; fails once when any check fails."""
    batch = FilmBatch.from_folder(spark, root).materialize()
    return quality.enforce_quality(spark, quality.quality_checks(batch.films, batch.pruned, batch.genres))


def run_etl(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The full batch job; returns the genre-by-decade summary it exported."""
    return _job(spark, root, True, run_ts).run()["summary"]


def run_etl_csv_only(spark: SparkSession, root: str) -> DataFrame:
    """The batch job without the store; returns the enriched films it exported."""
    return _job(spark, root, False).run()["enriched"]


def reconcile_stages(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Row counts at each stage of the full batch job."""
    return _job(spark, root, True, run_ts).run()["stages"]


def run_etl_refresh(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Replay every year from recorded responses into a fresh landing, then run the batch."""
    ex = Extraction(spark, root)
    ex.run(force=True)
    raw = landing_io.read_films(spark, ex.landing)
    genres = landing_io.read_genres(spark, ex.landing)
    job = BatchJob(spark, raw, genres, open_store(spark, root), run_ts)
    return job.run()["summary"]


def _loader_cast(rows: DataFrame) -> DataFrame:
    return rows.select(
        "tmdb_id", "imdb_id", "title", "release_date", "release_year", "budget", "revenue",
        store_ops.strict_cast(F.col("runtime"), "int", "runtime").alias("runtime"),
        store_ops.strict_cast(F.col("vote_count"), "int", "vote_count").alias("vote_count"),
        store_ops.strict_cast(F.col("vote_average"), "decimal(4,2)", "vote_average").alias("vote_average"),
        store_ops.strict_cast(F.col("popularity"), "decimal(10,3)", "popularity").alias("popularity"),
        "original_language", "src_file", "src_pos",
    )


def run_direct_load(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load every landed record straight into the store, the last copy of a film winning.

    Every landed row is validated first; one invalid row fails the job before any write.
    """
    t = TableFolder(spark, root)
    raw = t.read("extracted_films")
    rows = loader.loader_projection(raw)
    fail_if_any(rows.filter(~F.col("valid")).select("src_file", "src_pos", "tmdb_id"),
                "landed rows break the store's checks")
    store = open_store(spark, root)
    stored_films, stored_genres, stored_links = store.read("films"), store.read("genres"), store.read("film_genres")
    last = durable(_loader_cast(loader.last_copies(rows)))
    keys = durable(store_ops.surrogate_keys(last, stored_films))
    films = store_ops.upsert_films(stored_films, last.drop("src_file", "src_pos"), keys, run_ts)
    genres = store_ops.upsert_genres(stored_genres, t.genre_lookup())
    new_links = store_ops.batch_links(links.explode_links(raw), keys)
    version = new_version()
    g = store.write_version("genres", genres, version)
    f = store.write_version("films", films, version)
    ln = store.write_version("film_genres", store_ops.insert_links(stored_links, new_links), version)
    store_ops.require_constraints(f, g, ln)
    store.publish({"genres": version, "films": version, "film_genres": version})
    out = new_run_dir(spark, "direct-load")
    reports.table_counts(spark, f, g, ln).write.parquet(f"{out}/reports/table_counts")
    write_ordered_csv(reports.ordered_export(reports.films_view(f, ln, g)), f"{out}/exports/films_view", "row_no")
    return f


def year_by_year_films(raw: DataFrame, stored: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The films table after loading each extraction year of ``raw`` as its own batch.

    Equivalent to upserting the years one after another (year i at ``run_ts + i``
    seconds), computed in one pass: each film takes the attributes of the last year that
    kept it, ``created_at`` of the first, and new films are numbered by first year, then
    source order. Cleaning groups by (year, film), so each year is deduplicated on its own.
    """
    idx = raw.select("extract_year").distinct().select(
        "extract_year", (F.dense_rank().over(Window.orderBy("extract_year")) - 1).alias("_i")
    )
    cands = cleaning.film_candidates(raw, batch_keys=("extract_year",))
    per_year = cleaning.clean_from_candidates(cands, batch_keys=("extract_year",))
    cast = store_ops.storage_cast(per_year, keep=("extract_year", "src_file", "src_pos"))
    # One row per extraction year: bounded by the rules' year range.
    timed = cast.join(F.broadcast(idx), "extract_year")
    attrs = [c for c in store_ops.CAST_COLUMNS if c != "tmdb_id"]
    per_film = timed.groupBy("tmdb_id").agg(
        F.max(F.struct("_i", *attrs)).alias("_last"),
        F.min(F.struct("_i", "src_file", "src_pos")).alias("_first"),
    )
    start = F.lit(run_ts).cast("timestamp")
    batch = durable(per_film.select(
        "tmdb_id",
        *[F.col("_last")[a].alias(a) for a in attrs],
        F.col("_first._i").alias("_first_i"),
        F.col("_first.src_file").alias("src_file"),
        F.col("_first.src_pos").alias("src_pos"),
        (start + F.make_interval(secs=F.col("_last._i"))).alias("_updated_at"),
        (start + F.make_interval(secs=F.col("_first._i"))).alias("_created_at"),
    ), "year-batches")
    keys = store_ops.surrogate_keys(batch, stored, bucket=("_first_i", "src_file"), within="src_pos")
    return store_ops.upsert_films_timed(stored, batch, keys)


def sequential_year_load(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The films table after loading the landing one extraction year at a time."""
    t = TableFolder(spark, root)
    return year_by_year_films(t.raw_films(), t.stored_films(), run_ts)
