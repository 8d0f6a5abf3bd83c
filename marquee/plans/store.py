"""Jobs over the store: merges of a cleaned batch, constraint checks, deletes and reports.

The store in the table folder (``stored_films``, ``stored_genres``, ``stored_film_genres``)
is the state an earlier load left. Merging jobs write their new snapshots under a fresh
store folder beneath ``spark.checkpoint.dir`` and return the snapshot read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import reports
from marquee.operators import store as ops
from marquee.plans.films import FilmBatch
from marquee.session import durable, fail_if_any, literal_rows, new_run_dir
from marquee.sources.catalog import StoreCatalog
from marquee.sources.csv import write_ordered_csv
from marquee.sources.store import SnapshotStore, new_version
from marquee.sources.tables import TableFolder

# Load time used when a job is run without one.
DEFAULT_RUN_TS = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def open_store(spark: SparkSession, root: str, store_root: str | None = None) -> SnapshotStore:
    """A snapshot store whose first state is the folder's stored tables."""
    t = TableFolder(spark, root)
    base = {
        "films": t.stored_films(),
        "genres": t.stored_genres(),
        "film_genres": t.stored_film_genres(),
    }
    return SnapshotStore(spark, store_root or new_run_dir(spark, "store"), base)


class StoreMerge:
    """One batch merged into the store: keys, films, genres and links, built lazily."""

    def __init__(self, batch: FilmBatch, store: SnapshotStore, run_ts=DEFAULT_RUN_TS):
        self.batch = batch
        self.store = store
        self.run_ts = run_ts
        self.stored_films = store.read("films")
        self.stored_genres = store.read("genres")
        self.stored_links = store.read("film_genres")
        self.cast = ops.storage_cast(batch.films)
        self._keys = None

    @property
    def keys(self) -> DataFrame:
        """Surrogate ids of the batch, written once on first use."""
        if self._keys is None:
            self._keys = durable(ops.surrogate_keys(self.batch.films, self.stored_films), "keys")
        return self._keys

    def films(self) -> DataFrame:
        return ops.upsert_films(self.stored_films, self.cast, self.keys, self.run_ts)

    def genres(self) -> DataFrame:
        return ops.upsert_genres(self.stored_genres, self.batch.genres)

    def links(self) -> DataFrame:
        return ops.insert_links(self.stored_links, ops.batch_links(self.batch.pruned, self.keys))

    def write(self, films: bool = True, genres: bool = True, links: bool = True) -> dict[str, DataFrame]:
        """Write the requested new snapshots, check them together, then publish them.

        Merged genre names and the batch's genre references are checked before anything
        is written. The declared constraints are then checked on the written snapshots;
        nothing is published when any fails, and the unpublished version folders are
        never read.
        """
        version = new_version()
        merged_genres = self.genres() if genres else self.stored_genres
        if genres:
            fail_if_any(merged_genres.groupBy("name").count().filter("count > 1").select("name"),
                        "merged genres would hold a name twice")
        if links:
            fresh = ops.batch_links(self.batch.pruned, self.keys)
            fail_if_any(ops.unknown_genre_links(fresh, merged_genres),
                        "batch links name genres the store lacks")
        out = {}
        if genres:
            out["genres"] = self.store.write_version("genres", merged_genres, version)
        if films:
            out["films"] = self.store.write_version("films", self.films(), version)
        if links:
            out["film_genres"] = self.store.write_version("film_genres", self.links(), version)
        ops.require_constraints(
            out.get("films", self.stored_films),
            out.get("genres", self.stored_genres),
            out.get("film_genres", self.stored_links),
            tuple(out),
        )
        self.store.publish({name: version for name in out})
        return out


def _store_tables(spark: SparkSession, root: str):
    t = TableFolder(spark, root)
    return t.stored_films(), t.stored_genres(), t.stored_film_genres()


def _merge(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS, films: bool = True,
           links: bool = True) -> StoreMerge:
    batch = FilmBatch.from_folder(spark, root)
    if films or links:
        batch.materialize(links=links)
    return StoreMerge(batch, open_store(spark, root), run_ts)


def create_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Create the store's tables and view in the catalog, fill them, and create them again.

    Returns what the catalog then shows of each object. Without ``database`` a new one is made;
    in an existing one, the stored rows are added to tables that are still empty.
    """
    catalog = StoreCatalog(spark, database or f"film_store_{uuid.uuid4().hex[:12]}")
    catalog.create()
    for name, rows in zip(("films", "genres", "film_genres"), _store_tables(spark, root)):
        if catalog.table(name).isEmpty():
            catalog.add(name, rows)
    catalog.create()
    schema = "object_name string, kind string, column_names array<string>, row_count bigint"
    return literal_rows(spark, schema, catalog.objects())


def storage_cast(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned films in the store's column types."""
    return ops.storage_cast(FilmBatch.from_folder(spark, root).films)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate ids for the cleaned batch: stored ids kept, new ones in arrival order."""
    batch = FilmBatch.from_folder(spark, root)
    return ops.surrogate_keys(batch.films, TableFolder(spark, root).stored_films())


def upsert_films(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The films table after upserting the cleaned batch, written as a new snapshot."""
    return _merge(spark, root, run_ts, links=False).write(genres=False, links=False)["films"]


def upsert_genres(spark: SparkSession, root: str) -> DataFrame:
    """The genres table after merging the served lookup, written as a new snapshot."""
    return _merge(spark, root, films=False, links=False).write(films=False, links=False)["genres"]


def insert_links(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The link table after adding the batch's links.

    New links point at films the same merge adds, so films, genres and links are
    published together as one snapshot.
    """
    return _merge(spark, root, run_ts).write()["film_genres"]


def enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    """The stored snapshot's violations per declared constraint."""
    return ops.constraint_violations(*_store_tables(spark, root))


def delete_film_cascade(spark: SparkSession, root: str, tmdb_ids=(1000777,)) -> DataFrame:
    """Delete films by natural key with their links; returns the remaining links."""
    store = open_store(spark, root)
    ids = literal_rows(spark, "tmdb_id bigint", [(int(i),) for i in tmdb_ids])
    films, links = ops.delete_films(store.read("films"), store.read("film_genres"), ids)
    version = new_version()
    store.write_version("films", films, version)
    kept = store.write_version("film_genres", links, version)
    store.publish({"films": version, "film_genres": version})
    return kept


def delete_genre_restrict(spark: SparkSession, root: str, genre_ids=None) -> DataFrame:
    """Delete genres unless a link references one; by default the genres no link uses."""
    store = open_store(spark, root)
    genres, links = store.read("genres"), store.read("film_genres")
    if genre_ids is None:
        ids = genres.join(links.select("genre_id"), "genre_id", "left_anti").select("genre_id")
    else:
        ids = literal_rows(spark, "genre_id int", [(int(i),) for i in genre_ids])
    kept = ops.delete_genres(genres, links, ids)
    version = new_version()
    out = store.write_version("genres", kept, version)
    store.publish({"genres": version})
    return out


def film_changes(spark: SparkSession, root: str) -> DataFrame:
    """Preview of an upsert: new, changed, unchanged and store-only films."""
    batch = FilmBatch.from_folder(spark, root)
    return ops.film_changes(ops.storage_cast(batch.films), TableFolder(spark, root).stored_films())


def stale_genre_links(spark: SparkSession, root: str) -> DataFrame:
    """Stored links of batch films that the newest landing no longer assigns."""
    batch = FilmBatch.from_folder(spark, root)
    films, _, links = _store_tables(spark, root)
    return ops.stale_links(films, links, batch.films, batch.pruned)


def missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned films the store does not hold yet."""
    batch = FilmBatch.from_folder(spark, root)
    return ops.missing_keys(batch.films, TableFolder(spark, root).stored_films())


def reconcile_load(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Batch against the store after the films upsert."""
    merge = _merge(spark, root, run_ts, links=False)
    return ops.reconcile_load(merge.batch.films, merge.films())


def films_view(spark: SparkSession, root: str) -> DataFrame:
    """The store's enriched view."""
    films, genres, links = _store_tables(spark, root)
    return reports.films_view(films, links, genres)


def top_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-grossing stored films."""
    return reports.top_revenue(TableFolder(spark, root).stored_films())


def top_revenue_by_year(spark: SparkSession, root: str, years=(2025, 2026)) -> DataFrame:
    """The ten highest-grossing stored films of each requested year."""
    return reports.top_revenue_by_year(TableFolder(spark, root).stored_films(), years)


def loved_but_lost(spark: SparkSession, root: str) -> DataFrame:
    """The five best-rated stored films that lost money."""
    return reports.loved_but_lost(TableFolder(spark, root).stored_films())


def films_per_language(spark: SparkSession, root: str) -> DataFrame:
    """The eight languages with the most stored films."""
    return reports.films_per_language(TableFolder(spark, root).stored_films())


def films_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Stored films per release year."""
    return reports.films_per_year(TableFolder(spark, root).stored_films())


def release_date_profile(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Films and revenue range per release date of one year."""
    return reports.release_date_profile(TableFolder(spark, root).stored_films(), year)


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the stored films."""
    return reports.dataset_profile(TableFolder(spark, root).stored_films())


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three store tables and links per film."""
    films, genres, links = _store_tables(spark, root)
    return reports.table_counts(spark, films, genres, links)


def genre_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Films per stored genre as the left-join report counts them, beside true link counts."""
    _, genres, links = _store_tables(spark, root)
    return reports.genre_coverage(genres, links)


def roi_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """The ten genres with the highest mean unrounded return multiple."""
    films, genres, links = _store_tables(spark, root)
    return reports.roi_by_genre(films, links, genres)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored films breaking any value check."""
    return reports.constraint_audit(TableFolder(spark, root).stored_films())


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """The films table's columns and types in declared order."""
    return reports.describe_columns(spark, spark.read.parquet(TableFolder(spark, root).path("stored_films")))


def ordered_export(spark: SparkSession, root: str) -> DataFrame:
    """The whole view in release-year and title order, also written as CSV."""
    films, genres, links = _store_tables(spark, root)
    numbered = durable(reports.ordered_export(reports.films_view(films, links, genres)))
    write_ordered_csv(numbered, new_run_dir(spark, "ordered-export"), "row_no")
    return numbered

