"""Streaming cleaning, link collection, summary and store upsert for landed films."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, links, metrics, summary
from marquee.operators import store as store_ops
from marquee.rules import DEFAULT_RULES, FilmRules
from marquee.schemas import RAW_FILMS
from marquee.session import durable
from marquee.sources.store import SnapshotStore, new_version

CANDIDATE_COLUMNS = [*cleaning.TYPED_COLUMNS, "n_complete", "n_incomplete"]
# What the range rules, the cleaning report and the summary read of a film.
FIGURES = ["release_year", "budget", "revenue", "runtime", "vote_count", "vote_average"]


def landing_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed raw film rows as a stream of Parquet files, read with the declared schema.

    Files are taken in arrival order, ``files_per_trigger`` per micro-batch.
    """
    return (
        spark.readStream.schema(RAW_FILMS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def merged_states(parts: DataFrame, columns: list[str] = cleaning.TYPED_COLUMNS) -> DataFrame:
    """One row per film from the rows that several micro-batches wrote for it.

    The earliest of their first complete copies is the film's first, and their counts add up,
    so parts merge in any order and grouping (a map-side-combined aggregation). Only the given
    ``columns`` of the copy are carried along.
    """
    rest = [c for c in columns if c != "tmdb_id" and c not in cleaning.SOURCE_ORDER]
    copy = F.struct(*cleaning.SOURCE_ORDER, *rest)
    films = parts.groupBy("tmdb_id").agg(
        F.min(F.when(F.col("n_complete") > 0, copy)).alias("_w"),
        F.sum("n_complete").alias("n_complete"),
        F.sum("n_incomplete").alias("n_incomplete"),
    )
    return films.select("*", "_w.*").select("tmdb_id", *cleaning.SOURCE_ORDER, *rest, "n_complete", "n_incomplete")


class FilmStream:
    """Streaming state of a landing: per-film candidates and the distinct genre links.

    ``state_dir`` holds the checkpoint and what each micro-batch found; it must be a shared
    folder. Run ``start`` and wait for it (or ``drain``) to process what has landed.
    """

    def __init__(self, spark: SparkSession, state_dir: str, rules: FilmRules = DEFAULT_RULES,
                 compact_every: int = 8):
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.rules = rules
        self.compact_every = compact_every

    @property
    def candidates_path(self) -> str:
        return f"{self.dir}/film-parts"

    @property
    def links_path(self) -> str:
        return f"{self.dir}/link-parts"

    def start(self, stream: DataFrame, on_batch=None, available_now: bool = True, keep_report: bool = True):
        """Start the streaming query and return its handle.

        Each micro-batch is reduced to one row per film and its distinct links, and written.
        ``on_batch(spark, batch_id)`` runs after that, to keep downstream tables current. With
        ``keep_report`` the cleaning report is rewritten after every micro-batch.
        """

        def write_parts(batch: DataFrame, batch_id: int) -> None:
            # Overwriting the batch's own folders makes a replayed micro-batch idempotent.
            found = links.explode_links(batch)
            found.write.mode("overwrite").parquet(f"{self.links_path}/batch={batch_id}")
            parts = self._first_copies(batch)
            parts.write.mode("overwrite").parquet(f"{self.candidates_path}/batch={batch_id}")
            if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
                self.compact(batch_id)
            if keep_report:
                self.report().write.mode("overwrite").parquet(f"{self.dir}/report/batch={batch_id}")
            if on_batch is not None:
                on_batch(self.spark, batch_id)

        trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
        return (
            stream.writeStream.foreachBatch(write_parts)
            .option("checkpointLocation", f"{self.dir}/_checkpoints/parts")
            .trigger(**trigger)
            .start()
        )

    def _first_copies(self, batch: DataFrame) -> DataFrame:
        """Per film of a micro-batch: its first complete copy there and its counts of copies."""
        films = cleaning.film_candidates(batch.withColumn("_film", F.col("id")), self.rules, ("_film",))
        return films.withColumn("tmdb_id", F.col("_film")).select(*CANDIDATE_COLUMNS)

    def drain(self, stream: DataFrame, on_batch=None, keep_report: bool = True) -> None:
        """Process everything that has landed, then stop."""
        self.start(stream, on_batch, available_now=True, keep_report=keep_report).awaitTermination()

    def current_report(self) -> DataFrame:
        """The cleaning report as of the last finished micro-batch."""
        reports = self.spark.read.parquet(f"{self.dir}/report")
        last = reports.agg(F.max("batch")).scalar()
        return reports.filter(F.col("batch") == last).drop("batch")

    @property
    def compacted_path(self) -> str:
        return f"{self.dir}/compacted"

    def _latest_compaction(self, before: int | None = None) -> int | None:
        """The newest micro-batch (``before`` the given one) a compaction covers, from the folder names."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.compacted_path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return None
        done = [
            int(st.getPath().getName().split("=", 1)[1])
            for st in fs.listStatus(root)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        ]
        return max((n for n in done if before is None or n < before), default=None)

    def _parts(self, before: int | None = None) -> DataFrame:
        """What was found so far: the newest compaction (``before`` a micro-batch) and the parts after it."""
        parts = self.spark.read.parquet(self.candidates_path)
        upto = self._latest_compaction(before)
        if upto is None:
            return parts.select(*CANDIDATE_COLUMNS)
        base = self.spark.read.parquet(f"{self.compacted_path}/upto={upto}")
        return base.unionByName(parts.filter(F.col("batch") > upto).select(*CANDIDATE_COLUMNS))

    def candidates(self, columns: list[str] = cleaning.TYPED_COLUMNS) -> DataFrame:
        """The state of each film: its first complete copy so far and its counts of copies."""
        return merged_states(self._parts(), columns)

    def changed_candidates(self, after: int, upto: int) -> DataFrame:
        """The state of the films that landed in the micro-batches after ``after`` up to ``upto``."""
        if after < 0:
            return self.candidates()
        recent = self.spark.read.parquet(self.candidates_path).filter(F.col("batch").between(after + 1, upto))
        return merged_states(self._parts().join(recent.select("tmdb_id"), "tmdb_id", "left_semi"))

    def compact(self, upto: int) -> None:
        """Write one row per film as of micro-batch ``upto``; older parts are then no longer
        read. Rewriting the same ``upto`` after a replay gives the same rows."""
        merged_states(self._parts(before=upto)).select(*CANDIDATE_COLUMNS).write.mode("overwrite").parquet(f"{self.compacted_path}/upto={upto}")

    def links(self) -> DataFrame:
        return self.spark.read.parquet(self.links_path).select("tmdb_id", "genre_id").distinct()

    def films(self) -> DataFrame:
        return cleaning.clean_from_candidates(self.candidates(), self.rules).select(*cleaning.TYPED_COLUMNS)

    def report(self) -> DataFrame:
        return cleaning.cleaning_report(self.candidates(FIGURES), self.rules)

    def summary(self, genres: DataFrame) -> DataFrame:
        films = durable(cleaning.apply_ranges(self.candidates(FIGURES).filter("n_complete > 0"), self.rules), "films")
        pruned = links.prune_links(self.links(), films)
        enriched = metrics.enriched_films(films, pruned, genres, metrics.FANOUT_FILM_COLUMNS)
        # The summary reads the fan-out once for its means and once for its medians.
        return summary.genre_decade_summary(durable(metrics.film_genre_fanout(enriched, pruned, genres), "fanout"))


class StreamStoreUpsert:
    """Upsert cleaned films into the store as micro-batches arrive.

    Films whose state changed since the last upsert are merged every ``every``
    micro-batches (and by ``flush`` at the end); after the ranges, a film still valid is
    upserted (stored id kept, new ids above the largest), a film that became invalid is
    left in the store as it was. Each upsert publishes a new films snapshot, so ``every``
    trades freshness against rewriting the table.
    """

    def __init__(self, stream: FilmStream, store: SnapshotStore, start_ts: dt.datetime, every: int = 1):
        self.stream = stream
        self.store = store
        self.start_ts = start_ts
        self.every = max(1, every)
        self.done_upto = -1
        self.last_seen = -1

    def __call__(self, spark: SparkSession, batch_id: int) -> None:
        self.last_seen = batch_id
        if (batch_id + 1) % self.every == 0:
            self._upsert(spark, batch_id)

    def flush(self) -> None:
        """Upsert the changes not merged yet."""
        if self.last_seen > self.done_upto:
            self._upsert(self.stream.spark, self.last_seen)

    def _upsert(self, spark: SparkSession, upto: int) -> None:
        changed = self.stream.changed_candidates(self.done_upto, upto)
        changed = durable(cleaning.clean_from_candidates(changed, self.stream.rules), "changed-films")
        stored = self.store.read("films")
        keys = durable(store_ops.surrogate_keys(changed, stored), "film-keys")
        run_ts = self.start_ts + dt.timedelta(seconds=upto)
        films = store_ops.upsert_films(stored, store_ops.storage_cast(changed), keys, run_ts)
        version = f"{new_version()}-b{upto}"
        self.store.write_version("films", films, version)
        self.store.publish({"films": version})
        self.done_upto = upto
