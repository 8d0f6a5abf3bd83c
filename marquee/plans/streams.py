"""Streaming jobs over a landing folder that receives raw film records as Parquet files.

Each function processes everything landed so far (an available-now trigger) and can be
run again on the same ``state_dir`` after more files land, or after a stop: the
checkpoints resume where the last run ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.store import DEFAULT_RUN_TS
from marquee.sources.store import SnapshotStore
from marquee.streaming.films import FilmStream, StreamStoreUpsert, landing_stream


def clean_films_stream(spark: SparkSession, landing: str, state_dir: str,
                       files_per_trigger: int = 1) -> FilmStream:
    """Bring the per-film cleaning state up to date with the landing; returns the state."""
    stream = FilmStream(spark, state_dir)
    stream.drain(landing_stream(spark, landing, files_per_trigger))
    return stream


def cleaned_films(spark: SparkSession, landing: str, state_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Cleaned films of everything landed so far, kept current by the stream."""
    return clean_films_stream(spark, landing, state_dir, files_per_trigger).films()


def genre_decade_summary(spark: SparkSession, landing: str, state_dir: str, genres: DataFrame,
                         files_per_trigger: int = 1) -> DataFrame:
    """The genre-by-decade summary of everything landed so far.

    After every micro-batch the summary is rewritten from the per-film state under
    ``<state_dir>/summary/batch=<n>`` (one row per genre and decade), so a dashboard can
    read it while records are still arriving. The returned summary is the final one.
    """
    stream = FilmStream(spark, state_dir)

    written = []

    def refresh(session: SparkSession, batch_id: int) -> None:
        path = f"{stream.dir}/summary/batch={batch_id}"
        stream.summary(genres).write.mode("overwrite").parquet(path)
        written.append(path)

    stream.drain(landing_stream(spark, landing, files_per_trigger), refresh, keep_report=False)
    # The last refresh covers all that has landed; without one, the genres may have changed since.
    return spark.read.parquet(written[-1]) if written else stream.summary(genres)


def store_upsert(spark: SparkSession, landing: str, state_dir: str, store: SnapshotStore,
                 start_ts: dt.datetime = DEFAULT_RUN_TS, files_per_trigger: int = 1,
                 every: int = 1) -> DataFrame:
    """Upsert films into ``store`` every ``every`` micro-batches; returns the films table."""
    stream = FilmStream(spark, state_dir)
    upsert = StreamStoreUpsert(stream, store, start_ts, every)
    stream.drain(landing_stream(spark, landing, files_per_trigger), upsert, keep_report=False)
    upsert.flush()
    return store.read("films")
