"""Session-level helpers: the shared work folder and small guarded actions.

Jobs that write intermediate tables or outputs put them under the folder the cluster
names in ``spark.checkpoint.dir``; it is shared by every executor, so a lost executor
never takes a written table with it.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Folders written by ``durable``, by the frame that reads them.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class JobFailure(RuntimeError):
    """Raised when a job must stop before publishing anything."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster it must be configured (``spark.checkpoint.dir``). A local-mode session
    without one, where every executor runs on this machine, gets a fresh folder here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise JobFailure("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/marquee/{label}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where a plan feeds several actions or where recomputing it would repeat costly
    work. The plan runs once; the read-back has no lineage to recompute, so a lost
    executor costs only a re-read. The shuffle files of the write are removed when it ends:
    nothing reads them again, and jobs of many steps would otherwise fill the disks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    written = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[written] = path
    return written


def discard(*written: DataFrame) -> None:
    """Remove what ``durable`` wrote for these frames, when nothing will read it again.

    Frames of other origin are left alone.
    """
    for df in written:
        path = _WRITTEN.pop(df, None)
        if path:
            context = df.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def fail_if_any(violations: DataFrame, message: str, sample: int = 5) -> None:
    """Raise ``JobFailure`` when ``violations`` has a row; shows up to ``sample`` of them."""
    rows = violations.limit(sample).collect()
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise JobFailure(f"{message}: {shown}")


_SIZE_CHECKED: dict[int, tuple[DataFrame, bool]] = {}
_SIZE_CHECKS_KEPT = 64


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and the planner chooses a shuffle join.
    The check runs once per frame and bound.
    """
    key = hash((id(df), max_rows))
    hit = _SIZE_CHECKED.get(key)
    if hit is None or hit[0] is not df:
        small = df.limit(max_rows + 1).count() <= max_rows
        if len(_SIZE_CHECKED) >= _SIZE_CHECKS_KEPT:
            _SIZE_CHECKED.pop(next(iter(_SIZE_CHECKED)))
        _SIZE_CHECKED[key] = (df, small)
    else:
        small = hit[1]
    return F.broadcast(df) if small else df


def literal_rows(spark: SparkSession, schema: str | T.StructType, rows: list[tuple]) -> DataFrame:
    """A small frame of literal rows built on the JVM (no Python worker is started).

    For a handful of driver-side values such as check results or manifest entries.
    """
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, st.fields)]) for r in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
