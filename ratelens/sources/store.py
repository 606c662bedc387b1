"""Where jobs put what they write.

Folders (quarantine, CSV exports, stream checkpoints) live under one job root:
the session setting ``spark.ratelens.jobs.dir`` when present, else the shared
``spark.checkpoint.dir`` of the cluster, else a ``_ratelens`` folder inside the
SQL warehouse.

Every run of a job writes to a new folder, so results that earlier runs returned stay
readable. Older folders can be deleted once nothing reads them; the library doesn't do it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens import __version__

JOBS_DIR_CONF = "spark.ratelens.jobs.dir"


def jobs_root(spark: SparkSession) -> str:
    root = spark.conf.get(JOBS_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_ratelens"
    return root.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([jobs_root(spark), *parts])


def source_key(*sources: str) -> str:
    """Short stable id of the sources of a result, so different sources never share a folder or checkpoint."""
    return hashlib.sha1("|".join(sources).encode()).hexdigest()[:12]


def result_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Where the runs of a job over one source are kept."""
    return job_path(spark, *parts, source_key(source))


def new_run(path: str) -> str:
    """A new folder below ``path``. Names are in order of time."""
    return f"{path}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, path: str, part: str = "") -> str | None:
    """The newest run below ``path`` that was finished, or that part of it; None if there is none."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = hadoop(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted((run.getPath().toString() for run in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []
    found = (f"{run}/{part}".rstrip("/") for run in runs)
    return next((run for run in found if fs.exists(hadoop(f"{run}/_SUCCESS"))), None)


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Writes rows as a new run below ``path`` and returns them read back."""
    run = new_run(path)
    df.write.parquet(run)
    return df.sparkSession.read.schema(df.schema).parquet(run)


def source_state(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file below one of the paths is added, removed or replaced. Spark lists the files; none is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return "-".join(map(str, files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()))


def kept_folder(spark: SparkSession, parts: list[str], sources: list[str], build: Callable[[], DataFrame]) -> str:
    """The folder with the rows of ``build``, which are written once for each state of the source files."""
    path = job_path(spark, *parts, source_key(__version__, *sources, source_state(spark, *sources)))
    found = latest_run(spark, path)
    if found is None:
        found = new_run(path)
        build().write.parquet(found)
    return found
