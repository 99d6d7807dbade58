"""Where jobs put their outputs, and how they read them back.

Jobs never delete what another run wrote. Each run writes into a fresh folder
``<root>/<name>/run-<utc time>-<random>``; a job marks the folder ``_COMPLETE``
after its last output, and the newest complete run is the current output. This
keeps reruns after a lost executor or a stopped job safe: a half-written run is
simply ignored.

The root is taken from the session: ``spark.tweetscope.outputDir`` if set,
else the shared checkpoint folder (``spark.checkpoint.dir``). Only a local
session with neither setting gets a private temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tweetscope.outputDir"
COMPLETE_MARKER = "_COMPLETE"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs (see module docstring)."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/tweetscope"
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tweetscope-") + "/checkpoints")
        return _checkpoint_dir(spark).rstrip("/") + "/tweetscope"
    raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder every executor can reach")


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, not yet existing folder for one run of job ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{(root or output_root(spark)).rstrip('/')}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, run: str) -> None:
    """Mark a run folder complete, after all of its outputs are written."""
    touch(spark, f"{run}/{COMPLETE_MARKER}")


def latest_run(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Newest complete run folder of job ``name``."""
    base = f"{(root or output_root(spark)).rstrip('/')}/{name}"
    for run in sorted((r for r in list_subdirs(spark, base) if r.startswith("run-")), reverse=True):
        if path_exists(spark, f"{base}/{run}/{COMPLETE_MARKER}"):
            return f"{base}/{run}"
    return None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to commit a multi-part write)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), compression: str = "") -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it.

    Reading back cuts the lineage, so callers that write a result and then
    report on it do not compute it twice.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=compression or None)
    return df.sparkSession.read.parquet(path)


# -- committed versions of a stored table set ---------------------------------
#
# A stored model or running count table lives under one root as numbered
# version folders ``v-000001-<random>``. A version becomes visible once the file
# ``commits/000001`` names its folder, after all of its parts are complete;
# readers take the highest committed number. A job stopped mid-write leaves
# a folder that nobody reads, and its rerun starts a new one. Of two jobs
# writing the same number only one can commit; the other fails and can be rerun.

COMMITS = "commits"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed version folders under ``root``, oldest first."""
    fs, commits = _fs(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return []
    names = []
    for path in sorted((s.getPath() for s in fs.listStatus(commits)), key=lambda p: p.getName()):
        stream = fs.open(path)
        names.append(stream.readLine())
        stream.close()
    return names


def is_committed(spark: SparkSession, root: str, number: int) -> bool:
    """Whether version ``number`` exists."""
    return path_exists(spark, f"{root.rstrip('/')}/{COMMITS}/{number:06d}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under ``root``, or None."""
    done = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{done[-1]}" if done else None


def next_version_dir(spark: SparkSession, root: str) -> str:
    """A fresh folder numbered one above the newest committed version."""
    done = committed_versions(spark, root)
    return version_dir(root, int(done[-1].split("-")[1]) + 1 if done else 1)


def version_dir(root: str, number: int) -> str:
    """A fresh folder for version ``number``."""
    return f"{root.rstrip('/')}/v-{number:06d}-{uuid.uuid4().hex[:8]}"


_committed_here: set[str] = set()


def remove_version(spark: SparkSession, version: str) -> None:
    """Remove a version that this process committed itself and has since replaced."""
    if version not in _committed_here or latest_version(spark, version.rsplit("/", 1)[0]) == version:
        raise ValueError(f"not a replaced version of this process: {version}")
    root, name = version.rsplit("/", 1)
    for path in (f"{root}/{COMMITS}/{name.split('-')[1]}", version):
        fs, hpath = _fs(spark, path)
        fs.delete(hpath, True)
    _committed_here.discard(version)


def commit_version(spark: SparkSession, version: str) -> None:
    """Make a written version visible; fails if its number was committed before.

    The commit file is written aside and renamed into place, which fails when
    the name is taken.
    """
    root, name = version.rsplit("/", 1)
    fs, draft = _fs(spark, f"{version}/_COMMIT")
    stream = fs.create(draft, False)
    stream.writeBytes(name)
    stream.close()
    _, commit = _fs(spark, f"{root}/{COMMITS}/{name.split('-')[1]}")
    fs.mkdirs(commit.getParent())
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    no_options = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    files = hadoop.FileContext.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(draft), fs.makeQualified(commit), no_options)
    _committed_here.add(version)


# -- tables stored as changes -----------------------------------------------------
#
# A version may hold only what changed. Now and then one holds everything again:
# a base, marked by a file, from which readers start.

BASE_MARKER = "_BASE"
# Versions of changes after a base before a new base is written.
COMPACT_AFTER = 16


def since_base(spark: SparkSession, root: str) -> list[str]:
    """Committed versions from the newest base on (all of them if there is none)."""
    paths = [f"{root.rstrip('/')}/{n}" for n in committed_versions(spark, root)]
    bases = [i for i, p in enumerate(paths) if path_exists(spark, f"{p}/{BASE_MARKER}")]
    return paths[bases[-1]:] if bases else paths


def read_deltas(spark: SparkSession, paths: list[str], part: str, schema: str) -> DataFrame:
    """The rows of one part of several versions together."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{p}/{part}" for p in paths])
