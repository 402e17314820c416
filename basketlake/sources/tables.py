"""Stored tables that are replaced whole, with the previous version kept until the
new one is complete and checked.

Layout of a table location::

    <location>/_versions/<n>/...   one folder of data files per written version
    <location>/_committed/<n>      an empty marker, created after version n is complete

Readers take the highest committed version, so a write that fails or stops midway,
or a candidate that fails its checks, is never visible: the previous version stays
the table. A location without markers is read as a plain folder of files. A version may
hold several tables as parts, which are then published together.

The markers are a log of snapshots: each carries the time of its commit, and
:func:`read_table_as_of` reads the version of a past moment. A replaced version stays
readable for the retention age (``spark.basketlake.retentionHours``), so that a job which
started on it can finish. The next commit after that age removes it if this application
wrote it. Jobs never delete what others wrote: :func:`expired_versions` lists such folders
for the cleanup that owns the storage.

Paths go through Hadoop's FileSystem API, so the same code works on local disk,
HDFS and object stores (where the marker is the atomic step).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"
_VERSIONS = "_versions"
_COMMITTED = "_committed"
# Session setting naming the folder under which jobs keep their tables.
LAKE_ROOT_CONF = "spark.basketlake.lakeRoot"
# Session setting: hours for which a replaced version stays readable.
RETENTION_CONF = "spark.basketlake.retentionHours"
DEFAULT_RETENTION_HOURS = 24.0
# Version folders named by this application, the only ones that it may remove.
_own_versions: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _child(spark: SparkSession, path: str, *parts: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        path.rstrip("/") + "/" + "/".join(parts)
    )


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a table."""

    number: int
    folder: str
    committed_at: dt.datetime


def snapshots(spark: SparkSession, location: str) -> list[Snapshot]:
    """Every committed version, oldest first.

    A marker is named ``<version>.<token>`` and points at ``_versions/<version>.<token>``;
    if two attempts committed the same version, the smallest marker name wins. The
    storage's clock gives the time of the commit.
    """
    fs, _ = _fs(spark, location)
    path = _child(spark, location, _COMMITTED)
    if not fs.exists(path):
        return []
    chosen: dict[int, Snapshot] = {}
    for status in sorted(fs.listStatus(path), key=lambda s: s.getPath().getName(), reverse=True):
        name = status.getPath().getName()
        number, _, token = name.partition(".")
        if number.isdigit() and token:
            time = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
            folder = f"{location.rstrip('/')}/{_VERSIONS}/{name}"
            chosen[int(number)] = Snapshot(int(number), folder, time)
    return [chosen[n] for n in sorted(chosen)]


def _committed_folders(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    return [(s.number, s.folder) for s in snapshots(spark, location)]


def _used_numbers(spark: SparkSession, location: str) -> list[int]:
    fs, _ = _fs(spark, location)
    out = []
    for folder in (_VERSIONS, _COMMITTED):
        path = _child(spark, location, folder)
        if fs.exists(path):
            for status in fs.listStatus(path):
                number = status.getPath().getName().partition(".")[0]
                if number.isdigit():
                    out.append(int(number))
    return out


def committed_versions(spark: SparkSession, location: str) -> list[int]:
    """Committed version numbers of a table, oldest first."""
    return [n for n, _ in _committed_folders(spark, location)]


def current_version_path(spark: SparkSession, location: str) -> str | None:
    folders = _committed_folders(spark, location)
    return folders[-1][1] if folders else None


def read_table(
    spark: SparkSession,
    location: str,
    fmt: str = DEFAULT_FORMAT,
    schema=None,
    *,
    part: str | None = None,
    **options,
) -> DataFrame:
    """Read the current version of a stored table (or a plain folder of files).

    ``part`` names one table of a location whose versions hold several.
    """
    path = current_version_path(spark, location) or location
    if part:
        path = f"{path}/{part}"
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_table_as_of(
    spark: SparkSession,
    location: str,
    moment: dt.datetime,
    fmt: str = DEFAULT_FORMAT,
    *,
    part: str | None = None,
) -> DataFrame:
    """Read the version of a table that was current at ``moment`` (with a time zone)."""
    past = [s for s in snapshots(spark, location) if s.committed_at <= moment]
    if not past:
        raise LookupError(f"{location} keeps no version of {moment.isoformat()}")
    return spark.read.format(fmt).load(f"{past[-1].folder}/{part}" if part else past[-1].folder)


@dataclass(frozen=True)
class Candidate:
    """A written but not yet visible version of a table."""

    location: str
    number: int
    token: str

    @property
    def path(self) -> str:
        return f"{self.location.rstrip('/')}/{_VERSIONS}/{self.number:020d}.{self.token}"


def new_candidate(spark: SparkSession, location: str, number: int | None = None) -> Candidate:
    """Name the next version of ``location``; nothing is written yet."""
    if number is None:
        number = max(_used_numbers(spark, location), default=0) + 1
    candidate = Candidate(location, number, uuid.uuid4().hex[:12])
    _own_versions.add(candidate.path)
    return candidate


def write_candidate(
    df: DataFrame, location: str, fmt: str = DEFAULT_FORMAT, number: int | None = None, **options
) -> Candidate:
    """Write ``df`` as a new, not yet visible version of ``location``."""
    candidate = new_candidate(df.sparkSession, location, number)
    df.write.format(fmt).options(**options).mode("errorifexists").save(candidate.path)
    return candidate


def commit(spark: SparkSession, candidate: Candidate) -> None:
    """Make a written candidate the visible version by creating its marker."""
    fs, _ = _fs(spark, candidate.location)
    fs.mkdirs(_child(spark, candidate.location, _COMMITTED))
    name = f"{candidate.number:020d}.{candidate.token}"
    if not fs.createNewFile(_child(spark, candidate.location, _COMMITTED, name)):
        raise RuntimeError(f"{name} of {candidate.location} is already committed")


def write_table(df: DataFrame, location: str, fmt: str = DEFAULT_FORMAT, **options) -> str:
    """Replace the table's data and schema; the old version stays visible until done."""
    candidate = write_candidate(df, location, fmt, **options)
    conclude(df.sparkSession, candidate, accepted=True)
    return candidate.path


def _remove_version(spark: SparkSession, location: str, folder: str) -> None:
    """Remove a version that this application wrote, its marker first."""
    if folder not in _own_versions:
        return
    fs, path = _fs(spark, folder)
    fs.delete(_child(spark, location, _COMMITTED, path.getName()), False)
    fs.delete(path, True)
    _own_versions.discard(folder)


def expired_versions(spark: SparkSession, location: str) -> list[str]:
    """Folders of versions that were replaced longer ago than the retention age.

    The current version is never among them. Needs a location whose versions replace
    each other, not an append-only table.
    """
    hours = float(spark.conf.get(RETENTION_CONF, str(DEFAULT_RETENTION_HOURS)))
    limit = dt.datetime.now(dt.timezone.utc) - dt.timedelta(hours=hours)
    found = snapshots(spark, location)
    return [old.folder for old, new in zip(found, found[1:], strict=False) if new.committed_at <= limit]


def conclude(spark: SparkSession, candidate: Candidate, *, accepted: bool) -> None:
    """Publish an accepted candidate in place of older versions, or remove a rejected one."""
    if not accepted:
        _remove_version(spark, candidate.location, candidate.path)
        return
    commit(spark, candidate)
    for folder in expired_versions(spark, candidate.location):
        _remove_version(spark, candidate.location, folder)


def layer_table(lake: str, layer: str, table: str) -> str:
    """Address of a published table: it follows from lake root, layer and name alone."""
    return f"{lake.rstrip('/')}/{layer}/{table}"


def lake_root(spark: SparkSession) -> str:
    """Folder under which jobs keep their tables, the same in every run.

    Taken from ``spark.basketlake.lakeRoot`` if set, else from the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``). In local mode with neither set, a fresh
    local folder is made and registered as the checkpoint folder of the session.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root
    context = spark.sparkContext
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not checkpoint:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.basketlake.lakeRoot) to a shared folder"
            )
        context.setCheckpointDir(os.path.join(tempfile.mkdtemp(prefix="basketlake-"), "checkpoints"))
        checkpoint = context.getCheckpointDir()
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint)
    return checkpoint.rstrip("/") + "/basketlake"


def job_folder(spark: SparkSession, purpose: str) -> str:
    """Where a job publishes its tables.

    This is the folder in ``spark.basketlake.lakeRoot``, so that every run replaces the
    same tables. Without that setting, each run gets a folder of its own.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    return root.rstrip("/") if root else new_run_folder(spark, purpose)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under :func:`lake_root`."""
    return f"{lake_root(spark).rstrip('/')}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def append_parts(parts: dict[str, DataFrame], location: str) -> int:
    """Add several named parts to an append-only table in one commit; return its number.

    Readers see all parts of the batch or none of them (:func:`read_batches` with ``part``).
    """
    spark = next(iter(parts.values())).sparkSession
    candidate = new_candidate(spark, location)
    for name, df in parts.items():
        df.write.format(DEFAULT_FORMAT).mode("errorifexists").save(f"{candidate.path}/{name}")
    commit(spark, candidate)
    return candidate.number


def commit_batch_once(
    df: DataFrame, location: str, number: int, fmt: str = DEFAULT_FORMAT, **options
) -> bool:
    """Append ``df`` as batch ``number`` unless that batch is already committed.

    This makes a streaming ``foreachBatch`` sink exactly-once: a batch replayed after
    a failure finds its marker and adds nothing. Returns whether rows were added.
    """
    spark = df.sparkSession
    if number in committed_versions(spark, location):
        return False
    candidate = write_candidate(df, location, fmt, number=number, **options)
    commit(spark, candidate)
    return True


def read_batches(
    spark: SparkSession,
    location: str,
    schema,
    fmt: str = DEFAULT_FORMAT,
    *,
    part: str | None = None,
    after: int = -1,
    up_to: int | None = None,
    **options,
) -> DataFrame:
    """Union of the committed batches of an append-only table (empty if none).

    ``part`` names the part to read of batches written by :func:`append_parts`. Only
    batches numbered above ``after``, and ``up_to`` that number, are read.
    """
    folders = [
        folder
        for number, folder in _committed_folders(spark, location)
        if number > after and (up_to is None or number <= up_to)
    ]
    paths = [f"{folder}/{part}" for folder in folders] if part else folders
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).options(**options).schema(schema).load(paths)


def publish_folder_once(df: DataFrame, target: str, fmt: str = DEFAULT_FORMAT) -> bool:
    """Write ``df`` to a staging folder and rename it to ``target`` if that is absent.

    Readers that list ``target``'s parent (such as a streaming file source) see the
    folder complete or not at all. Returns whether the folder was published.
    """
    spark = df.sparkSession
    fs, dest = _fs(spark, target)
    if fs.exists(dest):
        return False
    parent = target.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging/{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).mode("errorifexists").save(staging)
    _, src = _fs(spark, staging)
    return bool(fs.rename(src, dest))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing, e.g. before a stream starts on it."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from a thread pool; return ``{name: result}``.

    Spark schedules jobs submitted from several driver threads side by side, so
    independent writes share the cluster instead of queueing behind each other.
    The first failure is raised after all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}
