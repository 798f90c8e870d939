"""Session settings and shared storage used by the jobs.

Every job pins the session time zone to UTC, because calendar parts and day
partitions are defined on the UTC instant.  Jobs that write tables write into
a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never into a machine-local temporary folder.
"""

from __future__ import annotations

import logging
import tempfile
import threading
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger("cabmetrics")

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cabmetrics",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every entry point relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is made and registered; on a cluster the setting is
    required, because executors on other machines must see the data.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current
        elif sc.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="cabmetrics-")
            sc.setCheckpointDir(base)
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


_RUN_DIRS: dict[str, list[str]] = {}


def new_run_dir(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """A folder name unique to this run, under the shared folder.

    ``remove_run_dirs`` removes it later, unless it is ``lasting``.
    """
    path = f"{shared_dir(spark)}/cabmetrics/{label}-{uuid.uuid4().hex[:12]}"
    if not lasting:
        _RUN_DIRS.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def remove_run_dirs(spark: SparkSession) -> int:
    """Remove the folders that jobs of this application stored tables in; returns how many there were.

    Call it once results are saved or shown: DataFrames that jobs returned
    earlier may read from these folders.  Published tables stay.
    """
    paths = [p for p in _RUN_DIRS.pop(spark.sparkContext.applicationId, []) if path_exists(spark, p)]
    for path in paths:
        delete_own_path(spark, path)
    return len(paths)


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


@contextmanager
def exclusive(spark: SparkSession, folder: str, poll_seconds: float = 0.2):
    """Let one writer at a time commit to ``folder``.

    Threads of this application take a lock per folder.  Across
    applications, the holder also creates a lock file there without overwrite,
    which HDFS does atomically (the local file system does not, hence the thread
    lock), and writes it again every few seconds.  Spark's readers skip it.

    A writer that was killed stops doing that.  Once its file has not changed for
    ``spark.cabmetrics.lockSeconds`` (60), another writer marks the lock as dead and
    takes the next one.
    """
    with _LOCKS_GUARD:
        local = _LOCKS.setdefault(folder, threading.Lock())
    with local, _lock_file(spark, folder, poll_seconds):
        yield


@contextmanager
def _lock_file(spark: SparkSession, folder: str, poll_seconds: float):
    patience = float(spark.conf.get("spark.cabmetrics.lockSeconds", "60"))
    fs, _ = _fs(spark, folder)
    path = lambda name: _fs(spark, f"{folder}/_commit-{name}")[1]
    number, seen, since = 0, None, time.monotonic()
    while True:
        if fs.exists(path(f"{number}.dead")):
            number, seen = number + 1, None
            continue
        lock = path(f"{number}.lock")
        try:
            fs.create(lock, False).close()
            break
        except Exception as err:  # the JVM raises FileAlreadyExistsException
            if "AlreadyExists" not in str(err) and not fs.exists(lock):
                raise
        try:
            changed = fs.getFileStatus(lock).getModificationTime()
        except Exception:  # released in the meantime
            continue
        if changed != seen:
            seen, since = changed, time.monotonic()
        elif time.monotonic() - since > patience:
            log.warning("%s was locked by a writer that stopped", folder)
            fs.create(path(f"{number}.dead"), True).close()
        time.sleep(poll_seconds)

    released = threading.Event()

    def renew() -> None:
        while not released.wait(patience / 6):
            fs.create(lock, True).close()

    beat = threading.Thread(target=renew, daemon=True)
    beat.start()
    try:
        yield
    finally:
        released.set()
        beat.join()
        fs.delete(lock, False)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers.

    Tree growth, scoring and SHAP run library code inside tasks; like
    ``--py-files``, the package is zipped once per application and added
    with ``addPyFile``, which copies it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cabmetrics-code-"), "cabmetrics.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
