"""Session-level settings: the shared work folder, the run clock, file helpers."""

from __future__ import annotations

import datetime as _dt
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables go there, never to a machine-local
    temporary folder, so that a lost executor's work can be recomputed or read
    back by any other executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    path = sc.getCheckpointDir()
    if path:
        # Spark checkpoints into a per-application sub-folder of the folder
        # it was given; the folder itself is the stable shared location.
        return path.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        # Local mode runs on one machine, so a local folder is shared by all
        # of its executors. A cluster must name a shared folder instead.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/paddock/{label}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared folder and read back.

    Unlike after a checkpoint, Spark then knows their true size, which decides how it
    joins them. Sizes guessed from the joins of earlier rounds multiply: after some
    dozen rounds the numbers alone fill the memory of the driver program.
    """
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_timestamp(now: _dt.datetime | None = None) -> _dt.datetime:
    """The single timestamp stamped on every row a job writes.

    Jobs take the clock as an argument so that replays and tests can pin it.
    """
    if now is not None:
        return now
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a file (not a folder)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, jpath = _fs(spark, path)
    found = fs.listStatus(jpath) if fs.exists(jpath) else []
    return sorted(status.getPath().getName() for status in found if status.isDirectory())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a path with wildcards names."""
    fs, jpath = _fs(spark, pattern)
    return sorted(str(status.getPath()) for status in fs.globStatus(jpath) or [])


def create_marker(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file; False when it already exists."""
    fs, jpath = _fs(spark, path)
    return bool(fs.createNewFile(jpath))


def remove_marker(spark: SparkSession, path: str) -> None:
    """Remove a file made by :func:`create_marker` in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, False)


def file_states(spark: SparkSession, paths: list[str]) -> set[str]:
    """Name, size and time of change of every file at or under ``paths``."""
    states = set()
    for path in paths:
        fs, jpath = _fs(spark, path)
        if not fs.exists(jpath):
            continue
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            status = files.next()
            states.add(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return states


#: A lock that its holder has not renewed for this long belongs to a stopped process.
LEASE_SECONDS = 120
ABANDONED = "abandoned"


class LockLost(Exception):
    """Another process took the lock over, because its holder had stalled for too long."""


@contextmanager
def exclusively(spark: SparkSession, lock: str, lease: float = LEASE_SECONDS) -> Iterator[Callable[[], None]]:
    """Run the block while no other process holds ``lock``.

    The holder keeps changing the text of a marker file. Who waits and sees no
    change for ``lease`` seconds declares that marker abandoned and takes the next
    number, so a killed holder delays the others once and for that long only.

    The block gets a function to call before each of its lasting steps: it raises
    :class:`LockLost` if the lock was taken over in the meantime. Such a marker stays
    abandoned, so that no third process takes it for free.
    """
    number, seen, since = 0, None, time.monotonic()
    while not create_marker(spark, f"{lock}-{number}"):
        text = read_text(spark, f"{lock}-{number}")
        if text != ABANDONED and (text != seen or time.monotonic() - since < lease):
            if text != seen:
                seen, since = text, time.monotonic()
            time.sleep(min(5.0, lease / 4))
            continue
        if text != ABANDONED:
            write_text(spark, f"{lock}-{number}", ABANDONED)
        number, seen, since = number + 1, None, time.monotonic()
    marker, released = f"{lock}-{number}", threading.Event()

    def lost() -> bool:
        return read_text(spark, marker) in (ABANDONED, None)

    def renew() -> None:
        while not released.wait(lease / 6) and not lost():
            write_text(spark, marker, uuid.uuid4().hex)

    def check() -> None:
        if lost():
            raise LockLost(marker)

    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield check
    finally:
        released.set()
        renewal.join()
        if not lost():
            remove_marker(spark, marker)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a pointer or marker) through Hadoop's file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text`, or None when absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
