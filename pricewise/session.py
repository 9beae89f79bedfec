"""Where jobs keep intermediate and output files.

Every job that writes takes its output path as an argument. The convenience
jobs in ``pricewise.plans`` need somewhere to put them, and use a fresh folder
under the session's checkpoint directory (``spark.checkpoint.dir``), which on
a cluster is the shared folder every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only when unset.

    On a cluster an unset directory is an error: a machine-local folder would
    not be visible to the executors. In local mode a temporary folder is used.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir returns <root>/<uuid>; keep our files beside it.
            return current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="pricewise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/pricewise/{app}/{job}-{uuid.uuid4().hex[:12]}"


def session_folder(spark: SparkSession, name: str) -> str:
    """A folder shared by the jobs of this application, such as a model store."""
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/pricewise/{app}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def folder_state(spark: SparkSession, path: str) -> str:
    """Name, size and time of change of the file ``path``, or of each entry directly under that folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return "\n".join(sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in found))


def built_once(spark: SparkSession, path: str, build: Callable[[str], None]) -> str:
    """The folder that ``build`` filled for ``path``, built when there is none yet.

    Every attempt gets a new folder, and a note at ``path`` names the first
    that was finished, so an attempt that fails half-way blocks no later one.
    """
    if not path_exists(spark, path):
        folder = f"{path}-{uuid.uuid4().hex[:12]}"
        build(folder)
        write_text_file(spark, path, folder)
    return read_text_file(spark, path)


def write_text_file(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small text file (a marker or a report note) through Hadoop; without ``replace`` an existing one is an error."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(conf).create(p, replace)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text_file`."""
    return "\n".join(r.value for r in spark.read.text(path).collect())


def publish(spark: SparkSession, name: str, folder: str) -> None:
    """Make ``folder`` what readers of ``name`` get from now on.

    Each call adds a numbered note below ``name`` and the last one counts, so readers of an earlier
    folder keep it and nothing is deleted. Of two calls at once one fails.
    """
    write_text_file(spark, f"{name}/{len(list_folder(spark, name)):08d}", folder, replace=False)


def published(spark: SparkSession, name: str) -> str | None:
    """The folder that :func:`publish` named last, or None."""
    notes = list_folder(spark, name)
    return read_text_file(spark, f"{name}/{notes[-1]}") if notes else None
