"""Where jobs keep their output tables, checkpoints and ledgers.

Jobs write under the folder named by ``spark.checkpoint.dir``: on a cluster
that is a shared file system every executor and the driver can reach. Only a
local-mode session without that setting gets a fresh local folder, so tests
and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(f"set {_CONF} to a folder on a shared file system before running jobs")
    root = tempfile.mkdtemp(prefix="shardstream-")
    spark.conf.set(_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def ensure_local_dir(path: str) -> None:
    """Create a folder when it lives on the local file system."""
    if path.startswith("file:"):
        path = path[len("file:") :]
    if "://" not in path:
        os.makedirs(path, exist_ok=True)


_SHIPPED: set[str] = set()


def _package_archive() -> bytes:
    """This package's source files as a zip archive, built in memory."""
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run Python on executors (frame decoding, decimal hash keys,
    the connector) call this once per application. The archive is written to
    the shared work folder and added with ``addPyFile``, which Spark
    distributes with the job.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import hashlib

    data = _package_archive()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = f"{work_root(spark)}/_packages/{app}/shardstream-{digest}.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
