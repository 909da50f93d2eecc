"""Reading the input tables and choosing where written tables go."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local session without one gets a fresh folder of its own; a
    cluster session without a shared folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="barsmith-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    path = f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file systems know ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Tasks that run Python (the Arrow-batched model trainers) unpickle
    functions of this package by module reference.  The package is zipped
    once per application into the shared folder and added with
    ``addPyFile``, so every executor, including ones started later, gets it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import barsmith

    root = os.path.dirname(os.path.abspath(barsmith.__file__))
    target_dir = run_dir(spark, "packages")
    target = f"{target_dir}/barsmith.zip"
    if "://" not in target:
        shutil.make_archive(f"{target_dir}/barsmith", "zip", os.path.dirname(root), "barsmith")
    else:
        # A remote shared folder: build the archive on the driver, then copy it there.
        folder = tempfile.mkdtemp(prefix="barsmith-zip-")
        archive = shutil.make_archive(os.path.join(folder, "barsmith"), "zip", os.path.dirname(root), "barsmith")
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
            spark.sparkContext._jvm.java.io.File(archive),
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target).getFileSystem(
                sc._jsc.hadoopConfiguration()
            ),
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target),
            False,
            sc._jsc.hadoopConfiguration(),
        )
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
