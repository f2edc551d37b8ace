"""Session settings and the shared scratch folder used for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import SparkSession

# Settings a job of this library expects; AQE handles the skewed zone keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create a session with the library's settings (used by tests and scripts)."""
    builder = SparkSession.builder.master(master).appName("terrastat")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A session on a local master (one machine, as in tests) that names none
    gets a fresh folder of its own; a cluster session without the setting is
    an error, since a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="terrastat-")
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError("spark.checkpoint.dir is not set on this session")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at ``spark.checkpoint.dir`` so ``checkpoint()`` works."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "terrastat", f"{name}-{uuid.uuid4().hex[:12]}")


def mounted_folder(spark: SparkSession, name: str) -> str:
    """A fresh scratch folder for arrays that workers map into memory."""
    place = urlparse(scratch_path(spark, name))
    if place.scheme not in ("", "file"):
        raise ValueError("arrays mapped into memory need a checkpoint folder that workers see as a file system")
    return place.path


def save_arrays(folder: str, shard: int, **arrays: np.ndarray) -> None:
    """Write each array; a repeated task replaces its files in one step."""
    os.makedirs(folder, exist_ok=True)
    for name, values in arrays.items():
        path = os.path.join(folder, f"{name}-{shard:06d}.npy")
        own = f"{path}.{os.getpid()}"
        with open(own, "wb") as f:
            np.save(f, values)
        os.replace(own, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage of a multi-stage job, so a lost executor recomputes
    from the written table instead of from the raw layers.
    """
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_SHIPPED_KEY = "spark.terrastat.pyfiles"


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in the Python workers (for Arrow batch functions).

    The package is zipped once per session and added with ``addPyFile``, which
    the driver serves to every executor; repeated calls do nothing.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None or spark.conf.get(_SHIPPED_KEY, "") == "1":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="terrastat-py-"), "terrastat.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED_KEY, "1")
