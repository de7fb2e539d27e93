"""Session helpers: building a session, locating shared scratch space and reading source tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. ANSI stays on: tolerant parsing is always explicit (try_ forms).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "strata", conf: dict | None = None) -> SparkSession:
    """Return a session configured with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for staged data: ``spark.checkpoint.dir``.

    Falls back to the warehouse directory, which is also shared storage on a cluster.
    """
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.conf.get("spark.sql.warehouse.dir")
    return ckpt.rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared folder, unique to one run."""
    return f"{shared_dir(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def new_run_id() -> str:
    return str(uuid.uuid4())


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package: str = "strata") -> None:
    """Make a package importable by Python workers: zip its sources once per session and add
    the archive with ``addPyFile`` (Spark copies it to every executor)."""
    import importlib
    import os
    import tempfile
    import zipfile

    key = (id(spark.sparkContext), package)
    if key in _SHIPPED:
        return
    module = importlib.import_module(package)
    pkg_dir = os.path.dirname(os.path.abspath(module.__file__))
    parent = os.path.dirname(pkg_dir)
    folder = tempfile.mkdtemp(prefix="pyfiles-")
    archive = os.path.join(folder, f"{package}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
