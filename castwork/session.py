"""Session construction and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "castwork",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC wall clock, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. When it is unset and
    the session runs in local mode (tests, a laptop), a fresh folder is made
    and registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="castwork-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    base = shared_dir(spark)
    return f"{base}/castwork/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a package importable on executors, as ``--py-files`` would.

    Python operators (``mapInPandas``, ``applyInPandasWithState``) import
    their helpers on the executors. When the package is not installed there,
    it is zipped once per session into the shared folder and added to the
    session's Python path.
    """
    import importlib
    import zipfile

    module = importlib.import_module(package) if isinstance(package, str) else package
    name = module.__name__.split(".")[0]
    key = (id(spark.sparkContext), name)
    if key in _SHIPPED:
        return
    top = importlib.import_module(name)
    src = os.path.dirname(os.path.abspath(top.__file__))
    target = local_path(f"{shared_dir(spark)}/pyfiles/{name}-{uuid.uuid4().hex[:8]}.zip")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(src):
            if "__pycache__" in folder:
                continue
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(folder, n)
                    zf.write(full, os.path.join(name, os.path.relpath(full, src)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
