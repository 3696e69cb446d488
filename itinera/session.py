"""Session helpers: recommended settings and the shared work folder.

The caller owns the SparkSession. ``recommended_conf`` lists the settings the
operators are designed around (adaptive execution with skew-join splitting,
UTC dates); ``work_dir`` hands out fresh folders under the cluster's shared
checkpoint directory for jobs that write tables or cut lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the operators assume."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "itinera") -> SparkSession:
    """A local session for development and tests, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, laptops), a
    fresh folder is created and registered as the checkpoint directory. On a
    cluster without the setting this raises, since a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created under the checkpoint root.

    Refuses any path outside the checkpoint root, so data or caller-provided
    paths are never removed.
    """
    root = checkpoint_root(spark)
    if not path.startswith(root + "/"):
        raise ValueError(f"refusing to remove {path!r}: not under {root!r}")
    fs, jpath = _fs_path(spark, path)
    fs.delete(jpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


class Materializer:
    """Cut lineage by writing intermediate tables to the shared checkpoint folder.

    Each ``put`` writes the DataFrame once as Parquet (a single job, unlike a
    reliable RDD checkpoint, which computes its input twice) and returns a
    DataFrame reading it back. Folders superseded by a later ``put`` are
    removed, since this run made them; ``close`` removes the rest.
    """

    def __init__(self, spark: SparkSession, name: str, keep: int = 2):
        self.spark = spark
        self.base = work_dir(spark, name)
        self.keep = keep
        self.count = 0
        self.paths: list[str] = []
        self.pinned: list[str] = []

    def put(self, df, pinned: bool = False):
        """Write ``df`` and read it back; pinned tables are kept until ``close``."""
        self.count += 1
        path = f"{self.base}/{self.count:05d}"
        df.write.parquet(path)
        if pinned:
            self.pinned.append(path)
        else:
            self.paths.append(path)
            while len(self.paths) > self.keep:
                remove_own_folder(self.spark, self.paths.pop(0))
        return self.spark.read.parquet(path)

    def close(self) -> None:
        for path in self.paths + self.pinned:
            remove_own_folder(self.spark, path)
        self.paths, self.pinned = [], []
