"""Session helpers: a local session for development, and shared work folders.

Jobs that must cut lineage or keep state between runs write under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can reach.
The setting is read from the session; only a local session that lacks it gets
a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "pairclass") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is set."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a scratch one only for local sessions."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return spark.sparkContext.getCheckpointDir() or found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pairclass-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


#: Paths that this process has given out for work tables; nothing else is ever removed.
_given_out: set[str] = set()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/pairclass/{name}-{uuid.uuid4().hex}"
    _given_out.add(path)
    return path


def remove_work_path(spark: SparkSession, path: str) -> None:
    """Remove a table written to :func:`work_path` once its last reader is done."""
    if path not in _given_out:
        raise ValueError(f"not a work table of this run: {path}")
    _given_out.discard(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once, store it as Parquet in the shared checkpoint folder, read it back.

    Used before a table feeds several passes (fits, counts, evaluations), so
    the source is scanned and shuffled once. The written table cuts the
    lineage, survives the loss of any executor, and later reads get column
    pruning and filter pushdown from the Parquet scan.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

