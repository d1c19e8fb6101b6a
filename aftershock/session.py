"""Where jobs keep intermediate tables, checkpoints and stream state.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never overridden). Only a local-mode session without
that setting falls back to a fresh folder under the system temporary
directory, since there the machine is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's work files."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        cached = getattr(sc, "_aftershock_local_root", None)
        if cached is None:
            cached = tempfile.mkdtemp(prefix="aftershock-")
            sc._aftershock_local_root = cached
        return cached
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder all executors share; "
        "aftershock keeps its tables and stream state there")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/aftershock/{purpose}-{uuid.uuid4().hex[:12]}"


def persist_table(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage: later jobs (and recomputation after a lost
    executor) start from the written files instead of the raw extracts.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.parquet(path)
