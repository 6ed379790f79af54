"""Session helpers: building a session for command-line runs, and lineage cuts.

Jobs never choose scratch locations of their own: a lineage cut goes to the
checkpoint folder the cluster names in ``spark.checkpoint.dir``, which must be
a shared file system on a real cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "souk", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on; the cluster manager supplies the rest."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the configured ``spark.checkpoint.dir`` the checkpoint folder of the context.

    Raises when the session names no checkpoint folder: choosing one here
    would risk a machine-local path on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = checkpoint_dir(spark)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder to cut lineage"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and read it from there.

    Later actions reuse the written copy instead of recomputing the plan,
    and a lost executor costs a re-read rather than a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
