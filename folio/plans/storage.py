"""Where jobs write, and how they cut lineage.

All output goes under the shared folder the cluster names in
``spark.checkpoint.dir``; it is read from the session, never invented on a
worker. Tests that run without one set it once with ``ensure_checkpoint_dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_KEY = "spark.folio.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails clearly when none is configured."""
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when the session has none."""
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        found = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``spark.folio.output.dir`` if set, else under the checkpoint folder."""
    explicit = spark.conf.get(OUTPUT_KEY, None)
    return (explicit or f"{checkpoint_dir(spark)}/folio-tables").rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so a rewrite never overwrites the table it reads."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "step", compression: str | None = None) -> DataFrame:
    """Write the rows as Parquet under the checkpoint folder and read them back.

    Cuts the lineage like a reliable checkpoint and survives executor loss
    (unlike a local checkpoint), but computes the rows once (an eager
    checkpoint of an unpersisted frame computes them twice) and leaves
    columnar files, so later reads prune columns and push filters down.
    ``compression`` is a Parquet codec other than the session's.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/folio-steps/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
