"""Working folders for tables, checkpoints and staged outputs.

Jobs that write (tables, stream checkpoints) take their locations as
arguments. When a caller does not name one, a fresh folder is made under the
shared checkpoint folder the session names in ``spark.checkpoint.dir`` (or the
context's checkpoint directory), never under a machine-local temporary path.
"""

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state; raises when the session names none."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tidewater/{name}-{uuid.uuid4().hex[:12]}"
