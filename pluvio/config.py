"""Session settings, table loading and the shared output folder.

Jobs write their layers under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system such as HDFS or an object store), never under a machine-local
temporary folder, so that a lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on; they are applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and enable adaptive execution unless already configured."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.session.timeZone" or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster, read from the session's checkpoint setting."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not conf_dir:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(conf_dir)
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/pluvio/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load the Parquet table `name` stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
