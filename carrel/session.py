"""Session helpers: settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Timestamps are TIMESTAMP_NTZ throughout,
# so results do not depend on the session zone; UTC keeps printed values and
# streaming watermarks (which need zoned timestamps) aligned with the data.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``RECOMMENDED_CONF`` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def secret(spark: SparkSession, key: str) -> str:
    """A secret from the session's settings. There is no default: anyone could read it here."""
    value = spark.conf.get(key, None)
    if not value:
        raise RuntimeError(f"{key} is not set; choose a secret value and keep it the same between runs")
    return value


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session; on a cluster this names a
    folder every executor can reach. Raises if it is unset, so that no job
    falls back to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the checkpoint folder for one intermediate table."""
    return f"{checkpoint_root(spark)}/carrel-{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame reading it back.

    Uses ``checkpoint()`` (written to the shared checkpoint folder), which
    survives the loss of executors, unlike a local checkpoint or a cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession, folder: str) -> str:
    """Make this package importable by Python workers: zip it into ``folder`` and add it.

    Jobs that run Python inside tasks (the admission and lifecycle walks)
    need ``carrel`` on the executors. Installing it there is the usual way;
    this ships the running copy instead, through ``SparkContext.addPyFile``.
    ``folder`` must be a local folder of the process that owns the session;
    the zip is named after its content, so repeated calls add it once.
    """
    import hashlib
    import io
    import os
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for base, _, files in sorted(os.walk(package)):
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    data = buffer.getvalue()
    target = os.path.join(folder, f"carrel-{hashlib.sha256(data).hexdigest()[:16]}.zip")
    if not os.path.exists(target):
        os.makedirs(folder, exist_ok=True)
        with open(target, "wb") as out:
            out.write(data)
    context = spark.sparkContext
    if _SHIPPED.get(id(context)) != target:
        context.addPyFile(target)
        _SHIPPED[id(context)] = target
    return target


# The package zip added to each running SparkContext.
_SHIPPED: dict[int, str] = {}
