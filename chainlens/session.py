"""Session-level helpers: where jobs may write scratch data and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that must cut lineage or stage data write below this folder, never to a
    machine-local temporary folder, so that a lost executor's work can be re-read.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage data need a shared folder"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/chainlens/{purpose}-{uuid.uuid4().hex[:12]}"


SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def bound_tasks(spark: SparkSession) -> None:
    """Has a task read at most some 16 MB of files or of shuffled rows, unless the session names sizes itself.

    Stored quotes take some 8 bytes a row, but hundreds once read, and shuffled ones over 20 times their
    size once grouped. With Spark's 128 MB and 64 MB, a task that groups or sorts rows holds gigabytes of
    them, or spills them all. Shuffles of many GB need more parts than Spark's 200 to keep to that size.
    """
    for name, value in ((SCAN_BYTES, "16m"), (SHUFFLE_BYTES, "16m")):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the result is written to the shared folder and re-read."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Ships this package to the executors once per Spark application.

    Operators that run Python on executors (page parsing, grouped pandas functions,
    streaming state) reference functions of this package, so the executors' Python
    workers must be able to import it. When the shared folder is a file-system path the
    package is zipped there and added with ``addPyFile``. On a cluster whose shared folder
    is a remote store, install the package on the executors (a wheel or ``--py-files``)
    instead; nothing is written to a machine-local folder.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    target_dir = shared_dir(spark)
    if "://" in target_dir and not target_dir.startswith("file:"):
        _SHIPPED.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = target_dir.removeprefix("file://").removeprefix("file:")
    out_dir = os.path.join(target_dir, "chainlens-pyfiles", uuid.uuid4().hex[:12])
    os.makedirs(out_dir, exist_ok=True)
    archive = os.path.join(out_dir, "chainlens.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".txt")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
