"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quilltally.sources.files import FileSystemClient

_MATERIALISED_PATHS: WeakKeyDictionary[DataFrame, tuple[FileSystemClient, str]] = (
    WeakKeyDictionary()
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_checkpoint_dir(spark)}/quilltally/{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read it back. The files last until application exit.

    Use for results shared by several branches of a plan or built up iteratively. The copy survives
    executor loss and gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    checkpoint_dir = _get_checkpoint_dir(spark)
    fs = FileSystemClient(spark, checkpoint_dir)
    folder = fs.create_temporary_folder(f"{checkpoint_dir}/quilltally")
    rows.write.mode("append").parquet(folder)
    materialised_df = spark.read.schema(rows.schema).parquet(folder)
    _MATERIALISED_PATHS[materialised_df] = fs, folder
    return materialised_df


def replace_materialised(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialise the next iteration's ``rows``, then delete the files backing ``previous_df``.

    A DataFrame not created by :func:`materialise`, such as a source table, is left untouched.
    """
    materialised_df = materialise(rows)
    if previous_df in _MATERIALISED_PATHS:
        fs, folder = _MATERIALISED_PATHS.pop(previous_df)
        fs.discard_own([folder])
    return materialised_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quilltally-"))
    return sc.getCheckpointDir()
