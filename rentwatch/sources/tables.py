"""Readers for the engine's input tables, with their declared schemas.

Reading with an explicit schema keeps the scan from inferring types and lets
Spark prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "site_sources": "source STRING, site_type STRING, url STRING, enabled BOOLEAN",
    "broker_registry": "broker_id BIGINT, broker_name STRING, hyperlink STRING",
    "stored_property": (
        "property_id BIGINT, broker_id BIGINT, adres STRING, hyperlink STRING, "
        "price STRING, size STRING, last_seen DATE"
    ),
    "captures": (
        "run_ts TIMESTAMP, source STRING, kind STRING, page_num INT, url STRING, "
        "status INT, html STRING, landed_at TIMESTAMP"
    ),
    "raw_cards": (
        "run_ts TIMESTAMP, source STRING, page_num INT, position BIGINT, address STRING, "
        "link STRING, city STRING, price_text STRING, area_text STRING, status_text STRING, "
        "card_ref STRING, summary STRING"
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of a table under a data folder ('<base>/<name>.parquet')."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of its files, with its declared schema.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from its parent folder, filtered to it.
    Which of the two it is, the table's own file system says. A micro-batch
    takes all new files unless ``max_files_per_trigger`` is given.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on whatever file system it names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_step(df: DataFrame, path: str) -> DataFrame:
    """Write one output of a run unless an earlier attempt finished it; return it as stored.

    A write that died leaves no data files, only its folder, and is done again.
    """
    spark = df.sparkSession
    if not is_finished(spark, path):
        df.write.mode("append" if _has_no_data(spark, path) else "errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _has_no_data(spark: SparkSession, path: str) -> bool:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/part-*")
    return not list(pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or [])


@contextmanager
def _bucketed(spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int):
    """A passing name for the files at ``path``, which lie in buckets by ``keys``; dropping it leaves the files."""
    name = f"buckets_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS "
              "LOCATION :path", {"path": path})
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def write_buckets(df: DataFrame, path: str, keys: list[str], buckets: int) -> None:
    """Write a table in buckets by ``keys`` unless an earlier attempt finished it."""
    spark = df.sparkSession
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    if not is_finished(spark, path):
        with _bucketed(spark, path, schema, keys, buckets) as name:
            df.repartition(buckets, *keys).write.insertInto(name)


def read_buckets(spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int) -> DataFrame:
    """A table that write_buckets() wrote; joins, groups and windows by its keys need no shuffle of it.

    The columns get new names and back, without which a union with other
    rows would forget how the table is dealt.
    """
    with _bucketed(spark, path, schema, keys, buckets) as name:
        table = spark.table(name)
    return table.toDF(*[f"_{c}" for c in table.columns]).toDF(*table.columns)


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark a dimension table for broadcast when its planned size is within ``max_bytes``.

    The size is Spark's own estimate from the files and the projection, the
    same statistic its broadcast threshold uses; a larger table is left to
    the planner, which then shuffles both sides.
    """
    from pyspark.sql import functions as F

    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if int(str(size)) <= max_bytes else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows over the session's cores when the input has fewer splits.

    Large inputs already arrive in many splits and pass through without a
    shuffle; a small table in one file would otherwise run in one task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df._jdf.rdd().getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs write their intermediate tables and stream checkpoints there, so
    every executor sees them and a lost executor does not lose them. Only a
    single-machine (``local``) session without the setting gets a fresh
    folder of its own.
    """
    d = _configured_dir(spark)
    if d:
        return d
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        d = tempfile.mkdtemp(prefix="rentwatch-checkpoints-")
        spark.sparkContext.setCheckpointDir(d)
        return d
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor shares")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job's tables under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _configured_dir(spark: SparkSession):
    sc = spark.sparkContext
    return sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, setting ``default`` only where none is set."""
    d = _configured_dir(spark)
    if not d:
        spark.sparkContext.setCheckpointDir(default)
        d = default
    return d
