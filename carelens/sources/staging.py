"""Stage storage: tables handed between pipeline stages, documents for the
dashboards, and completion markers that let a stopped run resume.

Every path is a folder on the shared file system (local, HDFS or an object
store), written through Spark; completion is recorded by a marker written
only after all of a stage's outputs.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_COMPLETE_"
STARTED = "_STARTED_"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_table(df: DataFrame, path: str) -> int:
    """Persist a stage table, replacing any earlier copy; returns the rows
    written, counted while writing (no second pass over the data)."""
    observed, obs = _observed(df)
    observed.write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_json(df: DataFrame, path: str) -> int:
    """Write records as JSON lines (missing values as null); returns the records written."""
    observed, obs = _observed(df)
    observed.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return int(obs.get["rows"])


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def _json_type(t: T.DataType) -> T.DataType:
    """The type to read back from JSON: object keys are always text."""
    if isinstance(t, T.MapType):
        return T.MapType(T.StringType(), _json_type(t.valueType), t.valueContainsNull)
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_json_type(t.elementType), t.containsNull)
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _json_type(f.dataType), f.nullable) for f in t.fields])
    return t


def stored_documents(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write records as JSON lines and return what was written, with their types."""
    write_json(df, path)
    back = read_json(spark, path, _json_type(df.schema))
    return back.select([F.col(f.name).cast(f.dataType).alias(f.name) if _json_type(f.dataType) != f.dataType
                        else F.col(f.name) for f in df.schema.fields])


def write_text_lines(df: DataFrame, column: str, path: str) -> int:
    observed, obs = _observed(df.select(column))
    observed.write.mode("overwrite").text(path)
    return int(obs.get["rows"])


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none when it does not exist."""
    fs, p = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def _markers(spark: SparkSession, stage_dir: str, prefix: str) -> list[str]:
    return sorted(n[len(prefix):] for n in names_in(spark, stage_dir) if n.startswith(prefix))


def settings_digest(*settings) -> str:
    """A short digest of a run's settings, equal for equal settings in any process."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:12]


def begin_stage(spark: SparkSession, stage_dir: str, digest: str = "") -> str:
    """Record a new attempt at the stage under the settings of ``digest`` and
    return its generation id.

    Generation ids sort by start time; a stage is complete only when its
    latest attempt wrote a completion marker, so nothing is ever deleted.
    """
    generation = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{digest}"
    _touch(spark, os.path.join(stage_dir, STARTED + generation))
    return generation


def mark_complete(spark: SparkSession, stage_dir: str, generation: str) -> None:
    """Record that every output of attempt ``generation`` is written."""
    _touch(spark, os.path.join(stage_dir, MARKER + generation))


def is_complete(spark: SparkSession, stage_dir: str) -> bool:
    started = _markers(spark, stage_dir, STARTED)
    return bool(started) and started[-1] in set(_markers(spark, stage_dir, MARKER))


def run_outdated(spark: SparkSession, stages, stage_dir, run_stage, digest: str, stop_after: str | None = None) -> None:
    """Run, in order, every stage that is not complete, ran under other settings
    or started before the latest attempt at the stage it follows."""
    previous = ""
    for stage in stages:
        latest = max(_markers(spark, stage_dir(stage), STARTED), default="")
        if not (is_complete(spark, stage_dir(stage)) and latest.endswith(f"-{digest}") and latest > previous):
            run_stage(stage)
            latest = max(_markers(spark, stage_dir(stage), STARTED))
        previous = latest
        if stage == stop_after:
            break


# So many rows are compared in one task, however large the table.
COMPARED_ROWS = 1_000_000


def rows_that_differ(a: DataFrame, b: DataFrame, n_rows: int) -> DataFrame:
    """Distinct rows that ``a`` and ``b`` do not hold equally often (nulls compare
    equal), in one pass: a row counts +1 in ``a`` and -1 in ``b``.

    ``n_rows`` is about how many rows they have together. Few rows are equal, so adding up
    before the shuffle would only fill the memory of the tasks that read; rows are dealt out first.
    """
    sides = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    return (sides.repartition(n_rows // COMPARED_ROWS + 1, *a.columns)
            .groupBy(*a.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0").drop("_more"))


def stage_and_reload(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table under ``folder`` (overwriting), read it back and report
    (table_name, rows_written, rows_read, same). Rows are counted while writing."""
    reports = []
    for name, df in tables.items():
        path = os.path.join(folder, name)
        written = write_table(df, path)
        back = read_table(spark, path)
        differing = rows_that_differ(df, back, 2 * written).select(F.count(F.lit(1))).scalar()
        reports.append(back.select(
            F.lit(name).alias("table_name"), F.lit(written).cast("bigint").alias("rows_written"),
            F.count(F.lit(1)).alias("rows_read"), (differing == 0).alias("same")))
    return reduce(DataFrame.unionByName, reports)
