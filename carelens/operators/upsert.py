"""Keyed merges into persistent tables stored as versioned Parquet folders.

Each merge writes a complete new version next to the old ones and then
marks it complete, so a reader never sees a half-written table and a
stopped merge leaves the previous version current. Versions are folders
``v=<n>`` under the table folder; the current one is the largest complete
``n``.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources import staging


def _versions(spark: SparkSession, table_dir: str, complete_only: bool = True) -> list[int]:
    if not staging.path_exists(spark, table_dir):
        return []
    fs, p = staging._fs(spark, table_dir)
    out = []
    for st in fs.listStatus(p):
        m = re.fullmatch(r"v=(\d+)", st.getPath().getName())
        if m and (not complete_only or staging.is_complete(spark, st.getPath().toString())):
            out.append(int(m.group(1)))
    return sorted(out)


def current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current version of the table, or None when nothing was merged yet."""
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table_dir, f"v={versions[-1]}", "data"))


def merge_by_key(spark: SparkSession, table_dir: str, updates: DataFrame, key: str, version_col: str,
                 version_value) -> DataFrame:
    """Merge ``updates`` into the table by ``key``.

    A new key is inserted and a key whose values differ is updated, both
    stamped with ``version_value``; keys with unchanged values, and keys
    absent from ``updates``, keep their row. Merging the same rows again
    changes nothing. Returns the new current version.
    """
    value_cols = [c for c in updates.columns if c != key]
    incoming = updates.withColumn(version_col, F.lit(version_value))
    target = current(spark, table_dir)
    if target is None:
        merged = incoming
    else:
        t = target.alias("t")
        u = incoming.alias("u")
        joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer")
        same = F.lit(True)
        for c in value_cols:
            same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"u.{c}"))
        take_new = F.col(f"t.{key}").isNull() | (F.col(f"u.{key}").isNotNull() & ~same)
        merged = joined.select(*[F.when(take_new, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                                 for c in [key] + value_cols + [version_col]])
    # A version folder left by a stopped merge is never reused or read.
    nxt = (_versions(spark, table_dir, complete_only=False) or [0])[-1] + 1
    path = os.path.join(table_dir, f"v={nxt}")
    generation = staging.begin_stage(spark, path)
    merged.write.mode("append").parquet(os.path.join(path, "data"))
    staging.mark_complete(spark, path, generation)
    return spark.read.parquet(os.path.join(path, "data"))
