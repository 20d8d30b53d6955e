"""Keyed tables maintained by idempotent merges.

A keyed table keeps, per key, the row with the greatest version (event time
and id, or arrival position).  Merging a batch is ``union`` then
``max_by`` per key: re-applying the same rows, or replaying a batch after a
restart, leaves the same table.  Deletions are kept as tombstones so a
replayed older update cannot bring a deleted key back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.session import run_folder


def latest_per_key(df: DataFrame, keys: list[str], version: Column, columns: list[str]) -> DataFrame:
    """One row per key: the values of its greatest ``version``.

    ``max_by`` is a partial aggregate, so hot keys combine map-side.
    """
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*columns), version).alias("_v"))
    return picked.select(*keys, "_v.*")


def merge_keyed(existing: DataFrame | None, changes: DataFrame, keys: list[str],
                version_cols: list[str]) -> DataFrame:
    """Upsert ``changes`` into ``existing`` by key; the greatest version wins."""
    rows = changes if existing is None else existing.unionByName(changes)
    value_cols = [c for c in rows.columns if c not in keys]
    return latest_per_key(rows, keys, F.struct(*version_cols), value_cols)


def write_beside(df: DataFrame, job: str, name: str) -> str:
    """Write a job's further output to a folder of this run under ``spark.checkpoint.dir``; returns the path."""
    path = f"{run_folder(df.sparkSession, job)}/{name}"
    df.write.parquet(path)
    return path
