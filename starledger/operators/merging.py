"""Incrementally merge a load into a stored table, touching only the affected partitions.

Merges are idempotent: an interrupted merge can be retried, and repeating a load is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.keys import (
    first_per_key,
    deduplicate_by_key,
    prefilter,
    split_possible,
    anti_join_keys,
)
from starledger.runtime import fits_broadcast
from starledger.sources.files import list_names
from starledger.sources.parquet_tables import write_partitions
from starledger.sources.scratch import Workspace
from starledger.sources.versioned import VersionedTable


def month_number(timestamp_col: str) -> str:
    """Return a SQL expression for a timestamp column's month as a yyyyMM integer, e.g. 202412."""
    return f"year(`{timestamp_col}`) * 100 + month(`{timestamp_col}`)"


def upsert_latest(
    table: VersionedTable, load: DataFrame, key: Sequence[str], timestamp_col: str
) -> None:
    """Upsert ``load`` into ``table``, keeping the latest row per key by ``timestamp_col``.

    The key and timestamp must be non-null. The table is partitioned by month of ``timestamp_col``.
    Only existing keys within the load's key range are read, and only those that pass a Bloom filter
    built from the load are shuffled. A partition is rewritten only if the load updates one of its
    rows, and its unchanged rows are copied without a shuffle.
    """
    latest = first_per_key(load, key, F.desc(timestamp_col))
    month_expr = month_number(timestamp_col)
    if not table.version:
        table.commit(latest, month_expr)
        return
    min_key, max_key = load.agg(F.min(key[0]), F.max(key[0])).first()
    existing = (
        table.read()
        .where(F.col(key[0]).between(min_key, max_key))
        .select(*key, timestamp_col)
    )
    if not fits_broadcast(existing):
        existing, _ = split_possible(existing, load.select(*key))
    with Workspace(load.sparkSession) as workspace:
        joined = latest.join(
            existing.withColumnRenamed(timestamp_col, "_stored"), list(key), "left"
        )
        upserts = workspace.store(
            joined.where(f"_stored IS NULL OR `{timestamp_col}` > _stored")
        )
        affected_months = upserts.selectExpr(month_number("_stored")).distinct()
        if months := {month for (month,) in affected_months.collect()}:
            updated_keys = upserts.where("_stored IS NOT NULL").select(*key)
            unchanged = anti_join_keys(table.read(months), updated_keys)
            table.commit(
                upserts.select(load.columns), month_expr, months, carried=unchanged
            )


def append_new_keys(
    path: str,
    batch_df: DataFrame,
    key: Sequence[str],
    timestamp_col: str,
    batch_id: int,
) -> None:
    """Deduplicate a batch by key and append the rows whose key is in no earlier batch.

    The key must be non-null. The table is plain Parquet, partitioned by the ``month`` of
    ``timestamp_col`` and by ``batch``. It also serves as the deduplication state, which never
    expires. ``timestamp_col`` must be part of the key, so the lookup reads only the key columns
    within the batch's time range in each month.
    """
    incoming = batch_df.selectExpr(
        "*", f"{month_number(timestamp_col)} AS month", f"{batch_id}L AS batch"
    )
    existing_keys = (
        _read_overlapping_rows(path, incoming, timestamp_col)
        .where(f"batch < {batch_id}")
        .select(*key)
    )
    new_rows = deduplicate_by_key(incoming, key).join(
        prefilter(existing_keys, batch_df, key), list(key), "left_anti"
    )
    write_partitions(
        new_rows.select(incoming.columns), path, ["month", "batch"], keep_others=True
    )


def _read_overlapping_rows(
    path: str, incoming: DataFrame, timestamp_col: str
) -> DataFrame:
    """Read the stored rows between the batch's minimum and maximum timestamp in each month."""
    spark = incoming.sparkSession
    existing_partitions = list_names(spark, path)
    bounds = [F.min(timestamp_col).cast("string"), F.max(timestamp_col).cast("string")]
    filters_by_path = {
        f"{path}/month={month}": f"`{timestamp_col}` BETWEEN '{min_ts}' AND '{max_ts}'"
        for month, min_ts, max_ts in incoming.groupBy("month").agg(*bounds).collect()
        if f"month={month}" in existing_partitions
    }
    if not filters_by_path:
        return incoming.where("false")
    reader = spark.read.schema(incoming.schema).option("basePath", path)
    return reader.parquet(*filters_by_path).where(" OR ".join(filters_by_path.values()))
