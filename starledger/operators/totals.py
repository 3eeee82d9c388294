"""Incrementally maintained totals per key, with amortized cost proportional to batch size.

Each batch's totals are appended as increments. Once the increments are as large as the base totals,
both are compacted into a new base, so compaction costs about as much overall as the appends.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.runtime import estimate_size_bytes, fits_broadcast
from starledger.sources.versioned import VersionedTable

_SETTLED, _INCREMENTS = 0, 1

# Beyond this limit, the increments are compacted into one to keep the file count low.
_MAX_INCREMENTS = 16


def add_totals(
    table: VersionedTable, totals: DataFrame, key: Sequence[str], batch_id: int
) -> None:
    """Add a batch's ``totals`` (one row per key), skipping batches that are already committed.

    All non-key columns are summed.
    """
    if table.has_batch(batch_id):
        return
    partitions = table.partitions
    target = _INCREMENTS
    to_compact = []
    if _SETTLED not in partitions:
        target = _SETTLED
    elif estimate_size_bytes(table.read([_INCREMENTS])) >= estimate_size_bytes(
        table.read([_SETTLED])
    ):
        target = _SETTLED
        to_compact = [_SETTLED, _INCREMENTS]
    elif len(partitions.get(_INCREMENTS, ())) >= _MAX_INCREMENTS:
        to_compact = [_INCREMENTS]
    if to_compact:
        totals = _sum_by_key(totals.unionByName(table.read(to_compact)), key)
    table.commit(totals, target, replacing=to_compact, batch_id=batch_id)


def read_totals(table: VersionedTable, key: Sequence[str]) -> DataFrame:
    """Return the current totals, one row per key. The key must be non-null.

    With small increments and a large base, only the base rows with matching keys are shuffled.
    """
    if _INCREMENTS not in table.partitions:
        return table.read()
    base = table.read([_SETTLED])
    increments = table.read([_INCREMENTS])
    updated_keys = increments.select(*key)
    if not fits_broadcast(updated_keys) or fits_broadcast(base):
        return _sum_by_key(table.read(), key)
    matched, unmatched = (
        base.join(F.broadcast(updated_keys), list(key), how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(_sum_by_key(matched.unionByName(increments), key))


def _sum_by_key(totals: DataFrame, key: Sequence[str]) -> DataFrame:
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in totals.dtypes
        if name not in key
    ]
    return totals.groupBy(*key).agg(*sums)
