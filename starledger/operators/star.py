"""Join a fact table to its snowflaked dimensions without duplicating or dropping fact rows."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.keys import deduplicate_by_key, prefilter
from starledger.operators.salting import hot_keys, salted_join
from starledger.runtime import run_concurrently, fits_broadcast
from starledger.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table whose ``key`` has the same name as the foreign key that references it.

    It may contain duplicate keys unless ``unique`` is set.
    """

    name: str
    key: str
    rows: DataFrame
    unique: bool = False

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.rows.columns if name != self.key]

    def members(self) -> DataFrame:
        """Return the rows deduplicated by key, to prevent join fan-out."""
        return self.rows if self.unique else deduplicate_by_key(self.rows, [self.key])

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Dimension":
        """Return a copy with ``func`` applied. The cost is per dimension row, not per fact row."""
        return replace(self, rows=func(self.rows))

    def with_marker(self, name: str) -> "Dimension":
        """Return a copy with an indicator column that is true for matched rows after a join."""
        return replace(self, rows=self.rows.withColumn(name, F.lit(True)))


def join_dimensions(
    rows: DataFrame,
    dimensions: Sequence[Dimension],
    attributes: Collection[str] | None = None,
    *,
    unique_key: str | None = None,
) -> DataFrame:
    """Left-join the dimensions to ``rows``; null or unmatched keys produce null attributes.

    Each dimension must be referenced by a column of ``rows`` or of an earlier dimension, and is
    deduplicated on its join key. When column names collide, the first occurrence is kept.

    Dimensions within the session's broadcast threshold are broadcast. The rest are shuffle-joined
    first, while the rows are still narrow. ``rows`` is shuffled at most once for each of its own
    foreign keys, regardless of snowflake depth.

    Args:
        attributes: the dimension columns to add; defaults to all.
        unique_key: a column that is unique in ``rows`` and therefore needs no salting.
    """
    dimensions = _prune_dimensions(rows.columns, dimensions, attributes)
    shuffle_dims, broadcast_dims = [], []
    for root, *subdimensions in _group_dimension_branches(rows.columns, dimensions):
        if all(fits_broadcast(dimension.rows) for dimension in subdimensions):
            (broadcast_dims if fits_broadcast(root.rows) else shuffle_dims).append(root)
            broadcast_dims += subdimensions
        else:
            shuffle_dims.append(
                root.transform(partial(join_dimensions, dimensions=subdimensions))
            )

    joined = _join_by_shuffle(rows, shuffle_dims, unique_key)
    for dimension in broadcast_dims:
        joined = joined.join(F.broadcast(dimension.members()), dimension.key, "left")
    added_cols = [name for dimension in dimensions for name in dimension.attributes]
    selected_cols = [
        name for name in added_cols if attributes is None or name in attributes
    ]
    return joined.select(*rows.columns, *selected_cols)


def _prune_dimensions(
    columns: Collection[str],
    dimensions: Sequence[Dimension],
    attributes: Collection[str] | None,
) -> list[Dimension]:
    """Prune dimensions to join keys and requested attributes, dropping duplicate attributes."""
    required_cols = {*(attributes or ()), *(dimension.key for dimension in dimensions)}
    seen_cols = set(columns)
    pruned = []
    for dimension in dimensions:
        new_cols = [name for name in dimension.attributes if name not in seen_cols]
        selected_cols = [
            name for name in new_cols if attributes is None or name in required_cols
        ]
        seen_cols.update(selected_cols)
        pruned.append(
            replace(
                dimension, rows=dimension.rows.select(dimension.key, *selected_cols)
            )
        )
    return pruned


def _group_dimension_branches(
    columns: Collection[str], dimensions: Sequence[Dimension]
) -> list[list[Dimension]]:
    """Group dimensions into branches: a root referenced by ``columns``, then its subdimensions."""
    branches, branch_by_column = [], {}
    for dimension in dimensions:
        if dimension.key in columns:
            branch = []
            branches.append(branch)
        elif dimension.key in branch_by_column:
            branch = branch_by_column[dimension.key]
        else:
            raise ValueError(f"No column {dimension.key} refers to {dimension.name}")
        branch.append(dimension)
        branch_by_column |= dict.fromkeys(dimension.attributes, branch)
    return branches


def _join_by_shuffle(
    rows: DataFrame, dimensions: Sequence[Dimension], unique_key: str | None
) -> DataFrame:
    """Left-join dimensions that are too large to broadcast, narrowest first."""
    sorted_dims = sorted(dimensions, key=lambda dimension: len(dimension.attributes))
    joined = rows
    for key in dict.fromkeys(dimension.key for dimension in sorted_dims):
        prefilter_members = partial(prefilter, load=rows, key=[key])
        dims_for_key = [
            dim.transform(prefilter_members) for dim in sorted_dims if dim.key == key
        ]
        if key == unique_key:
            for dimension in dims_for_key:
                joined = joined.join(dimension.members(), key, "left")
        else:
            joined = salted_join(
                joined, key, [dim.rows for dim in dims_for_key], hot_keys(rows, key)
            )
    return joined


def count_by_foreign_key(
    rows: DataFrame,
    dimensions: Sequence[Dimension],
    attributes: Collection[str] | None = None,
) -> list[DataFrame]:
    """Return one DataFrame per foreign key, with each key value's ``count`` and attributes.

    Single-attribute statistics can be computed from these aggregates without joining ``rows``.
    """
    count_dfs = []
    for branch in _group_dimension_branches(
        rows.columns, _prune_dimensions(rows.columns, dimensions, attributes)
    ):
        key = branch[0].key
        key_counts = rows.groupBy(key).count()
        count_dfs.append(
            join_dimensions(key_counts, branch, attributes, unique_key=key).drop(key)
        )
    return count_dfs


def flag_matches(rows: DataFrame, flags: Mapping[str, Dimension]) -> DataFrame:
    """Add a boolean column per dimension, true if the row's key matches. Null keys never match."""
    marked = [dimension.with_marker(flag) for flag, dimension in flags.items()]
    return join_dimensions(rows, marked, flags).fillna(False, list(flags))


def flatten(branch: Sequence[Dimension]) -> DataFrame:
    """Denormalize a snowflake branch into one row per key of its root dimension."""
    root, *subdimensions = branch
    return join_dimensions(root.members(), subdimensions)


def store_flattened(
    columns: Collection[str],
    dimensions: Sequence[Dimension],
    attributes: Collection[str],
) -> list[Dimension]:
    """Materialize ``attributes`` as one flat dimension per foreign key in the fact's ``columns``.

    Joining these is equivalent to joining the original dimensions. This is worthwhile when many
    loads follow, since cleaning, deduplication and flattening then run only once.
    """

    def materialize_branch(branch: Sequence[Dimension]) -> Dimension:
        return replace(branch[0], rows=materialize(flatten(branch)), unique=True)

    branches = _group_dimension_branches(
        columns, _prune_dimensions(columns, dimensions, attributes)
    )
    writes = [partial(materialize_branch, branch) for branch in branches]
    return run_concurrently(dimensions[0].rows.sparkSession, writes) if writes else []


def shared_column_conflicts(
    fact_name: str, fact: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Count rows with conflicting values for each column name shared by multiple tables.

    Returns ``column_name``, ``n_occurrences``, ``kept_from`` (the first table) and ``n_conflicts``:
    the number of rows where a later occurrence is non-null and the first is null or different.
    """
    source_by_column = dict.fromkeys(fact.columns, fact_name)
    duplicates_by_column: dict[str, list[str]] = {}
    renamed_dims = []
    for dimension in dimensions:
        dim_cols = dimension.attributes
        aliases = {
            name: f"{name}_of_{dimension.name}"
            for name in dim_cols
            if name in source_by_column
        }
        for name, alias in aliases.items():
            duplicates_by_column.setdefault(name, []).append(alias)
        source_by_column = dict.fromkeys(dim_cols, dimension.name) | source_by_column
        renamed_dims.append(
            replace(dimension, rows=dimension.rows.withColumnsRenamed(aliases))
        )

    compared_cols = [
        *duplicates_by_column,
        *(
            alias
            for duplicates in duplicates_by_column.values()
            for alias in duplicates
        ),
    ]
    summaries = []
    for name, duplicates in duplicates_by_column.items():
        has_conflict = " OR ".join(
            f"`{dup}` IS NOT NULL AND NOT `{dup}` <=> `{name}`" for dup in duplicates
        )
        metadata_cols = [
            F.lit(name),
            F.lit(1 + len(duplicates)),
            F.lit(source_by_column[name]),
        ]
        summaries.append(F.struct(*metadata_cols, F.count_if(F.expr(has_conflict))))
    summary_schema = "struct<column_name string, n_occurrences int, kept_from string, n_conflicts bigint>"
    return (
        join_dimensions(fact, renamed_dims, compared_cols)
        .agg(F.array(summaries).cast(f"array<{summary_schema}>").alias("findings"))
        .select(F.inline("findings"))
    )
