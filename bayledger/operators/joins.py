"""Skew-aware joins of a large DataFrame to a lookup table of any size with few rows per key.

The lookup table is broadcast only after a size check. Above the threshold, both sides are shuffled. Hot keys are
then salted in proportion to their row counts, and their rows are distributed by the hash of the ``spread_by`` column.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.operators.skew import find_hot_keys, task_count, with_salt_count
from bayledger.sources.scratch import materialize

# Salts are hash-partitioned, so several can collide in one task. Using this many times more evens out the load.
_SALT_MULTIPLIER = 16


def can_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _repartition_and_join(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str, tasks: int
) -> DataFrame:
    """Perform a null-safe join in ``tasks`` partitions, which Spark will not coalesce even if the rows compress well."""
    aliases = {key: f"_right_{key}" for key in keys}
    dtypes = dict(rows.dtypes)
    # Struct equality is also null-safe. With ``eqNullSafe``, Spark would shuffle both sides a second time.
    row_key = F.struct(*keys)
    group_key = F.struct(
        *(F.col(alias).cast(dtypes[key]).alias(key) for key, alias in aliases.items())
    )
    partitioned_groups = groups.withColumnsRenamed(aliases).repartition(
        tasks, group_key
    )
    return (
        rows.repartition(tasks, row_key)
        .join(partitioned_groups, row_key == group_key, how)
        .drop(*aliases.values())
    )


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a much smaller dimension table, materializing it if needed. Null keys never match."""
    if not can_broadcast(dimension):
        # The planner greatly overestimates a derived table's size; materializing gives it the exact file size.
        dimension = materialize(dimension)
    if can_broadcast(dimension):
        return rows.join(F.broadcast(dimension), key, how)
    joined = join_groups(
        rows, dimension.filter(F.col(key).isNotNull()), [key], spread_by, how
    )
    return joined.select(key, *joined.drop(key).columns)


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    counted_in: DataFrame | None = None,
    weight: Column | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Perform a null-safe join to a materialized table of groups, salting hot keys in proportion to their row counts.

    Hot keys are detected by counting ``rows``, or ``counted_in`` if given as a cheaper source with the same keys.
    Each counted row contributes ``weight``, so a table of precomputed group sizes can be used instead of the rows.
    With ``task_rows``, each task of a shuffle join sorts about that many rows, even if the session has few partitions.
    """
    if can_broadcast(groups):
        return join_null_safe(rows, F.broadcast(groups), keys, how)
    # Cast the keys so that both sides produce the same hash, even if one uses a narrower type.
    key_hash = F.xxhash64(
        *(F.col(key).cast(sql_type) for key, sql_type in rows.select(*keys).dtypes)
    )
    count_source = rows if counted_in is None else counted_in
    tasks = None
    join_fn = join_null_safe
    if task_rows:
        total_rows = (
            count_source.count()
            if weight is None
            else count_source.agg(F.sum(weight)).first()[0] or 0
        )
        tasks = task_count(rows.sparkSession, total_rows, task_rows)
        join_fn = partial(_repartition_and_join, tasks=tasks)
    hot_keys = find_hot_keys(count_source, key_hash, weight, tasks=tasks)
    if not hot_keys:
        return join_fn(rows, groups, keys, how)
    if task_rows:
        hot_keys = {
            key: load._replace(salts=load.salts * _SALT_MULTIPLIER)
            for key, load in hot_keys.items()
        }
    salts = F.col("_salts")
    salted_rows = with_salt_count(rows, key_hash, hot_keys, "_salts").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), salts)
    )
    replicated_groups = with_salt_count(
        groups, key_hash, hot_keys, "_salts"
    ).withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return join_fn(
        salted_rows.drop("_salts"),
        replicated_groups.drop("_salts"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")
