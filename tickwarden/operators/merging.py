"""Union, join and upsert helpers. Join keys use null-safe equality, so a null key matches a null key."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def join_on(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join without duplicating the join key columns."""
    right_aliases = {name: f"_other_{name}" for name in key_cols}
    conditions = [col(name).eqNullSafe(col(right_aliases[name])) for name in key_cols]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing rows that match on ``key_cols`` and inserting the rest.

    If ``source`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``like`` for the anti join.
    """
    return join_on(
        target,
        (source if like is None else like).select(*key_cols),
        key_cols,
        "left_anti",
    ).unionByName(source)
