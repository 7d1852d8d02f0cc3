"""Join helpers for skewed keys, null-safe matching and size-bounded broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 200
_SALT_COLUMN = "_salt"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `max_rows` is at most `BROADCAST_ROWS`.

    `max_rows` must be a guaranteed upper bound on the row count. Above the limit, the DataFrame
    is returned without a hint and the join shuffles.
    """
    return F.broadcast(df) if max_rows <= BROADCAST_ROWS else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal. Each join key appears once in the output."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def frequent_keys(key: str) -> Column:
    """Return an aggregate expression for the `MAX_HOT_KEYS` most frequent values of a column.

    The result is approximated with a fixed-size sketch, but includes every value that accounts
    for at least 1% of the rows.
    """
    return F.expr(
        f"array_compact(approx_top_k(`{key}`, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS}).item)"
    )


def find_hot_keys(df: DataFrame, *keys: str) -> list[int]:
    """Return the most frequent ids in any of the given columns, computed in one pass."""
    top_values = df.agg(*map(frequent_keys, keys)).first()
    return sorted({value for values in top_values for value in values})


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Join `facts` to a `lookup` with few rows per key, salting `hot_keys` to avoid skew.

    Lookup rows for a hot key are replicated for every salt value. Fact rows are salted by a hash
    of their content and source partition id, which spreads even duplicate rows while staying
    deterministic across task retries. `hot_keys` affects only partition balance, never the result.
    `how` must be `inner` or `left`.
    """
    if not hot_keys:
        return facts.join(lookup, key, how)
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = f"if(`{key}` IN ({', '.join(str(int(value)) for value in hot_keys)}), {num_salts}, 1)"
    salted_facts = facts.selectExpr(
        "*", f"pmod(hash(spark_partition_id(), *), {salts_per_key}) AS {_SALT_COLUMN}"
    )
    salted_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {salts_per_key} - 1)) AS {_SALT_COLUMN}"
    )
    return salted_facts.join(salted_lookup, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)
