"""Stratified random assignment of users to arms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.cube.profiles import PROFILE, current_profiles
from feedgauge.operators.ordering import running_sum_by_hash_range
from feedgauge.session import get_shuffle_partitions

STRATUM_COLUMNS = (*PROFILE, "previous_group")


def user_strata(feed: DataFrame, profile_changes: DataFrame) -> DataFrame:
    """Return the current profile and `previous_group` of every user in either table.

    `previous_group` is the arm of the user's latest event with a non-null time and arm. Ties go to
    the lowest arm.
    """
    is_valid = "event_time IS NOT NULL AND exp_group IS NOT NULL"
    latest_event = f"max(struct(event_time, -bigint(exp_group), exp_group)) FILTER (WHERE {is_valid})"
    events_by_user = feed.filter("user_id IS NOT NULL").groupBy("user_id")
    previous_groups = events_by_user.agg(
        F.expr(f"({latest_event}).exp_group AS previous_group")
    )
    return previous_groups.join(
        current_profiles(profile_changes), "user_id", "full"
    ).select("user_id", *STRATUM_COLUMNS)


def stratified_split(
    users: DataFrame,
    arms: Sequence[int],
    strata: Sequence[str] = STRATUM_COLUMNS,
    seed: int = 42,
) -> DataFrame:
    """Assign `exp_group` so that arm sizes differ by at most one user in every stratum.

    Users are randomly ordered within each stratum and assigned round-robin. The arm order is also
    randomized per stratum, so that remainders do not favour any arm. `users` is read twice.
    """
    if not arms or len(set(arms)) < len(arms):
        raise ValueError(f"need one or more different arms, not {list(arms)}")
    hashed_users = users.selectExpr(
        "*", f"xxhash64({seed}L, user_id) AS draw", "1 AS one"
    )
    num_buckets = get_shuffle_partitions(users.sparkSession)
    ranked_users, _ = running_sum_by_hash_range(
        hashed_users, "one", ["draw", "user_id"], strata, num_buckets
    )
    stratum_key = f"to_json(struct({', '.join(strata)}))"
    hashed_arms = ", ".join(
        f"struct(xxhash64({seed}L, {stratum_key}, {arm}), {arm} AS arm)" for arm in arms
    )
    assignment_expr = (
        f"sort_array(array({hashed_arms}))[before % {len(arms)}].arm AS exp_group"
    )
    return ranked_users.selectExpr(*users.columns, assignment_expr)
