"""Exact distinct user counts for several groupings of the profile dimensions at once.

A direct distinct count would shuffle every user once per grouping. Nearly all users have a single
profile per time bucket, so their counts are additive. Only users with several profiles keep their id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.measures import likes_and_views, totals


def aggregate_profile_cells(
    feed: DataFrame, bucket: str, dimensions: Sequence[str]
) -> DataFrame:
    """Pre-aggregate feed events per `bucket` and profile, for roll-up with `cell_totals`.

    The window processes one row per user and profile, regardless of the user's event count.
    """
    per_user = feed.groupBy(bucket, "user_id", *dimensions).agg(*likes_and_views())
    has_multiple_profiles = f"count(*) OVER (PARTITION BY {bucket}, user_id) > 1"
    return (
        per_user.selectExpr(
            "*", f"if({has_multiple_profiles}, user_id, NULL) AS changing_user"
        )
        .groupBy(bucket, *dimensions, "changing_user")
        .agg(F.expr("count(user_id) AS users"), *totals(["likes", "views"]))
    )


def cell_totals(users_alias: str) -> list[Column]:
    """Return roll-up aggregates for `aggregate_profile_cells`: distinct users, likes and views."""
    distinct_users = (
        "sum(if(changing_user IS NULL, users, 0)) + count(DISTINCT changing_user)"
    )
    return [F.expr(f"{distinct_users} AS {users_alias}"), *totals(["likes", "views"])]
