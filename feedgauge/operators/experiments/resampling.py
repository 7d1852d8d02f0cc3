"""Sampling, Poisson bootstrap, subsample tests and rerandomization.

Random draws are seeded from the data, never from partitioning or row order. Results are therefore
reproducible on any cluster and deterministic across task retries.

Task functions are nested inside their operators so that they are pickled by value. Executors then
need NumPy and PyArrow, but not this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.experiments.study import ArmPair, Study
from feedgauge.operators.experiments.users import count_users_by_outcome
from feedgauge.operators.joins import broadcast_if_small
from feedgauge.operators.ordering import with_row_position
from feedgauge.operators.stats.two_sample import SIDES, welch_ttest
from feedgauge.session import materialize_with_metrics

REPLICATES = 10_000
SAMPLE_SIZE = 500
SEED = 42
OBSERVED_REPLICATE = 0
"""Replicate number reserved for the observed data, where every weight is 1."""

_DRAWS_PER_BATCH = 100_000
_CELLS_PER_ARM = 1024

WeightSampler = Callable[[np.random.Generator, int], np.ndarray]
"""Takes a random generator and a user count, and returns those users' total weight per replicate."""


def sample_per_arm(
    users: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly `size` users from each arm. Smaller arms are returned in full."""
    random_order = [F.xxhash64(F.lit(seed), "exp_group", "user_id"), "user_id"]
    if size <= int(
        users.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the window group limit in each task before the shuffle.
        rank = F.row_number().over(
            Window.partitionBy("exp_group").orderBy(*random_order)
        )
        return users.withColumn("_rank", rank).filter(f"_rank <= {size}").drop("_rank")
    ranked_users = with_row_position(users, random_order, by=["exp_group"])
    return ranked_users.filter(f"position < {size}").select(*users.columns)


def run_subsample_tests(
    users: DataFrame,
    pair: ArmPair,
    size: int = SAMPLE_SIZE,
    replicates: int = REPLICATES,
    seed: int = SEED,
    value: str = "ctr",
) -> DataFrame:
    """Run Welch's t-test per `replicate`, each on independent samples of `size` users per arm.

    Samples are drawn without replacement from users with a non-null value; smaller arms are used in
    full. Users are indexed once and each replicate samples indices, so the cost scales with
    users + replicates * size rather than users * replicates.
    """
    eligible_users = users.filter(
        F.col("exp_group").isin(list(pair)) & F.col(value).isNotNull()
    )
    arms = sorted(set(pair))
    population, metrics = materialize_with_metrics(
        assign_sampling_indices(eligible_users, arms).select(
            "ticket", "is_last", value
        ),
        lasts=F.expr("collect_list(if(is_last, ticket, NULL))"),
    )
    bucket_sizes = np.zeros(len(arms) * _CELLS_PER_ARM, np.int64)
    max_ranks, bucket_ids = np.divmod(
        np.array(metrics["lasts"], np.int64), len(bucket_sizes)
    )
    bucket_sizes[bucket_ids] = max_ranks + 1
    population = broadcast_if_small(population.drop("is_last"), int(bucket_sizes.sum()))

    replicate_ids = users.sparkSession.range(1, replicates + 1).selectExpr(
        "int(id) AS replicate"
    )
    sample_indices = _draw_sample_indices(
        replicate_ids, bucket_sizes, [arms.index(arm) for arm in pair], size, seed
    )
    # Spark estimates `sample_indices` to be as small as `replicate_ids`; the hint avoids broadcasting it.
    samples = sample_indices.hint("merge").join(population, "ticket")
    empty_replicates = None if bucket_sizes.any() else replicate_ids
    return welch_ttest(
        samples, value, 0, 1, by=["replicate"], group="side", groups=empty_replicates
    )


def assign_sampling_indices(users: DataFrame, arms: Sequence[int]) -> DataFrame:
    """Add `ticket`, an index that encodes each user's hash bucket and rank within it.

    `is_last` flags the last user in each bucket. Uniform sampling needs no global order within an
    arm, so this takes one shuffle and no sampling pass for range partitioning.
    """
    arm_index = f"(array_position(array({', '.join(map(str, arms))}), exp_group) - 1)"
    bucket_expr = f"{arm_index} * {_CELLS_PER_ARM} + pmod(xxhash64(user_id), {_CELLS_PER_ARM}) AS cell"
    bucket_window = "OVER (PARTITION BY cell ORDER BY user_id)"
    return users.selectExpr("*", bucket_expr).selectExpr(
        *users.columns,
        f"(row_number() {bucket_window} - 1L) * {len(arms) * _CELLS_PER_ARM} + cell AS ticket",
        f"lead(cell) {bucket_window} IS NULL AS is_last",
    )


def compute_false_positive_rate(
    test_results: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Compute the fraction of significant A/A tests. A valid split gives about `alpha`."""
    return test_results.selectExpr(
        "count(*) AS replicates",
        f"count_if(p_value <= {alpha}) AS significant",
        "try_divide(significant, replicates) AS rate",
    )


def poisson_bootstrap(
    users: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Compute each arm's pooled `ctr` per `replicate`, with an independent Poisson(1) weight per user.

    `OBSERVED_REPLICATE` is unweighted. The weights of m users with the same likes and views sum to
    one Poisson(m) draw, so the cost scales with the number of distinct outcomes rather than users.
    """

    def sample_weights(rng: np.random.Generator, num_users: int) -> np.ndarray:
        return rng.poisson(num_users, replicates)

    sums = _compute_replicate_sums(
        count_users_by_outcome(users), ["likes", "views"], sample_weights, seed
    )
    return sums.selectExpr("replicate", "exp_group", "try_divide(likes, views) AS ctr")


def compute_bootstrap_differences(
    users: DataFrame,
    pairs: Sequence[ArmPair],
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute both arms' CTR and treatment minus control per pair and replicate.

    The result includes `OBSERVED_REPLICATE`.
    """
    study = Study.of_units(poisson_bootstrap(users, replicates, seed), pairs)
    all_replicates = study.comparisons.selectExpr(
        "*", f"explode(sequence({OBSERVED_REPLICATE}, {replicates})) AS replicate"
    )
    pivot_aggs = [
        F.expr(f"max(ctr) FILTER (WHERE exp_group = {side}) AS ctr_{side}")
        for side in SIDES
    ]
    return (
        study.units.unionByName(all_replicates, allowMissingColumns=True)
        .groupBy(*study.keys, "replicate")
        .agg(*pivot_aggs)
        .selectExpr("*", "ctr_treatment - ctr_control AS diff")
    )


def compute_bootstrap_interval(
    differences: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Return each pair's observed `diff`, percentile interval and fraction of replicates below 0."""
    resampled_filter = f"FILTER (WHERE replicate != {OBSERVED_REPLICATE})"
    tail_prob = (1 - confidence_level) / 2
    return differences.groupBy("control", "treatment").agg(
        F.expr(f"max(diff) FILTER (WHERE replicate = {OBSERVED_REPLICATE}) AS diff"),
        F.expr(f"percentile(diff, {tail_prob}) {resampled_filter} AS ci_low"),
        F.expr(f"percentile(diff, {1 - tail_prob}) {resampled_filter} AS ci_high"),
        F.expr(f"avg(int(diff < 0)) {resampled_filter} AS share_worse"),
    )


def rerandomization_test(
    users: DataFrame,
    pair: ArmPair,
    replicates: int = REPLICATES,
    seed: int = SEED,
    value: str = "ctr",
) -> DataFrame:
    """Test treatment minus control in mean `value` by reassigning each unit with probability 0.5.

    A replicate is extreme if its absolute difference is at least the observed one or an arm is empty.
    The Bernoulli assignments of m units with the same value sum to one binomial draw.
    """
    control_count, treatment_count = (f"count_if(exp_group = {arm})" for arm in pair)
    value_counts = (
        users.filter(F.col("exp_group").isin(list(pair)) & F.col(value).isNotNull())
        .groupBy(F.expr(f"double({value}) AS amount"))
        .agg(F.expr(f"{control_count} AS a"), F.expr(f"{treatment_count} AS b"))
    )
    value_counts, metrics = materialize_with_metrics(
        value_counts,
        n_control=F.expr("coalesce(sum(a), 0)"),
        n_treatment=F.expr("coalesce(sum(b), 0)"),
        amount=F.expr("coalesce(sum((a + b) * amount), 0)"),
        diff=F.expr(
            "try_divide(sum(b * amount), sum(b)) - try_divide(sum(a * amount), sum(a))"
        ),
    )

    def sample_weights(rng: np.random.Generator, num_users: int) -> np.ndarray:
        return rng.binomial(num_users, 0.5, replicates)

    outcome_counts = value_counts.selectExpr(
        f"{pair[1]} AS exp_group", "1 AS units", "amount", "a + b AS users"
    )
    treatment_sums = _compute_replicate_sums(
        outcome_counts, ["units", "amount"], sample_weights, seed
    )
    units, amount = F.col("units"), F.col("amount")
    control_mean = F.try_divide(
        metrics["amount"] - amount,
        metrics["n_control"] + metrics["n_treatment"] - units,
    )
    observed_diff = F.lit(metrics["diff"]).cast("double")
    is_extreme = (
        F.abs(F.try_divide(amount, units) - control_mean)
        >= F.abs(observed_diff) - 1e-12
    )
    extreme_count = F.count_if(F.coalesce(is_extreme, F.lit(True)))
    return treatment_sums.filter(f"replicate != {OBSERVED_REPLICATE}").select(
        F.lit(metrics["n_control"]).cast("long").alias("n_control"),
        F.lit(metrics["n_treatment"]).cast("long").alias("n_treatment"),
        observed_diff.alias("diff"),
        F.when(observed_diff.isNotNull(), (1 + extreme_count) / (1 + replicates)).alias(
            "p_value"
        ),
    )


def _draw_sample_indices(
    replicate_ids: DataFrame,
    bucket_sizes: np.ndarray,
    arm_indices: Sequence[int],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample up to `size` distinct `ticket` indices per replicate and `side` from that arm's buckets."""
    bucket_offsets = np.cumsum(bucket_sizes) - bucket_sizes
    arm_sizes = bucket_sizes.reshape(-1, _CELLS_PER_ARM).sum(axis=1)
    arm_ranges = [
        (int(bucket_offsets[arm * _CELLS_PER_ARM]), int(arm_sizes[arm]))
        for arm in arm_indices
    ]
    sample_sizes = [min(size, arm_size) for _, arm_size in arm_ranges]
    sides = np.repeat(np.arange(len(arm_ranges), dtype=np.int8), sample_sizes)
    replicates_per_batch = max(1, _DRAWS_PER_BATCH // max(1, len(sides)))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, replicates_per_batch):
                replicates = (
                    batch["replicate"].slice(start, replicates_per_batch).to_numpy()
                )
                rngs = (
                    np.random.default_rng([seed % 2**64, int(r)]) for r in replicates
                )
                sample_positions = [
                    offset
                    + np.sort(
                        rng.choice(arm_size, sample_size, replace=False, shuffle=False)
                    )
                    for rng in rngs
                    for (offset, arm_size), sample_size in zip(arm_ranges, sample_sizes)
                ]
                positions = np.concatenate(sample_positions)
                bucket_ids = np.searchsorted(bucket_offsets, positions, "right") - 1
                yield pa.record_batch(
                    {
                        "replicate": np.repeat(replicates, len(sides)),
                        "side": np.tile(sides, len(replicates)),
                        "ticket": (positions - bucket_offsets[bucket_ids])
                        * len(bucket_offsets)
                        + bucket_ids,
                    }
                )

    return replicate_ids.mapInArrow(
        sample_partition, "replicate int, side tinyint, ticket bigint"
    )


def _compute_replicate_sums(
    outcome_counts: DataFrame,
    value_cols: Sequence[str],
    sampler: WeightSampler,
    seed: int,
) -> DataFrame:
    """Compute randomly weighted sums of `value_cols` per arm and replicate.

    Each input row holds an outcome and its `users` count. Each task accumulates its rows into one
    vector per arm and value column, so the weights are never stored or shuffled.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_arm: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                rng = np.random.default_rng(row["stream"] % 2**64)
                weights = np.append(float(row["users"]), sampler(rng, row["users"]))
                weighted_values = np.outer([row[name] for name in value_cols], weights)
                sums_by_arm[row["exp_group"]] = (
                    sums_by_arm.get(row["exp_group"], 0) + weighted_values
                )
        for arm, sums in sums_by_arm.items():
            replicate_ids = np.arange(sums.shape[1], dtype=np.int32)
            columns = [np.full_like(replicate_ids, arm), replicate_ids, *sums]
            yield pa.record_batch(
                columns, names=["exp_group", "replicate", *value_cols]
            )

    num_partitions = outcome_counts.sparkSession.sparkContext.defaultParallelism
    schema = ", ".join(
        ["exp_group int", "replicate int", *(f"{name} double" for name in value_cols)]
    )
    return (
        outcome_counts.withColumn(
            "stream", F.xxhash64(F.lit(seed), "exp_group", *value_cols)
        )
        .repartition(num_partitions, "stream")
        .mapInArrow(aggregate_partition, schema)
        .groupBy("exp_group", "replicate")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
