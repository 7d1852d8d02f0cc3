"""End-to-end experiment analysis jobs that return test results and write chart data.

Each job scans the feed once and reuses the materialized per-user table for all later steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import AA_PAIR, AA_WEEK, AB_PAIR, AB_PAIRS, AB_WEEK
from feedgauge.operators.experiments.resampling import (
    OBSERVED_REPLICATE,
    REPLICATES,
    SAMPLE_SIZE,
    SEED,
    compute_bootstrap_differences,
    compute_false_positive_rate,
    run_subsample_tests,
)
from feedgauge.operators.experiments.study import (
    SMOOTHING_ALPHA,
    ArmPair,
    Study,
    filter_experiment_events,
)
from feedgauge.operators.experiments.summaries import (
    summarize_ab_test,
    build_linearization_study,
    compute_ctr_variants,
    compare_linearization,
)
from feedgauge.operators.experiments.users import BUCKETS, summarize_arms, user_ctr
from feedgauge.operators.reshape import unpivot_metrics
from feedgauge.operators.stats.histograms import compute_histogram
from feedgauge.periods import Period
from feedgauge.session import concurrently, materialize
from feedgauge.sources.inputs import read_feed
from feedgauge.sources.outputs import ARM_SIZES, BOOTSTRAP_REPLICATES, HISTOGRAMS
from feedgauge.sources.warehouse import TableSpec, Output, Warehouse

# Fixed histogram bin count per metric. Unlisted metrics derive their bin count from the data.
HISTOGRAM_BINS = {
    "p_value": 100,
    "smoothed_ctr": 50,
    "bootstrap_ctr": 50,
    "bucket_ctr": 20,
}
# Metrics binned over a separate range for each arm. Other metrics share bin edges across arms.
SEPARATE_RANGE_METRICS = ("smoothed_ctr", "bootstrap_ctr")
_SERIES_KEYS = ("control", "treatment", "metric")


def aa_test_job(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    period: Period = AA_WEEK,
    pair: ArmPair = AA_PAIR,
    size: int = SAMPLE_SIZE,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Validate randomization with a full-sample A/A test and the subsample false positive rate.

    Writes histograms of CTR and of the subsample p-values. The p-values should be uniform.
    """
    users_df = _load_user_ctr(spark, data_dir, period, [pair])
    tests_df, ctr_hist_df = concurrently(
        spark,
        lambda: materialize(
            run_subsample_tests(users_df, pair, size, replicates, seed)
        ),
        lambda: _auto_bin_histograms(
            _with_arm_pair(unpivot_metrics(users_df, ["exp_group"], ["ctr"]), pair)
        ),
    )
    p_values_df = _with_arm_pair(unpivot_metrics(tests_df, [], ["p_value"]), pair)
    p_value_hist_df = _fixed_bin_histograms(
        p_values_df.withColumn("exp_group", F.lit(None).cast("int"))
    )
    _AnalysisOutputs(spark, output, "aa", period, [pair]).store(
        HISTOGRAMS, ctr_hist_df, p_value_hist_df
    )

    full_test_df = Study.of_units(users_df, [pair]).welch("ctr")
    full_test_df = full_test_df.selectExpr(
        "n_control AS n_a", "n_treatment AS n_b", "t", "p_value"
    )
    combined_df = full_test_df.unionByName(
        compute_false_positive_rate(tests_df), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        *(f"max({name}) AS {name}" for name in combined_df.columns)
    )


def ab_test_job(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    period: Period = AB_WEEK,
    pair: ArmPair = AB_PAIR,
    alpha: float = SMOOTHING_ALPHA,
    buckets: int = BUCKETS,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Analyse a CTR experiment with five tests on raw, smoothed and bucketed CTR.

    Writes the arm sizes, the bootstrap replicates, and histograms of all these metrics.
    """
    users_df = _load_user_ctr(spark, data_dir, period, [pair])
    outputs = _AnalysisOutputs(spark, output, "ab", period, [pair])

    def write_distributions() -> None:
        differences_df = compute_bootstrap_differences(
            users_df, [pair], replicates, seed
        )
        bootstrap_df, ctr_variants_df = concurrently(
            spark,
            lambda: materialize(
                differences_df.filter(f"replicate != {OBSERVED_REPLICATE}")
            ),
            lambda: materialize(
                compute_ctr_variants(Study.of_units(users_df, [pair]), alpha, buckets)
            ),
        )
        bootstrap_long_df = bootstrap_df.selectExpr(
            """stack(3, control, 'bootstrap_ctr', ctr_control,
                        treatment, 'bootstrap_ctr', ctr_treatment,
                        NULL, 'bootstrap_diff', diff) AS (exp_group, metric, value)"""
        )
        values_df = ctr_variants_df.unionByName(_with_arm_pair(bootstrap_long_df, pair))
        *histogram_dfs, _ = concurrently(
            spark,
            partial(_auto_bin_histograms, values_df),
            partial(_fixed_bin_histograms, values_df),
            partial(outputs.store, BOOTSTRAP_REPLICATES, bootstrap_df),
        )
        outputs.store(HISTOGRAMS, *histogram_dfs)

    tests_df, *_ = concurrently(
        spark,
        lambda: materialize(summarize_ab_test(users_df, *pair, alpha, buckets)),
        lambda: outputs.store(ARM_SIZES, summarize_arms(users_df)),
        write_distributions,
    )
    return tests_df


def linearized_likes_job(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    period: Period = AB_WEEK,
    pairs: Sequence[ArmPair] = AB_PAIRS,
) -> DataFrame:
    """Test each pair of arms on raw CTR and on the more sensitive linearized likes metric.

    Writes histograms of both metrics.
    """
    users_df = _load_user_ctr(spark, data_dir, period, pairs)
    outputs = _AnalysisOutputs(spark, output, "linearized", period, pairs)
    values_df = build_linearization_study(Study.of_units(users_df, pairs)).units
    tests_df, _ = concurrently(
        spark,
        lambda: materialize(compare_linearization(users_df, pairs)),
        lambda: outputs.store(HISTOGRAMS, _auto_bin_histograms(values_df)),
    )
    return tests_df


class _AnalysisOutputs:
    """Writes the outputs of one analysis. A rerun overwrites only that analysis's partitions."""

    def __init__(
        self,
        spark: SparkSession,
        output: Output,
        kind: str,
        period: Period,
        pairs: Sequence[ArmPair],
    ) -> None:
        self._warehouse = Warehouse.at(spark, output)
        self._name = "_".join([kind, str(period), *(f"{a}v{b}" for a, b in pairs)])

    def store(self, spec: TableSpec, *dfs: DataFrame) -> None:
        output_df = reduce(DataFrame.unionByName, dfs).withColumn(
            "analysis", F.lit(self._name)
        )
        self._warehouse.table(spec).replace_partitions(output_df)


def _load_user_ctr(
    spark: SparkSession, data_dir: str, period: Period, pairs: Sequence[ArmPair]
) -> DataFrame:
    feed_df = read_feed(spark, data_dir, period)
    return materialize(user_ctr(filter_experiment_events(feed_df, period, pairs)))


def _with_arm_pair(values: DataFrame, pair: ArmPair) -> DataFrame:
    """Add `control` and `treatment` columns to long-format metric values."""
    return values.withColumns({"control": F.lit(pair[0]), "treatment": F.lit(pair[1])})


def _auto_bin_histograms(values: DataFrame) -> DataFrame:
    """Compute automatically binned histograms for the metrics not in `HISTOGRAM_BINS`.

    Empty bins are omitted, since a single outlier can make the binning rule produce millions.
    """
    auto_bin_df = values.filter(~F.col("metric").isin(*HISTOGRAM_BINS))
    return compute_histogram(auto_bin_df, "value", by=_SERIES_KEYS, split=["exp_group"])


def _fixed_bin_histograms(values: DataFrame) -> DataFrame:
    """Compute histograms for the metrics in `HISTOGRAM_BINS`, including empty bins."""
    map_entries = ", ".join(
        f"'{metric}', {num_bins}" for metric, num_bins in HISTOGRAM_BINS.items()
    )
    range_key = F.when(
        F.col("metric").isin(*SEPARATE_RANGE_METRICS), F.col("exp_group")
    )
    histogram_df = compute_histogram(
        values.filter(F.col("metric").isin(*HISTOGRAM_BINS)).withColumn(
            "range_of", range_key
        ),
        "value",
        F.expr(f"map({map_entries})[metric]"),
        by=[*_SERIES_KEYS, "range_of"],
        split=["exp_group"],
        keep_empty=True,
    )
    return histogram_df.drop("range_of")
