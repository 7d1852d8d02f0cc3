"""Multiple testing correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.ordering import running_min, running_sum


def benjamini_hochberg(test_results: DataFrame, p_value: str = "p_value") -> DataFrame:
    """Add `q_value`, the false-discovery-rate adjusted p-value, ignoring null p-values."""
    flagged = test_results.selectExpr("*", f"int({p_value} IS NOT NULL) AS _tested")
    scaled = running_sum(flagged, "_tested", [p_value]).selectExpr(
        *test_results.columns, f"{p_value} * total / (before + 1) AS _scaled"
    )
    # Sort null p-values first so that their running minimum stays null.
    adjusted = running_min(scaled, "_scaled", [F.desc_nulls_first(p_value)])
    return adjusted.selectExpr(*test_results.columns, "least AS q_value")
