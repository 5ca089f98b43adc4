"""Approximate percentiles using mergeable sketches, to avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The rank error of a percentile is at most the group size divided by this value.
ACCURACY = 1_000


def approximate_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``pct``, with ``n_rows`` and the percentile in ``value_col``."""
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percentiles], ACCURACY
    )
    agg_df = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("n_rows"),
        F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("percentiles"),
    )
    exploded_df = agg_df.select(
        *group_cols, "n_rows", F.explode("percentiles").alias("pct", value_col)
    )
    return exploded_df.select(*group_cols, "pct", "n_rows", value_col)
