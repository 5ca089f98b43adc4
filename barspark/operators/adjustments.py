"""Detect bad closes and stock splits, which distort every window that includes them.

Bad closes are detected from the bar itself, and splits from corporate actions. The corporate
actions source is incomplete, so a price jump that matches a split is flagged as a suspected split.
That check requires the following bar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark.operators.bars import BAR_KEY
from barspark.operators.indicators import DAILY_SERIES
from barspark.operators.returns import gross_return, with_corporate_actions

# A price change is a jump if the ratio of the higher close to the lower exceeds this factor.
JUMP_FACTOR = 1.4

# Common split ratios, as new shares per old share (old per new for reverse splits).
SPLIT_RATIOS = (1.5, 2.0, 3.0, 4.0, 5.0, 8.0, 10.0, 20.0)

# Maximum split-adjusted relative price change allowed when inferring a split from prices alone.
SPLIT_TOLERANCE = 0.04


def with_jumps(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply ``with_corporate_actions`` and classify each bar's ``jump`` (null for most bars).

    A ``bad_close`` lies far outside its bar's range. A ``split`` is explained by an announced
    split. Of the other jumps, a ``spike`` reverts at the next close, and a ``suspected_split`` is
    a lasting overnight change by a common split ratio. The rest are a ``move``, or ``unconfirmed``
    if there is no later close yet. ``new_shares`` is the announced ratio times the inferred one.
    """
    close = F.col("close_price")
    change = F.col("change")
    next_change = F.col("next_change")
    follows_spike = (
        F.expr("lag(is_spike) IGNORE NULLS").over(DAILY_SERIES.window).eqNullSafe(True)
    )
    is_spike = (
        _is_jump(change) & _is_jump(next_change) & ~_is_jump(change * next_change)
    )
    overnight_change = change * F.when(
        F.col("open_price") > 0, F.col("open_price") / close
    ).otherwise(1)
    inferred_ratio = F.when(
        ~_is_jump(next_change), _match_split_ratio(overnight_change)
    )
    jump_type = (
        F.when(~F.col("is_good"), F.when(close > 0, "bad_close"))
        .when(F.col("is_spike"), "spike")
        .when(
            ~_is_jump(change) | follows_spike,
            F.when(_is_jump(F.col("split_ratio")), "split"),
        )
        .when(change.isNotNull() & next_change.isNull(), "unconfirmed")
        .when(
            change.isNotNull(),
            F.when(inferred_ratio.isNull(), "move").otherwise("suspected_split"),
        )
    )
    unannounced_ratio = F.when(
        F.col("jump") == "suspected_split", inferred_ratio
    ).otherwise(1.0)
    return (
        with_corporate_actions(bars, actions)
        .withColumn("change", gross_return())
        .withColumn(
            "next_change", F.expr("lead(change) IGNORE NULLS").over(DAILY_SERIES.window)
        )
        .withColumn("is_spike", F.when(F.col("is_good"), is_spike.eqNullSafe(True)))
        .withColumn("jump", jump_type)
        .withColumn(
            "new_shares", F.coalesce("split_ratio", F.lit(1.0)) * unannounced_ratio
        )
        .drop("change", "next_change", "is_spike")
    )


def detect_jumps(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the bars with a jump, including ``split_ratio`` for announced and suspected splits."""
    jumps = with_jumps(bars, actions).dropna(subset="jump")
    ratio = F.nullif("new_shares", F.lit(1.0)).alias("split_ratio")
    return jumps.select(*BAR_KEY, "jump", "prev_close", "close_price", ratio)


def adjust_for_splits(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return split-adjusted close and volume; ``split_factor`` is current shares per old share.

    Spikes and invalid closes are nulled rather than dropped, to preserve row positions in windows.
    """
    factor = F.col("split_factor")
    ratio_product = F.product("new_shares")
    symbol_window = DAILY_SERIES.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_split_factor = F.try_divide(
        ratio_product.over(symbol_window), ratio_product.over(DAILY_SERIES.so_far)
    )
    is_valid_close = F.col("is_good") & ~F.col("jump").eqNullSafe("spike")
    adjusted_close = F.when(is_valid_close, F.try_divide("close_price", factor)).alias(
        "close_price"
    )
    bars_with_factor = with_jumps(bars, actions).withColumn(
        "split_factor", later_split_factor
    )
    return bars_with_factor.select(
        *BAR_KEY, adjusted_close, (F.col("volume") * factor).alias("volume"), factor
    )


def _is_jump(ratio: Column) -> Column:
    return ~ratio.between(1 / JUMP_FACTOR, JUMP_FACTOR)


def _match_split_ratio(change: Column) -> Column:
    """Return the split ratio that explains a price change, or null if none matches."""
    ratios = (*SPLIT_RATIOS, *(1 / ratio for ratio in SPLIT_RATIOS))
    return F.coalesce(
        *(F.when(F.abs(change * r - 1) <= SPLIT_TOLERANCE, r) for r in ratios)
    )
