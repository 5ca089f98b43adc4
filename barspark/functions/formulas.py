"""Technical indicator formulas, independent of the window specs that supply their inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barspark.functions.values import exceeds

# Window lengths in bars, and the half-width of the Bollinger bands in standard deviations.
SHORT_PERIOD = 20
LONG_PERIOD = 100
MOMENTUM_PERIOD = 14
RSI_PERIOD = 14
BAND_DEVIATIONS = 2


def rate_of_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of ``previous``, or null if ``previous`` is 0."""
    return F.try_divide(current - previous, previous)


def gain(change: Column) -> Column:
    """Return the change if it is positive, or 0 if it is negative or null."""
    return F.greatest(change, F.lit(0.0))


def loss(change: Column) -> Column:
    """Return the magnitude of a negative change, or 0 if the change is positive or null."""
    return F.abs(F.least(change, F.lit(0.0)))


def relative_strength(avg_gain: Column, avg_loss: Column) -> dict[str, Column]:
    """Return ``rs`` and its 0-100 index ``rsi``. Both are null when the average loss is 0."""
    ratio = F.try_divide(avg_gain, avg_loss)
    return {"rs": ratio, "rsi": 100 - 100 / (1 + ratio)}


def bands(mean: Column, stddev: Column, n_stddevs: float) -> dict[str, Column]:
    """Return the Bollinger bands, ``n_stddevs`` standard deviations above and below the mean."""
    return {
        "upper_bb": mean + n_stddevs * stddev,
        "lower_bb": mean - n_stddevs * stddev,
    }


def band_side(price: Column) -> Column:
    """Return ``above`` or ``below`` for a price outside the row's Bollinger bands, else null."""
    return F.when(exceeds(price, F.col("upper_bb")), "above").when(
        exceeds(F.col("lower_bb"), price), "below"
    )
