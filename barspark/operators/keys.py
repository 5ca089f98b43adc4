"""Deduplication operators that select one row per key.

Partial aggregation runs before the shuffle, so heavily skewed keys are safe. Ties on the ordering
columns are broken by the remaining columns, so results do not depend on input order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of the broadcast bitmap of duplicate IDs, in 64-bit words.
_BITMAP_WORDS = 1 << 22


def deduplicate_wide_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate wide rows, assuming duplicates are rare and rows sharing an ID are identical.

    Duplicate IDs are found from the ID column alone and hashed into a bounded bitmap. Only rows
    that match the bitmap are shuffled; false positives pass through ``distinct`` unchanged.
    """
    word_index = F.pmod(F.xxhash64(id_col), _BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(id_col), 64)
    )
    duplicate_ids = df.groupBy(id_col).count().filter("count > 1")
    bitmap = duplicate_ids.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    in_bitmap = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    unique_df, candidate_df = (
        df.join(F.broadcast(bitmap), in_bitmap, how) for how in ("anti", "semi")
    )
    return unique_df.union(candidate_df.distinct())


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the full row with the highest ``order_cols`` values per key; nulls sort lowest.

    If given, ``count_as`` names an extra column holding the input row count for each key.
    """
    return _select_row_per_key(
        F.max, df, keys, order_cols, [count_as] if count_as else []
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the lowest ``order_cols`` values per key; nulls sort lowest."""
    return _select_row_per_key(F.min, df, keys, order_cols, [])


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    selected_row = agg_func(F.struct(*order_cols, *other_cols)).alias("winner")
    agg_df = df.groupBy(*keys).agg(
        selected_row, *(F.count("*").alias(name) for name in count_cols)
    )
    output_cols = [name if name in keys else f"winner.{name}" for name in df.columns]
    return agg_df.select(*output_cols, *count_cols)
