"""Top-N peers for each symbol and year, ranked by correlation of daily returns.

All pairs are compared without materialising a row per pair: each year's symbols are hashed into
blocks, and each pair of blocks is correlated with a few matrix products. The blocks are staged
once. Each task buffers a few blocks, streams its share of the others against them, and emits only
its local top peers. Runtime and read volume are therefore quadratic in the number of symbols,
shuffle and write volume are linear, and memory per task is constant.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.operators.risk import MIN_RETURN_RANGE
from barspark.runtime.workspace import Stage, stage

MIN_SHARED_DATES = 60
BLOCK_SYMBOLS = 512

# A block is about 1 MB. Each task buffers this many, plus one file of peer blocks at a time.
_BLOCKS_PER_TASK = 12
_BLOCKS_PER_FILE = 4

# Maximum number of tasks that share one block's comparisons. Each emits its local top peers.
_LANES = 6

# Correlations that are equal after rounding to this many decimals are treated as ties.
_DECIMALS = 9

# Below this ratio of centred to raw sum of squares, cancellation loses too much precision.
_WELL_CONDITIONED = 1e-3


def yearly_series(returns: DataFrame) -> DataFrame:
    """Collect ``days`` of the year and ``returns`` per symbol and year, dropping short series."""
    dated_return = F.struct(F.dayofyear("trade_date").alias("day"), "daily_return")
    series = returns.groupBy("symbol", "bar_year").agg(
        F.collect_list(dated_return).alias("own")
    )
    return series.filter(F.size("own") >= MIN_SHARED_DATES).selectExpr(
        "symbol", "bar_year", "own.day AS days", "own.daily_return AS returns"
    )


def find_closest_peers(
    series: DataFrame,
    top_n: int = 5,
    block_symbols: int = BLOCK_SYMBOLS,
    hold: Stage = stage,
) -> DataFrame:
    """Return the ``top_n`` peers of each series by Pearson correlation over their shared dates.

    Ties are broken by ascending peer symbol. Only the per-year block counts are broadcast. ``hold``
    stages the blocks, which must remain available until the result has been computed.
    """

    def find_local_top_peers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_peers = {}
        for batch in batches:
            for block, peer_block in zip(batch["own"], batch["others"]):
                key = (block["bar_year"].as_py(), block["block"].as_py())
                new_peers = _find_candidate_peers(block, peer_block, top_n)
                combined = pa.concat_tables(
                    [top_peers.get(key, new_peers[:0]), new_peers]
                )
                top_peers[key] = _select_top_peers(combined, top_n)
        return (batch for table in top_peers.values() for batch in table.to_batches())

    blocks, n_blocks = _build_blocks(series, block_symbols)
    blocks = hold(blocks)
    base_df, peer_df = (
        blocks.select("bar_year", F.struct("*").alias(side))
        for side in ("own", "others")
    )
    base_df = base_df.repartition(n_blocks // _BLOCKS_PER_TASK + 1)
    # The nested loop join buffers one right-side partition and streams one left-side partition.
    block_pairs = peer_df.coalesce(_LANES).join(
        base_df.hint("shuffle_replicate_nl"), "bar_year"
    )
    candidates = block_pairs.mapInArrow(
        find_local_top_peers,
        "symbol string, bar_year int, peer string, n_shared bigint, correlation double, "
        "rounded double",
    )
    rank_window = Window.partitionBy("symbol", "bar_year").orderBy(
        F.desc("rounded"), "peer"
    )
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("symbol", "bar_year", "place", "peer", "n_shared", "correlation")
    )


def _build_blocks(series: DataFrame, block_symbols: int) -> tuple[DataFrame, int]:
    """Return one symbol-by-day returns matrix per block, and an upper bound on the block count."""

    def pack_block(group: pa.Table) -> pa.Table:
        days, matrix = _pivot_by_day(group)
        key = {name: group[name][:1] for name in ("bar_year", "block")}
        symbols = group["symbol"].to_pylist()
        return pa.table(
            key | {"symbols": [symbols], "days": [days], "matrix": [matrix.tobytes()]}
        )

    block_counts = series.groupBy("bar_year").agg(
        F.ceil(F.count("*") / block_symbols).alias("n_blocks")
    )
    n_blocks = block_counts.agg(F.zeroifnull(F.sum("n_blocks"))).first()[0]
    bucketed = (
        series.join(F.broadcast(block_counts), "bar_year")
        .withColumn("block", F.pmod(F.xxhash64("symbol"), "n_blocks"))
        .repartition(n_blocks // _BLOCKS_PER_FILE + 1, "bar_year", "block")
    )
    output_ddl = "bar_year int, block long, symbols array<string>, days array<int>, matrix binary"
    return (
        bucketed.groupBy("bar_year", "block").applyInArrow(pack_block, output_ddl),
        n_blocks,
    )


def _pivot_by_day(series: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct days and a symbol-by-day returns matrix, with NaN for missing values."""
    days, col_indices = np.unique(
        pc.list_flatten(series["days"]).to_numpy(), return_inverse=True
    )
    row_indices = pc.list_parent_indices(series["days"]).to_numpy()
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[row_indices, col_indices] = pc.list_flatten(series["returns"]).to_numpy()
    return days, matrix


def _align_to_shared_days(block: pa.StructScalar, other: pa.StructScalar) -> np.ndarray:
    """Return the matrix of ``block``, restricted to the days also present in ``other``."""
    days, other_days = (side["days"].values.to_numpy() for side in (block, other))
    matrix = np.frombuffer(block["matrix"].as_buffer()).reshape(-1, len(days))
    return matrix.compress(np.isin(days, other_days), axis=1)


def _find_candidate_peers(
    block: pa.StructScalar, peer_block: pa.StructScalar, top_n: int
) -> pa.Table:
    """Return the ``top_n`` peers in ``peer_block`` for each symbol in ``block``, including ties."""
    n_shared, correlation = _pairwise_correlations(
        _align_to_shared_days(block, peer_block),
        _align_to_shared_days(peer_block, block),
    )
    if block["block"] == peer_block["block"]:
        np.fill_diagonal(correlation, np.nan)
    is_valid = np.isfinite(correlation)
    rounded = np.where(is_valid, correlation.round(_DECIMALS), -np.inf)
    kth = -min(top_n, rounded.shape[1])
    pairs = (
        is_valid & (rounded >= np.partition(rounded, kth, axis=1)[:, [kth]])
    ).nonzero()
    metrics = {"n_shared": n_shared, "correlation": correlation, "rounded": rounded}
    return pa.table(
        {
            "symbol": block["symbols"].values.take(pairs[0]),
            "bar_year": pa.repeat(block["bar_year"], len(pairs[0])),
            "peer": peer_block["symbols"].values.take(pairs[1]),
            **{name: values[pairs] for name, values in metrics.items()},
        }
    )


def _select_top_peers(candidates: pa.Table, top_n: int) -> pa.Table:
    """Select the ``top_n`` peers per symbol from a single year's candidates."""
    sort_keys = [
        ("symbol", "ascending"),
        ("rounded", "descending"),
        ("peer", "ascending"),
    ]
    ranked = candidates.sort_by(sort_keys)
    symbol_ids = (
        ranked["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return ranked.filter(
        np.arange(len(symbol_ids)) - np.searchsorted(symbol_ids, symbol_ids) < top_n
    )


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared day count and correlation for each pair of rows.

    The correlation is NaN if a pair shares too few days or either row is effectively constant.
    """
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    n = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x, sum_sq_y = x**2 @ has_y, has_x @ y**2
    with np.errstate(all="ignore"):
        centred_ss_x = sum_sq_x - sum_x**2 / n
        centred_ss_y = sum_sq_y - sum_y**2 / n
        correlation = (x @ y - sum_x * sum_y / n) / np.sqrt(centred_ss_x * centred_ss_y)
    margin = np.minimum(
        centred_ss_x - _WELL_CONDITIONED * sum_sq_x,
        centred_ss_y - _WELL_CONDITIONED * sum_sq_y,
    )
    ill_conditioned = ~(margin > n * MIN_RETURN_RANGE**2) & (n >= MIN_SHARED_DATES)
    for row in np.flatnonzero(ill_conditioned.any(axis=1)):
        correlation[row, ill_conditioned[row]] = _centred_correlations(
            left[row], right[ill_conditioned[row]]
        )
    return n.astype(np.int64), np.where(
        n >= MIN_SHARED_DATES, correlation.clip(-1, 1), np.nan
    )


def _centred_correlations(returns: np.ndarray, peer_returns: np.ndarray) -> np.ndarray:
    """Correlate one row with its peers, mean-centring first for stability on near-constant data."""
    aligned = np.stack((returns + 0 * peer_returns, peer_returns + 0 * returns))
    both_vary = (
        np.nanmax(aligned, axis=2) - np.nanmin(aligned, axis=2) > MIN_RETURN_RANGE
    ).all(axis=0)
    centred = np.nan_to_num(aligned - np.nanmean(aligned, axis=2, keepdims=True))
    norm_product = np.where(
        both_vary, np.linalg.norm(centred, axis=2).prod(axis=0), np.nan
    )
    return centred.prod(axis=0).sum(axis=1) / norm_product
