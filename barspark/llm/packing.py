"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.runtime.workspace import stage, staging

_COPIES_PER_ROW = 4096


def training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 65_536,
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, measured in tokens.

    The cost is a fixed ``overhead`` plus the token count plus a quadratic attention term, which
    equals the linear term at ``attention_parity`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_group: int = 20_000,
) -> DataFrame:
    """Build a packing plan from ``doc_id`` and ``n_tokens``, given ``costs`` per allowed length.

    A document is split only if it exceeds the maximum sequence length. Pieces are hash-partitioned
    into groups of about ``pieces_per_group``, which have the same size distribution and are packed
    independently. Returns one row per piece: ``sequence_id`` (unique but not consecutive),
    ``capacity``, ``position`` within the sequence, ``doc_id``, ``copy``, ``doc_offset`` and
    ``n_tokens``.

    Rows with a null ``doc_id`` are packed too. Duplicate rows are kept and numbered by ``copy``,
    since a mix repeats documents intentionally. Rows whose length is null or below 1 are skipped.
    Ties are broken by id, so the plan does not depend on input row order. Other columns are
    ignored. Empty input returns an empty result.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("at least one positive sequence length is needed")

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "copy", "doc_offset")]
        group = group.sort_by([("n_tokens", "descending"), *tiebreakers])
        bin_ids, positions, capacities = pack_best_fit(
            group["n_tokens"].to_pylist(), costs
        )
        placement = {
            "sequence_id": group["group"].to_numpy() + n_groups * bin_ids,
            "capacity": capacities[bin_ids],
            "position": positions,
        }
        return pa.table(
            {**placement, **{name: group[name] for name in group.column_names[:-1]}}
        )

    with staging(lengths.sparkSession) as materialize:
        docs = lengths.select(
            F.col("doc_id").cast("long"), F.col("n_tokens").cast("long")
        )
        doc_counts = materialize(
            docs.filter("n_tokens > 0").groupBy("doc_id", "n_tokens").count()
        )
        n_pieces = F.sum(F.col("count") * F.ceil(F.col("n_tokens") / max(costs)))
        n_groups = (doc_counts.agg(n_pieces).first()[0] or 0) // pieces_per_group + 1
        pieces = _pieces(doc_counts, max(costs))
        bucketed = pieces.withColumn(
            "group", F.pmod(F.xxhash64(*pieces.columns), n_groups)
        )
        columns = (
            "sequence_id capacity position doc_id copy doc_offset n_tokens".split()
        )
        schema = ", ".join(f"{name} long" for name in columns)
        return stage(bucketed.groupBy("group").applyInArrow(pack_group, schema))


def fill_sequences(plan: DataFrame, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build sequences from a packing plan and each document's ``ids``, e.g. from ``read_tokens``.

    Returns one row per sequence: its ``ids``, padded to capacity, and the ``lengths`` of its
    pieces, which a trainer uses to mask attention across pieces.
    """
    piece_ids = F.slice(
        "ids", (F.col("doc_offset") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    piece = F.struct("position", "n_tokens", piece_ids.alias("ids"))
    pieces = plan.join(tokens.select("doc_id", "ids"), "doc_id")
    sequences = pieces.groupBy("sequence_id", "capacity").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("n_tokens").alias("n_filled"),
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.col("n_filled")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(F.flatten("pieces.ids"), padding).alias("ids"),
        F.col("pieces.n_tokens").alias("lengths"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's bin and position, and each bin's capacity, using best-fit decreasing.

    ``sizes`` must be sorted in descending order. Each piece goes into the open bin, of any
    capacity, where it leaves the least free space. If none fits, a new bin is opened with the
    lowest cost per token that can hold it. Finally, each bin shrinks to the cheapest capacity
    that holds its contents (Friesen and Langston, 1986).
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    loads, bins, positions = [], [], []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = next(capacity for capacity in by_unit_cost if capacity >= size)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        next(capacity for capacity in by_cost if capacity >= load) for load in loads
    ]
    return (
        np.array(bins, np.int64),
        np.array(positions, np.int64),
        np.array(capacities, np.int64),
    )


def _pieces(doc_counts: DataFrame, max_length: int) -> DataFrame:
    """Number each document's copies, spread across tasks if many, and split at ``max_length``."""
    copies = (
        doc_counts.withColumn(
            "first_copy", _explode_range(F.lit(0), F.col("count"), _COPIES_PER_ROW)
        )
        .repartition("doc_id", "n_tokens", "first_copy")
        .withColumn("stop", F.least("count", F.col("first_copy") + _COPIES_PER_ROW))
        .withColumn("copy", _explode_range(F.col("first_copy"), F.col("stop"), 1))
        .withColumn(
            "doc_offset", _explode_range(F.lit(0), F.col("n_tokens"), max_length)
        )
    )
    size = F.least(F.col("n_tokens") - F.col("doc_offset"), F.lit(max_length))
    return copies.select("doc_id", "copy", "doc_offset", size.alias("n_tokens"))


def _explode_range(start: Column, stop: Column, step: int) -> Column:
    return F.explode(F.sequence(start, stop - 1, F.lit(step)))
