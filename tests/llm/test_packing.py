"""Test that sequence packing assigns each token exactly once and minimizes padding and cost."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from barspark.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_sequences,
    training_costs,
)
from tests.llm.corpora import collect_by_id, with_clashing_columns


def lengths(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, n_tokens long")


def assert_valid_packing(chunks, doc_lengths, costs):
    sequences = defaultdict(list)
    doc_copies = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id, chunk.capacity].append(
            (chunk.position, chunk.n_tokens)
        )
        doc_copies[chunk.doc_id, chunk.copy].append((chunk.doc_offset, chunk.n_tokens))

    def sum_contiguous_spans(spans):
        offsets, sizes = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
        return sum(sizes)

    assert len({sequence_id for sequence_id, _ in sequences}) == len(sequences)
    for (_, capacity), spans in sequences.items():
        assert capacity == min(
            length for length in costs if length >= sum_contiguous_spans(spans)
        )
    packed_counts = Counter(
        (doc_id, sum_contiguous_spans(spans))
        for (doc_id, _), spans in doc_copies.items()
    )
    assert packed_counts == Counter(row for row in doc_lengths if (row[1] or 0) > 0)
    assert len(chunks) == sum(
        -(-size // max(costs)) * n for (_, size), n in packed_counts.items()
    )


def test_best_fit_matches_hand_computed_example():
    # Capacity 8 has the lowest cost per token. The first size-3 item goes into the tightest
    # bin that fits it, and the last bin is downsized to capacity 4.
    bins, positions, capacities = pack_best_fit(
        [11, 6, 5, 5, 3, 3], {4: 5, 8: 8, 16: 20}
    )
    assert bins.tolist() == [0, 1, 0, 2, 2, 3]
    assert positions.tolist() == [0, 0, 11, 0, 5, 0]
    assert capacities.tolist() == [16, 8, 8, 4]


def test_variable_length_packing_costs_less_than_fixed_max_length():
    rng, costs = random.Random(1), training_costs()
    sizes = sorted(min(8192, int(rng.lognormvariate(6, 1)) + 1) for _ in range(3_000))[
        ::-1
    ]
    variable_capacities, fixed_capacities = (
        pack_best_fit(sizes, cost_table)[2]
        for cost_table in (costs, {8192: costs[8192]})
    )
    assert sum(map(costs.get, variable_capacities)) < sum(
        map(costs.get, fixed_capacities)
    )
    assert sum(sizes) > 0.99 * variable_capacities.sum()


def test_packing_is_order_independent_with_edge_cases_and_duplicates(spark):
    rng = random.Random(2)
    costs = training_costs([16, 32, 64], overhead=4, attention_parity=200)
    rows = [(doc_id, rng.randint(1, 90)) for doc_id in range(300)] + [(-1, 7)] * 5_000
    rows += [
        (None, 5),
        (None, 5),
        (-2, None),
        (-3, 0),
        (-4, -9),
        (-5, 64),
        (-6, 20_000),
    ]
    forward_plan, reversed_plan = (
        pack_sequences(
            with_clashing_columns(lengths(spark, input_rows)), costs, 1_000
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert_valid_packing(forward_plan, rows, costs)
    assert Counter(forward_plan) == Counter(reversed_plan)


def test_filled_sequences_match_packing_plan(spark):
    token_rows = [(1, [11, 12, 13, 14, 15, 16]), (2, [21]), (3, [31, 32, 33])]
    plan_df = pack_sequences(
        lengths(spark, [(doc_id, len(tokens)) for doc_id, tokens in token_rows]),
        {3: 3.5, 4: 4},
    )
    sequences_df = fill_sequences(
        plan_df, spark.createDataFrame(token_rows, "doc_id long, ids array<long>")
    )
    expected = [([11, 12, 13, 14], [4]), ([31, 32, 33, 21], [3, 1]), ([15, 16, 0], [2])]
    assert collect_by_id(sequences_df) == dict(enumerate(expected))


def test_requires_at_least_one_sequence_length(spark):
    with pytest.raises(ValueError, match="length"):
        pack_sequences(lengths(spark, [(1, 1)]), {})
