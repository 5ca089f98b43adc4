"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Implemented entirely with built-in Spark SQL functions.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.llm.components import find_connected_components
from barspark.llm.rows import deduplicate_by_id, select_texts
from barspark.runtime.workspace import Stage, stage, staging

BITS = 64

_SEPARATORS = r"[\s\p{Punct}]+"

# Longer words tend to be rarer, so terms are weighted by length up to this cap. Unlike document
# frequency weighting, this keeps fingerprints comparable across corpora.
_MAX_LENGTH_WEIGHT = 12

# A term's base weight is added again for each of these frequency thresholds that it reaches.
_FREQUENCY_STEPS = (2, 4, 8)


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each document.

    Text is lowercased and split into terms on ASCII whitespace and punctuation. A term's weight
    is its capped length times its damped frequency. Each fingerprint bit is the weighted majority
    vote of that bit across the term hashes; ties resolve to 0.

    Null texts and texts with no terms get fingerprint 0, and long texts are not truncated. Rows
    with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other columns
    are ignored. Empty input produces empty output.
    """
    term_hash = F.xxhash64(F.shiftrightunsigned("term", 8))
    weight = F.col("term").bitwiseAND(0xFF)
    # A text's total weight fits in 31 bits, so each sum packs two 32-bit counters into one long.
    pair_mask = 1 << 32 | 1
    packed_sums = [
        F.sum(F.shiftrightunsigned("hashed", bit).bitwiseAND(pair_mask) * weight).alias(
            f"tally_{bit}"
        )
        for bit in range(BITS // 2)
    ]
    votes = (
        deduplicate_by_id(select_texts(docs))
        .select("doc_id", _sorted_term_codes("text").alias("codes"))
        .select(
            "doc_id", F.explode_outer(_weighted_terms(F.col("codes"))).alias("term")
        )
        .filter(F.col("term").isNotNull())
        .withColumn("hashed", term_hash)
        .groupBy("doc_id")
        .agg(F.sum(weight).alias("total"), *packed_sums)
    )
    sums_array = F.array(*(f"tally_{bit}" for bit in range(BITS // 2)))

    def add_bits(acc: Column, packed_sum: Column) -> Column:
        low, high = (
            (bit_weight * 2 > F.col("total")).cast("long")
            for bit_weight in (
                packed_sum.bitwiseAND(2**32 - 1),
                F.shiftrightunsigned(packed_sum, 32),
            )
        )
        return F.shiftleft(acc, 1).bitwiseOR(low).bitwiseOR(F.shiftleft(high, 32))

    fingerprint = F.aggregate(F.reverse(sums_array), F.lit(0).cast("long"), add_bits)
    return votes.select("doc_id", fingerprint.alias("fingerprint"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_hamming_pairs(
    fingerprints: DataFrame,
    hold: Stage,
    radius: int = 3,
    blocks: int = 6,
    tile_rows: int = 2048,
) -> DataFrame:
    """Find all pairs of distinct fingerprints within Hamming distance ``radius``.

    Returns ``low``, ``high`` and ``distance``. The bits are split into ``blocks`` blocks, and a
    matching pair differs in at most ``radius`` of them. One table is keyed on each combination of
    ``blocks - radius`` blocks, and a pair is emitted only by the first table in which it matches.
    Keys with more than ``tile_rows`` fingerprints are joined in tiles. Null fingerprints never
    match.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"the radius must be below the number of blocks, at most {BITS}"
        )
    masks = _table_masks(radius, blocks)
    value = F.col("fingerprint")
    keys = F.posexplode(F.array(*(value.bitwiseAND(mask) for mask in masks))).alias(
        "table", "key"
    )
    entries = fingerprints.select(value).dropna().distinct().select(value, keys)
    shared_keys = hold(entries.groupBy("table", "key").count().filter("count > 1"))
    n_salts = F.ceil(F.col("count") / tile_rows)
    salted = entries.join(shared_keys, ["table", "key"]).select(
        "table",
        "key",
        F.pmod(F.xxhash64(value), n_salts),
        F.explode(F.sequence(F.lit(0), n_salts - 1)),
        value,
    )
    low_df = salted.toDF("table", "key", "low_part", "high_part", "low")
    high_df = salted.toDF("table", "key", "high_part", "low_part", "high")
    diff_bits = F.col("low").bitwiseXOR(F.col("high"))
    first_table = F.coalesce(
        *(
            F.when(diff_bits.bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(masks)
        )
    )
    return (
        low_df.join(high_df, ["table", "key", "low_part", "high_part"])
        .filter((F.col("low") < F.col("high")) & (F.bit_count(diff_bits) <= radius))
        .filter(first_table == F.col("table"))
        .select("low", "high", F.bit_count(diff_bits).alias("distance"))
    )


def cluster_by_hamming(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Cluster ``doc_id, fingerprint`` rows by linking those within Hamming distance ``radius``.

    Adds ``n_links`` (the number of direct neighbors) and ``class_id`` (the smallest ``doc_id`` in
    the connected component). Identical fingerprints are searched once, and nulls never match.
    Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``.
    """
    with staging(fingerprints.sparkSession) as hold:
        docs = deduplicate_by_id(hold(fingerprints.select("doc_id", "fingerprint")))
        nodes = hold(
            docs.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        )
        pairs = hold(
            find_hamming_pairs(nodes, hold, radius, blocks)
            .join(nodes.toDF("low", "low_node", "low_copies"), "low")
            .join(nodes.toDF("high", "high_node", "high_copies"), "high")
        )
        low_df = pairs["low_node", "high_copies"]
        high_df = pairs["high_node", "low_copies"]
        endpoints = low_df.union(high_df)
        degrees = (
            endpoints.toDF("node", "copies")
            .groupBy("node")
            .agg(F.sum("copies").alias("n_near"))
        )
        components = find_connected_components(
            pairs.select("low_node", "high_node"), hold
        )
        clusters = nodes.join(degrees, "node", "left").join(components, "node", "left")
        return stage(
            docs.join(clusters, "fingerprint", "left").select(
                "doc_id",
                "fingerprint",
                (F.zeroifnull("n_near") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                F.coalesce("component", "node", "doc_id").alias("class_id"),
            )
        )


def _sorted_term_codes(text_col: str) -> Column:
    """Return sorted term codes, each a hash with the term's capped length in the lowest byte."""

    def encode_term(term: Column) -> Column:
        length = F.least(F.length(term), F.lit(_MAX_LENGTH_WEIGHT))
        return F.shiftleft(F.xxhash64(term), 8).bitwiseOR(length)

    return F.sort_array(
        F.transform(F.split(F.lower(text_col), _SEPARATORS), encode_term)
    )


def _weighted_terms(codes: Column) -> Column:
    """Store each term's weight in the lowest byte of the sorted codes, and null out duplicates."""

    def apply_weight(code: Column, index: Column) -> Column:
        boost = F.lit(0)
        for threshold in reversed(_FREQUENCY_STEPS):
            meets_threshold = code == F.get(codes, index + (threshold - 1))
            boost = F.when(meets_threshold, boost + code.bitwiseAND(0xFF)).otherwise(0)
        return F.when(~code.eqNullSafe(F.get(codes, index - 1)), code + boost)

    return F.transform(codes, apply_weight)


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return the join key bitmask of each table as a signed 64-bit integer."""
    bounds = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [
        (1 << stop) - (1 << start) for start, stop in zip(bounds, bounds[1:])
    ]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]
