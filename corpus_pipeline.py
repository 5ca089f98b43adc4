"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, whatever their names.

Null text is treated as empty, and null sources form a single source. Rows without ``doc_id`` are
dropped and the rest are deduplicated by it, until source mixing intentionally upsamples documents.
Text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.jaccard_join import cluster_by_jaccard
from barspark.llm.mixing import mix_sources
from barspark.llm.packing import pack_sequences
from barspark.llm.queries import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    fit_and_score_toxicity,
    compute_sizes_and_targets,
)
from barspark.llm.repeats import remove_duplicate_substrings
from barspark.llm.rows import deduplicate_by_id
from barspark.llm.tokenizer import token_counts
from barspark.runtime.workspace import stage, staging


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours."""
    docs = deduplicate_by_id(docs)
    toxic = fit_and_score_toxicity(docs, sf_dir).filter(
        F.col("score") >= TOXICITY_THRESHOLD
    )
    return _exclude_rejected(docs, toxic)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest ``doc_id`` in each cluster."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(docs, cluster_by_jaccard(docs).filter("NOT kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings, update ``n_chars`` and drop documents that become empty."""
    nested_docs = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    has_duplicates = F.size("spans") > 0
    cleaned_text = F.col("kept").cast("string")
    updates = {
        "text": F.when(has_duplicates, cleaned_text).otherwise(F.col("text")),
        "n_chars": F.when(has_duplicates, F.length(cleaned_text)).otherwise(
            F.col("others.n_chars")
        ),
    }
    return (
        remove_duplicate_substrings(nested_docs, whole_characters=True)
        .filter(~has_duplicates | (F.length("kept") > 0))
        .select(
            [
                updates.get(name, F.col("others")[name]).alias(name)
                for name in docs.columns
            ]
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target and return documents in shuffled order."""
    docs = deduplicate_by_id(docs)
    with staging(spark) as materialise:
        sampled = mix_sources(*compute_sizes_and_targets(docs, materialise))
    return (
        docs.select("doc_id", F.struct("*").alias("document"))
        .join(sampled, "doc_id")
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in packed training sequences."""
    return pack_sequences(token_counts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_substrings", cut_repeats),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result to storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    with staging(spark) as materialise:
        for _, stage_fn in upstream_stages:
            docs = materialise(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on the rejected IDs, staged so Spark can use their size to pick a join strategy."""
    rejected_ids = stage(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
