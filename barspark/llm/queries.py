"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm import (
    jaccard_join,
    kd_shards,
    licenses,
    mixing,
    packing,
    range_join,
    repeats,
)
from barspark.llm.license_templates import LICENSE_NAMES
from barspark.llm.offsets import with_offset
from barspark.llm.rows import deduplicate_by_id, sanitize_text
from barspark.llm.token_store import read_tokens, write_tokens
from barspark.llm.tokenizer import token_counts
from barspark.llm.toxicity import fit_toxicity, score_toxicity
from barspark.runtime.workspace import Stage, new_folder_path, stage, staging

TOXICITY_THRESHOLD = 0.5

# Storage overhead per document on top of its text: an id and a length.
_RECORD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into plane files, then read back one row per document."""
    output_dir = new_folder_path(spark, "tokens")
    write_tokens(read_corpus_table(spark, data_dir, "documents"), output_dir)
    return read_tokens(spark, output_dir, with_ids=False)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings at cosine similarity >= 0.93, keeping one per cluster."""
    return range_join.cluster_by_cosine(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at five-word shingle Jaccard similarity >= 0.8, keeping one per cluster."""
    return jaccard_join.cluster_by_jaccard(
        read_corpus_table(spark, data_dir, "documents")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and report removal statistics per document."""
    deduped = repeats.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, x: acc + x.stop - x.start
    ).cast("long")
    return deduped.select(
        "doc_id",
        (n_removed + F.length("kept")).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 512 to 8,192 tokens."""
    return packing.pack_sequences(
        token_counts(read_corpus_table(spark, data_dir, "documents"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names one of four common licenses, and all licenses detected."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    findings = scanned.withColumn(
        "base", F.filter("matches", lambda x: x.template < len(LICENSE_NAMES))
    )
    return findings.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a source-weighted mix of the corpus's size."""
    with staging(spark) as materialize:
        doc_sizes, targets = compute_sizes_and_targets(
            read_corpus_table(spark, data_dir, "documents"), materialize
        )
        by_doc = mixing.mix_sources(doc_sizes, targets).groupBy("doc_id")
        sampled = by_doc.agg(
            F.sum("size").alias("taken"), F.min("shard").alias("first_shard")
        )
        return stage(
            doc_sizes.join(
                targets.withColumnRenamed("source", "of"), F.expr("source <=> of")
            )
            .join(sampled, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", "taken", "first_shard")
            .fillna({"taken": 0})
        )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest example, training without the holdout."""
    scores = fit_and_score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    nearest = F.get("evidence", 0)
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_doc_id"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents by size, language and source into 40 shards of equal byte size."""
    text_bytes = sanitize_text().cast("binary")
    size = F.length(text_bytes) + _RECORD_BYTES
    sharded = kd_shards.assign_shards(
        read_corpus_table(spark, data_dir, "documents").withColumn(
            "text_crc32", F.crc32(text_bytes)
        ),
        size,
        [
            F.log2(size),
            kd_shards.categorical_coordinate("lang"),
            kd_shards.categorical_coordinate("source"),
        ],
        shards=40,
        group=text_bytes,
        carry=["text_crc32"],
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def is_held_out() -> Column:
    """Flag the 20% of document ids whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_and_score_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a model on the labels in ``data_dir``, excluding the holdout, and score ``docs``."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return score_toxicity(docs, fit_toxicity(docs, labels))


def compute_sizes_and_targets(
    docs: DataFrame, materialize: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return document word counts and source targets, cycling weights 1, 2, 3 in name order."""
    size = mixing.word_count("text").alias("size")
    doc_sizes = deduplicate_by_id(materialize(docs.select("doc_id", "source", size)))
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_offset(
        sources.withColumn("is_null", F.isnull("source")),
        ["is_null", "source"],
        F.lit(1),
        materialize,
    )
    weighted = ranked.select(
        "source", "source_size", (F.col("offset") % 3 + 1).alias("weight")
    )
    return doc_sizes, mixing.with_targets(materialize(weighted))
