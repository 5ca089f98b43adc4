"""Null handling, deduplication and sampling helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per id, for operators whose results reference rows by id.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, one complete row
    is chosen by content hash, independent of row order. The duplicate check reads only the id
    column, so a table with unique ids is not shuffled.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").count() == 0:
        return keyed_df
    record = F.struct("*")
    candidates = keyed_df.select(
        key, record.alias("row"), F.md5(F.to_json(record)).alias("digest")
    )
    return (
        candidates.groupBy(key)
        .agg(F.max_by("row", "digest").alias("row"))
        .select("row.*")
    )


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest key hashes, ordered by hash.

    Rows are prefiltered by a hash threshold, so the single task that applies the limit receives
    about ``2 * size`` rows regardless of the number of upstream tasks.
    """
    key_hash = F.xxhash64(key)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)
