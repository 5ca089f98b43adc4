"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha je ki lo mu ña pé ri so tü ve 語 😀".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "all block bucket carried copies count digest document first fingerprint id kept key offset "
    "others point position range_id row score shard size slot spans unit weight"
).split()

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def with_duplicates_and_null_ids(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Append a duplicate and a null-ID copy of each row, and add columns with conflicting names."""
    duplicated_df = df.union(df).union(df.withColumn(id_col, F.lit(None).cast("long")))
    return with_clashing_columns(duplicated_df).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns({**extra_cols, "odd.name": F.create_map(F.lit(1), F.lit(2))})


def collect_by_id(df: DataFrame) -> dict:
    """Collect a dict mapping the first column, which must be unique, to the remaining values."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in read_table_rows(data_dir)}


def write_corpus(
    output_dir: Path, docs: list[dict], labels: list[dict], embeddings: list[dict]
) -> str:
    tables = {
        "documents": (docs, DOCUMENT_SCHEMA),
        "labels": (labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})),
        "embeddings": (
            embeddings,
            pa.schema(
                {
                    "vec_id": pa.int64(),
                    "embedding": pa.list_(pa.float32()),
                    "label": pa.int32(),
                }
            ),
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def odd_corpus(output_dir: Path) -> str:
    """Write a corpus with nulls in every non-ID column and negative, sparse, unordered IDs."""
    base_text = generate_text(1, 200)
    passage = generate_text(2, 60)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        base_text,
        base_text,
        replace_random_words(base_text, 1),
        generate_text(3, 30_000),
    ]
    texts += [
        f"{generate_text(10 + n, 80)} {passage} {generate_text(20 + n, 80)}"
        for n in range(3)
    ]
    texts += [
        "CC BY cc-by, MIT\nLicense; Apache License",
        "ab" * 400,
        "<|endoftext|> \x00",
    ]
    texts += [generate_text(100 + n, 5 + 7 * n) for n in range(40)]
    docs = [
        {
            "doc_id": i * 7919 % 101 - 30,
            "text": text,
            "lang": ("en", None, "fr")[i % 3],
            "source": ("b", None, "", "é", "B")[i % 5],
            "n_chars": text and len(text) or None,
        }
        for i, text in enumerate(texts)
    ]
    doc_ids = [row["doc_id"] for row in docs]
    labels = [
        {"doc_id": doc_id, "toxic": (0, 1, None, 0)[doc_id % 4]} for doc_id in doc_ids
    ]
    vectors = [
        [1, 0],
        [1, 0.1],
        [2, 0],
        [0, 0],
        [1, None],
        [1, float("nan")],
        None,
        [],
        [1, 0, 0],
    ]
    embeddings = [
        {"vec_id": 20 - i, "embedding": vector, "label": (1, None)[i // len(vectors)]}
        for i, vector in enumerate(vectors * 2)
    ]
    return write_corpus(output_dir, docs, labels, embeddings)
