"""Store a corpus as one stream of token ids, in plane files written and read by the executors."""

from collections.abc import Iterator
from itertools import chain, pairwise
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.arrays import slice_by_size
from barspark.llm.batches import map_batches, map_texts
from barspark.llm.offsets import with_offset
from barspark.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from barspark.llm.rows import deduplicate_by_id, select_texts
from barspark.llm.tokenizer import BATCH_BYTES, get_encoder, broadcast_tokenizer
from barspark.operators.partitioning import get_shuffle_partitions
from barspark.runtime import files
from barspark.runtime.task_files import resolve_task_folder
from barspark.runtime.workspace import stage, staging

_IDS_PER_BATCH = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    file_ids: int = 1 << 28,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and write the ids to a new folder in ``doc_id`` order.

    Files roll over once they reach ``file_ids`` tokens. Returns the manifest, which is stored
    alongside them: ``file``, ``first_doc_id``, ``n_docs``, ``n_tokens``, ``n_bytes`` and ``start``
    (the file's offset in the stream). It lists only the output of successful tasks, so orphan
    files from failed tasks are never read.

    Null or empty texts produce only the EOS token, and long texts span multiple chunks. Rows with
    a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_file)
    max_token_id = max(
        eos_id, *get_encoder(tokenizer_bc).tokenizer.get_vocab().values()
    )
    layout = PlaneLayout(chunk_ids, 2 if max_token_id < 1 << 16 else 4, plane_bits)
    files.create_folder(spark, folder)
    target = resolve_task_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for first_batch in batches:
            name = f"{first_batch['doc_id'][0].as_py():020d}-{uuid4().hex}.planes"
            with target.open().open_output_stream(name) as file:
                writer = PlaneWriter(file, layout)
                for batch in chain([first_batch], batches):
                    ids, bounds = get_encoder(tokenizer_bc).encode(batch["text"])
                    ids_with_eos = np.insert(ids, bounds[1:], eos_id)
                    writer.append(
                        batch["doc_id"].to_numpy(), np.diff(bounds) + 1, ids_with_eos
                    )
                    if writer.n_tokens >= file_ids:
                        break
                writer.finish()
                entry = (
                    name,
                    writer.doc_ids[0],
                    len(writer.doc_ids),
                    writer.n_tokens,
                    file.tell(),
                )
            yield [[value] for value in entry]

    texts = deduplicate_by_id(select_texts(docs))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "file string, first_doc_id long, n_docs long, n_tokens long, n_bytes long"
    with staging(spark) as hold:
        entries = hold(
            map_texts(sorted_texts, write_partition, schema, min(BATCH_BYTES, file_ids))
        )
        manifest = with_offset(entries, ["first_doc_id"], F.col("n_tokens"), hold)
        return stage(
            manifest.withColumnRenamed("offset", "start"), f"{folder}/manifest"
        )


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read a folder written by ``write_tokens``, returning one row per document.

    Columns are ``doc_id``, ``start`` (offset in the stream), ``n_tokens``, ``ids_crc32`` (checksum
    of the token ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``.
    """
    source = resolve_task_folder(spark, folder)

    def read_documents(reader: PlaneReader, file_offset: int) -> Iterator[list]:
        for part in slice_by_size(np.diff(reader.bounds), _IDS_PER_BATCH):
            bounds = reader.bounds[part.start : part.stop + 1]
            ids, local_bounds = reader.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
            checksums = [crc32(ids[a:b]) for a, b in pairwise(local_bounds)]
            columns = [
                reader.doc_ids[part],
                file_offset + bounds[:-1],
                np.diff(bounds),
                checksums,
            ]
            yield (
                [*columns, pa.ListArray.from_arrays(local_bounds, ids)]
                if with_ids
                else columns
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with source.open().open_input_file(entry["file"]) as file:
                yield from read_documents(PlaneReader(file), entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    repartitioned = manifest.repartition(get_shuffle_partitions(spark))
    return map_batches(
        repartitioned,
        read_partition,
        f"{schema}, ids array<long>" if with_ids else schema,
    )
