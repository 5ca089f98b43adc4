"""Writing one text file per row from the executors."""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.runtime import files
from barspark.runtime.task_files import resolve_task_folder

# File systems commonly allow 255 bytes for a name.
_MAX_STEM_LENGTH = 200


def safe_file_name(text: str, extension: str) -> Column:
    """A safe file name of its own for each value of a column: URL-encoded, or hashed if need be."""
    encoded = F.url_encode(text)
    is_usable = (F.length(encoded) <= _MAX_STEM_LENGTH) & ~encoded.rlike(r"\A[._]")
    return F.concat(
        F.when(is_usable, encoded).otherwise(F.sha2(text, 256)), F.lit(extension)
    )


def with_files_written(rows: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``folder``/``file_name`` when the result is computed.

    The rows come back with the file's ``n_bytes`` in place of its content. A file appears whole
    or not at all, and a task that is run again writes the same files again.
    """
    files.create_folder(rows.sparkSession, folder)
    target = resolve_task_folder(rows.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = target.open()
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                draft = f".{uuid4().hex}"
                with storage.open_output_stream(draft) as stream:
                    stream.write(content.as_buffer())
                storage.move(draft, name.as_py())
            yield batch.drop_columns("content")

    sized = rows.withColumn("n_bytes", F.octet_length("content").cast("long"))
    return sized.mapInArrow(write, sized.drop("content").schema)
