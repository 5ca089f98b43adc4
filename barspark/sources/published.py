"""Result tables that support overwrites and upserts without modifying existing files.

Each write goes to a new numbered folder of Parquet files under the table's path. It is committed by
a small manifest listing the folders, or *parts*, that now make up the table. Readers therefore
never see a partial write, and a failed job leaves the table unchanged. Concurrent writers are not
supported.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barspark.operators.keys import max_row_per_key
from barspark.runtime import files
from barspark.runtime.concurrency import concurrently
from barspark.sources.layouts import UNPARTITIONED, Layout
from barspark.sources.tables import empty_dataframe

# Small parts are compacted once a table has more parts than this, which bounds read cost.
MAX_PARTS = 12

_MANIFEST = "_PUBLISHED"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Manifest:
    """A table's schema, parts (oldest first), and key and precedence columns for merge-on-read."""

    schema: dict
    parts: Sequence[str] = ()
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()


def publish(rows: DataFrame, path: str, layout: Layout = UNPARTITIONED) -> DataFrame:
    """Overwrite the table with ``rows``, and return the written rows."""
    return _add_part(rows, path, layout, _Manifest(rows.schema.jsonValue()))


def publish_all(
    tables: Mapping[str, DataFrame], folder: str, layout: Layout = UNPARTITIONED
) -> dict[str, DataFrame]:
    """Publish several tables under their names in ``folder``, as concurrent Spark jobs."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(publish, rows, f"{folder}/{name}", layout)
        for name, rows in tables.items()
    )
    return dict(zip(tables, concurrently(spark, *writes), strict=True))


def upsert(
    changes: DataFrame,
    path: str,
    key: Sequence[str],
    precedence: Sequence[str] = (),
    layout: Layout = UNPARTITIONED,
    max_parts: int = MAX_PARTS,
) -> DataFrame:
    """Upsert ``changes`` by ``key``, writing only those rows, and return the written rows.

    ``changes`` must have one row per key. Each replaces the existing row unless it ranks lower on
    the ``precedence`` columns. Upserts are idempotent. The layout's partition columns must be
    determined by the key, which lets filters on them prune partitions at read time.
    """
    spark = changes.sparkSession
    current_manifest = _find_manifest(spark, path)
    parts = current_manifest.parts if current_manifest else ()
    merge_key = [*dict.fromkeys((*key, *layout.folders))]
    manifest = _Manifest(changes.schema.jsonValue(), parts, merge_key, precedence)
    written_df = _add_part(changes, path, layout, manifest)
    if len(parts) >= max_parts:
        _compact_small_parts(spark, path, layout)
    return written_df


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> None:
    """Publish an empty table if the table does not exist."""
    if not is_published(spark, path):
        _commit(
            spark,
            files.next_numbered_folder(spark, path),
            _Manifest(schema.jsonValue()),
        )


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the table has at least one committed write."""
    return _find_manifest(spark, path) is not None


def read_published(
    spark: SparkSession, path: str, matching: DataFrame | None = None
) -> DataFrame:
    """Read the table's current snapshot, optionally semi-joined to ``matching`` on key columns."""
    return _read_parts(spark, path, _require_manifest(spark, path), matching)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List folders no longer referenced, which are safe to delete once active readers finish."""
    active_folders = {f"{path}/{name}" for name in _require_manifest(spark, path).parts}
    latest_folder = max(active_folders, default="")
    folders = files.list_numbered_folders(spark, path)
    return [
        folder
        for folder in folders
        if folder < latest_folder and folder not in active_folders
    ]


def _add_part(
    rows: DataFrame, path: str, layout: Layout, manifest: _Manifest
) -> DataFrame:
    spark = rows.sparkSession
    folder = files.next_numbered_folder(spark, path)
    layout.write(rows, folder)
    _commit(spark, folder, replace(manifest, parts=[*manifest.parts, basename(folder)]))
    return _read_parts(spark, path, replace(manifest, parts=[basename(folder)]))


def _compact_small_parts(spark: SparkSession, path: str, layout: Layout) -> None:
    """Compact the newest parts into one, stopping before a part over twice their combined size.

    Large historical parts are therefore rewritten only once later changes reach a comparable size.
    """
    manifest = _require_manifest(spark, path)
    sizes = [files.get_total_bytes(spark, f"{path}/{name}") for name in manifest.parts]
    start_index = len(sizes) - 2
    while start_index > 0 and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
        start_index -= 1
    merged_df = _read_parts(
        spark, path, replace(manifest, parts=manifest.parts[start_index:])
    )
    _add_part(
        merged_df, path, layout, replace(manifest, parts=manifest.parts[:start_index])
    )


def _read_parts(
    spark: SparkSession,
    path: str,
    manifest: _Manifest,
    matching: DataFrame | None = None,
) -> DataFrame:
    schema = StructType.fromJson(manifest.schema)
    if not manifest.parts:
        return empty_dataframe(spark, schema)
    part_dfs = (
        spark.read.schema(schema)
        .parquet(f"{path}/{name}")
        .withColumn("_part", F.lit(index))
        for index, name in enumerate(manifest.parts)
    )
    df = reduce(DataFrame.unionByName, part_dfs)
    if matching is not None:
        df = df.join(matching, matching.columns, "left_semi")
    if len(manifest.parts) > 1:
        df = max_row_per_key(df, manifest.key, [*manifest.precedence, "_part"])
    return df.select(*schema.names)


def _commit(spark: SparkSession, folder: str, manifest: _Manifest) -> None:
    files.create_text_atomically(
        spark, f"{folder}/{_MANIFEST}", json.dumps(asdict(manifest))
    )
    _log.info("published %s", folder)


def _find_manifest(spark: SparkSession, path: str) -> _Manifest | None:
    for folder in reversed(files.list_numbered_folders(spark, path)):
        if files.exists(spark, f"{folder}/{_MANIFEST}"):
            return _Manifest(
                **json.loads(files.read_text(spark, f"{folder}/{_MANIFEST}"))
            )
    return None


def _require_manifest(spark: SparkSession, path: str) -> _Manifest:
    manifest = _find_manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"no table has been published at {path}")
    return manifest
