"""Apply a numeric function to each symbol's daily series on the executors.

A grouped map would open one Arrow stream per symbol, which costs more than fitting a few hundred
rows. Instead, each sorted partition is sent to Python as one stream and split by symbol there.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barspark.operators.partitioning import repartition_by_key

# One symbol's data as date-ordered arrays keyed by column name. Numeric nulls are NaN.
SymbolRows = Mapping[str, np.ndarray]

_SYMBOLS_PER_BATCH = 64


def apply_per_symbol(
    bars: DataFrame,
    func: Callable[[SymbolRows], Mapping[str, Sequence] | None],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each symbol's rows and prepend a ``symbol`` column to the result.

    ``func`` returns the columns declared in ``output_ddl``, using NaN for null, or None to emit no
    rows. The input must be unique by symbol and date, so that task memory is bounded by the date
    range. Input already partitioned by the indicator windows is not reshuffled.
    """
    schema = StructType.fromDDL(f"symbol string, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(symbol: str, result: Mapping[str, Sequence]) -> pa.RecordBatch:
        _, *fields = arrow_schema
        arrays = [
            pa.array(result[field.name], field.type, from_pandas=True)
            for field in fields
        ]
        return pa.record_batch(
            [pa.repeat(symbol, len(arrays[0])), *arrays], schema=arrow_schema
        )

    def process_symbol(symbol: str, rows: SymbolRows) -> Mapping[str, Sequence] | None:
        try:
            return func(rows)
        except ArithmeticError as error:
            raise ArithmeticError(f"symbol {symbol}: {error}") from error

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            (symbol, process_symbol(symbol, rows))
            for symbol, rows in _iter_symbol_groups(batches)
        )
        output_batches = (
            to_record_batch(symbol, result)
            for symbol, result in results
            if result is not None
        )
        for chunk in batched(output_batches, _SYMBOLS_PER_BATCH):
            yield pa.concat_batches(chunk)

    sorted_df = repartition_by_key(bars, ["symbol"]).sortWithinPartitions(
        "symbol", "trade_date"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def to_matrix(rows: SymbolRows | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float matrix, with NaN for nulls."""
    return np.array([np.asarray(rows[name]) for name in columns], dtype=float).T


def _iter_symbol_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, SymbolRows]]:
    """Yield each symbol with all its rows, concatenating groups that span batch boundaries."""
    runs = (run for batch in batches for run in _split_batch_by_symbol(batch))
    for symbol, symbol_runs in groupby(runs, key=itemgetter(0)):
        parts = [rows for _, rows in symbol_runs]
        yield symbol, {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }


def _split_batch_by_symbol(batch: pa.RecordBatch) -> Iterator[tuple[str, SymbolRows]]:
    runs = pc.run_end_encode(batch["symbol"])
    columns = {
        name: np.asarray(batch[name]) for name in batch.schema.names if name != "symbol"
    }
    bounds = pairwise([0, *runs.run_ends.to_pylist()])
    for symbol, (start, end) in zip(runs.values.to_pylist(), bounds, strict=True):
        yield symbol, {name: values[start:end] for name, values in columns.items()}
