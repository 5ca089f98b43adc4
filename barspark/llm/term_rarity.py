"""Corpus-wide inverse document frequency (IDF) for a fixed vocabulary."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barspark.llm.arrays import run_start_mask
from barspark.llm.batches import map_texts

# Returns the text index and term index of every term occurrence in a batch of texts.
TermFinder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def inverse_document_frequencies(
    texts: DataFrame, find_terms: TermFinder, n_terms: int
) -> np.ndarray:
    """Compute each term's smoothed IDF: ``1 + ln((1 + n_docs) / (1 + document frequency))``.

    Each task emits one partial count per term, plus its document count as an extra final term.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            text_idx, term_idx = find_terms(batch["text"])
            pairs = np.sort(text_idx * len(counts) + term_idx)
            counts += np.bincount(
                pairs[run_start_mask(pairs)] % len(counts), minlength=len(counts)
            )
            counts[-1] += len(batch)
        yield np.flatnonzero(counts), counts[counts > 0]

    counts = np.zeros(n_terms + 1)
    totals = (
        map_texts(texts, count_documents, "term int, n long").groupBy("term").sum("n")
    )
    for term_idx, total in totals.collect():
        counts[term_idx] = total
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
