"""Toxicity scoring with a weighted k-nearest-neighbour (kNN) classifier.

Toxicity depends on a few words, so nearest neighbours over the full vocabulary would only match on
topic. Supervised feature selection (Yang and Pedersen, 1997) therefore picks the terms associated
with the toxic label, and texts are compared by exact cosine similarity of their TF-IDF vectors. A
residual dimension represents the rest of the text, so an isolated term in a long text is far from
the same term in a heavily toxic one. Non-toxic examples that contain these terms also vote.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.llm.arrays import lengths_to_offsets, run_bounds
from barspark.llm.batches import (
    build_byte_mask,
    map_batches,
    map_texts,
    build_struct_list_array,
    split_words,
)
from barspark.llm.block_max import BlockMaxIndex, Sparse, build_index, search_top_k
from barspark.llm.rows import hash_sample, deduplicate_by_id, select_texts
from barspark.llm.term_rarity import inverse_document_frequencies
from barspark.runtime.workspace import staging

_WORD_BYTES = build_byte_mask(
    (string.digits + string.ascii_lowercase).encode() + bytes(range(128, 256))
)

# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "“”„‘’«»…–—¡¿"

# Word prefixes of these lengths also count as terms, as a language-independent form of stemming.
_STEM_LENGTHS = range(4, 9)

# IDF of the residual dimension, which acts as a single term that matches every word.
_RESIDUAL_WEIGHT = 0.5

# Weight of the base-rate prior in the vote, which limits the influence of a few distant neighbours.
_PRIOR_WEIGHT = 0.5


@dataclass(frozen=True)
class ToxicityConfig:
    """The bounds of the model, which every executor holds, and the size of the vote.

    ``max_examples`` labelled rows are sampled by a hash of their id, and indexed as far as
    ``max_postings`` allows. At most ``max_terms`` terms are used, each with a likelihood-ratio
    statistic of at least ``min_association`` (the default is significant at 1 in 100,000) and at
    least ``min_lift`` times as common among toxic examples as among clean ones.
    """

    max_examples: int = 50_000
    max_postings: int = 2_000_000
    max_terms: int = 4096
    min_association: float = 19.5
    min_lift: float = 3.0
    neighbours: int = 15


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples and the Platt scaling parameters that map their vote to a probability."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def vote(self, neighbour_indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return each row's log-odds of toxicity, weighting its neighbours by squared cosine."""
        base_rate = (self.toxic.sum() + 1) / (len(self.toxic) + 2)
        weights = cosines**2
        labels = np.append(self.toxic, 0)[neighbour_indices]
        toxic_weight = (weights * labels).sum(axis=1) + _PRIOR_WEIGHT * base_rate
        non_toxic_weight = (weights * (1 - labels)).sum(axis=1) + _PRIOR_WEIGHT * (
            1 - base_rate
        )
        return np.log(toxic_weight / non_toxic_weight)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents that ``labels`` marks ``toxic`` 0 or 1.

    IDF is computed over all documents. Scores are calibrated on the examples' leave-one-out votes.
    Null and invalid labels are skipped, conflicting labels for an id resolve to 1, and identical
    texts are deduplicated. If there are no toxic examples, every text scores 0.
    """
    texts = select_texts(docs)
    valid_labels = labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = hash_sample(
        doc_labels.join(texts, "doc_id", "left_semi"), "doc_id", config.max_examples
    )
    with staging(docs.sparkSession) as materialize:
        sampled_labels = F.broadcast(
            docs.sparkSession.createDataFrame(sample.toArrow())
        )
        examples = materialize(
            deduplicate_by_id(texts.join(sampled_labels, "doc_id"))
            .groupBy("text")
            .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        )
        vocabulary = _select_toxic_terms(examples, config)
        lookup_terms = partial(_lookup_terms, vocabulary=vocabulary)
        idf = inverse_document_frequencies(texts, lookup_terms, len(vocabulary))
        vectors = _limit_postings(
            materialize(_vectorize(examples, vocabulary, idf)), config.max_postings
        )
        model = _build_model(vectors.toArrow(), vocabulary, idf, config.neighbours)
        return _calibrate(model, vectors)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the nearest neighbours as ``evidence``.

    The score depends only on the text. Neighbours are listed nearest first with their ``doc_id``,
    ``toxic`` and ``cosine``; ties are broken by the fixed index order. A text that is null, empty
    or entirely out of vocabulary has no neighbours and gets the toxic rate among such examples.
    Long texts are not truncated. Each input row yields one output row, including duplicates and
    rows with a null id. Other columns are ignored. Empty input yields empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            vectors = tf_idf(batch["text"], model.vocabulary, model.idf)
            neighbour_indices, cosines = search_top_k(
                model.index, vectors, model.neighbours
            )
            scores = _logistic(
                model.slope * model.vote(neighbour_indices, cosines) + model.intercept
            )
            matched_indices = neighbour_indices[cosines > 0]
            evidence = build_struct_list_array(
                lengths_to_offsets((cosines > 0).sum(axis=1)),
                doc_id=model.doc_ids[matched_indices],
                toxic=model.toxic[matched_indices],
                cosine=cosines[cosines > 0],
            )
            yield batch["doc_id"], scores, evidence

    return map_texts(
        select_texts(docs),
        score_batches,
        "doc_id long, score double, evidence array<struct<doc_id long, toxic int, cosine double>>",
    )


def tf_idf(texts: pa.Array, vocabulary: pa.Array, idf: np.ndarray) -> Sparse:
    """Return L2-normalised ``sqrt(tf) * idf`` vectors with a trailing residual dimension.

    A text with no vocabulary terms gets an empty vector.
    """
    extracted = _extract_terms(texts)
    text_ids, term_ids, tf = _count_terms(
        *extracted.occurrences(pc.index_in(extracted.terms, vocabulary))
    )
    ends = run_bounds(text_ids)[1:]
    matched_text_ids = np.unique(text_ids)
    residuals = _RESIDUAL_WEIGHT * np.sqrt(
        np.bincount(extracted.text)[matched_text_ids]
    )
    weights = np.insert(np.sqrt(tf) * idf[term_ids], ends, residuals)
    text_ids = np.insert(text_ids, ends, matched_text_ids)
    term_ids = np.insert(term_ids, ends, len(vocabulary))
    weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
    return Sparse(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)), term_ids, weights
    )


class _Terms(NamedTuple):
    """Dictionary-encoded words and the terms derived from them.

    ``text`` and ``spelling`` hold each word's text index and dictionary index. ``terms`` holds the
    full dictionary words, followed by their stems at each length (null if the word is too short).
    """

    text: np.ndarray
    spelling: np.ndarray
    terms: pa.Array

    def occurrences(self, term_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term id of each occurrence of ``terms`` with a non-null id."""
        ids_by_spelling = (
            term_ids.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)
        )
        word_indices = np.flatnonzero((ids_by_spelling >= 0).any(axis=0)[self.spelling])
        ids_by_word = ids_by_spelling.take(self.spelling[word_indices], axis=1)
        return (
            self.text[word_indices][(ids_by_word >= 0).nonzero()[1]],
            ids_by_word[ids_by_word >= 0],
        )


def _extract_terms(texts: pa.Array) -> _Terms:
    words = split_words(pc.utf8_lower(texts), _WORD_BYTES)
    encoded_words = words.values.dictionary_encode()
    trimmed_words = pc.utf8_trim(encoded_words.dictionary, _UNICODE_PUNCTUATION)
    word_lengths = pc.utf8_length(trimmed_words)

    def extract_stems(length: int) -> pa.Array:
        longer_words = pc.if_else(pc.greater(word_lengths, length), trimmed_words, None)
        return pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(longer_words, 0, length), "", "*"
        )

    text_ids = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    terms = pa.concat_arrays([trimmed_words, *map(extract_stems, _STEM_LENGTHS)])
    return _Terms(text_ids, encoded_words.indices.to_numpy(), terms)


def _lookup_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    extracted = _extract_terms(texts)
    return extracted.occurrences(pc.index_in(extracted.terms, vocabulary))


def _count_terms(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text, term) pairs and their counts."""
    pairs, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _select_toxic_terms(examples: DataFrame, config: ToxicityConfig) -> pa.Array:
    """Select the terms most associated with the toxic label, using a likelihood-ratio test."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            extracted = _extract_terms(batch["text"])
            encoded_terms = extracted.terms.dictionary_encode()
            text_ids, term_ids, _ = _count_terms(
                *extracted.occurrences(encoded_terms.indices)
            )
            toxic_counts = np.bincount(
                term_ids, batch["toxic"].to_numpy()[text_ids]
            ).astype(np.int64)
            yield encoded_terms.dictionary, np.bincount(term_ids), toxic_counts

    n_total, n_toxic = examples.agg(F.count("*"), F.zeroifnull(F.sum("toxic"))).first()
    counts = map_texts(
        examples,
        count_doc_frequencies,
        "term string, n long, toxic long",
        text_bytes=1 << 22,
    )
    doc_freq, toxic_freq = F.sum("n"), F.sum("toxic")
    alt_loglik = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_total - doc_freq
    )
    statistic = 2 * (alt_loglik - _log_likelihood(F.lit(n_toxic), F.lit(n_total)))
    meets_min_lift = (
        toxic_freq * (n_total - n_toxic)
        >= config.min_lift * (doc_freq - toxic_freq) * n_toxic
    )
    top_terms = (
        counts.groupBy("term")
        .agg(F.when(meets_min_lift, statistic).alias("association"))
        .filter(F.col("association") >= config.min_association)
        .orderBy(F.desc("association"), "term")
        .limit(config.max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the log-likelihood of a binomial sample at its observed success rate."""
    outcomes = (successes, trials - successes)
    return sum(
        F.zeroifnull(count * F.log(F.try_divide(count, trials))) for count in outcomes
    )


def _vectorize(examples: DataFrame, vocabulary: pa.Array, idf: np.ndarray) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            offsets, terms, weights = tf_idf(batch["text"], vocabulary, idf)
            yield batch["doc_id"], batch["toxic"], build_struct_list_array(
                offsets, term=terms, weight=weights
            )

    schema = "doc_id long, toxic int, vector array<struct<term int, weight double>>"
    return map_texts(examples, encode_batches, schema).withColumn(
        "luck", F.xxhash64("doc_id")
    )


def _limit_postings(vectors: DataFrame, max_postings: int) -> DataFrame:
    """Keep examples in hash order while their total postings stay within ``max_postings``."""
    sizes = (
        vectors.select("luck", F.size("vector").alias("n")).toArrow().sort_by("luck")
    )
    excess_hashes = sizes["luck"].to_numpy()[
        np.cumsum(sizes["n"].to_numpy()) > max_postings
    ]
    return (
        vectors.filter(F.col("luck") < int(excess_hashes[0]))
        if len(excess_hashes)
        else vectors
    )


def _to_sparse(vectors: pa.ListArray) -> Sparse:
    terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    return Sparse(
        lengths_to_offsets(vectors.value_lengths().to_numpy()), terms, weights
    )


def _build_model(
    examples: pa.Table, vocabulary: pa.Array, idf: np.ndarray, k: int
) -> ToxicityModel:
    """Index examples sorted by top-weighted term and residual, so blocks hold similar vectors."""
    vectors = _to_sparse(examples["vector"].combine_chunks())
    by_weight = np.lexsort(
        (-vectors.weights, vectors.terms == len(vocabulary), vectors.owners())
    )
    has_terms = np.diff(vectors.bounds) > 0
    top_terms = np.append(vectors.terms[by_weight], 0)[vectors.bounds[:-1]] * has_terms
    residuals = np.append(0, vectors.weights)[vectors.bounds[1:]] * has_terms
    order = np.lexsort((examples["luck"].to_numpy(), residuals, top_terms, ~has_terms))
    doc_ids, labels = (examples[name].to_numpy()[order] for name in ("doc_id", "toxic"))
    index = build_index(vectors.take(order[: has_terms.sum()]))
    return ToxicityModel(vocabulary, idf, index, doc_ids, labels, k)


def _calibrate(model: ToxicityModel, vectors: DataFrame) -> ToxicityModel:
    """Calibrate the model with Platt scaling on the examples' leave-one-out votes."""
    if not model.toxic.any():
        return replace(model, intercept=-np.inf)

    def vote_leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            neighbour_indices, cosines = search_top_k(
                model.index, _to_sparse(batch["vector"]), model.neighbours + 1
            )
            is_other_doc = (
                model.doc_ids[neighbour_indices] != batch["doc_id"].to_numpy()[:, None]
            )
            in_top_k = is_other_doc & (is_other_doc.cumsum(axis=1) <= model.neighbours)
            yield batch["luck"], model.vote(
                neighbour_indices, cosines * in_top_k
            ), batch["toxic"]

    votes_df = map_batches(
        vectors, vote_leave_one_out, "luck long, vote double, toxic int"
    )
    votes = votes_df.toArrow().sort_by("luck")
    slope, intercept = _fit_platt_scaling(
        votes["vote"].to_numpy(), votes["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, smoothing labels so a minimum exists."""
    n_toxic = labels.sum()
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    inputs = np.column_stack((votes, np.ones(len(votes))))
    params = np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        )

    while True:
        probabilities = _logistic(inputs @ params)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs
        step = np.linalg.lstsq(
            hessian, inputs.T @ (targets - probabilities), rcond=1e-10
        )[0]
        while log_loss(params + step) > log_loss(params):
            step /= 2
        if log_loss(params) - log_loss(params + step) < 1e-9:
            return params + step
        params = params + step


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
