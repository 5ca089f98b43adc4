"""Tokenize text using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barspark.llm.arrays import lengths_to_offsets, concat_ranges
from barspark.llm.batches import (
    build_byte_mask,
    strings_to_buffer,
    map_texts,
    buffer_to_strings,
)
from barspark.llm.rows import select_texts

# Larger batches contain more repeated words, which only need to be encoded once.
BATCH_BYTES = 1 << 22

# The cache of encoded chunks is cleared once it exceeds this many token ids.
_REMEMBERED_IDS = 1 << 22
_PIECES_PER_CALL = 200

_GAPS = build_byte_mask(b" \n")
_LETTERS = build_byte_mask(string.ascii_letters.encode())
_MARKS = build_byte_mask(b".,;:!?")
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = build_byte_mask(b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the tokenizer definition so executors do not need a local copy of the file."""
    definition = Path(path or default_tokenizer_path()).read_text("utf-8")
    return spark.sparkContext.broadcast({"definition": definition})


def get_encoder(tokenizer_bc: Broadcast) -> "Encoder":
    """Return the per-process encoder, cached on the broadcast value for reuse across tasks."""
    if "encoder" not in tokenizer_bc.value:
        tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
    return tokenizer_bc.value["encoder"]


class Encoder:
    """Caching encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across a word start or a letter-to-punctuation boundary.
    Splitting texts at those points and encoding each distinct chunk once is several times faster.
    With other tokenizers, texts are encoded without splitting.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._may_cut = _is_safe_to_chunk(json.loads(definition))
        # Whitespace before an added token is tokenized as if it were at the end of the text.
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        first_byte_mask = build_byte_mask(
            bytes(token.content.encode()[0] for token in added_tokens)
        )
        self._opens_word = ~(_MAY_BE_SPACE | first_byte_mask)
        self._token_bytes = _token_bytes(self.tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        cache_indices, bounds = self._pieces(texts)
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[bounds]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices, bounds = self._pieces(texts)
        return np.diff(lengths_to_offsets(self._lengths[cache_indices])[bounds])

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into chunks and return their cache indices with per-text offsets."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        data, bounds = strings_to_buffer(texts)
        split_mask = (
            self._cuts(data, bounds) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        split_mask[bounds] = True
        chunk_bounds = np.flatnonzero(split_mask)
        chunks = buffer_to_strings(data, chunk_bounds).dictionary_encode()
        dict_indices = (
            pc.index_in(self._known, chunks.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(chunks.dictionary.take(cache_misses))
        return cache_indices[chunks.indices.to_numpy()], np.searchsorted(
            chunk_bounds, bounds
        )

    def _word_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask over offsets 0 to ``len(data)`` marking the separator just before a word."""
        starts = np.zeros(len(data) + 1, bool)
        starts[:-2] = _GAPS.take(data[:-1]) & self._opens_word.take(data[1:])
        starts[bounds - 1] = False
        return starts

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets where the byte-level pre-tokenizer always splits."""
        split_mask = self._word_starts(data, bounds)
        split_mask[1:-1] |= _LETTERS.take(data[:-1]) & _MARKS.take(data[1:])
        return split_mask

    def _learn(self, chunks: pa.Array) -> None:
        """Encode and cache new chunks, concatenating word-initial ones to save tokenizer calls."""
        data, bounds = strings_to_buffer(chunks)
        starts_input = np.ones(len(bounds), bool)
        if self._may_cut:
            starts_input[:-1] = ~self._word_starts(data, bounds)[bounds[:-1]]
            starts_input[::_PIECES_PER_CALL] = True
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        inputs = buffer_to_strings(data, bounds[starts_input]).to_pylist()
        encoded = pa.array(
            (encode([text])[0].ids for text in inputs), pa.list_(pa.uint32())
        )
        ids = encoded.flatten().to_numpy()
        lengths = encoded.value_lengths().to_numpy()
        if self._may_cut:
            lengths = np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
            )
        self._known = pa.concat_arrays([self._known, chunks])
        self._lengths = np.concatenate((self._lengths, lengths), dtype=np.int32)
        self._ids = np.concatenate((self._ids, ids))

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._lengths, self._ids = np.zeros(0, np.int32), np.zeros(0, np.uint32)


def token_counts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` (including EOS) per row, treating null texts as empty."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield batch["doc_id"], get_encoder(tokenizer_bc).count(batch["text"]) + 1

    return map_texts(
        select_texts(docs), count_tokens, "doc_id long, n_tokens long", BATCH_BYTES
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the decoded byte length of each token in a byte-level vocabulary, indexed by id."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(added_token.content.encode())
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _is_safe_to_chunk(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(map(_is_chunk_safe_token, definition.get("added_tokens", ())))
    )


def _is_chunk_safe_token(token: dict) -> bool:
    """Return whether an added token contains no split point and matches regardless of context."""
    data = np.frombuffer(token["content"].encode(), np.uint8)
    is_context_sensitive = any(
        token[flag] for flag in ("single_word", "lstrip", "rstrip")
    )
    return not is_context_sensitive and not (_GAPS | _MARKS)[data].any()
