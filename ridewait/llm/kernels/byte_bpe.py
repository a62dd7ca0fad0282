"""Encoding with the ``tokenizers`` library, with a cache to avoid re-encoding repeated words."""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ridewait.llm.kernels.arrays import list_array, lengths_to_offsets
from ridewait.llm.kernels.text import binary_array, chunk_offsets, utf8_bytes

REMEMBERED_BYTES = 2**24

_DELIMITERS = b" \n"
# The library is fastest on texts of about this size.
_JOINED_BYTES = 2**11


class Encoder:
    """Caching encoder that exactly matches the library's ids for full texts, without special tokens.

    A plain byte-level tokenizer never merges a word with the whitespace that follows it. Texts are
    therefore split at those boundaries, each distinct chunk is encoded once, and its ids are kept
    in an LRU cache. All other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_chunk = _splits_at_white_space(config)
        self._token_bytes = _token_bytes(config) if self._by_chunk else None
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        data, offsets = utf8_bytes(texts)
        boundaries = (
            chunk_offsets(data, offsets, _DELIMITERS)
            if self._by_chunk
            else np.unique(offsets)
        )
        chunks = binary_array(data, boundaries).dictionary_encode()
        encoded = self._recall(chunks.dictionary).take(chunks.indices)
        id_offsets = encoded.offsets.to_numpy().astype(np.int64)
        return (
            encoded.values.to_numpy(),
            id_offsets[np.searchsorted(boundaries, offsets)],
        )

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        """Look up distinct chunks, encoding cache misses, and mark them as most recently used."""
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._ids) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._ask(chunks.take(misses))]).take(
            cache_indices
        )

        recent_chunks = pa.concat_arrays(
            [chunks, self._chunks.filter(input_indices < 0)]
        )
        recent_ids = pa.concat_arrays([ids, self._ids.filter(input_indices < 0)])
        capacity = (
            len(recent_ids)
            * REMEMBERED_BYTES
            // (recent_chunks.nbytes + recent_ids.nbytes + 1)
        )
        self._chunks, self._ids = recent_chunks[:capacity], recent_ids[:capacity]
        return ids

    def _ask(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks, concatenating adjacent ones where their boundary is a valid split point."""
        if not self._by_chunk:
            return list_array(*self._encode_whole(chunks))
        data, offsets = utf8_bytes(chunks)
        can_concat = np.isin(offsets, chunk_offsets(data, offsets[:0], _DELIMITERS))
        is_long_enough = np.diff(offsets // _JOINED_BYTES, prepend=-1) > 0
        ids, _ = self._encode_whole(
            binary_array(data, offsets[~can_concat | is_long_enough])
        )
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [*map(len, ids)]
        )


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON, cached across tasks in the same process."""
    return Encoder(tokenizer_json)


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's byte length, indexed by id. Byte-level tokens have one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _splits_at_white_space(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and model.get("type", "BPE") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
