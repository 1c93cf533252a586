"""Batch text encoding with a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from starmart.llm.words import to_list_array, offsets, to_string_array, utf8_bytes

# Approximate size limit of each worker's cache of encoded segments. The cache is cleared once it exceeds this.
_MEMORY_BYTES = 32 << 20
_SPACE = ord(" ")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so its segment cache is reused across tasks."""
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Batch encoder equivalent to ``tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    Byte-level BPE never merges a word with the following space, so texts are split there and each distinct
    segment is encoded once and cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._token_bytes = _token_bytes(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null text."""
        if self._token_bytes is None:
            return self._encode_whole(texts.fill_null("").to_pylist())
        data, bounds = utf8_bytes(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data == _SPACE)
        is_split_point[space_positions[_is_word_end(data, space_positions)]] = (
            is_split_point[bounds]
        ) = True
        split_points = np.flatnonzero(is_split_point)
        segments = to_string_array(data, split_points).dictionary_encode()
        cache_indices = self._learn(segments.dictionary)
        token_ids = self._ids.take(cache_indices[segments.indices.to_numpy()])
        return to_list_array(
            token_ids.values,
            np.diff(
                token_ids.offsets.to_numpy()[np.searchsorted(split_points, bounds)]
            ),
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Encode and cache any uncached segments, and return each segment's cache index. Segments must be distinct."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        cache_indices = np.full(len(segments), -1)
        input_indices = (
            pc.index_in(self._pieces, value_set=segments).fill_null(-1).to_numpy()
        )
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        data, bounds = utf8_bytes(segments.take(misses))
        can_concat = (data[bounds[:-1]] == _SPACE) & _is_word_end(data, bounds[1:])
        batched = segments.take(misses[can_concat])
        standalone = segments.take(misses[~can_concat])
        cache_indices[np.concatenate([misses[can_concat], misses[~can_concat]])] = len(
            self._pieces
        ) + np.arange(len(misses))
        token_ids = [
            self._ids,
            self._encode_chained(batched),
            self._encode_whole(standalone.to_pylist()),
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, batched, standalone]
        ), pa.concat_arrays(token_ids)
        return cache_indices

    def _encode_whole(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            pa.list_(pa.uint32()),
        )

    def _encode_chained(self, segments: pa.Array) -> pa.ListArray:
        """Encode 1,000 concatenated segments per call, then split the ids by segment using token byte lengths."""
        data, bounds = utf8_bytes(segments)
        token_ids = self._encode_whole(
            to_string_array(data, np.append(bounds[:-1:1000], bounds[-1])).to_pylist()
        ).values
        return to_list_array(
            token_ids,
            np.diff(
                np.searchsorted(
                    offsets(self._token_bytes[token_ids.to_numpy()]), bounds
                )
            ),
        )


def _is_word_end(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position follows a known non-whitespace character: visible ASCII or U+00C0 to U+07FF."""
    last_byte = data.take(positions - 1, mode="clip")
    lead_byte = data.take(positions - 2, mode="clip")
    return (last_byte > _SPACE) & (last_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by token id, or None if the tokenizer is not plain byte-level BPE."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(tokenizer.decoder, decoders.ByteLevel)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths
