"""Aggregate and join per-word hashes of a corpus without the overhead of one Spark row per hash.

Documents are hash-partitioned into *blocks* by id and text, and keys are partitioned into the same number
of *shards* by their leading bits. Each block pre-aggregates its keys, sends each shard one *message* (a row
holding that shard's keys and values as compressed columns), and receives one response row. A key that
occurs a billion times therefore costs a shard at most one entry per sender, and every group is roughly
the size of a block.

With very many shards, messages would be nearly empty. They are then routed over multiple hops, each of
which resolves more leading bits and re-aggregates by key, like a tree aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart.llm.corpus import ship_library, total_text_bytes
from starmart.llm.words import TokenizedTexts, offsets

# Upper bound on the average text size of a block, in bytes.
BLOCK_BYTES_SETTING = "spark.starmart.llm.blockBytes"
_DEFAULT_BLOCK_BYTES = 10 << 20

# Log2 of the maximum fan-out per hop. Two 12-bit hops support 160 TB of text.
HOP_BITS_SETTING = "spark.starmart.llm.hopBits"
_DEFAULT_HOP_BITS = 12

MESSAGE_SCHEMA = "sender long, receiver long, keys binary, values binary"
_RESPONSE_SCHEMA = "asker long, answerer long, answers binary"
_SHARD_TABLE_SCHEMA = "shard long, keys binary, values binary"


@dataclass(frozen=True)
class Sharding:
    """Partitioning scheme with ``2 ** bits`` blocks and shards.

    Keys are ``(lanes, n)`` arrays whose first lane is ``key_bits`` bits wide.
    """

    bits: int
    hop_bits: int
    key_bits: int = 64
    lanes: int = 1
    combine: np.ufunc = np.add

    @classmethod
    def of(cls, texts: DataFrame) -> Sharding:
        """Create a sharding with enough blocks to satisfy the block size limit and the default parallelism."""
        spark = texts.sparkSession
        ship_library(spark)
        min_blocks = total_text_bytes(texts) / int(
            spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES))
        )
        bits = math.ceil(
            math.log2(max(min_blocks, spark.sparkContext.defaultParallelism, 2))
        )
        return cls(bits, int(spark.conf.get(HOP_BITS_SETTING, str(_DEFAULT_HOP_BITS))))

    def blocks(self, texts: DataFrame) -> GroupedData:
        """Group documents by block, compressing each text as ``tokenize_block`` expects.

        Block assignment depends only on row content, so a retried task sees the same block.
        """
        assigned_df = texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << self.bits))
        )
        return assigned_df.mapInArrow(
            _compress_texts, "doc_id long, text binary, block long"
        ).groupBy("block")

    def parcels(
        self, sender: int, keys: np.ndarray, values: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Partition sorted, distinct keys and their values into one ``MESSAGE_SCHEMA`` row per receiver."""
        remaining_bits = max(self.bits - (hop + 1) * self.hop_bits, 0)
        prefixes, keys, values = self._cut(keys, values, self.bits - remaining_bits)
        receivers = prefixes << remaining_bits | sender & (1 << remaining_bits) - 1
        senders = np.full_like(receivers, sender)
        return pa.table(
            {"sender": senders, "receiver": receivers, "keys": keys, "values": values}
        )

    def table(self, messages: DataFrame, min_value: int) -> DataFrame:
        """Build one row per ``shard`` holding the keys whose aggregated value is at least ``min_value``."""

        def aggregate_shard(group_key: tuple, received: pa.Table) -> pa.Table:
            keys, values, _, _ = self._merge(received)
            return self._table_rows(
                keys[:, values >= min_value], values[values >= min_value]
            )

        return (
            self._hops(messages)[-1]
            .groupBy("receiver")
            .applyInArrow(aggregate_shard, _SHARD_TABLE_SCHEMA)
        )

    def reshard(self, table: DataFrame) -> DataFrame:
        """Repartition a table built with fewer shards to match this sharding."""

        def split_shard(group_key: tuple, rows: pa.Table) -> pa.Table:
            return self._table_rows(*self._open(rows)[:2])

        return table.groupBy("shard").applyInArrow(split_shard, _SHARD_TABLE_SCHEMA)

    def join(self, messages: DataFrame, table: DataFrame) -> DataFrame:
        """Look up each block's keys in ``table``.

        In each response, ``asker`` is the requesting block and ``answers`` holds the values, with 0 for missing keys.
        """

        def lookup_keys(received: pa.Table, shard: pa.Table) -> pa.Table:
            (requested_keys, _, sizes), (table_keys, values, _) = self._open(
                received
            ), self._open(shard)
            keys, slots = distinct(np.hstack([table_keys, requested_keys]))
            slot_values = np.zeros(keys.shape[1], np.int64)
            slot_values[slots[: len(values)]] = values
            return _build_response(received, slot_values[slots[len(values) :]], sizes)

        *relay_hops, final_hop = self._hops(messages)
        responses = (
            final_hop.groupBy("receiver")
            .cogroup(table.groupBy("shard"))
            .applyInArrow(lookup_keys, _RESPONSE_SCHEMA)
        )
        return self._hand_back(relay_hops, responses)

    def totals(self, messages: DataFrame) -> DataFrame:
        """Aggregate values by key across all blocks.

        In each response, ``asker`` is the requesting block and ``answers`` holds the aggregates for its keys.
        """

        def aggregate_shard(received: pa.Table) -> pa.Table:
            _, values, slots, sizes = self._merge(received)
            return _build_response(received, values[slots], sizes)

        *relay_hops, final_hop = self._hops(messages)
        return self._hand_back(
            relay_hops,
            final_hop.groupBy("receiver").applyInArrow(
                aggregate_shard, _RESPONSE_SCHEMA
            ),
        )

    def _hops(self, messages: DataFrame) -> list[DataFrame]:
        hops = [messages]
        while len(hops) * self.hop_bits < self.bits:
            hops.append(self._relay(hops[-1], len(hops)))
        return hops

    def _relay(self, messages: DataFrame, hop: int) -> DataFrame:
        def merge_and_forward(group_key: tuple, received: pa.Table) -> pa.Table:
            return self.parcels(group_key[0].as_py(), *self._merge(received)[:2], hop)

        return messages.groupBy("receiver").applyInArrow(
            merge_and_forward, MESSAGE_SCHEMA
        )

    def _hand_back(
        self, relay_hops: list[DataFrame], responses: DataFrame
    ) -> DataFrame:
        def forward_responses(received: pa.Table, hop_responses: pa.Table) -> pa.Table:
            _, _, slots, sizes = self._merge(received)
            return _build_response(
                received, unpack_responses(hop_responses)[slots], sizes
            )

        for messages in reversed(relay_hops):
            responses = (
                messages.groupBy("receiver")
                .cogroup(responses.groupBy("asker"))
                .applyInArrow(forward_responses, _RESPONSE_SCHEMA)
            )
        return responses

    def _cut(
        self, keys: np.ndarray, values: np.ndarray, prefix_bits: int
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Partition keys by their leading bits and return each prefix with its packed keys and values."""
        prefixes = (keys[0] >> self.key_bits - prefix_bits).view(np.int64)
        starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
        parts = [slice(*bounds) for bounds in pairwise([*starts, len(values)])]
        deltas = (np.diff(keys[:, part], prepend=np.uint64(0)) for part in parts)
        return prefixes[starts], _pack(deltas), _pack(values[part] for part in parts)

    def _table_rows(self, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        return pa.table(
            list(self._cut(keys, values, self.bits)), names=["shard", "keys", "values"]
        )

    def _open(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Decode rows into concatenated keys, concatenated values and per-row entry counts."""
        keys = [
            np.cumsum(deltas.view(np.uint64).reshape(self.lanes, -1), axis=1)
            for deltas in _unpack(rows["keys"])
        ]
        sizes = [part.shape[1] for part in keys]
        return (
            np.hstack([np.empty((self.lanes, 0), np.uint64), *keys]),
            _unpack_and_concat(rows["values"]),
            sizes,
        )

    def _merge(
        self, rows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """Return the distinct keys, their aggregated values, each entry's key index and per-row entry counts."""
        keys, values, sizes = self._open(rows)
        keys, slots = distinct(keys)
        return keys, reduce_by_slot(self.combine, slots, values), slots, sizes


def tokenize_block(block: pa.Table) -> TokenizedTexts:
    decompress = zstandard.ZstdDecompressor().decompress
    return TokenizedTexts(
        pa.array(
            [decompress(text.as_buffer()) for text in block["text"]], pa.large_string()
        )
    )


def unpack_responses(responses: pa.Table) -> np.ndarray:
    """Return a block's response values in the same order as the keys it sent."""
    return _unpack_and_concat(responses.sort_by("answerer")["answers"])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the inverse index (slot) of each input key."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    keys = keys.take(order, axis=1)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    slots = np.empty(len(order), np.int32)
    slots[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys.compress(is_first, axis=1), slots


def reduce_by_slot(
    combine: np.ufunc, slots: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the sum (``np.add``) or minimum (``np.minimum``) of the values in each slot."""
    identity = np.iinfo(np.int64).max if combine.identity is None else combine.identity
    result = np.full(slots.max(initial=-1) + 1, identity, np.int64)
    combine.at(result, slots, values)
    return result


def _build_response(
    received: pa.Table, values: np.ndarray, sizes: list[int]
) -> pa.Table:
    packed = _pack(values[start:end] for start, end in pairwise(offsets(sizes)))
    return pa.table(
        {
            "asker": received["sender"],
            "answerer": received["receiver"],
            "answers": packed,
        }
    )


def _compress_texts(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Compress each text with Zstandard before the shuffle.

    Spark's default shuffle codec has no entropy coding, so its output for text is about 50% larger.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        yield batch.set_column(
            1,
            "text",
            pa.array(
                [compress(text.as_buffer()) for text in batch["text"]], pa.binary()
            ),
        )


def _pack(columns: Iterable[np.ndarray]) -> pa.Array:
    """Compress 64-bit integers one byte plane at a time, so leading zeros take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    for column in columns:
        stream = compressor.compressobj(column.nbytes)
        blocks = []
        # Flush each plane as a separate block so it is entropy-coded with its own byte frequencies.
        for plane in column.ravel().view(np.uint8).reshape(-1, 8).T:
            blocks += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        packed.append(b"".join(blocks) + stream.flush())
    return pa.array(packed, pa.binary())


def _unpack(packed: pa.ChunkedArray) -> Iterable[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    for value in packed:
        planes = np.frombuffer(decompress(value.as_buffer()), np.uint8).reshape(8, -1)
        yield np.stack(planes, axis=1).view(np.int64).ravel()


def _unpack_and_concat(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *_unpack(packed)])
