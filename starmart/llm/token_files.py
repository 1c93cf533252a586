"""Read and write token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

Each document's token ids are followed by an end token. Documents are concatenated in ascending ``doc_id`` order
and packed into sequences. Each task writes one *shard*, an Arrow IPC stream with one row per sequence:

==================  =======================================================================
``input_ids``       fixed-size list of uint16, or of uint32 for a larger vocabulary
``attention_mask``  fixed-size list of booleans; false only for a shard's trailing padding
``doc_ids``         ids of the documents that start in this sequence
``doc_starts``      start offset of each of those documents within the sequence
==================  =======================================================================

The ``manifest`` Parquet table in the same directory records the shard order and is written last. Each task attempt
uses a unique file name, so files orphaned by failed or speculative attempts are never listed or read.
"""

from __future__ import annotations

import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.corpus import select_id_and_text, ship_library, total_text_bytes
from starmart.llm.tokenizer import default_tokenizer, encoder_for
from starmart.llm.words import to_list_array, offsets, chunk_texts
from starmart.operators.ordered import add_running_totals
from starmart.sources.filesystem import Location
from starmart.sources.scratch import materialize

_SHARD_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, first_token long, first_sequence long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Approximate bytes of text encoded per output record batch.
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class _SequenceLayout:
    sequence_length: int
    end_id: int
    pad_id: int
    id_type: type[np.unsignedinteger]

    def batch(
        self, token_ids: np.ndarray, doc_ids: pa.Array, doc_starts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a record batch of fixed-length sequences from the token ids, padding the last sequence."""
        n_rows = -(-len(token_ids) // self.sequence_length)
        seq_len = self.sequence_length
        padding = (0, n_rows * seq_len - len(token_ids))
        doc_counts = np.bincount(doc_starts // seq_len, minlength=n_rows)
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(token_ids, padding, constant_values=self.pad_id), seq_len
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(token_ids), bool), padding), seq_len
            ),
            "doc_ids": to_list_array(doc_ids, doc_counts),
            "doc_starts": to_list_array(
                (doc_starts % seq_len).astype(np.int32), doc_counts
            ),
        }
        return pa.record_batch(
            columns, metadata={"end_id": str(self.end_id), "pad_id": str(self.pad_id)}
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    pad_id: int = 0,
    shard_bytes: int = 32 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, write the shards to ``path`` and return the manifest, which must not already exist.

    ``tokenizer_path`` is a ``tokenizers`` file that only needs to be readable on the driver.
    Each shard covers about ``shard_bytes`` of text. Null or empty text produces only the end token. Duplicate
    rows are kept, rows with the same id are ordered by text, and null ids sort first. Empty input produces
    an empty manifest and no shards.
    """
    if sequence_length < 1 or min(end_id, pad_id) < 0:
        raise ValueError(
            "sequence_length must be positive, and ids must not be negative"
        )
    spark = docs.sparkSession
    output_dir = Location(docs.sparkSession, path)
    if (output_dir / "manifest").exists():
        raise FileExistsError(f"{path} already holds token files")
    ship_library(spark)
    output_dir.make_folder()
    definition = Path(tokenizer_path or default_tokenizer()).read_text(encoding="utf-8")
    max_token_id = max(
        end_id, pad_id, *Tokenizer.from_str(definition).get_vocab().values()
    )
    layout = _SequenceLayout(
        sequence_length,
        end_id,
        pad_id,
        np.uint16 if max_token_id < 1 << 16 else np.uint32,
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(definition)
    uri = output_dir.uri()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoder = encoder_for(tokenizer_broadcast.value)
            shard_id = first_batch["shard"][:1]
            batches = chain([first_batch], batches)
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in chunk_texts(batch["text"], _BATCH_BYTES)
            )
            sequences = _pack_sequences(
                ((chunk["doc_id"], encoder.encode(chunk["text"])) for chunk in chunks),
                layout,
            )
            file_name = f"tokens-{shard_id[0].as_py():06d}-{uuid.uuid4().hex}.arrows"
            yield pa.record_batch(
                {
                    "shard": shard_id,
                    "file": [file_name],
                    **_write_stream(f"{uri}/{file_name}", sequences),
                }
            )

    texts = select_id_and_text(docs, id_column, text_column)
    n_shards = max(
        math.ceil(total_text_bytes(texts) / shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = materialize(
        sorted_texts.withColumn("shard", F.spark_partition_id()).mapInArrow(
            write_shard, _SHARD_SCHEMA
        )
    )
    tokenizer_broadcast.destroy()
    totals = add_running_totals(
        shards.withColumn("folder", F.lit(uri)),
        ["folder"],
        ["shard"],
        ["n_tokens", "n_sequences"],
    )
    start_offsets = {
        f"first_{unit}": F.col(f"n_{unit}s_running") - F.col(f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    totals.withColumns(start_offsets).select(
        *shards.columns, *start_offsets
    ).write.parquet(f"{path}/manifest")
    return _read_manifest(spark, path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of token files as one row per document.

    Returns ``doc_id``, ``start`` (the global token offset, excluding padding), ``n_tokens`` and ``ids``. The last
    two include the end token. ``ids`` is a binary value of packed little-endian uint32 token ids.
    """
    ship_library(spark)
    uri = Location(spark, path).uri()
    manifest = _read_manifest(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(f"{uri}/{shard['file']}") as source:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(source), shard["first_token"]
                )

    return manifest.repartitionById(max(manifest.count(), 1), "shard").mapInArrow(
        read_shards, _DOCUMENTS_SCHEMA
    )


class TokenSequences:
    """Random-access reader over a directory of token files, for training data loaders. Does not require Spark.

    ``sequences[i]`` returns the token ids and attention mask as Arrow arrays. Local files are memory-mapped, so
    both arrays and ``ids.to_numpy()`` are zero-copy. Remote shards are fetched on first access.
    """

    def __init__(self, path: str):
        self._uri = path if ":/" in path else Path(path).resolve().as_uri()
        filesystem, manifest_path = _resolve_filesystem(f"{self._uri}/manifest")
        shards = pq.read_table(manifest_path, filesystem=filesystem).sort_by("shard")
        self._files = shards["file"].to_pylist()
        self._firsts = offsets(shards["n_sequences"].to_numpy())
        self._opened: dict[int, pa.Table] = {}

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        index = range(len(self))[index]
        shard_index = bisect_right(self._firsts, index) - 1
        if shard_index not in self._opened:
            with _open(f"{self._uri}/{self._files[shard_index]}") as source:
                self._opened[shard_index] = pa.ipc.open_stream(source).read_all()
        sequences = self._opened[shard_index]
        row_index = index - self._firsts[shard_index]
        return (
            sequences["input_ids"][row_index].values,
            sequences["attention_mask"][row_index].values,
        )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, mapping ``s3a://`` to ``s3://``."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_stream(path)
    )


def _pack_sequences(
    encoded: Iterable[tuple[pa.Array, pa.ListArray]], layout: _SequenceLayout
) -> Iterator[pa.RecordBatch]:
    """Pack tokenized documents into fixed-length sequences, carrying the remainder over to the next batch."""
    token_ids = np.empty(0, layout.id_type)
    doc_ids = pa.array([], pa.int64())
    doc_starts = np.empty(0, np.int64)
    for batch_doc_ids, tokens in encoded:
        bounds = tokens.offsets.to_numpy()
        doc_starts = np.append(
            doc_starts, len(token_ids) + bounds[:-1] + np.arange(len(tokens))
        )
        token_ids = np.append(
            token_ids,
            np.insert(
                tokens.values.to_numpy().astype(layout.id_type),
                bounds[1:],
                layout.end_id,
            ),
        )
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        if n_packed := len(token_ids) - len(token_ids) % layout.sequence_length:
            n_docs = np.searchsorted(doc_starts, n_packed)
            yield layout.batch(
                token_ids[:n_packed], doc_ids[:n_docs], doc_starts[:n_docs]
            )
            token_ids = token_ids[n_packed:]
            doc_ids = doc_ids[n_docs:]
            doc_starts = doc_starts[n_docs:] - n_packed
    if len(token_ids):
        yield layout.batch(token_ids, doc_ids, doc_starts)


def _write_stream(
    uri: str, sequences: Iterator[pa.RecordBatch]
) -> dict[str, list[int]]:
    """Write one shard and return its document, token and sequence counts."""
    filesystem, path = _resolve_filesystem(uri)
    first_batch = next(sequences)
    n_documents = 0
    n_tokens = 0
    n_sequences = 0
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], sequences):
            writer.write_batch(batch)
            n_documents += len(batch["doc_ids"].flatten())
            n_tokens += batch["attention_mask"].flatten().true_count
            n_sequences += len(batch)
    return {
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
        "n_sequences": [n_sequences],
    }


def _reassemble_documents(
    sequences: Iterable[pa.RecordBatch], base_offset: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble a shard's documents, buffering the last one in each batch because it may continue in the next."""
    pending: list[np.ndarray] = []
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    for batch in sequences:
        row_indices = pc.list_parent_indices(batch["doc_starts"]).to_numpy()
        seq_len = batch["input_ids"].type.list_size
        starts = np.append(
            starts,
            sum(map(len, pending))
            + row_indices * seq_len
            + batch["doc_starts"].flatten().to_numpy(),
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        pending.append(
            batch["input_ids"]
            .flatten()
            .to_numpy()[: batch["attention_mask"].flatten().true_count]
        )
        if len(starts) > 1:
            token_ids = np.concatenate(pending, dtype="<u4")
            yield _build_document_batch(doc_ids[:-1], base_offset, starts, token_ids)
            pending = [token_ids[starts[-1] :]]
            doc_ids = doc_ids[-1:]
            base_offset = base_offset + starts[-1]
            starts = starts[:1]
    token_ids = np.concatenate(pending, dtype="<u4")
    yield _build_document_batch(
        doc_ids, base_offset, np.append(starts, len(token_ids)), token_ids
    )


def _build_document_batch(
    doc_ids: pa.Array, base_offset: int, bounds: np.ndarray, token_ids: np.ndarray
) -> pa.RecordBatch:
    buffers = [
        None,
        pa.py_buffer((bounds * token_ids.itemsize).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": base_offset + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": packed_ids,
        }
    )
