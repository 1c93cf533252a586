"""Token files round-trip the exact token IDs produced by encoding each full text."""

from __future__ import annotations

import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import tokenizer
from starmart.llm.token_files import TokenSequences, read_documents, write_token_files
from starmart.llm.tokenizer import Encoder, default_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text

REFERENCE_TOKENIZER = Tokenizer.from_file(default_tokenizer())
ENCODER = Encoder(Tokenizer.from_file(default_tokenizer()))
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1f",
    "'s",
    "'",
    "é",
    "à",
    "я",
    "北",
    "🥝",
    "12",
    "#",
    "the",
    "<|endoftext|>",
]


def ids_of(text: str | None, plain: Tokenizer = REFERENCE_TOKENIZER) -> list[int]:
    return plain.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_encoder_resets_when_cache_is_full(monkeypatch, draw):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 100)
    for text in [random_text(draw, 3000, 5000)] * 2:
        assert ENCODER.encode(pa.array([text])).to_pylist() == [ids_of(text)]


@pytest.mark.parametrize(
    ("name", "end_id", "length"),
    [("byte_bpe_50k", 2, 16), ("word_bpe_49k", 70_000, 4096)],
)
def test_documents_round_trip_in_doc_id_order(
    spark, tmp_path, draw, name, end_id, length
):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    output_dir = str(tmp_path / "token files")
    texts = [
        *EDGE_CASE_TEXTS,
        "# # #",
        "twin",
        "twin",
        *(random_text(draw, draw.randrange(40)) for _ in range(30)),
    ]
    ids = [
        *draw.sample(range(-50, 50), len(EDGE_CASE_TEXTS)),
        None,
        60,
        60,
        *draw.sample(range(100, 200), 30),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    write_token_files(
        create_documents_df(session, texts, ids),
        output_dir,
        end_id,
        tokenizer_path,
        sequence_length=length,
    )

    rows = read_documents(spark, output_dir).orderBy("start").collect()
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    sorted_docs = sorted(
        zip(ids, texts), key=lambda row: -100 if row[0] is None else row[0]
    )
    expected = [
        (doc_id, [*ids_of(text, reference_tokenizer), end_id])
        for doc_id, text in sorted_docs
    ]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(tokens) for _, tokens in expected)
    )

    sequences = list(TokenSequences(output_dir))
    assert {(len(tokens), len(mask)) for tokens, mask in sequences} == {
        (length, length)
    }
    unmasked = [
        token for tokens, mask in sequences for token in tokens.filter(mask).to_pylist()
    ]
    assert unmasked == [token for _, tokens in expected for token in tokens]


def test_reads_are_zero_copy_and_ignore_files_not_in_manifest(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, ["word " * 50_000]),
        str(tmp_path),
        end_id=2,
        sequence_length=1000,
    )
    (shard,) = tmp_path.glob("*.arrows")
    (tmp_path / "tokens-000000-of-a-lost-task.arrows").write_bytes(
        shard.read_bytes()[:5000]
    )
    assert pa.ipc.open_stream(shard).schema.types[:2] == [
        pa.list_(pa.uint16(), 1000),
        pa.list_(pa.bool_(), 1000),
    ]

    sequences = TokenSequences(str(tmp_path))
    baseline_bytes = pa.total_allocated_bytes()
    tokens, mask = sequences[-1]
    assert pa.total_allocated_bytes() - baseline_bytes < 2000
    assert (
        len(sequences),
        mask.true_count,
        tokens.to_numpy(zero_copy_only=True)[1:3].tolist(),
    ) == (51, 2, [2, 0])
    assert read_documents(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, ["other"]), str(tmp_path), end_id=2
        )


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    assert write_token_files(
        create_documents_df(spark, []), str(tmp_path), end_id=2
    ).isEmpty()
    assert (
        read_documents(spark, str(tmp_path)).isEmpty()
        and len(TokenSequences(str(tmp_path))) == 0
    )
