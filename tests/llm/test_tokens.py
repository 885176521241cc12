"""Tests for BPE parity with reference libraries and lossless token store round trips."""

import base64
import math
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rainfare.llm.bpe import Codec, decode_ids, encode_texts
from rainfare.llm.corpus import load_vocabulary
from rainfare.llm.elias_fano import EliasFano
from rainfare.llm.token_store import (
    ShardReader,
    read_manifest,
    read_token_store,
    write_token_store,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_documents_df,
    prose,
)
from tests.support import collect_sorted_rows

RANKS = "byte_bpe_multi_50k.tiktoken"
PLAIN = "byte_bpe_50k.json"
# Pre-tokenization regex used with the tiktoken rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"   \n\n\t\r\x1c\x85\u00a0\u2003\u3000\u180e'.,!<|>1٣éß東🚕\u0301aaeS",
    *("'s", "'ll", "the", "ing", "<|endoftext|>", "2024"),
]


def generate_random_texts(count):
    rng = random.Random(6)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def multilingual():
    return load_vocabulary(RANKS)


def encode_to_id_lists(vocabulary, texts):
    ids, offsets = Codec(vocabulary.definition).encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def test_rank_file_encoding_matches_tiktoken(multilingual):
    lines = Path(os.environ["TOKENIZER_DIR"], RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_random_texts(5_000),
        *(token.decode(errors="ignore") for token in ranks),
    ]
    assert encode_to_id_lists(multilingual, texts) == list(
        map(reference.encode_ordinary, texts)
    )


def test_piecewise_encoding_matches_full_text_encoding():
    vocabulary = load_vocabulary(PLAIN)
    texts = generate_random_texts(5_000)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert encode_to_id_lists(vocabulary, texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_offsets_match_tokenizer_and_texts_round_trip(spark, multilingual):
    texts = EDGE_CASE_TEXTS + generate_random_texts(200)
    tokenizer = Tokenizer.from_str(multilingual.definition)
    docs = documents(spark, texts).selectExpr("*", "'old' AS ids", "1 AS _derived")
    for row, text in zip(
        collect_sorted(encode_texts(docs, multilingual, decode=True)),
        texts,
        strict=True,
    ):
        expected = tokenizer.encode(text or "")
        assert (row["text"], row["ids"], row["_derived"]) == (text, expected.ids, 1)
        assert list(zip(row["token_starts"], row["token_ends"])) == expected.offsets
        assert row["decoded_text"] == row["decoded_bytes"].decode() == (text or "")


def test_decode_joins_multi_token_characters_and_replaces_truncated_ones(
    spark, multilingual
):
    (ids,) = encode_to_id_lists(multilingual, ["𓀀"])
    assert len(ids) > 1
    rows = list(enumerate([ids, ids[:-1], None, [], [None, *ids]]))
    decoded = decode_ids(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), multilingual
    )
    assert [row["decoded_text"] for row in collect_sorted(decoded)] == [
        "𓀀",
        "\ufffd",
        "",
        "",
        "𓀀",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        Codec(multilingual.definition).decode(np.array([60_000]), np.array([0, 1]))


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_selects_any_range(values, copies, data):
    values = sorted(values * copies)
    serialized = bytes(EliasFano.of(np.array(values, np.uint64)))
    sequence, end = EliasFano.read(b"?" + serialized + b"?", 1)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert (end, sequence.select(start, stop).tolist()) == (
        1 + len(serialized),
        values[start:stop],
    )


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(7).integers(1, 2_000, 50_000))
    bits_per_value = 8 * len(bytes(EliasFano.of(values))) / len(values)
    assert bits_per_value < math.log2(values[-1] / len(values)) + 2.2


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_store_round_trips_documents_in_order(
    spark, tmp_path, many_tasks, end_id
):
    rng = random.Random(8)
    vocabulary = load_vocabulary(PLAIN)
    texts = EDGE_CASE_TEXTS + [prose(rng, rng.randrange(9)) for _ in range(600)]
    rows = [
        (-(2**63), "# lowest"),
        *((7 * i - 50, text) for i, text in enumerate(texts)),
    ]
    rows += [(2**63 - 1, "twice")] * 2 + [(None, "unnamed")]
    docs = create_documents_df(spark, rng.sample(rows, len(rows))).selectExpr(
        "*", "0 AS text_hash"
    )
    write_token_store(docs, str(tmp_path / "store"), vocabulary, end_id)

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "").ids, end_id]
        expected.append(
            {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": ids}
        )
        start += len(ids)
    assert (
        collect_sorted(read_token_store(spark, str(tmp_path / "store")), "start")
        == expected
    )
    files = sorted(tmp_path.glob("store/*.ids"))
    dtype = "<u2" if end_id == 2 else "<u4"
    stored_ids = np.concatenate([np.fromfile(file, dtype) for file in files])
    assert len(files) > 1 and stored_ids.tolist() == [
        token for row in expected for token in row["ids"]
    ]
    shard = ShardReader((tmp_path / "store").as_uri(), files[0].stem)
    assert shard.find(-29).tolist() == expected[4]["ids"] and shard.find(-28) is None


def test_empty_token_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path / "store"), load_vocabulary(PLAIN), 2)
    write_token_store(*args)
    assert collect_sorted_rows(read_manifest(spark, args[1])) == []
    with pytest.raises(FileExistsError):
        write_token_store(*args)
