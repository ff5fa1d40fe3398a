"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from homeroom.llm.byte_pairs import MULTILINGUAL_RANKS, SPLIT_PATTERN, BytePairCodec
from homeroom.llm.perfect_hash import PerfectHash
from homeroom.llm.queries import token_digests
from homeroom.llm.words import hash_strings
from tests.llm.corpora import documents, random_text, read_stored_rows, write_corpus

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
ASSIGNED_CHARACTERS = st.text(st.characters(exclude_categories=["Cs", "Cn"]))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file()


@pytest.fixture(scope="module")
def expected_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb"
    ) as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("ranks", **options).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 3, 10, 5000])
def test_hash_is_perfect_and_minimal(size):
    keys = pa.array([b"key %d" % i for i in range(size)])
    table = PerfectHash(keys)
    assert sorted(table.slots(hash_strings(keys))) == list(range(size))
    assert np.array_equal(table.find(keys), np.arange(size))
    assert table.find(pa.array([b"", b"key", b"key -1"])).tolist() == [-1] * 3


@settings(deadline=None)
@given(st.lists(ASSIGNED_CHARACTERS | st.text(" \n\x1c\x85'sl1é")))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode_ids(ids).to_pylist() == [text.encode() for text in texts]


def test_prefers_whole_token_match_and_merges_leftmost_pair_on_ties():
    codec = BytePairCodec(SINGLE_BYTES | {b"aa": 256, b"xyz": 257})
    ids = codec.encode_texts(pa.array(["xyz", "xyzx", "aaa"])).to_pylist()
    assert ids == [[257], list(b"xyzx"), [256, ord("a")]]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_edge_case_rows_round_trip(spark, codec, expected_ids):
    texts = [None, "", "", "<|endoftext|>", "ab" * 20_000, random_text(1, 400_000)]
    docs = documents(spark, [(None, text) for text in texts])
    encoded_df = docs.withColumn("ids", codec.encode("text"))
    rows = encoded_df.select("text", "ids", codec.decode(col("ids"))).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == expected_ids(text or "") and decoded == (text or "").encode()


def test_null_or_unknown_ids_decode_to_null(codec):
    ids = pa.array([None, [], [0, None], [-1], [10**9]], pa.list_(pa.int32()))
    assert codec.decode_ids(ids).to_pylist() == [None, b"", None, None, None]


def test_report_hashes_token_ids_and_decoded_bytes(
    spark, small_dir, expected_ids, tmp_path
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = set()
    for doc in read_stored_rows(small_dir, "documents"):
        ids = expected_ids(doc["text"])
        ids_csv = ",".join(map(str, ids))
        expected.add(
            (doc["doc_id"], len(ids), sha256_hex(ids_csv), sha256_hex(doc["text"]))
        )
    assert set(token_digests(spark, small_dir).collect()) == expected
    assert token_digests(spark, write_corpus(tmp_path)).collect() == []
