"""Test the backtracking BPE encoder against the tokenizers library and a naive reference."""

import hashlib
import json
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from logscope.errors import InputError
from logscope.llm import queries
from logscope.llm.bpe.codec import Codec
from logscope.llm.bpe.vocabulary import Vocabulary
from tests.compare import physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table

FRAGMENTS = [
    *"a1!' \n\t\x1c\x85\u00a0é²漢😀՘",
    "'s",
    "'re",
    "'ll",
    "e",
    "l",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def file_content():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_text("utf-8")


@pytest.fixture(scope="module")
def library(file_content):
    return tokenizers.Tokenizer.from_str(file_content)


@pytest.fixture(scope="module")
def codec(file_content):
    return Codec(Vocabulary.from_json(file_content))


def encode_with_library(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_bpe_encode(vocabulary, text):
    merge_ranks = {pair: r for r, pair in vocabulary.halves.items()}
    ranks = list(text.encode())
    while candidates := [
        (merge_ranks[p], i) for i, p in enumerate(pairwise(ranks)) if p in merge_ranks
    ]:
        rank, pos = min(candidates)
        ranks[pos : pos + 2] = [rank]
    return ranks


@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
)
def test_encode_matches_library_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_long_pretokens_match_library_in_batched_and_scalar_encoding(codec, library):
    rng = random.Random(0)
    alphabets = ["a", "ab", "etaoinshr", "=-", "0123456789", "漢字語", " "]
    texts = [
        "".join(rng.choices(a, k=n)) for a in alphabets for n in range(100, 1400, 61)
    ]
    texts.append("".join(rng.choices("etaoinshr", k=200_000)))
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


@pytest.mark.parametrize("seed", range(20))
def test_encode_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [bytes([b]) for b in range(256)]
    merges = {}
    while len(merges) < 25:
        left, right = rng.choices([*b"aabbc", *merges], k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges[len(tokens)] = left, right
            tokens.append(tokens[left] + tokens[right])
    vocabulary = Vocabulary(tokens, merges, list(range(len(tokens))), {})
    texts = [b"".join(rng.choices(tokens[256:], k=3)).decode()[1:] for _ in range(150)]
    encoded = Codec(vocabulary).encode(pa.array(texts)).to_pylist()
    assert encoded == [reference_bpe_encode(vocabulary, text) for text in texts]


@given(st.lists(st.integers(0, 50_300) | st.integers(94, 255)))
def test_decode_matches_library(codec, library, ids):
    (text,) = codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_tokenizer_with_normalizer(file_content):
    lowercase_config = json.loads(file_content) | {"normalizer": {"type": "Lowercase"}}
    with pytest.raises(InputError, match="a normalizer"):
        Vocabulary.from_json(json.dumps(lowercase_config))


def test_query_matches_library_digests_without_shuffle(spark, small_dir, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for doc_id, ids in zip(
            docs["doc_id"], encode_with_library(library, docs["text"])
        )
    ]
    result_df = queries.bpe_round_trip(spark, small_dir)
    assert sorted(rows(result_df)) == sorted(expected)
    assert "Exchange" not in physical_plan(result_df)


def test_dataframe_round_trip_handles_edge_cases(spark):
    tokenizer = queries.load_standard_tokenizer(spark)
    decoded_df = tokenizer.decode(
        tokenizer.encode(make_documents(spark, EDGE_CASE_TEXTS * 2))
    )
    assert sorted(rows(decoded_df)) == [
        (n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    invalid_ids_df = table(
        spark, [(1, None), (2, [None, -1, 64, 10**9])], "doc_id long, ids array<int>"
    )
    assert sorted(rows(tokenizer.decode(invalid_ids_df))) == [(1, ""), (2, "a")]
    assert rows(tokenizer.round_trip(make_documents(spark, []))) == []
