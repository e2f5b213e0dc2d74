"""Test the SQL BPE encoder against tiktoken and the decoder with round trips."""

import random
import struct
from contextlib import closing
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.vocabulary import MULTILINGUAL, Vocabulary, read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_df, sample_folder, collect_sorted_tuples, collect_tuples


def build_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def assert_matches_tiktoken(codec, encode, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(encode, texts)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(MULTILINGUAL)


@pytest.fixture(scope="module")
def encode(vocabulary):
    return build_tiktoken_encoder(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    with closing(bpe.Codec(vocabulary)) as bpe_codec:
        yield bpe_codec


@given(texts=st.lists(st.text() | st.text(" \n\t\x1c\x85\xa0'sta1.é"), max_size=20))
@settings(deadline=None, database=None, derandomize=True, max_examples=40)
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, encode, texts):
    assert_matches_tiktoken(codec, encode, texts)


def test_encoding_matches_tiktoken_for_recent_unicode_letters(codec, encode):
    rng = random.Random(3)
    letters = map(
        chr, [*range(0x500, 0xD00), *rng.sample(range(0x10000, 0x40000), 3000)]
    )
    assert_matches_tiktoken(codec, encode, [f"é{c}'s {c}{c}." for c in letters])


def test_encoding_matches_tiktoken_for_very_long_words(codec, encode):
    noise = "".join(random.Random(1).choices("abcdefgh", k=30_000))
    texts = [
        noise,
        " " + "a" * 30_001,
        " " * 9001 + "x",
        "ab" * 5000 + "=" * 777,
        "漢字かな" * 2000,
    ]
    assert_matches_tiktoken(codec, encode, texts)


def test_long_words_match_tiktoken_when_last_letter_changes_first_token():
    letters = bytes(range(97, 123)) + bytes(range(65, 91))
    pairs = [letters[n : n + 2] for n in reversed(range(len(letters) - 1))]
    extra_tokens = [
        bytes(word) for size in (2, 3, 4) for word in product(b"ace", repeat=size)
    ]
    random.Random(2).shuffle(extra_tokens)
    tokens = [bytes([byte]) for byte in range(256)] + pairs + extra_tokens[:70]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = [letters[:size].decode() for size in range(47, 53)]
    texts += ["".join(random.Random(n).choices("ace", k=n)) for n in range(1, 400, 7)]
    with closing(bpe.Codec(vocabulary)) as codec:
        assert_matches_tiktoken(codec, build_tiktoken_encoder(vocabulary), texts)


def test_edge_case_texts_round_trip(spark, vocabulary, encode):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "x", "many words " * 150_000]
    docs = with_conflicting_columns(
        documents(spark, texts), "token_ids", "n_tokens", "decoded"
    ).coalesce(1)
    decoded = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary)
    non_null_texts = [text or "" for text in texts]
    expected = [
        (encode(text), len(encode(text)), text.encode()) for text in non_null_texts
    ]
    assert collect_tuples(decoded, "token_ids", "n_tokens", "decoded") == expected
    assert collect_tuples(bpe.verify_round_trip(documents(spark, []), vocabulary)) == []


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    rows = [([lead_byte_id],), (None,), ([],), ([1, None],), ([1, 999_999],), ([-1],)]
    decoded = bpe.decode_tokens(
        make_df(spark, "token_ids array<int>", rows).coalesce(1), vocabulary
    )
    assert collect_tuples(decoded, "decoded") == [
        (b"\xc3",),
        (None,),
        (b"",),
        (None,),
        (None,),
        (None,),
    ]


def test_sample_document_digests_match_reference(spark, encode):
    def compute_digests(text):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), sha256(packed).hexdigest(), sha256(text.encode()).hexdigest()

    folder = sample_folder("sf0.001")
    docs = collect_sorted_tuples(
        queries.read(spark, folder, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in docs]
    assert collect_sorted_tuples(queries.token_digests(spark, folder)) == expected
