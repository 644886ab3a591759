"""Test byte-pair encoding against ``tokenizers``, ``tiktoken`` and a naive scan-based merge implementation."""

import hashlib
import json
import os
import random
from base64 import b64decode
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_text
from tradequay.llm import queries
from tradequay.llm.byte_pairs import (
    TOKEN_ID_DTYPE,
    BpeCodec,
    Vocabulary,
    codec_of,
    decode_ids,
    encode_texts,
)
from tradequay.llm.words import Sequences

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'sdtaA1²é汉😀!",
    "  ",
    "'re",
    "'LL",
    "<|endoftext|>",
    "<|",
    "the",
    "aaaa",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.from_file(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def pack_token_ids(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_matches_tokenizers_and_round_trips(vocabulary, library, texts):
    codec = codec_of(vocabulary)
    ids = codec.encode(pa.array(["before", *texts]).slice(1))
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids.values[start:end].tolist() for start, end in pairwise(ids.offsets)
    ] == expected
    assert codec.decode(ids).to_pylist() == texts


def test_pre_tokenization_matches_tokenizers_across_unicode(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    text = "".join(
        f"a{character}1{character}!{character}" for character in map(chr, code_points)
    )
    expected = [
        end - start for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert list(map(len, codec_of(vocabulary).words(text))) == expected


@pytest.fixture(scope="module")
def scan_merge(vocabulary):
    model = json.loads(vocabulary.definition)["model"]
    ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}

    def merge(word):
        symbols = list(word)
        while candidates := [
            (ranks[pair], index)
            for index, pair in enumerate(pairwise(symbols))
            if pair in ranks
        ]:
            index = min(candidates)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [model["vocab"][symbol] for symbol in symbols]

    return merge


@settings(max_examples=300, deadline=None)
@given(st.text("aaenrst0-=.", max_size=60))
def test_priority_queue_merge_matches_scan_merge(vocabulary, scan_merge, word):
    assert codec_of(vocabulary).merge(word.encode()) == scan_merge(word)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.integers(90, 260) | st.integers(50_250, 50_260) | st.integers(0, 2**32 - 1)
    )
)
def test_decode_matches_tokenizers_for_arbitrary_ids(vocabulary, library, ids):
    decoded = codec_of(vocabulary).decode(
        Sequences(np.array(ids, TOKEN_ID_DTYPE), np.array([0, len(ids)]))
    )
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_long_and_duplicate_rows_round_trip_without_shuffle(
    spark, vocabulary, library
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "ab" * 150_000, " " * 50_000]
        ),
        *[(None, "twice")] * 2,
    ]
    decoded_df = decode_ids(
        encode_texts(make_df(spark, "doc_id bigint, text string", rows), vocabulary),
        vocabulary,
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert to_multiset(decoded_df) == to_multiset(
        [
            (
                doc_id,
                pack_token_ids(
                    library.encode(text or "", add_special_tokens=False).ids
                ),
                text or "",
            )
            for doc_id, text in rows
        ]
    )


def test_handles_null_token_ids_and_empty_input(spark, vocabulary):
    assert encode_texts(documents(spark, []), vocabulary).count() == 0
    assert to_multiset(
        decode_ids(make_df(spark, "doc_id int, ids binary", [(1, None)]), vocabulary)
    ) == to_multiset([(1, b"", "")])


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def ranked(request):
    """Return the codec for a rank file, the equivalent ``tiktoken`` encoding, and the decoded text of each token."""
    tiktoken = pytest.importorskip("tiktoken")
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    special_ids = {"<|endoftext|>": len(ranks)}
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    encoding = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_ids
    )
    return (
        BpeCodec(Vocabulary.from_ranks(path, special_ids)),
        encoding,
        [token.decode(errors="ignore") for token in ranks],
    )


def test_rank_file_codec_matches_tiktoken_for_all_tokens_and_random_texts(ranked):
    codec, encoding, tokens = ranked
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(rng.choice([tokens, FRAGMENTS]), k=8)) for _ in range(5_000)
    ]
    texts = [*tokens, *random_texts, "a" * 1_001, "哈" * 501]
    ids = codec.encode(pa.array(texts))
    expected = [encoding.encode(text, allowed_special="all") for text in texts]
    assert [
        ids.values[start:end].tolist() for start, end in pairwise(ids.offsets)
    ] == expected
    assert codec.decode(ids).to_pylist() == texts


def test_rejects_rank_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_ranks(tmp_path / "ranks")


def test_without_special_tokens_prevents_special_token_injection(
    spark, path, vocabulary
):
    text = "one <|endoftext|>two"
    plain_vocab = vocabulary.without_special_tokens()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.token_to_id("<|endoftext|>") not in expected
    assert to_multiset(
        decode_ids(encode_texts(documents(spark, [text]), plain_vocab), plain_vocab)
    ) == to_multiset([(0, pack_token_ids(expected), text)])


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
        )


def test_sample_data_digests_match_tokenizers(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert to_multiset(queries.byte_pair_round_trip(spark, sample_dir)) == to_multiset(
        [build_expected_row(**doc) for doc in docs]
    )
