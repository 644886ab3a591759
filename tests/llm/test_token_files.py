import os
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.helpers import EDGE_CASE_TEXTS, write_table, documents, generate_text
from tradequay.llm import stream_vbyte
from tradequay.llm.queries import TOKENIZER_FILE, token_files
from tradequay.llm.token_files import read_token_files, unpack_block, write_token_files
from tradequay.llm.tokenizing import batch_encoder


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_stream_vbyte_matches_published_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 12), 0, 0, 0]


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip(numbers):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(numbers)), len(numbers)
        ).tolist()
        == numbers
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = batch_encoder(tokenizer_json, np.dtype("u2"))
    fragments = st.sampled_from(
        [*" \n\x0b.,!'s1Σİ́ ", "<|endoftext|>", "<|ENDOFTEXT|>"]
    )
    codepoint_sweep = " ".join(
        f"{chr(code)} a{chr(code)}{chr(code + 1)}." for code in range(0x600)
    )

    def assert_ids_match(texts):
        ids, offsets = encoder(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match([codepoint_sweep, ""])
    text_strategy = st.lists(
        fragments | st.characters(max_codepoint=0x52F) | st.characters(codec="utf-8")
    ).map("".join)
    settings(deadline=None, max_examples=300)(
        given(st.lists(text_strategy, min_size=1))(assert_ids_match)
    )()


def test_token_files_contain_all_documents_ordered_by_id(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    rows = [(i * 7 % 101 - 20, text) for i, text in enumerate(texts)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    start = 0
    for doc_id, text in [(None, "no id"), *sorted([*rows, rows[3]])]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    input_dir = write_table(
        documents(spark, [*rows, rows[3], (None, "no id")]), tmp_path
    )
    assert token_files(spark, input_dir).orderBy("start").collect() == expected


def test_blocks_store_frequency_ranks_and_reader_skips_orphans_and_rejects_corruption(
    spark, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, ["the the the cat"] * 60),
        output_dir,
        get_tokenizer_path(),
        70_000,
        block_tokens=10,
    )
    first_block, *other_blocks = (
        spark.read.parquet(f"{output_dir}/blocks").orderBy("start").collect()
    )
    shard_path = Path(output_dir, "shards", first_block.shard)
    doc_ids, lengths, ranks = unpack_block(shard_path.read_bytes()[: first_block.size])
    assert (doc_ids.to_pylist(), lengths.tolist(), ranks.tolist()) == (
        [0, 1],
        [5, 5],
        [0, 0, 0, 1, 2] * 2,
    )

    # Simulate an orphaned shard left by a failed task, then a corrupted block.
    shard_path.with_name("000000-999999.svb").write_bytes(b"half written")
    stored_rows = read_token_files(spark, output_dir).collect()
    assert sorted(row.start for row in stored_rows) == list(range(0, 300, 5))
    assert {np.frombuffer(row.ids, "<u4")[-1] for row in stored_rows} == {70_000}
    shard_path.write_bytes(shard_path.read_bytes()[::-1])
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, output_dir).collect()
