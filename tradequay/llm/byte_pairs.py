"""Byte-level byte-pair encoding (BPE) and decoding, with token IDs that match ``tokenizers`` or ``tiktoken``.

Text is pre-tokenized into words, and each word's bytes form a doubly linked list of symbols. A min-heap holds the merge
rank of every adjacent pair, and the lowest-ranked pair is merged until none remain. A merge invalidates the heap
entries of the two neighboring pairs. These are skipped when popped (lazy deletion), so an n-byte word takes
O(n log n) time. Decoding concatenates the tokens' byte strings.

No shuffle is required. Each task encodes every distinct word once and assembles the documents' token IDs with NumPy.
"""

from __future__ import annotations

import json
import re
import unicodedata
from base64 import b64decode
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tradequay.llm.batches import Batches, map_batches, split_batches, iter_utf8_bytes
from tradequay.llm.documents import doc_id, select_texts
from tradequay.llm.words import Sequences, CachedWordEncoder

TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte-level pre-tokenization regex. Non-ASCII characters must first be mapped to ASCII placeholders of the same class.
_PRETOKENIZE_PATTERN = re.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
_MERGED_SENTINEL = -1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level vocabulary and its merges, stored as a JSON string in the ``tokenizers`` format.

    If the merges are null, any adjacent pair that concatenates to a token can merge, with that token's ID as its rank.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a vocabulary, raising ``ValueError`` if it requires features beyond plain byte-level BPE."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported_features = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(model.get, unsupported_options),
            *(
                token[option]
                for token in config["added_tokens"]
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported_features
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        return cls(definition)

    @classmethod
    def from_ranks(
        cls, path: str, special_ids: Mapping[str, int] | None = None
    ) -> Vocabulary:
        """Load a ``.tiktoken`` file (a Base64 token and rank per line), assuming this module's pre-tokenization."""
        alphabet = _byte_alphabet()
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        token_to_id = {
            "".join(alphabet[byte] for byte in b64decode(token)): int(rank)
            for token, rank in lines
        }
        if not token_to_id.keys() >= set(alphabet):
            raise ValueError(f"{path} is not byte-level: some bytes have no token")
        added_tokens = [
            {"content": content, "id": token_id}
            for content, token_id in (special_ids or {}).items()
        ]
        return cls(
            json.dumps(
                {
                    "model": {"vocab": token_to_id, "merges": None},
                    "added_tokens": added_tokens,
                }
            )
        )

    def without_special_tokens(self) -> Vocabulary:
        """Return a copy for untrusted input that encodes special tokens, such as end-of-text, as ordinary text."""
        return Vocabulary(
            json.dumps(json.loads(self.definition) | {"added_tokens": []})
        )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` packed as little-endian unsigned 32-bit integers.

    No special tokens are added, but any that appear literally in the text map to their IDs. Null or empty text
    produces no IDs. When two pairs in a word have the same rank, the leftmost merges first.
    """
    return map_batches(
        select_texts(docs),
        partial(_encode_batches, vocabulary),
        "doc_id bigint, ids binary",
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token IDs, including special tokens, returning ``doc_id``, ``ids`` and ``text``.

    Null ``ids`` decode to an empty string, out-of-vocabulary IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids_df = encoded_df.select(doc_id(), F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_batches(
        ids_df,
        partial(_decode_batches, vocabulary),
        "doc_id bigint, ids binary, text string",
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode_texts` and then :func:`decode_ids`, using one Python worker per task instead of two."""

    def round_trip(batches: Batches) -> Batches:
        return _decode_batches(vocabulary, _encode_batches(vocabulary, batches))

    return map_batches(
        select_texts(docs), round_trip, "doc_id bigint, ids binary, text string"
    )


def _encode_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        ids = codec_of(vocabulary).encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": _to_binary_array(
                    ids.values, ids.offsets * TOKEN_ID_DTYPE.itemsize
                ),
            }
        )


def _decode_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches(batches, "ids"):
        packed = _as_byte_sequences(batch["ids"])
        ids = Sequences(
            packed.values.view(TOKEN_ID_DTYPE),
            packed.offsets // TOKEN_ID_DTYPE.itemsize,
        )
        yield batch.append_column("text", codec_of(vocabulary).decode(ids))


class BpeCodec:
    """BPE encoder and decoder with a vocabulary's lookup tables and a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        config = json.loads(vocabulary.definition)
        token_to_id = config["model"]["vocab"]
        merges = config["model"]["merges"]
        alphabet = _byte_alphabet()
        self._byte_ids = [token_to_id[char] for char in alphabet]
        self._ranks, self._merged_ids = (
            _infer_merges(token_to_id)
            if merges is None
            else _build_explicit_merges(token_to_id, merges)
        )

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in token_to_id.items()
        }
        # Without explicit merges, a word in the vocabulary maps directly to its ID, even if no merges produce it.
        self._whole_words = (
            {token_bytes: token_id for token_id, token_bytes in id_to_bytes.items()}
            if merges is None
            else {}
        )
        id_to_bytes |= {
            token_id: content.encode()
            for content, token_id in self._special_ids.items()
        }
        # IDs beyond the vocabulary all map to one extra, empty entry at the end.
        self._strings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

        self._stand_ins = _CharClassTable()
        self.encode = CachedWordEncoder(
            partial(map, self._encode_chunk), TOKEN_ID_DTYPE, split=_split_chunks
        )

    def decode(self, ids: Sequences) -> pa.Array:
        token_bytes = _as_byte_sequences(
            self._strings.take(np.minimum(ids.values, len(self._strings) - 1))
        )
        doc_bytes = _to_binary_array(
            token_bytes.values, token_bytes.offsets[ids.offsets]
        )
        try:
            return doc_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    content.decode(errors="replace")
                    for content in iter_utf8_bytes(doc_bytes)
                ],
                pa.string(),
            )

    def merge(self, word: bytes) -> list[int]:
        """Return a word's token IDs. Heap entries are ``rank * size + pos``, so equal ranks merge left to right."""
        if word in self._whole_words:
            return [self._whole_words[word]]
        symbols = [self._byte_ids[byte] for byte in word]
        size = len(word)
        get_rank = self._ranks.get
        merged_ids = self._merged_ids
        ranks = [*map(get_rank, zip(symbols, symbols[1:])), None]
        heap = [rank * size + pos for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if ranks[pos] != rank:
                continue
            second_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[second_pos]
            symbols[second_pos], ranks[second_pos] = _MERGED_SENTINEL, None
            symbols[pos] = merged_id = merged_ids[rank]
            next_pos[pos], prev_pos[right] = right, pos
            ranks[pos] = rank = (
                get_rank((merged_id, symbols[right])) if right < size else None
            )
            if rank is not None:
                heappush(heap, rank * size + pos)
            if left >= 0:
                ranks[left] = rank = get_rank((symbols[left], merged_id))
                if rank is not None:
                    heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]

    def words(self, text: str) -> Iterator[str]:
        """Pre-tokenize into contractions and runs of letters, digits, symbols or whitespace. Merges never span words."""
        ascii_text = text if text.isascii() else text.translate(self._stand_ins)
        return (
            text[match.start() : match.end()]
            for match in _PRETOKENIZE_PATTERN.finditer(ascii_text)
        )

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for segment in self._special.split(chunk):
            if segment in self._special_ids:
                ids.append(self._special_ids[segment])
            else:
                for word in self.words(segment):
                    ids += self.merge(word.encode())
        return ids


@lru_cache(maxsize=1)
def codec_of(vocabulary: Vocabulary) -> BpeCodec:
    """Return the vocabulary's codec, cached per process so later tasks reuse its warm word cache."""
    return BpeCodec(vocabulary)


def _build_explicit_merges(
    token_to_id: Mapping[str, int], merges: Sequence
) -> tuple[dict, Sequence[int]]:
    """Build lookup tables from each mergeable ID pair to its rank, and from each rank to the merged token ID."""
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    ranks = {
        (token_to_id[left], token_to_id[right]): rank
        for rank, (left, right) in enumerate(pairs)
    }
    return ranks, [token_to_id[left + right] for left, right in pairs]


def _infer_merges(token_to_id: Mapping[str, int]) -> tuple[dict, Sequence[int]]:
    """Build the same tables as :func:`_build_explicit_merges` from every split of a token into two other tokens."""
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in token_to_id.items()
        for i in range(1, len(token))
    )
    ranks = {
        (token_to_id[left], token_to_id[right]): rank
        for left, right, rank in splits
        if left in token_to_id and right in token_to_id
    }
    return ranks, range(max(token_to_id.values()) + 1)


class _CharClassTable(dict):
    """Lazy ``str.translate`` table that maps code points to an ASCII letter, digit, tab or symbol by character class."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = "Zl" if character == "\x85" else unicodedata.category(character)
        if character.isascii():
            placeholder = character
        elif category == "Cn":
            # Defer to tokenizers for unassigned code points, as it may support a newer Unicode version than Python.
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            placeholder = next(
                (
                    candidate
                    for candidate in "x0"
                    if len(pre_tokenize(candidate + character)) == 1
                ),
                "!",
            )
        else:
            placeholder = {"L": "x", "N": "0", "Z": "\t"}.get(category[0], "!")
        self[code] = placeholder
        return placeholder


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character table: visible Latin-1 maps to itself, other bytes to code points from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(0x100))
    ]


def _split_chunks(strings: pa.Array) -> tuple[Sequences, pa.Array]:
    """Split where whitespace follows non-whitespace, always a word boundary. Same format as ``words.split_words``."""
    data, offsets = _as_byte_sequences(strings)
    space_positions = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    prev_byte = data[space_positions - 1]
    lead_byte = data[space_positions - 2]
    # Single-byte characters above the space and two-byte characters from U+00C0 onward are never whitespace.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_positions[
            np.where(prev_byte < 0x80, prev_byte > ord(" "), lead_byte >= 0xC3)
        ]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = _to_binary_array(data, boundaries).dictionary_encode()
    return Sequences(
        chunks.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    ), chunks.dictionary.cast(pa.string())


def _as_byte_sequences(values: pa.Array) -> Sequences:
    """Return a zero-copy view of the bytes in a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return Sequences(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
