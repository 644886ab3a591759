"""Encode batches of texts efficiently, producing exactly the same ids as the ``tokenizers`` library.

Two optimizations are enabled when a probe text shows that the tokenizer supports them. If it discards whitespace,
encodings are cached per distinct word. If it also splits at the end of a run of letters, plain words are passed
directly to its model, using a per-letter translation table in place of the normalizer and pre-tokenizer. All other
tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tradequay.llm.batches import lengths_to_offsets
from tradequay.llm.words import Sequences, CachedWordEncoder

_PROBE_TEXT = " One two\n\nthree,  four's\t5 . McCoy?! Été... ÜBER: señor; ΟΔΟΣ Дом"
_TRAILING_PUNCTUATION = "!#$%&*,.:;?"
# Latin, Greek and Cyrillic letters, none of which combines with an adjacent character.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]

Encode = Callable[[str], list[int]]


@lru_cache(maxsize=1)
def batch_encoder(definition: str, dtype: np.dtype) -> Callable[[pa.Array], Sequences]:
    """Return a batch encoder for a tokenizer's JSON definition, cached per process. It adds no special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_whole_texts(texts: pa.Array) -> Sequences:
        ids = [np.array(encode(text), dtype) for text in texts.to_pylist()]
        return Sequences(np.concatenate(ids), lengths_to_offsets(list(map(len, ids))))

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(content.split() != [content] for content in added_tokens):
        return encode_whole_texts
    has_plain_added_token = any(
        not content.strip("".join(_LETTERS) + _TRAILING_PUNCTUATION)
        for content in added_tokens
    )
    for encode_word in (
        [encode]
        if has_plain_added_token
        else [_with_plain_word_fast_path(tokenizer, encode), encode]
    ):
        if encode(_PROBE_TEXT) == list(
            chain.from_iterable(map(encode_word, _PROBE_TEXT.split()))
        ):
            return CachedWordEncoder(partial(map, encode_word), dtype)
    return encode_whole_texts


def _with_plain_word_fast_path(tokenizer: Tokenizer, encode: Encode) -> Encode:
    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    normalized_letters = {letter: "".join(pre_tokenize(letter)) for letter in _LETTERS}
    plain_letters = {
        letter
        for letter, normalized in normalized_letters.items()
        if pre_tokenize(f"a{letter}a") == [f"a{normalized}a"]
    }
    translation_table = str.maketrans(normalized_letters)
    tokenize = tokenizer.model.tokenize
    encode_punctuation = lru_cache(1_024)(encode)

    def encode_word(word: str) -> list[int]:
        letters = word.rstrip(_TRAILING_PUNCTUATION)
        if not plain_letters.issuperset(letters):
            return encode(word)
        return [
            token.id for token in tokenize(letters.translate(translation_table))
        ] + encode_punctuation(word[len(letters) :])

    return encode_word
