"""The word encoder gives the ids of both tokenizer libraries for whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rentwatch.llm import words

# Pieces of made-up texts: gaps of every kind, punctuation, and a special token as ordinary text.
PIECES = ["a", "foo", "Bar", " ", " ", " ", "\n", "\n", "\t", "\r", "\x1c", "\x85", " ", ".", ",", "'s", "7", "é", "中", "🙂", "<|endoftext|>", "\x00"]


def library(name):
    contents = words.tokenizer_file(name)
    if name.endswith(".tiktoken"):
        return words.rank_encoder(contents), words.rank_encoding(contents).encode_ordinary
    from tokenizers import Tokenizer

    plain = Tokenizer.from_buffer(contents)
    plain.encode_special_tokens = True
    return words.vocabulary_encoder(contents), lambda text: plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library(name):
    encoder, encode = library(name)
    encoder = words.WordEncoder(encoder.encode, encoder.opens, 2_000)  # so that the memory starts afresh now and then
    draw = random.Random(1)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 15))) for _ in range(20_000)]
    texts += ["\n".join(f"word{i}" for i in range(100_000)), "end.\n\nNext one.\n\n\n", "x" * 3000]
    for text in texts:
        assert encoder.ids(text) == np.array(encode(text), dtype="<u4").tobytes(), text[:50]
