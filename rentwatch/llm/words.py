"""Byte-level BPE of whole texts, with the ids of each word computed once.

Both tokenizer libraries first cut a text into pre-tokens and then merge
bytes inside each of them. A pre-token never runs past a space that stands
before a visible character, so a text may be cut there and its words encoded
one by one; a word seen before is then a dictionary look-up. Ids are kept as
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

GAP_BEFORE_GAP = re.compile(r"[ \n](?!\S)")
GAP_BEFORE_WORD = re.compile(r"(?=[ \n]\S)")
MAX_REMEMBERED = 6_000_000  # characters of words, about 100 MB

# How the rank files split a text into pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class WordEncoder:
    """Encodes texts with ``encode`` (one string to its ids), remembering words.

    ``opens`` tells for every id whether its token begins with a space or a
    line end. All unseen words of a text are encoded in one call, and such
    tokens show where each begins. The memory starts afresh beyond ``most``
    characters; it never changes a result.
    """

    def __init__(self, encode, opens: np.ndarray, most: int):
        self.encode, self.opens, self.most = encode, opens, most
        self.known: dict = {}
        self.held = 0

    def ids(self, text: str) -> bytes:
        """Ids of a whole text, packed."""
        if self.held > self.most:
            self.known, self.held = {}, 0
        first, *words = text.replace("\n", " \n").split(" ")
        unseen = set(words).difference(self.known)
        if unseen and GAP_BEFORE_GAP.search("".join(map(_with_gap, unseen))):
            first, *words = GAP_BEFORE_WORD.split(text)
            words = [word.removeprefix(" ") for word in words]
            unseen = set(words).difference(self.known)
        if unseen:
            self.held += sum(map(len, unseen))
            self._learn(list(unseen))
        return self._pack(first).tobytes() + b"".join(map(self.known.__getitem__, words))

    def _pack(self, text: str) -> np.ndarray:
        return np.array(self.encode(text) if text else [], dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        whole = list(map(_with_gap, words))
        ids = self._pack("".join(whole))
        starts = (4 * np.flatnonzero(self.opens[ids])).tolist()
        if len(starts) == len(words):
            packed = ids.tobytes()
            self.known.update(zip(words, map(packed.__getitem__, map(slice, starts, [*starts[1:], len(packed)]))))
        else:  # some words have gaps after them
            plain = [word for word in words if " " not in word and "\n" not in word[1:]]
            alone = set(words).difference(plain) or words
            self.known.update((word, self._pack(text).tobytes()) for word, text in zip(words, whole) if word in alone)
            if len(alone) < len(words):
                self._learn(plain)


def _with_gap(word: str) -> str:
    return word if word[:1] == "\n" else " " + word


@lru_cache(maxsize=2)
def vocabulary_encoder(definition: bytes) -> WordEncoder:
    """Encoder for a tokenizer definition (JSON) of the tokenizers library."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True  # such strings inside a text are ordinary text
    opens = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    opens[[i for token, i in tokenizer.get_vocab().items() if token[0] in "\u0120\u010a"]] = True  # how it writes a space and a line end
    return WordEncoder(lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, opens, MAX_REMEMBERED)


@lru_cache(maxsize=2)
def rank_encoding(ranks: bytes):
    """The tiktoken encoding of a rank file's contents, without special tokens."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def rank_encoder(ranks: bytes) -> WordEncoder:
    """Encoder for a rank file's contents."""
    encoding = rank_encoding(ranks)
    opens = np.array([encoding.decode_single_token_bytes(i)[:1] in (b" ", b"\n") for i in range(encoding.n_vocab)])
    return WordEncoder(encoding.encode_ordinary, opens, MAX_REMEMBERED // 3)  # this library is quick with new words


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file (a few MB) of ``folder``, by default TOKENIZER_DIR.

    Read where the job is planned and sent along with it, so that executors
    need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
