"""Token ids of whole texts at corpus speed.

The supported tokenizer files always cut a text before a space that starts a
word, so a text is encoded word by word, and a worker encodes a word it still
remembers only once. A new word of common letters, digits and punctuation is
cut further where the tokenizers cut it too, and its pieces go straight to the
tokenizer's model; any other word takes the tokenizer's full path. The first
piece of a word is remembered as the word that it is by itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

WORD_START = re.compile(r" (?=\S)")
SPACE_RUN = re.compile(r" (?:\s|$)")
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
COMMON_WORD = re.compile(f"(?:[{LETTERS}0-9{MARKS}]|\n(?!\n))+")
#: How each kind of tokenizer cuts a common word that follows a space.
PIECES_WITH_SPACE = re.compile(f" ?[{LETTERS}]+| ?[0-9]+| ?[{MARKS}]+|\n")
PIECES_WITHOUT_SPACE = re.compile(f"[{LETTERS}]+|[0-9]|[{MARKS}]+")
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from code point 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - PRINTABLE))}
SPACE_SYMBOL = chr(BYTE_SYMBOLS[0x20])


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class _Remembered(dict):
    """Results by text, computed when first asked for and kept while there is room."""

    def __init__(self, compute: Callable[[str], bytes], most: int):
        super().__init__()
        self._compute, self._most = compute, most

    def __missing__(self, text: str) -> bytes:
        ids = self._compute(text)
        if len(self) < self._most:
            self[text] = ids
        return ids


class TextEncoder:
    """Encodes texts as little-endian ids of type ``dtype``.

    ``remembered`` bounds the words kept in memory, and a tenth of it the pieces
    from inside words; frequent ones come early and stay. A text that contains a
    special token takes the tokenizer's full path as a whole, since such a token
    also cuts the text.
    """

    def __init__(self, path: str, dtype: str = "<u4", remembered: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._has_special = re.compile("|".join(map(re.escape, special_tokens(path))) or "(?!)").search
        self._tokenize = self._tokenizer.model.tokenize
        self._id_bytes = [np.array(i, dtype).tobytes() for i in range(self._tokenizer.get_vocab_size())]
        self._lower = self._tokenizer.normalizer is not None
        self._cut = (PIECES_WITHOUT_SPACE if self._lower else PIECES_WITH_SPACE).findall
        self._pieces = _Remembered(self._encode_piece, remembered // 10)
        self._words = _Remembered(self._encode_word, remembered)

    def _full(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(map(self._id_bytes.__getitem__, ids))

    def _encode_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece != "\n":
            symbols = piece.replace(" ", SPACE_SYMBOL)
        else:
            symbols = piece.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return b"".join([self._id_bytes[token.id] for token in self._tokenize(symbols)])

    def _encode_word(self, word: str) -> bytes:
        letters_only = word.isascii() and word.isalpha()
        if not letters_only and not COMMON_WORD.fullmatch(word):
            return self._full(" " + word)
        if self._lower:
            word = word.lower()
        if letters_only:
            return self._encode_piece(word if self._lower else " " + word)
        first, *others = self._cut(" " + word)
        if not others:
            return self._encode_piece(first)
        return self._words[first.lstrip(" ")] + b"".join(map(self._pieces.__getitem__, others))

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for null or empty text."""
        if not text:
            return b""
        if self._has_special(text):
            return self._full(text)
        head, *words = WORD_START.split(text) if SPACE_RUN.search(text) else text.split(" ")
        return self._full(head) + b"".join(map(self._words.__getitem__, words))


@lru_cache
def text_encoder(path: str, dtype: str = "<u4") -> TextEncoder:
    """The encoder of this process for a tokenizer file; later tasks find the words it remembers."""
    return TextEncoder(path, dtype)


@lru_cache
def special_tokens(path: str) -> list[str]:
    """The strings that a tokenizer file turns into ids of their own wherever they occur."""
    from tokenizers import Tokenizer

    return sorted(token.content for token in Tokenizer.from_file(path).get_added_tokens_decoder().values())


@lru_cache
def token_bytes(path: str) -> list[bytes]:
    """What each id of a byte-level vocabulary stands for, by id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    as_bytes = {chr(b): bytes([b]) for b in PRINTABLE} | {chr(s): bytes([b]) for b, s in BYTE_SYMBOLS.items()}
    special = {token: token.encode() for token in special_tokens(path)}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [special.get(token) or b"".join(map(as_bytes.__getitem__, token)) for token in tokens]
