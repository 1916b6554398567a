"""Public tokenizer vocabularies inside Spark tasks.

Words repeat, so each worker encodes a distinct word once and keeps its ids
as raw bytes; a text's ids are then joined from its words' ids.  The store is
emptied when it is full, which bounds a worker's memory and changes no
result.
"""

from __future__ import annotations

import os
import re
import struct
import sys

import numpy as np

# White space as the vocabularies' split patterns see it.
_WHITE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
# A piece is a word with at most one blank before it, or the white space
# between words.  The byte-level pattern never joins characters across these
# borders, so pieces can be encoded one by one.
PIECE = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
# Letters, digits and signs of ordinary Latin text, split as the byte-level pattern does.
_LATIN = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_SIMPLE = re.compile(f" ?[{_LATIN}0-9!-/:-@\\[-`{{-~]+")
_TOKEN = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LATIN}]+| ?[0-9]+| ?[^ {_LATIN}0-9]+")
# White space that is neither a blank nor a line end.
_OTHER_WHITE = re.compile("[" + "".join(c for c in _WHITE if c not in " \n") + "]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MAX_STORED_PIECES = 1_500_000
# Longer pieces are encoded but not stored.
MAX_STORED_CHARS = 64


def per_process(name: str, make):
    """An object that all tasks of a worker process share."""
    objects = sys.__dict__.setdefault("_idweave_objects", {})
    if name not in objects:
        objects[name] = make()
    return objects[name]


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Ids(dict):
    """Ids of pieces, encoded when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= MAX_STORED_CHARS:
            self[piece] = ids
        return ids


class ByteLevelEncoder:
    """Byte-level BPE ids of whole texts, as little-endian unsigned 16-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The string of a special token inside a text gives that token's id.
        self.special = re.compile("|".join(added) or r"(?!)")
        self.model = self.tokenizer.model
        self.letters = _byte_characters()
        self.tokens = _Ids(self._encode_token)
        self.pieces = _Ids(self._encode_piece)

        self.words = _Ids(self._encode_word)

    def _encode_token(self, token: str) -> bytes:
        found = self.model.tokenize(token.encode().decode("latin-1").translate(self.letters))
        return struct.pack(f"<{len(found)}H", *[t.id for t in found])

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word with what stands before it: its own line end, or else a blank."""
        if word[0] == "\n":
            return self.tokens["\n"] + self._encode_piece(word[1:])
        if word.isascii() and word.isalpha():
            found = self.model.tokenize(self.letters[0x20] + word)
            return struct.pack(f"<{len(found)}H", *[t.id for t in found])
        return self._encode_piece(" " + word)

    def _encode_piece(self, piece: str) -> bytes:
        if _SIMPLE.fullmatch(piece):
            tokens = _TOKEN.findall(piece)
            return b"".join([self.tokens[t] for t in tokens])
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}H", *ids)

    def encode(self, text: str) -> bytes:
        if len(self.words) + len(self.pieces) > MAX_STORED_PIECES:
            for stored in (self.words, self.pieces, self.tokens):
                stored.clear()
        if self.special.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}H", *ids)
        if self._is_plain(text):
            words = text.replace("\n", " \n").split(" ")
            words[0] = "\n" + words[0]
            # The line end put before the first word is taken off again.
            return b"".join(map(self.words.__getitem__, words))[2:]
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))

    @staticmethod
    def _is_plain(text: str) -> bool:
        """Whether single blanks and line ends are the only white space, and only between words."""
        return (
            bool(text)
            and text[0] not in " \n"
            and text[-1] not in " \n"
            and not any(pair in text for pair in ("  ", " \n", "\n ", "\n\n"))
            and not _OTHER_WHITE.search(text)
        )


class WordPieces:
    """SentencePiece ids of single words, as little-endian unsigned 16-bit integers."""

    def __init__(self, path: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.processor.get_piece_size()
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(self.size)])
        self.stored: dict[str, bytes] = {}

    def encode(self, words: list[list[str]]) -> list[np.ndarray]:
        stored = self.stored
        if len(stored) > MAX_STORED_PIECES:
            stored.clear()
        missing = list({w for text in words for w in text if w not in stored})
        if missing:
            for word, ids in zip(missing, self.processor.encode(missing, num_threads=1)):
                stored[word] = np.array(ids, dtype="<u2").tobytes()
        return [np.frombuffer(b"".join(map(stored.__getitem__, text)), dtype="<u2") for text in words]
