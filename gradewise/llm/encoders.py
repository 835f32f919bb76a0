"""Encoders for the files of public tokenizers, made to be sent to tasks.

An encoder carries its file's bytes, so tasks need no path, and builds the
tokenizer once per Python worker.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import NamedTuple

#: How byte-level BPE vocabularies of this family split texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _file(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class ByteEncoder(NamedTuple):
    """Byte-level BPE from a `tokenizers` JSON file; every token stands for a run of UTF-8 bytes.

    With `specials`, the strings of special tokens within a text become these tokens.
    """

    content: bytes
    specials: bool

    def encode(self, texts: list[str]) -> list[list[int]]:
        fast, slow = _byte_encoders(self.content, self.specials)
        found = []
        for text in texts:
            try:
                found.append(fast.encode(text, allowed_special="all") if self.specials else fast.encode_ordinary(text))
            except ValueError:  # a run of white space too long for the fast splitter
                found.append(slow.encode(text, add_special_tokens=False).ids)
        return found

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id; none for special tokens."""
        ranks = _byte_ranks(self.content)[0]
        found = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            found[i] = token
        return found


class PieceEncoder(NamedTuple):
    """A SentencePiece model, which puts a space before each text."""

    content: bytes

    def encode(self, texts: list[str]) -> list[list[int]]:
        return _piece_encoder(self.content).encode(texts, num_threads=1)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id, with the space mark read as a space; none for control pieces."""
        model = _piece_encoder(self.content)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [bytes([int(name[3:-1], 16)]) if model.is_byte(i)
                else b"" if model.is_control(i) or model.is_unknown(i) else name.replace("▁", " ").encode()
                for i, name in enumerate(names)]


def byte_encoder(path: str | None = None, specials: bool = False) -> ByteEncoder:
    """Read a byte-level BPE file; by default `byte_bpe_50k.json` in $TOKENIZER_DIR."""
    return ByteEncoder(_file(path, "byte_bpe_50k.json"), specials)


def piece_encoder(path: str | None = None) -> PieceEncoder:
    """Read a SentencePiece model; by default `piece_bpe_32k.model` in $TOKENIZER_DIR."""
    return PieceEncoder(_file(path, "piece_bpe_32k.model"))


@lru_cache(maxsize=2)
def _byte_ranks(content: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of byte strings, which are also their merge order, and those of special tokens."""
    parts = json.loads(content)
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    letters = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    vocabulary = parts["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids must follow the order of its merges")
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}, special


@lru_cache(maxsize=2)
def _byte_encoders(content: bytes, specials: bool):
    import tiktoken
    import tokenizers

    ranks, special = _byte_ranks(content)
    slow = tokenizers.Tokenizer.from_str(content.decode())
    slow.encode_special_tokens = not specials
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special), slow


@lru_cache(maxsize=2)
def _piece_encoder(content: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content)
