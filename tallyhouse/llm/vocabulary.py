"""Byte-pair encoding (BPE) vocabularies in tiktoken's rank-file format."""

from __future__ import annotations

import base64
import os
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import regex
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ENGLISH = "byte_bpe_50k.tiktoken"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern shared by both vocabularies. A token never spans two matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which are also the token ids, and the pre-tokenization pattern.

    ``unassigned`` holds letters and digits that the pattern must treat as non-alphanumeric.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    unassigned: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    def split(self, text: str) -> list[str]:
        """Pre-tokenize the text into the matches of the pattern."""
        if text.isascii() or self.unassigned.isdisjoint(text):
            # Releasing the GIL around every match would double the runtime.
            return regex.findall(self.pattern, text, concurrent=False)
        masked = "".join("\ufffd" if char in self.unassigned else char for char in text)
        return [
            text[match.start() : match.end()]
            for match in regex.finditer(self.pattern, masked)
        ]

    def as_tiktoken(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def read_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Read a rank file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file: the vocabulary is serialized with the job.
    """
    lines = (
        Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
        .read_bytes()
        .splitlines()
    )
    entries = (line.split() for line in lines if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return Vocabulary(ranks, unassigned=_chars_unknown_to_tiktoken())


@cache
def _chars_unknown_to_tiktoken() -> frozenset[str]:
    """Return letters and digits from Unicode versions supported by ``regex`` but not tiktoken."""
    alphanumerics = regex.sub(
        r"[^\p{L}\p{N}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    non_alnum_vocab = Vocabulary(
        {bytes([byte]): byte for byte in range(256)}, r"[^\p{L}\p{N}]"
    )
    return frozenset(
        bytes(non_alnum_vocab.as_tiktoken().encode_ordinary(alphanumerics)).decode()
    )
