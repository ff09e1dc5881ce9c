"""Byte-level BPE token ids, from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from functools import cache

import tiktoken

# The split pattern that byte-level BPE vocabularies of this kind are made for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: visible Latin-1
    characters stand for themselves, the rest count up from U+0100."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """The file's vocabulary, loaded once in each process.

    Ids equal those of the ``tokenizers`` library without added special tokens,
    at several times its speed.  As there, a special token's own string in a
    text becomes that token.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in k): v for k, v in spec["model"]["vocab"].items() if k not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
