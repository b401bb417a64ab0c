"""Token ids of documents, by a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

END_OF_DOCUMENT = 2


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def byte_level_encoder(path: str):
    """A byte-level BPE tokenizer file as a fast encoder that gives the same ids.

    In such a file a token's id is its merge rank. Bytes are written as characters: printable ones
    as themselves, the others, in order, as the characters from code point 256 on.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    special = {t["content"]: t["id"] for t in stated["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(shown))}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in stated["model"]["vocab"].items() if token not in special}
    words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding(os.path.basename(path), pat_str=words, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_encoder(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def document_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text and an end mark, as little-endian unsigned 32-bit numbers.

    The fast encoder refuses texts with very long runs of blanks; a slower one encodes those alike.
    """
    try:
        ids = byte_level_encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        ids = _patient_encoder(path).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_OF_DOCUMENT).astype("<u4")
