"""Byte-level BPE vocabularies as encoders."""

from __future__ import annotations

import json

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer_json: str) -> dict[bytes, int]:
    """Ids of all entries but the added tokens, by the bytes that they stand for."""
    file, letters = json.loads(tokenizer_json), _byte_of_letter()
    added = {t["content"] for t in file["added_tokens"]}
    return {bytes(letters[c] for c in entry): i for entry, i in file["model"]["vocab"].items() if entry not in added}


def load_encoder(tokenizer_json: str, added: bool = False) -> tiktoken.Encoding:
    """An encoder of a byte-level BPE tokenizer file; with ``added``, it also knows the file's added tokens.

    The file's merges must come in the order of the ids that they make, as
    BPE training gives them; then an id is also its merge's rank.
    """
    file = json.loads(tokenizer_json)
    vocabulary = file["model"]["vocab"]
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in file["model"]["merges"]]
    if file["normalizer"] or any(a >= b for a, b in zip(made, made[1:], strict=False)):
        raise ValueError("not a byte-level BPE file without normalisation and with merges in the order of their ids")
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=token_bytes(tokenizer_json),
                             special_tokens={t["content"]: t["id"] for t in file["added_tokens"]} if added else {})
