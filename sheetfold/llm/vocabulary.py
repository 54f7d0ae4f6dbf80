"""Load the vocabulary files of byte-level BPE tokenizers.

The files are read on the driver. Their size is independent of the corpus, and their contents are
serialised with the tasks, so executors do not need a local copy.
"""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Byte-level BPE pre-tokenisation pattern. It splits text into words, and tokens never span words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a tokenizer."""

    token_bytes: pa.Array
    """The bytes of each id."""
    byte_ids: np.ndarray
    """The id of each single byte."""
    pairs: pd.Index
    """The :func:`pair_key` of each merge rule, in order of rank."""
    merged_ids: np.ndarray
    """The token id produced by each merge rule, indexed by rank."""
    special_ids: dict[str, int]
    """The ids of special tokens, which are always encoded as a single token."""


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent token ids into a single 64-bit key."""
    return (left.astype(np.int64) << 32) | right


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], filename)


@cache
def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    byte_decoder = _build_byte_decoder()
    tokens = {
        vocab[t]: bytes(map(byte_decoder.get, t))
        for t in vocab.keys() - special_ids.keys()
    }
    tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    left, right, merged = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32
    ).T
    return Vocabulary(
        token_bytes=pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary()
        ),
        byte_ids=np.array(
            [vocab[c] for c in sorted(byte_decoder, key=byte_decoder.get)], np.int32
        ),
        pairs=pd.Index(pair_key(left, right)),
        merged_ids=merged.copy(),
        special_ids=special_ids,
    )


@cache
def read_ranks(path: str) -> tiktoken.Encoding:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    name = Path(path).name
    return tiktoken.Encoding(
        name, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters back to bytes.

    Printable Latin-1 bytes other than space represent themselves. The rest use U+0100 onwards.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            t[option] for t in config["added_tokens"] for option in token_options
        )
    )
