"""Public tokenizer files, read on the driver and broadcast to executors."""

import base64
import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import TypedDict

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shiftproof.llm.words import PUNCTUATION

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_MAX_FILE_BYTES = 64 << 20
# Latin, Greek or Cyrillic letters with an optional leading space always form a single pre-token.
_SINGLE_PRE_TOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
_WORD_BOUNDARY_PATTERN = re.compile(rf"\s|[A-Za-z][{re.escape(PUNCTUATION)}]")
# Merging by rank is quadratic, so longer words fall back to the full tokenizer.
_MAX_WORD_CHARS = 500
# Byte-level vocabularies map these bytes to code points from U+0100; other bytes map to themselves.
_NON_PRINTABLE_BYTES = dict(
    enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=0x100)
)


class ByteBpe(TypedDict):
    """A tokenizer's JSON definition and the ids of the strings that encode to a single token.

    As a plain dict, it can be broadcast to executors that do not have this package installed.
    """

    definition: str
    whole_tokens: dict[bytes, int]
    added_tokens: list[str]
    highest_id: int


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name against the directory in the TOKENIZER_DIR environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / name)


def read_rank_file(path: str) -> list[bytes]:
    """Read the token bytes from a rank file, where each line has a base64 token and its rank."""
    return [
        base64.b64decode(line.split()[0]) for line in _read(path).splitlines() if line
    ]


def read_byte_bpe(path: str) -> ByteBpe:
    """Read a byte-level BPE tokenizer and identify the entries that encode to a single token.

    A vocabulary entry may still encode to several tokens, because earlier merges can prevent it
    from forming. Each entry is therefore tokenized once to verify that it yields only its own id.
    """
    tokenizer = Tokenizer.from_str(_read(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    config = json.loads(definition)
    if not (
        _supports_wordwise_encoding(config) and _has_id_ordered_merges(config["model"])
    ):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    whole_tokens = {
        text.translate(_NON_PRINTABLE_BYTES).encode("latin-1"): id_
        for text, id_ in config["model"]["vocab"].items()
        if [token.id for token in tokenizer.model.tokenize(text)] == [id_]
    }
    return ByteBpe(
        definition=definition,
        whole_tokens=whole_tokens,
        added_tokens=[token["content"] for token in config["added_tokens"]],
        highest_id=max(tokenizer.get_vocab().values()),
    )


class WordEncoder:
    """Encodes words as the tokenizer does, but skips merges for pre-tokens that are whole tokens.

    A merge can only produce a whole token, and only from the pair that produces it when that token
    is encoded in isolation. Repeatedly merging the adjacent pair that forms the whole token with
    the lowest id therefore reproduces the tokenizer's merges exactly.
    """

    def __init__(self, vocabulary: ByteBpe):
        self._definition = vocabulary["definition"]
        self._whole_tokens = vocabulary["whole_tokens"]
        self._pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._added = re.compile(
            "|".join(map(re.escape, vocabulary["added_tokens"])) or "(?!)"
        )
        self._merge = tiktoken.Encoding(
            "whole",
            pat_str="(?s).+",
            mergeable_ranks=self._whole_tokens,
            special_tokens={},
        ).encode_ordinary

    def encode(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's token ids and the number of them found without merging."""
        ids, offsets, whole_positions = [], [0], []
        for word in words.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            if len(word) > _MAX_WORD_CHARS or self._added.search(word):
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            else:
                for pre_token in self._pre_tokens(word):
                    if (token_id := self._whole_tokens.get(pre_token.encode())) is None:
                        ids += self._merge(pre_token)
                    else:
                        whole_positions.append(len(ids))
                        ids.append(token_id)
            offsets.append(len(ids))
        ids_by_word = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))
        return ids_by_word, np.diff(
            np.searchsorted(whole_positions, ids_by_word.offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Load the full tokenizer lazily, since few tasks need it and it dominates memory usage."""
        return Tokenizer.from_str(self._definition)

    def _pre_tokens(self, word: str) -> list[str]:
        if _SINGLE_PRE_TOKEN_PATTERN.fullmatch(word):
            return [word]
        return [word[start:end] for _, (start, end) in self._pre_tokenize(word)]


def _read(path: str) -> str:
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return Path(path).read_text(encoding="utf-8")


def _supports_wordwise_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    crosses_word_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or _WORD_BOUNDARY_PATTERN.search(token["content"])
        for token in config["added_tokens"]
    )
    return (
        (config["model"]["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(crosses_word_boundary)
    )


def _has_id_ordered_merges(model: dict) -> bool:
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    merged_ids = (model["vocab"]["".join(pair)] for pair in model["merges"])
    return not any(map(model.get, unsupported_options)) and all(
        a < b for a, b in pairwise(merged_ids)
    )
