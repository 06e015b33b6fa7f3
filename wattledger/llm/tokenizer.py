"""A byte-pair encoding (BPE) tokenizer, loaded once from a local file and serialized with tasks."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"
# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex engine overflows on unbroken runs of about a million characters.
_SEGMENT_CHARS = 200_000
_UP_TO_LAST_WORD = re.compile(r".+(?= \S)", re.DOTALL)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. `ranks` has one line per token: its Base64-encoded bytes and its ID."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Tokenizer":
        """Load a `.tiktoken` file, defaulting to `DEFAULT_FILE` in $TOKENIZER_DIR."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding, adding an end-of-text token to the vocabulary."""
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        eot = {"<|endoftext|>": max(ranks.values()) + 1}
        return tiktoken.Encoding(
            "", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens=eot
        )

    def encoder(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that encodes UTF-8 text as token IDs, ending with end-of-text."""
        encoding = self.encoding()

        def encode(text: bytes) -> np.ndarray:
            segments = _split_into_segments(text.decode(errors="replace"))
            ids = [
                encoding.encode_to_numpy(segment, disallowed_special=())
                for segment in segments
            ]
            return np.concatenate([*ids, [encoding.eot_token]]).astype(np.int32)

        return encode


def _split_into_segments(text: str) -> Iterator[str]:
    """Split text into segments of at most `_SEGMENT_CHARS` characters.

    Splits fall before a word, which preserves tokenization, unless a segment has no such boundary.
    """
    start = 0
    while start < len(text):
        end = start + _SEGMENT_CHARS
        if end < len(text) and (match := _UP_TO_LAST_WORD.match(text, start, end)):
            end = match.end()
        yield text[start:end]
        start = end
