"""Token ids of whole texts under a byte-level vocabulary that is stored as a rank file."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

#: How these vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, and what ``SPLIT`` takes of a long run of it: all but the last character before a word.
_SPACE = "\t-\r \x85\xa0  -     　"
#: Characters that no run exceeds without trouble.
_SHORT = 50_000
_LONG_SPACE = re.compile(f"([{_SPACE}]{{1000,}}(?![^{_SPACE}]))")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a rank file: one token in base64 and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class TextEncoder:
    """Encodes texts of any kind; names of special tokens are ordinary text.

    ``SPLIT`` remembers every character of a run of white space in case it has to step back, which
    fails on very long runs. Such a run is therefore cut out first and merged by itself.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        make = lambda pattern: tiktoken.Encoding("text", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.text, self.space = make(SPLIT), make(r"\s+")

    def encode(self, text: str) -> np.ndarray:
        parts = _LONG_SPACE.split(text) if len(text) > _SHORT else [text]
        if len(parts) == 1:
            return self.text.encode_to_numpy(text, disallowed_special=())
        return np.concatenate([(self.space if i % 2 else self.text).encode_to_numpy(part, disallowed_special=())
                               for i, part in enumerate(parts)])
