"""Where texts can be cut before they are tokenized, and where tokenizer files lie."""

from __future__ import annotations

import os
import re

# Texts are cut after letters and digits and before white space. Byte-level BPE tokenizers always
# start a new piece there, so the ids of the cuts joined are the ids of the whole text.
CUTS = re.compile(r"\s*[^\W_]+|\s*\S+|\s+")
# Separators that Python counts as white space and the tokenizers do not.
ODD_SPACE = re.compile("[\x1c-\x1f]")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: list[str], characters: int = 1_000_000):
    """Ranges of consecutive texts of about so many characters, to bound what is held at once."""
    start = size = 0
    for k, t in enumerate(texts):
        size += len(t)
        if size >= characters:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)
