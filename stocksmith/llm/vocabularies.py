"""Tokenizer files: the driver reads them once, tasks get their bytes with the function they run."""

from __future__ import annotations

import os
from pathlib import Path


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content (under 2 MB), from `folder` or else from $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
