"""Tokenizer files, read once where the job starts and sent to the tasks."""

from __future__ import annotations

import os


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """The content of a file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_source(name: str, folder: str | None = None) -> str:
    return tokenizer_bytes(name, folder).decode()
