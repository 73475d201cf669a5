"""Whole files in the shared folder, read and written inside tasks.

Paths may be local or URIs of any store that ``pyarrow.fs`` knows.
"""

from __future__ import annotations

import os

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.normpath(path.removeprefix("file:"))


def read_file(path: str) -> bytes:
    store, name = _located(path)
    with store.open_input_stream(name, compression=None) as source:
        return source.read()


def write_file(path: str, content: bytes) -> None:
    """Write a file in one step for its readers; a repeated task writes the same name again."""
    store, name = _located(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    with store.open_output_stream(f"{name}.part", compression=None) as out:
        out.write(content)
    store.move(f"{name}.part", name)
