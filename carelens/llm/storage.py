"""Plain files in the shared folder, written and read inside tasks.

Paths may be local paths or URIs of any store that ``pyarrow.fs`` knows.
"""

from __future__ import annotations

import os
import re

from pyarrow import NativeFile, fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"[a-z][a-z0-9+.-]+://", path):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.normpath(path)


def write_file(path: str, content: bytes) -> None:
    """Write a new file; the name appears only once all its bytes are there."""
    store, name = _located(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    with store.open_output_stream(f"{name}.part") as out:
        out.write(content)
    store.move(f"{name}.part", name)


def open_input(path: str) -> NativeFile:
    """Open a file for reads at any position."""
    store, name = _located(path)
    return store.open_input_file(name)
