"""Files that tasks write to and read from the shared folder themselves."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and its path there."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), folder) if "://" not in folder else fs.FileSystem.from_uri(folder)


def commit_file(store: fs.FileSystem, folder: str, name: str, write: Callable) -> None:
    """Write a file under a temporary name and move it to ``name`` when complete.

    A task that fails or runs twice never leaves a partial file under ``name``.
    """
    store.create_dir(folder, recursive=True)
    temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(temporary, compression=None) as out:
        write(out)
    store.move(temporary, f"{folder}/{name}")
