"""Binary files in a folder that all executors reach, written and read inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """A file that appears under ``path`` only once it is whole.

    A task that runs again, after a failure or beside a slow attempt, writes
    the same content and replaces the file in one step.
    """
    store, name = fs.FileSystem.from_uri(path)
    unfinished = f"{name}.{uuid.uuid4().hex}.unfinished"
    with store.open_output_stream(unfinished) as out:
        yield out
    store.move(unfinished, name)


def make_folder(path: str) -> None:
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name, recursive=True)


def open_file(path: str) -> NativeFile:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
