"""Files of our own formats, written by tasks to the folder all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def _at(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("/") else fs.FileSystem.from_uri(path.replace("file:", "file://", 1))


def make_folder(path: str) -> None:
    system, inner = _at(path)
    system.create_dir(inner, recursive=True)


@contextmanager
def writing(path: str) -> Iterator[BinaryIO]:
    system, inner = _at(path)
    with system.open_output_stream(inner, compression=None) as out:
        yield out


@contextmanager
def reading(path: str) -> Iterator[BinaryIO]:
    system, inner = _at(path)
    with system.open_input_file(inner) as file:
        yield file


def remove_own(path: str) -> None:
    """Remove a file that the calling task wrote itself."""
    system, inner = _at(path)
    system.delete_file(inner)
