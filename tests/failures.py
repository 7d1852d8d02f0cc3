"""Helpers for injecting failures and inspecting the files left behind."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class InjectedFailure(RuntimeError):
    """A failure injected by a test."""


@contextmanager
def crash_after(writes: int) -> Iterator[None]:
    """Raise `InjectedFailure` once, right after the given number of successful table writes."""
    original_save = DataFrameWriter.save
    write_counter = count(1)

    def save_then_crash(writer: DataFrameWriter, path: str) -> None:
        original_save(writer, path)
        if next(write_counter) == writes:
            raise InjectedFailure(f"staged crash after writing {path}")

    with patch.object(DataFrameWriter, "save", save_then_crash):
        yield


def list_data_files(directory: str) -> set[Path]:
    """Return the data files under a directory. Every write produces new file names."""
    return set(Path(directory).rglob("part-*"))
