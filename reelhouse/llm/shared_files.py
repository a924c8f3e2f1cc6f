"""Files of the shared folder, opened by tasks through Arrow's file systems."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import dataset, fs


def uri(folder: str) -> str:
    """file:/x, as Spark writes local paths, is file:///x elsewhere."""
    return re.sub(r"^file:/(?!/)", "file:///", folder)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def batches(folder: str, rows: int) -> Iterator[pa.Table]:
    """The rows of a Parquet table, at most `rows` at a time."""
    store, path = file_system(uri(folder))
    for batch in dataset.dataset(path, format="parquet", filesystem=store).to_batches(batch_size=rows, batch_readahead=1, fragment_readahead=1):
        if len(batch):
            yield pa.Table.from_batches([batch])
