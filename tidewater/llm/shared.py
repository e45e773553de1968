"""Small helpers the training-data operators share: stored tables, shared files and text batches."""

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from tidewater.workspace import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage at a table that survives lost executors, and gives the
    planner the table's real size, so that later joins broadcast it only when small.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder (local, HDFS, object store) and the path in it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def publish_file(store: fs.FileSystem, path: str, write) -> None:
    """Create ``path`` in one step: a task that is retried or runs twice leaves one whole file."""
    folder = os.path.dirname(path)
    store.create_dir(folder, recursive=True)
    draft = f"{folder}/.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        write(out)
    try:
        store.move(draft, path)
    except OSError:
        if store.get_file_info(path).type != fs.FileType.File:
            raise
        store.delete_file(draft)


def text_slices(batches, column: str = "text", size: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches so that each piece holds about ``size`` bytes of text (one row at least).

    Yields the piece and its texts as UTF-8 bytes; a NULL text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.binary()), b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop
