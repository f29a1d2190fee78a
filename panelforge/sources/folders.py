"""Files of a folder as rows: every file once, under its exact name, empty ones included.

Spark's own readers skip empty files, escape names and take the header of one CSV file for
all. Here tasks list the folder, each a part of it, and read whole files. Any file system
works that PyArrow knows by its address: mounted folders, HDFS and the common object stores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

BATCH = 8 << 20  # bytes of file contents handed on together
OWN = re.compile(r"\.|_(summary_.*|manifest|unplaced|received)$")  # hidden folders, and those that this package adds


def open_folder(address: str) -> tuple[FileSystem, str]:
    """The file system of an address and the folder's path in it."""
    files, path = FileSystem.from_uri(re.sub(r"^file:/+", "/", address))
    return files, path.rstrip("/")


def _hidden(info: FileInfo, root: str) -> bool:
    """Whether a file is unfinished or lies in a folder that holds no exchanged files."""
    *folders, name = info.path[len(root) + 1 :].split("/")
    return name.startswith(".") or any(map(OWN.match, folders))


def list_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """``path`` (below ``root``, with forward slashes) and ``size`` of all files ending in ``suffix``.

    The driver lists only the first level; each folder in it is listed by a task. Names that
    begin with a dot are left out, and so are summaries and manifests next to the files.
    """

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(root)
        for folder in (f for batch in batches for f in batch["folder"].to_pylist()):
            yield _rows(files.get_file_info(FileSelector(f"{base}/{folder}", recursive=True)), base)

    def _rows(found: list[FileInfo], base: str) -> pa.RecordBatch:
        kept = [f for f in found if f.type == FileType.File and f.path.endswith(suffix) and not _hidden(f, base)]
        paths, sizes = [f.path[len(base) + 1 :] for f in kept], [f.size for f in kept]
        return pa.record_batch([pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["path", "size"])

    files, base = open_folder(root)
    top = files.get_file_info(FileSelector(base))
    own = spark.createDataFrame(_rows(top, base).to_pylist(), "path string, size long")
    folders = [(f.base_name,) for f in top if f.type == FileType.Directory and not OWN.match(f.base_name)]
    if not folders:
        return own
    parts = min(len(folders), 4 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame(folders, "folder string").repartition(parts)
    return own.unionByName(listed.mapInArrow(below, "path string, size long"))


def read_files(files: DataFrame, root: str) -> DataFrame:
    """``path`` and ``content``, the whole text of every file that ``files(path)`` names.

    Bytes that are no UTF-8, such as half a character at the end of a cut file, become the
    replacement character.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(root)
        paths, contents, size = [], [], 0
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            with store.open_input_stream(f"{base}/{path}", compression=None) as file:
                contents.append(file.read().decode("utf-8", "replace"))
            paths.append(path)
            size += len(contents[-1])
            if size >= BATCH:
                yield pa.record_batch([paths, contents], ["path", "content"])
                paths, contents, size = [], [], 0
        yield pa.record_batch([pa.array(paths, pa.string()), pa.array(contents, pa.string())], ["path", "content"])

    spread = files.select("path").repartition(4 * files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, "path string, content string")
