"""Line sinks: one text line per record, written through a per-task connection.

A connection factory is called once per partition (per epoch on streams)
inside the task, never on the driver, so the sink itself stays
serialisable.  ``FolderLines`` writes one file per task into a folder the
executors share; ``SocketLines`` sends lines to a TCP listener.
"""

from __future__ import annotations

import os
import socket
import uuid
from typing import Callable, Iterable, Protocol

from pyspark.sql import DataFrame, SparkSession


class LineConnection(Protocol):
    def write(self, line: str) -> None: ...
    def close(self) -> None: ...
    def abort(self) -> None: ...


def filesystem(folder: str):
    """The pyarrow filesystem and path for a folder given as a path or a URI."""
    from pyarrow import fs
    if folder.startswith("file:"):
        folder = "file://" + "/" + folder[len("file:"):].lstrip("/")
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` as a URI: one without a scheme is meant in Spark's default file system, not on a task's own disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


class FolderLines:
    """Factory of per-task files ``part-<partition>-<epoch>.txt`` in ``folder``.

    ``folder`` is a path or a URI that every executor can reach (a shared
    mount, ``s3://``, ``hdfs://`` ...); files are written through pyarrow's
    filesystem layer.  Each attempt writes to its own hidden temporary file
    and moves it onto the partition's name when done, so readers never see
    half-written files and a retried or speculative attempt replaces, rather
    than repeats, the partition's lines.  A task that fails upstream of the
    Python writer may still leave its partition's file; the retry that
    follows replaces it.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, partition_id: int, epoch_id: int) -> "_FileConnection":
        return _FileConnection(self.folder, partition_id, epoch_id)


class _FileConnection:
    def __init__(self, folder: str, partition_id: int, epoch_id: int):
        self.fs, base = filesystem(folder)
        self.fs.create_dir(base, recursive=True)
        name = f"part-{partition_id:05d}-{epoch_id}.txt"
        self.final = f"{base}/{name}"
        self.tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
        self.out = self.fs.open_output_stream(self.tmp)

    def write(self, line: str) -> None:
        self.out.write((line + "\n").encode("utf-8"))

    def close(self) -> None:
        self.out.close()
        self.fs.move(self.tmp, self.final)

    def abort(self) -> None:
        self.out.close()
        self.fs.delete_file(self.tmp)


class SocketLines:
    """Factory of per-task TCP connections to ``host:port``, newline-delimited UTF-8."""

    def __init__(self, host: str, port: int):
        self.host, self.port = host, port

    def __call__(self, partition_id: int, epoch_id: int) -> "_SocketConnection":
        return _SocketConnection(socket.create_connection((self.host, self.port)))


class _SocketConnection:
    def __init__(self, sock: socket.socket):
        self.sock = sock

    def write(self, line: str) -> None:
        self.sock.sendall((line + "\n").encode("utf-8"))

    def close(self) -> None:
        self.sock.close()

    def abort(self) -> None:
        self.sock.close()


def _write_partition(rows: Iterable, column: str, conn: LineConnection) -> None:
    try:
        for row in rows:
            value = row[column]
            conn.write("null" if value is None else value)
    except BaseException:
        conn.abort()
        raise
    conn.close()


def write_lines(df: DataFrame, column: str,
                connect: Callable[[int, int], LineConnection], epoch_id: int = 0) -> None:
    """Batch: write ``column`` of every row as a line, one connection per task."""
    def run(rows):
        from pyspark import TaskContext
        _write_partition(rows, column, connect(TaskContext.get().partitionId(), epoch_id))
    df.select(column).foreachPartition(run)


class LineWriter:
    """Streaming ``foreach`` writer: one connection per partition and epoch."""

    def __init__(self, column: str, connect: Callable[[int, int], LineConnection]):
        self.column, self.connect = column, connect
        self.conn = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.conn = self.connect(partition_id, epoch_id)
        return True

    def process(self, row) -> None:
        value = row[self.column]
        self.conn.write("null" if value is None else value)

    def close(self, error) -> None:
        if self.conn is None:
            return
        if error is None:
            self.conn.close()
        else:
            self.conn.abort()
