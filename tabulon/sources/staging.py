"""Shared staging storage, used from inside executor tasks.

Files go through `pyarrow.fs`, so the same code writes to a local disk in
tests and to HDFS or object storage on a cluster.  Targets are deterministic
(a hash of what the file is), written under a temporary name and then moved
into place, so a retried or speculative task rewrites the same file.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions import names as N

READ_BLOCK = 1 << 20


def _fs(path: str):
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)


def staged_path(staging_dir: str | Column, key: Column, name: Column) -> Column:
    """`<staging>/files/<h2>/<sha1>.<ext>`: ASCII, glob-safe and collision-free.

    The key identifies what is staged (URL, or URL plus archive lineage); the
    original name only lends its extension.
    """
    base = F.lit(staging_dir) if isinstance(staging_dir, str) else staging_dir
    h = F.sha1(F.encode(key, "UTF-8"))
    ext = F.regexp_replace(N.extension(name), r"[^a-z0-9.]", "")
    return F.concat(base, F.lit("/files/"), F.substring(h, 1, 2), F.lit("/"), h, ext)


def key_hash(key: str) -> str:
    return hashlib.sha1(key.encode("utf-8")).hexdigest()


def write_bytes(path: str, data) -> int:
    """Write `data` (bytes or an iterator of chunks) to `path` atomically; return its size."""
    fs, p = _fs(path)
    parent = p.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{p}.tmp-{uuid.uuid4().hex}"
    n = 0
    with fs.open_output_stream(tmp) as out:
        if isinstance(data, (bytes, bytearray, memoryview)):
            out.write(data)
            n = len(data)
        else:
            for chunk in data:
                out.write(chunk)
                n += len(chunk)
    fs.move(tmp, p)
    return n


def open_input(path: str):
    """A seekable input file (works with `zipfile`)."""
    fs, p = _fs(path)
    return fs.open_input_file(p)


def read_head(path: str, n: int) -> bytes:
    fs, p = _fs(path)
    with fs.open_input_stream(p) as f:
        return f.read(n)


def size_of(path: str) -> int | None:
    import pyarrow.fs as pafs

    fs, p = _fs(path)
    info = fs.get_file_info(p)
    return info.size if info.type == pafs.FileType.File else None


def exists(path: str) -> bool:
    return size_of(path) is not None


def delete_file(path: str) -> None:
    fs, p = _fs(path)
    fs.delete_file(p)
