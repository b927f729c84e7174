"""Files that tasks write to, and map from, the folder all executors share.

A folder is a plain path, a ``file:`` address of a mounted share, or any
address pyarrow can open (``hdfs:``, ``s3:``).  Mounted files are mapped in
place; others are fetched into an unnamed temporary file first, which goes
away with the process.
"""

from __future__ import annotations

import io
import json
import os
import tempfile
import uuid
from urllib.parse import unquote, urlsplit

import numpy as np
from pyspark.sql import SparkSession

from clickflow.session import scratch_path


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder for one run's files under the session's checkpoint folder."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def local_path(address: str) -> str | None:
    parts = urlsplit(address)
    return unquote(parts.path) if parts.scheme in ("", "file") else None


def _store(address: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(address)


def write_file(address: str, content: bytes | memoryview) -> None:
    """Write a whole file so that a task that is repeated leaves one complete copy."""
    path = local_path(address)
    if path is None:
        store, inner = _store(address)
        with store.open_output_stream(inner) as out:
            out.write(content)
        return
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        out.write(content)
    os.replace(part, path)


def write_array(address: str, values: np.ndarray) -> None:
    out = io.BytesIO()
    np.save(out, values)
    write_file(address, out.getbuffer())


def map_array(address: str) -> np.ndarray:
    """The stored array, mapped into memory: pages are read when they are used."""
    path = local_path(address)
    if path is not None:
        return np.load(path, mmap_mode="r")
    store, inner = _store(address)
    with tempfile.NamedTemporaryFile() as copy:
        with store.open_input_stream(inner) as source:
            while piece := source.read(1 << 24):
                copy.write(piece)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def write_arrays(address: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays into one file, so that readers keep few files open."""
    places, parts, at = {}, [], 0
    for name, values in arrays.items():
        places[name] = (values.dtype.str, values.shape, at, values.nbytes)
        parts += [np.ascontiguousarray(values).reshape(-1).view(np.uint8), np.zeros(-values.nbytes % 8, np.uint8)]
        at += values.nbytes + -values.nbytes % 8
    head = json.dumps(places).encode()
    head += b" " * (-len(head) % 8)
    write_array(address, np.concatenate([np.array([len(head)]).view(np.uint8), np.frombuffer(head, np.uint8), *parts]))


def map_arrays(address: str) -> dict[str, np.ndarray]:
    """The arrays of such a file by name, mapped into memory."""
    data = np.asarray(map_array(address))
    begin = 8 + int(data[:8].view(np.int64)[0])
    places = json.loads(data[8:begin].tobytes())
    return {name: data[begin + at : begin + at + size].view(dtype).reshape(shape) for name, (dtype, shape, at, size) in places.items()}
