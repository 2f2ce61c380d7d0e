"""Sorted arrays that tasks write into the shared folder and other tasks memory-map.

An array is one file of raw numbers. A task writes it under a name of its own and then renames it,
so a repeated task replaces the file with the same content and readers never see half of it. Files
of a store that cannot be mapped in place are copied to the worker's local disk first.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _at(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or not folder.startswith("file:") else f"file://{folder[5:]}")


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    store, path = _at(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data)
    store.move(part, f"{path}/{name}")


def open_array(folder: str, name: str, dtype) -> np.ndarray:
    """The saved array, mapped into memory; empty if there is no such file."""
    store, path = _at(folder)
    info = store.get_file_info(f"{path}/{name}")
    if info.type != fs.FileType.File or not info.size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype, "r")
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy.name, dtype, "r")


def delete_folder(folder: str) -> None:
    """Deletes a folder of intermediate results; only for folders that the caller has written itself."""
    store, path = _at(folder)
    store.delete_dir(path)


class ArrayFile:
    """Writes one array piece by piece. Only the task that wrote it may hand on its name, once it has ended."""

    def __init__(self, folder: str, name: str):
        store, path = _at(folder)
        store.create_dir(path, recursive=True)
        self.out = store.open_output_stream(f"{path}/{name}")

    def __enter__(self) -> ArrayFile:
        return self

    def __exit__(self, *_) -> None:
        self.out.close()

    def write(self, values: np.ndarray) -> None:
        self.out.write(np.ascontiguousarray(values).data)


class SlicedArrays:
    """Reads slices of a folder's arrays: from mapped memory, or one by one from a store that cannot be mapped."""

    def __init__(self, folder: str, dtype, most_open: int = 256):
        self.store, self.path = _at(folder)
        self.dtype = np.dtype(dtype)
        self.local = isinstance(self.store, fs.LocalFileSystem)
        self._file = lru_cache(most_open)(self._open)

    def _open(self, name: int | str):
        path = f"{self.path}/{name}"
        return np.memmap(path, self.dtype, "r").view(np.ndarray) if self.local else self.store.open_input_file(path)

    def read(self, name: int | str, start: int, n: int) -> np.ndarray:
        file = self._file(name)
        if self.local:
            return file[start : start + n]
        return np.frombuffer(file.read_at(n * self.dtype.itemsize, start * self.dtype.itemsize), self.dtype)


def squeeze(data: bytes) -> bytes:
    """Compresses bytes harder than shuffles do; the first eight hold the length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """Rising integers as differences, byte by byte of equal weight, which shuffles compress well."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).reshape(-1).view(np.uint64), dtype=np.uint64)


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs, or the sums of their counts."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sums = np.diff(first, append=len(keys)) if counts is None else np.add.reduceat(counts, first)
    return keys[first], sums.astype(np.int64)
