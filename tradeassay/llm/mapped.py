"""Write-once, memory-mappable Arrow IPC files of named arrays in shared storage."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def save_arrays(uri: str, arrays: dict[str, np.ndarray]) -> int:
    """Atomically write ``arrays`` to a file and return its size in bytes.

    The write is idempotent: a retried task writes the same content to the same path.
    """
    filesystem, path = _resolve_filesystem(uri)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as stream:
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)
        n_bytes = stream.tell()
    filesystem.move(temp_path, path)
    return n_bytes


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays, memory-mapped if local and otherwise fetched."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
