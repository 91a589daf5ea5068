"""Direct file I/O from tasks, on storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

from wakeline.files import resolve_filesystem


@contextmanager
def written_whole(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``path`` on success.

    This prevents failed or duplicate task attempts from leaving a partial file at ``path``.
    """
    filesystem, target_path = resolve_filesystem(path)
    temp_path = f"{target_path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)
