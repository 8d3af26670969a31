"""Helpers for accessing the job's shared scratch directory from within a task."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_filesystem(location: str) -> fs.SubTreeFileSystem:
    """Return an Arrow filesystem rooted at the given Spark path or URI."""
    path = re.sub(r"^file:/+", "/", location)
    if path.startswith("/"):
        return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
    return fs.SubTreeFileSystem(path, filesystem)


@contextmanager
def task_folder(location: str) -> Iterator[fs.SubTreeFileSystem]:
    """Create a unique temporary directory under `location` so task attempts never share files."""
    parent = open_filesystem(location)
    name = uuid.uuid4().hex
    parent.create_dir(name)
    try:
        yield fs.SubTreeFileSystem(name, parent)
    finally:
        parent.delete_dir(name)
