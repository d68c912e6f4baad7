"""Files in a store that Spark jobs share, opened from Python."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, ``hdfs:``, ``s3:`` and so on) and the path in it."""
    if path.startswith("file:"):
        path = re.sub("^file:/*", "/", path)
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)
