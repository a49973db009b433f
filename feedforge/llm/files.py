"""Files in shared folders, opened from within tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``folder``, a local path or URI as Spark writes it."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    # Spark's names for S3 are not known outside Hadoop.
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def new_name(kind: str, ending: str) -> str:
    """A file name that no other task, and no other attempt of this one, uses."""
    return f"{kind}-{uuid.uuid4().hex}.{ending}"
