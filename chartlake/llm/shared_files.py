"""Files that tasks write and read themselves, in any store Arrow can reach."""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path inside it."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
