"""Files that tasks write and read themselves, on any file system pyarrow knows.

A task that is run again writes new files; only those that its result rows
name are ever read. So neither a lost executor nor a speculative copy of a
task can damage or double what was written.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """The name of a new file in a folder, and an open stream to write it."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, store.open_output_stream(f"{path}/{name}", compression=None)
