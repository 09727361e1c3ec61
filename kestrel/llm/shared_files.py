"""Binary files that Spark tasks write to and read from a folder every machine can reach.

Spark's writers have no format for raw bytes, so tasks open the files themselves through
Arrow's file systems (local mounts, HDFS, object stores), chosen by the folder's URI.  Each
task attempt writes files under new names and returns those names; only names that reach the
committed result are ever read, so a repeated or lost attempt leaves no trace in the data.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop's ``file:/x`` counts as ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def new_file(folder: str, suffix: str) -> str:
    """The URI of a file not used before; its folder is made if missing."""
    files, path = locate(folder)
    files.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def write_stream(uri: str):
    files, path = locate(uri)
    return files.open_output_stream(path, compression=None)


def read_stream(uri: str):
    files, path = locate(uri)
    return files.open_input_stream(path, compression=None)


def read_at(uri: str):
    """The file opened for reads at any offset."""
    files, path = locate(uri)
    return files.open_input_file(path)
