"""Hadoop file system operations that DataFrame readers and writers do not expose."""

import re
from uuid import uuid4

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark import SparkContext


def _resolve_hadoop_path(context: SparkContext, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def to_arrow_uri(context: SparkContext, path: str) -> str:
    """Resolve ``path`` as Spark does and return a URI that Arrow file systems can open."""
    fs, hadoop_path = _resolve_hadoop_path(context, path)
    return re.sub("^s3a:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString())


def probe_arrow_access(context: SparkContext, folder: str) -> bool:
    """Create ``folder`` and return whether Arrow has the libraries and permissions to access it."""
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    fs.mkdirs(hadoop_path)
    try:
        arrow_fs, path = FileSystem.from_uri(to_arrow_uri(context, folder))
        return arrow_fs.get_file_info(path).type == FileType.Directory
    except (ArrowException, ImportError, OSError):
        return False


def is_file(context: SparkContext, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(context, path)
    return fs.isFile(hadoop_path)


def list_names(context: SparkContext, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move_part_file(context: SparkContext, folder: str, path: str) -> None:
    """Move the single Spark part file in ``folder`` to ``path``, overwriting any existing file."""
    fs, target = _resolve_hadoop_path(context, path)
    (part_file,) = (
        name for name in list_names(context, folder) if name.startswith("part-")
    )
    # Delete the checksum: staff edits would invalidate it, and its name could exceed the limit.
    fs.delete(_resolve_hadoop_path(context, f"{folder}/.{part_file}.crc")[1], False)
    fs.mkdirs(target.getParent())
    hadoop = context._jvm.org.apache.hadoop.fs
    options = context._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(
        fs, _resolve_hadoop_path(context, f"{folder}/{part_file}")[1], target, options
    )


def remove_folder(context: SparkContext, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    fs.delete(hadoop_path, True)


def make_temporary_folder(context: SparkContext, parent: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/gradeloom-scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
