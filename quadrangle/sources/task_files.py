"""File access for Python tasks, which connect to storage through PyArrow rather than Hadoop."""

from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, LocalFileSystem

# Hadoop URI schemes that have a different name in PyArrow.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_pyarrow_uri(folder: str) -> str:
    """Convert a fully qualified, unescaped Hadoop path to a PyArrow URI."""
    scheme, _, location = folder.partition(":")
    return f"{_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"


def task_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return a serializable file system and the folder's path on it. Raise ``OSError`` if none can be resolved."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    try:
        return FileSystem.from_uri(to_pyarrow_uri(folder))
    except (ArrowException, OSError) as error:
        raise OSError(f"Python tasks cannot reach {folder}: {error}") from error
