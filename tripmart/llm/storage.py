"""Direct file access from tasks, on storage shared by all executors."""

from urllib.parse import urlsplit

from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop path to an Arrow filesystem and a path within it. Locally mounted files are memory-mapped."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), rest.removeprefix(
            f"//{urlsplit(path).netloc}"
        )
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
