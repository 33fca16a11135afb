"""Column expressions for parsing ``/``-separated file paths."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitmill.functions.numbers import as_column

# File extensions treated as images.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tiff", "tif")


def file_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def folder(path: Column | str) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return F.substring(path, 1, F.length(path) - F.length(file_name(path)) - 1)


def file_extension(path: Column | str) -> Column:
    """Return the extension after the file name's last dot, or null if it has no dot."""
    name = file_name(path)
    return F.when(name.contains("."), F.substring_index(name, ".", -1))


def extension(path: Column | str) -> Column:
    """Return the file extension with ASCII letters lowercased."""
    return F.translate(
        file_extension(path), string.ascii_uppercase, string.ascii_lowercase
    )


def stem(path: Column | str) -> Column:
    """Return the file name without its extension."""
    name = file_name(path)
    return F.coalesce(
        F.substring(name, 1, F.length(name) - F.length(file_extension(path)) - 1), name
    )


def has_image_extension(path: Column | str) -> Column:
    """Return whether the path has an all-lowercase or all-uppercase image extension."""
    return file_extension(path).isin(
        *IMAGE_EXTENSIONS, *(ext.upper() for ext in IMAGE_EXTENSIONS)
    )


def is_direct_child(path: Column | str, parent: str) -> Column:
    """Return whether the file is directly in ``parent`` rather than a subdirectory; ``""`` means the root."""
    prefix = f"{parent}/" if parent else ""
    path = as_column(path)
    # The prefix predicate is pushed down to the file scan.
    return path.startswith(prefix) & (F.locate("/", path, len(prefix) + 1) == 0)
