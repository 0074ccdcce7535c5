"""Column expressions for file paths relative to a stage root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIDDEN_PATH_PATTERN = r"(\A|/)[_.]"


def path_matches(pattern: str, path_col: str = "file_path") -> Column:
    """Check whether the entire path matches the case-sensitive regex ``pattern``."""
    return F.col(path_col).rlike(rf"(?d)\A(?:{pattern})\z")


def parent_folder(path_col: str = "file_path") -> Column:
    """Return the parent directory, or an empty string for a file in the root."""
    return F.regexp_extract(path_col, r"(?s)\A(.*)/", 1)


def top_folder(path_col: str = "file_path") -> Column:
    """Return the top-level directory, or an empty string for a file in the root."""
    return F.regexp_extract(path_col, r"\A([^/]*)/", 1)


def is_hidden(path_col: str = "file_path") -> Column:
    """Check whether any path segment starts with ``_`` or ``.``, as uncommitted output often does."""
    return F.col(path_col).rlike(HIDDEN_PATH_PATTERN)
