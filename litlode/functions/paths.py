"""Column expressions for file paths relative to the archive root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import endswith, lit, regexp_extract, substring_index


def is_article(path: Column | str = "path") -> Column:
    """Check whether the file name ends in `.nxml` and does not start with a dot."""
    return endswith(path, lit(".nxml")) & ~substring_index(path, "/", -1).startswith(
        "."
    )


def get_parent_dir(path: Column | str = "path") -> Column:
    """Return the parent directory without a trailing slash, or '' for a file at the root."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)
