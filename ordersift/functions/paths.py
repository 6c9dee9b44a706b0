"""Column expressions for the input file paths that Spark reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_path(encoded_path: Column) -> Column:
    """Decode a percent-encoded ``_metadata`` path, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def relative_path(file_path: Column, root_uri: str) -> Column:
    """Return the decoded ``_metadata.file_path`` relative to ``root_uri``, or null if it is outside that root."""
    path = _strip_scheme(file_path)
    root = _strip_scheme(F.lit(f"{root_uri}/"))
    return F.when(
        path.startswith(root), decode_path(F.substr(path, F.length(root) + 1))
    )


def _strip_scheme(uri: Column) -> Column:
    return F.regexp_replace(uri, r"\A[^/]*/+", "")
