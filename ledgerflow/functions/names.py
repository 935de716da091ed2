"""Derive names for input files that are safe to use as output directory names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_CHARACTERS = "A-Za-z0-9._@-"
_MAX_LENGTH = 150


def _folder_name_sql(text: str) -> str:
    is_safe = rf"{text} RLIKE r'\A[A-Za-z0-9][{_SAFE_CHARACTERS}]{{0,{_MAX_LENGTH}}}\z'"
    sanitized = f"left(regexp_replace({text}, '[^{_SAFE_CHARACTERS}]', '_'), 100)"
    return f"IF({is_safe}, {text}, concat(hex(xxhash64({text})), '-', {sanitized}))"


def safe_folder_name(text: str) -> Column:
    """Return filesystem-safe text as is; otherwise sanitize it and prefix a hash for uniqueness."""
    return F.expr(_folder_name_sql(text))


def source_name(uri: str) -> Column:
    """Build a short name from a file's basename, plus a hash of its path to avoid collisions."""
    name = f"concat(substring_index({uri}, '/', -1), '@', hex(xxhash64({uri})))"
    return F.expr(_folder_name_sql(name))
