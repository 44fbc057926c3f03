"""Data Vault hash keys and hashdiffs.

Strings followed by other values are length-prefixed, so field boundaries are unambiguous
regardless of the characters they contain.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    unhex,
    when,
)


def _add_length_prefix(text: str) -> Column:
    return concat(octet_length(text).cast("string"), lit(":"), text)


def hash_key(names: Sequence[str]) -> Column:
    """Return the MD5 hex digest of a business key of string columns, or null if any key column is null."""
    *leading, last = names
    return md5(concat(*map(_add_length_prefix, leading), last) if leading else last)


def pack_hash(name: str) -> Column:
    """Pack hex digests into 16 bytes for shuffles and comparisons. Other strings are padded longer to avoid collisions."""
    fallback = concat(lit(bytes(17)), col(name).cast("binary"))
    return when(col(name).rlike(r"^[0-9a-f]{32}\z"), unhex(name)).otherwise(fallback)


def hash_diff(names: Sequence[str], typed: Collection[str] = ()) -> Column:
    """Return an MD5 hex digest for change detection. Null equals null, and differs from 0 and ''.

    Columns must be strings, except those listed in ``typed``: numbers, timestamps and booleans.
    """
    # With a plain cast, the session's ANSI mode would determine whether small decimals use scientific notation.
    fields = [
        col(name).try_cast("string") if name in typed else _add_length_prefix(name)
        for name in names
    ]
    return md5(concat_ws("|", *[coalesce(field, lit("")) for field in fields]))
