"""Text cleaning and pseudonymization of contact data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    exists,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    trim,
    upper,
    when,
)

from cyclemart.functions.columns import ColumnOrName, as_column

# The characters with the Unicode property White_Space. Spark's plain trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The result of phone_pseudonym for a non-blank value with no digits, such as "unknown".
EMPTY_PHONE_HASH = hashlib.sha256(b"").hexdigest()


def has_text(text: ColumnOrName) -> Column:
    """Return true if ``text`` contains a non-whitespace character; never null."""
    return isnotnull(text) & as_column(text).rlike(r"\P{IsWhite_Space}")


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values untrimmed."""
    return when(has_text(text), as_column(text))


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(WHITE_SPACE)), lit(""))


def normalize_code(text: ColumnOrName) -> Column:
    """Normalize a manually entered code by trimming spaces and converting to uppercase."""
    return upper(trim(text))


def has_tag(tags: ColumnOrName, *target_tags: str) -> Column:
    """Return true if any element of ``tags``, trimmed and lowercased, is in ``target_tags``; never null."""
    return coalesce(
        exists(tags, lambda tag: lower(trim(tag)).isin(*target_tags)), lit(False)
    )


def email_pseudonym(email: ColumnOrName) -> Column:
    """Return the SHA-256 of the address, trimmed and lowercased so it matches across source systems."""
    return sha2(lower(trimmed(email)), 256)


def phone_pseudonym(phone: ColumnOrName) -> Column:
    """Return the SHA-256 of the phone number's digits, ignoring formatting, or null if it is blank."""
    return sha2(regexp_replace(blank_to_null(phone), "[^0-9]", ""), 256)


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the non-null parts of a cleaned name with a space, returning null if there are none."""
    return nullif(concat_ws(" ", first_name, last_name), lit(""))
