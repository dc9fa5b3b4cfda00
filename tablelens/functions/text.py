"""Text checks used by the quality and insight operators.

Patterns are Java regular expressions evaluated by ``rlike``. ``rlike``
searches, so full-match checks anchor with ``^`` and ``\\z`` (end of input,
unlike ``$`` which also matches before a final line break).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address pattern for e-mail validation: local part, '@', domain, dot, 2+ letters.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
# Phone pattern: optional '+', then 1 to 16 digits not starting with 0.
PHONE_PATTERN = r"^\+?[1-9][0-9]{0,15}$"
# Decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Date and date-time layouts accepted as dates (Spark datetime patterns).
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "dd/MM/yyyy")
# Missing-value tokens in uploaded text files.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN", "n/a", "None")


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (written with ^...$)."""
    body = pattern[1:] if pattern.startswith("^") else pattern
    body = body[:-1] if body.endswith("$") else body
    return c.rlike("^(?:" + body + r")\z")


def unicode_trim(c: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_padded(c: Column) -> Column:
    return c.rlike(r"(?U)^\s|\s\z")


def parse_date(c: Column, formats=DATE_FORMATS) -> Column:
    """Timestamp of the trimmed text under the first layout that parses, else NULL."""
    t = unicode_trim(c)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats])


def is_number_text(c: Column) -> Column:
    return full_match(unicode_trim(c), NUMBER_PATTERN)


def is_upper(c: Column) -> Column:
    """Python ``str.isupper``: has an upper-case letter and no lower/title-case letter."""
    return c.rlike(r"\p{Lu}") & ~c.rlike(r"[\p{Ll}\p{Lt}]")


def is_lower(c: Column) -> Column:
    """Python ``str.islower``: has a lower-case letter and no upper/title-case letter."""
    return c.rlike(r"\p{Ll}") & ~c.rlike(r"[\p{Lu}\p{Lt}]")


def is_title(c: Column) -> Column:
    """Python ``str.istitle``: words start upper/title case and continue lower case."""
    return (
        c.rlike(r"[\p{Lu}\p{Lt}]")
        & ~c.rlike(r"[\p{Lu}\p{Ll}\p{Lt}][\p{Lu}\p{Lt}]")
        & ~c.rlike(r"(?<![\p{Lu}\p{Ll}\p{Lt}])\p{Ll}")
    )
