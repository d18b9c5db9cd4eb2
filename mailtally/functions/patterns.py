"""Expressions for matching and validating user-supplied regexes in report filters."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, rlike, try_reflect

# Without the "u" flag, Java's case-insensitive matching applies only to ASCII letters.
_IGNORE_CASE = "(?iu)"


def contains_pattern(text: Column | str, pattern: str, literal: bool = False) -> Column:
    """Check for a case-insensitive, accent-sensitive match in the text. Null never matches.

    The pattern is a Java regex, or plain text if ``literal`` is set. It enters the query plan as
    a literal value, so it cannot be used for SQL injection.
    """
    return rlike(text, lit(_IGNORE_CASE + (re.escape(pattern) if literal else pattern)))


def is_malformed(pattern: Column) -> Column:
    """Return whether the pattern fails to compile for ``contains_pattern``. False for null."""
    regex = concat_ws("", lit(_IGNORE_CASE), pattern)
    return try_reflect(lit("java.util.regex.Pattern"), lit("compile"), regex).isNull()
