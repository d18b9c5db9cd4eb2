"""Expressions that normalise, validate and parse emails.

These terms are used throughout the library. An *email* is the raw input string. After trimming
whitespace it is *valid* if it fully matches ``EMAIL_PATTERN``, *empty* if nothing remains, and
*invalid* otherwise, including when null. An *address* is a valid email in lower case.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    when,
)

# Regex for a valid email. It is applied before lower-casing, so only ASCII can match.
EMAIL_PATTERN = r"[A-Za-z0-9._%+'-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Unicode whitespace and the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1C-\x1F]"

# Local parts that identify role accounts rather than individuals.
ROLE_NAMES = ("info", "noreply")


def _expand_char_ranges(pattern: str) -> str:
    """Expand ``a-c`` to ``abc``: Java looks up listed characters but checks ranges sequentially."""
    return re.sub(
        r"(\w)-(\w)",
        lambda match: "".join(map(chr, range(ord(match[1]), ord(match[2]) + 1))),
        pattern,
    )


# Trims and validates in a single pass; group 1 captures the trimmed email.
_PADDED_EMAIL = rf"\A{WHITE_SPACE_CLASS}*+({_expand_char_ranges(EMAIL_PATTERN)}){WHITE_SPACE_CLASS}*+\z"


def strip(text: Column) -> Column:
    """Cast to string and trim Unicode whitespace. Spark's ``trim`` removes only U+0020."""
    return btrim(text.cast("string"), lit(WHITE_SPACE))


def lower_case(text: Column) -> Column:
    """Lower-case text regardless of locale. Plain ``lower`` uses the JVM locale for non-ASCII."""
    return lower(collate(text, "UNICODE")).cast("string")


def has_email(email: Column, null_is_empty: bool = False) -> Column:
    """Return whether the email is non-empty. Never returns null.

    A null email counts as present unless ``null_is_empty`` is set.
    """
    return coalesce(~email.rlike(rf"\A{WHITE_SPACE_CLASS}*+\z"), lit(not null_is_empty))


def is_valid(email: Column) -> Column:
    """Return whether the email is valid. Never returns null."""
    return coalesce(email.rlike(_PADDED_EMAIL), lit(False))


def email_status(email: Column) -> Column:
    """Classify an email as ``valid``, ``invalid`` or ``empty``."""
    return (
        when(is_valid(email), "valid")
        .when(has_email(email), "invalid")
        .otherwise("empty")
    )


def valid_email(email: Column) -> Column:
    """Return the trimmed email with its case preserved, or null if it is not valid."""
    return nullif(regexp_extract(email, _PADDED_EMAIL, 1), lit(""))


def valid_email_list(email: Column) -> Column:
    """Return ``valid_email`` as an array of zero or one elements.

    Exploding it drops rows without a valid email using one regex match per row, whereas a filter
    on ``valid_email`` is pushed below the projection and evaluates the regex twice.
    """
    return regexp_extract_all(email, lit(_PADDED_EMAIL), 1)


def address(email: Column) -> Column:
    """Return the normalised address, or null if not valid. Dots and plus tags are preserved."""
    return lower(valid_email(email))


def local_part(email: Column) -> Column:
    """Extract the text before the ``@`` of a valid email or an address."""
    return substring_index(email, "@", 1)


def untagged_local_part(email: Column) -> Column:
    """Extract the local part of a valid email, without any ``+`` or ``%`` tag."""
    return regexp_extract(email, r"\A[^+%@]*", 0)


def domain(email: Column) -> Column:
    """Extract the text after the ``@`` of a valid email or an address."""
    return substring_index(email, "@", -1)


def is_role(valid_address: Column, role_names: Iterable[str] = ROLE_NAMES) -> Column:
    """Return whether the local part equals a role name; ``info.desk`` does not match ``info``."""
    return local_part(valid_address).isin([name.lower() for name in role_names])


def invalid_cause(email: Column) -> Column:
    """Return the first matching validation failure reason. Only meaningful for invalid emails."""
    text = strip(email)
    local_part_pattern = EMAIL_PATTERN.partition("@")[0]
    return (
        when(text.isNull(), "null_value")
        .when(text.rlike(r"\P{ASCII}"), "non_ascii")
        .when(~text.contains("@"), "no_at")
        .when(text.rlike("@[^@]*+@"), "many_at")
        .when(~text.rlike(rf"\A{local_part_pattern}@"), "bad_local")
        .otherwise("bad_domain")
    )
