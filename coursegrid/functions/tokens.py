"""Session tokens: the 16-byte UUID stored per session and its text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A canonical UUID: 8-4-4-4-12 hex digits.
_GROUPS_LOWER = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_GROUPS_UPPER = "^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}"
_HEX32 = "^[0-9a-fA-F]{32}"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalized_token(col) -> Column:
    """Token text as the chat service reads it: 'urn:' and 'uuid:' removed,
    leading and trailing braces stripped, hyphens removed."""
    t = F.replace(F.replace(_c(col), F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    t = F.regexp_replace(t, r"^[{}]+|[{}]+$", "")
    return F.replace(t, F.lit("-"), F.lit(""))


def token_hex(col) -> Column:
    """The 32 lowercase hex digits of a typed token, or NULL when malformed."""
    t = normalized_token(col)
    valid = (F.char_length(t) == 32) & t.rlike(_HEX32)
    return F.when(valid, F.lower(t))


def token_bytes(col) -> Column:
    """The 16 bytes of a typed token, or NULL when malformed."""
    return F.unhex(token_hex(col))


def canonical_uuid_bytes(col) -> Column:
    """The 16 bytes of canonical UUID text (8-4-4-4-12, any case)."""
    c = _c(col)
    return F.when(
        (F.char_length(c) == 36) & (c.rlike(_GROUPS_LOWER) | F.lower(c).rlike(_GROUPS_LOWER)),
        F.unhex(F.replace(c, F.lit("-"), F.lit(""))),
    )


def token_form(col) -> Column:
    """How a token was written: null, urn, braced, canonical, upper, bare or other."""
    c = _c(col)
    return (
        F.when(c.isNull(), "null")
        .when(c.startswith("urn:uuid:"), "urn")
        .when(c.startswith("{"), "braced")
        .when((F.char_length(c) == 36) & c.rlike(_GROUPS_LOWER), "canonical")
        .when((F.char_length(c) == 36) & c.rlike(_GROUPS_UPPER), "upper")
        .when((F.char_length(c) == 32) & c.rlike(_HEX32), "bare")
        .otherwise("other")
    )
