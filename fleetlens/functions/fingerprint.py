"""Message templates and grouping keys.

Two messages that differ only in data (emails, quoted values, hex ids,
UUIDs, numbers) normalise to the same template and so share a key.
Boundaries use ASCII word characters only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_LENGTH = 32
# Replacements, applied in this order.  The email pattern starts a match only
# at the start of a token or where the previous match ended, and its local
# part is possessive, which finds the same emails in linear time.
NORMALIZE_STEPS = (
    (r"(?:\G|(?<![a-zA-Z0-9._%+-]))[a-zA-Z0-9._%+-]++@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", "<email>"),
    (r'"[^"\r\n]*"', "<str>"),
    (r"(?<![A-Za-z0-9_])'[^'\r\n]*'(?![A-Za-z0-9_])", "<str>"),
    (r"0x[0-9a-fA-F]{4,}", "0x"),
    (r"(?<![A-Za-z0-9_])[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}(?![A-Za-z0-9_])", "<uuid>"),
    (r"(?<![A-Za-z0-9_])[0-9]++(?![A-Za-z0-9_])", "<n>"),
)
VALID_FINGERPRINT = r"\A[0-9a-fA-F]{32}\z"


def normalize_message(message: Column) -> Column:
    """The message template (a null message is the empty string)."""
    out = F.coalesce(message, F.lit(""))
    for pattern, replacement in NORMALIZE_STEPS:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def fingerprint_of_normalized(normalized: Column) -> Column:
    """First 32 lower-case hex characters of SHA-256 over the template's UTF-8 bytes."""
    return F.substring(F.sha2(normalized, 256), 1, FINGERPRINT_LENGTH)


def message_fingerprint(message: Column) -> Column:
    """The grouping key of a message."""
    return fingerprint_of_normalized(normalize_message(message))


def valid_fingerprint(value: Column) -> Column:
    """An existing 32-hex fingerprint, lower-cased; null when malformed."""
    return F.when(value.rlike(VALID_FINGERPRINT), F.lower(value))
