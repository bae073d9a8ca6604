"""Keyed pseudonyms for user ids.

The id is hashed with HMAC-SHA256 under the project's own key, so the same
user hashes the same and can still be joined and counted, while the raw id
never leaves the job.  HMAC is built from two ``sha2`` calls over binary
concatenations; the padded key halves are computed once on the driver and
appear as binary literals in the plan, so plans and event logs of jobs using
a real key must be protected like the key itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHED_ID = r"\Ah1:[0-9a-f]{32}\z"
_BLOCK = 64


def _pads(key: str) -> tuple[bytes, bytes]:
    k = key.encode("utf-8")
    if len(k) > _BLOCK:
        k = hashlib.sha256(k).digest()
    k = k.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def hmac_sha256_hex(value: Column, key: str) -> Column:
    """Lower-case hex HMAC-SHA256 of ``value``'s UTF-8 bytes under ``key``."""
    inner_pad, outer_pad = _pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


def user_id_text(user_json: Column) -> Column:
    """The ``id`` of a user JSON object as text: strings as they are, numbers in plain decimal form.

    Null when the text is not a JSON object or has no usable id.
    """
    v = F.try_parse_json(user_json)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    idv = F.try_variant_get(v, "$.id", "variant")
    kind = F.schema_of_variant(idv)
    as_text = F.try_variant_get(v, "$.id", "string")
    integral = F.try_variant_get(v, "$.id", "decimal(38,0)")
    as_number = F.when(
        integral.isNotNull() & (F.try_variant_get(v, "$.id", "double") == integral.cast("double")),
        integral.cast("string"),
    ).otherwise(as_text)
    text = (
        F.when(kind == "STRING", as_text)
        .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), as_number)
        .when(kind == "BOOLEAN", as_text)
    )
    return F.when(is_object, text)


def hashed_user_id(id_text: Column, key: str | None) -> Column:
    """``h1:`` plus 32 hex characters of the keyed hash; an id already in that form is kept.

    Null when the key is empty or the id is null or blank.
    """
    if not key:
        return F.lit(None).cast("string")
    hashed = F.concat(F.lit("h1:"), F.substring(hmac_sha256_hex(id_text, key), 1, 32))
    blank = id_text.isNull() | id_text.rlike(r"(?U)\A\s*\z")
    return F.when(blank, F.lit(None)).when(id_text.rlike(HASHED_ID), id_text).otherwise(hashed)


def pseudonymize_user(user_json: Column, key: str | None) -> Column:
    """The hashed id of a user JSON object, or null."""
    return hashed_user_id(user_id_text(user_json), key)


def strict_user(user_json: Column, key: str | None) -> Column:
    """A user reduced to ``{"id": <hashed id>}``, or null."""
    hashed = pseudonymize_user(user_json, key)
    return F.when(hashed.isNotNull(), F.to_json(F.struct(hashed.alias("id"))))
