"""Route, fingerprint, user-hash, frame and SQL text rules on small inputs."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import fingerprint as fp
from fleetlens.functions import  users
from fleetlens.functions.frames import parse_backtrace


def one(spark, col_expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col_expr).first()[0]


@pytest.mark.parametrize(
    "message,normalized",
    [
        ("no stop named 'North Gate' on 'Line 4'", "no stop named <str> on <str>"),
        ("tram's door isn't shut after 30 s", "tram's door isn't shut after <n> s"),
        ('label "a6" for kim@maps.example', "label <str> for <email>"),
        ("freed 0x7f3a2b, kept 0x7f3", "freed 0x, kept 0x7f3"),
        ("parcel 0f8fad5b-d9cb-469f-a165-70867728950e lost", "parcel <uuid> lost"),
        ("line4 at 17:05, 2nd try", "line4 at <n>:<n>, 2nd try"),
        (None, ""),
    ],
)
def test_normalize_message(spark, message, normalized):
    assert one(spark, fp.normalize_message(F.col("v")), message) == normalized


def test_fingerprint_is_sha256_prefix(spark):
    got = one(spark, fp.message_fingerprint(F.col("v")), "KeyError: 'x'")
    assert got == hashlib.sha256("KeyError: <str>".encode()).hexdigest()[:32]


# Keys and ids below are made up for the test.
@pytest.mark.parametrize("key", ["customer-secret", "k" * 100, "ключ"])
@pytest.mark.parametrize("uid", ["42", "u-1", "héllo", " 7 "])
def test_hmac_matches_python(spark, key, uid):
    got = one(spark, users.hashed_user_id(F.col("v"), key), uid)
    want = "h1:" + hmac.new(key.encode(), uid.encode(), hashlib.sha256).hexdigest()[:32]
    assert got == want


def test_user_id_rules(spark):
    df = spark.createDataFrame(
        [('{"id": 42}',), ('{"id": "u-1"}',), ("{}",), ('{"id": "  "}',), ("[1]",), ("nope",), (None,),
         ('{"id": "h1:0123456789abcdef0123456789abcdef"}',)],
        "u string",
    )
    got = [r[0] for r in df.select(users.pseudonymize_user(F.col("u"), "k")).collect()]
    h = lambda s: "h1:" + hmac.new(b"k", s.encode(), hashlib.sha256).hexdigest()[:32]
    assert got == [h("42"), h("u-1"), None, None, None, None, None, "h1:0123456789abcdef0123456789abcdef"]
    assert one(spark, users.pseudonymize_user(F.col("v"), ""), '{"id": 1}') is None


def test_parse_backtrace(spark):
    stack = [
        "0   LumenCart   0x0000000100abcd12 -[LCFeed viewDidAppear:] + 82",
        "junk line",
        "1   libsystem.dylib 0x1f  start + 4",
    ]
    frames = one(spark, parse_backtrace(F.col("v"), "LumenCart"), stack, "v array<string>")
    assert [(f.file, f.method, f.in_app, f.line) for f in frames] == [
        ("LumenCart", "-[LCFeed viewDidAppear:]", True, None),
        ("libsystem.dylib", "start", False, None),
    ]
    assert one(spark, parse_backtrace(F.col("v"), "LumenCart"), None, "v array<string>") == []
