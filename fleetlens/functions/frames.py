"""Stack frames from symbol lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import let

MAX_FRAMES = 500
# index, image, 0xaddress, symbol, "+ offset".
FRAME_LINE = r"(?U)^\s*\d+\s+(\S+)\s+0x[0-9a-fA-F]+\s+(.+?)\s+\+\s+\d+\s*$"


def parse_backtrace(stack: Column, app_image: str) -> Column:
    """Frames of the lines that parse, the first 500 in order; a null stack gives an empty list.

    ``file`` is the image, ``method`` the symbol, ``line`` is unknown and
    ``in_app`` says whether the image is the app's own executable.
    """
    lines = F.coalesce(stack, F.array().cast("array<string>"))
    parsed = F.filter(lines, lambda s: s.rlike(FRAME_LINE))
    return F.transform(
        F.slice(parsed, 1, MAX_FRAMES),
        lambda s: let(
            F.regexp_extract(s, FRAME_LINE, 1),
            lambda image: F.struct(
                image.alias("file"),
                F.lit(None).cast("int").alias("line"),
                F.regexp_extract(s, FRAME_LINE, 2).alias("method"),
                (image == F.lit(app_image)).alias("in_app"),
            ),
        ),
    )
