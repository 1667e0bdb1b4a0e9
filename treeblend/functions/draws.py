"""Keyed uniform draws.

Every random choice is a pure function of a seed, a purpose and the row's keys:
u(purpose, keys...) = first 8 hex digits of MD5("seed:purpose:key1:key2...")
read as an unsigned integer and divided by 2^32. The draw does not depend on
partitioning, row order or reruns, so recomputed partitions agree.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(seed, purpose: str, *keys) -> Column:
    """u(purpose, keys...) in [0, 1) as a double column; keys are columns or names."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    parts = [seed_col.cast("string"), F.lit(purpose)]
    for key in keys:
        col = F.col(key) if isinstance(key, str) else key
        parts.append(col.cast("string"))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def numbers_drawn(share: float, count: int, seed, purpose: str, key: str | None) -> list[int]:
    """The numbers t of 1..count with u(purpose, key, t) < share, for use inside a task.

    The first four bytes of a digest are the number behind u, so bytes compare as draws do.
    """
    limit = math.ceil(share * TWO_POW_32)
    if limit >= TWO_POW_32:
        return list(range(1, count + 1))
    least = max(limit, 0).to_bytes(4, "big")
    begin = ":".join([str(seed), purpose, *([] if key is None else [key]), ""]).encode()
    return [t for t in range(1, count + 1) if hashlib.md5(b"%b%d" % (begin, t), usedforsecurity=False).digest() < least]
