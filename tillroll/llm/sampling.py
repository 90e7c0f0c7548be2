"""Draw bounded samples to fit models on, the same ones in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def place(key: str) -> Column:
    """A fixed place for each key, evenly spread from 0 to 1; those below a share are a sample of that share, however small."""
    return F.xxhash64(key).cast("double") / float(1 << 64) + 0.5


def excerpt(text: str, key: str, chars: int) -> Column:
    """Up to ``chars`` characters from a place in the text that depends on the key."""
    start = F.pmod(F.xxhash64(key, F.lit("start")), F.greatest(F.length(text) - chars, F.lit(1))).cast("int")
    return F.substring(text, start + 1, F.lit(chars))
