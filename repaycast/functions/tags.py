"""Multi-valued text fields such as pipe-delimited tag lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_values(text: Column | str, sep: str = "|") -> Column:
    """Split delimited text into its non-empty pieces, kept exactly as written.

    The separator is matched literally. Null text gives null.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(t, re.escape(sep)), "")
