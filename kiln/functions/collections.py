"""Map and array helpers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_get(c: Column | str, key: str, default: object = None) -> Column:
    """One map entry; a missing key (or NULL map) gives ``default``."""
    value = F.try_element_at(_col(c), F.lit(key))
    return value if default is None else F.coalesce(value, F.lit(default))


def map_total(c: Column | str, keys: Sequence[str]) -> Column:
    """Sum of the chosen map entries; a missing key counts 0, other keys are ignored."""
    total = F.lit(0)
    for key in keys:
        total = total + map_get(c, key, 0)
    return total


def split_list(c: Column | str, sep: str = ", ") -> Column:
    """Split a separated string into an array; NULL stays NULL."""
    return F.split(_col(c), re.escape(sep))
