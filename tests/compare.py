"""Row comparison helpers: exact for keys and money, close for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalize(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_equal(a, b, places: int = 6) -> tuple[bool, str]:
    na = sorted((tuple(normalize(x, places) for x in r) for r in a), key=repr)
    nb = sorted((tuple(normalize(x, places) for x in r) for r in b), key=repr)
    if na == nb:
        return True, ""
    sa, sb = set(na), set(nb)
    return False, f"{len(na)} vs {len(nb)} rows; only left {list(sa - sb)[:3]}; only right {list(sb - sa)[:3]}"
