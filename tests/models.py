"""Plain Python models of the request checks and stock postings, used to
check the Spark jobs row by row on real feeds."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

INT_MAX = 2**31 - 1
BIGINT_MAX = 2**63 - 1
NUMBER = re.compile(r"[+-]?(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?", re.ASCII)
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def unsigned(text, limit=BIGINT_MAX):
    if text is None:
        return None
    t = text.strip()
    if not t or not all(c.isdecimal() for c in t):
        return None
    value = int(t)
    return value if value <= limit else None


def signed(text, limit=INT_MAX):
    if text is None:
        return None
    t = text.strip()
    negative = t.startswith("-")
    body = t[1:] if negative else t
    if not body or not all(c.isdecimal() for c in body):
        return None
    value = -int(body) if negative else int(body)
    return value if -limit - 1 <= value <= limit else None


def ymd(text):
    if text is None:
        return None
    m = DATE.fullmatch(text.strip())
    if not m:
        return None
    try:
        return dt.date(*(int(g) for g in m.groups()))
    except ValueError:
        return None


def amount(text):
    if text is None:
        return None
    t = text.strip()
    t = "".join(str(int(c)) if c.isdecimal() else c for c in t)
    if not NUMBER.fullmatch(t):
        return None
    try:
        value = Decimal(t.replace("_", "")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 10 else None


def round_half_away(x: Decimal) -> int:
    return int(x.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def normalize(status):
    if status is None:
        return None
    key = status.strip().lower()
    return {"pending": "Pending", "in progress": "In Progress", "completed": "Completed"}.get(key, status)
