"""A straightforward single-process reading of delivered files, used as the expected answer."""

from __future__ import annotations

import csv
import re
from decimal import Decimal, InvalidOperation

YEAR = re.compile(r"[+-]?[0-9]+")
AMOUNT = re.compile(r"[+-]?[0-9]+(\.[0-9]{1,2})?")
NEEDED = {"country": "country_or_area", "year": "year", "category": "category", "flow": "flow", "amount": "trade_usd"}


def split(text: str) -> list[str]:
    return next(csv.reader([text], delimiter=";", quotechar='"'))


def _year(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not YEAR.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def _amount(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not AMOUNT.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("1e16") else None


def parse(rows):
    """rows: (file_name, line_no, line). Returns (valid, lenient, rejected_keys)."""
    files: dict[str, list] = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    valid, lenient, rejected = [], [], []
    for f, items in files.items():
        items.sort()
        header = None
        for n, line in items:
            text = line[:-1] if line.endswith("\r") else line
            if n == 1:
                header = split(text.removeprefix("\ufeff"))
                continue
            if text == "":
                continue
            fields = split(text)
            if header is None:
                raw = dict.fromkeys(NEEDED)
            else:
                raw = {}
                for k, src in NEEDED.items():
                    i = header.index(src) if src in header else None
                    raw[k] = fields[i] if i is not None and i < len(fields) else None
            vals = {
                "country": raw["country"] or None,
                "year": _year(raw["year"]),
                "category": raw["category"] or None,
                "flow": raw["flow"] or None,
                "amount": _amount(raw["amount"]),
            }
            row = (f, n, vals["country"], vals["year"], vals["category"], vals["flow"], vals["amount"])
            lenient.append(row)
            ok = (
                header is not None
                and all(src in header for src in NEEDED.values())
                and len(fields) == len(header)
                and all(v is not None for v in vals.values())
            )
            if ok:
                valid.append(row)
            else:
                rejected.append((f, n, line))
    return valid, lenient, rejected
