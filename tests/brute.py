"""Plain-Python statements of the load rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import re

_SHAPE = re.compile(r"[0-9]{2}.[0-9]{2}(?:.[0-9]{2}|.[0-9]{4})", re.S)


def parse_date(text):
    if text is None or not _SHAPE.fullmatch(text):
        return None
    day, month = int(text[0:2]), int(text[3:5])
    year = 2000 + int(text[6:8]) if len(text) == 8 else int(text[6:10])
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def pass_type(text):
    if text is None:
        return None
    for hours in ("24", "48", "72"):
        if hours in text:
            return hours
    return None


def reason(row):
    if row["card_type"] is None:
        return "short_row"
    if parse_date(row["swipe_date"]) is None:
        return "bad_swipe_date"
    if parse_date(row["card_activation"]) is None:
        return "bad_activation_date"
    if pass_type(row["card_type"]) is None:
        return "unknown_card_type"
    return None


def load(rows):
    """(swipes, rejected) from dict rows; swipes as tuples in table column order."""
    latest, rejected = {}, []
    for r in rows:
        why = reason(r)
        if why:
            rejected.append((r["line_no"], r["file_year"], why))
            continue
        swipe = (r["file_year"], r["card_id"], pass_type(r["card_type"]),
                 parse_date(r["card_activation"]), r["poi_name"], r["poi_device"],
                 parse_date(r["swipe_date"]), r["swipe_time"])
        key = (swipe[0], swipe[1], swipe[6], swipe[7])
        if key not in latest or latest[key][0] < r["line_no"]:
            latest[key] = (r["line_no"], swipe)
    return [v[1] for v in latest.values()], rejected


def split_line(line):
    """Fields of one line: quoted fields run to their closing quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(line[j])
                j += 1
            # Text between the closing quote and the comma belongs to the field.
            k = line.find(",", j + 1) if closed else n
            i = n if k < 0 else k
            fields.append("".join(buf) + line[j + 1:i])
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            break
        i += 1  # the comma
        if i == n:
            fields.append("")
            break
    return fields


NAMES = ["swipe_date", "swipe_time", "poi_name", "poi_device", "card_id",
         "card_activation", "extra_6", "extra_7", "card_type"]


def scan_lines(lines):
    """csv_scan rows (line_no, file_year, n_fields, nine fields) from (line_no, year, text)."""
    out = []
    for line_no, year, text in lines:
        if text.endswith("\r"):
            text = text[:-1]
        if text == "":
            continue
        f = split_line(text)
        named = [f[i] if i < len(f) else None for i in range(9)]
        out.append((line_no, year, len(f), *named))
    return out


def rows_from_scan(scanned, year=None):
    rows = []
    for s in scanned:
        r = dict(zip(["line_no", "file_year", "n_fields"] + NAMES, s))
        if year is not None:
            r["file_year"] = year
        rows.append(r)
    return rows
