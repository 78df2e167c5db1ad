"""Plain-Python statements of the page extraction rules, one page at a time.

Slow and simple on purpose: used only by tests, to check the Spark jobs row by
row on real pages.  Text comes from the standard library's HTML tokenizer and
fields from Python's ``re``; nothing is shared with the library's code.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser


def decode(body: bytes) -> str:
    try:
        text = body.decode("utf-8")
        return text[1:] if text.startswith("﻿") else text
    except UnicodeDecodeError:
        out = []
        for b in body:
            try:
                out.append(bytes([b]).decode("cp1252"))
            except UnicodeDecodeError:
                out.append(chr(b))
        return "".join(out)


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1
        self.parts.append(" ")

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def page_text(html: str) -> str:
    p = _Text()
    p.feed(html)
    p.close()
    return " ".join("".join(p.parts).split())


MARK = re.compile(r"Train No:\s*([0-9]+)", re.I)
CLOCK = re.compile(r"[0-9]{2}:[0-9]{2}:[0-9]{2}")
TYPES = ["EXPRESS TRAIN", "LOCAL TRAINS", "INTERCITY", "MIXED", "COMMUTER", "SPECIAL"]
PHRASES = ["Monday to Friday", "Saturday and Sunday", "Monday to Saturday", "Monday to Sunday",
           "Public Holidays", "Weekends", "Weekdays", "Saturday", "Sunday", "Daily", "Mon-Fri"]
ROW_FIELDS = ["your_station", "start_arrival_time", "start_departure_time", "dest_station", "dest_time",
              "end_station_name_row", "end_arrival_time", "rest", "train_type", "frequency", "train_name"]


def fares(text: str, earlier: bool = False) -> dict:
    """Fares and distance of a page; ``earlier`` rules know no thousands separators and search all of the text."""
    number = r"[0-9]+(?:\.[0-9]+)?" if earlier else r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?"

    def first(before: str, after: str, where: str):
        found = re.search(rf"{before}({number}){after}", where, re.I | re.A)
        return float(found[1].replace(",", "")) if found else None

    _, heading, prices = text.partition("Ticket Prices")
    where = text if earlier and heading else prices
    out = {f"price_{k}_rs": first(rf"{k} Class\s+", "", where) for k in ("1st", "2nd", "3rd")}
    return out | {"total_distance_km": first(r"Total Distance:\s*", r"\s*km", text)}


def timetable_row(head: str, earlier: bool):
    """The first four clock times of ``head`` with station names before the first, third and fourth, and text after."""
    letters, least = (r"A-Za-z \-()'/&.", 1) if earlier else (r"A-Za-z0-9 \-()'/&.", 0)
    name = re.compile(rf"[A-Za-z][{letters}]{{{least},}}$")
    words = head.split(" ")
    times = [i for i, w in enumerate(words) if CLOCK.fullmatch(w)]
    for a, b, c, d in zip(times, times[1:], times[2:], times[3:]):
        start = name.search(" ".join(words[:a]))
        second, third, rest = (" ".join(words[x + 1:y]) for x, y in ((b, c), (c, d), (d, len(words))))
        if b == a + 1 and start and name.match(second) and name.match(third) and rest:
            return [start[0], words[a], words[b], second, words[c], third, words[d], rest.strip() or None]
    return None


def after_row(rest: str) -> dict:
    """Type, running days and name of a train from the text behind its timetable row."""
    places = [(rest.upper().find(t), t) for t in TYPES if t in rest.upper()]
    out = {"train_type": None}
    if places:
        at, kind = min(places)
        out["train_type"] = rest[at:at + len(kind)]
    plain = " ".join(re.sub("|".join(TYPES), "", rest, flags=re.I).split())
    out["frequency"] = next(filter(lambda p: plain.casefold().startswith(p.casefold()), PHRASES), None)
    name = plain[len(out["frequency"] or ""):].strip()
    while name.endswith((" ", "-")):
        name = name[:-1]
    return out | {"train_name": name or None}


def terminus(tail: str) -> tuple:
    """Name and time in the first 'Train ends at <name> at <time>' of a train's tail."""
    for begin in re.finditer(r"Train ends at ", tail, re.I):
        words = tail[begin.end():].split(" ")
        for i in range(1, len(words) - 1):
            name = " ".join(words[:i])
            if words[i].lower() == "at" and CLOCK.match(words[i + 1]) and re.fullmatch(r"[A-Za-z \-()/&.]+", name):
                return name, words[i + 1][:8]
    return None, None


def classes(tail: str):
    """What stands between 'Available Classes:' and the next 'Train ends at'."""
    begin = re.search(r"Available Classes:\s*", tail, re.I)
    end = begin and re.search(r" Train ends at", tail[begin.end() + 1:], re.I)
    return tail[begin.end():begin.end() + 1 + end.start()].strip().replace(" ,", ",") if end else None


def routes(text: str, start_name, earlier: bool = False) -> list[dict]:
    """One dict per train marker of a page; ``earlier`` rules read fixed windows, whatever other trains they hold."""
    marks = [(m.start(), m.end(), m[1]) for m in MARK.finditer(text)]
    rows = []
    for i, (start, end, number) in enumerate(marks):
        low = 0 if earlier or not i else marks[i - 1][1]
        high = len(text) if earlier or i + 1 == len(marks) else marks[i + 1][0]
        head, tail = text[max(low, start - 1200):start], text[end:min(high, end + 600)]
        row = dict.fromkeys(ROW_FIELDS) | {"train_pos": i, "train_no": number, "available_classes": classes(tail)}
        row["train_ends_at"], row["train_ends_time"] = terminus(tail)
        found = timetable_row(head, earlier)
        if found:
            row.update(zip(ROW_FIELDS, found))
            ours = " ".join((start_name or "").split()).lower()
            if not earlier and ours and found[0].lower().endswith(ours):
                row["your_station"] = start_name
            row.update(after_row(row["rest"]) if row["rest"] else {})
        rows.append(row)
    return rows
