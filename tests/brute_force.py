"""Plain-Python versions of the visit rules, used to check the Spark jobs.

They run on collected test rows only, one message at a time, with the
standard library's XML parser: a second, independent reading of each rule.
"""

from __future__ import annotations

import unicodedata
import xml.etree.ElementTree as ET


def java_int(text: str | None) -> int:
    """Integer.parseInt semantics: sign plus decimal digits (any script, below U+10000), 32 bits."""
    if text is None or text == "":
        return -1
    body = text[1:] if text[0] in "+-" else text
    if body == "" or not all(unicodedata.category(c) == "Nd" for c in body):
        return -1
    if max(body) > "\uffff":
        return -1
    value = int("".join(str(unicodedata.digit(c)) for c in body))
    if text[0] == "-":
        value = -value
    return value if -(2**31) <= value < 2**31 else -1


def _first(root: ET.Element, tag: str) -> ET.Element | None:
    for child in root:
        if child.tag == tag:
            return child
    return None


def _text(elem: ET.Element | None) -> str | None:
    if elem is None:
        return None
    return "".join(elem.itertext())


def parse_visit(value: str | None) -> dict | None:
    """The visit record of one message, or None when it is null or malformed."""
    if value is None:
        return None
    try:
        root = ET.fromstring(value.lstrip("﻿"))
    except ET.ParseError:
        return None

    def text(tag: str) -> str:
        t = _text(_first(root, tag))
        return "" if t is None else t

    def num(tag: str) -> int:
        return java_int(_text(_first(root, tag)))

    actions = [row for details in root if details.tag == "actionDetails" for row in details if row.tag == "row"]
    full_urls = ["".join("".join(u.itertext()) for u in a if u.tag == "url") for a in actions]
    types = []
    for a in actions:
        t = _first(a, "type")
        types.append("" if t is None else _text(t))
    return {
        "visitId": text("idVisit"),
        "serverDate": text("serverDate"),
        "serverHour": num("visitServerHour"),
        "localHour": num("visitLocalHour"),
        "countryCode": text("countryCode").upper(),
        "device": text("deviceType"),
        "duration": num("visitDuration"),
        "nbUrl": len(actions),
        "urls": [u.split("?", 1)[0] for u in full_urls],
        "idSite": num("idSite"),
        "visitorId": text("visitorId"),
        "userId": text("userId"),
        "referrerType": text("referrerType"),
        "converted": num("visitConverted"),
        "actionTypes": types,
        "fullUrls": full_urls,
    }


WRAPPER_PREFIXES = ("<?xml", "<result", "</result>")


def frame_export(content: str) -> tuple[bool, list[str]]:
    """Line-by-line framing of an export file: (rejected, record texts)."""
    text = content[1:] if content.startswith("﻿") else content
    lines = text.split("\n")
    if text.endswith("\n") or text == "":
        lines = lines[:-1]
    lines = [line[:-1] if line.endswith("\r") else line for line in lines]
    lines = [line for line in lines if not line.startswith(WRAPPER_PREFIXES)]
    starts = [i for i, line in enumerate(lines) if line == "\t<row>"]
    first = starts[0] if starts else len(lines)
    if any("<row" in line for line in lines[:first]):
        return True, []
    records = []
    for k, s in enumerate(starts):
        stop = starts[k + 1] if k + 1 < len(starts) else len(lines)
        records.append("\n".join(line[1:] for line in lines[s:stop]))
    return False, records
