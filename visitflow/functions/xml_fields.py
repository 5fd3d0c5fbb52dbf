"""Column expressions over a visit parsed by ``from_xml`` with ``RAW_VISIT``.

Each leaf of the raw visit is a list of texts (one per occurrence of the tag),
so "first match" is element 0 and absence is a null list.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text must be an optional sign and decimal digits of any script, the
# rule of java.lang.Integer.parseInt. Surrounding spaces are not allowed.
INTEGER_TEXT = r"\A[+-]?\p{Nd}+\z"


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every non-ASCII decimal digit (Unicode category Nd) and its ASCII value.

    Only those of one UTF-16 unit: ``Integer.parseInt`` reads unit by unit and rejects the others.

    Built from the Unicode database rather than listed by hand.
    """
    src = "".join(
        chr(cp) for cp in range(0x80, 0x10000) if unicodedata.category(chr(cp)) == "Nd"
    )
    dst = "".join(str(unicodedata.digit(ch)) for ch in src)
    return src, dst


def first_text(texts: Column) -> Column:
    """Text of the first occurrence of a tag, or ``""`` when there is none."""
    return F.coalesce(F.get(texts, 0), F.lit(""))


# An element tag as from_xml renders child elements inside a text field.
ELEMENT_TAG = r"</?[A-Za-z_][^<>]*>"


def flat_text(texts: Column) -> Column:
    """First occurrence as plain text: child elements flattened to their text.

    ``from_xml`` keeps child elements of a text field as markup
    (``Smart<b>phone</b>``); reading the element's text gives ``Smartphone``.
    """
    return F.regexp_replace(first_text(texts), ELEMENT_TAG, "")


def integer_or(text: Column, fallback: int = -1) -> Column:
    """Parse ``text`` as a 32-bit int the way ``Integer.parseInt`` does.

    The whole text must be a sign and decimal digits (any script). Blanks,
    fractions, inner or surrounding spaces and values outside 32 bits give
    ``fallback``. No range check is applied on top.
    """
    src, dst = _digit_translation()
    parsed = F.when(text.rlike(INTEGER_TEXT), F.translate(text, src, dst).try_cast("int"))
    return F.coalesce(parsed, F.lit(fallback))


def epoch_seconds(text: Column) -> Column:
    """Epoch seconds written as ASCII digits, as a 64-bit number; null otherwise."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def first_action_seconds(actions: str | Column) -> Column:
    """A visit's start in epoch seconds: the smallest valid timestamp of its actions, or null."""
    return F.array_min(F.transform(actions, lambda a: epoch_seconds(a["timestamp"])))


def first_int(texts: Column, fallback: int = -1) -> Column:
    """First occurrence of a tag read with :func:`integer_or`."""
    return integer_or(F.get(texts, 0), fallback)


def action_rows(raw: Column) -> Column:
    """All action rows of a visit, over every ``actionDetails`` child, in order."""
    groups = F.coalesce(raw["actionDetails"], F.array())
    return F.flatten(F.transform(groups, lambda g: F.coalesce(g["row"], F.array())))


def action_full_url(action: Column) -> Column:
    """The action's url children concatenated (entities decoded), ``""`` if none."""
    return F.coalesce(F.array_join(action["url"], ""), F.lit(""))


def strip_query(url: Column) -> Column:
    """Cut a URL before its first ``?``; a fragment with no ``?`` before it stays."""
    return F.substring_index(url, "?", 1)


def action_urls(actions: Column) -> Column:
    """One URL per action, in document order, each cut at the first ``?``."""
    return F.transform(actions, lambda a: strip_query(action_full_url(a)))


def action_types(actions: Column) -> Column:
    """Each action's first ``type`` child, ``""`` when absent; aligned with urls."""
    return F.transform(actions, lambda a: first_text(a["type"]))
