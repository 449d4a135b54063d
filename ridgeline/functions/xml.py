"""Shredding of XML documents held in a text column.

``from_xml`` parses each document against a fixed schema of text fields,
matching elements by local name whatever their namespace. A null or malformed
document yields a struct of nulls and never fails the job, and surrounding
spaces inside an element's text are preserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, comments and instructions, which may stand around the root. The
# possessive repeats need no stack, so any amount of them can be read.
_AROUND = r"\s*+(?:(?:<\?.*?\?>|<!--.*?-->)\s*+)*+"
# One root element and nothing else around it. The root's name must not recur inside it.
_ONE_ROOT = r"(?s)^" + _AROUND + r"<([A-Za-z_][\w:.\-]*)(?:\s[^>]*)?(?:/>|>(?>.*?</\1\s*>))" + _AROUND + "$"


MALFORMED = "_malformed"


def shred_xml(xml: Column, fields: Sequence[str]) -> Column:
    """Struct of the root's child elements ``fields`` as text (missing ones null).

    A document without a single root gives a null struct. ``MALFORMED``, if among
    the fields, holds the text of a document that breaks off.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": MALFORMED,
        "ignoreSurroundingSpaces": "false",
        "ignoreNamespace": "true",
    }
    return F.from_xml(F.when(xml.rlike(_ONE_ROOT), xml), schema, options)


def date_prefix(text: Column) -> Column:
    """The first 10 characters read as a ``yyyy-MM-dd`` date (drops a ``Z`` suffix)."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
