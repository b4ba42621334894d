"""Reading JSON objects strictly.

Spark's JSON reader stops after the first value and ignores what follows, so
``{"a": 1} and more`` would pass as an object. Here the text becomes a field of
a larger object, whose last field is only found if the text was one whole value.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def read_object(text: Column, fields: str) -> Column:
    """A struct ``object`` (``fields`` in DDL) and ``whole``; see ``is_object``."""
    wrapped = F.concat(F.lit('{"object":'), text, F.lit(',"whole":0}'))
    return F.from_json(wrapped, f"object STRUCT<{fields}>, whole INT")


def is_object(read: Column) -> Column:
    """Whether ``read_object`` found one JSON object and nothing else; never null."""
    return read["whole"].isNotNull() & read["object"].isNotNull()
