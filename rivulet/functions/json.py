"""Message payload expressions: UTF-8 JSON bytes to typed structs and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(c: str | Column = "msg_value") -> Column:
    """Message bytes as UTF-8 text (invalid sequences become U+FFFD)."""
    return _col(c).cast("string")


def json_decode(c: str | Column, schema: str) -> Column:
    """JSON text or bytes to a struct. Text that is not one JSON object, also one with something
    behind it, gives NULL fields; a field that does not fit its type (a quoted number for an int, a
    number past 32 bits) is NULL on its own, and a JSON number read into a text field keeps its digits."""
    # Read as the only element of a list: the parser would ignore what follows a bare object.
    found = F.from_json(F.concat(F.lit("["), _col(c).cast("string"), F.lit("]")), f"array<struct<{schema}>>")
    # The list is named once, in a filter, so that each text is parsed once.
    single = F.filter(F.array(found), lambda elements: F.size(elements) == 1)
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def json_fields(c: str | Column) -> Column:
    """Top-level fields of a JSON object as ``map<string,string>``; JSON null values map to NULL.
    NULL when the text is not a JSON object."""
    return F.from_json(_col(c).cast("string"), "map<string,string>")


def json_encode(*cols: Column | str) -> Column:
    """Columns to compact JSON text in the given order; NULL fields are left out."""
    return F.to_json(F.struct(*cols))
