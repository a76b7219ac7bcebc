"""JSON column functions.

Both JSON columns of the warehouse are never SQL null: a missing document is
stored as JSON ``null``.  Input that is already JSON text is not encoded a
second time.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def is_bad_json(col: Column) -> Column:
    """True for non-null text that does not parse as JSON."""
    return col.isNotNull() & F.try_parse_json(col).isNull()


def json_text(col: Column) -> Column:
    """Warehouse text form of a JSON value: the text itself, or ``'null'``.

    The text keeps its own spelling (spacing, key order, escapes), so its
    parsed value is unchanged; validity is checked by the contract.
    """
    return F.coalesce(col, F.lit("null"))


def json_document(col: Column) -> Column:
    """JSON text of the same value; SQL null becomes JSON null.

    Valid text is kept as it is, so numbers of any length and repeated keys stay
    what they were.  Unparseable text yields SQL null here and is rejected by the contract
    check.
    """
    text = F.coalesce(col, F.lit("null"))
    return F.when(F.try_parse_json(text).isNotNull(), F.trim(text))
