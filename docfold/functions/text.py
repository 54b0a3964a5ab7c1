"""Text helpers: status normalisation, joining optional parts, fixed-width digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfold.functions.columns import as_col

# The scan statuses a carrier reports, in their normalised spelling.
KNOWN_STATUSES = (
    "IN_TRANSIT",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
    "RETURN_IN_TRANSIT",
    "RETURN_DELIVERED",
    "FORWARD_IN_TRANSIT",
    "FORWARD_DELIVERED",
    "UNDELIVERABLE",
    "HELD_AT_FACILITY",
    "MISSENT",
)

# Normalised statuses that end a piece's journey.
FINAL_DELIVERY_STATUSES = ("DELIVERED", "RETURN_DELIVERED", "FORWARD_DELIVERED")


def normalize_status(c) -> Column:
    """Free-text status to its canonical form: trim blanks, upper-case, spaces to ``_``."""
    return F.replace(F.upper(F.trim(as_col(c))), F.lit(" "), F.lit("_"))


def join_present(sep: str, *parts) -> Column:
    """Join the non-NULL parts with ``sep``; an empty string still counts as a part.

    This is ``CONCAT`` with NULL treated as absent; all-NULL gives ``''``.
    """
    return F.concat_ws(sep, *[as_col(p) for p in parts])


def concat_strict(*parts) -> Column:
    """String ``+``: NULL if any part is NULL."""
    return F.concat(*[as_col(p) for p in parts])


def zero_pad(c, width: int) -> Column:
    """The last ``width`` characters of zeros followed by the value.

    On overflow this keeps the trailing digits, unlike ``lpad`` which keeps the
    leading ones.
    """
    return F.right(F.concat(F.lit("0" * width), as_col(c).cast("string")), F.lit(width))


def char_length(c) -> Column:
    """Length in Unicode code points."""
    return F.char_length(as_col(c))
