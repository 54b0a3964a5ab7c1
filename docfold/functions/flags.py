"""Integer bit flags as booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfold.functions.columns import as_col


def flag_is_set(c) -> Column:
    """True only when the flag equals 1; 0, 2 and NULL all give false, never NULL.

    A plain cast to boolean would turn 2 into true and keep NULL.
    """
    return F.coalesce(as_col(c) == 1, F.lit(False))
