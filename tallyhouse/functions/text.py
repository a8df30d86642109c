"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ELLIPSIS = "…"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind (tabs included).

    ``trim`` only removes ASCII spaces, so a Unicode-aware regex is used.
    """
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def or_empty(c: Column) -> Column:
    """NULL text becomes the empty string."""
    return F.coalesce(c, F.lit(""))


def display_cell(c: Column, width: int = 36, keep: int = 34) -> Column:
    """Shorten a text cell for display: NULL becomes '' and text longer than
    ``width`` code points becomes its first ``keep`` code points plus an ellipsis."""
    return (F.when(c.isNull(), F.lit(""))
            .when(F.char_length(c) > width, F.concat(F.substring(c, 1, keep), F.lit(ELLIPSIS)))
            .otherwise(c))


def normalised_comment(c: Column) -> Column:
    """Comment text with case and surrounding white space removed, for models."""
    return F.lower(strip_unicode(c))
