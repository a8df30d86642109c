"""Date expressions: date keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import strict_integer

# Calendar labels, January..December and Monday..Sunday (Spanish, capitalised).
MONTH_NAMES_ES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
                  "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre"]
DAY_NAMES_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def date_key_from_text(c: Column) -> Column:
    """Date key of an order-date text: every '-' removed, the rest read as an
    integer (BIGINT), else NULL.  '2024-01-05' and '20240105' give 20240105;
    '2024-1-5' gives 202415, which no calendar holds."""
    return strict_integer(F.replace(c, F.lit("-"), F.lit("")))


def date_id(d: Column) -> Column:
    """yyyymmdd integer key of a DATE."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def label_at(labels: list[str], index_from_one: Column) -> Column:
    """The label at a 1-based index from a literal list."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index_from_one)


def iso_weekday(d: Column) -> Column:
    """Weekday with Monday = 1 .. Sunday = 7 (``dayofweek`` starts on Sunday)."""
    return (F.weekday(d) + 1).cast("int")
