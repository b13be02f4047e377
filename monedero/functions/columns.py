"""Column helpers shared by the warehouse builders and the analyses.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never start a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business span of the warehouse and the date analyses measure recency against.
BUSINESS_START = dt.date(2022, 1, 1)
BUSINESS_END = dt.date(2024, 12, 31)
AS_OF = BUSINESS_END

# Spanish month names, January first.
MONTH_NAMES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)
# Spanish day names, Monday first.
DAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")

SUCCESS = "Exitosa"


def lit_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_span(day: Column, start=BUSINESS_START, end=BUSINESS_END) -> Column:
    """True when ``day`` lies inside [start, end]; null days are outside."""
    return F.coalesce(day.between(lit_date(start), lit_date(end)), F.lit(False))


def date_key(day: Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_boundaries(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (31 Jan to 1 Feb is 1)."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def month_start(day: Column) -> Column:
    return F.trunc(day, "MM")


def label_from_list(index: Column, labels) -> Column:
    """Pick ``labels[index - 1]`` for a 1-based integer column."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), index)


def truncated_div(total: Column, count: Column) -> Column:
    """Integer division truncated toward zero; null when ``count`` is 0 or null."""
    return F.when(count != 0, (F.signum(total) * F.floor(F.abs(total) / count)).cast("long"))


def truncated_mean(col: Column) -> Column:
    """Mean of an integer column truncated toward zero, as integer AVG does in SQL.

    1 and 2 give 1. Null when the column has no non-null value.
    """
    return truncated_div(F.sum(col.cast("long")), F.count(col)).cast("int")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Decimal division kept exact to Spark's decimal scale; null when dividing by 0."""
    return F.try_divide(numerator, denominator)


def spanish_number(value: Column, decimals: int) -> Column:
    """Format as Spanish-style text: '.' between thousands, ',' before decimals.

    Rounded half away from zero first (``format_number`` alone rounds half to even):
    1234567.125 with 2 decimals gives '1.234.567,13'.
    """
    rounded = F.round(value, decimals)
    return F.translate(F.format_number(rounded, decimals), ",.", ".,")


def full_name(first: Column, last: Column) -> Column:
    """first + ' ' + last with a missing part read as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def clamp_score(score: Column, low: int = 300, high: int = 950) -> Column:
    """Score limited to [low, high]; a missing score stays missing."""
    return F.when(score.isNotNull(), F.least(F.greatest(score, F.lit(low)), F.lit(high))).cast("smallint")


def risk_level(score: Column) -> Column:
    """Risk band of a (clamped) credit score; null score gives null."""
    return (
        F.when(score >= 750, "Bajo")
        .when(score >= 600, "Medio")
        .when(score >= 450, "Alto")
        .when(score.isNotNull(), "Muy Alto")
    )


def age_years(birth: Column, as_of=AS_OF) -> Column:
    """Whole years as floor(days / 365)."""
    return F.floor(F.datediff(lit_date(as_of), birth) / 365).cast("int")


def arrears_stage(dpd: Column) -> Column:
    """Arrears stage of a days-past-due value."""
    return (
        F.when(dpd.between(0, 30), "Etapa Temprana")
        .when(dpd.between(31, 60), "Etapa Media")
        .when(dpd.between(61, 90), "Tardia")
        .otherwise("Morosidad Grave o Impago")
    )


def dpd_trend(dpd: Column, prev: Column, prev2: Column) -> Column:
    """Escalation label from the latest and the two previous days-past-due values."""
    return (
        F.when((dpd > prev) & (prev > prev2), "DPD Empeoro")
        .when((dpd < prev) & (prev > prev2), "DPD Decrecio")
        .when((dpd > prev) & (prev < prev2), "DPD Volatil")
        .when((dpd > prev) & (prev == prev2), "DPD Primer aumento")
        .otherwise("DPD Sin Crecimiento")
    )


def trend_position(total: Column, frame_sum: Column, frame_rows: Column) -> Column:
    """Position of a value against the mean of its frame, compared exactly.

    ``total * rows`` against the frame sum avoids deciding ties in floating point.
    """
    scaled = total * frame_rows
    return (
        F.when(scaled > frame_sum, "Por encima de tendencia")
        .when(scaled < frame_sum, "Por debajo de tendencia")
        .otherwise("En linea con tendencia")
    )


def rfm_tier(r: Column, f: Column, m: Column) -> Column:
    return (
        F.when((r == 1) & (f == 1) & (m == 1), "GOLDEN")
        .when((r <= 2) & (f <= 2) & (m <= 2), "SILVER")
        .otherwise("BRONZE")
    )
