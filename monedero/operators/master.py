"""Customer master: one standard spelling of names and places, and shared documents flagged."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from monedero.functions.joins import join_splitting_hot_keys
from monedero.operators.customers import latest_signups


def _tidy(text: str | None) -> str | None:
    """Composed Unicode with single blanks between words; None if nothing is left."""
    return " ".join(unicodedata.normalize("NFC", text).split()) or None if text is not None else None


def _tidy_name(text: str | None) -> str | None:
    """The same; a name without any lower-case letter gets capitals at the start of words only."""
    name = _tidy(text)
    if name is None or any(map(str.islower, name)):
        return name
    return " ".join(word[0].upper() + word[1:].lower() for word in name.split(" "))


# Spark has no function for Unicode normal forms.
@F.pandas_udf(StringType())
def tidy_text(texts: pd.Series) -> pd.Series:
    return texts.map(_tidy, na_action="ignore")


@F.pandas_udf(StringType())
def tidy_name(names: pd.Series) -> pd.Series:
    return names.map(_tidy_name, na_action="ignore")


def _common_spelling(customers: DataFrame, column: str) -> DataFrame:
    """Give places that differ only in case the spelling that most customers have."""
    folded = F.lower(column)
    spellings = customers.groupBy(column).count().where(F.col(column).isNotNull())
    order = Window.partitionBy(folded).orderBy(F.col("count").desc(), column)  # one row for each spelling
    first = F.first(column).over(order)
    known = spellings.select(F.col(column).alias("_own"), first.alias("_common"))
    return (
        customers.join(known, F.col(column) == F.col("_own"), "left")
        .withColumn(column, F.col("_common"))
        .drop("_own", "_common")
    )


def standardize_customers(signups: DataFrame) -> DataFrame:
    """One row per customer, from their latest signup row, with clean names and places.

    ``same_document`` counts the other customers with the same type and number of document, whatever
    its case and white space. A null or blank name or place is null.
    """
    latest = latest_signups(signups)
    document = F.concat_ws("|", *(F.upper(F.regexp_replace(name, r"(?U)\s+", "")) for name in ("doc_type", "doc_number")))
    clean = latest.select(
        "customer_id",
        *(tidy_name(name).alias(name) for name in ("first_name", "last_name")),
        *(tidy_text(name).alias(name) for name in ("district", "department")),
        document.alias("document"),
    )
    for column in ("district", "department"):
        clean = _common_spelling(clean, column)
    holders = clean.groupBy("document").agg((F.count(F.lit(1)) - 1).alias("same_document"))
    return join_splitting_hot_keys(clean, holders, ["document"]).select(
        "customer_id", "first_name", "last_name", "district", "department", "same_document"
    )
