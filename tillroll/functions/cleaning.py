"""Cleaning rules for invoice lines, as JVM-side Column expressions.

All rules stay inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money: quantities are widened to the price type so that a line amount is
# the exact, unrounded product decimal(18,4) x decimal(18,4) = decimal(37,8).
PRICE_TYPE = "decimal(18,4)"

# Normalised descriptions that mark a stock adjustment rather than a product:
# exact words, and fragments that may appear anywhere.
NON_PRODUCT_WORDS = ["manual", "check"]
NON_PRODUCT_FRAGMENTS = ["missing", "damag"]


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Trim spaces, then turn the empty string into NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def is_c_prefixed(c: Column) -> Column:
    """True when the invoice number starts with an upper-case ``C``.

    A lower-case ``c`` prefix is an ordinary invoice.  NULL stays NULL.
    """
    return c.startswith("C")


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Exact signed line amount; NULL when either side is NULL."""
    return quantity.cast(PRICE_TYPE) * unit_price


def normalize_description(c: Column) -> Column:
    """Lower-case, collapse each run outside ``a-z0-9`` to one space, trim, blank to NULL.

    Accented letters fall outside ``a-z`` and therefore act as separators.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), "[^a-z0-9]+", " ")
    return F.nullif(F.trim(spaced), F.lit(""))


def description_class(norm: Column) -> Column:
    """'Unknown', 'Non-product' or 'Product' from a normalised description."""
    non_product = norm.isin(NON_PRODUCT_WORDS)
    for fragment in NON_PRODUCT_FRAGMENTS:
        non_product = non_product | norm.contains(fragment)
    return (
        F.when(norm.isNull(), F.lit("Unknown"))
        .when(non_product, F.lit("Non-product"))
        .otherwise(F.lit("Product"))
    )
