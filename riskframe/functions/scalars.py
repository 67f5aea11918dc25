"""Scalar column expressions: text cleaning, number parsing, ordinal maps, loan derivations."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space removed by ``clean_string``: spaces, tabs and line breaks.
OUTER_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
# A number: optional sign, digits with at most one decimal point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Loan grade letters and their ordinal values.
GRADE_ORDINALS = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7}
# Employment length texts and their ordinal values (10+ years is deliberately 15).
TENURE_ORDINALS = {"< 1 year": 0, "1 year": 1, "2 years": 2, "3 years": 3, "4 years": 4,
                   "5 years": 5, "6 years": 6, "7 years": 7, "8 years": 8, "9 years": 9,
                   "10+ years": 15}
ORDINAL_DEFAULT = -10

# Monthly free-cash-flow rate by annual income: (upper bound, inclusive?, rate).
INCOME_RATE_TIERS = ((25000.0, True, 0.97), (50000.0, False, 0.92), (100000.0, False, 0.88),
                     (200000.0, False, 0.82), (500000.0, False, 0.72))
TOP_INCOME_RATE = 0.69
ZERO_INCOME_RATE = 1.0
MISSING_INCOME_FCF = -10000.0


def clean_string(c: Column) -> Column:
    """Delete every comma, then strip outer spaces, tabs and line breaks (idempotent)."""
    return F.regexp_replace(F.regexp_replace(c, ",", ""), OUTER_SPACE, "")


def parse_number(c: Column) -> Column:
    """The number in cleaned text, or null when the text is not a plain decimal number."""
    t = clean_string(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def map_ordinal(c: Column, mapping: dict, default: int = ORDINAL_DEFAULT) -> Column:
    """Look ``c`` up in ``mapping``; values not listed, and null, give ``default``."""
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.coalesce(F.try_element_at(m, c), F.lit(default)).cast("int")


def free_cash_flow(income: Column, dti: Column) -> Column:
    """rate * income / 12 - income * dti / 1200, with the rate tiered by income."""
    rate = F.when(income == 0, F.lit(ZERO_INCOME_RATE))
    for bound, inclusive, r in INCOME_RATE_TIERS:
        rate = rate.when(income <= bound if inclusive else income < bound, F.lit(r))
    rate = rate.otherwise(F.lit(TOP_INCOME_RATE))
    fcf = rate * income / 12 - income * dti / 1200
    return F.when(income.isNull(), F.lit(MISSING_INCOME_FCF)).otherwise(fcf)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is zero or null."""
    return F.try_divide(num, den)


def years_since(c: Column, year: int, fmt: str = "MMM-yyyy") -> Column:
    """``year`` minus the year of the date text ``c``; null when it does not parse."""
    return (F.lit(year) - F.year(F.try_to_timestamp(c, F.lit(fmt)))).cast("int")


def label_bins(c: Column, edges=(3000.0, 20000.0), labels=("low", "medium", "high")) -> Column:
    """Label by half-open bins [.., e1), [e1, e2), [e2, ..); null stays null."""
    out = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        out = out.when(c < edge, F.lit(label))
    return out.otherwise(F.lit(labels[-1]))
