"""Text-to-number parsers for scraped catalogue cells, as Spark column expressions.

All parsing runs JVM-side inside whole-stage code generation; no value goes through
Python. "Read a number" accepts optional white space, an optional sign, and digits with
at most one dot and at least one digit, then optional white space; any other text gives
null (never an error, also under ANSI mode). Two rule sets exist for several fields:
recipe A and recipe B, which differ on purpose (A loses decimals in weights and fails
on thousands separators in battery text; B does not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match Unicode white space such as the no-break space.
NUMBER_FORM = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

WHITE_SPACE = r"(?U)\s"

# Currency codes that recipe A deletes from price text.
PRICE_CODES = ["PKR", "INR", "CNY", "USD", "AED"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_number(col: Column | str) -> Column:
    """Text holding exactly one decimal number, as a double; otherwise null."""
    # Text without a number gives "", which is no double. Naming the text only once matters:
    # these parsers nest, and each further mention would run all below it again.
    return F.regexp_extract(_c(col), NUMBER_FORM, 1).try_cast("double")


def delete_all(col: Column | str, *texts: str) -> Column:
    """Delete every occurrence of each text, in the given order."""
    out = _c(col)
    for text in texts:
        out = F.replace(out, F.lit(text), F.lit(""))
    return out


def delete_matches(col: Column | str, pattern: str) -> Column:
    return F.regexp_replace(_c(col), pattern, "")


def first_match(col: Column | str, pattern: str) -> Column:
    """The first match of ``pattern``, or empty text when nothing matches."""
    return F.regexp_extract(_c(col), pattern, 0)


def weight_a(col: Column | str) -> Column:
    """Keep ASCII digits and dots, then the first run of digits (174.5g gives 174)."""
    return to_number(first_match(delete_matches(col, r"[^0-9.]"), "[0-9]+"))


def weight_b(col: Column | str) -> Column:
    """Delete every letter g, then read a number (174.5g gives 174.5)."""
    return to_number(delete_all(col, "g"))


def ram_gb(col: Column | str) -> Column:
    """Delete GB, g, commas and white space, then read a number (8GB / 16GB gives null)."""
    return to_number(delete_matches(delete_all(col, "GB", "g", ","), WHITE_SPACE))


def screen_a(col: Column | str) -> Column:
    """Delete 'inches', quotes and white space, then read a number."""
    return to_number(delete_matches(delete_all(col, "inches", "\"", "'"), WHITE_SPACE))


def screen_b(col: Column | str) -> Column:
    """Delete ' inches' (with its leading space), then read a number."""
    return to_number(delete_all(col, " inches"))


def battery_a(col: Column | str) -> Column:
    """Delete 'mAh' and white space, take the first digits[,digits] run, then read a
    number, so a thousands comma gives null (3,600mAh gives null)."""
    return to_number(first_match(delete_matches(delete_all(col, "mAh"), WHITE_SPACE), "[0-9]+,?[0-9]*"))


def battery_b(col: Column | str) -> Column:
    """Delete 'mAh' and commas, then read a number (3,600mAh gives 3600)."""
    return to_number(delete_all(col, "mAh", ","))


def price_a(col: Column | str) -> Column:
    """Delete the currency codes, commas and spaces, then read a number ($799 gives null)."""
    return to_number(delete_all(col, *PRICE_CODES, ",", " "))


def price_b(col: Column | str) -> Column:
    """Keep only ASCII digits and dots, then read a number (Rs. 500 gives 0.5)."""
    return to_number(delete_matches(col, r"[^0-9.]"))


def first_number(col: Column | str) -> Column:
    """The first run of ASCII digits as a whole number (10.8MP gives 10), else null."""
    return first_match(col, "[0-9]+").try_cast("bigint")
