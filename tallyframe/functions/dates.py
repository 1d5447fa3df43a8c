"""Date parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(text: Column | str) -> Column:
    """The date named by text of exactly the form yyyy-MM-dd (untrimmed), else null.

    Text such as ``2022-02-30``, `` 2023-04-11``, ``15.03.2022`` or ``''`` gives null,
    so an invalid value never raises under ANSI mode.
    """
    c = F.col(text) if isinstance(text, str) else text
    well_formed = (F.length(c) == 10) & c.rlike(ISO_DAY_FORM)
    return F.when(well_formed, F.try_to_date(c, "yyyy-MM-dd"))


def format_month(day: Column) -> Column:
    """yyyy-MM of a date; null stays null."""
    return F.date_format(day, "yyyy-MM")


def any_form_date(text: Column | str) -> Column:
    """The day from year 1 on that text names as yyyy-MM-dd, yyyy/MM/dd or dd.MM.yyyy, white
    space at its ends aside; else null."""
    c = F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"(?U)\A\s+|\s+\z", "")
    iso = F.regexp_replace(F.regexp_replace(c, r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3"),
                           r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")
    return F.when(iso.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))
