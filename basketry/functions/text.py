"""Cleaning of free-text fields: names, e-mails, genders, postal codes, hours sheets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.timefn import col_

# Zone-name fragments that mark zones not serving customers (test, click-and-collect,
# pickup-only), compared without regard to case.
NON_CUSTOMER_ZONE_MARKERS = ("test", "cnc", "pickup only", "pickuponly")


def clean_email(email) -> Column:
    """Trimmed, lower-cased e-mail; null when null or without an at sign."""
    e = F.lower(F.trim(col_(email)))
    return F.when(F.instr(e, "@") > 0, e)


def email_domain(clean) -> Column:
    """Text after the last at sign of a cleaned e-mail, else null."""
    c = col_(clean)
    return F.when(F.instr(c, "@") > 0, F.substring_index(c, "@", -1))


def clean_gender(g) -> Column:
    """'F' for f/female, 'M' for m/male in any case after trimming; anything else null."""
    v = F.lower(F.trim(col_(g)))
    return F.when(v.isin("f", "female"), F.lit("F")).when(v.isin("m", "male"), F.lit("M"))


def clean_label(c) -> Column:
    """Trimmed and lower-cased category text."""
    return F.lower(F.trim(col_(c)))


def excludes_markers(name, markers: Iterable[str] = NON_CUSTOMER_ZONE_MARKERS) -> Column:
    """True when the name contains none of the markers, ignoring case."""
    low = F.lower(col_(name))
    cond = F.lit(True)
    for m in markers:
        cond = cond & ~F.contains(low, F.lit(m.lower()))
    return cond


# Opening-hours cell such as "9a - 10p": digits, 'a', space, '-', space, digits, 'p'.
OPEN_HOURS_PATTERN = r"^(\d+)a - (\d+)p$"


def parse_open_hours(cell) -> tuple[Column, Column]:
    """(open_hour, close_hour) from a cell like '9a - 10p'; close adds 12; else nulls."""
    t = F.trim(col_(cell))
    ok = t.rlike(OPEN_HOURS_PATTERN)
    open_h = F.when(ok, F.regexp_extract(t, OPEN_HOURS_PATTERN, 1).cast("int"))
    close_h = F.when(ok, F.regexp_extract(t, OPEN_HOURS_PATTERN, 2).cast("int") + 12)
    return open_h, close_h


def normalize_zip(code) -> Column:
    """Null stays null; length <= 1 gives ''; under 5 gets one leading zero; else first 5."""
    c = col_(code)
    n = F.length(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(n <= 1, F.lit(""))
        .when(n < 5, F.concat(F.lit("0"), c))
        .otherwise(F.substring(c, 1, 5))
    )
