"""Placed-on dates whose text format varies from row to row.

The forms, tried in order, are: day + full English month name + year
('4 August 2019'); day + three-letter month ('21 Mar 2020'); ISO
'yyyy-MM-dd'; month/day/year ('03/04/2021' is 4 March); day/month/year
('13/04/2021'). A form only counts when it yields a real calendar date, so
'31 February 2020' gives null rather than an error.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancyscope.functions.text import let, strip_ws

# English month names and their numbers, built from the standard library's
# C-locale calendar so the table is not spelt out by hand.
_FULL = {calendar.month_name[i].lower(): i for i in range(1, 13)}
_ABBR = {calendar.month_abbr[i].lower(): i for i in range(1, 13)}


def _month_map(mapping: dict[str, int]) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """A date from parts, null when the parts are not a calendar date."""
    text = F.concat_ws("-", F.lpad(y.cast("string"), 4, "0"),
                       F.lpad(m.cast("string"), 2, "0"), F.lpad(d.cast("string"), 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_placed_on(date_text: Column) -> Column:
    """Parse free-text placed-on dates into DateType (null when no form fits)."""
    t = strip_ws(date_text)
    named = r"^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})$"
    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    slash = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

    name = F.lower(F.regexp_extract(t, named, 2))
    month_full = F.try_element_at(_month_map(_FULL), name)
    month_abbr = F.try_element_at(_month_map(_ABBR), name)
    nd = F.regexp_extract(t, named, 1).cast("int")
    ny = F.regexp_extract(t, named, 3).cast("int")
    by_name = F.when(t.rlike(named),
                     F.coalesce(_ymd(ny, month_full, nd), _ymd(ny, month_abbr, nd)))

    by_iso = F.when(t.rlike(iso), _ymd(F.regexp_extract(t, iso, 1).cast("int"),
                                        F.regexp_extract(t, iso, 2).cast("int"),
                                        F.regexp_extract(t, iso, 3).cast("int")))

    a = F.regexp_extract(t, slash, 1).cast("int")
    b = F.regexp_extract(t, slash, 2).cast("int")
    y = F.regexp_extract(t, slash, 3).cast("int")
    by_slash = F.when(t.rlike(slash), F.coalesce(_ymd(y, a, b), _ymd(y, b, a)))

    return F.coalesce(by_name, by_iso, by_slash)


def year_from_date_text(date_text: Column) -> Column:
    """The advert year by the slice rule.

    Trim the text; take its first four characters when it contains '-', else
    its last four; keep the slice only when it is four ASCII digits.
    """
    def piece_of(t: Column) -> Column:
        return F.when(F.instr(t, "-") > 0, F.substring(t, 1, 4)).otherwise(F.substring(t, -4, 4))

    return let(let(strip_ws(date_text), piece_of),
               lambda p: F.when(p.rlike(r"^[0-9]{4}$"), p.cast("int")))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
