"""Salary text to annual GBP, as native Spark expressions.

The rules, in order:

1. LF, tab, '(' and ')' become spaces; commas are deleted; then '- ' and
   ' -' become '-', and ' /', '/ ' and '/' become '-'.
2. For each currency marker, the text is split at every occurrence and the
   pieces after the first occurrence are read. A piece is trimmed, cut at its
   first space, loses 'pa', 'PA', 'p.a.', 'per', '+', '*' and ';', has outer
   '-' stripped and each 'k'/'K' replaced by '000'. If a '-' remains, the part
   before it is the piece's amount and the part up to the next '-' is read as
   one more piece (an unmarked range end).
3. A part that is digits with at most one decimal point is an amount.
   Amounts are converted at the marker's rate and kept when
   ``lower < gbp <= upper``.
4. The salary is the mean of the kept amounts of the first marker, in
   position order, that keeps any.

Markers come from the small ``currency_markers`` table and enter the plan as
literals, of which each row looks up those that its text contains, so the
whole computation is a projection: no join, no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyscope.functions.text import occurring_sql, sql_text
from vacancyscope.operators.staging import fence
from vacancyscope.sources.tables import Marker

LOWER_GBP = 12000.0
UPPER_GBP = 500000.0

_AMOUNT_RE = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_STRIP_RE = r"(?U)^\s+|\s+$"


def clean_salary_text(text: Column) -> Column:
    t = F.translate(text, "\n\t()", "    ")
    t = F.replace(t, F.lit(","), F.lit(""))
    for old in ("- ", " -"):
        t = F.replace(t, F.lit(old), F.lit("-"))
    for old in (" /", "/ ", "/"):
        t = F.replace(t, F.lit(old), F.lit("-"))
    return t


# The per-piece rules as SQL text over a lambda variable. Backslashes are
# doubled for the SQL string literal that carries each regular expression.
_JUNK = ("pa", "PA", "p.a.", "per", "+", "*", ";")


def _token_sql(x: str) -> str:
    """Trim, cut at the first space, delete suffixes, strip dashes, expand k."""
    t = f"substring_index(regexp_replace({x}, '(?U)^\\\\s+|\\\\s+$', ''), ' ', 1)"
    for junk in _JUNK:
        t = f"replace({t}, {sql_text(junk)}, '')"
    return f"replace(replace(btrim({t}, '-'), 'k', '000'), 'K', '000')"


def _amount_sql(x: str) -> str:
    return f"CASE WHEN {x} RLIKE '^([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)$' THEN try_cast({x} AS DOUBLE) END"


def marker_amounts_sql(cleaned: str, marker: str) -> str:
    """SQL for all amounts after ``marker`` in ``cleaned`` (both SQL expressions), in reading order.

    Range ends found after a '-' follow the pieces, as they are read last.
    """
    pieces = f"slice(split({cleaned}, concat('\\\\Q', {marker}, '\\\\E'), -1), 2, 1073741824)"
    firsts = f"transform(toks, t1 -> {_amount_sql('substring_index(t1, ' + chr(39) + '-' + chr(39) + ', 1)')})"
    extras = (f"transform(filter(toks, t2 -> instr(t2, '-') > 0), "
              f"t3 -> {_amount_sql(_token_sql('split_part(t3, ' + chr(39) + '-' + chr(39) + ', 2)'))})")
    return (f"transform(array(transform({pieces}, p -> {_token_sql('p')})), "
            f"toks -> filter(concat({firsts}, {extras}), a -> a IS NOT NULL))[0]")


def found_amounts_sql(cleaned: str, markers: Sequence[Marker]) -> str:
    """SQL: (position, marker, currency, rate, amounts) for markers present in ``cleaned``, by position.

    Markers are looked up by the texts that occur, as two of them may read the same.
    """
    by_text: dict[str, list[str]] = {}
    for m in markers:
        by_text.setdefault(m.marker, []).append(
            f"named_struct('position', {m.position}, 'marker', {sql_text(m.marker)}, "
            f"'currency', {sql_text(m.currency)}, 'rate', CAST({float(m.rate)!r} AS DOUBLE))")
    of_text = "map(" + ", ".join(f"{sql_text(text)}, array({', '.join(own)})" for text, own in by_text.items()) + ")"
    return (f"transform(array_sort(flatten(transform({occurring_sql(cleaned, list(by_text))}, "
            f"text -> element_at({of_text}, text)))), "
            f"m -> named_struct('position', m.position, 'marker', m.marker, 'currency', m.currency, "
            f"'rate', m.rate, 'amounts', {marker_amounts_sql(cleaned, 'm.marker')}))")


def first_kept_sql(found: str, lower: float = LOWER_GBP, upper: float = UPPER_GBP) -> str:
    """SQL: the first marker keeping any GBP value in the bounds, with those values."""
    kept = (f"transform({found}, x -> named_struct('marker', x.marker, 'currency', x.currency, "
            f"'gbp', filter(transform(x.amounts, a -> a * x.rate), "
            f"g -> g > CAST({lower!r} AS DOUBLE) AND g <= CAST({upper!r} AS DOUBLE))))")
    return f"try_element_at(filter({kept}, k -> size(k.gbp) > 0), 1)"


def with_salary(df: DataFrame, text: str, markers: Sequence[Marker], prefix: str = "",
                lower: float = LOWER_GBP, upper: float = UPPER_GBP) -> DataFrame:
    """Add ``marker``, ``currency`` and ``salary`` (annual GBP) read from column ``text``.

    Staged so each intermediate (cleaned text, winner) is computed once per
    row and then referenced; the rules are built as SQL text in one call.
    """
    clean, res = f"_{prefix}clean", f"_{prefix}salary_struct"
    found = found_amounts_sql("c", markers)
    result = (f"transform(array(`{clean}`), c -> transform(array(CASE WHEN c IS NOT NULL THEN "
              f"{first_kept_sql(found, lower, upper)} END), w -> named_struct("
              f"'marker', w.marker, 'currency', w.currency, "
              f"'salary', aggregate(w.gbp, CAST(0 AS DOUBLE), (acc, g) -> acc + g) / size(w.gbp)))[0])[0]")
    staged = (df.withColumn(clean, clean_salary_text(F.col(text)))
              .withColumn(res, F.expr(result)))
    return fence(staged.withColumns({
        f"{prefix}marker": F.col(f"{res}.marker"),
        f"{prefix}currency": F.col(f"{res}.currency"),
        f"{prefix}salary": F.col(f"{res}.salary"),
    }).drop(clean, res))
