"""Column expressions for text clean-up shared by several jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Spark's trim only removes ASCII spaces).
_OUTER_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"
# A plain decimal number: optional sign, digits with at most one point.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often body reads it.

    Binding through a one-element ``transform`` keeps an expression that reads
    its input several times from re-evaluating a costly input when Catalyst
    inlines it (for example when a filter is pushed below a projection).
    """
    return F.transform(F.array(value), body)[0]


def non_empty(col: Column) -> Column:
    """``col`` with the empty string turned into null, reading ``col`` once."""
    return let(col, lambda v: F.when(v != "", v))


def non_empty_sql(sql: str) -> str:
    """SQL text for ``non_empty`` of the SQL expression ``sql``."""
    return f"transform(array({sql}), v -> CASE WHEN v != '' THEN v END)[0]"


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(col, _OUTER_WS, "")


def tidy(col: Column) -> Column:
    """Lower-case, trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(strip_ws(F.lower(col)), _INNER_WS, " ")


def collapse_ws(col: Column) -> Column:
    """Trim and collapse inner runs of white space, case kept."""
    return F.regexp_replace(strip_ws(col), _INNER_WS, " ")


def delete_lf(col: Column) -> Column:
    return F.replace(col, F.lit("\n"), F.lit(""))


def blank_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def employer(col: Column) -> Column:
    """An employer key: organisation trimmed at both ends; empty becomes null."""
    return blank_to_null(strip_ws(col))


def decimal_or_null(col: Column) -> Column:
    """Trimmed text that is a plain decimal number, as a double; else null."""
    t = strip_ws(col)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def sql_text(text: str) -> str:
    """``text`` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def texts_sql(texts: Sequence[str]) -> str:
    """``texts`` as an SQL array, each once."""
    return f"CAST(array({', '.join(map(sql_text, dict.fromkeys(texts)))}) AS array<string>)"


#: Terms up to this number are searched for one by one.
_FEW_TERMS = 32


def occurring_sql(text: str, terms: Sequence[str]) -> str:
    """SQL for the array of those ``terms`` that occur in the SQL expression ``text``, compared literally.

    Few terms are searched for one by one. Of many, it is the substrings of ``text`` that are looked
    up in a hash set, so the work depends on the text and on how many lengths terms have.
    """
    if len(terms) <= _FEW_TERMS:
        return f"filter({texts_sql(terms)}, term -> contains({text}, term))"
    lengths = ", ".join(map(str, sorted({len(term) for term in terms})))
    pieces = (f"flatten(transform(array({lengths}), n -> transform(sequence(1, greatest(length({text}) - n + 1, 1)), "
              f"i -> substring({text}, i, n))))")
    return f"array_distinct(filter({pieces}, term -> term IN ({', '.join(map(sql_text, terms))})))"
