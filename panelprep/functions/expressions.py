"""Column expressions shared by the panel and record-cleaning jobs.

Every helper returns a built-in Spark expression, so it stays inside whole-stage
code generation and Catalyst can fold, prune and push it down.  The helpers exist
where the obvious Spark spelling behaves differently from the intended meaning
(division by zero, trailing spaces, missing parts of a split).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_col(numerator).cast("double"), as_col(denominator))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator * 100 as an unrounded double; NULL on a 0 or NULL divisor."""
    return ratio(numerator, denominator) * F.lit(100.0)


def trimmed_length(s: str | Column) -> Column:
    """Number of characters, not counting trailing spaces."""
    return F.length(F.rtrim(as_col(s)))


def before_first(s: str | Column, sep: str = ",") -> Column:
    """Text before the first `sep`; NULL when `sep` does not occur."""
    s = as_col(s)
    p = F.instr(s, sep)
    return F.when(p > 0, s.substr(F.lit(1), p - 1))


def after_first(s: str | Column, sep: str = ",") -> Column:
    """Up to trimmed_length(s) characters starting right after the first `sep`.

    Leading spaces and later separators are kept.  Without a separator this is
    the whole text minus its trailing spaces.
    """
    s = as_col(s)
    p = F.instr(s, sep)
    return s.substr(p + 1, trimmed_length(s))


def part_from_right(s: str | Column, n: int, seps: str = ".,", max_parts: int = 4) -> Column:
    """The n-th part counted from the right, cutting at every character of `seps`.

    Spaces are kept.  A missing or empty part is NULL, and so is every part of a
    text with more than `max_parts` parts (pass None for no limit).
    """
    s = as_col(s)
    first, rest = seps[0], seps[1:]
    unified = s
    for ch in rest:
        unified = F.replace(unified, F.lit(ch), F.lit(first))
    parts = F.split(unified, re.escape(first), -1)
    part = F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit(""))
    if max_parts is None:
        return part
    return F.when(F.size(parts) <= max_parts, part)


def address_city(s: str | Column) -> Column:
    """Upper-cased, trimmed text after the last comma; NULL without a comma or when empty."""
    s = as_col(s)
    city = F.upper(F.trim(F.substring_index(s, ",", -1)))
    return F.when((F.instr(s, ",") > 0) & (city != F.lit("")), city)


def yes_no_flag(s: str | Column) -> Column:
    """True for Y/YES, False for N/NO (trimmed, any case), NULL for anything else."""
    v = F.upper(F.trim(as_col(s)))
    return F.when(v.isin("Y", "YES"), F.lit(True)).when(v.isin("N", "NO"), F.lit(False))


def normalized_address(s: str | Column) -> Column:
    """Upper case, no spaces before commas, white-space runs made one space, ends trimmed."""
    v = F.upper(as_col(s))
    v = F.regexp_replace(v, r" +,", ",")
    v = F.regexp_replace(v, r"\s+", " ")
    return F.trim(v)


def recode(s: str | Column, mapping: dict[str, str], ignore_case: bool = False) -> Column:
    """Replace exact matches of the mapping's keys; other values and NULL pass through."""
    s = as_col(s)
    probe = F.upper(s) if ignore_case else s
    out = None
    for old, new in mapping.items():
        cond = probe == F.lit(old.upper() if ignore_case else old)
        out = F.when(cond, F.lit(new)) if out is None else out.when(cond, F.lit(new))
    return s if out is None else out.otherwise(s)


def to_day(c: str | Column, formats: tuple[str, ...] = (), text: bool = False) -> Column:
    """Calendar day of a timestamp or date, or of text (ISO first, then each of `formats`).

    Text that matches no format gives NULL rather than an error.
    """
    c = as_col(c)
    if not formats and not text:
        return F.to_date(c)
    tries = [F.try_to_date(c.cast("string"))] + [F.try_to_date(c.cast("string"), f) for f in formats]
    return F.coalesce(*tries)
