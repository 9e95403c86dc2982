"""Scalar column expressions for cleaning and feature derivation.

All of them are built from Spark's own functions so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming text: every character for
# which Python's str.isspace() is true (ASCII blanks, NEL, no-break space,
# the Unicode space separators and line/paragraph separators).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Text values that mean "no value" once trimmed (case matters).
NULL_TOKENS = ["nan", "NaN", "null", "NULL", "None", "NaT", ""]

# A plain decimal number: optional sign, digits with at most one point and at
# least one digit, optional exponent (the whole text must match).
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Day-first order-date spellings accepted.
ORDER_DATE_FORMATS = ["dd-MM-yyyy", "dd/MM/yyyy", "yyyy-MM-dd"]

# Hours of the lunch and dinner peaks.
PEAK_HOURS = [12, 13, 19, 20, 21]

DELAY_THRESHOLD = 35.0
DEFAULT_SLA = 40.0


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kept_if(x: Column, test: Callable[[Column], Column]) -> Column:
    """``x`` where ``test`` holds for it, else null.

    ``x`` stands in the expression once, so it is worked out once a row, and nested
    checks grow by one step each. ``F.when`` would repeat it in the test and in the
    result, which doubles the work with every check around it.
    """
    return F.get(F.filter(F.array(x), test), F.lit(0))


def compiled_apart(c) -> Column:
    """``c`` unchanged, for projections of many columns.

    Spark fuses a projection into one method, and the JVM leaves a method uncompiled that
    grows too large. A projection with a higher-order function isn't fused: its columns
    get methods of their own, which are compiled.
    """
    return F.get(F.transform(F.array(c), lambda v: v), F.lit(0))


def strip_text(c) -> Column:
    """Remove leading and trailing white space. Most text begins and ends with a
    visible ASCII character; seeing that is cheaper than trimming."""
    c = col_(c)
    bare = (c >= "!") & (c < "\x7f") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def null_if_token(c) -> Column:
    """Map the null tokens to a real null; other text is unchanged."""
    return kept_if(col_(c), lambda v: ~v.isin(NULL_TOKENS))


def normalise_text(c) -> Column:
    """Trim, then turn null tokens into null."""
    return null_if_token(strip_text(c))


def finite_or_null(x: Column) -> Column:
    """``x`` when it is finite (NaN and ±Infinity compare false)."""
    return kept_if(x, lambda v: F.abs(v) < F.lit(float("inf")))


def plain_text_number(c) -> Column:
    """Text → double when it is a plain decimal number, else null; may be
    ±Infinity on overflow. Only text the pattern accepts is cast (a failing
    cast is costly)."""
    return kept_if(col_(c), lambda v: v.rlike(PLAIN_NUMBER)).try_cast("double")


def plain_number(c) -> Column:
    """Text → double when it is a finite plain decimal number, else null.

    ``try_cast`` alone would accept ``1d``, ``NaN`` or ``Infinity``; the
    pattern guard rejects them.
    """
    return finite_or_null(plain_text_number(c))


def in_range(x: Column, lo: float, hi: float) -> Column:
    """``x`` when ``lo < x <= hi`` else null (NaN and infinities fall out)."""
    return kept_if(x, lambda v: (v > F.lit(lo)) & (v <= F.lit(hi)))


def in_range_number(c, lo: float, hi: float) -> Column:
    """A plain decimal number within (lo, hi], else null."""
    return in_range(plain_text_number(c), lo, hi)


def parse_order_date(c) -> Column:
    """Day-first order date → timestamp_ntz at midnight, null when no format
    gives a real calendar date."""
    c = col_(c)
    day_first, slashes, year_first = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in ORDER_DATE_FORMATS]
    # The third character tells which format can fit; failing parses are costly.
    mark = F.substring(c, 3, 1)
    parsed = F.when(mark == "-", day_first).when(mark == "/", slashes).otherwise(year_first)
    return F.to_date(parsed).cast("timestamp_ntz")


def parse_hour(c) -> Column:
    """Hour of day from an order time.

    ``HH:MM[:SS]`` gives the integer before the first colon when it is 0–23;
    text without a colon is read as a number: a fraction of a day [0, 1)
    gives floor(24·f), a value in [1, 23] gives floor(f); anything else is null.
    """
    c = col_(c)
    head = F.substring_index(c, ":", 1)
    clock = kept_if(head, lambda v: v.rlike(r"^[+-]?[0-9]+$")).try_cast("long")
    clock = kept_if(clock, lambda v: (v >= 0) & (v <= 23))
    f = kept_if(plain_number(c), lambda v: (v >= 0) & (v <= 23))
    numeric = F.get(F.transform(F.array(f), lambda v: F.floor(F.when(v < 1, v * 24).otherwise(v))), F.lit(0))
    return F.when(F.instr(c, ":") > 0, clock).otherwise(numeric).cast("int")


def is_peak(hour) -> Column:
    return F.coalesce(col_(hour).isin(PEAK_HOURS), F.lit(False)).cast("int")


def is_delayed(time_min, threshold: float = DELAY_THRESHOLD) -> Column:
    return F.coalesce(col_(time_min) > F.lit(threshold), F.lit(False)).cast("int")


def delay_band(time_min, threshold: float = DELAY_THRESHOLD) -> Column:
    t = col_(time_min)
    return (F.when(t.isNull(), "unknown")
            .when(t <= 25, "on-time")
            .when(t <= threshold, "at-risk")
            .when(t <= 45, "delayed")
            .otherwise("severely-delayed"))


SLA_BANDS = ["On Target", "At Risk", "SLA Breached"]


def check_sla(sla: float) -> float:
    sla = float(sla)
    if not (9 < sla < 999):
        raise ValueError(f"SLA minutes must satisfy 9 < s < 999, got {sla}")
    return sla


def sla_band(time_min, sla: float = DEFAULT_SLA) -> Column:
    """Right-closed SLA bins (−1, s−10], (s−10, s], (s, 999]."""
    sla = check_sla(sla)
    t = col_(time_min)
    return (F.when((t > -1) & (t <= sla - 10), SLA_BANDS[0])
            .when((t > sla - 10) & (t <= sla), SLA_BANDS[1])
            .when((t > sla) & (t <= 999), SLA_BANDS[2]))


def risk_level(p) -> Column:
    p = col_(p)
    return F.when(p < 0.35, "LOW").when(p < 0.65, "MEDIUM").otherwise("HIGH")


def hotspot_color(delay_fraction) -> Column:
    r = col_(delay_fraction)
    return F.when(r < 0.35, "green").when(r < 0.6, "yellow").otherwise("red")


def hour_label(hour) -> Column:
    return F.concat(col_(hour).cast("string"), F.lit(":00"))


def as_label(c) -> Column:
    """A dimension value as text; whole numbers print without a decimal."""
    return col_(c).cast("string")


def is_json(text) -> Column:
    """Whether a text is exactly one JSON value by the strict grammar: names and texts
    in double quotes, and nothing after the value."""
    text = col_(text)
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.try_parse_json(text).isNotNull() & one, F.lit(False))


def is_json_list(text, path: str) -> Column:
    """Whether a JSON text holds a list at ``path``."""
    return F.try_variant_get(F.try_parse_json(col_(text)), path, "array<variant>").isNotNull()
