"""Conformance of raw numbers to exact decimal types.

Values round half away from zero to the type's scale. A double is first
written in its shortest round-trip decimal form, so 2.345 becomes 2.35 rather
than following its binary expansion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits and at most one decimal point, nothing else.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _round_plain_text(text: Column, scale: int) -> Column:
    """Round plain decimal text half away from zero to ``scale`` places.

    Only the first ``scale + 1`` fraction digits decide the rounding, so the
    text is cut there and parsed exactly before rounding once.
    """
    sign = F.when(F.substring(text, 1, 1) == "-", F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(text, "^[+-]", "")
    int_part = F.regexp_extract(body, r"^([0-9]*)", 1)
    frac_part = F.regexp_extract(body, r"[.]([0-9]*)$", 1)
    int_part = F.when(int_part == "", F.lit("0")).otherwise(int_part)
    frac_cut = F.rpad(F.substring(frac_part, 1, scale + 1), scale + 1, "0")
    exact = F.concat(sign, int_part, F.lit("."), frac_cut).try_cast(f"decimal(38,{scale + 1})")
    return F.round(exact, scale)


def conform_text_decimal(text: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """Parse raw text as DECIMAL(precision, scale).

    Returns ``(value, issue)``: issue is 'not_a_number', 'overflow' or NULL,
    and value is NULL whenever issue is set.
    """
    is_number = text.rlike(PLAIN_NUMBER)
    rounded = _round_plain_text(text, scale)
    fitted = rounded.try_cast(f"decimal({precision},{scale})")
    issue = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(~is_number, F.lit("not_a_number"))
        .when(fitted.isNull(), F.lit("overflow"))
    )
    value = F.when(issue.isNull(), fitted)
    return value, issue


def shortest_double_text(x: Column) -> Column:
    """A double in its shortest round-trip decimal form, without exponent.

    Spark prints doubles with the JVM's shortest representation. Where that has
    an exponent, its digits are moved to their places.
    """
    return F.transform(F.array(x.cast("string")), _without_exponent)[0]


def _without_exponent(text: Column) -> Column:
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    first = F.regexp_extract(text, r"^-?([0-9])[.]", 1)
    rest = F.regexp_replace(F.regexp_extract(text, r"[.]([0-9]+)E", 1), r"^0$", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    shift = F.greatest(power, F.length(rest))
    whole = F.concat(first, F.rpad(rest, shift, "0").substr(F.lit(1), power))
    left = F.coalesce(F.nullif(rest.substr(power + 1, F.length(rest)), F.lit("")), F.lit("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, rest)
    plain = F.when(power < 0, small).otherwise(F.concat(whole, F.lit("."), left))
    return F.when(text.contains("E"), F.concat(sign, plain)).otherwise(text)


def conform_double_decimal(x: Column, precision: int, scale: int) -> tuple[Column, Column, Column]:
    """Convert a double to DECIMAL(precision, scale) from its shortest text.

    Returns ``(raw_text, value, issue)`` with the same issue codes as text.
    """
    raw = shortest_double_text(x)
    finite = ~(F.isnan(x) | x.isin(float("inf"), float("-inf")))
    text = F.when(finite, raw).otherwise(F.lit("NaN"))

    def parsed(t: Column) -> Column:
        value, issue = conform_text_decimal(t, precision, scale)
        return F.struct(value.alias("value"), issue.alias("issue"))

    # As a lambda's argument the text is worked out once, not at each place that uses it.
    found = F.transform(F.array(text), parsed)[0]
    return raw, found["value"], F.when(x.isNotNull(), found["issue"])
