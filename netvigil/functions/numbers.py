"""Safe number reading: every value becomes a finite double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netvigil.functions.text import strip_ws

# A decimal number as Python's float() reads it, without the inf/nan words:
# optional sign, digits with single underscores between them, optional
# fraction and exponent.
_DIGITS = r"\d+(?:_\d+)*"
DECIMAL_PATTERN = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
INTEGER_PATTERN = r"^[+-]?\d(_?\d)*$"


def trimmed_decimal(s: Column) -> Column:
    """Decimal text without white space around it as a double; null for anything else (may be infinite)."""
    return F.when(s.rlike(DECIMAL_PATTERN), F.replace(s, F.lit("_"), F.lit("")).try_cast("double"))


def parse_decimal(c: Column) -> Column:
    """Decimal text, trimmed first, as a double; null for anything else (may be infinite)."""
    return trimmed_decimal(strip_ws(c))


def finite_or_zero(d: Column) -> Column:
    """Replace null, NaN and infinities by 0.0."""
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(0.0)).otherwise(d)


def to_finite_double(c: Column) -> Column:
    """Read text as a finite number: JSON true/false as 1/0, anything unreadable as 0.0."""
    return (
        F.when(c == F.lit("true"), F.lit(1.0))
        .when(c == F.lit("false"), F.lit(0.0))
        .otherwise(finite_or_zero(parse_decimal(c)))
    )


def to_port(c: Column) -> Column:
    """A port as the number truncated toward zero; null when unreadable or non-finite."""
    d = parse_decimal(c)
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(ok, F.when(d < 0, F.ceil(d)).otherwise(F.floor(d)).try_cast("int"))


def float32(c: Column) -> Column:
    """Round a double to the nearest single-precision value (overflow gives infinity)."""
    return c.cast("float")


def finite_numbers(texts: Column) -> Column:
    """An array of texts as finite doubles, each text trimmed and parsed once.

    Not for rows that are then filtered by one of the numbers: Spark would move
    the filter below and read the whole array again for each number it names.
    """
    return F.transform(F.transform(F.transform(texts, strip_ws), trimmed_decimal), finite_or_zero)


def finite_number_columns(df, names: list[str], keep: list[str], booleans: bool = False):
    """Replace text columns ``names`` by finite doubles, in three narrow projections.

    With ``booleans`` the text is that of JSON values, where true and false read
    as 1 and 0; in a CSV file they are words like any other.

    Trimming, decimal parsing and the finite check are separate projections so
    each stage stays small enough for whole-stage code generation.
    """
    from pyspark.sql import functions as F

    trimmed = df.select(
        *keep,
        *[F.col(n).alias(f"__raw_{n}") for n in names],
        *[strip_ws(F.col(n)).alias(f"__t_{n}") for n in names],
    )
    parsed = trimmed.select(
        *keep,
        *[F.col(f"__raw_{n}") for n in names],
        *[
            F.when(F.col(f"__t_{n}").rlike(DECIMAL_PATTERN), F.regexp_replace(F.col(f"__t_{n}"), "_", "").try_cast("double")).alias(
                f"__d_{n}"
            )
            for n in names
        ],
    )
    out = []
    for n in names:
        raw, d = F.col(f"__raw_{n}"), F.col(f"__d_{n}")
        number = finite_or_zero(d)
        out.append((F.when(raw == "true", 1.0).when(raw == "false", 0.0).otherwise(number) if booleans else number).alias(n))
    return parsed.select(*keep, *out)
