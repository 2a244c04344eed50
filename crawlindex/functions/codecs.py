"""Byte codecs of the wide-column store, as column expressions.

Integers are 4-byte big-endian two's complement, doubles 8-byte big-endian
IEEE 754, text UTF-8.  Decoding is lenient: a value of the wrong length gives
null and ill-formed UTF-8 is repaired with U+FFFD per maximal subpart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def encode_text(col: Column | str) -> Column:
    return F.encode(_c(col), "UTF-8")


def decode_text(col: Column | str) -> Column:
    """UTF-8 bytes to text, each ill-formed subpart replaced by U+FFFD."""
    return F.make_valid_utf8(_c(col).cast("string"))


def encode_int32(col: Column | str) -> Column:
    """An int as 4 big-endian two's-complement bytes."""
    unsigned = _c(col).cast("bigint").bitwiseAND(F.lit(_TWO_32 - 1))
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))


def decode_int32(col: Column | str) -> Column:
    """4 big-endian bytes to a signed int; any other length gives null."""
    v = _c(col)
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(_TWO_31), unsigned - F.lit(_TWO_32)).otherwise(
        unsigned
    )
    return F.when(F.octet_length(v) == 4, signed.cast("int"))


def encode_double(col: Column | str) -> Column:
    """A double as its 8 big-endian IEEE 754 bytes (null stays null)."""
    c = _c(col).cast("double")
    bits = F.call_function(
        "reflect", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), c
    ).cast("bigint")
    return F.when(c.isNotNull(), F.unhex(F.lpad(F.hex(bits), 16, "0")))


def decode_double(col: Column | str) -> Column:
    """8 big-endian IEEE 754 bytes to a double; any other length gives null.

    Sign, exponent and fraction are taken apart with integer arithmetic, and
    the value is rebuilt by scaling with an exact power of two.
    """
    v = _c(col)
    bits = F.conv(F.hex(v), 16, -10).cast("bigint")
    negative = bits < F.lit(0)
    exponent = F.shiftright(bits, 52).bitwiseAND(F.lit(0x7FF))
    fraction = bits.bitwiseAND(F.lit((1 << 52) - 1)).cast("double")
    magnitude = (
        F.when(exponent == 0, fraction * F.pow(F.lit(2.0), F.lit(-1074)))
        .when(
            exponent == 0x7FF,
            F.when(fraction == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))),
        )
        .otherwise(
            (F.lit(1.0) + fraction / F.lit(float(1 << 52)))
            * F.pow(F.lit(2.0), (exponent - 1023).cast("double"))
        )
    )
    value = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(F.octet_length(v) == 8, value)
