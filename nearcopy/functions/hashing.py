"""Bit-exact hash functions as Spark Column expressions.

Every hash here is built from built-in functions, so it runs inside the JVM under
whole-stage code generation and is safe under ANSI mode (no arithmetic overflow
is ever raised; 64-bit wraparound is done by hand with 32-bit halves).

* ``crc32_int``   - the standard CRC-32 (zip/PNG) of UTF-8 bytes, read as a signed int.
* ``shingle_hash`` - CRC-32 of words joined with ``;``.
* ``band_bucket``  - CRC-32 of the text ``List(band, v1, v2, ...)``.
* ``minhash_value`` - ``int32(wrap64(a*x + b) rem 4294967311)``, remainder with the
  sign of the dividend.
* ``hash_coefficients`` - the ``a`` and ``b`` lists, drawn from the
  ``java.util.Random`` linear congruential generator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the min-wise hash family: the smallest prime above 2**32 - 1.
PRIME = 4294967311
# Seed of the coefficient generator (the same prime).
DEFAULT_SEED = 4294967311
# Separator placed between the words of a shingle before hashing.
SHINGLE_SEPARATOR = ";"

# Constants of the java.util.Random linear congruential generator.
_LCG_MULTIPLIER = 0x5DEECE66D
_LCG_INCREMENT = 0xB
_LCG_MASK = (1 << 48) - 1
_LOW32 = 0xFFFFFFFF


def int32(col: Column) -> Column:
    """Low 32 bits of a bigint column, read as a signed int (no overflow error)."""
    return F.shiftright(F.shiftleft(col.cast("long"), 32), 32).cast("int")


def crc32_int(text: Column) -> Column:
    """Signed 32-bit CRC-32 of the UTF-8 bytes of a string column."""
    return int32(F.crc32(text.cast("binary")))


def shingle_hash(words: Column) -> Column:
    """Hash of a run of words: CRC-32 of the words joined with ``;``."""
    return crc32_int(F.array_join(words, SHINGLE_SEPARATOR))


def band_text(band: Column | int, values: Column) -> Column:
    """The text ``List(band, v1, v2, ...)`` that a band of signature values hashes to."""
    band_col = F.lit(band) if isinstance(band, int) else band
    numbers = F.concat(F.array(band_col.cast("int")), values)
    return F.concat(
        F.lit("List("),
        F.array_join(F.transform(numbers, lambda v: v.cast("string")), ", "),
        F.lit(")"),
    )


def band_bucket(band: Column | int, values: Column) -> Column:
    """Bucket of one LSH band: signed CRC-32 of ``List(band, v1, ...)``."""
    return crc32_int(band_text(band, values))


def band_bucket_unrolled(band: int, values: Sequence[Column]) -> Column:
    """``band_bucket`` for a band whose values are given as separate columns.

    Spelling the values out avoids a higher-order function, so the whole
    expression is compiled by whole-stage code generation.
    """
    parts = [F.lit(str(band))] + [v.cast("string") for v in values]
    return crc32_int(F.concat(F.lit("List("), F.concat_ws(", ", *parts), F.lit(")")))


class JavaRandom:
    """The documented ``java.util.Random`` generator, for reproducible coefficients."""

    def __init__(self, seed: int) -> None:
        self._state = (seed ^ _LCG_MULTIPLIER) & _LCG_MASK

    def _next32(self) -> int:
        self._state = (self._state * _LCG_MULTIPLIER + _LCG_INCREMENT) & _LCG_MASK
        value = self._state >> 16
        return value - (1 << 32) if value >= 1 << 31 else value

    def next_long(self) -> int:
        high = self._next32()
        low = self._next32()
        value = ((high << 32) + low) & ((1 << 64) - 1)
        return value - (1 << 64) if value >= 1 << 63 else value


def _distinct_draw(rng: JavaRandom, count: int) -> list[int]:
    """Draw ``count`` longs; if any value repeats, draw the whole list again."""
    while True:
        values = [rng.next_long() for _ in range(count)]
        if len(set(values)) == count:
            return values


def hash_coefficients(num_hashes: int, seed: int = DEFAULT_SEED) -> tuple[list[int], list[int]]:
    """The ``a`` and ``b`` coefficient lists for a family of ``num_hashes`` functions.

    ``a`` is drawn first and ``b`` continues from the same generator, so changing
    ``num_hashes`` changes every function; a longer family is never a prefix of
    a shorter one.
    """
    if num_hashes < 1:
        raise ValueError("num_hashes must be at least 1")
    rng = JavaRandom(seed)
    a = _distinct_draw(rng, num_hashes)
    b = _distinct_draw(rng, num_hashes)
    return a, b


def _split64(value: int) -> tuple[int, int]:
    """Split a signed 64-bit value into a signed high half and an unsigned low half."""
    return value >> 32, value & _LOW32


def minhash_value(x: Column, a: int, b: int) -> Column:
    """``int32(wrap64(a*x + b) rem PRIME)`` for an int column ``x``.

    The product is formed from 32-bit halves so that no intermediate leaves the
    signed 64-bit range, which keeps the expression legal under ANSI mode.
    """
    a_hi, a_lo = _split64(a)
    b_hi, b_lo = _split64(b)
    x64 = x.cast("long")
    low = x64 * F.lit(a_lo).cast("long") + F.lit(b_lo).cast("long")
    high = x64 * F.lit(a_hi).cast("long") + F.lit(b_hi).cast("long") + F.shiftright(low, 32)
    wrapped = F.shiftleft(high, 32).bitwiseOR(low.bitwiseAND(F.lit(_LOW32).cast("long")))
    return int32(wrapped % F.lit(PRIME).cast("long"))


def minhash_family(num_hashes: int, seed: int = DEFAULT_SEED):
    """The built-in hash family as a list of ``Column -> Column`` callables."""
    a, b = hash_coefficients(num_hashes, seed)
    return [lambda x, a_j=a_j, b_j=b_j: minhash_value(x, a_j, b_j) for a_j, b_j in zip(a, b)]


def floor5(value: Column) -> Column:
    """``floor(v * 100000) / 100000`` in doubles."""
    return F.floor(value * F.lit(100000.0)).cast("double") / F.lit(100000.0)


def score_text(value: Column) -> Column:
    """A score floored to five decimals and printed with exactly five decimals."""
    return F.format_string("%.5f", floor5(value))
