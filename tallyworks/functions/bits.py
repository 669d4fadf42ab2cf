"""Column expressions for representing integer sets as 64-bit bitmasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright

WORD_BITS = 64


def bitmap_word_index(position: Column) -> Column:
    """Return the index of the 64-bit bitmap word that contains the bit at `position`."""
    return shiftright(position, 6)


def bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at `position` (mod 64) set."""
    return _shift_left(1, position)


def bit_mask_from(position: Column) -> Column:
    """Return a mask with the bit at `position` (mod 64) and all higher bits set."""
    return _shift_left(-1, position)


def _shift_left(mask: int, position: Column) -> Column:
    return call_function(
        "shiftleft",
        lit(mask).cast("long"),
        position.bitwiseAND(WORD_BITS - 1).cast("int"),
    )
