"""Geohash cells as pure Column arithmetic (no UDF).

For ``precision`` characters, longitude and latitude are quantised to ``ceil(5p/2)`` and
``floor(5p/2)`` bits, interleaved longitude first, and every 5 bits index the geohash alphabet.
Quantising with ``floor((lon + 180) / 360 * 2^bits)`` gives the same cell as the usual
bisection.  Bits are interleaved with the classic mask-and-shift "spread" so the expression
stays small and fully inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_SPREAD_MASKS = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                 (2, 0x3333333333333333), (1, 0x5555555555555555)]


def _spread(bits: Column) -> Column:
    """Move bit i of a value below 2^32 to bit 2i."""
    x = bits
    for shift, mask in _SPREAD_MASKS:
        x = (x.bitwiseOR(F.shiftleft(x, shift))).bitwiseAND(F.lit(mask))
    return x


def quantised(lon: Column, lat: Column, precision: int = 8) -> tuple[Column, Column]:
    """Longitude and latitude cell numbers of in-range coordinates at ``precision`` characters."""
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    qlon = F.floor((lon + 180.0) / 360.0 * float(1 << lon_bits)).cast("long")
    qlat = F.floor((lat + 90.0) / 180.0 * float(1 << lat_bits)).cast("long")
    # A coordinate exactly on the upper bound quantises one step past the last cell.
    return F.least(qlon, F.lit((1 << lon_bits) - 1)), F.least(qlat, F.lit((1 << lat_bits) - 1))


def geohash_of_cells(qlon: Column, qlat: Column, precision: int = 8) -> Column:
    """Geohash text from the cell numbers given by ``quantised``.

    The bit spreading refers to its input many times, so pass plain columns here (see
    ``geo.with_geo_cell``), not long expressions.
    """
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    if lon_bits == lat_bits:
        code = F.shiftleft(_spread(qlon), 1).bitwiseOR(_spread(qlat))
    else:
        code = _spread(qlon).bitwiseOR(F.shiftleft(_spread(qlat), 1))
    chars = []
    for i in range(precision):
        index = F.shiftright(code, total - 5 * (i + 1)).bitwiseAND(F.lit(31))
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), index + 1, 1))
    return F.concat(*chars)


def geohash(lon: Column, lat: Column, precision: int = 8) -> Column:
    """Geohash text of ``precision`` characters (1-12) for in-range coordinates."""
    qlon, qlat = quantised(lon, lat, precision)
    return geohash_of_cells(qlon, qlat, precision)
