"""Stable made-up map coordinates for an IP address.

These are NOT a geolocation: they only spread addresses over a map in a way
that is the same on every run. With h the MD5 digest of the address text read
as an unsigned 128-bit big-endian integer, latitude is (h mod 160) - 80 and
longitude is (floor(h / 160) mod 360) - 180.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only h mod (160 x 360) matters for both coordinates.
_MODULUS = 160 * 360


def _digest_mod(text: Column) -> Column:
    """MD5 of ``text`` as a 128-bit number, reduced mod 57600 without overflow.

    The 32 hex digits are folded from the left in four 32-bit chunks:
    m = (m * 2^32 + chunk) mod 57600, which stays inside a BIGINT.
    """
    hexdigest = F.md5(text)
    m = F.lit(0).cast("bigint")
    for i in range(4):
        chunk = F.conv(F.substring(hexdigest, 8 * i + 1, 8), 16, 10).cast("bigint")
        m = F.pmod(m * F.lit(1 << 32) + chunk, F.lit(_MODULUS))
    return m


def pseudo_geo(ip) -> Column:
    """struct<lat int, lon int> of made-up coordinates for ``ip``."""
    text = F.col(ip) if isinstance(ip, str) else ip
    m = _digest_mod(text)
    lat = (F.pmod(m, F.lit(160)) - F.lit(80)).cast("int")
    lon = (F.floor(m / F.lit(160)) - F.lit(180)).cast("int")
    return F.struct(lat.alias("lat"), lon.alias("lon"))
