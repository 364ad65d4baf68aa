"""Filter out rows that cannot match before a shuffle join.

A key set too large to broadcast can still fit in a bitmap of its hashes. A row whose bit is unset has no match and can
skip the shuffle. The regular join then eliminates false positives, so the filter never changes the result.
Spark's built-in runtime filters apply only to inner and semi joins against a small table with a selective predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    conv,
    lit,
    pmod,
    xxhash64,
)

from brandwise.functions.numbers import floor_div
from brandwise.session import BROADCAST_BYTES, BROADCAST_ROWS

# Size of one bitmap produced by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES
# Gives a false positive rate of about 3%.
_BITS_PER_KEY = 32


class BitmapFilter:
    """A hash bitmap built from ``count`` rows of mostly distinct keys, capped at the broadcast limits.

    If the limits allow one bit per key or less, most rows would pass, and ``is_selective`` is false.
    """

    def __init__(self, keys: DataFrame, count: int) -> None:
        spark = keys.sparkSession
        max_pages = min(
            BROADCAST_ROWS.of(spark), BROADCAST_BYTES.of(spark) // _PAGE_BYTES
        )
        self._keys = keys
        self._bits = _PAGE_BITS * min(
            max_pages, count * _BITS_PER_KEY // _PAGE_BITS + 1
        )
        self.is_selective = count < self._bits

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key plus any false positives, or all rows if the filter is not selective."""
        return self._probe(df, "left_semi") if self.is_selective else df

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`passed` filters out."""
        return (
            self._probe(df, "left_anti") if self.is_selective else df.where(lit(False))
        )

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        # Repartition by page first; otherwise every task would shuffle a partial bitmap for every page.
        bit_positions = (
            self._keys.select(*self._page_and_bit(self._keys))
            .toDF("page", "bit")
            .repartition("page")
        )
        pages = bit_positions.groupBy("page").agg(
            bitmap_construct_agg("bit").alias("bits")
        )
        page, bit = self._page_and_bit(df)
        byte = conv(
            F.hex(pages["bits"].substr(floor_div(bit, 8).cast("int") + 1, lit(1))),
            16,
            10,
        ).cast("int")
        return df.join(
            broadcast(pages),
            (page == pages["page"]) & (bit_get(byte, bit % 8) == 1),
            how,
        )

    def _page_and_bit(self, df: DataFrame) -> tuple[Column, Column]:
        # Cast to the key schema, because equal numbers of different widths hash differently.
        key_columns = [
            df[field.name].try_cast(field.dataType) for field in self._keys.schema
        ]
        bit_index = pmod(xxhash64(*key_columns), lit(self._bits))
        return floor_div(bit_index, _PAGE_BITS), (bit_index % _PAGE_BITS).cast("int")
