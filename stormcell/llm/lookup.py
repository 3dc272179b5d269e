"""Find a few rows of a large table by key without moving the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bitmap has 64 times as many bits. It is sent to every task, so its size is fixed.
MOST_WORDS = 1 << 20


def split_by_key(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may occur in ``wanted`` and those whose key does not.

    Keys are well mixed 64-bit hashes in a column of the same name in both tables. A bitmap
    of at most 8 MB marks the wanted ones. More keys than it has room for only make the
    first part larger, so a caller still joins that part exactly.
    """
    place = F.pmod(F.col(key), F.lit(64 * MOST_WORDS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    one = F.expr("CAST(1 AS BIGINT)")
    marks = (wanted.select(word.alias("_word"), F.call_function("shiftleft", one, bit).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    looked_up = rows.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    may = F.coalesce(F.call_function("shiftright", "_bits", bit).bitwiseAND(one) != 0, F.lit(False))
    return looked_up.where(may).drop("_word", "_bits"), looked_up.where(~may).drop("_word", "_bits")
