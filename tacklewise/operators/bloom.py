"""A Bloom filter built from SQL expressions, to drop rows at the scan instead of after a shuffle.

The filter is an array of 64-bit words. Each key hashes to one word and three bits within it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, expr, get

from tacklewise.session import checkpoint

KEYS_PER_WORD = 3

# 8 MB. Exceeding the capacity raises the false positive rate but never causes false negatives.
MAX_WORDS = 2**20
CAPACITY = KEYS_PER_WORD * MAX_WORDS


def build_bloom_predicate(keys: DataFrame, key_count: int | None = None) -> Column:
    """Build a predicate that matches every row of ``keys``, with few false positives.

    It applies to columns with the same names as those in ``keys``.
    """
    word_count = min(MAX_WORDS, (key_count or keys.count()) // KEYS_PER_WORD + 1)
    key_hash = f"xxhash64({', '.join(f'CAST({name} AS {dtype})' for name, dtype in keys.dtypes)})"
    slot = f"int(pmod(shiftright({key_hash}, 18), {word_count}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12)
    )

    zero_words = keys.sparkSession.range(word_count, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    words = (
        keys.selectExpr(f"{slot} AS slot", f"{bitmask} AS word")
        .union(zero_words)
        .groupBy("slot")
        .agg(bit_or("word").alias("word"))
        .selectExpr("sort_array(collect_list(struct(slot, word))).word AS words")
    )
    word = get(checkpoint(words).scalar(), expr(slot))
    return bitwise_not(word).bitwiseAND(expr(bitmask)) == 0
