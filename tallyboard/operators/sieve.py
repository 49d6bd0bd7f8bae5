"""Bloom filter pre-filtering, so that only the few relevant rows of a large table need to be shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from tallyboard.scratch import materialize

# Cap the broadcast filter at 2**19 64-bit words, regardless of how many digests it holds.
_WORD_NUMBER_BITS = 19
_BITS_PER_DIGEST = 4
_DIGEST = "_digest"
_WORD = "_word"
_BITS = "_bits"


def _word(digest: str) -> Column:
    return shiftrightunsigned(digest, 64 - _WORD_NUMBER_BITS).alias(_WORD)


def _bloom_mask(digest: str) -> Column:
    positions = (
        shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_DIGEST)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def split_by_bloom_filter(
    df: DataFrame, digest: Column, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``digest`` may be in the single-column DataFrame ``wanted``, and all other rows.

    Digests are ``xxhash64`` values, checked against a Bloom filter of bounded size, so ``df`` is never shuffled. The
    first result holds every true match plus some false positives, whose rate rises once ``wanted`` has millions of
    digests. Each result scans ``df`` separately.
    """
    (digest_col,) = wanted.columns
    bloom_df = materialize(
        wanted.groupBy(_word(digest_col)).agg(
            bit_or(_bloom_mask(digest_col)).alias(_BITS)
        )
    )
    probed_df = (
        df.withColumn(_DIGEST, digest)
        .select("*", _word(_DIGEST))
        .join(broadcast(bloom_df), _WORD, "left")
    )
    may_match = (
        col(_BITS).bitwiseAND(_bloom_mask(_DIGEST)).eqNullSafe(_bloom_mask(_DIGEST))
    )
    candidates_df, unmatched_df = (
        probed_df.filter(cond).drop(_DIGEST, _WORD, _BITS)
        for cond in (may_match, ~may_match)
    )
    return candidates_df, unmatched_df
