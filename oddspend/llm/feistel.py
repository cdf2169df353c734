"""A keyed permutation of mixed-radix numerals, implemented with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from oddspend.llm.corpus import let

ROUNDS = 10


def permute(numerals: Column, radices: Column, key: Column) -> Column:
    """Map an array of numerals, each less than its radix, bijectively to another array with the same radices.

    Uses an alternating Feistel network (Black and Rogaway 2002) whose halves are the even and odd positions. Each round
    adds a pad to one half, derived from the SHA-256 of the key and the other half, so the round is invertible.
    """

    def run_rounds(radix_array: Column) -> Column:
        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(state, lambda _, index: index % 2 != round_num % 2)
            message = concat_ws(
                "|",
                key,
                round_num,
                size(state),
                array_join(fixed_half.cast("array<string>"), ","),
            )

            def add_pad(digest: Column) -> Column:
                def shift_numeral(numeral: Column, index: Column) -> Column:
                    shifted = (
                        numeral + pmod(xxhash64(digest, index), radix_array[index])
                    ) % radix_array[index]
                    return when(index % 2 == round_num % 2, shifted).otherwise(numeral)

                return transform(state, shift_numeral)

            return let(sha2(message, 256), add_pad)

        return aggregate(
            lit(list(range(ROUNDS))), numerals.cast("array<bigint>"), apply_round
        )

    return let(radices, run_rounds)
