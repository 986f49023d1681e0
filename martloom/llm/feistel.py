"""A keyed permutation of short sequences of bounded integers, as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from martloom.llm.spans import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a format-preserving permutation to the integer array `symbols`, keeping element `i` below `radices[i]`.

    Uses a Feistel network whose halves are the even and odd positions. Each round shifts one half by offsets derived
    from a SHA-256 digest of the key and the other half. Shifts are modulo each position's radix, so results are always
    in range and no cycle walking is needed.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(index: Column) -> Column:
            return index % 2 == round_number % 2

        def shift_active_half(digest: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                offset = when(
                    is_active(index), pmod(xxhash64(digest, index), radices[index])
                ).otherwise(0)
                return pmod(
                    symbol - offset if inverse else symbol + offset, radices[index]
                ).cast("int")

            return transform(state, shift_symbol)

        fixed_half = F.filter(state, lambda _, index: ~is_active(index)).cast("string")
        return let(
            sha2(concat_ws("|", key, round_number, size(state), fixed_half), 256),
            shift_active_half,
        )

    rounds = list(range(ROUNDS))
    return aggregate(
        lit(rounds[::-1] if inverse else rounds),
        symbols.cast("array<int>"),
        apply_round,
    )
