"""A keyed permutation of mixed-radix integer tuples, implemented as a column expression.

This is an alternating Feistel network with per-symbol addition, as in FFX (Bellare, Rogaway and
Spies 2010). Each symbol has its own radix, so the permutation is format-preserving.
It is not one of the certified modes FF1 and FF3.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.functions.evaluation import let

_NUM_ROUNDS = 10

# The probability that cycle walking needs more steps is below one in 10 ** 22.
_MAX_CYCLE_WALK_STEPS = 128


@dataclass(frozen=True)
class FeistelCipher:
    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Apply a bijection over arrays that satisfy `0 <= symbols[i] < radices[i]`.

        The symbols at even and odd indices form the two halves. Each round shifts one half by a
        keyed SHA-256 of the other. Changing `tweak` or `radices` gives an unrelated permutation.
        """
        derived_key = hashlib.sha256(f"{tweak}:{self.key}".encode()).hexdigest()
        first_round, last_round, sign = (
            (_NUM_ROUNDS - 1, 0, -1) if self.inverse else (0, _NUM_ROUNDS - 1, 1)
        )

        def run_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                def shift_symbol(digest: Column, symbol: Column, i: Column) -> Column:
                    shift = sign * pmod(xxhash64(digest, i), moduli[i])
                    in_active_half = i % 2 == round_index % 2
                    return when(
                        in_active_half, pmod(symbol + shift, moduli[i])
                    ).otherwise(symbol)

                fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
                message = concat(array(round_index), moduli, fixed_half).cast(
                    "array<string>"
                )
                return let(
                    sha2(concat_ws(",", lit(derived_key), message), 256),
                    lambda digest: transform(
                        state, lambda symbol, i: shift_symbol(digest, symbol, i)
                    ),
                )

            rounds = sequence(lit(first_round), lit(last_round))
            return aggregate(rounds, symbols.cast("array<long>"), apply_round)

        return let(radices.cast("array<long>"), run_rounds)


def cycle_walk(
    start: Column,
    permute: Callable[[Column], Column],
    in_domain: Callable[[Column], Column],
) -> Column:
    """Restrict a permutation to a domain by applying it until the result satisfies `in_domain`.

    This is cycle walking (Black and Rogaway 2002). `start` must be in the domain, which should
    cover at least a third of all values.
    """

    def build_state(value: Column, is_done: Column) -> Column:
        return struct(
            value.cast("array<long>").alias("value"), is_done.alias("has_arrived")
        )

    def advance(state: Column, _: Column) -> Column:
        next_state = let(
            permute(state["value"]), lambda value: build_state(value, in_domain(value))
        )
        return when(state["has_arrived"], state).otherwise(next_state)

    steps = array_repeat(lit(0), _MAX_CYCLE_WALK_STEPS)
    return aggregate(steps, build_state(start, lit(False)), advance)["value"]
