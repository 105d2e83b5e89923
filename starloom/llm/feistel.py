"""A keyed permutation of mixed-radix digit sequences, implemented as a Spark expression.

Uses an alternating Feistel network (Black and Rogaway, 2002): each round adds a keyed hash of the
digits at odd positions to those at even positions, or vice versa, modulo each digit's radix.
Every round is invertible, so distinct inputs never collide. This is not a certified cipher mode.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from starloom.llm.documents import bind

PASSES = 10


@dataclass(frozen=True)
class Feistel:
    """The permutation defined by a secret key, or its inverse."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Map a digit array to another with the same radices. `tweak` selects the permutation."""
        rounds = list(range(PASSES))[:: -1 if self.inverse else 1]
        context = lit(self.key), tweak, radices.cast("string")

        def apply_round(state: Column, round_index: Column) -> Column:
            def is_active(position: Column) -> Column:
                return (position + round_index) % 2 == 0

            def shift_digits(round_hash: Column) -> Column:
                def shift_digit(digit: Column, position: Column) -> Column:
                    digest = sha2(concat_ws(":", round_hash, position), 256)
                    offset = conv(substring(digest, 1, 15), 16, 10).cast("long")
                    shifted = pmod(
                        digit + (-offset if self.inverse else offset), radices[position]
                    )
                    return when(is_active(position), shifted.cast("int")).otherwise(
                        digit
                    )

                return transform(state, shift_digit)

            fixed_digits = F.filter(
                state, lambda _, position: ~is_active(position)
            ).cast("string")
            return bind(
                sha2(concat_ws(":", *context, round_index, fixed_digits), 256),
                shift_digits,
            )

        return aggregate(lit(rounds), digits.cast("array<int>"), apply_round)
