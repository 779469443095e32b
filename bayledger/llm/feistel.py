"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

A number is an array of cells, each holding a ``value`` from ``low`` to ``low + radix - 1``. Cells with radix 1 are
fixed, and the rest are split into two halves. Rounds alternate between the halves, adding a keyed hash of the other
half to each cell, modulo its radix. Subtracting in reverse order inverts this, so the mapping is a bijection
(the alternating Feistel network with characterwise addition of Bellare, Rogaway and Spies, 2010).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bayledger.llm.corpus import evaluate_once

ROUNDS = 10
_FIXED = -1


def cell(value: Column, low: Column | int, radix: Column | int) -> Column:
    fields = {"value": value, "low": low, "radix": radix}
    return F.struct(
        *(F.lit(field).cast("bigint").alias(name) for name, field in fields.items())
    )


def _assign_halves(cells: Column) -> Column:
    """Assign each cell to half 0, half 1 or ``_FIXED``. Half 1 starts at the middle mutable cell."""
    mutable_indices = F.array_compact(
        F.transform(cells, lambda c, i: F.when(c["radix"] > 1, i))
    )

    def split_at(midpoint: Column) -> Column:
        return F.transform(
            cells,
            lambda c, i: F.when(c["radix"] == 1, _FIXED)
            .when(i < midpoint, 0)
            .otherwise(1),
        )

    return evaluate_once(
        F.get(mutable_indices, F.shiftright(F.size(mutable_indices), 1)), split_at
    )


def permute(cells: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Return the permuted cell values. A different ``tweak`` or cell count gives an unrelated permutation."""
    sign = -1 if inverse else 1

    def run_rounds(halves: Column) -> Column:
        def apply_round(digits: Column, round_index: Column) -> Column:
            inactive_digits = F.filter(
                digits, lambda _, i: halves[i] != round_index % 2
            ).cast("array<string>")
            round_hash = F.sha2(
                F.concat_ws(
                    ",", F.lit(key), tweak, round_index, F.size(digits), inactive_digits
                ),
                256,
            )

            def shift_digit(digit: Column, i: Column, seed: Column) -> Column:
                shift = F.conv(
                    F.substring(F.sha2(F.concat_ws(",", seed, i), 256), 1, 15), 16, 10
                ).cast("bigint")
                shifted = F.pmod(digit + sign * shift, cells[i]["radix"])
                return F.when(halves[i] == round_index % 2, shifted).otherwise(digit)

            return evaluate_once(
                round_hash,
                lambda seed: F.transform(
                    digits, lambda digit, i: shift_digit(digit, i, seed)
                ),
            )

        input_digits = F.transform(cells, lambda c: c["value"] - c["low"]).cast(
            "array<bigint>"
        )
        output_digits = F.aggregate(
            F.lit(list(range(ROUNDS))[::sign]), input_digits, apply_round
        )
        return F.zip_with(output_digits, cells, lambda digit, c: digit + c["low"])

    return evaluate_once(_assign_halves(cells), run_rounds)
