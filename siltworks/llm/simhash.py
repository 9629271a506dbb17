"""Spark expressions for SimHash fingerprints of word windows and blocking keys for Hamming distance search.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi et al.,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BLOCKS = 4
BLOCK_BITS = 16
ZEROS, ONES = "0L", "-1L"


def with_fingerprint(windows: DataFrame, max_window_size: int) -> DataFrame:
    """Add a SimHash `fingerprint` of the `size` elements of the `words` array beginning at `start`.

    The elements are 64-bit hashes, and each fingerprint bit is the majority vote of that bit across them.
    Sizes must be odd, to avoid ties, and at most `max_window_size`.

    A full-adder network counts all 64 bit positions in parallel. Unlike an array aggregate, it compiles to
    straight-line code. The counter is biased so that it carries into its top bit exactly when there is a majority.
    """
    n_digits = max_window_size.bit_length() - 1
    bias = 2**n_digits - (max_window_size + 1) // 2
    columns = windows.columns
    operands = [_build_vote_expr(position) for position in range(max_window_size)]
    for digit in range(n_digits):
        operands += [ONES] * (bias >> digit & 1)
        operands += [ZEROS] * (1 - len(operands) % 2)
        windows, operands = _compute_carries(windows, operands, f"_digit{digit}")
    return windows.selectExpr(*columns, f"{operands[0]} AS fingerprint")


def _build_vote_expr(position: int) -> str:
    """Build SQL for the word hash at `position`. Positions past the window alternate zeros and ones to cancel out."""
    return f"if(size > {position}, coalesce(get(words, start + {position}), {ZEROS}), {ONES if position % 2 else ZEROS})"


def _compute_carries(
    df: DataFrame, operands: list[str], prefix: str
) -> tuple[DataFrame, list[str]]:
    """Sum an odd number of operands bitwise, and return the DataFrame and the carry columns for the next digit."""
    carries = []
    while len(operands) > 1:
        adder_exprs, sums = [], []
        for a, b, c in zip(operands[0::3], operands[1::3], operands[2::3]):
            sums.append(f"{prefix}_sum{len(carries)}")
            carries.append(f"{prefix}_carry{len(carries)}")
            adder_exprs += (
                f"({a} ^ {b}) ^ {c} AS {sums[-1]}",
                f"({a} & {b}) | (({a} ^ {b}) & {c}) AS {carries[-1]}",
            )
        df = df.selectExpr("*", *adder_exprs)
        operands = operands[3 * len(sums) :] + sums
    return df, carries


def block_keys(fingerprint_col: str, size_col: str) -> Column:
    """Return one join key per fingerprint block. Keys from different blocks or window sizes never collide."""
    return F.array(
        *(
            F.shiftleft(
                F.col(size_col).cast("bigint") * N_BLOCKS + block, BLOCK_BITS
            ).bitwiseOR(
                F.shiftrightunsigned(fingerprint_col, block * BLOCK_BITS).bitwiseAND(
                    2**BLOCK_BITS - 1
                )
            )
            for block in range(N_BLOCKS)
        )
    )


def block_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks to apply to each block when searching within Hamming distance `radius`.

    Fingerprints within `radius` bits of each other differ by at most `radius // N_BLOCKS` bits in at least
    one block, so indexing each block under all of these masks guarantees no false negatives.
    """
    flip_counts = range(radius // N_BLOCKS + 1)
    return [
        sum(1 << bit for bit in bits)
        for count in flip_counts
        for bits in combinations(range(BLOCK_BITS), count)
    ]
