"""A size-bounded Bloom filter for pre-filtering joins, to avoid shuffling unmatched rows."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

# Minimum and maximum number of 64-bit cells in a filter (256 KB and 32 MB).
FILTER_CELLS = 1 << 15, 1 << 22

# Each hash sets three bits in one cell. These shifts extract the bit and cell indices from it.
BIT_SHIFTS, CELL_SHIFT = (0, 6, 12), 18

MembershipTest = Callable[[np.ndarray], np.ndarray]


def build_bloom_filter(hashes: DataFrame) -> MembershipTest:
    """Broadcast a Bloom filter of ``hashes`` and return a membership test for use in tasks.

    ``hashes`` must have a single 64-bit column and is scanned twice. Nulls are ignored. There are
    no false negatives. The false positive rate is a few percent at 30 million hashes and about a
    third at 100 million, so the filter must be followed by an exact join.
    """
    hashes = hashes.toDF("hash").dropna()
    cell_count = int(np.clip(1 << hashes.count().bit_length(), *FILTER_CELLS))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in BIT_SHIFTS
    )
    cell_index = shiftright("hash", CELL_SHIFT).bitwiseAND(cell_count - 1).alias("cell")
    nonzero_cells = (
        hashes.groupBy(cell_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    cells = np.zeros(cell_count, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_cells = hashes.sparkSession.sparkContext.broadcast(cells)

    def might_contain(probe_hashes: np.ndarray) -> np.ndarray:
        cell_bits = broadcast_cells.value[
            (probe_hashes >> CELL_SHIFT) & (cell_count - 1)
        ]
        all_bits_set = 1
        for shift in BIT_SHIFTS:
            all_bits_set = all_bits_set & (cell_bits >> ((probe_hashes >> shift) & 63))
        return all_bits_set.astype(np.bool_)

    return might_contain
