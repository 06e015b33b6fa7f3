"""All-pairs Hamming distance search over 64-bit fingerprints, using pivot distance tables.

By the triangle inequality, two fingerprints' distances to any pivot differ by at most their own
distance. The maximum difference between their tables prunes most pairs; the rest are verified.

The tables also generate the candidate pairs. Most pivots differ from the first (the origin) within
a single nibble, so a fingerprint's offset for such a pivot (its distance to the pivot minus its
distance to the origin) depends only on that nibble. With the nibbles split into 2k blocks, a pair
within k bits agrees on k blocks, and so has equal offsets for all their pivots. These offsets form
the key of a grid cell. An oversized cell is recursively split on its remaining nibbles until it is
small enough or has only k nibbles left, which limits it to 16^k members.
"""

import json
import random
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    col,
    expr,
    forall,
    from_json,
    inline,
    lit,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattledger.llm.skew import salted_join
from wattledger.llm.storage import checkpoint_to_parquet

_NIBBLES = range(16)
# The popcounts under these three masks uniquely identify all 16 values of a nibble.
_MASKS = (0b0111, 0b1011, 0b1101)
_ORIGIN, *_FAR_PIVOTS = map(random.Random(0).getrandbits, [64] * 16)
PIVOTS = (
    _ORIGIN,
    *(_ORIGIN ^ (mask << 4 * nibble) for nibble in _NIBBLES for mask in _MASKS),
    *_FAR_PIVOTS,
)


class _Grid(NamedTuple):
    """A set of cells whose members differ only in `free` nibbles and have equal `pivots` offsets.

    A pair can share a cell in several grids. To avoid duplicates, it is assigned to the first: the
    grid for which it differs in at least one bit under every `must_differ` mask.
    """

    name: str
    free: list[int]
    pivots: list[int]
    must_differ: list[int]

    def finer(self, max_distance: int) -> Iterator["_Grid"]:
        blocks = [
            self.free[start :: 2 * max_distance] for start in range(2 * max_distance)
        ]
        for grid_index, free_blocks in enumerate(
            combinations(range(len(blocks)), max_distance)
        ):
            free = [nibble for block in free_blocks for nibble in blocks[block]]
            fixed = (nibble for nibble in self.free if nibble not in free)
            pivots = [
                1 + len(_MASKS) * nibble + m
                for nibble in fixed
                for m in range(len(_MASKS))
            ]
            must_differ_blocks = (
                blocks[block] for i, block in enumerate(free_blocks) if block > i
            )
            masks = [
                _to_signed_int64(sum(0xF << 4 * nibble for nibble in block))
                for block in must_differ_blocks
            ]
            yield _Grid(
                f"{self.name}/{grid_index}", free, pivots, self.must_differ + masks
            )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int = 256
) -> DataFrame:
    """Return each pair of the distinct `fingerprint`s within `max_distance` once, as `high` and `low`.

    Cells larger than `max_cell_size` are split. This threshold does not affect the result.
    """
    pivots = expr(
        f"array({', '.join(f'{_to_signed_int64(pivot)}L' for pivot in PIVOTS)})"
    )
    distances = transform(
        pivots, lambda p: _hamming_distance(p, col("fingerprint")).cast("byte")
    )
    distance_table = checkpoint_to_parquet(
        fingerprints.select("fingerprint", distances.alias("distances"))
    )

    search_radius = max(max_distance, 1)
    members = distance_table.withColumns({"grid": lit(""), "cell": lit(0)})
    grids_to_split, pair_dfs = [_Grid("", list(_NIBBLES), [], [])], []
    while grids_to_split:
        subgrids = {
            grid.name: list(grid.finer(search_radius)) for grid in grids_to_split
        }
        members = checkpoint_to_parquet(
            _filter_shared_cells(_assign_cells(members, subgrids))
        )
        should_split = (col("count") > max_cell_size) & (size("free") > search_radius)
        pair_dfs.append(
            _find_verified_pairs(members.where(~should_split), max_distance)
        )
        members = members.where(should_split)
        # Safe to collect: the number of grids depends only on `max_distance`.
        grid_names = {row.grid for row in members.select("grid").distinct().collect()}
        grids_to_split = [
            grid
            for grids in subgrids.values()
            for grid in grids
            if grid.name in grid_names
        ]
    return reduce(DataFrame.union, pair_dfs)


def _assign_cells(members: DataFrame, subgrids: dict[str, list[_Grid]]) -> DataFrame:
    """Explode each member into one row per subgrid of its current grid, with its new cell key."""
    grid_specs = {
        name: [grid._asdict() for grid in grids] for name, grids in subgrids.items()
    }
    fields = (
        "name: string, free: array<int>, pivots: array<int>, must_differ: array<long>"
    )
    grids = from_json(
        lit(json.dumps(grid_specs)), f"map<string, array<struct<{fields}>>>"
    )
    distances = col("distances")
    offsets = transform("pivots", lambda pivot: distances[pivot] - distances[0])
    exploded = members.select(
        "fingerprint", "distances", "cell", inline(grids[col("grid")])
    )
    return exploded.select(
        "fingerprint",
        "distances",
        col("name").alias("grid"),
        xxhash64("cell", "name", offsets).alias("cell"),
        "free",
        "must_differ",
    )


def _filter_shared_cells(members: DataFrame) -> DataFrame:
    cell_sizes = checkpoint_to_parquet(
        members.groupBy("cell").count().where("count > 1")
    )
    return salted_join(members, cell_sizes, ["cell"], ["fingerprint"])


def _find_verified_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    def select_join_side(name: str, *extra_columns: str) -> DataFrame:
        distances = col("distances").alias(f"{name}_distances")
        return members.select(
            "cell", col("fingerprint").alias(name), distances, *extra_columns
        )

    high, low = col("high"), col("low")
    lower_bounds = zip_with(
        "high_distances", "low_distances", lambda a, b: F.abs(a - b)
    )
    is_within_distance = when(
        array_max(lower_bounds) <= max_distance,
        _hamming_distance(high, low) <= max_distance,
    )
    belongs_to_grid = forall(
        "must_differ", lambda mask: high.bitwiseXOR(low).bitwiseAND(mask) != 0
    )
    pairs = select_join_side("high", "must_differ").join(
        select_join_side("low"), "cell"
    )
    return pairs.where((high > low) & belongs_to_grid & is_within_distance).select(
        high, low
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
