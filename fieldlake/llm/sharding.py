"""Assigns documents to shards by traversing a weighted tree of regions, racks and shards.

Each level uses weighted rendezvous hashing: every child is scored by a hash of the document id and the child's
name, scaled by its weight, and the highest score is selected (Weil et al., "CRUSH", 2006). Selection probability
is proportional to weight, and a child's score is independent of its siblings. When weights change, documents
therefore move only into or out of the affected subtrees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fieldlake.llm.arrays import mix64
from fieldlake.llm.corpus import document_id, count_partitions
from fieldlake.operators.ranking import add_running_totals
from fieldlake.session import shuffle_partitions

# Rows are numbered in hash ranges (bands) of about this size, so no single task has to process a whole shard.
_ROWS_PER_BAND = 50_000

_LEVELS = ("region", "rack", "number")
_PLACEMENT_SCHEMA = "region string, rack string, shard int"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shard weights.

    Shards added later have a higher `generation`. Each (region, generation) pair is scored separately, and a
    document routed to it is assigned among that generation's shards. New capacity therefore takes a
    proportional share from all existing shards, and no documents move between older shards.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


def _route_to_shards(
    keys: np.ndarray, shards: Sequence[Shard], depth: int = 1
) -> np.ndarray:
    """Return the shard number for each key. All `shards` must share the same ancestors above `depth`."""
    if len(shards) == 1 or not len(keys):
        return np.full(len(keys), shards[0].number, np.int32)
    children: dict[str, list[Shard]] = defaultdict(list)
    for shard in shards:
        children[
            repr(
                [
                    shard.generation,
                    *(getattr(shard, level) for level in _LEVELS[:depth]),
                ]
            )
        ].append(shard)
    scores = []
    for name, child_shards in children.items():
        uniform = (
            (mix64(keys ^ np.uint64(xxhash.xxh3_64_intdigest(name.encode()))) >> 12)
            + 0.5
        ) / 2**52
        scores.append(
            np.log(uniform) / math.fsum(shard.weight for shard in child_shards)
        )
    best_child = np.argmax(scores, axis=0)
    shard_numbers = np.empty(len(keys), np.int32)
    for child, child_shards in enumerate(children.values()):
        shard_numbers[best_child == child] = _route_to_shards(
            keys[best_child == child], child_shards, depth + 1
        )
    return shard_numbers


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. A shard with weight 0 is drained and receives no documents."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if (
            len({shard.number for shard in self.shards}) < len(weights)
            or not any(weights)
            or min(weights) < 0
        ):
            raise ValueError(
                "Shards need distinct numbers and weights that are not negative, nor all zero"
            )

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """Build a uniform tree with `racks` per region and `shards` per rack, equally weighted and numbered from 0."""
        placements = enumerate(product(range(regions), range(racks), range(shards)))
        return cls(
            tuple(
                Shard(number, f"region{region}", f"rack{rack}")
                for number, (region, rack, _) in placements
            )
        )

    def with_shard(self, region: str, rack: str, weight: float = 1.0) -> ShardTree:
        """Return a copy with one shard added under the next shard number. Documents move only to the new shard."""
        number = max(shard.number for shard in self.shards) + 1
        generation = max(shard.generation for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(number, region, rack, weight, generation))
        )

    def place(self) -> Column:
        """Return a struct column of `region`, `rack` and `shard`, determined only by the row's `doc_id`."""
        active_shards = sorted(
            (shard for shard in self.shards if shard.weight),
            key=lambda shard: shard.number,
        )

        def place_keys(keys: pa.Array) -> pa.Array:
            locations = pa.array(
                [
                    {"region": shard.region, "rack": shard.rack}
                    for shard in active_shards
                ]
            )
            shard_numbers = _route_to_shards(
                keys.to_numpy().view(np.uint64), active_shards
            )
            placements = locations.take(
                np.searchsorted(
                    [shard.number for shard in active_shards], shard_numbers
                )
            )
            return pa.StructArray.from_arrays(
                [
                    placements.field("region"),
                    placements.field("rack"),
                    pa.array(shard_numbers),
                ],
                ["region", "rack", "shard"],
            )

        return arrow_udf(place_keys, _PLACEMENT_SCHEMA)(xxhash64(document_id()))


def assign_shards(
    docs: DataFrame, tree: ShardTree, *, shuffle_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot` to `docs`, replacing any existing columns with those names.

    `slot` is a contiguous, 0-based row number within each shard, ordered by a hash of the `shuffle_by` columns.
    Ties, such as duplicate rows, get adjacent slots in unspecified order. Rows with a null id all go to the
    same shard. Placement does not depend on the text, and empty input returns no rows.
    """
    sort_key = shiftrightunsigned(xxhash64(lit("slot"), *shuffle_by), 1)
    assigned = docs.select(
        struct("*").alias("row"), tree.place().alias("place"), sort_key.alias("turn")
    )
    assigned = assigned.select("row", "place.*", "turn", lit(1).alias("rows"))
    total_bands = max(
        count_partitions(docs.count(), _ROWS_PER_BAND),
        4 * shuffle_partitions(docs.sparkSession),
    )
    max_weight_share = max(shard.weight for shard in tree.shards) / sum(
        shard.weight for shard in tree.shards
    )
    band = shiftright("turn", 63 - int(total_bands * max_weight_share).bit_length())
    numbered = add_running_totals(
        assigned, ["shard"], "turn", band, ["rows"]
    ).withColumn("slot", col("rows_so_far") - 1)
    placement_cols = ("region", "rack", "shard", "slot")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in placement_cols
    ]
    return numbered.select(*passthrough_cols, *placement_cols)


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new Parquet folder, with one partition per shard, sorted by slot."""
    sort_cols = ("region", "rack", "shard", "slot")
    assigned.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy(*sort_cols[:-1]).parquet(folder)
