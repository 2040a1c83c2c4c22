"""Shard assignment over a weighted region/rack/shard tree, using only built-in Spark functions.

Each level uses weighted rendezvous hashing: a hash of the row key and child path gives each child
an exponentially distributed score, with its weight as the rate, and the lowest score is selected
(Weil et al., "CRUSH", 2006). A child's score is independent of its siblings, so rows move only
where a weight changed: into a subtree that gained weight, or out of one that lost weight.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from loadbay.functions import ColumnOrName
from loadbay.functions.arrays import array_literal
from loadbay.operators.ordered import SlicedWindow, row_number

Path = tuple[str | int, ...]

_CHILD_SCHEMA = "path: string, weight: double, node: int"


class Shard(NamedTuple):
    """A leaf of the tree, with its location, shard number and weight (relative share of rows)."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int, racks_per_region: int
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions sequentially."""
    racks = (shard_id // shards_per_rack for shard_id in range(num_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def shard_for_key(
    key_col: ColumnOrName,
    tree: Sequence[Shard],
    pinned_weights: Mapping[Path, float] | None = None,
) -> Column:
    """Return the shard number for ``key_col``. Equal keys, including nulls, map to the same shard.

    The weight of a region or rack is the sum of its shard weights. Adding a shard in a new region
    therefore moves rows only to that shard. Adding one to an existing rack also moves rows to other
    shards in its region, unless ``pinned_weights`` fixes the weights of ``(region,)`` and
    ``(region, rack)``.

    Raises:
        ValueError: If shard numbers are not unique, or no shard has a positive weight.
    """
    active_shards = [shard for shard in tree if shard.weight > 0]
    if not active_shards or len({shard.number for shard in tree}) < len(tree):
        raise ValueError(
            "A tree needs shards with different numbers and some positive weight"
        )
    if any(weight <= 0 for weight in (pinned_weights or {}).values()):
        raise ValueError("A pinned weight must be positive")
    node, parents = lit(0), [()]
    for depth in (1, 2, 3):
        weights: dict[Path, float] = defaultdict(float)
        for shard in active_shards:
            weights[shard[:depth]] += shard.weight
        children = {parent: [] for parent in parents}
        for node_idx, (path, weight) in enumerate(weights.items()):
            weight = (pinned_weights or {}).get(path, weight)
            children[path[:-1]].append(
                {"path": repr(path), "weight": weight, "node": node_idx}
            )
        level = array_literal(children.values(), f"array<struct<{_CHILD_SCHEMA}>>")
        node, parents = _select_rendezvous_child(get(level, node), key_col), list(
            weights
        )
    return get(array_literal((path[-1] for path in parents), "int"), node)


def assign_shards(
    df: DataFrame,
    tree: Sequence[Shard],
    key_col: str = "doc_id",
    pinned_weights: Mapping[Path, float] | None = None,
) -> DataFrame:
    """Add shard and slot, a gapless 0-based row number within the shard, ordered by ``key_col``.

    Slots are computed over key ranges, so no task holds an entire shard. Only the key affects the
    assignment. Rows with equal keys get consecutive slots, and null keys sort first. Existing shard
    and slot columns are overwritten, and all other columns are preserved.
    """
    input_df = df.drop("shard", "slot")
    sharded = input_df.select(
        struct("*").alias("row"),
        col(key_col).alias("key"),
        shard_for_key(key_col, tree, pinned_weights).alias("shard"),
    )
    keys = sharded.select("shard", "key")
    numbered = SlicedWindow(keys, ["shard"], ["key"]).apply(
        sharded, keys, place=row_number()
    )
    return numbered.select("row.*", "shard", (col("place") - 1).alias("slot"))


def _select_rendezvous_child(children: Column, key_col: ColumnOrName) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(child["path"], key_col), 12) + 0.5
        ) / 2.0**52
        score = -log(uniform) / child["weight"]
        return struct(score.alias("wait"), child["node"].alias("node"))

    return array_min(transform(children, score_child))["node"]
