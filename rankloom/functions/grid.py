"""Block partitioning of the rating matrix: users and items are each bucketed by id modulo ``blocks``.

A cell is a (user block, item block) pair. A stratum is one diagonal of the grid; its cells
share no users or items, so they can be trained in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_index(key: str, blocks: int) -> Column:
    """Return the block index of an id, from 0 to ``blocks - 1`` even for negative ids."""
    return F.expr(f"int(pmod({key}, {checked_blocks(blocks)}))")


def stratum_index(blocks: int) -> Column:
    """Return the stratum index of a rating. Ids are taken modulo ``blocks`` before subtracting to avoid overflow."""
    return block_index(f"pmod(item_id, {blocks}) - pmod(user_id, {blocks})", blocks)


def checked_blocks(blocks: int) -> int:
    if blocks < 1:
        raise ValueError(
            f"the number of blocks or shards must be at least 1, got {blocks}"
        )
    return blocks


def validate_index(index: int, count: int) -> int:
    if not 0 <= index < count:
        raise ValueError(f"{index} is not one of the {count} strata or shards")
    return index
