"""Task-side representation of a tile, with conversion between Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankloom.functions.arrow import flatten, to_list_array, to_matrix, to_ragged_array
from rankloom.operators.ratings import SIDES, RATING_COLUMNS
from rankloom.training.state import BUNDLE_COLUMNS

# One row of packed ratings per (tile, step, slice). ``<side>_rows`` holds indices into the distinct ``<side>_ids``.
BATCH_SCHEMA = (
    "tile int, step int, slice int, ratings array<double>, folds array<int>, "
    "user_ids array<bigint>, user_rows array<int>, item_ids array<bigint>, item_rows array<int>"
)
BATCH_KEY = ("tile", "step", "slice")

# Sentinel fold for replicated ratings, which are used in training but excluded from the loss.
SPARE = -1

# Tasks process a batch in chunks. These are the per-chunk limits on ratings and on vector values per side.
_PIECE_ROWS, _PIECE_VALUES = 1 << 16, 1 << 20


def pack_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each slice of a task's ratings into one ``BATCH_SCHEMA`` row, sorted deterministically (by ``rating_id`` if present).

    The ratings of each slice must be contiguous in the input. Only one slice is held in memory at a time.
    """
    for key, keyed_chunks in groupby(_split_by_batch_key(rows), itemgetter(0)):
        yield _packed(
            key, pa.Table.from_batches(chunk for _, chunk in keyed_chunks).flatten()
        )


def _split_by_batch_key(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield ``(key, rows)`` for each run of consecutive rows in a chunk that share the same ``BATCH_KEY``."""
    for chunk in chunks:
        keys = np.column_stack([chunk[name].to_numpy() for name in BATCH_KEY])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, stop in pairwise([*starts, len(chunk)]):
            yield keys[start].tolist(), chunk[start:stop]


def _packed(key: list[int], ratings: pa.Table) -> pa.RecordBatch:
    sort_cols = [
        name for name in ratings.column_names if name.startswith("rating_id")
    ] or RATING_COLUMNS
    order = pc.sort_indices(
        ratings.select(sort_cols).combine_chunks(),
        [(name, "ascending") for name in sort_cols],
    ).to_numpy()
    # Arrow's memory pool retains freed memory, which NumPy cannot reuse until it is released.
    pa.default_memory_pool().release_unused()
    arrays = {
        "ratings": ratings["rating"].to_numpy()[order],
        "folds": ratings["fold"].to_numpy()[order],
    }
    for side in SIDES:
        ids = pc.unique(ratings[f"{side}_id"]).sort()
        indices = pc.index_in(ratings[f"{side}_id"], ids).to_numpy()[order]
        arrays |= {f"{side}_ids": ids.to_numpy(), f"{side}_rows": indices}
    pa.default_memory_pool().release_unused()
    key_columns = {
        name: pa.array([value], pa.int32())
        for name, value in zip(BATCH_KEY, key, strict=True)
    }
    return pa.record_batch(
        key_columns | {name: to_list_array(values) for name, values in arrays.items()}
    )


class Vectors:
    """The ``ids`` and mutable ``values`` of one side. ``shared`` masks the ids that also have ratings in other tiles."""

    def __init__(self, bundles: pa.Table, width: int):
        self._bundles = bundles.drop_columns("features").combine_chunks()
        self._sizes = pc.list_value_length(bundles["members"]).to_numpy()
        self.ids = flatten(bundles["members"])
        self.values = np.vstack(
            [
                np.empty((0, width)),
                *(to_matrix(chunk, width) for chunk in bundles["features"].chunks),
            ]
        )
        self.shared = np.repeat(bundles["shared"].to_numpy(), self._sizes)
        self._by_id = np.argsort(self.ids)

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        rows = self._by_id.take(
            np.searchsorted(self.ids, ids, sorter=self._by_id), mode="clip"
        )
        if not np.array_equal(self.ids[rows], ids):
            raise KeyError("a rated id has no starting vector")
        return rows

    def to_state(self, partial: np.ndarray | None = None) -> pa.Table:
        """Return the ``STATE_SCHEMA`` rows that this tile retains, plus the ``partial`` sums of shared ids if given."""
        bundles = self._bundles.select(BUNDLE_COLUMNS).append_column(
            "features", to_ragged_array(self.values, self._sizes)
        )
        if partial is not None:
            sizes = self._sizes * self._bundles["shared"].to_numpy()
            bundles = bundles.append_column(
                "partial", to_ragged_array(partial[self.shared], sizes)
            )
        return (
            bundles
            if pc.all(self._bundles["keep"]).as_py()
            else bundles.filter(self._bundles["keep"])
        )


@dataclass(frozen=True)
class Batch:
    """The ratings of one (tile, step, slice), or a chunk of them.

    For each side, ``rows`` maps each rating to its index in the batch's distinct ``ids``. For the sides whose vectors
    are in the tile, ``held`` maps each of those ids to its index in the tile's vectors.
    """

    step: int
    ratings: np.ndarray
    folds: np.ndarray
    ids: dict[str, np.ndarray]
    rows: dict[str, np.ndarray]
    held: dict[str, np.ndarray]

    @classmethod
    def of(cls, packed: pa.RecordBatch, sides: dict[str, Vectors]) -> Batch:
        """Create a view of one ``BATCH_SCHEMA`` row."""
        ids, rows = (
            {side: flatten(packed[f"{side}_{suffix}"]) for side in SIDES}
            for suffix in ("ids", "rows")
        )
        vector_indices = {
            side: vectors.rows_of(ids[side])
            for side, vectors in sides.items()
            if len(vectors.ids)
        }
        return cls(
            packed["step"][0].as_py(),
            flatten(packed["ratings"]),
            flatten(packed["folds"]),
            ids,
            rows,
            vector_indices,
        )

    def pieces(self, width: int) -> Iterator[Batch]:
        """Iterate over the ratings in order, in chunks whose working memory is small relative to the tile."""
        return map(self.piece, chunk_slices(len(self.ratings), width))

    def piece(self, row_slice: slice) -> Batch:
        """Return the ratings in ``row_slice`` as a batch, reindexed to only the ids they reference."""
        ids, rows, vector_indices = {}, {}, {}
        for side in SIDES:
            is_used = np.zeros(len(self.ids[side]), bool)
            is_used[self.rows[side][row_slice]] = True
            ids[side], rows[side] = (
                self.ids[side][is_used],
                np.cumsum(is_used)[self.rows[side][row_slice]] - 1,
            )
            if side in self.held:
                vector_indices[side] = self.held[side][is_used]
        return Batch(
            self.step,
            self.ratings[row_slice],
            self.folds[row_slice],
            ids,
            rows,
            vector_indices,
        )


def chunk_slices(n_rows: int, width: int) -> list[slice]:
    """Split ``n_rows`` ratings or ids into slices small enough to process with vectors of length ``width``."""
    chunk_size = min(_PIECE_ROWS, _PIECE_VALUES // width + 1)
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]


class Tile:
    """A tile's user and item vectors (``sides``) and a single-pass iterator over its rating ``batches``.

    ``rows`` must contain the bundles first, then the batches sorted by step and slice. Batches are unpacked lazily,
    so a tile may have far more ratings than fit in task memory.
    """

    def __init__(
        self, rows: Iterable[pa.RecordBatch], width: int, item_width: int | None = None
    ):
        widths = {"user": width, "item": item_width or width}
        rows = iter(rows)
        bundles_by_side = {side: [] for side in SIDES}
        remainder = []
        while not remainder and (chunk := next(rows, None)) is not None:
            n_bundles = chunk["step"].null_count
            bundles = chunk[:n_bundles].select(
                [*BUNDLE_COLUMNS, "features", "shared", "keep"]
            )
            for side in SIDES:
                bundles_by_side[side].append(
                    bundles.filter(pc.equal(bundles["side"], side))
                )
            remainder = [chunk[n_bundles:]] if n_bundles < len(chunk) else []
        self.sides = {
            side: Vectors(
                pa.Table.from_batches(bundles_by_side.pop(side)), widths[side]
            )
            for side in SIDES
        }
        pa.default_memory_pool().release_unused()
        self.batches = _unpack_batches(chain(remainder, rows), self.sides)

    def vectors_of(self, batch: Batch, side: str) -> np.ndarray:
        """Return a copy of the vectors for ``batch.ids[side]``."""
        return self.sides[side].values[batch.held[side]]

    def to_state(
        self, partials: dict[str, np.ndarray] | None = None
    ) -> Iterator[pa.Table]:
        return (
            vectors.to_state(partials and partials[side])
            for side, vectors in self.sides.items()
        )


def _unpack_batches(
    chunks: Iterable[pa.RecordBatch], sides: dict[str, Vectors]
) -> Iterator[Batch]:
    previous_key = (-1, -1)
    for packed in (
        chunk.slice(row, 1) for chunk in chunks for row in range(len(chunk))
    ):
        sort_key = packed["step"][0].as_py(), packed["slice"][0].as_py()
        if None in sort_key or sort_key <= previous_key:
            raise RuntimeError("the rows of a tile have arrived out of order")
        previous_key = sort_key
        yield Batch.of(packed, sides)
