"""Blockwise all-pairs comparison of the stores in a group, without materializing store pairs as rows.

A self-join on items would emit a row for every store pair and common item. Instead, the stores of a group
are hash-partitioned into blocks of bounded size, and each pair of blocks forms one *tile*. A task computes the
tile's similarities with a few matrix products and reduces them locally to what the caller needs, such as
sums per store; Spark then combines the partial results. A group of any size thus becomes many small, evenly sized
tasks, and only store vectors and reduced results are ever shuffled.

Blocks store only their non-zero cells, so task memory does not depend on the size of the catalog.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peershelf.functions import aliased_exprs
from peershelf.keys import GROUP_KEY, STORE_KEY
from peershelf.tuning import limit, spread

_BATCH_ROWS = 32_768
# Maximum number of items converted to a dense matrix at once.
_DENSE_CHUNK_ITEMS = 256
# Approximate speedup per store pair of a dense matrix product over sparse accumulation.
_DENSE_SPEEDUP = 500


def store_vectors(weights: DataFrame) -> DataFrame:
    """Build a sparse vector for each store that carries any item, with a cell for each weighted item it sold.

    `block_size` is the number of stores whose cells fit within the per-task limits.
    `rarest_reach` is the number of stores selling the rarest item that this store carries.
    """
    max_stores, max_cells = (
        limit(weights.sparkSession, name) for name in ("blockStores", "blockCells")
    )
    return (
        weights.groupBy(*STORE_KEY)
        .agg(
            *aliased_exprs(
                cells="collect_list(struct(item_id, idf, tfidf, daily_qty))",
                max_daily_qty="max(max_daily_qty)",
                n_total="max(n_total)",
                block_size=f"least({max_stores}, ceil({max_cells} / max(n_cells / n_total)))",
                rarest_reach="min(nvl2(tfidf, n_stores, NULL))",
            )
        )
        .where("rarest_reach IS NOT NULL")
    )


def iter_item_chunks(item_mask: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices selected by `item_mask` in chunks small enough to convert to a dense matrix."""
    item_idx = np.flatnonzero(item_mask)
    return (
        item_idx[start : start + _DENSE_CHUNK_ITEMS]
        for start in range(0, len(item_idx), _DENSE_CHUNK_ITEMS)
    )


class VectorBlock:
    """Store vectors in id order, as a store-by-item matrix in compressed sparse column (CSC) layout.

    `store` is each cell's row index, and `n_cells` is the number of cells for each of the `items`.
    """

    def __init__(self, table: pa.Table, cells: str, items: pa.Array):
        self.rows = table
        self.ids = table["store_id"]
        cell_lists = table[cells].combine_chunks()
        item_idx = pc.index_in(cell_lists.flatten().field("item_id"), items)
        sort_idx = pc.sort_indices(item_idx)[: len(item_idx) - item_idx.null_count]
        self._cells = cell_lists.flatten().take(sort_idx)
        self.store = pc.list_parent_indices(cell_lists).take(sort_idx).to_numpy()
        self.n_cells = np.bincount(
            item_idx.drop_null().to_numpy(), minlength=len(items)
        )
        self.first_cell = np.cumsum(self.n_cells) - self.n_cells
        has_tfidf = self._cells.type.get_field_index("tfidf") >= 0
        self.weights = self.values("tfidf") if has_tfidf else np.ones(len(self.store))
        self.carried = np.sign(self.weights)

    def field(self, name: str) -> pa.Array:
        """Return the named struct field of every cell as an Arrow array."""
        return self._cells.field(name)

    def values(self, name: str) -> np.ndarray:
        """Return the named struct field of every cell as a NumPy array, with nulls replaced by 0."""
        return self.field(name).fill_null(0.0).to_numpy()

    def cells_of(self, items: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell indices for `items` and, for each cell, the position of its item within `items`."""
        counts = self.n_cells[items]
        col_idx = np.repeat(np.arange(len(counts)), counts)
        return (
            np.arange(len(col_idx))
            + (self.first_cell[items] + counts - np.cumsum(counts))[col_idx],
            col_idx,
        )

    def dense(self, values: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Scatter per-cell `values` into a zero-filled store-by-item matrix for one chunk from `iter_item_chunks`."""
        matrix, (cell_idx, col_idx) = np.zeros(
            (len(self.ids), len(items))
        ), self.cells_of(items)
        matrix[self.store[cell_idx], col_idx] = values[cell_idx]
        return matrix

    def column(self, name: str) -> np.ndarray:
        """Return the named column as a NumPy array with one value per store."""
        return self.rows[name].to_numpy()

    def pick(self, indices: np.ndarray, name: str = "store_id") -> pa.Array:
        """Return a column's values at the store `indices`, dictionary-encoded so strings are only copied per batch."""
        return pa.DictionaryArray.from_arrays(indices, self.rows[name].combine_chunks())


class Tile:
    """A block of `stores` compared with a block of `partners`. Its matrices have a row per store, a column per partner.

    In an `unordered` comparison, the transposed tile is not computed.
    """

    def __init__(
        self,
        table: pa.Table,
        store_idx: np.ndarray,
        partner_idx: np.ndarray,
        unordered: bool = False,
        cells: str = "cells",
    ):
        self._rows = table
        self.store_at = store_idx
        self.partner_at = partner_idx
        self._unordered = unordered
        self.ids = table["store_id"]
        self.items = pc.unique(
            table[cells].combine_chunks().flatten().field("item_id")
        ).sort()
        self.stores = VectorBlock(table.take(store_idx), cells, self.items)
        self.partners = VectorBlock(table.take(partner_idx), cells, self.items)

    def using(self, cells: str) -> "Tile":
        """Return a tile of the same stores with vectors read from the column named by `cells`."""
        return Tile(self._rows, self.store_at, self.partner_at, self._unordered, cells)

    def product(
        self, store_values: np.ndarray, partner_values: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of `store_values` and `partner_values` for every store-partner pair; 0 for self-pairs.

        Items that are frequent in both blocks use dense matrix products. The long tail of the catalog uses sparse
        accumulation, which multiplies only the pairs of cells that share an item.
        """
        stores, partners = self.stores, self.partners
        result = np.zeros((len(stores.ids), len(partners.ids)))
        n_pairs = stores.n_cells * partners.n_cells
        use_dense = n_pairs * _DENSE_SPEEDUP > result.size
        for items in iter_item_chunks(use_dense):
            result += (
                stores.dense(store_values, items)
                @ partners.dense(partner_values, items).T
            )
        for items in iter_item_chunks((n_pairs > 0) & ~use_dense):
            store_cells, col_idx = stores.cells_of(items)
            partner_cells, match_idx = partners.cells_of(items[col_idx])
            flat_idx = (
                stores.store[store_cells[match_idx]] * len(partners.ids)
                + partners.store[partner_cells]
            )
            np.add.at(
                result.reshape(-1),
                flat_idx,
                store_values[store_cells[match_idx]] * partner_values[partner_cells],
            )
        _, self_pair_rows, self_pair_cols = np.intersect1d(
            self.store_at, self.partner_at, return_indices=True
        )
        result[self_pair_rows, self_pair_cols] = 0.0
        return result

    def overlap(self) -> np.ndarray:
        """Count the items carried by both stores of each pair; 0 for self-pairs."""
        return self.product(self.stores.carried, self.partners.carried)

    def cosine(self, norm_mode: str, min_overlap: int = 1) -> np.ndarray:
        """Compute cosine similarity to 12 decimals, with norms over the "common" items or the "full" vectors.

        The result is 0 for self-pairs and for pairs with fewer than `min_overlap` common items.
        """
        stores, partners = self.stores, self.partners
        if norm_mode == "common":
            denom = self.product(stores.weights**2, partners.carried)
            denom *= self.product(stores.carried, partners.weights**2)
        else:
            denom = np.outer(
                *(
                    np.bincount(block.store, block.weights**2, len(block.ids)) * 1.0
                    for block in (stores, partners)
                )
            )
        cosine = self.product(stores.weights, partners.weights)
        cosine /= np.maximum(np.sqrt(denom, out=denom), np.finfo(float).tiny, out=denom)
        np.minimum(cosine.round(12, out=cosine), 1.0, out=cosine)
        if min_overlap > 1:
            cosine *= self.overlap() >= min_overlap
        return cosine

    def once_per_pair(self, matrix: np.ndarray) -> np.ndarray:
        """Deduplicate store pairs that are compared in both directions by zeroing one of their two entries."""
        if self._unordered and not np.array_equal(self.store_at, self.partner_at):
            return matrix
        return matrix * (self.store_at[:, None] < self.partner_at)


@dataclass(frozen=True)
class ComparisonSide:
    """One side of a comparison, as SQL expressions: `member` filters its vectors and `size` estimates their count per group."""

    member: str = "true"
    size: str = "n_total"

    @property
    def n_blocks(self) -> str:
        return f"greatest(ceil({self.size} / block_size), 1)"

    @property
    def block(self) -> str:
        return f"if({self.member}, pmod(xxhash64(store_id), {self.n_blocks}), NULL)"


@dataclass(frozen=True)
class Tiling:
    """Partitioning scheme that assigns each pair of `stores` and `partners` with the same `keys` to exactly one tile.

    With `unordered`, each pair of blocks is compared in one direction only. Tiles are distributed across at least
    `n_tasks` tasks, and their sums per store and item across `n_sum_tasks`.
    """

    keys: Sequence[str] = tuple(GROUP_KEY)
    stores: ComparisonSide = ComparisonSide()
    partners: ComparisonSide = ComparisonSide()
    unordered: bool = False
    n_tasks: int = 1
    n_sum_tasks: int = 1


BOTH_WAYS = Tiling()
ONE_WAY = Tiling(unordered=True)


def map_tiles(
    vectors: DataFrame,
    kernel: Callable[[Tile], Iterator[dict]],
    schema_ddl: str,
    tiling: Tiling = BOTH_WAYS,
) -> DataFrame:
    """Run `kernel` on every tile and add the tiling keys to its output. It must yield dicts of arrays matching `schema_ddl`."""
    keys = tiling.keys
    stores = tiling.stores
    partners = tiling.partners
    unordered = tiling.unordered
    store_tiles_expr = f"transform(sequence(0, {partners.n_blocks} - 1), b -> struct(store_block AS down, b AS across))"
    partner_tiles_expr = f"transform(sequence(0, {stores.n_blocks} - 1), b -> struct(b AS down, partner_block AS across))"
    replicated = (
        vectors.select(
            "*", *aliased_exprs(store_block=stores.block, partner_block=partners.block)
        )
        .selectExpr(
            "*", f"inline(array_union({store_tiles_expr}, {partner_tiles_expr}))"
        )
        .where(
            "down <= across" if unordered else "down IS NOT NULL AND across IS NOT NULL"
        )
        .selectExpr(
            "*",
            "down <=> store_block AS is_store",
            "across <=> partner_block AS is_partner",
        )
    )
    schema = StructType(
        [*(vectors.schema[key] for key in keys), *StructType.fromDDL(schema_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("store_id")
        store_idx, partner_idx = (
            np.flatnonzero(table[flag_col].to_numpy())
            for flag_col in ("is_store", "is_partner")
        )
        if len(store_idx) and len(partner_idx):
            for arrays in kernel(Tile(table, store_idx, partner_idx, unordered)):
                for batch in pa.table(arrays).to_batches(_BATCH_ROWS):
                    for key in keys:
                        batch = batch.append_column(
                            key, pa.repeat(table[key][0], len(batch))
                        )
                    yield batch.select(arrow_schema.names).cast(arrow_schema)

    tile_keys = [*keys, "down", "across"]
    return (
        spread(replicated, *tile_keys, n_tasks=tiling.n_tasks)
        .groupBy(*tile_keys)
        .applyInArrow(process_tile, schema)
    )
