"""Executor-side processing of posting list tiles: count MinHash collisions and verify candidate pairs."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from peershelf.llm.corpus import TEXT_KEY
from peershelf.llm.minhash import MAX_COORDINATES, SimilarityConfig
from peershelf.llm.words import lengths_to_offsets, concat_ranges, chunk_by_size

# A row's join side within its tile. LEFT rows are paired with RIGHT rows; BOTH rows are paired with all other rows.
BOTH, LEFT, RIGHT = 0, 1, 2

_PAIRS_PER_STEP = 50_000


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `tile` so that no tile is split across batches."""
    pending = []
    for batch in batches:
        tile = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile, tile[-1]))
        if last_tile_start or (pending and pending[-1]["tile"][-1].as_py() != tile[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)


def count_collisions(postings: pa.RecordBatch, similarity: SimilarityConfig) -> dict:
    """Return the postings that belong to a pair with enough collisions, along with their `partners`.

    `postings` must be sorted by tile and side. A pair is skipped if it is already connected, fails the size filter,
    or co-occurs in an earlier posting list. Sketch bytes can match by chance, so collisions may be overcounted but
    are never undercounted.
    """
    tile, side, node, label, size = (
        postings[name].to_numpy() for name in ("tile", "side", "node", "label", "size")
    )
    # This overlap bound applies only if both nodes have one; missing values are NaN.
    n_shared = postings["n_shared"].to_numpy(zero_copy_only=False)
    sketch = np.frombuffer(b"".join(postings["sketch"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    tokens = postings["earlier"].flatten().to_numpy()
    token_indices = (
        np.repeat(np.arange(len(tile)), postings["earlier"].value_lengths().to_numpy()),
        tokens % MAX_COORDINATES,
    )
    earlier = np.zeros(sketch.shape, np.int64)
    is_earlier = np.zeros(sketch.shape, bool)
    earlier[token_indices], is_earlier[token_indices] = tokens, True

    pair_chunks = [np.empty((2, 0), np.int32)]
    for left, right in _pairs(tile, side):
        max_overlap = np.fmin(
            np.minimum(size[left], size[right]),
            np.minimum(n_shared[left], n_shared[right]),
        )
        is_feasible = similarity.reached(max_overlap, size[left], size[right])
        candidates = np.flatnonzero(is_feasible & (label[left] != label[right]))
        left, right = left[candidates], right[candidates]
        collisions = sketch.take(left, axis=0) == sketch.take(right, axis=0)
        coord = (collisions & is_earlier.take(left, axis=0)).argmax(axis=1)
        already_seen = (
            is_earlier[left, coord]
            & is_earlier[right, coord]
            & (earlier[left, coord] == earlier[right, coord])
        )
        new_pairs = np.flatnonzero(~already_seen)
        new_pairs = new_pairs[
            collisions[new_pairs].sum(axis=1) >= similarity.min_collisions
        ]
        pair_chunks.append(
            np.stack([left[new_pairs], right[new_pairs]]).astype(np.int32)
        )

    pairs = np.concatenate(pair_chunks, axis=1)
    paired_rows = np.flatnonzero(np.bincount(pairs.ravel(), minlength=len(tile)))
    offsets = np.searchsorted(pairs[0], np.append(paired_rows, len(tile))).astype(
        np.int32
    )
    partners = pa.ListArray.from_arrays(offsets, node[pairs[1]])
    passthrough_cols = ["tile", "node", "label", *TEXT_KEY]
    return {name: postings[name].take(paired_rows) for name in passthrough_cols} | {
        "partners": partners
    }


def _pairs(
    tile: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare in bounded chunks, ordered by the first index."""
    row = np.arange(len(tile))
    tile_end = np.searchsorted(tile, tile, side="right")
    right_offsets = lengths_to_offsets(side == RIGHT)
    counts = np.select(
        [side == BOTH, side == LEFT],
        [tile_end - row - 1, right_offsets[tile_end] - right_offsets[row]],
        0,
    )
    for chunk in chunk_by_size(counts, _PAIRS_PER_STEP):
        yield np.repeat(row[chunk], counts[chunk]), concat_ranges(
            tile_end[chunk] - counts[chunk], counts[chunk]
        )


def verify_candidate_pairs(
    candidates: pa.RecordBatch, similarity: SimilarityConfig
) -> dict:
    """Return edges connecting the labels of all pairs that meet the exact Jaccard threshold.

    `candidates` must be sorted by tile and node.
    """
    _, starts = np.unique(candidates["tile"].to_numpy(), return_index=True)
    tiles = (
        candidates[start:stop]
        for start, stop in pairwise([*starts.tolist(), candidates.num_rows])
    )
    edges = np.array(
        [edge for tile in tiles for edge in _spanning_links(tile, similarity)], np.int64
    ).reshape(-1, 2)
    return {"node": edges[:, 0], "link": edges[:, 1]}


def _spanning_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between the labels of similar sets in a tile.

    Shingles unique to one set cannot be in any intersection, so their count alone is often enough to prune that set.
    """
    node = tile["node"].to_numpy()
    label = tile["label"].to_numpy().copy()
    shingle_sets = [
        np.frombuffer(members, np.uint64) for members in tile["members"].to_pylist()
    ]
    size = np.array([len(members) for members in shingle_sets])
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    shared_ids = shingle_ids[is_shared]
    bounds = lengths_to_offsets(is_shared)[lengths_to_offsets(size)]
    n_shared = np.diff(bounds)
    last_seen_row = np.full(len(frequencies), -1)

    for row, partners in enumerate(tile["partners"]):
        partner_rows = np.searchsorted(node, partners.values.to_numpy())
        is_feasible = similarity.reached(
            np.minimum(n_shared[row], n_shared[partner_rows]),
            size[row],
            size[partner_rows],
        )
        partner_rows = partner_rows[is_feasible & (label[partner_rows] != label[row])]
        if len(partner_rows):
            last_seen_row[shared_ids[bounds[row] : bounds[row + 1]]] = row
            in_intersection = (
                last_seen_row[
                    shared_ids[
                        concat_ranges(bounds[partner_rows], n_shared[partner_rows])
                    ]
                ]
                == row
            )
            overlap = np.add.reduceat(
                in_intersection,
                lengths_to_offsets(n_shared[partner_rows])[:-1],
                dtype=np.int64,
            )
            merged_labels = np.unique(
                label[
                    partner_rows[
                        similarity.reached(overlap, size[row], size[partner_rows])
                    ]
                ]
            )
            label[np.isin(label, merged_labels)] = label[row]
            yield from ((merged_label, label[row]) for merged_label in merged_labels)
