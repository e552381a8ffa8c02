"""Tiled multiplication of the incidence matrix, reducing each tile directly to link counts and connected components."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlot.llm.arrays import enumerate_runs, lengths_to_offsets

# Columns with more than _SPARSE_ENTRIES entries in both blocks use dense multiplication, _DENSE_COLUMNS at a time.
_SPARSE_ENTRIES, _DENSE_COLUMNS = 4, 4096


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked row's ``key``, total neighbor weight (``links``) and component ``label``.

    The label is the smallest key in the row's connected component within this tile. Rows flagged ``on_left`` are
    compared with the remaining rows. On a diagonal tile, where both blocks are the same, all pairs are compared.
    """
    tile = tile.sort_by("key")
    keys, sizes, weights, on_left = (
        tile[name].to_numpy() for name in ("key", "size", "weight", "on_left")
    )
    on_diagonal = tile["left"][0] == tile["right"][0]
    on_right = on_left if on_diagonal else ~on_left
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)

    cols = tile["columns"].combine_chunks()
    overlaps = count_overlaps(
        pc.list_parent_indices(cols).to_numpy(),
        cols.flatten().to_numpy(),
        on_left,
        on_right,
    )
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    is_similar = threshold.denominator * overlaps >= threshold.numerator * union_sizes
    src, dst = np.nonzero(np.triu(is_similar, 1) if on_diagonal else is_similar)
    src, dst = np.concatenate([left[src], right[dst]]), np.concatenate(
        [right[dst], left[src]]
    )

    links = np.zeros(len(keys), np.int64)
    np.add.at(links, src, weights[dst])
    labels = keys[_label_components(src, dst, len(keys))]
    return pa.table({"key": keys, "label": labels, "links": links}).filter(
        pa.array(links > 0)
    )


def count_overlaps(
    rows: np.ndarray, cols: np.ndarray, on_left: np.ndarray, on_right: np.ndarray
) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows, given their entries in coordinate (COO) format."""
    unique_cols, cols = np.unique(cols, return_inverse=True)
    col_order = np.argsort(cols)
    rows, cols = rows[col_order], cols[col_order]
    (left_rows, left_cols), (right_rows, right_cols) = (
        ((np.cumsum(mask) - 1)[rows[mask[rows]]], cols[mask[rows]])
        for mask in (on_left, on_right)
    )
    left_counts, right_counts = (
        np.bincount(side, minlength=len(unique_cols))
        for side in (left_cols, right_cols)
    )
    is_dense = np.minimum(left_counts, right_counts) > _SPARSE_ENTRIES
    n_left, n_right = on_left.sum(), on_right.sum()

    left_idx, offset = enumerate_runs(np.where(is_dense, 0, right_counts)[left_cols])
    cells = (
        left_rows[left_idx] * n_right
        + right_rows[lengths_to_offsets(right_counts)[left_cols[left_idx]] + offset]
    )
    overlaps = np.bincount(cells, minlength=n_left * n_right).reshape(n_left, n_right)

    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, is_dense.sum(), _DENSE_COLUMNS):
        n_cols = min(is_dense.sum() - start, _DENSE_COLUMNS)
        left = _to_dense_matrix(
            left_rows, dense_idx[left_cols] - start, (n_left, n_cols)
        )
        right = _to_dense_matrix(
            right_rows, dense_idx[right_cols] - start, (n_right, n_cols)
        )
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _to_dense_matrix(
    rows: np.ndarray, cols: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_bounds = (cols >= 0) & (cols < shape[1])
    matrix[rows[in_bounds], cols[in_bounds]] = 1
    return matrix


def _label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its connected component. Edges must be given in both directions."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
