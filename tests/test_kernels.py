"""Property tests that compare per-tile kernels with dense brute force on generated vectors with many ties."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termweave.operators.search import neighbor_kernel
from termweave.operators.search.neighbor_kernel import COSINE_SENTINEL, best_matches
from termweave.operators.sparse_rows import SparseRows
from tests.support import assert_same_rows, normalize_rows

property_test_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


def make_points_table(matrix, ids, cells, top_k, sparse):
    columns = {
        "id": ids,
        "key": ids,
        "cell": cells,
        "wanted": top_k,
        "values": matrix.tolist(),
    }
    if sparse:
        columns["indices"] = pa.array(
            [np.flatnonzero(row).tolist() for row in matrix], pa.list_(pa.int32())
        )
        columns["values"] = pa.array(
            [row[row != 0] for row in normalize_rows(matrix)], pa.list_(pa.float64())
        )
    return pa.table(columns)


@st.composite
def tiles(draw, sparse=st.just(True)):
    """Generate two blocks (possibly the same object) and their cosine matrix, with NaN for cross-cell pairs."""
    rng = np.random.default_rng(draw(st.integers(0, 10**6)))
    n_points = draw(st.sampled_from([2, 9, 70, 330]))
    width = draw(st.sampled_from([1, 6, 300]))
    sparse = draw(sparse)
    matrix = rng.integers(1, 4, (n_points, width)).astype(float)
    if sparse:
        matrix *= rng.random(matrix.shape) < 0.8 / np.arange(1, width + 1)
    else:
        matrix *= rng.choice([-1, 1], matrix.shape)
    cells = rng.integers(0, draw(st.sampled_from([1, 3])), n_points)
    points = make_points_table(
        matrix,
        rng.permutation(n_points),
        cells,
        rng.choice([0, 1, 4, 11], n_points),
        sparse,
    )
    cosines = np.where(
        cells[:, None] == cells,
        normalize_rows(matrix) @ normalize_rows(matrix).T,
        np.nan,
    )
    split = draw(st.sampled_from([0, 1, n_points // 2, n_points - 1]))
    return (
        (points[:split], points[split:], cosines[:split, split:])
        if split
        else (points, points, cosines)
    )


def iter_rows(table):
    return zip(*table.to_pydict().values())


def brute_force_top_k(queries, candidates, cosines, lowest):
    ids = candidates["id"].to_pylist()
    for key, k, scores in zip(
        queries["key"].to_pylist(), queries["wanted"].to_pylist(), cosines.tolist()
    ):
        ranked = sorted(
            (-round(score, 6), neighbor_id, score)
            for neighbor_id, score in zip(ids, scores)
            if score >= lowest
        )
        yield from ((key, neighbor_id, score) for _, neighbor_id, score in ranked[:k])


def brute_force_pairs(left, right, cosines, threshold):
    meets_threshold = np.round(cosines, 6) >= threshold
    rows, columns = np.nonzero(
        np.triu(meets_threshold, 1) if left is right else meets_threshold
    )
    pair_ids = left["id"].take(rows).to_pylist(), right["id"].take(columns).to_pylist()
    return list(zip(*pair_ids, cosines[rows, columns].tolist()))


def connected_components(edges):
    component_by_node = {}
    for src, dst, *_ in edges:
        if dst not in component_by_node.get(src, ()):
            merged = component_by_node.get(
                src, frozenset([src])
            ) | component_by_node.get(dst, frozenset([dst]))
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@property_test_settings
@given(tiles(st.booleans()), st.sampled_from([5e-7, COSINE_SENTINEL]), st.booleans())
def test_best_matches_equal_brute_force(tile, lowest, bidirectional):
    left, right, cosines = tile
    expected = list(brute_force_top_k(left, right, cosines, lowest))
    if bidirectional and left is not right:
        expected += brute_force_top_k(right, left, cosines.T, lowest)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neighbor_kernel, "BAND_SCORES", 1)
        assert_same_rows(
            iter_rows(best_matches(left, right, lowest, bidirectional)), expected
        )


@property_test_settings
@given(tiles())
def test_sparse_products_equal_dense_products(tile):
    sparse = SparseRows.of(tile[0]["indices"], tile[0]["values"])
    dense = np.zeros((len(sparse), sparse.width))
    dense[sparse.owners, sparse.columns] = sparse.weights
    factors = np.random.default_rng(0).standard_normal((sparse.width, 3))
    assert np.allclose(
        sparse.transposed(sparse.width).times(sparse.times(factors)),
        dense.T @ dense @ factors,
    )
    row_indices = np.arange(len(sparse))
    assert np.allclose(
        sparse.dots(row_indices, sparse, row_indices[::-1]),
        (dense * dense[::-1]).sum(axis=1),
    )
