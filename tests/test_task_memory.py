"""Check that per-leaf computations do not copy a task's input rows."""

import tracemalloc

import numpy as np

from riskframe.models import attributions


def test_max_depth_leaf_contributions_do_not_copy_feature_columns():
    depth = attributions.MAX_DEPTH
    rng = np.random.default_rng(0)
    rows = rng.integers(-1, 3, size=(20_000, depth)).astype(float)
    contribution_lookup = rng.normal(size=(2**depth, depth))
    leaf = attributions._Leaf(
        np.arange(depth),
        np.full(depth, -1.0),
        np.full(depth, 1.0),
        0.0,
        contribution_lookup,
    )
    tracemalloc.start()
    try:
        actual = attributions._compute_contributions(rows, [leaf])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        actual, contribution_lookup[np.isin(rows, [0, 1]) @ 2 ** np.arange(depth)]
    )
    assert peak_bytes < 3 * rows.nbytes
