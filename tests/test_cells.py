"""Points in cells: most of a pass is decided a cell at a time, with the labels of a pass over single points."""

import numpy as np
import pytest

from clusterloom.operators.arrow_kernel import add_up, square_norms
from clusterloom.operators.cells import Cells


def block_of(points, rng):
    return np.concatenate([points.T, np.ones((1, len(points))), rng.integers(0, 1 << 26, (2, len(points))).astype(float)])


@pytest.mark.parametrize("d", [1, 3, 8])
def test_cells_give_the_clusters_of_single_points(d):
    rng = np.random.default_rng(d)
    middles = rng.uniform(0, 1000, (7, d))
    grouped = middles[rng.integers(0, 7, 20_011)] + rng.normal(0, 5, (20_011, d))
    whole = rng.integers(0, 4, (5_000, d)).astype(float)  # many copies and many ties
    for points, cents in ((grouped, middles), (grouped, grouped[:9]), (whole, whole[:6]), (whole, np.zeros((3, d))), (grouped, middles[:1])):
        block = block_of(points, rng)
        got, want = Cells(block).add_up(cents), add_up(block, square_norms(block, d), cents)[0]
        assert (got[:, d:] == want[:, d:]).all()
        np.testing.assert_allclose(got, want, rtol=1e-9)


def test_few_points_of_clear_groups_are_looked_at_singly():
    rng = np.random.default_rng(1)
    middles = rng.uniform(0, 1000, (8, 3))
    cells = Cells(block_of(middles[rng.integers(0, 8, 50_000)] + rng.normal(0, 5, (50_000, 3)), rng))
    cells.add_up(middles)
    assert cells.singly < 0.1
