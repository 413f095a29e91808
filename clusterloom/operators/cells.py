"""Points in small cells, so that most of a pass is decided a cell at a time.

Many models that cluster the same points share the work of sorting them by
place: the points are halved along the coordinate that varies most until a cell holds a
few dozen.  Each cell knows its centre, its radius and the sums over its points.
If every point of a cell must be nearest to the same centroid, the cell's sums
are added as they are; only the points of all other cells are looked at singly.
The labels are exactly those of :func:`clusterloom.operators.arrow_kernel.add_up`.
On points without groups hardly any cell is decided; ``singly`` tells.
"""

from __future__ import annotations

import numpy as np

from clusterloom.operators.arrow_kernel import CACHED_NUMBERS, add_up, square_norms

#: The least number of points in a cell, and of points whose variance tells how to halve a part.
CELL_POINTS, SPREAD_POINTS = 64, 64
#: Cells are worth making for so many models of the same points, and for so many points.
CELL_MODELS, CELLED_POINTS = 10, 2_000


class Cells:
    """The points of ``block`` (one column each: coordinates, a one and the hash parts) in cells of equal size.

    Points that are left over when the others are dealt evenly belong to no cell.
    """

    def __init__(self, block: np.ndarray):
        rows, n = block.shape
        self.d = rows - 3
        levels = max(0, (n // CELL_POINTS).bit_length() - 1)
        held = n >> levels << levels
        order = np.arange(held).reshape(1, -1)
        for _ in range(levels):
            some = order[:, :: max(1, order.shape[1] // SPREAD_POINTS)]
            widest = np.argmax([block[i][some].var(axis=1) for i in range(self.d)], axis=0)
            halves = np.argpartition(block[widest[:, None], order], order.shape[1] // 2, axis=1)
            order = np.take_along_axis(order, halves, axis=1).reshape(2 * len(order), -1)
        self.rest, self.cells = block[:, held:], block.take(order, axis=1)
        self.norms = square_norms(self.cells.reshape(rows, -1), self.d).reshape(order.shape)
        self.sums = self.cells.sum(axis=2)
        self.centres = self.sums[: self.d] / max(1, order.shape[1])
        self.radii = np.sqrt(sum((self.cells[i] - self.centres[i][:, None]) ** 2 for i in range(self.d)).max(axis=1, initial=0.0))
        #: The share of cells whose points the latest pass looked at singly.
        self.singly = 0.0

    def add_up(self, cents: np.ndarray) -> np.ndarray:
        """Per cluster the sums over its points, as the function of the same name gives them."""
        distance = -2.0 * (cents @ self.centres) + (cents * cents).sum(axis=1)[:, None]
        nearest = distance.argmin(axis=0)
        between = np.sqrt(((cents[:, None] - cents[None]) ** 2).sum(axis=2))
        # Half a gap of squared distances, divided by ``between``, is how far the centre is from the border of two clusters.
        gap = distance - distance.min(axis=0) - 2.0 * self.radii * between[:, nearest]
        slack = 16 * (self.d + 2) * np.finfo(np.float64).eps
        clear = gap > slack * (square_norms(self.centres, self.d) + self.radii**2 + np.abs(distance))
        whole = clear.sum(axis=0) == len(cents) - 1
        member = np.zeros(distance.shape)
        member[nearest[whole], np.flatnonzero(whole)] = 1.0
        sums = member @ self.sums.T + add_up(self.rest, square_norms(self.rest, self.d), cents)[0]
        single, (rows, _, size) = np.flatnonzero(~whole), self.cells.shape
        self.singly = len(single) / len(whole)
        step = max(1, CACHED_NUMBERS // (len(cents) * size))
        for start in range(0, len(single), step):
            some = single[start : start + step]
            sums += add_up(self.cells.take(some, axis=1).reshape(rows, -1), self.norms[some].ravel(), cents)[0]
        return sums
