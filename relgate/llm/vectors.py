"""What the vector operators share: which vectors count, and turning columns into matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd

# Null, empty and zero vectors, and those with null or non-finite components, take part in nothing.
USABLE = (
    "vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    " and exists(embedding, x -> x <> 0)"
)


def matrix(column: pd.Series, size: int | None = None) -> np.ndarray:
    """Equally long vectors as the rows of a matrix in double precision."""
    if not len(column):
        return np.empty((0, size or 0))
    return np.stack(column.to_numpy()).astype(np.float64)
