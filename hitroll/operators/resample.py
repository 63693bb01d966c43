"""How far sums over reads would differ if the reads were drawn anew."""

from __future__ import annotations

import sys
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

DRAWS = 2_000
#: Part of the draws below and above the range.
OUTSIDE = 0.025


def redrawn_ranges(weights: DataFrame) -> DataFrame:
    """(name, total, low, high) for rows of (name, weight, reads): ``reads`` reads that each add ``weight``.

    Each read is drawn a Poisson number of times with mean 1. Reads of equal weight need not be
    drawn one by one, as their draws together are Poisson with their number as mean; so the
    work depends on the different weights and not on the reads. The same rows give the same range.
    """

    def draw(group: pa.Table) -> pa.Table:
        name = group["name"][0].as_py()
        rows = group.sort_by("weight")
        weight, reads = (rows[c].to_numpy().astype(np.int64) for c in ("weight", "reads"))
        random = np.random.default_rng(crc32((name or "").encode()))
        totals = np.zeros(DRAWS, np.int64)
        for w, n in zip(weight, reads):
            totals += w * random.poisson(n, DRAWS)
        totals.sort()
        edge = int(DRAWS * OUTSIDE)
        return pa.table({"name": [name], "total": [int(weight @ reads)], "low": [int(totals[edge])], "high": [int(totals[-1 - edge])]})

    # Executors need numpy and pyarrow for this, not the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return weights.groupBy("name").applyInArrow(draw, "name string, total long, low long, high long")
