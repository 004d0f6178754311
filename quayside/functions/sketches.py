"""Approximate distinct counts from mergeable HLL sketches.

A sketch with 2^14 buckets has about 0.8% relative standard error.  Each
group's partial aggregate is one compact binary sketch, so map-side partial
aggregation stays small for hot groups, and sketches per day or channel can
be stored and merged later with ``hll_union_agg``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HLL_LG_BUCKETS = 14


def approx_distinct(c: Column | str, lg_buckets: int = HLL_LG_BUCKETS) -> Column:
    """Estimated number of distinct non-NULL values of ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_buckets))
