"""Marginal totals for contingency tables."""

from pyspark.sql import DataFrame

from stargauge.operators.aggregates import sum_by
from stargauge.operators.joins import KeySkew, lookup
from stargauge.operators.sizing import with_reliable_size


def with_marginal_totals(
    cells: DataFrame, counts: DataFrame, column: str, *keys: str
) -> DataFrame:
    """Add ``n_<key>`` to ``cells`` for each key: the sum of ``column`` in ``counts`` by that key.

    ``counts`` should be materialized. A window function would give the same result, but would
    process all rows of a hot key in a single task.
    """
    for key in keys:
        totals = with_reliable_size(sum_by(counts, key, column=column, name=f"n_{key}"))
        cells = lookup(cells, totals, [key], skew=KeySkew(counts, [key]))
    return cells
