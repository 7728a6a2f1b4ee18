"""Upserts and incremental totals that merge incoming rows with existing ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"
ACTION_DELETED = "deleted"


def merge_by_key(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` and label each resulting row with its ``action``.

    Keys must be unique on each side. Values are compared null-safely, and a null is distinct
    from an empty string.
    """
    values = F.struct(*(name for name in existing.columns if name not in keys))
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), KEPT)
        .when(old == new, UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        existing.select(*keys, values.alias("old"))
        .join(incoming.select(*keys, values.alias("new")), list(keys), "full")
        .select(*keys, F.coalesce(new, old).alias("current"), action.alias("action"))
        .select(*keys, "current.*", "action")
    )


def add_to_stored_totals(
    deltas: DataFrame, existing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals by adding each non-key column of ``deltas`` to its existing value.

    ``existing`` must contain only keys found in ``deltas``, or be ``None`` if there is no table yet.
    """
    if existing is None:
        return deltas
    sums = (F.sum(name).alias(name) for name in deltas.columns if name not in keys)
    return (
        existing.select(*deltas.columns).unionByName(deltas).groupBy(*keys).agg(*sums)
    )
