"""Skew-aware equi-joins that keep partitions balanced when a join key is hot."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.sizing import (
    fits_broadcast,
    with_reliable_size,
    get_shuffle_partitions,
)

SALT = "_salt"
_N_SALTS = "_n_salts"
SKEW_SAMPLE_FRACTION = 0.02
# Keys with fewer sampled rows cannot be estimated reliably and are too small to cause skew.
_MIN_SAMPLED_ROWS = 20


class KeySkew:
    """Detects hot keys on first use and salts them to avoid oversized partitions.

    A sampled ``fraction`` of the rows determines the number of salts per key; sampling never
    affects which rows are joined. For a many-to-many join, set ``power`` to 2 to weight each key
    by its output row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        fraction: float = SKEW_SAMPLE_FRACTION,
        power: int = 1,
    ) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._fraction = fraction
        self._power = power

    @cached_property
    def hot_keys(self) -> DataFrame | None:
        """The keys that would fill more than half a partition, with their salt counts.

        Regardless of table size, there are fewer such keys than twice the number of shuffle
        partitions, so they are safe to collect and broadcast.
        """
        spark = self._rows.sparkSession
        sample = self._rows.select(*self._keys).sample(self._fraction, seed=0)
        counts = sample.groupBy(*self._keys).count()
        load = F.col("count") ** self._power
        share = load / counts.agg(F.sum(load)).scalar()
        hot_df = (
            counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS)
            .withColumn(
                _N_SALTS, F.ceil(share * 2 * get_shuffle_partitions(spark)).cast("int")
            )
            .filter(F.col(_N_SALTS) > 1)
            .drop("count")
        )
        collected = hot_df.toArrow()
        return (
            spark.createDataFrame(collected, hot_df.schema)
            if collected.num_rows
            else None
        )

    def _with_salt_count(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self.hot_keys), self._keys, "left").fillna(
            {_N_SALTS: 1}
        )

    @property
    def join_keys(self) -> list[str]:
        """The columns on which ``scatter`` and ``replicate`` results are joined."""
        return self._keys if self.hot_keys is None else [*self._keys, SALT]

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of that key's salts.

        Hashing the partition ID spreads out duplicate rows. Unlike a random number, it is stable
        across task retries, so no row is missed or joined twice.
        """
        if self.hot_keys is None:
            return facts
        hashable_cols = (name for name, dtype in facts.dtypes if "map<" not in dtype)
        salt = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), F.col(_N_SALTS))
        return self._with_salt_count(facts).withColumn(SALT, salt).drop(_N_SALTS)

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt."""
        if self.hot_keys is None:
            return dimension
        salts = F.explode(F.sequence(F.lit(0), F.col(_N_SALTS) - 1))
        return self._with_salt_count(dimension).withColumn(SALT, salts).drop(_N_SALTS)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew: KeySkew | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to ``dimension``.

    A dimension within the broadcast threshold is broadcast to avoid shuffling the facts. A
    larger one uses a shuffle join with only the hot keys salted. Pass ``skew`` to detect hot
    keys on a table that is cheaper to read than ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the unmatched rows of salted keys")
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    skew = skew or KeySkew(facts, keys)
    return (
        skew.scatter(facts)
        .join(skew.replicate(dimension), skew.join_keys, how)
        .drop(SALT)
    )


class IterativeLookupJoin(AbstractContextManager):
    """An inner join of materialized ``facts`` to values that change on each iteration.

    The values must always cover the same keys, since their size is checked only on the first
    iteration. Small values are broadcast. Otherwise the facts are salted, partitioned, sorted and
    cached, so each iteration shuffles only the values. Exiting the context unpersists the cache.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]) -> None:
        self._facts = facts
        self._keys = list(keys)
        self._skew = KeySkew(facts, keys)
        self._is_measured = False
        self._laid_out: DataFrame | None = None

    def join(self, values: DataFrame) -> DataFrame:
        """Join the facts to this iteration's ``values``, which have one row per key."""
        if not self._is_measured:
            self._is_measured = True
            values = with_reliable_size(values)
            if not fits_broadcast(values):
                self._lay_out()
        if self._laid_out is None:
            return self._facts.join(F.broadcast(values), self._keys)
        salted = self._skew.replicate(values).hint("merge")
        return self._laid_out.join(salted, self._skew.join_keys).drop(SALT)

    def _lay_out(self) -> None:
        self._laid_out = (
            self._skew.scatter(self._facts)
            .repartition(
                get_shuffle_partitions(self._facts.sparkSession), *self._skew.join_keys
            )
            .sortWithinPartitions(*self._skew.join_keys)
            .persist()
        )
        # The planner uses a cached table's partitioning only after the cache is materialized.
        self._laid_out.count()

    def __exit__(self, *_: object) -> None:
        if self._laid_out is not None:
            self._laid_out.unpersist()


def filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` with a null-safe semi or anti join on ``keys``."""
    keys_df = other.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    return rows.join(
        keys_df, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )


def keep_matching(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the ``rows`` that match a row of ``keys_df`` on all of its columns."""
    other = F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
    return filter_by_keys(rows, other, keys_df.columns)
