import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from stargauge.operators.ranking import running_sums, top_k_per_group
from tests.support import assert_rows_equal, create_df, settings


@pytest.mark.parametrize("by", [(), ("team",)], ids=["whole table", "per group"])
def test_running_sums_accumulate_across_partitions(spark, by):
    rng = random.Random(3)
    teams = ["hot"] * 10 + [None] * 4 + list("abcdef")
    rows = [(rng.choice(teams), number, rng.randint(0, 5)) for number in range(2000)]

    def get_group_key(row):
        return str(row[0]) if by else ""

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), -row[2], row[1])),
        get_group_key,
    ):
        group = list(group)
        sums = accumulate(row[2] for row in group)
        expected += [(*row, rank, next(sums)) for rank, row in enumerate(group, 1)]

    df = create_df(spark, rows, "team string, number int, points int")
    order_by = [F.desc("points"), "number"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            running_sums(df, order_by, by, rank=F.lit(1), so_far=F.col("points")),
            expected,
        )


def test_top_k_returns_at_most_k_rows_with_ties(spark):
    tied_rows = [("x", "9", 1), ("x", "10", 1), ("x", "99", 1)]
    df = create_df(spark, [*tied_rows, ("y", "1", 0)], "g string, id string, n int")
    assert_rows_equal(
        top_k_per_group(df, ["g"], [F.desc("n"), "id"], 2),
        [("x", "10", 1, 1), ("x", "9", 1, 2), ("y", "1", 0, 1)],
    )
