import pytest

from stargauge.operators import sizing
from stargauge.sources.warehouse import read_table
from tests.support import settings


def test_shuffle_partitions_adapt_to_table_size_and_are_restored(
    spark, sample_dir, monkeypatch
):
    ratings = read_table(spark, sample_dir, "ratings")
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        with pytest.raises(OSError, match="stopped"), sizing.partitions_sized_for(
            ratings
        ):
            assert (
                sizing.get_shuffle_partitions(spark)
                == spark.sparkContext.defaultParallelism
            )
            raise OSError("stopped")
        assert sizing.get_shuffle_partitions(spark) == 5000

        monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES_PER_CORE", 1)
        with sizing.partitions_sized_for(ratings):
            assert sizing.get_shuffle_partitions(spark) == 5000


def test_fits_broadcast_respects_session_threshold(spark, sample_dir):
    ratings = read_table(spark, sample_dir, "ratings")
    assert sizing.fits_broadcast(ratings)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not sizing.fits_broadcast(ratings)
