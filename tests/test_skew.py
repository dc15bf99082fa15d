import random

import pytest
from pyspark.sql import functions as F

from lienbook.operators.skew import (
    SkewAwareRows,
    PrecedingMax,
    Lag,
    PrecedingSum,
    broadcast_if_small,
    number_rows,
)
from lienbook.session import configured, create_small_dataframe
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("hot_keys")


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing so that hot keys span multiple partitions even in small shuffles."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = (
        ["hot"] * 1500
        + [None] * 900
        + [f"loan {rng.randrange(40)}" for _ in range(600)]
    )
    return [
        (key, rng.randrange(5), position, rng.choice([None, *range(9)]))
        for position, key in enumerate(keys)
    ]


@pytest.fixture
def keyed(spark, rows):
    return SkewAwareRows.split(
        create_small_dataframe(
            spark, rows, "key string, part int, place int, value int"
        ),
        ["key"],
    )


def test_only_high_frequency_keys_are_classified_as_hot(keyed):
    assert collect_sorted_rows(keyed.hot.select("key").distinct()) == [
        (None,),
        ("hot",),
    ]


def test_look_back_across_partitions_matches_single_pass(keyed, rows):
    value_col = F.col("value")
    expected = []
    values_by_key = {}
    for key, _, position, value in sorted(rows, key=lambda row: row[1:3]):
        preceding = values_by_key.setdefault(key, [])
        non_null = [x for x in preceding if x is not None]
        expected.append(
            (
                position,
                preceding[-1] if preceding else None,
                sum(non_null),
                max(non_null, default=None),
            )
        )
        preceding.append(value)

    window_functions = {
        "prior": Lag(F.struct(value_col)),
        "total": PrecedingSum(value_col),
        "peak": PrecedingMax(value_col),
    }
    actual_df = keyed.look_back(["part", "place"], **window_functions).frame()
    assert collect_sorted_rows(
        actual_df, "place", "prior.value", "total", "peak"
    ) == sorted(expected)


def test_hot_key_is_distributed_across_partitions(keyed):
    windowed_df = keyed.look_back(["place"], total=PrecedingSum(F.col("value"))).frame()
    actual = collect_sorted_rows(
        windowed_df.select("key", F.spark_partition_id(), "total")
    )
    assert len({partition_id for key, partition_id, _ in actual if key == "hot"}) > 1


def test_last_row_per_part(keyed, rows):
    last_by_group = {
        (key, part): (position, value) for key, part, position, value in rows
    }
    assert collect_sorted_rows(
        keyed.last_per("part", "place").frame(), "place", "value"
    ) == sorted(last_by_group.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_matches_plain_join(spark, keyed, how):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("loan 3", 2), ("unused", 3)], "key string, label int"
    )
    assert collect_sorted_rows(
        keyed.join(lookup_df, how).frame()
    ) == collect_sorted_rows(keyed.frame().join(lookup_df, "key", how))


@pytest.mark.parametrize("count", [0, 20, 2000])
def test_rows_are_numbered_without_gaps(spark, count):
    numbered_df = number_rows(
        spark.range(count).selectExpr("-id AS value"), ["value"], "number"
    )
    assert collect_sorted_rows(numbered_df, "number", "value") == [
        (number, number - count) for number in range(1, count + 1)
    ]


def test_table_is_broadcast_only_within_size_limit(spark):
    names_df = create_small_dataframe(spark, [("x" * 1000,), (None,)], "name string")
    assert broadcast_if_small(names_df, max_bytes=1000) is names_df
    assert broadcast_if_small(names_df, max_bytes=2000) is not names_df
