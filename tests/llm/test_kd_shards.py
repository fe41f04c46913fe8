import itertools
import math
import random
import zlib

import pytest

from storepanel.llm import queries
from storepanel.llm.kd_shards import assign_shards
from tests.llm.corpus import sort_rows, read_rows, add_conflicting_columns
from tests.support import get_physical_plan

POINTS_SCHEMA = "id long, weight long, x double, y double, label string"


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_builds_24_balanced_shards_and_colocates_identical_texts(spark, medium_dir):
    result_df = queries.document_shards(spark, medium_dir)
    assert "Python" not in get_physical_plan(result_df)
    assignments = result_df.toPandas()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sort_rows(
        assignments[["doc_id", "size", "text_crc32"]].to_numpy().tolist()
    ) == sort_rows(expected)
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(24))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()
    groups = assignments.groupby("text_crc32")
    is_small = groups["size"].sum() <= assignments["size"].max()
    assert (groups.size()[is_small] > 1).any() and (
        groups.shard.nunique()[is_small] == 1
    ).all()
    assert_contiguous_slots(assignments)


def test_leaves_are_disjoint_boxes_split_at_weighted_medians(spark):
    rng = random.Random(3)
    coordinates = [(rng.random(), rng.random()) for _ in range(3_000)]
    rows = [
        (i, 1 + int(99 * x), x, 50 * y, None) for i, (x, y) in enumerate(coordinates)
    ]
    target = math.ceil(sum(row[1] for row in rows) / 4)
    points_df = spark.createDataFrame(rows, POINTS_SCHEMA)
    assignments = assign_shards(
        points_df, "id", "weight", ["x", "y"], target_bytes=target
    ).toPandas()

    shards = assignments.groupby("shard")
    assert shards.weight.sum().tolist() == pytest.approx([target] * 4, abs=150)
    low = shards[["x", "y"]].min()
    high = shards[["x", "y"]].max()
    for left, right in itertools.combinations(range(4), 2):
        assert (high.loc[left] <= low.loc[right]).any()
    # Weights increase with x, which shifts its weighted median; y is then the wider dimension.
    assert high.x[[0, 1]].tolist() == pytest.approx([math.sqrt(0.5)] * 2, abs=0.03)
    assert high.y[[0, 2]].tolist() == pytest.approx([25, 25], abs=3)
    assert (
        assignments.sort_values("slot")
        .groupby("shard")
        .id.is_monotonic_increasing.all()
    )


def test_handles_edge_cases_and_hot_key_with_tied_coordinates(
    spark, without_broadcasts
):
    rng = random.Random(4)
    edge_values = [None, math.nan, math.inf, -1e9, 0.5, 1e9]
    rows = [(i, 10, 1.0, None, "hot") for i in range(1_000)]
    rows += [
        (i, 10, rng.choice(edge_values), None, f"own {i // 2}")
        for i in range(1_000, 3_000)
    ]
    rows += [(None, None, None, None, None)] * 2 + [(7, -5, 2.0, None, "twice")] * 2
    points_df = add_conflicting_columns(
        spark.createDataFrame(rows, POINTS_SCHEMA), "shard", "slot", "tie", "bytes"
    )
    result_df = assign_shards(
        points_df, "id", "weight", ["x", "y", "label"], shards=5, together="label"
    )

    assert repr(sort_rows(result_df.drop("shard", "slot"))) == repr(
        sort_rows(points_df.drop("shard", "slot"))
    )
    assignments = result_df.toPandas()
    assert assignments.groupby("shard").weight.sum().tolist() == pytest.approx(
        [6_000] * 5, abs=50
    )
    shards_per_label = assignments.groupby("label", dropna=False).shard.nunique()
    assert shards_per_label.pop("hot") > 1 and (shards_per_label == 1).all()
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize("count", [0, 1])
def test_handles_fewer_rows_than_shards(spark, count):
    points_df = spark.createDataFrame([(1, 10, 0.0, 0.0, "")] * count, POINTS_SCHEMA)
    assignments = assign_shards(points_df, "id", "weight", ["x"], shards=3).collect()
    assert [(row.shard in range(3), row.slot) for row in assignments] == [
        (True, 0)
    ] * count


def test_requires_exactly_one_of_shards_or_target_bytes(spark):
    points_df = spark.createDataFrame([], POINTS_SCHEMA)
    for sizing_kwargs in ({}, {"shards": 0}, {"shards": 2, "target_bytes": 10}):
        with pytest.raises(ValueError, match="either"):
            assign_shards(points_df, "id", "weight", ["x"], **sizing_kwargs)
