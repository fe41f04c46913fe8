import numpy as np
import pytest

from storepanel.plans.exploration import store_segments
from tests.support import date, add_sequential_ids, run_sql, write_inputs


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_each_store_is_assigned_to_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = store_segments(spark, data_dir).toPandas().set_index("store").sort_index()
    panel = run_sql(data_dir, "panel").to_pandas().query("open == 1")
    averages = panel.groupby("store")[["sales", "customers"]].mean().dropna()
    assert np.allclose(result[["avg_sales", "avg_customers"]], averages)

    features = (averages - averages.mean()) / averages.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.sales.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) + 1 == result.segment).all()
    assert squared_distances.min(axis=1).sum() <= (features**2).to_numpy().sum() / 2


@pytest.mark.parametrize(
    ("sales", "segments"),
    [
        ([], []),
        ([5, 5], [1, 1]),
        ([9, 5, 5, 7], [3, 1, 1, 2]),
        ([5] * 30 + [100, 101, 200, 300], [1] * 30 + [2, 2, 3, 4]),
    ],
)
def test_clustering_handles_few_distinct_points(spark, tmp_path, sales, segments):
    base_row = {"date": date("2014-01-01"), "open": 1, "customers": 3}
    days = add_sequential_ids(
        add_sequential_ids([base_row | {"sales": value} for value in sales], "store")
    )
    data_dir = write_inputs(tmp_path, store_days=days, stores=days)
    result_df = store_segments(spark, data_dir).sort("store")
    assert [row.segment for row in result_df.collect()] == segments
