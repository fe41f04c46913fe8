import numpy as np
import pyarrow as pa

from storepanel.llm import bloom

INT64_LIMITS = np.iinfo(np.int64)


def hashes(seed, count):
    return np.random.default_rng(seed).integers(
        INT64_LIMITS.min, INT64_LIMITS.max, count
    )


def filter_of(spark, values):
    return bloom.build_bloom_filter(
        spark.createDataFrame(pa.table({"id": pa.array(values, pa.int64())}))
    )


def test_no_false_negatives_and_low_false_positive_rate(spark):
    members = np.append(hashes(1, 30_000), [0, -1, INT64_LIMITS.min, INT64_LIMITS.max])
    might_contain = filter_of(spark, [*members.tolist(), None, 0])
    assert might_contain(members).all()
    assert might_contain(hashes(2, 100_000)).mean() < 0.002


def test_size_cap_only_increases_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(bloom, "FILTER_CELLS", (1, 1 << 10))
    members = hashes(1, 24_000)
    might_contain = filter_of(spark, members)
    assert might_contain(members).all()
    assert 0.25 < might_contain(hashes(2, 100_000)).mean() < 0.35


def test_empty_filter_matches_nothing(spark):
    assert not filter_of(spark, [None])(hashes(2, 1_000)).any()
