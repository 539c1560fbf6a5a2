"""Get-or-build semantics of the feature snapshot store."""

import pytest

from lapse.sources.files import list_files
from lapse.sources.snapshots import FeatureStore, MissingSnapshot


def test_get_or_build_reuses_and_isolates_keys(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "store"))
    calls = []

    def build(n):
        def make():
            calls.append(n)
            return spark.range(n).withColumnRenamed("id", "x")
        return make

    rows, built = store.get_or_build("fam", "2017-01-31", {"p": 1}, build(3))
    assert built and rows.count() == 3
    files = list_files(spark, store.folder("fam", "2017-01-31", {"p": 1}), ".parquet")
    rows, built = store.get_or_build("fam", "2017-01-31", {"p": 1}, build(5))
    assert not built and rows.count() == 3 and calls == [3]
    assert list_files(spark, store.folder("fam", "2017-01-31", {"p": 1}), ".parquet") == files
    other, built = store.get_or_build("fam", "2017-01-31", {"p": 2}, build(5))
    assert built and other.count() == 5
    later, _ = store.get_or_build("fam", "2017-02-28", {"p": 1}, build(7))
    assert later.count() == 7
    store.write(spark.range(2).withColumnRenamed("id", "x"), "fam", "2017-01-31", {"p": 1})
    assert store.read("fam", "2017-01-31", {"p": 1}).count() == 2
    assert store.read("fam", "2017-01-31", {"p": 2}).count() == 5


def test_missing_key_without_input_fails(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "store"))
    with pytest.raises(MissingSnapshot):
        store.get_or_build("fam", "2017-01-31", {}, None)
    with pytest.raises(MissingSnapshot):
        store.read("fam", "2017-01-31", {})
