"""Stores that outlive a run: kept apart by dataset, read only when sound, and continued after a failure."""

import pytest
from macropanel.plans import minutes
from macropanel.plans.panel import read_store


def test_a_missing_store_is_new_and_a_damaged_one_raises(spark, tmp_path):
    assert read_store(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer|magic|schema"):
        read_store(spark, str(tmp_path / "bad")).count()


def test_stored_minutes_are_not_cleaned_again(spark, data_root, tmp_path):
    folder, store = f"{data_root}/sf0.01", str(tmp_path / "corpus")
    first = minutes.minutes_collection(spark, folder, out_dir=str(tmp_path / "a"), store_dir=store)
    before = spark.read.parquet(store).count()
    second = minutes.minutes_collection(spark, folder, out_dir=str(tmp_path / "b"), store_dir=store)
    assert spark.read.parquet(store).count() == before > 0
    assert sorted(first.collect()) == sorted(second.collect())
