"""Jobs that put several results together, held against the jobs they draw on and against plain loops."""

import datetime as dt
import re

import pytest

from macropanel.operators import documents as D
from macropanel.plans import explore, minutes
from macropanel.sources.files import read_text_corpus, write_text_corpus


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_link_catalogs_are_built_once(spark, folder, tmp_path):
    store = str(tmp_path / "catalogs")
    first = minutes.link_catalog_build(spark, folder, store).collect()
    again = minutes.link_catalog_build(spark, folder, store).collect()
    key = lambda r: (r.series_id, r.fiscal_year)
    assert sorted(first, key=key) == sorted(again, key=key)
    assert {key(r) for r in first} == {key(r) for r in explore.fiscal_years(spark, folder).collect()}
    assert len({key(r) for r in first}) == len(first) and any(r.links for r in first)


def test_a_failed_listing_is_told_from_a_missing_one(spark):
    years = spark.createDataFrame([(1, "2019-2020"), (1, "2020-2021"), (1, "2021-2022")], "series_id long, fiscal_year string")
    at = dt.datetime(2024, 1, 1)
    pages = spark.createDataFrame(
        [(1, 1, "u?year=2019-2020", at, 404), (2, 1, "u?year=2020-2021", at, 200), (3, 1, "u?year=2020-2021", at, 200), (4, 1, "u?year=2020-2021", at, 404)],
        "page_id long, series_id long, url string, fetched_at timestamp, http_status int",
    )
    got = {r.fiscal_year: (r.page_id, r.failed) for r in D.listing_pages(years, pages).collect()}
    assert got == {"2019-2020": (None, True), "2020-2021": (3, False), "2021-2022": (None, False)}


def test_text_files_come_back_unchanged(spark, folder, tmp_path):
    root = str(tmp_path / "corpus")
    rows = [(1, dt.date(2020, 2, 6), ' "a"\r\nb\n\n é€ '), (1, dt.date(2020, 4, 1), ""), (2, dt.date(2020, 2, 6), "x")]
    write_text_corpus(spark.createDataFrame(rows, "series_id long, date date, text string"), root)
    (tmp_path / "corpus" / "series_id=1" / "2020-02-31.txt").write_text("no such day")
    (tmp_path / "corpus" / "series_id=1" / "notes.txt").write_text("not a meeting")
    write_text_corpus(spark.createDataFrame([(2, dt.date(2020, 2, 6), "changed")], "series_id long, date date, text string"), root)
    assert sorted(map(tuple, read_text_corpus(spark, root).collect())) == sorted(rows)
    want = minutes.minutes_corpus(spark, folder).drop("url").collect()
    for _ in range(2):
        assert sorted(minutes.text_corpus(spark, folder, str(tmp_path / "minutes")).collect()) == sorted(want)
