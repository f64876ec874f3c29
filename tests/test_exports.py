"""Single-component extraction, the forecast tail and the CSV round trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from macropanel.operators import forecast as FC
from macropanel.operators.sheets import index_observations
from macropanel.plans import forecasting

CELLS = "series_id long, path string, row_no int, cells array<string>, ingested_at timestamp"


def _row(no, month, label, value):
    return [str(no), month, label, None, None, None, None, "Final", value, None]


def test_component_extract_takes_exact_labels_after_the_titles(spark):
    titles = [["Index numbers by group"] + [None] * 9, ["Combined"] + [None] * 9, ["Base 2012"] + [None] * 9, ["Notes"] + [None] * 9]
    sheet = [["serial", "month", "group"] + [None] * 7]
    sheet += [titles[0], [None] * 10, titles[1], titles[2], titles[3]]
    sheet += [
        _row(1, "JAN-2013", "A.3) Shelter", "101.5"),
        [None] * 10,
        _row(2, "Feb-2013", "A.3) Shelter", " 102.0* "),
        _row(3, "MAR-2013", "A.3) Shelter ", "103.0"),  # trailing blank: not the exact label
        _row(4, "APR-2013", "a.3) shelter", "104.0"),  # lower case: not the exact label
        _row(5, "MAY-2013", "A.3) Shelter", "NA"),
        _row(6, "May-2013", "A.3) Shelter", "105.5"),
        _row(7, "June-2013", "A.3) Shelter", "106.0"),  # spelled-out month: dropped
        _row(8, "JUL-2013", "A) General Index", "107.0"),
    ]
    df = spark.createDataFrame([(7, "wb.xlsx", i, c, None) for i, c in enumerate(sheet)], CELLS)
    got = index_observations(df, labels={"A.3) Shelter": "cpi_shelter"})
    rows = sorted((r.row_no, r.date, r.value) for r in got.collect())
    assert rows == [
        (6, dt.date(2013, 1, 1), 101.5),
        (8, dt.date(2013, 2, 1), None),
        (11, dt.date(2013, 5, 1), None),
        (12, dt.date(2013, 5, 1), 105.5),
    ]


def test_forecast_tail_is_the_future_rows_rounded(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for months in (1, 6, 24):
        tail = forecasting.forecast_tail(spark, folder, months)
        rows = tail.collect()
        assert rows and all(1 <= r.step <= months for r in rows)
        per_series = {}
        for r in rows:
            per_series.setdefault(r.series_id, []).append(r)
        assert all(len(v) == months for v in per_series.values())
        full = forecasting.forecast_predict(spark, folder, months).filter(F.col("is_future")).collect()
        want = {(r.series_id, r.ds.isoformat()): r for r in full}
        assert len(want) == len(rows)
        for r in rows:
            w = want[(r.series_id, r.ds)]
            assert abs(r.yhat - w.yhat) <= 0.005 + 1e-9 and abs(r.yhat_upper - w.yhat_upper) <= 0.005 + 1e-9
            assert r.yhat == round(r.yhat, 2)


@pytest.mark.parametrize("months", [0, 25, -1, 2.5, None, True])
def test_forecast_tail_rejects_other_lengths(spark, data_root, months):
    with pytest.raises(ValueError):
        forecasting.forecast_tail(spark, f"{data_root}/sf0.001", months)
    with pytest.raises(ValueError):
        FC.forecast_tail(None, months)


def test_csv_scan_keeps_null_empty_and_awkward_text_apart(spark, tmp_path):
    from macropanel.sources import files

    rows = [
        (1, None, None, dt.date(2020, 1, 31)),
        (2, "", 0.0, None),
        (3, "  padded  ", -1.5e-300, dt.date(1999, 12, 31)),
        (4, "comma, inside", 1e300, dt.date(2024, 2, 29)),
        (5, 'say "hi"', 0.1 + 0.2, dt.date(2000, 1, 1)),
        (6, "two\nlines", float("inf"), dt.date(2000, 1, 2)),
        (7, "\\N", -0.0, dt.date(2000, 1, 3)),
    ]
    df = spark.createDataFrame(rows, "id long, text string, x double, d date")
    path = str(tmp_path / "awkward")
    files.csv_sink(df, path)
    back = files.csv_scan(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
