"""Sheet parsing, the monthly index and the as-of and nearest-date joins, against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from macropanel.operators import documents as D
from macropanel.operators.indices import index_monthly
from macropanel.operators.joins import asof_backward
from macropanel.operators.sheets import data_start, first_rows, non_blank_rows

CELLS = "series_id long, path string, row_no int, cells array<string>, ingested_at timestamp"


def test_data_start_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    expected = {}
    for f in range(30):
        path = f"wb{f}.xlsx"
        n = rng.choice([3, 10, 40, 700])
        blank_share = rng.choice([0.0, 0.5, 0.95])
        nonblank = []
        for r in range(n):
            blank = r > 0 and rng.random() < blank_share
            cells = [None, " ", None] if blank else [None, f"v{r}", None]
            rows.append((1, path, r, cells, None))
            if not blank and r > 0:
                nonblank.append(r)
        if len(nonblank) >= 4:
            expected[path] = nonblank[3]
    df = spark.createDataFrame(rows, CELLS)
    got = {r.path: r.start_row for r in data_start(non_blank_rows(df), 4).collect()}
    assert got == expected


def test_few_rows_of_a_workbook_are_left_to_sort(spark):
    rows = spark.range(0, 4000, 1, 2).selectExpr("if(id % 1000 = 0, null, concat('wb', id % 2)) as path", "cast(4000 - id div 4 as int) as row_no")
    left = first_rows(rows, 3)
    assert left.count() <= 2 * 3 * 3  # two tasks with a batch each, three paths (null is one), three rows
    for path in ("wb0", "wb1"):
        least = sorted(r.row_no for r in rows.where(F.col("path") == path).collect())[:3]  # repeated rows count
        assert sorted(r.row_no for r in left.where(F.col("path") == path).collect())[:3] == least


def _observations(spark, rows):
    return spark.createDataFrame(rows, "series_id long, path string, row_no int, date date, component string, value double")


def test_index_monthly_rejects_repeats_and_shifts_base(spark):
    rows = []
    k = 0
    for m in range(26):
        if m == 5:
            continue  # one month missing: the base shifts for the next 12 rows
        d = dt.date(2013 + m // 12, m % 12 + 1, 1)
        for comp, v in (("general", 100 + m), ("food", 90 + m), ("fuel", 80.0 + m)):
            rows.append((1, "a", k, d, comp, float(v)))
            k += 1
    rows.append((2, "b", 0, dt.date(2013, 1, 1), "general", 1.0))
    rows.append((2, "b", 1, dt.date(2013, 1, 1), "general", 1.0))
    rows.append((2, "b", 2, dt.date(2013, 1, 1), "food", 1.0))
    rows.append((2, "b", 3, dt.date(2013, 1, 1), "fuel", 1.0))
    out = index_monthly(_observations(spark, rows)).orderBy("date").collect()
    assert {r.series_id for r in out} == {1}
    assert len(out) == 25
    assert out[11].cpi_general_yoy is None
    # row 12 is 2014-02 (13 months after 2013-01 because May 2013 is missing)
    assert out[12].date == dt.date(2014, 2, 1)
    assert abs(out[12].cpi_general_yoy - ((100 + 13) / 100 - 1) * 100) < 1e-12
    core = out[0].cpi_general - (out[0].cpi_food * 0.4563 + out[0].cpi_fuel * 0.0666)
    assert out[0].cpi_core == core


def test_asof_backward_matches_brute_force(spark):
    rng = random.Random(3)
    left, right = [], []
    for s in range(5):
        for i in range(40):
            left.append((s, i, dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 400))))
        for j in range(25):
            right.append((s, j, dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 400)), rng.choice([None, float(j)])))
    lf = spark.createDataFrame(left, "series_id long, id int, date date")
    rf = spark.createDataFrame(right, "series_id long, row_no int, date date, v double")
    got = {(r.series_id, r.id): (r._match.v if r._match else "none", r._match.row_no if r._match else None)
           for r in asof_backward(lf, rf, ["series_id"], "date", "date", ["v", "row_no"], right_order=["row_no"]).collect()}
    for s, i, d in left:
        cands = [(rd, rn, v) for rs, rn, rd, v in right if rs == s and rd <= d]
        if not cands:
            assert got[(s, i)] == ("none", None)
        else:
            best = max(cands, key=lambda c: (c[0], c[1]))
            assert got[(s, i)] == (best[2], best[1])


def test_nearest_match_band_and_ties(spark):
    links = spark.createDataFrame(
        [(1, "y", 0, "a", "u0", dt.date(2020, 1, 10)), (1, "y", 1, "b", "u1", dt.date(2020, 3, 10)),
         (1, "y", 2, "c", "u2", dt.date(2020, 5, 10)), (1, "y", 3, "d", "u3", None)],
        "series_id long, fiscal_year string, pos int, text string, href string, link_date date",
    )
    events = spark.createDataFrame(
        [(1, dt.date(2020, 1, 15)), (1, dt.date(2020, 3, 4)), (1, dt.date(2020, 5, 7)), (1, dt.date(2020, 5, 13))],
        "series_id long, date date",
    )
    got = {r.pos: (r.meeting_date, r.gap_days) for r in D.nearest_match(links, events).collect()}
    assert got == {0: (dt.date(2020, 1, 15), 5), 2: (dt.date(2020, 5, 7), -3)}


def test_nearest_match_equals_brute_force(spark):
    rng, first = random.Random(11), dt.date(1969, 12, 1)
    met = [(s, first + dt.timedelta(days=rng.randrange(400))) for s in (1, 2) for _ in range(25)]
    found = [(s, "1969-1970", i, "t", "u", first + dt.timedelta(days=rng.randrange(400))) for s in (1, 2) for i in range(80)]
    links = spark.createDataFrame(found, "series_id long, fiscal_year string, pos int, text string, href string, link_date date")
    expected = {}
    for s, _, pos, _, _, day in found:
        near = [(abs((d - day).days), d) for k, d in met if k == s and abs((d - day).days) <= 5]
        if near:
            expected[s, pos] = min(near)[1]
    got = D.nearest_match(links, spark.createDataFrame(met, "series_id long, date date")).collect()
    assert {(r.series_id, r.pos): r.meeting_date for r in got} == expected and len(got) == len(expected)


def test_links_of_one_catalog_file_are_dealt_to_many_tasks(spark):
    made = '{"2019-2020": [{"text": "a", "href": "b"}, {"text": "c", "href": "d"}]}'
    catalogs = spark.range(40).select(
        F.col("id").alias("catalog_id"), F.col("id").alias("series_id"), F.current_timestamp().alias("crawled_at"), F.lit(made).alias("catalog_json")
    ).coalesce(1)
    links = D.latest_links(catalogs)
    assert links.count() == 80
    assert links.select(F.spark_partition_id()).distinct().count() > 4
