"""The review log: current results, resuming, and continuous ingestion."""

import contextlib
import datetime as dt
import io
import tempfile
from macropanel.operators.documents import minutes_corpus
from macropanel.sources.tables import SCHEMAS
from macropanel.streaming.review_log import current_results, start_review_ingest

T = dt.datetime


def log_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["review_log"])


def sample_log(spark):
    # made-up review attempts for the test
    d = dt.date(2020, 1, 5)
    return log_rows(spark, [
        (1, d, T(2024, 1, 1), "food", "diverging", "s1", "e1", None),
        (1, d, T(2024, 1, 2), "core", "aligned", "s2", "e2", None),
        (1, d, T(2024, 1, 2), "core", "aligned", "s2", "e2", None),
        (1, d, T(2024, 1, 2), "core", "aligned", "a", "e0", None),
        (1, d, T(2024, 1, 3), None, None, None, None, "timeout"),
        (1, dt.date(2020, 3, 5), T(2024, 1, 3), None, None, None, None, "invalid response"),
    ])


def test_streaming_ingest_appends_each_attempt_once(spark):
    root = tempfile.mkdtemp(prefix="review-stream-")
    incoming, log_dir, ckpt = f"{root}/incoming", f"{root}/log", f"{root}/ckpt"
    sample_log(spark).write.parquet(f"{incoming}/batch1")
    q = start_review_ingest(spark, incoming, log_dir, ckpt, available_now=True)
    q.awaitTermination(120)
    first = current_results(spark, log_dir).collect()
    log_rows(spark, [(1, dt.date(2020, 3, 5), T(2024, 2, 1), "fuel", "diverging", "s", "e", None)]).write.parquet(f"{incoming}/batch2")
    q = start_review_ingest(spark, incoming, log_dir, ckpt, available_now=True)
    q.awaitTermination(120)
    assert spark.read.parquet(log_dir).count() == 7
    assert len(first) == 1 and len(current_results(spark, log_dir).collect()) == 2


def plan(df):
    """The physical plan, one operator a line."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()
