"""Minutes jobs: from crawled link catalogs and stored pages to one cleaned document per meeting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macropanel.operators import documents as D
from macropanel.operators import summaries as S
from macropanel.plans.panel import Panel, panel, read_store
from macropanel.sources import files


def _dated_links(p: Panel) -> DataFrame:
    return p.keep("dated_links", lambda: D.parse_link_dates(D.latest_links(p.table("link_catalogs"))))


def _matched(p: Panel) -> DataFrame:
    return p.keep("matched_links", lambda: D.nearest_match(_dated_links(p), p.events))


def _cleaned(p: Panel) -> DataFrame:
    return D.strip_boilerplate(D.page_text(p.table("minutes_pages")))


def _chosen(p: Panel) -> DataFrame:
    return p.keep("chosen_pages", lambda: D.minutes_pages(_matched(p), p.table("minutes_pages")))


def _corpus(p: Panel) -> DataFrame:
    return p.keep("minutes_corpus", lambda: D.minutes_corpus(_chosen(p), p.table("minutes_pages")))


def link_catalog_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawl's links, one row per link."""
    return D.link_catalog_flatten(panel(spark, folder).table("link_catalogs"))


def latest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each series' latest crawl."""
    return D.latest_links(panel(spark, folder).table("link_catalogs"))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes anchors found in stored listing pages."""
    return D.extract_links(panel(spark, folder).table("minutes_pages"))


def parse_link_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Meeting date stated in each current link."""
    return _dated_links(panel(spark, folder))


def nearest_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated link matched to the nearest meeting within five days."""
    return _matched(panel(spark, folder))


def unmatched_links(spark: SparkSession, folder: str) -> DataFrame:
    """Current links without a meeting match, with the reason."""
    p = panel(spark, folder)
    return D.unmatched_links(_dated_links(p), _matched(p))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of each stored page."""
    return D.page_text(panel(spark, folder).table("minutes_pages"))


def strip_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Page text without empty, navigation and footer lines."""
    return _cleaned(panel(spark, folder))


def minutes_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned minutes document per matched meeting."""
    return _corpus(panel(spark, folder))


def link_catalog_build(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Minutes links of every fiscal year with a meeting, from the stored listing pages.

    New years are appended to the catalog store as JSON per series, from fiscal year to links; saved years are not
    read again. A year whose listing page was never fetched well is returned without links but not saved, so the
    next run tries it again.
    """
    p = panel(spark, folder)
    store = store_dir or p.store_dir("link_catalogs")
    schema = StructType.fromDDL("series_id bigint, catalog_json string")

    def saved_years() -> DataFrame | None:
        catalogs = read_store(spark, store, schema)
        if catalogs is None:
            return None
        return catalogs.select("series_id", F.explode(F.from_json("catalog_json", files.CATALOG_TYPE)).alias("fiscal_year", "links"))

    years, pages, known = S.fiscal_years(p.events), p.table("minutes_pages"), saved_years()
    todo = years if known is None else years.join(known, ["series_id", "fiscal_year"], "left_anti")
    built = D.year_links(D.listing_pages(todo, pages), pages).filter(~F.col("failed"))
    entries = F.map_from_entries(F.collect_list(F.struct("fiscal_year", "links")))
    built.groupBy("series_id").agg(F.to_json(entries).alias("catalog_json")).write.mode("append").parquet(store)
    known = saved_years()
    failed = years.join(known, ["series_id", "fiscal_year"], "left_anti").withColumn("links", F.array().cast(known.schema["links"].dataType))
    return known.unionByName(failed)


def text_corpus(spark: SparkSession, folder: str, corpus_dir: str | None = None) -> DataFrame:
    """The minutes as text files, one per meeting in its series' folder, read back as a table; existing files stay."""
    p = panel(spark, folder)
    root = corpus_dir or p.store_dir("text_corpus")
    files.write_text_corpus(_corpus(p).select("series_id", F.col("meeting_date").alias("date"), "text"), root)
    return files.read_text_corpus(spark, root).select("series_id", F.col("date").alias("meeting_date"), "text")


def minutes_collection(spark: SparkSession, folder: str, out_dir: str | None = None, store_dir: str | None = None) -> DataFrame:
    """The whole minutes job.

    Saves each series' current link catalog as JSON, writes the link index and the unmatched links,
    and appends to the document store only meetings it does not hold yet. Returns counts per series
    with current links.
    """
    p = panel(spark, folder)
    out = out_dir or p.output_dir("minutes_collection")
    store = store_dir or p.store_dir("minutes_corpus")
    links = D.latest_links(p.table("link_catalogs"))
    dated = _dated_links(p)
    matched = _matched(p)
    unmatched = D.unmatched_links(dated, matched)
    chosen = _chosen(p)

    files.links_to_catalog_json(links).write.mode("errorifexists").json(f"{out}/link_catalogs")
    matched.write.mode("errorifexists").parquet(f"{out}/link_index")
    unmatched.write.mode("errorifexists").parquet(f"{out}/unmatched_links")
    stored = read_store(spark, store)
    missing_docs = chosen if stored is None else chosen.join(stored, ["series_id", "meeting_date"], "left_anti")
    D.minutes_corpus(missing_docs, p.table("minutes_pages")).write.mode("append").parquet(store)

    years = S.fiscal_years(p.events)
    linked_years = links.select("series_id", "fiscal_year").distinct()
    missing = years.join(linked_years, ["series_id", "fiscal_year"], "left_anti")
    counts = [
        links.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_links")),
        matched.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_matched")),
        unmatched.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_unmatched")),
        chosen.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_documents")),
        missing.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_missing_years")),
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.join(c, "series_id", "left")
    names = ["n_links", "n_matched", "n_unmatched", "n_documents", "n_missing_years"]
    return result.select("series_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])
