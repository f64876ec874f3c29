"""Minutes documents: link catalogs, link dates, meeting matching, page text and the document corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.parsing import parse_last_date
from macropanel.functions.text import ANCHOR_RE, BOILERPLATE_PHRASES, anchor_href, anchor_text, strip_lines, visible_text
from macropanel.session import spread_evenly
from macropanel.sources.files import CATALOG_TYPE

# Largest distance, in days, between a link's stated date and the meeting it documents.
MATCH_TOLERANCE_DAYS = 5

# Link text that marks an anchor as a minutes release.
MINUTES_PHRASE = "Minutes of the Policy Committee Meeting"


def link_catalog_flatten(catalogs: DataFrame) -> DataFrame:
    """One row per catalog, fiscal year and link, with the link's 0-based position in its year."""
    years = catalogs.select(
        "catalog_id", "series_id", F.explode(F.from_json("catalog_json", CATALOG_TYPE)).alias("fiscal_year", "links")
    )
    return years.select("catalog_id", "series_id", "fiscal_year", F.posexplode("links").alias("pos", "link")).select(
        "catalog_id", "series_id", "fiscal_year", "pos", F.col("link.text").alias("text"), F.col("link.href").alias("href")
    )


def latest_catalogs(catalogs: DataFrame) -> DataFrame:
    """Each series' latest crawl (ties to the larger ``catalog_id``)."""
    latest = catalogs.groupBy("series_id").agg(F.max_by("catalog_id", F.struct("crawled_at", "catalog_id")).alias("catalog_id"))
    return catalogs.join(latest, ["series_id", "catalog_id"], "left_semi")


def latest_links(catalogs: DataFrame) -> DataFrame:
    """Links of each series' latest crawl only.

    Catalogs are small packed texts that hold many links, so a single file of them would give all links to one task.
    They are dealt out before they are unpacked.
    """
    return link_catalog_flatten(spread_evenly(latest_catalogs(catalogs), "catalog_id")).drop("catalog_id")


def parse_link_dates(links: DataFrame) -> DataFrame:
    """Add the meeting date stated in each link's text (null when it names none)."""
    return links.select("series_id", "fiscal_year", "pos", "text", "href", parse_last_date(F.col("text")).alias("link_date"))


def nearest_match(dated_links: DataFrame, events: DataFrame, tolerance_days: int = MATCH_TOLERANCE_DAYS) -> DataFrame:
    """Match each dated link to the nearest meeting of its series within the tolerance; ties go earlier.

    The band condition becomes an equi-join on (series, stretch), where a stretch is ``2 * tolerance + 1`` days long. A
    link is in one stretch; a meeting, of which only the date is needed, is in the one or two that its band touches.
    So links are not multiplied, and each meets only the few meetings near its stretch. The closest one wins.
    """
    def stretch(days: Column) -> Column:
        return F.floor(days / (2 * tolerance_days + 1))

    day = F.unix_date("meeting_date")
    near = F.explode(F.sequence(stretch(day - tolerance_days), stretch(day + tolerance_days))).alias("_stretch")
    meetings = events.select("series_id", F.col("date").alias("meeting_date")).distinct().select("series_id", "meeting_date", near)
    cands = dated_links.filter(F.col("link_date").isNotNull()).withColumn("_stretch", stretch(F.unix_date("link_date")))
    gap = F.datediff("meeting_date", "link_date")
    # merged, as a packed file of meetings can look small enough to be sent whole to every task
    joined = cands.join(meetings.hint("merge"), ["series_id", "_stretch"]).filter(F.abs(gap) <= tolerance_days)
    best = joined.groupBy("series_id", "fiscal_year", "pos").agg(
        F.min_by(F.struct("meeting_date", "text", "href"), F.struct(F.abs(gap), F.col("meeting_date"))).alias("m"),
        F.first("link_date").alias("link_date"),
    )
    return best.select(
        "series_id",
        "fiscal_year",
        "pos",
        F.col("m.meeting_date").alias("meeting_date"),
        F.datediff("m.meeting_date", "link_date").alias("gap_days"),
        F.col("m.text").alias("scraped_text"),
        F.col("m.href").alias("url"),
    )


def unmatched_links(dated_links: DataFrame, matched: DataFrame) -> DataFrame:
    """Links without a match, with the reason: no date in the text, or no meeting in range."""
    rest = dated_links.join(matched.select("series_id", "fiscal_year", "pos"), ["series_id", "fiscal_year", "pos"], "left_anti")
    reason = F.when(F.col("link_date").isNull(), "no_date").otherwise("no_meeting_in_range")
    return rest.select("series_id", "fiscal_year", "pos", "text", "link_date", reason.alias("reason"))


def page_text(pages: DataFrame) -> DataFrame:
    """Visible body text of each page fetched with status 200."""
    ok = pages.filter(F.col("http_status") == 200)
    return ok.select("page_id", "series_id", "url", visible_text(F.col("html")).alias("text"))


def strip_boilerplate(texts: DataFrame, phrases: Sequence[str] = BOILERPLATE_PHRASES) -> DataFrame:
    """Trimmed non-empty lines without navigation or footer phrases."""
    return texts.select("page_id", "series_id", "url", strip_lines(F.col("text"), phrases).alias("clean_text"))


def extract_links(pages: DataFrame, phrase: str = MINUTES_PHRASE) -> DataFrame:
    """Anchors of status-200 pages whose text contains ``phrase`` (case-sensitive), with their position."""
    ok = pages.filter(F.col("http_status") == 200)
    anchors = ok.select("page_id", "series_id", F.posexplode(F.regexp_extract_all("html", F.lit(ANCHOR_RE), 0)).alias("pos", "a"))
    found = anchors.select("page_id", "series_id", "pos", anchor_text(F.col("a")).alias("text"), anchor_href(F.col("a")).alias("href"))
    return found.filter(F.contains("text", F.lit(phrase)))


def listing_pages(years: DataFrame, pages: DataFrame) -> DataFrame:
    """Per fiscal year, the latest good fetch of its listing page (null if none), and whether only bad ones exist.

    The URL of a year's listing page ends in ``year=`` and the year's label.
    """
    good = F.col("http_status") == 200
    listed = pages.select("series_id", "page_id", "fetched_at", good.alias("good"), F.regexp_extract("url", "year=([0-9]{4}-[0-9]{4})$", 1).alias("fiscal_year"))
    latest = F.max_by(F.when(F.col("good"), F.col("page_id")), F.when(F.col("good"), F.struct("fetched_at", "page_id")))
    found = listed.filter(F.col("fiscal_year") != "").groupBy("series_id", "fiscal_year").agg(latest.alias("page_id"), (~F.bool_or("good")).alias("failed"))
    return years.join(found, ["series_id", "fiscal_year"], "left").withColumn("failed", F.coalesce("failed", F.lit(False)))


def year_links(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """The minutes links of each year's listing page in page order, an empty list where there are none."""
    chosen = pages.join(listings.select("page_id"), "page_id", "left_semi")
    links = extract_links(chosen).groupBy("page_id").agg(F.array_sort(F.collect_list(F.struct("pos", "text", "href"))).alias("l"))
    plain = F.transform("l", lambda x: F.struct(x["text"].alias("text"), x["href"].alias("href")))
    none = F.array().cast("array<struct<text:string,href:string>>")
    return listings.join(links, "page_id", "left").select("series_id", "fiscal_year", "failed", F.coalesce(plain, none).alias("links"))


def minutes_pages(matched: DataFrame, pages: DataFrame) -> DataFrame:
    """The page that holds each matched meeting's minutes: ``series_id, meeting_date, url, page_id``.

    Each matched link takes the latest fetch of its URL (ties to the larger ``page_id``); per meeting the
    link with the smallest absolute gap wins, then the earliest fiscal year and position. Meetings whose
    links were never fetched are skipped. No page body is read.
    """
    fetched = pages.filter(F.col("http_status") == 200).groupBy("series_id", "url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    best = matched.join(fetched, ["series_id", "url"]).groupBy("series_id", "meeting_date").agg(
        F.min_by(F.struct("url", "page_id"), F.struct(F.abs("gap_days"), F.col("fiscal_year"), F.col("pos"))).alias("d")
    )
    return best.select("series_id", "meeting_date", "d.url", "d.page_id")


def minutes_corpus(chosen: DataFrame, pages: DataFrame) -> DataFrame:
    """One cleaned document per chosen page; only their bodies are cleaned.

    The choices are kept at hand while the bodies pass by, so no task has to hold and sort its share of all bodies.
    """
    bodies = pages.select("page_id", "html").join(chosen.hint("shuffle_hash"), "page_id")
    return bodies.select("series_id", "meeting_date", "url", strip_lines(visible_text(F.col("html"))).alias("text"))
