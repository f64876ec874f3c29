"""Personal data in texts: generous candidate patterns, boosted trees that weigh format and context, redaction."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from macropanel.llm.prefilter import split_by_keys
from macropanel.llm.scratch import stored
from macropanel.llm.spans import pattern_spans, text_key

# Lookbehinds and possessive quantifiers give the leftmost longest match in linear time, however long a run is.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*FORMS]
NUMBER = r"(?<![0-9A-Za-z])[0-9][\x20().0-9-]{6,}[0-9](?![0-9A-Za-z])"
CUES = r"(?i)\b(?:phone|call|tel|mobile|cell|fax|card|visa|account|e?mail|contact|address|host|ssn|passport|reach|text)\b"
THINGS = r"(?i)\b(?:orders?|invoice|ticket|case|ref|id|number|serial|item|sku|timestamp|epoch|version|build|bytes|total|log)\b"
FEATURES = ["digits", "others", "groups", "plus", "at", "dots", "luhn", "octets", "cue", "thing", "line"]
PRECISION = 0.99
YEAR = "(?:19|20)[0-9]{2}"
# Whole numbers that are no personal data: dates, spans of years, decimals, versions.
HARMLESS = "^(?:" + "|".join((
    YEAR + r"([-.\x20]?)[01]?[0-9]\1[0-3]?[0-9](?:\x20[0-9]{1,2})?", r"[0-3]?[0-9]([-.\x20])[0-3]?[0-9]\2" + YEAR,
    YEAR + r"\x20?-\x20?" + YEAR, r"[0-9]+\.[0-9]+", r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]+", r"[0-9]+(?:\.[0-9]+){3}",
)) + ")$"
MONEY_BEFORE, MONEY_AFTER = r"(?:[$€£¥]|USD|EUR|GBP)\s*$", r"^\s*(?:[$€£¥%]|USD|EUR|GBP)"
# Made-up numbers in the forms that personal and harmless ones take, so that the trees know both in any corpus. What a
# run of digits alone means is for its context to tell.
PERSONAL_EXAMPLES = (
    "(212) 555-0132", "212-555-0132", "212.555.0132", "212 555 0132", "1-212-555-0132", "020 7946 0018",
    "01 99 00 12 34", "030 23125 018", "987-65-4320", "987 65 4320",
)
HARMLESS_EXAMPLES = (
    "2021-03-04", "2021-03-04 10", "20210304", "04.03.2021", "04-03-2021", "1998-2004", "1998 - 2004", "123456.78", "10.12.20348",
    "10.0.19041.1165", "1234567812345678", "1234 5678 1234 5678", "978-0-00-000000-2",
)
DIGITS_ALONE = ("21255501", "212555013", "2125550132", "12125550132", "1700000000", "1700000000000")
SETTINGS = ("{}", "it was {} then", "see {}, and", "call {} or", "\n{}\n")
PERSONAL_SETTINGS = ("call {} or", "phone: {}", "my mobile is {}.", "tel {}\n", "text me: {}", "fax {}")
HARMLESS_SETTINGS = ("{}", "it was {} then", "order {} came", "log line at {} done", "id={}", "\n{}\n", "order number {} shipped", "ticket {}, and")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit, from counts of its digits."""
    backwards = F.reverse(digits)
    plain = F.regexp_replace(backwards, "(.).?", "$1")
    doubled = F.translate(F.regexp_replace(backwards, ".(.?)", "$1"), "123456789", "246813579")

    def total(text: Column) -> Column:
        return sum((F.length(text) - F.length(F.translate(text, str(d), ""))) * d for d in range(1, 10))

    return (total(plain) + total(doubled)) % 10 == 0


def personal_data_candidates(texts: DataFrame) -> DataFrame:
    """Overlapping candidates of ``texts`` (``key, text``) with features; ``is_base`` marks those of valid form.

    Valid are every e-mail address, IPv4 addresses with parts up to 255, card numbers of 16 to 19 digits with a
    right check digit, and international phone numbers of 8 to 15 digits. Other runs of digits are candidates
    of kind ``number``. ``harmless`` marks dates, amounts, versions, book numbers and numbers with a wrong check digit.
    """
    found = pattern_spans(texts, {**FORMS, "number": NUMBER})
    digits = F.regexp_replace("value", "[^0-9]", "")
    count = F.length(digits)
    parts = F.split("value", r"\.")
    small = F.size(parts) == 4
    for part in range(4):
        small = small & F.coalesce(F.get(parts, F.lit(part)).try_cast("int") <= 255, F.lit(False))
    luhn = count.between(16, 19) & passes_luhn(digits)
    valid = (
        F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", luhn).when(F.col("kind") == "phone", count.between(8, 15)).otherwise(False)
    )
    harmless = (
        F.col("value").rlike(HARMLESS) | F.col("before").rlike(MONEY_BEFORE) | F.coalesce(F.col("after").rlike(MONEY_AFTER), F.lit(False))
        | (count.between(16, 19) & ~luhn) | ((count == 13) & digits.rlike("^97[89]"))
    )
    around = F.concat_ws(" ", "before", "after")
    features = {
        "digits": count, "others": F.length("value") - count, "groups": F.regexp_count("value", F.lit("[0-9]+")),
        "plus": F.col("value").startswith("+"), "at": F.col("value").contains("@"),
        "dots": F.regexp_count("value", F.lit(r"\.")), "luhn": luhn, "octets": small,
        "cue": around.rlike(CUES), "thing": F.col("before").rlike(THINGS), "line": F.col("before").rlike(r"(^|\n)\s*$"),
    }
    return found.select(
        "key", "kind", "start", "end", valid.alias("is_base"), (~valid & harmless).alias("harmless"),
        *(c.cast("double").alias(n) for n, c in features.items())
    )


def _touches_base(rows: DataFrame) -> Column:
    """Whether a candidate overlaps one of valid form in the same text."""
    order = Window.partitionBy("key").orderBy("start", "end")
    earlier = F.max(F.when(F.col("is_base"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(F.col("is_base"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    return F.coalesce(earlier > F.col("start"), F.lit(False)) | F.coalesce(later < F.col("end"), F.lit(False))


def _examples(spark: SparkSession) -> DataFrame:
    """Candidates of the made-up examples in several settings, with their ``label``."""
    groups = (
        (PERSONAL_EXAMPLES, SETTINGS, 1.0), (HARMLESS_EXAMPLES, SETTINGS, 0.0),
        (DIGITS_ALONE, PERSONAL_SETTINGS, 1.0), (DIGITS_ALONE, HARMLESS_SETTINGS, 0.0),
    )
    texts = F.array(*(F.struct(F.lit(s.format(f)).alias("text"), F.lit(y).alias("label")) for forms, places, y in groups for f in forms for s in places))
    texts = spark.range(1).select(F.inline(texts)).withColumn("key", text_key(F.col("text")))
    return personal_data_candidates(texts.select("key", "text")).join(texts.select("key", "label"), "key")


def personal_data_spans(texts: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``key, kind, start, end, is_base``: candidates of valid form, and others that the trees hold to be as good.

    The trees learn which formats and contexts go with personal data from all candidates that are of valid form,
    part of one, or harmless, and from as much weight of examples. Candidates with the same features count as one row
    with their number as its weight, so there are few rows however large the corpus. Other numbers may be either, so
    they neither teach nor count as errors. Every candidate also judges: trees that learn from one half tell their
    probabilities for the other, and over both the least one is sought above which the share of personal data is
    ``precision``, harmless ones apart, as none of them is ever reported. The trees that then decide learn from all. Candidates that
    overlap a valid one are part of it and not reported again. Null and empty texts have no candidates.
    """
    rows = stored(personal_data_candidates(texts))
    rows = rows.withColumn("touches", _touches_base(rows))
    base = rows.where("is_base").select("key", "kind", "start", "end", "is_base")
    unknown = rows.where("not is_base and not touches and not harmless")
    if unknown.isEmpty():
        return base
    mix = F.xxhash64("key", "start", "end", "kind")
    told = rows.where("is_base or touches or harmless").withColumn("label", (F.col("is_base") | F.col("touches")).cast("double"))
    kinds = [*FEATURES, "label", "harmless", (F.pmod(mix, F.lit(2)) == 0).alias("half")]
    columns = [*FEATURES, "label", "harmless", "half", "times"]
    examples = _examples(texts.sparkSession).select(*kinds, F.lit(1).cast("long").alias("times"), F.lit(True).alias("example"))
    known = stored(told.groupBy(*kinds).agg(F.count(F.lit(1)).alias("times")).select(*columns, F.lit(False).alias("example")).union(examples))
    found, made_up = known.agg(F.sum(F.when(~F.col("example"), F.col("times"))), F.count_if("example")).first()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    weight = F.when(F.col("example"), max(1.0, (found or 0) / made_up)).otherwise(F.col("times").cast("double"))
    known = assembler.transform(known.withColumn("weight", weight))
    trees = GBTClassifier(maxIter=12, maxDepth=5, maxBins=32, stepSize=0.3, seed=7, weightCol="weight")
    one, other = known.where("half"), known.where("not half")
    judged = trees.fit(one).transform(other).union(trees.fit(other).transform(one))
    chance = F.floor(vector_to_array("probability").getItem(1) * 200) / 200
    held = judged.where("not harmless").groupBy(chance.alias("chance")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")
    )
    above = Window.orderBy(F.desc("chance"))  # at most 201 rows
    good = held.select("chance", (F.sum("right").over(above) / F.sum("all").over(above)).alias("share"))
    least = good.where(F.col("share") >= precision).agg(F.min("chance")).first()[0]
    if least is None:
        return base
    rest = trees.fit(known).transform(assembler.transform(unknown)).where(chance >= least)
    return base.union(rest.select("key", "kind", "start", "end", "is_base"))


def redacted(docs: DataFrame, spans: DataFrame, mask: str = "[PERSONAL DATA]") -> DataFrame:
    """``docs`` with every span of their text replaced by ``mask``; overlapping and touching spans get one mask.

    All columns keep their order and names; a null text stays null. ``spans`` refers to texts by ``key``.
    """
    order = Window.partitionBy("key").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(reach >= F.col("start"), 0).otherwise(1))
    runs = opened.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy("key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    following = F.lead("start").over(Window.partitionBy("key").orderBy("start"))
    cuts = merged.withColumn("next", F.coalesce(following, F.lit(2**31 - 1)))
    keep = F.sort_array(F.collect_list(F.struct("start", "end", "next"))).alias("__cuts")
    whole = docs.select(F.struct("*").alias("__row"), text_key(F.col("text")).alias("__key"))
    found = stored(cuts.groupBy(F.col("key").alias("__key")).agg(keep))
    maybe, rest = split_by_keys(whole, found, "__key")  # most texts have no spans and stay where they are
    joined = maybe.join(found, "__key", "left")
    text = F.col("__row.text")

    def piece(cut: Column) -> Column:
        return F.substring(text, (cut["end"] + 1).cast("int"), (cut["next"] - cut["end"]).cast("int"))

    head = F.substring(text, F.lit(1), F.get("__cuts", F.lit(0))["start"].cast("int"))
    masked = F.concat(head, F.lit(mask), F.array_join(F.transform("__cuts", piece), mask))
    new = F.when(F.col("__cuts").isNull(), text).otherwise(masked)
    clean = joined.select(*(new.alias(c) if c == "text" else F.col("__row")[c].alias(c) for c in docs.columns))
    return clean.union(rest.select("__row.*"))
