"""Documents that hold benchmark questions, re-parameterised ones included.

Texts become templates: numbers, units after numbers and names give way to typed
placeholders, and case and punctuation go.  Windows of eight template words are
hashed and joined with those of the benchmark.  A capital at the start of a sentence
may be a name's or any word's, so windows with one are hashed both ways.  A shorter question is one window of
its own length, and begins with its first word as it is, since a capital there
depends on what stands before it.  Where a window has placeholders,
the values behind them must correspond: one value of the question always to the
same value of the document, and different ones to different ones.

Everything here is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cinerank.llm.components import stored
from cinerank.operators.joins import checked_broadcast

WINDOW = 8  # words
MIN_SHARE = 0.5  # of a question's windows

# Units that count as a parameter when a number stands before them.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds
    ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months
    year years dollar dollars cent cents euro euros percent degree degrees kmh mph w kw v volt volts watt watts""".split()

# At the front of a word, for what it is; the last marks a word that may be a name.
_NAME, _NUMBER, _UNIT, _CAPITAL = "\u0001", "\u0002", "\u0003", "\u0004"


def marked_text(text: Column) -> Column:
    """Lower-case words without punctuation; those that stand for a parameter
    begin with the mark of its type.  A name is a capitalised word inside a
    sentence, a number any word that begins with a digit.  Other capitalised words,
    those that begin a sentence or follow an abbreviation or a quote, may be names."""
    text = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[\p{Ll},;] )", _NAME)
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\s\x01]+", "")
    text = F.lower(F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<!\S)", _CAPITAL))
    text = F.regexp_replace(text, r"(?=\p{N})(?<!\S)", _NUMBER)
    return F.trim(F.regexp_replace(text, rf"(\x02\S+\s+)(?=(?:{'|'.join(UNITS)})(?!\S))", f"$1{_UNIT}"))


def _runs(hashes: Column) -> Column:
    """A hash of each window, from those of the words: pairs first, then pairs of pairs,
    so a word is not hashed again for every window it is in."""
    size, width = F.size(hashes), 1
    while width < WINDOW:
        # An array of one gives the hashes so far a name, and they are worked out once.
        hashes = F.transform(F.array(hashes), lambda known: F.zip_with(
            known, F.slice(known, width + 1, F.size(known)), lambda first, second: F.xxhash64(first, second)))[0]
        width *= 2
    return F.slice(hashes, F.lit(1), F.greatest(size - WINDOW + 1, F.lit(0)))


def _windows(texts: DataFrame, shorter: list[int]) -> DataFrame:
    """(id, at, hash) of each window of the template, from (id, text), and of each
    window of the `shorter` lengths."""
    marked = marked_text(F.col("text"))

    def hashed(text: Column) -> Column:
        return F.transform(F.split(text, r"\s+"), lambda word: F.xxhash64(word))

    def template(text: Column) -> Column:
        return hashed(F.regexp_replace(text, r"([\x01-\x03])\S*", "$1"))

    parts = [template(F.translate(marked, _CAPITAL, "")).alias("as_words"), template(F.translate(marked, _CAPITAL, _NAME)).alias("as_names")]
    if shorter:
        parts.append(hashed(F.regexp_replace(marked, r"[\x01-\x04]", "")).alias("words"))

    def hashes(width: int) -> Column:
        if width == WINDOW:
            return F.transform(F.arrays_zip(_runs(F.col("as_words")).alias("word"), _runs(F.col("as_names")).alias("name")), lambda pair, at: F.struct(
                F.lit(width).alias("width"), at.alias("at"), F.array(pair["word"], pair["name"]).alias("hashes")))

        def of(template: str, k: Column) -> Column:
            return F.xxhash64(F.element_at("words", k), F.slice(template, k + 1, width - 1))

        starts = F.slice(F.sequence(F.lit(1), F.size("as_words")), F.lit(1), F.greatest(F.size("as_words") - width + 1, F.lit(0)))
        return F.transform(starts, lambda k: F.struct(
            F.lit(width).alias("width"), (k - 1).alias("at"), F.array(of("as_words", k), of("as_names", k)).alias("hashes")))

    both = F.col("window.hashes")
    return (
        # Exploding an array of one keeps the templates from being worked out again wherever they are used.
        texts.select("id", F.explode(F.array(F.struct(*parts))).alias("parts")).select("id", "parts.*")
        .filter(F.size("as_words") >= min([WINDOW, *shorter]))
        .select("id", F.size("as_words").alias("n_words"), F.explode(F.concat(*map(hashes, [WINDOW, *shorter]))).alias("window"))
        .select("id", "n_words", "window.width", "window.at", F.explode(F.when(both[0] == both[1], F.array(both[0])).otherwise(both)).alias("hash"))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share): documents that hold at least half of the windows
    of a benchmark item, and the share they hold.

    Null texts and texts without words match nothing; so do rows without an id.  Rows that repeat an id count as one text each time they are
    looked at, so their findings are joined in one row.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text").dropna()
    items = benchmark.select(F.col("item_id").alias("id"), "text").dropna()
    items = items.filter(marked_text(F.col("text")) != "")
    own_width = F.col("width") == F.least("n_words", F.lit(WINDOW))
    item_windows = stored(_windows(items, list(range(1, WINDOW))).filter(own_width), "benchmark-windows")
    shorter = sorted(row.width for row in item_windows.filter(F.col("width") < WINDOW).select("width").distinct().collect())
    wanted = checked_broadcast(item_windows.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "hash"), row_bytes=64)
    # Windows that lie equally far apart in both texts belong to one occurrence.
    found = stored(
        _windows(docs, shorter).join(wanted, "hash").groupBy(F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("places")), "benchmark-hits")

    def words(texts: DataFrame, name: str, names: str) -> DataFrame:
        """Words in order; possible names count as names, marked as `names` says."""
        ids = checked_broadcast(found.select(F.col(name).alias("id")).distinct(), row_bytes=32)
        return texts.join(ids, "id", "left_semi").select(F.col("id").alias(name), F.split(F.translate(marked_text(F.col("text")), _NAME + _CAPITAL, names), r"\s+").alias(f"{name}_words"))

    covered = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at + 1, at + WINDOW))))
    values = F.transform("covered", lambda k: F.struct(
        F.try_element_at("item_id_words", k).alias("asked"), F.try_element_at("doc_id_words", (k + F.col("shift")).cast("int")).alias("given")))
    slots = F.array_distinct(F.filter(values, lambda pair: pair["asked"].rlike(r"^[\x01-\x03]")))
    consistent = (F.size(F.array_distinct(F.col("slots.asked"))) == F.size("slots")) & (F.size(F.array_distinct(F.col("slots.given"))) == F.size("slots"))
    sizes = item_windows.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("at").alias("n"))
    return (
        found.join(words(items, "item_id", _NAME * 2), "item_id").join(words(docs, "doc_id", ""), "doc_id")
        .withColumn("covered", covered).withColumn("slots", slots).filter(consistent)
        .groupBy("doc_id", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"))
        .join(sizes, "item_id").withColumn("share", F.col("held") / F.col("n")).filter(F.col("share") >= MIN_SHARE)
        .select("doc_id", "item_id", "share")
    )
