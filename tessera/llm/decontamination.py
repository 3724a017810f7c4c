"""Finding benchmark questions in documents, also with other numbers, names and units.

Numbers, names and units of measure are replaced by typed placeholders, which
turns a text into its template.  Every few template words in a row form a
window.  Windows of the documents are joined by hash with those of the
benchmark.  Where they meet, the placeholders' values are compared, without
punctuation and case.  Windows with the original's values always count.  In a
question asked with other values, each value of the original always becomes
the same new one; windows with other values do not count where that fails.

A document holds a benchmark item if at least ``min_coverage`` of the item's
windows occur in it, with consistent values, or if it holds ``passage_words`` of
the item's words in a row, whatever share of the item that is.

Templates of items with too few words for one window, or with hardly any words
besides placeholders, cannot be told apart.  Such items are found by their exact
words; a short one is a window as a whole.  Null texts and null ids of items are
never reported, nor are items without words.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
#: Words besides placeholders that a window needs.
PLAIN_WORDS = 5
MIN_COVERAGE = 0.5
#: So many words of an item in a row are a leak, however long the item is.
PASSAGE_WORDS = 13
#: Benchmark windows sent to every task at once; larger benchmarks take several passes.
WINDOWS_PER_PASS = 200_000
#: Windows that share the words they are compared by.
STRETCH_WINDOWS = 32

# Placeholders: characters for private use, which plain text does not have.
NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"
# Punctuation and signs of ASCII and Latin-1.
PUNCTUATION = r"[!-/:-@\[-`{-~\u00a1-\u00a9\u00ab-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf\u00d7\u00f7]+"
# Units of measure that may follow a number.
UNITS = ("mm|cm|m|km|in|inch|inches|ft|feet|foot|yd|yards?|miles?|mg|g|kg|lbs?|oz|pounds?|ounces?|tons?|tonnes?|ml|l|"
         "litres?|liters?|gallons?|ms|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|mph|kmh|"
         "dollars?|cents?|euros?|usd|eur|gbp|percent|degrees?")


def spaced(text: Column) -> Column:
    """The text with single spaces for white space, so that words can be counted by splitting."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def template(text: Column) -> Column:
    """The template of a spaced text; it has as many words as the text."""
    # A name is capitalised within a sentence.  Each pattern starts with a character that is quick to rule out.
    named = F.regexp_replace(text, r"\p{Lu}(?<=[^.!?:;] .)\p{Ll}+", NAME)
    plain = F.regexp_replace(F.lower(named), PUNCTUATION, "")
    numbered = F.regexp_replace(plain, r"\d[^ ]*", NUMBER)
    return F.regexp_replace(numbered, rf"{NUMBER} (?:{UNITS})(?= |$)", f"{NUMBER} {UNIT}")


def template_windows(texts: DataFrame, key: str, window_words: int) -> DataFrame:
    """``(key, words, template, place, at, window)``: each window's place in the text and its hash.

    ``words`` and ``template`` are a short stretch of the text, in which the window starts at ``place``.  So a window's
    row stays small, however long its text is.
    """
    def stretch(words: str, start: Column) -> Column:
        end = F.least(start + STRETCH_WINDOWS + window_words - 1, F.size(words))
        return F.transform(F.sequence(start, end - 1), lambda k: F.get(words, k)).alias(words)

    starts = F.sequence(F.lit(0), F.greatest(F.size("template") - window_words, F.lit(0)), F.lit(STRETCH_WINDOWS))
    stretches = F.transform(starts, lambda s: F.struct(s.alias("start"), stretch("words", s), stretch("template", s)))
    # Not a filter: Spark would move it below the template and work that out twice.
    stretches = F.when(F.size("template") >= window_words, stretches)
    places = F.sequence(F.lit(0), F.size("template") - window_words)
    hashes = F.transform(places, lambda k: F.xxhash64(*[F.get("template", k + j) for j in range(window_words)]))
    return (
        texts.select(key, spaced(F.col("text")).alias("spaced"))
        .select(key, F.split("spaced", " ").alias("words"), F.split(template(F.col("spaced")), " ").alias("template"))
        .select(key, F.inline(stretches))
        .select("*", F.posexplode(hashes).alias("place", "window"))
        .withColumn("at", F.col("start") + F.col("place"))
    )


def _slots(window_words: int) -> Column:
    """A window's words where the template has placeholders, in lower case and without punctuation, and null elsewhere."""
    places = [F.col("place") + j for j in range(window_words)]
    return F.array(*[
        F.when(F.get("template", k).isin(NUMBER, NAME, UNIT),
               F.regexp_replace(F.lower(F.get("words", k)), PUNCTUATION, "")) for k in places])


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS, plain_words: int = PLAIN_WORDS) -> DataFrame:
    """``(window, item_id, item_at, item_slots)`` for every window that says enough."""
    found = template_windows(benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").dropDuplicates(["item_id"]),
                             "item_id", window_words)
    marks = F.filter(F.slice("template", F.col("place") + 1, window_words),
                     lambda w: ~w.isin(NUMBER, NAME, UNIT, ""))
    return found.where(F.size(marks) >= plain_words).select(
        "window", "item_id", F.col("at").alias("item_at"), _slots(window_words).alias("item_slots"))


def _exact_words(text: Column) -> Column:
    """A text's words in lower case, without the marks around them; signs such as + and = are words."""
    marks = r"""[.,;:!?"'()]+"""
    bare = F.regexp_replace(F.lower(spaced(text)), rf"(?<![^ ]){marks}|{marks}(?![^ ])", "")
    return F.filter(F.split(bare, " "), lambda w: w != "")


def _exact_windows(texts: DataFrame, key: str, window_words: int) -> DataFrame:
    """``(key, at, window)`` for every so many exact words in a row."""
    starts = F.sequence(F.lit(0), F.size("exact") - window_words)
    hashes = F.transform(starts, lambda k: F.xxhash64(*[F.get("exact", k + j) for j in range(window_words)]))
    return texts.select(key, F.posexplode(F.when(F.size("exact") >= window_words, hashes)).alias("at", "window"))


def _longest_passage(places: Column, window_words: int) -> Column:
    """Words in the longest stretch that windows at these places cover without a gap."""
    def extend(seen: Column, at: Column) -> Column:
        start = F.when(at <= seen.end, seen.start).otherwise(at)
        end = at + window_words
        return F.struct(start.alias("start"), end.alias("end"), F.greatest(seen.longest, end - start).alias("longest"))

    none = F.struct(F.lit(0).alias("start"), F.lit(-1).alias("end"), F.lit(0).alias("longest"))
    return F.aggregate(F.array_sort(places), none, extend, lambda seen: seen.longest)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                    min_coverage: float = MIN_COVERAGE, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per document and item it holds, whole or in part: ``doc_id``, ``item_id``, ``coverage`` (the share of the
    item's windows found) and ``other_values`` (whether numbers, names or units differ)."""
    wanted = benchmark_windows(benchmark, window_words)
    terse = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").dropDuplicates(["item_id"]).join(
        wanted.select("item_id").distinct(), "item_id", "left_anti").select("item_id", _exact_words(F.col("text")).alias("exact"))
    length = F.least(F.size("exact"), F.lit(window_words))
    # At most one length for each number of words up to that of a window.
    exact = {r.n: _exact_windows(terse.where(length == r.n), "item_id", r.n).withColumnRenamed("at", "item_at")
             for r in terse.select(length.alias("n")).where("n > 0").distinct().collect()}
    sizes = wanted.select("item_id")
    for windows in exact.values():
        sizes = sizes.unionByName(windows.select("item_id"))
    sizes = sizes.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_windows"))
    passes = -(-wanted.count() // WINDOWS_PER_PASS) or 1
    doc_windows = template_windows(docs.where("text IS NOT NULL"), "doc_id", window_words)
    met = None
    for k in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        found = doc_windows.join(F.broadcast(part), "window").select(
            "doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
            F.arrays_zip("item_slots", _slots(window_words).alias("doc_slots")).alias("slots"))
        met = found if met is None else met.unionByName(found)
    nothing = F.array(F.lit(None).cast("string"))
    doc_words = docs.where("text IS NOT NULL").select("doc_id", _exact_words(F.col("text")).alias("exact"))
    for n, windows in exact.items():
        met = met.unionByName(_exact_windows(doc_words, "doc_id", n).join(windows, "window").select(
            "doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
            F.arrays_zip(nothing.alias("item_slots"), nothing.alias("doc_slots")).alias("slots")))
    # One alignment of an item within a document; where values differ, each must always become the same new one.
    differs = F.exists("slots", lambda s: ~s.item_slots.eqNullSafe(s.doc_slots))
    values = F.array_distinct(F.filter(F.flatten(F.collect_set(F.when(F.col("differs"), F.col("slots")))),
                                       lambda s: s.item_slots.isNotNull()))
    aligned = met.withColumn("differs", differs).groupBy("doc_id", "item_id", "shift").agg(
        F.collect_set(F.when(~F.col("differs"), F.col("item_at"))).alias("same"),
        F.collect_set(F.when(F.col("differs"), F.col("item_at"))).alias("changed"), values.alias("values"))
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda s: s.item_slots)))
    counted = aligned.select(
        "doc_id", "item_id", F.when(consistent, F.concat("same", "changed")).otherwise(F.col("same")).alias("places"),
        (consistent & (F.size("changed") > 0)).alias("changed"))
    return (
        counted.where(F.size("places") > 0)
        .groupBy("doc_id", "item_id").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_found"),
            F.max(_longest_passage(F.col("places"), window_words)).alias("passage"),
            F.max("changed").alias("other_values"))
        .join(sizes, "item_id")
        .withColumn("coverage", F.col("n_found") / F.col("n_windows"))
        .where((F.col("coverage") >= min_coverage) | (F.col("passage") >= passage_words))
        .select("doc_id", "item_id", "coverage", "other_values")
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item of at least ``WINDOW_WORDS`` words.

    Shorter items, such as "What is it?", are ordinary speech that clean documents hold too.  ``benchmark_leaks``
    reports them, but no document goes for them.  Rows are told apart by id and text, so texts that share an id or
    have none are judged one by one.
    """
    telling = benchmark.where(F.size(_exact_words(F.col("text"))) >= WINDOW_WORDS)
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    leaks = benchmark_leaks(keyed, telling).select(
        F.col("doc_id.doc_id").alias("leaked_id"), F.col("doc_id.text_hash").alias("leaked_text")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("leaked_id")) & (F.xxhash64("text") == F.col("leaked_text"))
    return docs.join(leaks, same, "left_anti")
