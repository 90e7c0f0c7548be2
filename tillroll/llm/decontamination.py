"""Find documents that contain benchmark questions, also with other numbers, names or units.

Both sides are reduced to templates: numbers, capitalised words within a
sentence, and units of measure become placeholders.  Windows of template
words are hashed and joined, and so are windows of the plain lower-case words,
as a copy in other case has other names.  Where a document and a question share a passage,
their placeholders must agree: each value of the question stands for one
value of the document and the other way round.  A re-parameterised question
passes, a text of the same shape about several other things does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.joins import broadcast_if_small
from tillroll.session import materialised
from tillroll.sources.tables import table_path

#: Template words that are hashed together.
WINDOW = 8
#: Words of a passage that a document shares with a question, all of it if it is shorter.
SHARED = 13
#: Words of a window of template words that are no placeholders.
LITERAL = 4

#: Units of measure and money, lower case.
UNITS = [
    "cm", "mm", "km", "kg", "mg", "ml", "lb", "lbs", "oz", "mph", "inch", "inches", "foot", "feet", "yards",
    "mile", "miles", "metre", "metres", "meter", "meters", "litre", "litres", "liter", "liters", "gram", "grams",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
    "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent",
]

#: Set before a capitalised word that does not begin a sentence.
NAME = "\x01"


def _words(text: str) -> Column:
    """Lower-case words without punctuation; names carry their mark."""
    named = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\p{Lu})(?<=[\p{Ll}\p{N},;] \p{Lu})", NAME + "$1")
    return F.array_remove(F.split(F.lower(named), rf"[^\p{{L}}\p{{N}}{NAME}]+"), "")


def _kind(word: Column) -> Column:
    """The placeholder of a word, NULL for a literal one."""
    return (
        F.when((word >= "0") & (word < ":"), F.lit("number"))  # begins with a digit
        .when(word.startswith(NAME), F.lit("name"))
        .when(word.isin(UNITS), F.lit("unit"))
    )


def _windows(table: DataFrame, key: str) -> DataFrame:
    """``key, place, window, plain``: the hash of every window, by the place of its first word.

    Each place has one window of template words and one of ``plain`` words.
    """
    template = F.transform("words", lambda w: F.xxhash64(F.coalesce(_kind(w), w), _kind(w).isNull()))
    plain = F.transform("words", lambda w: F.xxhash64(F.translate(w, NAME, "")))
    count = F.size("hashes") - WINDOW + 1

    def several(hashes: str) -> Column:
        return F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    # several uses of each array keep Spark from computing it anew for every window
    return (
        table.select(key, _words("text").alias("words"))
        .select(key, template.alias("hashes"), plain.alias("plain"))
        .where(F.size("hashes") >= WINDOW)
        .select(key, count.alias("count"), F.posexplode(F.concat(several("hashes"), several("plain"))).alias("at", "window"))
        .select(key, (F.col("at") % F.col("count")).alias("place"), "window", (F.col("at") >= F.col("count")).alias("plain"))
    )


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, shared_words, same_values``: every document with each question it contains.

    A document contains a question if they share ``SHARED`` successive template
    words, or the whole question if that is shorter, with consistent
    placeholders.  ``same_values`` tells a literal copy from a
    re-parameterised one.  Missing texts are empty; questions of under
    ``WINDOW`` words and passages of placeholders alone, such as counting to
    twenty, cannot be told from chance and match nothing; rows that repeat
    count once; rows without an id are left out.
    """
    documents = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    items = materialised(
        benchmark.select("item_id", "text").where(F.col("item_id").isNotNull()).dropDuplicates(["item_id"]), "benchmark"
    )
    literal = items.select("item_id", _words("text").alias("words")).select(
        "item_id", F.size("words").alias("length"), "words"
    )
    asked = _windows(items, "item_id").join(literal, "item_id").where(
        F.col("plain") | (F.size(F.filter(F.slice("words", F.col("place") + 1, WINDOW), lambda w: _kind(w).isNull())) >= LITERAL)
    )
    asked = materialised(asked.select("window", "item_id", "length", F.col("place").alias("item_place")), "windows")
    passages = (
        _windows(documents, "doc_id")
        .join(broadcast_if_small(asked), "window")
        .groupBy("doc_id", "item_id", "length", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.min("item_place").alias("start"), F.max("item_place").alias("end"), F.count_distinct("place").alias("n"))
        .where(F.col("n") + WINDOW - 1 >= F.least(F.lit(SHARED), "length"))
    )
    passages = materialised(passages, "passages")
    wanted = materialised(passages.select("doc_id").distinct(), "wanted")
    texts = documents.join(broadcast_if_small(wanted), "doc_id", "left_semi").select("doc_id", _words("text").alias("said"))
    both = F.transform(
        F.sequence("start", F.col("end") + WINDOW - 1),
        lambda i: F.struct(F.get("words", i).alias("asked"), F.get("said", i + F.col("shift")).alias("said")),
    )
    values = F.filter(both, lambda p: _kind(p["asked"]).isNotNull() & _kind(p["asked"]).eqNullSafe(_kind(p["said"])))
    pairs = F.size(F.array_distinct("values"))
    return (
        passages.join(texts, "doc_id")
        .join(literal.select("item_id", "words"), "item_id")
        .select("doc_id", "item_id", (F.col("n") + WINDOW - 1).alias("shared"), values.alias("values"), both.alias("both"))
        .where(F.exists("both", lambda p: _kind(p["asked"]).isNull()))
        .where((pairs == F.size(F.array_distinct("values.asked"))) & (pairs == F.size(F.array_distinct("values.said"))))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("shared").cast("int").alias("shared_words"),
            F.max(F.forall("values", lambda p: p["asked"] == p["said"])).alias("same_values"),
        )
    )


def leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark question."""
    documents, benchmark = (spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "benchmark"))
    return leaks(documents, benchmark)
