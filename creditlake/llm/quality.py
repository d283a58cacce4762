"""Keeping documents whose statistics look like those of their language.

A document is described by two histograms: how its characters fall into
classes, and how often it uses the commonest short words of its language.
Both are compared with the histograms of all documents of that language by
Jensen-Shannon distance.  Prose lies close to them; tables, code, lists of
numbers and text in another language don't.  Documents too short for a stable
histogram aren't judged by it.

Everything is a DataFrame expression; no text leaves its row except the short
words that are counted per language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.tables import read_table, stored

# Largest distance (0 to 1) from the language's histogram of characters and of words, and the
# words that a text needs for that comparison: histograms of shorter texts vary too much.
MOST_CHARACTER_DISTANCE, LEAST_WORDS_FOR_CHARACTERS = 0.29, 50
MOST_WORD_DISTANCE, LEAST_WORDS_FOR_WORDS = 0.33, 100
COMMON_WORDS, COMMON_LETTERS = 24, 4

_SPACE = r"[\x20\x09-\x0D]"
# Characters that are in none of these classes (lower-case letters, mostly) form the last class.
_CLASSES = (_SPACE, "[A-Z]", "[0-9]", r"[!-/:-@\[-`{-~]", r"[^\x00-\x7F]")
# One letter stands for each common word, so that counting words is counting letters.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def repeated_window_words(windows: Column) -> Column:
    """Words that lie in a 3-word window found more than once.

    ``windows`` holds a (hash, at) struct per window, sorted.
    """
    same = lambda one, other: F.coalesce(one["hash"] == other["hash"], F.lit(False))
    repeated = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
    places = F.array_sort(F.transform(repeated, lambda w: w["at"]))
    # Each window adds three words, less those that the next one covers too.
    added = F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places), F.lit(1))), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    return F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x)


def common_words(docs: DataFrame) -> DataFrame:
    """The commonest words of up to four letters of each language: _lang and common, commonest first."""
    pattern = rf"(?<![^\x20\x09-\x0D])\p{{L}}{{1,{COMMON_LETTERS}}}(?![^\x20\x09-\x0D])"
    words = docs.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(pattern), F.lit(0))).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    ranked = words.groupBy("lang", "word").count().withColumn("rank", F.row_number().over(order))
    top = ranked.filter(F.col("rank") <= COMMON_WORDS).groupBy(F.col("lang").alias("_lang"))
    return top.agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("top")).select("_lang", F.col("top.word").alias("common"))


def statistics(docs: DataFrame) -> DataFrame:
    """Counts per row of ``docs`` (doc_id, text, lang, common): the base of the quality rules.

    Gives n_words, word_chars, n_symbols, n_dup_lines (lines with a word that
    equal an earlier one), n_repeat_words, and two histograms: ``characters``
    by class, and ``used``, how often each common word and any other occurs.
    """
    text = F.coalesce("text", F.lit(""))
    # Most characters are lower-case letters, which are in no counted class.
    rest = F.regexp_replace(text, "[a-z]+", "")
    split = docs.select(
        "doc_id", "lang", "common", text.alias("text"), rest.alias("rest"), F.array_remove(F.split(text, f"{_SPACE}+"), "").alias("words")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    window = lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    letters = F.array(F.lit(""), *map(F.lit, _LETTERS))
    letter = lambda word: F.get(letters, F.array_position("common", F.lower(word)).cast("int"))
    counted = split.select(
        "doc_id",
        "lang",
        "common",
        F.size("words").cast("long").alias("n_words"),
        F.length("text").cast("long").alias("n_chars"),
        _count(F.col("rest"), r"[#*$%&|<>]").alias("n_symbols"),
        F.array(*(_count(F.col("rest"), pattern) for pattern in _CLASSES)).alias("classes"),
        lines.alias("lines"),
        F.array_join(F.transform("words", letter), "").alias("letters"),
        F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("hashes"),
    )
    # Most texts repeat no window; only the others sort theirs.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    pairs = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    placed = counted.withColumn("windows", F.when(repeats, F.sort_array(pairs)))
    total = F.aggregate("classes", F.lit(0).cast("long"), lambda a, b: a + b)
    times = lambda letter: F.length("letters") - F.length(F.replace(F.col("letters"), F.lit(letter), F.lit("")))
    used = F.array(*(times(letter).cast("long") for letter in _LETTERS[:COMMON_WORDS]), F.col("n_words") - F.length("letters"))
    return placed.select(
        "doc_id",
        "lang",
        "n_words",
        (F.col("n_chars") - F.element_at("classes", 1)).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated_window_words(F.col("windows")), F.lit(0).cast("long")).alias("n_repeat_words"),
        F.concat("classes", F.array(F.col("n_chars") - total)).alias("characters"),
        used.alias("used"),
    )


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) between two histograms of counts; null if one is empty."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda a, b: a + b)
    part = lambda x, mean: F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    both = lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2)
    # The totals are bound by a list of one, or they would be summed again for every element.
    sums = F.array(F.struct(total(counts).alias("p"), total(reference).alias("q")))
    distance = lambda n: F.when(
        (n["p"] > 0) & (n["q"] > 0),
        F.sqrt(F.greatest(total(F.zip_with(counts, reference, lambda x, y: both(x / n["p"], y / n["q"]))) / 2, F.lit(0.0))),
    )
    return F.get(F.transform(sums, distance), 0)


def language_references(measured: DataFrame) -> DataFrame:
    """Both histograms of each language over all of its documents, a row per language."""
    sizes = {"characters": len(_CLASSES) + 1, "used": COMMON_WORDS + 1}
    summed = {name: F.array(*(F.sum(F.get(name, i)).cast("double") for i in range(size))) for name, size in sizes.items()}
    return measured.groupBy(F.col("lang").alias("_lang")).agg(*(total.alias(f"all_{name}") for name, total in summed.items()))


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (doc_id, text, lang).

    ``base_failed`` is true for fewer than 50 words, or if over half of them lie
    in repeated 3-word windows.  ``kept`` is false for those and for documents
    whose histograms are too far from their language's.  Rows without a
    language are compared with each other.  Null texts have no words and fail;
    repeated rows stay; other columns are left out; no rows give none.
    """
    docs = docs.select("doc_id", "text", "lang")
    same = F.col("lang").eqNullSafe(F.col("_lang"))
    listed = docs.join(stored(common_words(docs), "common-words"), same, "left")
    listed = listed.withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
    measured = stored(statistics(listed), "text-statistics")
    joined = measured.join(language_references(measured), same)
    numbers = lambda name: F.transform(name, lambda x: x.cast("double"))
    joined = joined.withColumn("character_distance", divergence(numbers("characters"), F.col("all_characters")))
    joined = joined.withColumn("word_distance", divergence(numbers("used"), F.col("all_used")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = lambda distance, most, least: (F.col("n_words") >= least) & (F.coalesce(distance, F.lit(0.0)) > most)
    strange = far("character_distance", MOST_CHARACTER_DISTANCE, LEAST_WORDS_FOR_CHARACTERS)
    strange |= far("word_distance", MOST_WORD_DISTANCE, LEAST_WORDS_FOR_WORDS)
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~strange).alias("kept"),
        "character_distance", "word_distance",
    )


def judge_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over all rows of the table ``documents``."""
    return judge(read_table(spark, folder, "documents")).drop("character_distance", "word_distance")
