"""Quality rules: counts of symbols and repetition, and distance from how the corpus's languages look.

Each text gets a histogram of character classes and one of common words. The
references are the average histograms of each language in the corpus. A text
whose Jensen-Shannon distance to the other texts of its language is large is
not prose. Texts that are too short for a stable histogram, that name no
language or that are the only one in theirs are not judged by it.

Everything is a DataFrame expression. Histograms are taken in one pass over
the texts and written down; references and distances come from that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm.tables import DOCUMENTS, read_table
from customer_value.session import reliable_checkpoint

LEAST_WORDS = 50
REPEAT_PERCENT = 50
#: Texts with fewer words have too few common words to compare.
LEAST_WORDS_FOR_COMMON = 150
CHARACTER_DISTANCE = 0.28
WORD_DISTANCE = 0.25
#: References of so many languages are sent to all tasks; with more, texts are dealt by language.
MOST_SENT_LANGUAGES = 10_000
WORD = r"[^\x20\x09-\x0D]+"
#: Character classes as regular expressions of what is not in them; all other characters are one more class.
OUTSIDE_CLASS = {
    "symbols": r"[^#*$%&|<>]+",
    "capitals": r"[^\p{Lu}]+",
    "digits": r"[^0-9]+",
    "marks": r"""[^.,;:!?'"()-]+""",
    "vowels": r"[^aeiou]+",
    "accented": r"[^\p{Ll}&&[^a-z]]+",
}
#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in that is was for with "
    "der die und das den von ist mit sich auf "
    "de la le et les des est une que dans "
    "el los un del las por con para una al"
).split()


def word_windows(words: Column) -> Column:
    """Hashes of all three consecutive words; empty for fewer words."""
    at = F.sequence(F.lit(0), F.size(words) - 3)
    return F.when(F.size(words) >= 3, F.transform(at, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).otherwise(
        F.array().cast("array<bigint>")
    )


def covered_words(starts: Column) -> Column:
    """How many words the three-word windows with these sorted starts cover together."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        starts,
        state,
        lambda s, p: F.struct((p + 3).alias("end"), (s["n"] + 3 - F.greatest(F.lit(0), s["end"] - p)).cast("long").alias("n")),
        lambda s: s["n"],
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts and both histograms of each text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    common = "|".join(COMMON_WORDS)
    read = documents.select(
        "doc_id",
        "lang",
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"),
        F.regexp_extract_all(F.lower(text), F.lit(rf"(?<!\p{{L}})(?:{common})(?!\p{{L}})"), F.lit(0)).alias("common"),
    )
    counted = read.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length("text").alias("n_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array(*[F.char_length(F.regexp_replace("text", outside, "")) for outside in OUTSIDE_CLASS.values()]).alias("classes"),
        F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda w: F.size(F.filter("common", lambda x: x == w))).alias("common_words"),
        word_windows(F.col("words")).alias("windows"),
    )
    ordered = counted.withColumn(
        "windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    repeated = ordered.withColumn(
        "windows",
        F.filter("windows", lambda w, i: (F.get("windows", i - 1)["h"] == w["h"]) | (F.get("windows", i + 1)["h"] == w["h"])),
    )
    starts = F.sort_array(F.transform("windows", lambda w: w["i"]))
    return repeated.withColumn("n_repeat_words", F.coalesce(covered_words(starts), F.lit(0)).cast("long")).drop("windows")


def shares(counts: Column, total: Column) -> Column:
    """A histogram as shares of ``total``, with the rest as its last entry."""
    whole = F.greatest(total, F.lit(1)).cast("double")
    listed = F.transform(counts, lambda n: n / whole)
    rest = F.greatest(F.lit(0.0), 1.0 - F.aggregate(listed, F.lit(0.0), lambda a, x: a + x))
    return F.concat(listed, F.array(rest))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Square root of the Jensen-Shannon divergence in bits: 0 for equal histograms, 1 for disjoint ones."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def language_references(statistics: DataFrame) -> DataFrame:
    """``lang, n, class_reference, word_reference``: the average histograms of each language over its documents that are long enough."""
    sizes = (("class", len(OUTSIDE_CLASS) + 1), ("word", len(COMMON_WORDS) + 1))
    averages = [F.array(*[F.avg(F.col(f"{name}_shares")[i]) for i in range(n)]).alias(f"{name}_reference") for name, n in sizes]
    usable = statistics.where((F.col("n_words") >= LEAST_WORDS) & F.col("lang").isNotNull())
    return usable.groupBy("lang").agg(F.count("*").alias("n"), *averages)


def distance_to_others(shares: str, reference: str) -> Column:
    """Distance of a text to the average of the other texts of its language; null without others."""
    n = F.col("n")
    others = F.zip_with(shares, reference, lambda own, average: F.greatest(F.lit(0.0), (n * average - own) / (n - 1)))
    return F.when(n > 1, jensen_shannon_distance(F.col(shares), others))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Counts, distances and verdict of each document.

    ``base_failed`` marks texts of under 50 words and texts of which more than
    half the words lie in repeated three-word windows. ``kept`` is false for
    those, and for texts too far from the others of their language in their
    characters or, from 150 words on, in their common words. What other languages
    the corpus has doesn't matter. A null text counts as empty. The distances are
    null, and only the base rules decide, for texts without a language or without
    others in it, and for texts of under 50 words.
    """
    statistics = text_statistics(documents)
    statistics = reliable_checkpoint(
        statistics.withColumns(
            {"class_shares": shares(F.col("classes"), F.col("n_chars")), "word_shares": shares(F.col("common_words"), F.col("n_words"))}
        )
    )
    references = reliable_checkpoint(language_references(statistics))
    if references.count() <= MOST_SENT_LANGUAGES:
        references = F.broadcast(references)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    long_enough = F.col("n_words") >= LEAST_WORDS
    measured = statistics.join(references, "lang", "left").select(
        "doc_id", "n_words", "word_chars", F.col("classes")[0].cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.when(long_enough, distance_to_others("class_shares", "class_reference")).alias("character_distance"),
        F.when(long_enough, distance_to_others("word_shares", "word_reference")).alias("word_distance"),
    )
    far = (F.col("character_distance") > CHARACTER_DISTANCE) | (
        (F.col("n_words") >= LEAST_WORDS_FOR_COMMON) & (F.col("word_distance") > WORD_DISTANCE)
    )
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "character_distance", "word_distance",
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over the documents table."""
    return judge_quality(read_table(spark, folder, DOCUMENTS))
