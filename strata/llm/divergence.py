"""Quality rules: repetition counts, and divergence from a language's usual text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved, with_others_apart

SPACES = r"[\x20\x09-\x0D]+"
#: The most common words of each language that documents are compared on.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem"),
    "en": ("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "as", "with", "be", "by"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por", "con", "una", "su", "para"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"),
}
#: Character classes: small letters, spaces, capitals, digits, punctuation, and all else.
N_CLASSES = 6


def let(value: Column, use) -> Column:
    """Bind ``value`` once for an expression that reads it many times."""
    return F.transform(F.array(value), use)[0]


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)


def class_counts(text: Column) -> Column:
    """How many characters of each class, then how many of ``#*$%&|<>``.

    Small letters are most of a text and are taken out first, so that the later
    patterns read little."""
    def less(of: Column, pattern: str) -> Column:
        return F.regexp_replace(of, pattern, "")

    def count(a: Column, b: Column) -> Column:
        return (F.length(a) - F.length(b)).cast("long")

    def rest(other: Column) -> Column:
        return let(less(other, SPACES), lambda signs: let(less(signs, r"\p{Lu}+"), lambda low: let(
            less(low, "[0-9]+"), lambda marks: let(less(marks, r"""[.,;:!?'"()-]+"""), lambda odd: F.array(
                count(text, other), count(other, signs), count(signs, low), count(low, marks), count(marks, odd),
                F.length(odd).cast("long"), count(odd, less(odd, r"[#*$%&|<>]+")))))))
    return let(less(text, r"[a-z\xDF-\xF6\xF8-\xFF]+"), rest)


def common_counts(text: Column, language: Column) -> Column:
    """How often each of the language's common words stands in the text, as a
    word by itself; empty for a language without a list."""
    lists = F.array().cast("array<string>")
    for name, words in COMMON_WORDS.items():
        lists = F.when(language == name, F.array(*map(F.lit, words))).otherwise(lists)
    # Two spaces between words: neighbours don't share one.
    spaced = F.concat(F.lit(" "), F.regexp_replace(text, SPACES, "  "), F.lit(" "))
    return let(spaced, lambda s: F.transform(lists, lambda w: (
        (F.octet_length(s) - F.octet_length(F.replace(s, F.concat(F.lit(" "), w, F.lit(" ")), F.lit(""))))
        / (F.octet_length(w) + 2)).cast("long")))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in ``words``.

    A window is one number: its position in the lowest bits, as many as the
    text needs, and its hash above.  Sorted, equal windows are neighbours."""
    def windows(bits: Column) -> Column:
        packed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.call_function(
            "shiftleft", F.xxhash64(words[i], words[i + 1], words[i + 2]), bits).bitwiseOR(i.cast("long")))
        return let(F.sort_array(packed), lambda ordered: covered(ordered, bits))

    def covered(ordered: Column, bits: Column) -> Column:
        high = lambda x: F.call_function("shiftright", x, bits)
        twice = F.filter(ordered, lambda w, k: (high(F.get(ordered, k - 1)) == high(w))
                         | (high(F.get(ordered, k + 1)) == high(w)))
        place = lambda w: w.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda w: let(
            place(w), lambda p: F.array(p, p + 1, p + 2))))))

    return F.when(F.size(words) >= 3, let(F.length(F.bin(F.size(words))), windows)).otherwise(0).cast("long")


def distance(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and reference
    shares; null if either is missing or empty."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = lambda n: F.zip_with(counts, shares, lambda c, q: let(c / n, lambda p: part(p, q) + part(q, p)))
    return F.when(total(counts) > 0, F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        let(total(counts), terms), F.lit(0.0), lambda a, b: a + b) / 2)))


def language_references(counted: DataFrame) -> DataFrame:
    """Usual shares of character classes and common words, from all documents of
    each listed language; all others form one group, with a null language.  So
    there is one row more than lists at most."""
    def shares(name: str, size: int) -> Column:
        sums = F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(size)))
        return let(sums, lambda s: F.transform(s, lambda x: x / F.greatest(total(s), F.lit(1))))
    return counted.groupBy(F.col("language").alias("of")).agg(
        shares("classes", N_CLASSES).alias("class_shares"),
        shares("common", len(COMMON_WORDS["en"]) + 1).alias("common_shares"))


@with_others_apart("text", "lang")
def judge_quality(documents: DataFrame, keep_text: bool = True, least_words: int = 50, class_limit: float = 0.25,
                  common_limit: float = 0.25, least_for_common: int = 100) -> DataFrame:
    """Judge ``documents`` (text, lang and any other columns) by repetition and
    by how far their histograms lie from their language's.

    Two histograms are compared with those of all documents of the language, by
    Jensen-Shannon distance: characters by class, and the most common words with
    all other words as one.  Histograms of short texts are too rough to compare:
    documents with fewer than ``least_words`` words fail before that, and common
    words count from ``least_for_common`` words on.

    Adds the counts n_words, word_chars (characters in words), n_symbols
    (``#*$%&|<>``), n_dup_lines (lines equal to an earlier one), n_repeat_words
    (words in repeated three-word windows), both distances, base_failed (too
    short, or more than half of the words repeated) and kept (neither that, nor
    beyond a limit).  A null text counts as empty and fails.  Documents in a null
    or unlisted language are compared with each other, by character class only.
    Input columns with the name of an added one are replaced; repeated rows are
    judged alike.  Everything is built-in Spark functions.
    """
    text = F.coalesce("text", F.lit(""))
    language = F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang"))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance",
             "common_distance", "base_failed", "kept", "language", "classes", "common", "words"]
    own = [c for c in documents.columns if c not in added and (keep_text or c != "text")]
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = saved(
        documents.select(*{*own, "text", "lang"}).select(
            *own, language.alias("language"), F.array_remove(F.split(text, SPACES), "").alias("words"),
            F.length(text).cast("long").alias("chars"), class_counts(text).alias("classes"),
            common_counts(text, language).alias("common"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
        .select(*own, "language", F.size("words").cast("long").alias("n_words"),
                (F.col("chars") - F.col("classes")[1]).alias("word_chars"),
                F.col("classes")[N_CLASSES].alias("n_symbols"), "n_dup_lines",
                repeated_words(F.col("words")).alias("n_repeat_words"),
                F.slice("classes", 1, N_CLASSES).alias("classes"),
                F.when(F.size("common") > 0, F.concat("common", F.array(F.size("words") - total(F.col("common")))))
                .alias("common")), "quality-counts")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.join(F.broadcast(language_references(counted)), F.col("language").eqNullSafe(F.col("of")))
            .withColumn("class_distance", distance(F.col("classes"), F.col("class_shares")))
            .withColumn("common_distance", distance(F.col("common"), F.col("common_shares")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(F.col("class_distance") <= class_limit, F.lit(True))
                        & ((F.col("n_words") < least_for_common)
                           | F.coalesce(F.col("common_distance") <= common_limit, F.lit(True))))
            .select(*own, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "class_distance", "common_distance"))
