"""Remove lines that repeat or nearly repeat earlier lines of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved, with_others_apart

#: Words share this many counters, by hash, when their frequency is measured.
COUNTERS = 1 << 16


def tokens(line: str) -> Column:
    return F.array_distinct(F.array_remove(F.split(line, " "), ""))


def rarity(documents: DataFrame) -> Column:
    """A constant table: for each counter, the binary logarithm of how often its
    words occur."""
    counts = (documents.select(F.explode(F.split(F.translate("text", "\n", " "), " ")).alias("word"))
              .groupBy((F.xxhash64("word") % COUNTERS).alias("counter")).agg(F.count("*").alias("n")).collect())
    table = ["0"] * (2 * COUNTERS)
    for row in counts:
        table[row["counter"] + COUNTERS] = str(row["n"].bit_length())
    return F.split(F.lit(",".join(table)), ",").cast("array<long>")


def by_rarity(line: str, table: Column) -> Column:
    """The line's distinct words as numbers, the rarest first: the frequency in
    the upper 6 bits, then 57 bits of the word's hash."""
    return F.sort_array(F.transform(F.transform(tokens(line), lambda w: F.xxhash64(w)), lambda h: F.shiftleft(
        F.get(table, (h % COUNTERS + COUNTERS).cast("int")), 57).bitwiseOR(F.shiftrightunsigned(h, 7))))


def parity(words: Column) -> Column:
    """64 bits, of which every word flips one.  Two sets differ in at least as
    many words as their bits do."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))))


@with_others_apart("doc_id", "text")
def remove_similar_lines(documents: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Remove every line of ``documents`` (doc_id, text and any other columns)
    that is at least ``similarity`` alike to an earlier line of any document.

    Lines end at ``\\n``; their words are separated by spaces, and similarity is
    intersection over union of their distinct words.  Earlier means a smaller
    doc_id, or an earlier line of the same document; a null doc_id comes first.
    A line counts as earlier even if it is removed itself.  Lines without words
    stay.

    Lines with equal words form one class, of which only the first line can stay.
    It goes if an earlier class is similar.  Classes meet on their rarest words
    only: of n words, one of the first n - ceil(similarity * n) + 1 must be shared.
    Lengths, the places of the shared word and 64 parity bits of both sets rule
    out most pairs, and full sets decide the rest.  Each class is first compared
    with the earliest class of each of its rare words, which settles most of a
    large group of near copies; those still standing are compared with all others.

    Returns the columns of ``documents`` with the remaining lines as text, and
    n_lines_removed.  Null texts stay null.  Rows that share a doc_id have no
    order between their lines of the same number, so equal rows lose the same
    lines.  Everything is built-in Spark functions.
    """
    keyed = documents.withColumns({"line_owner": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))),
                                   "line_text_key": F.xxhash64("text")})
    lines = keyed.select("line_owner", "line_text_key",
                         F.posexplode(F.split("text", "\n")).alias("number", "line")).where(r"line RLIKE '[^ ]'")
    table = rarity(documents)
    size = lambda words: F.ceil(F.lit(similarity) * F.size(words) - 1e-9)
    found = saved(
        lines.withColumn("words", by_rarity("line", table)).select(
            "line_owner", "line_text_key", "number", F.xxhash64("words").alias("class"),
            F.size("words").alias("n"), parity(F.col("words")).alias("bits"), F.slice("words", F.lit(1), (F.size("words") - size("words") + 1).cast("int"))
            .alias("rarest"),
            (F.col("line_owner").cast("decimal(38,0)") * (1 << 31) + F.col("number")).cast("decimal(38,0)").alias("place")),
        "lines")
    firsts = found.groupBy("class").agg(F.min("place").alias("place"))
    classes = saved(found.join(firsts, ["class", "place"]).dropDuplicates(["class"]), "line-classes")

    rare = classes.select("class", "place", "n", "bits", F.posexplode("rarest").alias("at", "word"))
    # Most rare words stand in one class only, where nothing can meet.
    earliest = saved(rare.groupBy("word").agg(F.min("place").alias("place"), F.count("*").alias("classes"))
                     .where("classes > 1").drop("classes"), "shared-words")
    rare = saved(rare.join(earliest.select("word"), "word", "left_semi"), "rare-words")

    def side(name: str, of: DataFrame) -> DataFrame:
        return of.select(*(F.col(c).alias(f"{name}_{c}") for c in ("word", "class", "place", "n", "bits", "at")))

    both = F.col("a_n") + F.col("b_n")
    short, long = F.least("a_n", "b_n"), F.greatest("a_n", "b_n")
    # Shared words that are still possible after the places of this one.
    possible = F.least(F.col("a_n") - F.col("a_at"), F.col("b_n") - F.col("b_at"))
    differing = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits")))
    close = ((F.col("b_place") < F.col("a_place")) & (short >= similarity * long - 1e-9)
             & (possible >= similarity / (1 + similarity) * both - 1e-9)
             & (differing <= (1 - similarity) / (1 + similarity) * both + 1e-9))

    def later_copies(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """The classes of ``later`` that are similar to an earlier one."""
        pairs = saved(side("a", later).join(side("b", earlier), (F.col("a_word") == F.col("b_word")) & close)
                      .select(F.col("a_class").alias("a"), F.col("b_class").alias("b")).distinct(), "line-pairs")
        wanted = (classes.join(pairs.selectExpr("explode(array(a, b)) AS class").distinct(), "class")
                  .groupBy("line_owner", "line_text_key").agg(F.collect_list(F.struct("class", "number")).alias("wanted")))
        # The text is split once for all its wanted lines.
        chosen = F.transform(F.array(F.split("text", "\n")), lambda text: F.transform(
            "wanted", lambda w: F.struct(w["class"].alias("class"), F.get(text, w["number"]).alias("line"))))[0]
        sets = (keyed.select("line_owner", "line_text_key", "text").join(wanted, ["line_owner", "line_text_key"])
                .select(F.inline(chosen)).dropDuplicates(["class"])
                .select("class", by_rarity("line", table).alias("words")))
        shared = F.size(F.array_intersect("a_words", "b_words"))
        return saved(pairs.join(sets.select(F.col("class").alias("a"), F.col("words").alias("a_words")), "a")
                     .join(sets.select(F.col("class").alias("b"), F.col("words").alias("b_words")), "b")
                     .where(shared >= similarity * (F.size("a_words") + F.size("b_words") - shared) - 1e-9)
                     .select(F.col("a").alias("class")).distinct(), "later-copies")

    settled = later_copies(rare, rare.join(earliest, ["word", "place"]))
    more = later_copies(rare.join(settled, "class", "left_anti"), rare)
    copies = settled.unionAll(more).withColumn("copy", F.lit(True))
    removed = (found.select("class", "line_owner", "line_text_key", "number", "place")
               .join(classes.select("class", F.col("place").alias("first")).join(copies, "class", "left"), "class")
               .where("copy OR place > first")
               .groupBy("line_owner", "line_text_key").agg(F.collect_set("number").alias("removed_lines")))
    rest = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed_lines", i))
    kept = [F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text")
            if c == "text" else F.col(c) for c in documents.columns if c != "n_lines_removed"]
    return keyed.join(removed, ["line_owner", "line_text_key"], "left").select(
        *kept, F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_lines_removed"))
