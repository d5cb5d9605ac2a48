"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones.

Each rule compares one measure of a text with a cutoff.  The rules are tightened in a fixed order of steps,
from no rule at all over the laxest cutoff of every rule to the strictest.  For every language and step, the
good labelled texts that all rules together would reject are counted, and an exact binomial test asks whether
their true share could still exceed the allowed one.  A later step never rejects less, so the tests
of a language stop at the first failure, and each may use the language's whole error; only that is
divided by the number of languages.  So the limit holds for all rules together, in all languages at once.  Where
labels are too few to prove any step, the rules reject nothing.  Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showreel.plans.tables import read_table
from showreel.session import shared_root

_SPACE = " \\t\\n\\x0B\\f\\r"
#: Words in the windows that are looked for again in the same text.
_WINDOW = 8
#: Measures where more is worse, and the cutoffs tried, from the strictest to the laxest.
RULES: dict[str, list[float]] = {
    "symbols_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 1.0],
    "exclamations_per_word": [0.05, 0.1, 0.2, 0.3, 0.5, 1.0],
    "capital_share": [0.1, 0.15, 0.2, 0.3, 0.4, 0.5],
    "repeated_line_share": [0.2, 0.3, 0.4, 0.5, 0.6, 0.8],
    "repeated_word_share": [0.1, 0.15, 0.2, 0.25],
    "same_word_share": [0.5, 0.55, 0.6, 0.65, 0.7, 0.8],
}


#: Rules tightened last: good texts repeat words as well, and more of them the longer they are.
_LAST = ["repeated_word_share", "same_word_share"]
#: What each step adds: a rule and its next stricter cutoff.
STEPS = [
    (rule, cuts[-level])
    for level in range(1, max(map(len, RULES.values())) + 1)
    for rule, cuts in RULES.items() if level <= len(cuts) and rule not in _LAST
] + [(rule, cutoff) for rule in _LAST for cutoff in reversed(RULES[rule])]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` refers to it inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window which the text holds at least twice."""

    def again(windows: Column) -> Column:
        def same(ordered: Column) -> Column:
            at = F.filter(
                ordered,
                lambda x, i: F.get(ordered, i - 1)["h"].eqNullSafe(x["h"]) | F.get(ordered, i + 1)["h"].eqNullSafe(x["h"]),
            )
            places = F.array_sort(F.transform(at, lambda x: x["at"]))
            start = F.struct(F.lit(-_WINDOW).alias("last"), F.lit(0).alias("n"))
            return F.aggregate(
                places, start,
                lambda seen, x: F.struct(x.alias("last"), (seen["n"] + F.least(F.lit(_WINDOW), x - seen["last"])).alias("n")),
                lambda seen: seen["n"],
            )

        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_bound(ordered, same))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - _WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, _WINDOW)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > _WINDOW, _bound(_bound(hashes, windows), again)).otherwise(0)


def measures(docs: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Counts and rule measures of every text, by ``key`` and ``stratum``; null texts count as empty."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = rows.withColumn("words", F.array_remove(F.split("text", f"[{_SPACE}]+", -1), ""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{_SPACE}]"))
    counted = split.select(
        "key", "stratum", F.xxhash64("text").alias("copy"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^!]+", "")).alias("exclamations"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("capitals"),
        _bound(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        F.size(F.array_distinct("words")).alias("distinct_words"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    words = F.greatest(F.col("n_words"), F.lit(1))
    repeated_lines = F.col("lines.all") - F.col("lines.distinct")
    return counted.select(
        "key", "stratum", "copy", "n_words", "word_chars", "n_symbols", repeated_lines.cast("long").alias("n_dup_lines"), "n_repeat_words",
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("exclamations") / words).alias("exclamations_per_word"),
        (F.col("capitals") / F.greatest("word_chars", F.lit(1))).alias("capital_share"),
        (repeated_lines / F.greatest("lines.all", F.lit(1))).alias("repeated_line_share"),
        (F.col("n_repeat_words") / words).alias("repeated_word_share"),
        (1 - F.col("distinct_words") / words).alias("same_word_share"),
    )


def chance_of_at_most(k: Column, n: Column, share: float) -> Column:
    """The exact binomial probability of at most ``k`` hits in ``n`` trials; 1 where ``k`` reaches the mean."""
    start = F.struct((n * F.log(F.lit(1 - share))).alias("log"), F.exp(n * F.log(F.lit(1 - share))).alias("sum"))

    def add(seen: Column, i: Column) -> Column:
        term = seen["log"] + F.log((n - i + 1) / i * (share / (1 - share)))
        return F.struct(term.alias("log"), (seen["sum"] + F.exp(term)).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * share, 1.0).otherwise(F.aggregate(steps, start, add, lambda seen: seen["sum"]))


def proven_cutoffs(measured: DataFrame, labels: DataFrame, most_rejected: float = 0.01, error: float = 0.05) -> DataFrame:
    """``stratum`` and ``most``, a map from rule to cutoff; together they reject at most a share ``most_rejected`` of good texts.

    That holds in all strata at once with probability ``1 - error``.  Copies of a text count once.  Strata without a proven
    step are left out.
    """
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("key")).distinct().join(measured, "key").dropDuplicates(["stratum", "copy"])
    # The first step that rejects a text; all later ones do as well.
    first = F.array_min(F.array(*(F.when(F.col(rule) > cutoff, i) for i, (rule, cutoff) in enumerate(STEPS)), F.lit(len(STEPS))))
    tried = F.explode(F.transform(F.sequence(F.lit(0), F.lit(len(STEPS) - 1)), lambda i: F.struct(i.alias("step"), (F.col("first") <= i).cast("long").alias("hit"))))
    counts = good.select("stratum", first.alias("first")).select("stratum", tried.alias("t")).groupBy("stratum", "t.step").agg(F.count("*").alias("n"), F.sum("t.hit").alias("hits"))
    strata = F.broadcast(measured.agg(F.countDistinct("stratum").alias("strata")))  # one row
    passed = counts.crossJoin(strata).filter(chance_of_at_most(F.col("hits"), F.col("n"), most_rejected) <= error / F.col("strata"))
    reached = [dict(STEPS[: i + 1]) for i in range(len(STEPS))]
    maps = F.array(*(F.create_map(*(F.lit(x) for pair in most.items() for x in pair)) for most in reached))
    return passed.groupBy("stratum").agg(F.max("step").alias("step")).select("stratum", F.get(maps, F.col("step")).alias("most"))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Counts of every document, ``base_failed`` and ``kept``.

    Texts of under 20 words, or with over 30 % of their words in repeated windows, fail at once; the
    rules with proven cutoffs judge the others.  Null texts count as empty, null strata as one stratum, and
    rows that repeat a key are judged each.  Other columns are left out.
    """
    shared_root(docs.sparkSession)
    measured = measures(docs, key, text, stratum).checkpoint()  # texts are read and measured once
    cutoffs = F.broadcast(proven_cutoffs(measured, labels))  # one row a stratum
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    broken = reduce(lambda a, b: a | b, (F.coalesce(F.col(r) > F.try_element_at("most", F.lit(r)), F.lit(False)) for r in RULES))
    return measured.join(cutoffs, "stratum", "left").select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~broken).alias("kept"),
    )


def quality_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
