"""Quality rules: a table of thresholds on text statistics, compiled into one Spark projection.

The statistics are lengths and ratios of symbols, stop words and lines. Every rule names one and the
range it must lie in; a document is kept if all rules hold. Nothing here runs Python per row.

Defined results: a NULL or empty text has no words and fails; repeated rows are judged alike; an empty
table gives an empty result; other columns of the input are not looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.columns import bind, split_words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 3

#: Frequent short words of English, German, French and Spanish; running prose has some of them.
STOP_WORDS = (
    "the of and to in a is that it for was on are with as by be at this from or an "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour qui dans par sur pas au avec "
    "de la que el en y a los se del las un por con no una su para es al"
).split()


@dataclass(frozen=True)
class Rule:
    """``metric`` must lie between ``least`` and ``most``, both included; None leaves a side open."""

    metric: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        value, bounds = F.col(self.metric), []
        if self.least is not None:
            bounds.append(value >= self.least)
        if self.most is not None:
            bounds.append(value <= self.most)
        out = F.lit(True)
        for bound in bounds:
            out = out & bound
        return out


BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_share", most=0.5))
RULES = (
    Rule("mean_word_length", 2, 14),
    Rule("symbols_per_word", most=0.3),
    Rule("stop_word_share", least=0.02),
    Rule("dup_line_share", most=0.4),
)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three consecutive words that occur twice or more, first ones included.

    Windows are compared by 64-bit hash.
    """
    places = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(pairs: Column) -> Column:
            twice = F.filter(
                pairs,
                lambda x, j: F.coalesce(F.get(pairs, j - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(pairs, j + 1)["h"] == x["h"], F.lit(False)),
            )
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(*(x["i"] + k for k in range(WINDOW)))))))

        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bind(ordered, repeats))

    return F.when(F.size(words) < WINDOW, 0).otherwise(bind(hashes, covered))


def measure(docs: DataFrame, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """One row of statistics per document of ``docs(doc_id, text)``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select("doc_id", text.alias("text"), split_words(text).alias("words"), lines.alias("lines"))
    words = F.col("words")
    counted = read.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(sorted(set(stop_words))))).cast("long").alias("n_stop_words"),
    )
    per_word = lambda column: F.col(column) / F.greatest("n_words", F.lit(1))
    return counted.withColumns(
        {
            "mean_word_length": per_word("word_chars"),
            "symbols_per_word": per_word("n_symbols"),
            "stop_word_share": per_word("n_stop_words"),
            "repeat_word_share": per_word("n_repeat_words"),
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        }
    )


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """The statistics of each document, ``base_failed``, and ``kept`` if every rule holds."""
    every = lambda table: F.forall(F.array(F.lit(True), *(r.holds() for r in table)), lambda ok: ok)
    return measure(docs).withColumn("base_failed", ~every(base)).withColumn("kept", ~F.col("base_failed") & every(rules))


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = judge(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return judged.select(*first, "mean_word_length", "symbols_per_word", "stop_word_share", "dup_line_share")
