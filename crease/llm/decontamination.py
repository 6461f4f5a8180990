"""Find passages of benchmark items in documents, by a prefix-filtered join with exact verification.

Every item is cut into windows of ten consecutive words; an item with fewer words is one window. A
document contains a window only if it holds the window's rarest word, so that word, by its count over
all documents, is the one prefix token a full containment needs. Documents are joined on it, the
window's place around it is bounded by the text's ends, and the words there are compared one by one.

Defined results: a NULL text has no words; items without words or id match nothing; equal items all
count; rows that share a doc_id are one document; an empty table on either side gives no hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.columns import ascii_lower, split_words

WINDOW = 10
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Up to this many windows (some 10 MB) the item side is broadcast; beyond, Spark joins by exchange.
BROADCAST_WINDOWS = 50_000


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of ``items(item_id, text)`` with the sorted ids of the items that hold them."""
    words = items.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), split_words(ascii_lower(F.col("text")), SEPARATORS).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    cut = words.where(F.size("words") > 0).select(
        "item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window")
    )
    return cut.groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def _few(table: DataFrame, column: str, most: int) -> list[str] | None:
    """The values of a column if there are at most ``most``."""
    rows = table.select(F.lower(column)).distinct().limit(most + 1).collect()
    return [r[0] for r in rows] if len(rows) <= most else None


def word_counts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often each of the ``wanted`` words occurs in all documents, whatever its case."""
    words, known = split_words(F.col("text"), SEPARATORS), _few(wanted, "word", BROADCAST_WINDOWS)
    lower = F.transform(words, F.lower)
    if known is not None:
        lower = F.filter(lower, lambda w: w.isin(known)) if known else F.array().cast("array<string>")
    return docs.select(F.explode(lower).alias("word")).groupBy("word").count()


def anchors(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word, in lower case, and that word's place in it."""
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "exact"))
    placed = placed.withColumn("word", F.lower("exact"))
    counts = word_counts(docs, placed)
    ranked = placed.join(counts, "word", "left").groupBy("window").agg(
        F.first("items").alias("items"),
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("rarest"),
    )
    return ranked.select("window", "items", F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"))


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document of ``docs(doc_id, text)``: word count, hit words and the sorted ids of items found."""
    docs = docs.select("doc_id", "text")
    table = anchors(docs, item_windows(items, size)).persist()
    small = table.count() <= BROADCAST_WINDOWS
    known = _few(table, "word", BROADCAST_WINDOWS)
    words = F.col("words")
    # A place is followed only with the words around it, so long texts are not copied per place.
    places = F.transform(words, lambda w, i: F.struct(F.lower(w).alias("word"), i.alias("at")))
    if known is not None:
        marked = F.transform(words, lambda w, i: F.when(F.lower(w).isin(known), i)) if known else F.array().cast("array<int>")
        places = F.transform(
            F.array_compact(marked), lambda i: F.struct(F.lower(F.get(words, i)).alias("word"), i.alias("at"))
        )
    around = F.transform(
        places,
        lambda p: F.struct(
            p["word"].alias("word"),
            p["at"].alias("at"),
            F.least(p["at"], F.lit(size - 1)).alias("before"),
            F.slice(words, F.greatest(p["at"] - size + 2, F.lit(1)), F.least(p["at"], F.lit(size - 1)) + size).alias("near"),
        ),
    )
    read = docs.select("doc_id", split_words(F.col("text"), SEPARATORS).alias("words"))
    spread = read.select("doc_id", F.size(words).cast("long").alias("n_words"), F.explode_outer(around).alias("p"))
    spread = spread.select("doc_id", "n_words", "p.*")
    joined = spread.join(F.broadcast(table) if small else table, "word", "left")
    first = F.col("before") - F.col("place")
    fits = (first >= 0) & (first + F.size("window") <= F.size("near"))
    same = F.split(ascii_lower(F.array_join(F.slice("near", F.greatest(first, F.lit(0)) + 1, F.size("window")), " ")), " ")
    start = F.col("at") - F.col("place")
    hit = F.when(fits & (same == F.col("window")), F.struct(start.alias("start"), F.size("window").alias("n"), "items"))
    per_doc = joined.select("doc_id", "n_words", hit.alias("hit")).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits")
    )
    hit_words = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["n"] - 1))
    return per_doc.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(F.flatten(hit_words))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))).alias("items"),
    )


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search every document for every benchmark item."""
    found = find_passages(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
