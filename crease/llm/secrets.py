"""Secret scans: long random-looking strings, with false positives removed by a random forest.

Candidates are all runs of at least sixteen key characters, also several in one word, as in minified
JSON, addresses and connection strings, and shorter strings of letters and digits that a key word is given. A forest judges each by its length, its changes between kinds of
characters, how much of it common words of the corpus cover, whether it is part of a path, and the text
beside it. It learns from labelled findings; ``label_by_format`` labels
those whose published credential format or plain content leaves no doubt. All work is DataFrame
expressions and Spark ML; nothing runs Python per row.

Defined results: NULL and empty texts have no findings; a repeated secret is a finding at each place;
without findings of both labels, all candidates get the one label there is; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.columns import split_words
from crease.session import work_dir

LONG = r"[A-Za-z0-9+/_\-]{16,}"
#: A key word with a sign of assignment, and the end of a word that has it.
_GIVEN = r"(?i:pass(?:word|wd|phrase)|secret|token|(?:api|access|private)[_-]?key)[\"']?[=:]"
_GIVEN_END = _GIVEN + r"$"
#: A password of six to fifteen characters, with a letter and a digit, after its key word.
SHORT = (
    rf"(?<={_GIVEN} ?[\"']?)(?=[^\s\"']{{0,14}}[0-9])(?=[^\s\"']{{0,14}}[A-Za-z])"
    r"[A-Za-z0-9+/_\-!@#$%^*?~]{6,15}(?![A-Za-z0-9+/_\-!@#$%^*?~])"
)
CANDIDATE = f"(?:{LONG}|{SHORT})"
#: A candidate with the text since the last one in its word, and the characters after it.
_IN_WORD = rf"(?s)(.*?)({CANDIDATE})(?=(.{{0,8}}))"
KEY_WORDS = r"(?i)pass(word|wd|phrase)?\b|secret|token|api[_-]?key|auth|credential|private"
HASH_WORDS = r"(?i)\b(sha\d*|md5|commit|checksum|digest|uuid|revision)\b"
#: A key word to which the text after it is assigned.
ASSIGNED = r"(?i)(pass(word|wd|phrase)|secret|token|(api|access|private)[_-]?key)[\w-]*\W{0,4}[=:]\W{0,4}$"
#: A word, a number, or up to six capitalised words in one, as they stand in paths.
NAME = r"^([A-Za-z]?[a-z]*\d{0,4}|[A-Z]+\d{0,4}|\d+|[A-Za-z][a-z]{2,}([A-Z][a-z]{2,}){1,5})$"
#: Published formats: cloud access keys, code-hosting, chat and payment tokens.
KNOWN_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[baprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"
FEATURES = ["length", "changes", "digit_share", "upper_share", "distinct_share", "coverage", "in_path", "near_key_word", "near_hash_word"]
#: Characters before a candidate in its word that count as beside it.
BESIDE = 64
DICTIONARY_WORDS = 5_000
LABELLED_ROWS = 20_000
PLACEHOLDER = "<secret>"


def common_pieces(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Three-letter pieces of the corpus's most frequent words, at most 26 ** 3 of them."""
    plain = F.filter(split_words(F.lower("text")), lambda w: w.rlike("^[a-z]{3,12}$"))
    words = docs.select(F.explode(plain).alias("word")).groupBy("word").count()
    top = words.orderBy(F.desc("count"), "word").limit(size)
    cut = F.transform(F.sequence(F.lit(1), F.length("word") - 2), lambda i: F.col("word").substr(i, F.lit(3)))
    return sorted(r[0] for r in top.select(F.explode(cut)).distinct().collect())


def named_path() -> Column:
    """Whether a candidate is part of a path: two slashes or more, and only names between them.

    Random keys hold slashes too, but their parts mix letters and digits as names do not.
    """
    path = F.concat(F.regexp_extract("lead", r"[\w./\\~+-]*$", 0), "secret")
    names = F.split(path, r"[/\\._~+-]+")
    return (F.regexp_count(path, F.lit(r"[/\\]")) >= 2) & F.forall(names, lambda n: n.rlike(NAME))


def find_candidates(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """Every candidate string of ``docs(doc_id, text)`` with its place and features."""
    words = F.col("words")

    def possible(word: Column, i: Column) -> Column:
        """The word, led by the one before it if that gives it to a key word; NULL without a candidate."""
        last = F.get(words, i - 1)
        given = (last.endswith(":") | last.endswith("=")) & last.rlike(_GIVEN_END)
        held = (F.length(word) >= 16) & word.rlike(LONG) | (word.contains("=") | word.contains(":")) & word.rlike(SHORT)
        return F.when(given, F.struct(F.concat(last, F.lit(" "), word).alias("word"), i.alias("at"))).when(
            held, F.struct(word.alias("word"), i.alias("at"))
        )

    long_words = F.array_compact(F.transform(words, possible))
    before = lambda i: F.concat_ws(" ", F.slice(words, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))))
    found = F.transform(
        long_words,
        lambda x: F.struct(x["word"].alias("word"), x["at"].alias("at"), before(x["at"]).alias("before"), F.get(words, x["at"] + 1).alias("next")),
    )
    rows = docs.select("doc_id", split_words(F.col("text")).alias("words")).select("doc_id", F.explode(found).alias("c"))
    parts = [F.regexp_extract_all("c.word", F.lit(_IN_WORD), F.lit(k)).alias(name) for k, name in enumerate(("lead", "secret", "tail"), 1)]
    rows = rows.select("doc_id", "c.at", "c.before", "c.next", *parts).select(
        "doc_id", F.col("at").alias("word_index"), "before", "next", F.explode(F.arrays_zip("lead", "secret", "tail")).alias("c")
    )
    lead = F.substring("c.lead", -BESIDE, BESIDE)
    rows = rows.select("doc_id", "word_index", "c.secret", "c.tail", F.concat_ws(" ", "before", lead).alias("lead"), "next")
    length, runs = F.length("secret"), "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"
    share = lambda pattern: F.regexp_count("secret", F.lit(pattern)) / length
    cut = F.transform(F.sequence(F.lit(1), length - 2), lambda i: F.lower(F.col("secret").substr(i, F.lit(3))))
    covered = F.size(F.filter(cut, lambda p: p.isin(pieces))) if pieces else F.lit(0)
    return rows.withColumns(
        {
            "length": length.cast("double"),
            "changes": (F.regexp_count("secret", F.lit(runs)) - 1) / length,
            "digit_share": share("[0-9]"),
            "upper_share": share("[A-Z]"),
            "distinct_share": F.size(F.array_distinct(F.split("secret", ""))) / length,
            "coverage": covered / (length - 2),
            "in_path": (named_path() | F.col("tail").rlike(r"^\.[A-Za-z]\w{0,3}(?![\w.-])")).cast("double"),
            "near_key_word": F.concat_ws(" ", "lead", "secret", "next").rlike(KEY_WORDS).cast("double"),
            "near_hash_word": F.concat_ws(" ", "lead", "next").rlike(HASH_WORDS).cast("double"),
        }
    )


def label_by_format() -> Column:
    """1 for published formats and mixed strings assigned to a key word, 0 for plain words, numbers,
    paths and named hashes, NULL where the format leaves doubt."""
    secret = F.col("secret")
    mixed = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]") & ~named_path()
    return (
        F.when(secret.rlike(KNOWN_FORMATS), 1)
        .when(secret.rlike("^[0-9-]+$") | secret.rlike("^[A-Z]?[a-z]+$|^[A-Z]+$"), 0)
        .when(F.col("lead").rlike(ASSIGNED) & mixed, 1)
        .when((F.col("in_path") == 1) | (F.col("near_hash_word") == 1), 0)
    )


def judge(candidates: DataFrame, labelled: DataFrame, max_rows: int = LABELLED_ROWS, seed: int = 7) -> DataFrame:
    """Add ``probability`` of being a secret and ``is_secret``, learnt from ``labelled`` findings.

    ``labelled`` has the feature columns and ``label``; at most ``max_rows`` of each label are used,
    chosen by a hash of the finding.
    """
    known = labelled.where("label is not null").select(*FEATURES, F.col("label").cast("double"), F.xxhash64("secret").alias("h"))
    parts = [known.where(F.col("label") == k).orderBy("h", *FEATURES).limit(max_rows) for k in (0, 1)]
    found = {r[0] for r in known.select("label").distinct().collect()}
    if found != {0.0, 1.0}:
        return candidates.withColumn("probability", F.lit(float(found == {1.0}))).withColumn("is_secret", F.lit(found == {1.0}))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=6, seed=seed)
    model = forest.fit(assembler.transform(parts[0].union(parts[1])))
    scored = model.transform(assembler.transform(candidates)).withColumn("p", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "prediction", "probability").withColumnRenamed("p", "probability").withColumn(
        "is_secret", F.col("probability") >= 0.5
    )


def scan(docs: DataFrame) -> DataFrame:
    """All candidate findings in ``docs(doc_id, text)``, judged."""
    docs = docs.select("doc_id", "text")
    path = work_dir(docs.sparkSession, "secrets")
    find_candidates(docs, common_pieces(docs)).write.parquet(path)
    candidates = docs.sparkSession.read.parquet(path)
    return judge(candidates, candidates.withColumn("label", label_by_format()))


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with every confirmed secret in ``text`` replaced."""
    per_doc = findings.where("is_secret").groupBy("doc_id").agg(F.collect_set("secret").alias("_secrets"))
    longest_first = F.reverse(F.array_sort(F.transform("_secrets", lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))))
    text = F.aggregate(longest_first, F.col("text"), lambda t, x: F.replace(t, x["s"], F.lit(PLACEHOLDER)))
    joined = docs.join(per_doc, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(text)).select(docs.columns)


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per candidate finding in any document, with its features and verdict."""
    found = scan(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "word_index", "secret", "probability", "is_secret", *FEATURES)
