"""How columns relate, in and between tables that declare no keys: references, dependencies, associations.

Values of all columns are spread out once and counted together, so a table is read once or once per
level, whatever the number of column pairs. What is collected on the driver has one row per column or set
of columns, never per value.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import row_digest
from crease.operators.melt import column, value_counts
from crease.session import work_dir


def _digests(df: DataFrame) -> DataFrame:
    return df.select(row_digest([column(df, c) for c in df.columns]).alias("digest")).distinct()


def find_references(tables: Mapping[str, DataFrame], percent: int = 95) -> DataFrame:
    """Columns whose values an identifying column of another table holds.

    A column identifies the rows of its table if it has ``percent`` hundredths as many distinct values as
    the table has distinct rows; it is referred to if it holds as large a part of the other column's
    values. Every distinct value carries the set of columns that hold it, and those sets are counted.
    Values compare as text, NULLs are left out, and repeated rows change nothing.
    """
    spark = next(iter(tables.values())).sparkSession
    names = [(table, c) for table, df in tables.items() for c in df.columns]
    rows, parts, first = {}, [], 0
    for table, df in tables.items():
        rows[table] = _digests(df).count()
        held = value_counts(df).where("value IS NOT NULL")
        parts.append(held.select((F.col("pos") + first).alias("column"), "value"))
        first += len(df.columns)
    held = parts[0]
    for part in parts[1:]:
        held = held.unionByName(part)
    path = work_dir(spark, "references")
    held.groupBy("value").agg(F.collect_set("column").alias("columns")).write.parquet(path)
    holders = spark.read.parquet(path)

    distinct = {r[0]: r[1] for r in holders.select(F.explode("columns").alias("c")).groupBy("c").count().collect()}
    keys = [k for k, n in distinct.items() if 100 * n >= percent * rows[names[k][0]]]
    described = [(k, table, c, distinct[k], k in keys) for k, (table, c) in enumerate(names) if k in distinct]
    columns = spark.createDataFrame(described, "id int, table_name string, column_name string, n long, is_key boolean")
    referenced = F.filter("columns", lambda k: k.isin(keys)) if keys else F.array().cast("array<int>")
    pairs = holders.select(F.explode("columns").alias("id"), referenced.alias("keys")).select("id", F.explode("keys").alias("key"))
    found = pairs.where("id != key").groupBy("id", "key").agg(F.count(F.lit(1)).alias("found_values"))
    key = columns.select(
        F.col("id").alias("key"), F.col("table_name").alias("referenced_table"), F.col("column_name").alias("referenced_column"),
        F.col("n").alias("referenced_values"),
    )
    return (
        found.join(columns, "id").join(key, "key")
        .where((F.col("table_name") != F.col("referenced_table")) & (100 * F.col("found_values") >= percent * F.col("n")))
        .select("table_name", "column_name", "referenced_table", "referenced_column", F.col("n").alias("distinct_values"), "found_values", "referenced_values")
    )


def _value_hashes(df: DataFrame) -> list[Column]:
    """A 64-bit hash of each value of a row, which depends on the column; NULL is a value."""
    return [F.xxhash64(F.lit(k), column(df, c).isNull(), column(df, c)) for k, c in enumerate(df.columns)]


def _agreements(hashed: DataFrame) -> DataFrame:
    """Which columns pairs of rows agree in, as ``same``, a text of 0 and 1 per column.

    Each task puts its rows in order by one column after the other and compares neighbours, which agree in
    many columns if any rows do.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack(batch.column(0).to_numpy(zero_copy_only=False))
            order, found = np.arange(len(rows)), set()
            for _ in range(2):
                for values in rows.T:
                    order = order[np.argsort(values[order], kind="stable")]
                    for step in (1, 2, 3):
                        equal = rows[order[step:]] == rows[order[:-step]]
                        found |= {bits.tobytes() for bits in np.packbits(equal, axis=1)}
            texts = ["".join(f"{byte:08b}" for byte in bits)[: rows.shape[1]] for bits in found]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["same"])

    return hashed.select("h").mapInArrow(compare, "same string").distinct()


def _grouped(hashed: DataFrame, wanted: list[tuple[int, int]], *measures: Column) -> DataFrame:
    """Rows grouped by the values of each set of columns: ``at``, the place of the set in ``wanted``, and ``measures``.

    Each set comes with a second one, whose values are ``other``. Sets are bit masks of column numbers.
    """
    listed = F.from_json(F.lit(json.dumps([[_members(s) for s in pair] for pair in wanted])), "array<array<array<int>>>")
    value = lambda s: F.aggregate(s, F.lit(0).cast("long"), lambda x, c: x.bitwiseXOR(F.get("h", c)))
    values = F.transform(listed, lambda pair: F.struct(value(pair[0]).alias("value"), value(pair[1]).alias("other")))
    spread = hashed.select("h", F.posexplode(values).alias("at", "v")).select("h", "at", "v.value", "v.other")
    return spread.groupBy("at", "value").agg(*measures)


def _members(columns: int) -> list[int]:
    return [k for k in range(columns.bit_length()) if columns >> k & 1]


def _smallest_sets(differences: set[int]) -> set[int]:
    """The minimal sets of columns that share a column with each of ``differences``."""
    needed: list[int] = []
    for d in sorted(differences, key=int.bit_count):
        if not any(n & d == n for n in needed):
            needed.append(d)
    found = {0}
    for d in needed:
        hit = {s for s in found if s & d}
        by_column: dict[int, list[int]] = {1 << k: [s for s in hit if s >> k & 1] for k in _members(d)}
        added = {s | bit for s in found - hit for bit in by_column if not any(h & (s | bit) == h for h in by_column[bit])}
        found = hit | added
    return found


def functional_dependencies(df: DataFrame) -> DataFrame:
    """Every minimal set of columns that determines another column: ``determinant``, ``dependent``.

    Two rows that agree in some columns and differ in another show that the former do not determine the
    latter. The minimal sets that no known rows speak against are tested on all rows, and rows that do speak
    against them rule out further sets, until all that is left has passed. What is kept on the driver are
    sets of columns, never rows. NULL equals itself; repeated rows change nothing.
    """
    spark, names, path = df.sparkSession, list(df.columns), work_dir(df.sparkSession, "dependencies")
    hashes = F.array(*_value_hashes(df))
    # Each row is tested against many sets of columns, so even few rows are dealt out to many tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.select(hashes.alias("h")).distinct().repartition(tasks).write.parquet(path)
    hashed = spark.read.parquet(path)
    schema = T.StructType([T.StructField("determinant", T.ArrayType(T.StringType())), T.StructField("dependent", T.StringType())])
    rows = hashed.count()
    if not rows:
        return spark.createDataFrame([], schema)
    every, width = (1 << len(names)) - 1, len(names)
    same = F.concat(*[F.when(F.min(F.get("h", F.lit(k))) == F.max(F.get("h", F.lit(k))), "1").otherwise("0") for k in range(width)])

    def differing(agreements: DataFrame) -> set[int]:
        return {every & ~int(r["same"][::-1], 2) for r in agreements.select("same").distinct().collect()}

    # Neighbours are found among many rows only, so these are not dealt out as thinly.
    differences, tested = differing(_agreements(hashed.repartition(rows // 10_000 + 1))), set()
    while True:
        determinants = {k: _smallest_sets({d & ~(1 << k) for d in differences if d >> k & 1}) for k in range(width)}
        dependents: dict[int, int] = {}
        for k, sets in determinants.items():
            for s in sets:
                dependents[s] = dependents.get(s, 0) | 1 << k
        wanted = sorted((s, others) for s, others in dependents.items() if any((s, k) not in tested for k in _members(others)))
        if not wanted:
            break
        groups = _grouped(hashed, wanted, (F.min("other") != F.max("other")).alias("differs"))
        refuted = [wanted[r["at"]] for r in groups.where("differs").select("at").distinct().collect()]
        tested |= {(s, k) for s, others in wanted for k in _members(others)}
        if refuted:
            differences |= differing(_grouped(hashed, refuted, same.alias("same")))
    found = [([names[c] for c in _members(s)], names[k]) for k, sets in determinants.items() for s in sorted(sets)]
    return spark.createDataFrame(found, schema)


def column_associations(df: DataFrame) -> DataFrame:
    """Mutual information of every two columns, and the part of the target's entropy that it explains.

    Entropies of all columns and pairs come from one grouping of hashed values. Each value is hashed once,
    and the pairs of many rows are counted together before they are exchanged. All rows count and NULL is a
    value.
    """
    names = list(df.columns)
    pairs = [(a, b) for a in range(len(names)) for b in range(a, len(names))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [c.to_numpy() for c in batch.columns]
            for a, b in pairs:
                # Hashes differ by column, so those of a pair can be combined in any order.
                values, n = np.unique(hashes[a] ^ hashes[b] if a != b else hashes[a], return_counts=True)
                places = [pa.array(np.full(len(n), k, np.int32)) for k in (a, b)]
                yield pa.RecordBatch.from_arrays([*places, pa.array(values), pa.array(n)], ["a", "b", "value", "n"])

    hashed = df.select(*[h.alias(f"h{k}") for k, h in enumerate(_value_hashes(df))])
    counted = hashed.mapInArrow(count, "a int, b int, value long, n long")
    counts = counted.groupBy("a", "b", "value").agg(F.sum("n").alias("n"))
    log_sum = F.sum(F.col("n") * F.log(F.col("n").cast("double")))
    entropies = counts.groupBy("a", "b").agg(
        F.when(F.count(F.lit(1)) == 1, F.lit(0.0)).otherwise(F.log(F.sum("n").cast("double")) - log_sum / F.sum("n")).alias("h")
    )
    found = {(r["a"], r["b"]): r["h"] for r in entropies.collect()}
    rows = []
    for a, b in pairs if found else []:
        own, other = found[a, a], found[b, b]
        shared = max(own + other - found[a, b], 0.0) if own and other else 0.0
        if a != b:
            rows += [(names[x], names[y], shared, min(shared / h, 1.0) if h else None) for x, y, h in ((a, b, other), (b, a, own))]
    return df.sparkSession.createDataFrame(rows, "attribute string, target string, mutual_information double, explained double")
