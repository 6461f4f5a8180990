"""A Merkle manifest of a dataset, with an inclusion witness for every row.

Rows are leaves, in order within their source; sixteen nodes in a row are hashed into their parent until
one is left for each source, and those are hashed likewise into the root. Nodes are appended one after
another. An open subtree keeps the witnesses of its leaves, the digests beside their path, as far as they
are known; when its next run of siblings is complete, each witness gets one step longer.

One task appends a block of 4096 aligned leaves at most. Roots of blocks are appended in the same way one
level up, and their witnesses continue those of the leaves, so no source passes through one task.

Defined results: a NULL field is hashed as ``-``, so it differs from empty text; a NULL source comes
first; in a source, a NULL id comes first and rows with equal ids are ordered by digest; repeated rows are
leaves of their own; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import work_dir

FAN_OUT = 16
BLOCK_HEIGHT = 3
BLOCK = FAN_OUT**BLOCK_HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The digests before and after a node among its siblings, each joined.
Step = tuple[str, str]
_NODE = "group string, block long, root string, digests array<string>, ids array<long>, found array<string>"
_STEPS = "array<struct<before string, after string>>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's fields, each led by its length in bytes, so that no two rows read the same."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


class OpenSubtrees:
    """Nodes appended so far, in runs that still wait for siblings, and the witness of each of them."""

    def __init__(self) -> None:
        self.witnesses: list[list[Step]] = []
        self._runs: list[list[tuple[str, list[list[Step]]]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, self.witnesses[-1:])

    def _add(self, level: int, digest: str, below: list[list[Step]]) -> None:
        if level == len(self._runs):
            self._runs.append([])
        self._runs[level].append((digest, below))
        if len(self._runs[level]) == FAN_OUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Hash a run of siblings into their parent, and take the witnesses below one step up."""
        run, self._runs[level] = self._runs[level], []
        digests = [digest for digest, _ in run]
        for place, (_, below) in enumerate(run):
            step = "".join(digests[:place]), "".join(digests[place + 1 :])
            for witness in below:
                witness.append(step)
        self._add(level + 1, sha256("".join(digests)), [witness for _, below in run for witness in below])

    def close(self, height: int | None = None) -> str:
        """Complete the last runs and return the root: at ``height``, or where one node is left."""
        level = 0
        while level < height if height is not None else len(self._runs) > level + 1 or len(self._runs[level]) > 1:
            if self._runs[level]:
                self._complete(level)
            level += 1
        return self._runs[level][0][0]


def block_tree(block: int, digests: list[str]) -> tuple[str, list[list[Step]]]:
    """Root and witnesses of a block; only the first block of a group may be a whole, lower tree."""
    tree = OpenSubtrees()
    for digest in digests:
        tree.append(digest)
    return tree.close(BLOCK_HEIGHT if block else None), tree.witnesses


def fold(digest: str, witness: list[Step]) -> str:
    """The root that a node and its witness lead to."""
    for before, after in witness:
        digest = sha256(before + digest + after)
    return digest


def _numbered(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """``nodes`` with ``rank``, their place in their group from 0, without a group in one task."""
    at = F.monotonically_increasing_id()
    keys = ["group", *order]
    nodes.withColumn("_tie", at).write.parquet(f"{path}/unordered")
    ordered = nodes.sparkSession.read.parquet(f"{path}/unordered").repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie")
    ordered.drop("_tie").withColumns({"_part": F.spark_partition_id(), "_at": at.bitwiseAND((1 << 33) - 1)}).write.parquet(f"{path}/ordered")
    stored = nodes.sparkSession.read.parquet(f"{path}/ordered")
    parts = stored.groupBy("group", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return stored.join(parts, ["group", "_part"]).withColumn("rank", F.expr("_before + _at - _first")).drop("_part", "_at", "_first", "_before")


def _append_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of nodes that arrive in order."""
    current, held = None, ([], [], [])

    def finished() -> dict:
        return dict(zip(schema.names, (*current, block_tree(current[1], held[0])[0], *held)))

    schema = pa.schema(
        [("group", pa.string()), ("block", pa.int64()), ("root", pa.string())]
        + [("digests", pa.list_(pa.string())), ("ids", pa.list_(pa.int64())), ("found", pa.list_(pa.string()))]
    )
    for batch in batches:
        ended = []
        for group, block, *node in zip(*(column.to_pylist() for column in batch.columns)):
            if (group, block) != current:
                if current:
                    ended.append(finished())
                current, held = (group, block), ([], [], [])
            for values, value in zip(held, node):
                values.append(value)
        if ended:
            yield pa.RecordBatch.from_pylist(ended, schema)
    if current:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def _levels(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Blocks of ``nodes(group, rank, digest, id, found)``, then blocks of their roots, up to one per group."""
    levels: list[DataFrame] = []
    while not levels or levels[-1].where("block > 0").limit(1).count():
        if levels:
            nodes = levels[-1].selectExpr("group", "block rank", "root digest", "cast(null as long) id", "cast(null as string) found")
        blocks = nodes.select("group", F.floor(F.col("rank") / BLOCK).alias("block"), "rank", "digest", "id", "found")
        dealt = blocks.repartition("group", "block").sortWithinPartitions("group", "block", "rank")
        dealt.select("group", "block", "digest", "id", "found").mapInArrow(_append_blocks, _NODE).write.parquet(f"{path}/{len(levels)}")
        levels.append(nodes.sparkSession.read.parquet(f"{path}/{len(levels)}"))
    return levels


def _step_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The witness of every node of a block within the block; the node is itself a block one level down."""
    steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for batch in batches:
        for group, parent, digests in zip(*(column.to_pylist() for column in batch.columns)):
            own = [[dict(zip(("before", "after"), step)) for step in witness] for witness in block_tree(parent, digests)[1]]
            n = len(digests)
            columns = [pa.array([group] * n, pa.string()), pa.array([parent] * n), pa.array(range(parent * BLOCK, parent * BLOCK + n)), pa.array(own, steps)]
            yield pa.RecordBatch.from_arrays(columns, ["group", "parent", "block", "own"])


def _witnesses(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``group, block, above, subroot`` for all nodes of ``levels``, the lowest first.

    ``above(group, above, subroot)`` has the witness of each group's root.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for level in reversed(levels):
        own = level.select("group", "block", "digests").mapInArrow(_step_down, f"group string, parent long, block long, own {_STEPS}")
        known = own.join(above.withColumnRenamed("block", "parent"), ["group", "parent"])
        above = known.select("group", "block", F.concat("own", "above").alias("above"), "subroot")
    return above


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per leaf of each block: its digest, and what its witness makes of it and of the digest found."""
    for batch in batches:
        for row in range(batch.num_rows):
            block, digests, ids, found, above, subroot, root = (column[row].as_py() for column in batch.columns)
            _, witnesses = block_tree(block, digests)
            above = [(step["before"], step["after"]) for step in above]
            rest = "".join(before + after for before, after in above)
            proofs = [sha256("".join([before + after for before, after in own]) + rest) for own in witnesses]
            folded = [fold(now or leaf, own + above) for leaf, now, own in zip(digests, found, witnesses)]
            columns = [pa.array(ids, pa.int64()), digests, [subroot] * len(ids), [root] * len(ids), proofs, folded, [f == root for f in folded]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
            )


def audit(docs: DataFrame, found: dict[str, Column] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check every row against it.

    ``found`` maps fields to what they hold now, where that may differ from what the manifest is built
    on. Per row: its ``leaf``, its source's ``subroot``, the ``root``, a digest of the witness, the root that
    the row as found leads to, and whether that is the manifest's.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "manifest")
    fields, found = {name: F.col(name) for name in FIELDS}, found or {}
    changed = F.lit(False)
    for name, value in found.items():
        changed = changed | ~value.eqNullSafe(fields[name])
    leaves = docs.select(
        # Sorts as its source does, a missing one first.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group"),
        F.col("doc_id").cast("long").alias("id"),
        leaf_digest(list(fields.values())).alias("digest"),
        F.when(changed, leaf_digest(list((fields | found).values()))).alias("found"),
    )
    levels = _levels(_numbered(leaves, ["id", "digest"], f"{path}/leaves"), f"{path}/blocks")
    no_id, no_text = F.lit(None).cast("long"), F.lit(None).cast("string")
    sources = levels[-1].select(F.lit("").alias("group"), F.col("group").alias("source"), F.col("root").alias("digest"))
    numbered = _numbered(sources, ["source"], f"{path}/sources")
    top = _levels(numbered.select("group", "rank", "digest", no_id.alias("id"), no_text.alias("found")), f"{path}/top")
    root = next((r["root"] for r in top[-1].select("root").collect()), None)
    whole = _witnesses(top, top[-1].select("group", F.array().cast(_STEPS).alias("above"), no_text.alias("subroot")))
    of_source = numbered.select(F.col("rank").alias("block"), "source", "digest").join(whole, "block")
    above = _witnesses(levels[1:], of_source.select(F.col("source").alias("group"), "above", F.col("digest").alias("subroot")))
    ready = levels[0].drop("root").join(above, ["group", "block"]).withColumn("root", F.lit(root))
    return ready.select("block", "digests", "ids", "found", "above", "subroot", "root").mapInArrow(
        _prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
