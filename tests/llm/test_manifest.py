"""The dataset manifest against a plain tree over small rows made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.llm import manifest
from crease.llm.manifest import FAN_OUT, fold, sha256

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digests string"


def plain_tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[k : k + FAN_OUT])) for k in range(0, len(nodes), FAN_OUT)]
    return nodes[0]


@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257, 4095, 4096])
def test_witnesses_of_a_block_lead_to_its_root(n):
    leaves = [sha256(str(k)) for k in range(n)]
    root, witnesses = manifest.block_tree(0, leaves)
    assert root == plain_tree(leaves)
    assert {fold(leaf, w) for leaf, w in zip(leaves, witnesses)} == {root}


def test_blocks_continue_each_other(spark, monkeypatch, tmp_path):
    # 4096 * 16 + 5 leaves in one source, beside a source with one leaf.
    nodes = spark.range(4096 * 16 + 5).select(F.lit("a").alias("group"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    nodes = nodes.union(spark.sql("select 'b', 1L, sha2('x', 256)")).withColumn("found", F.lit(None).cast("string"))
    levels = manifest._levels(manifest._numbered(nodes, ["id"], str(tmp_path / "n")), str(tmp_path / "l"))
    roots = {r["group"]: r["root"] for r in levels[-1].collect()}
    assert roots == {"a": plain_tree([sha256(str(k)) for k in range(4096 * 16 + 5)]), "b": sha256("x")}


def test_changed_rows_fail_and_odd_rows_have_their_place(spark):
    rows = [(k, f"s{k % 3}", "en", 3, f"Text {k}", "x") for k in range(60)]
    rows += [(None, None, None, None, None, None), (7, None, None, None, "", None), (7, None, None, None, "", None), (8, "é", "x", 1, "y" * 50_000, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.audit(docs, {"text": F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text"))}).collect()
    assert len(found) == len(rows) and {r.doc_id for r in found if not r.verified} == {5}
    subroots = {}
    for source in ("s0", "s1", "s2", "é", None):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0]))
        fields = lambda r: "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5])
        subroots[source] = plain_tree([sha256(fields(r)) for r in own])
    assert {r.root for r in found} == {plain_tree([subroots[s] for s in (None, "s0", "s1", "s2", "é")])}
    assert {r.subroot for r in found} == set(subroots.values())


def test_an_empty_table_has_no_leaves(spark):
    assert manifest.audit(spark.createDataFrame([], SCHEMA)).collect() == []
