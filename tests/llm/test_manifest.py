"""The manifest against a tree built node by node in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from forgetrail.llm import manifest

SCHEMA = "doc_id long, lang string, text string"


def fields() -> dict:
    return {name: F.col(name) for name in ("doc_id", "lang", "text")}


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and of each node the siblings on its way there."""
    at, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf_no, i in enumerate(at):
            siblings[leaf_no] += [n for k, n in enumerate(nodes) if k // 8 == i // 8 and k != i]
        nodes, at = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = {lang: tree([leaf(r) for r in members]) for lang, members in groups.items()}
    root, upper = tree([top for top, _ in trees.values()])
    found = {}
    for (lang, members), above in zip(groups.items(), upper):
        top, siblings = trees[lang]
        for row, below in zip(members, siblings):
            found[row[0], leaf(row)] = (top, root, sha(*below, *above))
    return found


def documents(n: int) -> list[tuple]:
    langs = ["de", "en", "en", "en", None, "É", "fr"]
    return [(i * 7 % n, langs[i % 7] if i else "lone", None if i % 11 == 3 else f"Text {i} é") for i in range(n)]


@pytest.mark.parametrize("height", [4, 1])
def test_manifest_equals_plain_trees(spark, height):
    rows = documents(900)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.verify_documents(docs, fields(), {"text": changed}, height=height).collect()
    assert {(r["doc_id"], r["leaf"]): (r["subroot"], r["root"], r["proof_sha256"]) for r in found} == expected(rows)
    text = {r[0]: r[2] for r in rows}
    assert all(r["verified"] == (r["doc_id"] % 3 != 0 or text[r["doc_id"]] is None) == (r["folded_root"] == r["root"]) for r in found)


def test_a_changed_document_makes_a_version_with_the_root_of_the_changed_table(spark):
    rows = documents(100)
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = [(i, lang, "other" if i == 42 else text) for i, lang, text in rows]
    found = manifest.verify_documents(docs, fields(), {"text": F.when(F.col("doc_id") == 42, "other").otherwise(F.col("text"))})
    version = found.filter("not verified").collect()
    assert [(r["doc_id"], r["folded_root"]) for r in version] == [(42, next(iter(expected(changed).values()))[1])]


def test_repeated_rows_missing_ids_and_a_clashing_column(spark):
    rows = [(1, "en", "a")] * 20 + [(None, "en", "b"), (1, "en", None), (None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("extra") for c in ("tree", "node", "key", "pos", "root", "n")})
    found = manifest.verify_documents(docs, fields(), {}).collect()
    assert len(found) == len(rows) and all(r["verified"] for r in found)
    assert {r["root"] for r in found} == {next(iter(expected(rows).values()))[1]}
    assert manifest.verify_documents(docs.limit(0), fields(), {}).collect() == []


def test_one_document(spark):
    found = manifest.verify_documents(spark.createDataFrame([(5, "en", "x")], SCHEMA), fields(), {}).first()
    assert found["leaf"] == found["subroot"] == found["root"] == leaf((5, "en", "x")) and found["proof_sha256"] == sha()
