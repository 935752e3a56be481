"""Merkle proofs against a tree built level by level in plain Python."""

import collections
import hashlib

from pyspark.sql import functions as F

from blotter.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The root, and each leaf's siblings by level."""
    nodes, above, siblings = list(digests), [[n] for n in range(len(digests))], [[] for _ in digests]
    while len(nodes) > 1:
        runs = [range(n, min(n + 3, len(nodes))) for n in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in above[node]:
                    siblings[leaf] += [nodes[other] for other in run if other != node]
        above = [[leaf for node in run for leaf in above[node]] for run in runs]
        nodes = [sha("".join(nodes[n] for n in run)) for run in runs]
    return nodes[0], siblings


def expected(rows):
    """(id, digest) to (subroot, root, proof)."""
    groups = collections.defaultdict(list)
    for i, source, digest in rows:
        groups[source].append((i is not None, i or 0, digest))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([d for _, _, d in sorted(groups[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted((known, i, digest, trees[name][0], root, sha("".join(own + upper)))
                  for name, upper in zip(names, above, strict=True)
                  for (known, i, digest), own in zip(sorted(groups[name]), trees[name][1], strict=True))


def check(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, source string, digest string")
    # Extra columns with the names that the tree uses itself.
    frame = frame.select("*", *[F.lit(1).alias(c) for c in ("tree", "low", "_levels", "total", "path", "document")],
                         F.create_map(F.lit("a"), F.lit(1)).alias("map"))
    found = manifest.membership_proofs(frame).select(
        "document.*", "subroot", "root", F.col("path").alias("steps"),
        manifest.fold(F.col("document.digest"), F.col("path")).alias("folded"),
        manifest.proof_digest(F.col("path")).alias("proof")).collect()
    assert all(r.folded == r.root for r in found)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.digest, r.subroot, r.root, r.proof)
                  for r in found) == expected(rows)


def test_proofs_equal_a_plain_tree(spark):
    # One large group, groups on both sides of each block size, NULL and equal ids, repeated rows.
    sizes = {"a": 7000, None: 81, "b": 82, "é": 1, "Z": 3, "": 243, "c": 244, "d": 2}
    rows = [(n if n % 50 else None, name, sha(f"{name}{n // 2}")) for name, size in sizes.items() for n in range(size)]
    check(spark, rows)


def test_small_tables(spark):
    check(spark, [(1, None, sha("x"))])
    check(spark, [(1, "a", sha("x")), (1, "a", sha("x"))])
    empty = spark.createDataFrame([], "doc_id long, source string, digest string")
    assert manifest.membership_proofs(empty).collect() == []


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é\n", "")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest(*[F.col(c) for c in "abcd"])).first()[0] == sha("2:12-3:é\n0:")
