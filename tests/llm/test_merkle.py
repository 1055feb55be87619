"""The manifest against a plain recursive Merkle tree, which hashes every level anew for each row."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from aerolith.llm.merkle import manifest, run_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars = row
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return h(*parts)


def root_and_siblings(nodes: list[str], place: int) -> tuple[str, list[tuple[str, str]]]:
    """The root of ``nodes``, and what stands left and right of one node and its ancestors."""
    path = []
    while len(nodes) > 1:
        run = nodes[place // 3 * 3 : place // 3 * 3 + 3]
        path.append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        place //= 3
    return nodes[0], path


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[1]))) for s in sources]
    leaves = [[leaf_of(r, r[1]) for r in g] for g in groups]
    subroots = [root_and_siblings(x, 0)[0] for x in leaves]
    out = []
    for i, group in enumerate(groups):
        root, above = root_and_siblings(subroots, i)
        for j, row in enumerate(group):
            path = root_and_siblings(leaves[i], j)[1] + above
            damaged = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[1] is not None
            node = leaf_of(row, row[1].replace("\n", "") if damaged else row[1])
            for left, right in path:
                node = h(left, node, right)
            out.append((row[0], leaves[i][j], subroots[i], root, h(*(a + b for a, b in path)), node, node == root))
    return out


def ordered(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def test_equals_plain_tree(spark, tmp_path):
    rows = [(i, f"text {i}\nend", "en", "web", 9 + i) for i in range(1700)]  # over two blocks deep
    rows += [(5000 + i, "a\n\nb", None, f"s{i}", None) for i in range(11)]
    rows += [(6000, None, "de", None, 0), (6001, "", "de", None, 0), (None, "x\ny", "de", None, 3), (7000, "é\n🦉", "fr", "é", 3)]
    rows += [(7001, "same\n", "en", "twice", 5)] * 5 + [(7001, "other", "en", "twice", 5)]
    rows.append((7002, "clash", "en", "", 5))
    docs = spark.createDataFrame([(*r, "no hash") for r in rows], SCHEMA)
    docs.repartition(7).write.parquet(str(tmp_path / "documents.parquet"))
    got = run_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert ordered(tuple(r) for r in got.collect()) == ordered(expected(rows))


def test_one_row_and_no_rows(spark, tmp_path):
    one = spark.createDataFrame([(1, "a\nb", "en", "web", 3, None)], SCHEMA)
    one.write.parquet(str(tmp_path / "one" / "documents.parquet"))
    assert [tuple(r) for r in run_manifest(spark, str(tmp_path / "one")).collect()] == expected([(1, "a\nb", "en", "web", 3)])
    one.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert run_manifest(spark, str(tmp_path / "none")).collect() == []


def test_a_changed_leaf_is_found_and_others_stay_verified(spark):
    leaves = spark.range(50).select(
        F.lit("all").alias("tree"), F.col("id").cast("string").alias("row"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"),
        F.when(F.col("id") == 31, F.sha2(F.lit("forged"), 256)).alias("claim"),
    )
    assert [r.row for r in manifest(leaves).where("not verified").collect()] == ["31"]
