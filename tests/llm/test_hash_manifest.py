"""The hash manifest against a plain tree of digests."""

import hashlib

from pyspark.sql import functions as F

from reviewlens.llm import hash_manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Top of a tree and the siblings of each leaf, level by level."""
    places, siblings = list(range(len(nodes))), ["" for _ in nodes]
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            run = place - place % 16
            siblings[leaf] += "".join(nodes[run:place] + nodes[place + 1 : run + 16])
        nodes = [digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
        places = [place // 16 for place in places]
    return nodes[0], siblings


def expected(rows):
    """``{(id, leaf, subroot, root, digest of all siblings)}`` for rows of ``(id, source, text)``."""
    groups = {}
    for row in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf, row))
    ordered = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: tree([leaf for _, _, leaf, _ in sorted(groups[s], key=lambda r: r[:3])]) for s in ordered}
    root, above = tree([tops[s][0] for s in ordered])
    return sorted((str(row[0]), leaf, tops[s][0], root, digest(below + up)) for s, up in zip(ordered, above, strict=True)
                  for (_, _, leaf, row), below in zip(sorted(groups[s], key=lambda r: r[:3]), tops[s][1], strict=True))


def test_digests_and_proofs_equal_a_plain_tree(spark, tmp_path):
    sizes = {"hot": 4200, "b": 257, "c": 256, "d": 17, "e": 16, "é": 2, "": 1, None: 3}
    rows = [(k * 7919 % 100_003, source, f"text {k} é" if k % 5 else None) for source, n in sizes.items() for k in range(n)]
    rows += [(None, "b", "no id"), (5, "b", "twice"), (5, "b", "twice"), (5, "b", "Other"), *[(k, f"s{k}", "") for k in range(300)]]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"tree": F.lit(1), "key": F.lit("x"), "idx": F.lit(None)})
    hash_manifest.write_manifest(df.repartition(7), str(tmp_path / "m"), ["doc_id", "source", "text"], keep=["key"])
    proofs = hash_manifest.read_proofs(spark, str(tmp_path / "m"))
    got = proofs.select("*", hash_manifest.proof_digest(F.col("proof")).alias("siblings"), hash_manifest.fold(F.col("leaf"), F.col("proof")).alias("folded"),
                        hash_manifest.fold(F.sha2("leaf", 256), F.col("proof")).alias("forged")).collect()
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.siblings) for r in got) == expected(rows)
    assert all(r.folded == r.root != r.forged and r.key == "x" for r in got)


def test_a_single_row_is_its_own_root_and_no_row_has_none(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", "t")], "doc_id long, source string, text string")
    hash_manifest.write_manifest(df, str(tmp_path / "one"), ["text"])
    row = hash_manifest.read_proofs(spark, str(tmp_path / "one")).first()
    assert row.leaf == row.subroot == row.root == digest("1:t") and row.proof == []
    hash_manifest.write_manifest(df.limit(0), str(tmp_path / "none"), ["text"])
    assert hash_manifest.read_proofs(spark, str(tmp_path / "none")).isEmpty()
