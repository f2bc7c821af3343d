"""Tests for manifests and inclusion proofs against in-memory Merkle trees, using synthetic rows."""

from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, uses_python_worker, table
from tests.support import collect_sorted
from tillwatch.llm import queries
from tillwatch.llm.manifest import (
    Manifest,
    TreeShape,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
)

ROW_SCHEMA = "doc_id long, lang string, text string"
FIELDS = ("doc_id", "lang", "text")


def sha256_hex(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(nodes, fanout):
    """Return the root hash and each node's proof path of (left siblings, right siblings) pairs."""
    positions, paths = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, pos in zip(paths, positions):
            start = pos - pos % fanout
            path.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fanout]))
            )
        nodes = [
            sha256_hex(*nodes[pos : pos + fanout])
            for pos in range(0, len(nodes), fanout)
        ]
        positions = [pos // fanout for pos in positions]
    return nodes[0], paths


def brute_force(leaves, fanout=2):
    """Return the expected (key, leaf, subroot, root, proof) for each (key, group, leaf)."""
    groups = {}
    for key, group, leaf in sorted(
        leaves, key=lambda row: (row[0] is not None, row[0], row[2])
    ):
        groups.setdefault((group is not None, (group or "").encode()), []).append(
            (key, leaf)
        )
    sorted_groups = [groups[group_key] for group_key in sorted(groups)]
    subtrees = [
        build_merkle_tree([leaf for _, leaf in members], fanout)
        for members in sorted_groups
    ]
    root, subroot_paths = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (*member, subroot, root, path + subroot_path)
        for members, (subroot, paths), subroot_path in zip(
            sorted_groups, subtrees, subroot_paths
        )
        for member, path in zip(members, paths)
    ]


def collect_proofs(df):
    rows = df.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    return sorted(((*row[:4], list(map(tuple, row.proof))) for row in rows), key=repr)


@pytest.mark.parametrize("shape", [TreeShape(2, 3), TreeShape(3, 2)])
def test_proofs_match_brute_force(spark, many_partitions, shape):
    rng = Random(1)
    group_sizes = {
        "en": 131,
        None: 9,
        "": 8,
        "é": 1,
        "z": 2,
        "😀": 3,
        "￿": 65,
        "Z": 1,
        "a": 1,
    }
    rows = [
        (
            rng.randrange(-500, 500),
            lang,
            rng.choice([*EDGE_CASE_TEXTS, generate_text(rng, 5)]),
        )
        for lang, size in group_sizes.items()
        for _ in range(size)
    ]
    rows += [
        *[(7, "en", "again")] * 40,
        (None, "en", "no id"),
        (1, "z", generate_text(rng, 200_000)),
    ]
    conflicting_cols = {
        name: lit("kept") for name in ("digest", "group", "row", "rank", "leaf", "tree")
    }
    df = table(spark, ROW_SCHEMA, rows).withColumns(conflicting_cols)
    manifest = build_manifest(
        df, FIELDS, "doc_id", "lang", carried=list(conflicting_cols), shape=shape
    )
    proofs_df = manifest.prove().cache()
    expected = brute_force([(*row[:2], leaf_of(row)) for row in rows], shape.fanout)
    assert collect_proofs(proofs_df) == sorted(expected, key=repr)
    recomputed_roots_df = proofs_df.select(
        "rank", compute_root_from_proof("leaf", "proof")
    ).distinct()
    assert collect_sorted(recomputed_roots_df) == [("kept", manifest.root)]


def test_saved_manifest_generates_proofs_for_selected_rows(spark, tmp_path):
    rows = [(doc_id, "ab"[doc_id % 2], f"text {doc_id}") for doc_id in range(600)]
    build_manifest(
        table(spark, ROW_SCHEMA, rows),
        FIELDS,
        "doc_id",
        "lang",
        str(tmp_path / "manifest"),
    )
    manifest = Manifest(spark, str(tmp_path / "manifest"))
    proofs_df = manifest.prove(
        table(spark, "doc_id long", zip([3, 3, 598, 9999, None]))
    )
    expected = brute_force([(*row[:2], leaf_of(row)) for row in rows])
    assert collect_proofs(proofs_df) == sorted(
        row for row in expected if row[0] in (3, 598)
    )
    assert not uses_python_worker(proofs_df)
    records = dict(manifest.records().collect())
    assert all(digest == sha256_hex(*children) for digest, children in records.items())
    child_digests = {child for children in records.values() for child in children}
    assert records.keys() - child_digests == {manifest.root}
    assert child_digests - records.keys() == set(map(leaf_of, rows))


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    single_row_manifest = build_manifest(
        table(spark, ROW_SCHEMA, [(None, None, None)]), FIELDS, "doc_id", "lang"
    )
    actual_df = single_row_manifest.prove().select(
        "leaf", "subroot", "root", proof_digest("proof")
    )
    assert collect_sorted(actual_df) == [(*[sha256_hex("---")] * 3, sha256_hex())]
    empty_manifest = build_manifest(
        table(spark, ROW_SCHEMA, []), FIELDS, "doc_id", "lang"
    )
    assert empty_manifest.root is None and empty_manifest.prove().collect() == []


def test_query_fails_verification_only_for_tampered_documents(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    leaves = [
        (r["doc_id"], r["lang"], leaf_of(map(r.get, queries.MANIFEST_FIELDS)))
        for r in rows
    ]
    # Simulate tampering with a fake source value.
    tampered_source = when(col("doc_id") % 9 == 0, "forged").otherwise(col("source"))
    actual_df = queries.manifest_proofs(spark, sample_dir, source=tampered_source).drop(
        "folded_root"
    )
    assert collect_sorted(actual_df) == sorted(
        (*row, sha256_hex(*map("".join, proof)), row[0] % 9 != 0)
        for *row, proof in brute_force(leaves)
    )
