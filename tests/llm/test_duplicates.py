"""SimHash groups, repeated lines and near-duplicate vectors against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_duplicates
from skytrace.llm.components import connected_components
from skytrace.llm import embedding_dedup
from skytrace.llm.embedding_dedup import CoverTree, deal_to_cells, near_duplicate_vectors, pairs_within
from skytrace.llm.line_dedup import dedup_lines
from skytrace.llm.simhash import near_duplicates, near_links


def components(ids, linked):
    """Smallest id that links reach, by repeated passes over all pairs."""
    least = np.array(ids)
    while True:
        now = np.where(linked | np.eye(len(ids), dtype=bool), least[None], max(ids) + 1).min(axis=1)
        if (now == least).all():
            return least.tolist()
        least = now


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 30)] + [(3, 3), (None, 4), (5, None), (8, 7), (8, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in range(7, 30)}}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_all_close_fingerprints_are_connected(spark, max_bits):
    rng = random.Random(max_bits)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for _ in range(3):
        bits |= {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, max_bits + 1))) for b in bits}
    bits = sorted(bits)
    signed = [(b - (1 << 64) if b >> 63 else b, k) for k, b in enumerate(bits)]
    x = np.array(bits, np.uint64)
    want = components(range(len(bits)), np.bitwise_count(x[:, None] ^ x) <= max_bits)
    firsts = spark.createDataFrame(signed, "fingerprint long, first long")
    for bucket_rows in (20_000, 3):  # 3: crowded buckets, which are linked in another way
        found = connected_components(near_links(firsts, max_bits, bucket_rows)).collect()
        got = {r.id: r.component for r in found}
        assert [got.get(k, k) for k in range(len(bits))] == want


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{k}" for k in range(400))
    rows = [(1, text), (2, text.upper()), (3, None), (4, ""), (5, " \n\t"), (6, "two words"), (7, "Two  words"), (7, "Two  words"), (None, "two words"), (8, "x " * 100_000)]
    docs = spark.createDataFrame([(*r, 0, "f") for r in rows], "doc_id long, text string, first int, fingerprint string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 6, None: 6, 8: 8}
    want = xxhash.xxh64_intdigest(b"two words", 42)
    assert {r.fingerprint & (1 << 64) - 1 for r in got if r.doc_id == 6} == {want}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(50)) for x in "abcd")
    rows = [(5, a), (1, a), (5, b), (7, c), (7, c), (None, a), (None, d)]
    got = keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text, r.doc_id) for r in got) == [(a, 1), (b, 5), (c, 7), (d, None)]


def without_copies(docs, min_words):
    """Compares every line's rest of text with that from every earlier line, and drops the longest common run if it has enough words."""
    units = {key: re.split(r"\n(?=[^\S\n]*\S)", text) for key, text in sorted(docs)}
    places = [(key, k) for key, u in units.items() for k in range(len(u))]
    content = {key: [u.rstrip() for u in us] for key, us in units.items()}
    gone = set()
    for n, (key, a) in enumerate(places):
        longest = 0
        for other, b in places[:n]:
            one, two = content[key][a:], content[other][b:]
            longest = max(longest, next((k for k, (x, y) in enumerate(zip(one, two)) if x != y), min(len(one), len(two))))
        if sum(len(u.split()) for u in content[key][a : a + longest]) >= min_words:
            gone |= {(key, k) for k in range(a, a + longest)}
    return {key: "\n".join(u for k, u in enumerate(us) if (key, k) not in gone) for key, us in units.items()}


def test_repeated_runs_of_lines(spark):
    rng = random.Random(5)
    lines = ["a b", "c", "d e f", "  g", "", "h i j k l", "m  n", "\t"]
    docs = [(k, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for k in range(60)]
    docs += [(200, "x\n" * 100), (201, "y\n" * 50)]
    frame = spark.createDataFrame([(*d, "kept", 1, 5) for d in docs], "doc_id long, text string, doc string, line int, removed_lines long")
    for min_words in (1, 6, 11):
        got = dedup_lines(frame, min_words).collect()
        assert {r.doc_id: r.text for r in got} == without_copies(docs, min_words)
        assert {r.doc for r in got} == {"kept"}


def test_a_repeated_run_goes_to_its_last_line(spark):
    run = "\n".join(" ".join([word] * n) for word, n in (("one", 30), ("two", 30), ("three", 10)))
    rows = [(1, "first\n" + run), (2, run + "\nlast"), (3, "three " * 10)]
    got = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "last", 3: rows[2][1]}


def test_white_space_after_a_line_does_not_matter(spark):
    line = " ".join(["word"] * 60)
    ends = ["\n\nnext", "\nnext", "", "\r\nnext", "\t\n \n\nnext", " \r\n\r\nnext"]
    rows = [(k, line + end.replace("next", f"next{k}")) for k, end in enumerate(ends)]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {0: rows[0][1], 2: "", **{k: f"next{k}" for k in (1, 3, 4, 5)}}


def test_lines_of_odd_rows(spark):
    long = " ".join(["word"] * 60)
    rows = [(1, long), (1, long), (2, None), (3, ""), (4, long + "\nmore"), (None, long)]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, long), (1, ""), (1, ""), (2, ""), (3, ""), (4, "more")]
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_within_reach(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 8))
    x = np.concatenate([base[rng.integers(0, 40, 300)] + 0.25 * rng.standard_normal((300, 8)), base[:20], base[:20]])
    label = rng.integers(0, 2, len(x)).tolist()
    rows = [(k, label[k], v.tolist()) for k, v in enumerate(x)]
    odd = [(900, 1, None), (901, 1, [0.0] * 8), (902, 1, [float("nan")] + [1.0] * 7), (903, None, x[0].tolist()), (904, 0, [None] * 8)]
    frame = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(label)[:, None] == label)
    want = components(range(len(x)), near)
    monkeypatch.setattr(embedding_dedup, "FEW_SHARDS", 2)
    for shard_rows in (4_096, 20):  # 20: several cells and shards
        got = {r.id: r for r in near_duplicate_vectors(frame, 0.93, shard_rows).collect()}
        assert [got[k].n_links for k in range(len(x))] == (near.sum(axis=1) - 1).tolist()
        assert [got[k].component_id for k in range(len(x))] == want
        assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k, _, _ in odd)
    assert near_duplicate_vectors(frame.where(F.lit(False))).count() == 0


def clustered(n, rng):
    """Unit vectors in groups of about 30, which lie far apart."""
    x = rng.standard_normal((n // 30, 16))[rng.integers(0, n // 30, n)] + 0.05 * rng.standard_normal((n, 16))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_trees_compare_few_nodes_of_clustered_vectors():
    rng, compared = np.random.default_rng(7), []
    for n in (1_000, 4_000):
        x = clustered(n, rng)
        tree = CoverTree(x)
        i, j, some = pairs_within(tree, tree, 0.93)
        assert set(zip(i.tolist(), j.tolist())) == set(zip(*(k.tolist() for k in np.nonzero(x @ x.T >= 0.93))))
        compared.append(some)
    assert compared[1] < 0.1 * 4_000**2 and compared[1] < 9 * compared[0]


def test_cells_send_few_copies_of_clustered_vectors(spark):
    rng, sent = np.random.default_rng(8), []
    for n in (1_500, 6_000):
        x = clustered(n, rng)
        rows = spark.createDataFrame([(1, k, 1, v.tolist()) for k, v in enumerate(x)], "label long, id long, n long, unit array<double>")
        cells = deal_to_cells(rows, 0.93, 50).select("cell", "visits", "id").toPandas()
        assert sorted(cells.id[cells.visits == 0]) == [*range(n)]
        sent.append(len(cells))
        members, all_in = ({c: set(g.id) for c, g in part.groupby("cell")} for part in (cells[cells.visits == 0], cells))
        meets = {(a, b) for c, ids in members.items() for a in ids for b in all_in[c]}
        near = np.nonzero(np.triu(x @ x.T >= 0.93, 1))
        assert all((a, b) in meets or (b, a) in meets for a, b in zip(*(k.tolist() for k in near)))
    assert sent[1] < 3 * 6_000 and sent[1] < 6 * sent[0]
