"""Quality classifier, language model, nearest neighbours and packing."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytrace.llm.language_model import CLASSES, STATE, ClassNetwork, Trainer, Vocabulary, WordSoftmax, score_documents
from skytrace.llm.nearest import CellIndex, HashTables, length_group, nearest
from skytrace.llm.packing import ShardIndex, pack
from skytrace.llm.quality import ByteNetwork, fit_network, fit_quality, quality_score


def sentence(rng, words=60):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


def test_quality_on_unseen_texts(spark):
    rng = random.Random(7)
    good = [sentence(rng, rng.randint(20, 300)) for _ in range(160)]
    # Made-up junk: good text with a stretch of signs at any place.
    bad = [(t := sentence(rng, 200))[: (k := rng.randint(0, len(t)))] + "$$ %% " * 60 + t[k:] for _ in range(160)]
    rows = [(k, t, k % 2) for k, t in enumerate(x for pair in zip(bad, good) for x in pair)]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    net = fit_quality(docs, docs.where("doc_id < 200"))
    got = {r.doc_id: r.p for r in docs.select("doc_id", quality_score(spark, net, F.col("text")).alias("p")).collect()}
    unseen = [(got[k] >= 0.5) == bool(q) for k, _, q in rows if k >= 200]
    assert np.mean(unseen) >= 0.95
    assert got[900] == got[901] and 0 <= got[900] <= 1
    assert 0 <= fit_quality(docs, docs.where("doc_id < 0")).score(b"x") <= 1


def test_quality_gradient_equals_differences():
    text = bytes(random.Random(8).choices(b"abc ", k=700))
    net = ByteNetwork.fresh(4, 3, seed=2)
    _, grad = net.gradients(text, 1)
    for w, g in zip(net.weights(), grad):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += (h := 1e-2)
        up = net.gradients(text, 1)[0]
        w[at] -= 2 * h
        down = net.gradients(text, 1)[0]
        w[at] += h
        assert math.isclose((up - down) / (2 * h), g[at], rel_tol=0.1, abs_tol=1e-4)
    assert fit_network([text], [1], epochs=3).score(text) > 0.5


def test_recurrent_gradient_equals_differences():
    rng = np.random.default_rng(9)
    net = ClassNetwork(rng.standard_normal(sum(int(np.prod(s)) for s in ClassNetwork.SHAPES)) * 0.3)
    before, target = rng.integers(0, 33, (6, 5)), rng.integers(0, 32, (6, 5))
    real, state = np.ones((6, 5), bool), np.zeros((5, 16), np.float32)
    grad, _ = net.gradient(before, target, real, state)

    def loss():
        return -float(net.class_logs(net.run(before, state)[0])[np.arange(30), target.ravel()].mean())

    for at in np.argsort(-np.abs(grad))[:: len(grad) // 12]:
        net.flat[at] += 1e-2
        up = loss()
        net.flat[at] -= 2e-2
        down = loss()
        net.flat[at] += 1e-2
        assert abs((up - down) / 2e-2 - grad[at]) < 2e-3


def test_words_of_a_class_depend_on_the_state():
    rng = np.random.default_rng(15)
    size = 4 * (CLASSES - 1)
    vocabulary = Vocabulary(pa.array([b"%d" % k for k in range(size)]), np.append(rng.integers(1, 9, size), 0), np.full(size + 1, CLASSES - 1), np.zeros(size + 1, int), 5_000, 900)
    vocabulary.group(rng.permutation(size) % (CLASSES - 1))
    start = np.concatenate([ClassNetwork.fresh(vocabulary.class_counts()).flat, WordSoftmax.fresh(vocabulary).flat])
    trainer = Trainer(start, vocabulary, rate=0.02)
    some = np.append(np.flatnonzero(vocabulary.classes < 5), size)  # words of five classes, and one without a class of its own
    before, word, state = rng.integers(0, CLASSES + 1, (6, 5)), rng.choice(some, (6, 5)), np.zeros((5, STATE), np.float32)

    def loss():
        states, classes = trainer.net.run(before, state)[0], vocabulary.classes[word.ravel()]
        logs = trainer.net.class_logs(states)[np.arange(30), classes] + trainer.words.logs(states.reshape(-1, STATE + 1), classes, vocabulary.within[word.ravel()])
        return -float(logs.astype(float).mean())

    first = loss()
    for _ in range(40):
        trainer.step(trainer.gradient(before, word, np.ones((6, 5), bool), state)[0])
    assert loss() < first - 1
    states = trainer.net.run(before, state)[0].reshape(-1, STATE + 1)
    chances = np.exp([trainer.words.logs(states, np.full(30, 3), np.full(30, k)) for k in range(4)])
    assert np.allclose(chances.sum(axis=0), 1, atol=1e-4) and np.ptp(chances, axis=1).max() > 0.05
    grad, _ = trainer.gradient(before, word, np.ones((6, 5), bool), state)
    for part in (slice(0, ClassNetwork.SIZE), slice(ClassNetwork.SIZE, None)):
        for at in np.arange(len(grad))[part][np.argsort(-np.abs(grad[part]))[:60:10]]:
            trainer.weights[at] += 1e-2
            up = loss()
            trainer.weights[at] -= 2e-2
            down = loss()
            trainer.weights[at] += 1e-2
            assert abs((up - down) / 2e-2 - grad[at]) < 2e-3


def test_language_model_beats_word_counts(spark):
    rng = random.Random(10)
    tongues = [[sentence(rng, 1) for _ in range(80)] for _ in range(3)]
    docs = [(k, " ".join(rng.choices(tongues[k % 3], k=rng.randint(20, 200)))) for k in range(600)]
    docs += [(900, None), (901, ""), (902, "never Seen\nbefore"), (902, "never Seen\nbefore")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, row int")
    got = score_documents(frame, frame.where("doc_id < 500")).collect()
    counts = Counter(w for k, t in docs if k < 500 for w in [*t.lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    texts = dict(docs)
    for r in got:
        words = [*(texts[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    unseen = [r for r in got if 500 <= r.doc_id < 900]
    assert len(got) == len(docs) and np.mean([r.score > r.base_score for r in unseen]) > 0.95
    assert score_documents(frame.where("false"), frame.where("false")).count() == 0


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(11)
    x = rng.standard_normal((700, 12)) * rng.uniform(0.5, 2, (700, 1))
    x[300:400] = x[300]  # copies, whose ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(7000, None), (7020, [0.0] * 12), (7040, [float("inf")] * 12)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    queries = [*range(0, 700, 20)]
    dots = x[queries] @ x.T
    dots[np.arange(len(queries)), queries] = -np.inf
    for shard_rows in (8_192, 60):
        found = {}
        for r in nearest(vectors, vectors.where("id % 20 = 0"), k=20, shard_rows=shard_rows).collect():
            found.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
        assert sorted(found) == queries and all(sorted(f) == [*range(1, 21)] for f in found.values())
        recall = []
        for q, d in zip(queries, dots):
            best = np.lexsort((np.arange(700), -np.round(d, 9)))[:20]
            recall.append(len({i for i, _ in found[q].values()} & {*best.tolist()}) / 20)
            assert all(math.isclose(s, d[i], rel_tol=1e-12) for i, s in found[q].values())
        assert np.mean(recall) >= 0.9
    twice = nearest(vectors.where("id < 5").union(vectors.where("id = 3")), vectors.where("id = 0")).collect()
    assert sorted(r.id for r in twice) == [1, 2, 3, 4]  # a repeated id counts once
    few = nearest(vectors.where("id < 5"), vectors.where("id < 5")).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in few} == {k: 4 for k in range(5)}
    assert nearest(vectors.where("false"), vectors).count() == 0


def test_only_rows_of_visited_cells_are_compared():
    rng = np.random.default_rng(12)
    x = rng.standard_normal((200, 32))[rng.integers(0, 200, 4_000)] + 0.1 * rng.standard_normal((4_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 20  # one long vector must not press all others into one cell
    ids, hashing = np.arange(4_000), HashTables(tables=2, hashes=7, width=0.5, probes=60)
    group, length = length_group(x)
    longest = {int(g): length[group == g].max() for g in np.unique(group)}
    cells, visits = hashing.cells(x, longest), hashing.visits(x[:200], sorted(longest))
    tables = [CellIndex([(x, ids, cells[:, t])]) for t in range(2)]
    compared = right = 0
    for q in range(200):
        found = set()
        for t, index in enumerate(tables):
            compared += len(index.look_up(visits[q, t]))
            found |= set(index.best(x[q], q, visits[q, t], 5)[0].tolist())
        score = x @ x[q]
        score[[q, 7]] = -np.inf
        right += len(found & set(np.argsort(-score)[:5].tolist()))
    assert compared < 0.1 * 200 * 4_000 and right >= 0.9 * 200 * 5


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(12)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "It's  A Test!\n<|endoftext|>é", sentence(rng, 9_000), *(sentence(rng, rng.randint(1, 400)) for _ in range(80))]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, shard string")
    for shard_docs in (4_096, 20):
        pieces = pack(docs, path, end_id=2, length=512, shard_docs=shard_docs).collect()
        of, room = {}, {}
        for p in pieces:
            of.setdefault(p.doc_id, []).append(p)
            room.setdefault(p.sequence_id, []).append((p.offset, p.length))
        for k, t in enumerate(texts):
            parts = sorted(of[k], key=lambda p: p.start)
            ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in parts]).tolist()
            assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 2]
            assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
            assert {p.doc_tokens for p in parts} == {len(ids)}
        for spans in room.values():
            spans.sort()
            assert [a for a, _ in spans] == np.cumsum([0, *(n for _, n in spans)])[:-1].tolist() and sum(n for _, n in spans) <= 512
        shards = {s >> 32 for s in room}
        assert sum(sum(n for _, n in s) < 512 for s in room.values()) <= len(shards)
    assert pack(docs.where("false"), path, end_id=2).count() == 0


def test_neighbours_are_ranked_by_all_terms():
    rng = np.random.default_rng(13)
    docs = [rng.choice(300, rng.integers(1, 400)) for _ in range(200)]
    idf, mean = rng.uniform(0.5, 1.5, 300), np.mean([len(d) for d in docs])
    index, unused = ShardIndex(docs, idf, mean), np.ones(200, bool)
    for seed in range(0, 200, 8):
        unused[seed : seed + 7] = False
        score = {}
        for d in np.flatnonzero(unused).tolist():
            n = np.array([np.count_nonzero(docs[d] == t) for t in np.unique(docs[seed])])
            score[d] = np.sum(idf[np.unique(docs[seed])] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(docs[d]) / mean)))
        found = [*index.neighbours(seed, unused)]
        assert sorted(found) == [d for d in score if score[d] > 0]
        assert np.allclose([score[d] for d in found], sorted((s for s in score.values() if s > 0), reverse=True), rtol=1e-5)


def test_close_documents_share_a_shard(spark):
    rng = random.Random(14)
    themes = [sentence(rng, 40).split() for _ in range(40)]
    texts = [" ".join(rng.choices(themes[k % 40], k=60)) for k in range(400)] + [sentence(rng, 60)] * 200
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shard = {p.doc_id: p.sequence_id >> 32 for p in pack(docs, path, end_id=2, length=512, shard_docs=50).collect()}
    together = [shard[a] == shard[b] for a in range(400) for b in range(a + 40, 400, 40)]
    assert np.mean(together) > 0.7
    assert max(Counter(shard.values()).values()) <= 125  # copies don't crowd one shard
