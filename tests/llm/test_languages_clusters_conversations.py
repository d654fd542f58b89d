"""Language profiles, vector clusters and conversation repair against brute force and held-out rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import clusters, conversations, languages, queries

TURNS = "conv_id bigint, turn bigint, role string, text string, at string"


def cheapest_repair(turns):
    """Every way to edit a few turns, as (cost, audit, repaired turns) of the best."""
    seen, options, faults = set(), [], []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\f\r")
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        faults.append(fault)
        more = int(fault == "truncated")
        ways = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            ways += [(more, "K", [(role, text)])] + [(2 + more, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append(ways)
    new = {"u": ("user", ""), "a": ("assistant", "")}
    gaps = [(2 * len(w), "I" * len(w), [new[c] for c in w]) for w in ("", "u", "a", "ua", "au")]
    best = None
    for edits in itertools.product(*options):
        for filled in itertools.product(gaps, repeat=len(turns) + 1):
            steps = [filled[0], *itertools.chain.from_iterable(zip(edits, filled[1:]))]
            rows = [row for _, _, part in steps for row in part]
            if re.fullmatch(r"(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in rows)):
                found = (sum(s[0] for s in steps), "".join(s[1] for s in steps), rows)
                best = found if best is None or found[:2] < best[:2] else best
    return best, faults


@pytest.fixture(scope="module")
def turns():
    """Made-up short conversations in every state of disorder."""
    r = random.Random(3)
    texts = ["Yes.", "No!", "Why", "", " \t", "Well? ", None]
    return {c: [(r.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), r.choice(texts))
                for _ in range(r.randrange(1, 4))] for c in range(60)}


@pytest.mark.parametrize("piece_bits", [12, 0])
def test_repair_is_the_cheapest(spark, turns, monkeypatch, piece_bits):
    # Pieces of one turn test how the pieces of long conversations meet.
    monkeypatch.setattr(conversations, "PIECE_BITS", piece_bits)
    rows = [(c, 2 * k, role, text, "x") for c, conv in turns.items() for k, (role, text) in enumerate(conv)]
    ids = spark.createDataFrame([(c,) for c in [*turns, 99, 99, None]], "conv_id bigint")
    got = {r.conv_id: r for r in conversations.report(ids, spark.createDataFrame(rows, TURNS).repartition(5)).collect()}
    assert set(got) == {*turns, 99}
    for c, conv in turns.items():
        conv = [(role or "", text or "") for role, text in conv]
        (cost, audit, repaired), faults = cheapest_repair(conv)
        r = got[c]
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(conv, conv[1:]))
        assert r.gaps == len(conv) - 1
    assert (got[99].cost, got[99].gaps, got[99].audit) == (0, 0, "")
    assert got[99].repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_long_conversation_of_copies(spark):
    # One made-up conversation of equal turns without a number, longer than a piece.
    n = conversations.PIECE + 500
    rows = spark.range(n).select(F.lit(1).alias("conv_id"), F.lit(None).cast("long").alias("turn"), F.lit("user").alias("role"),
                                 F.lit("Hello.").alias("text"))
    repaired, report = conversations.repair(rows)
    r = report.first()
    assert (r.gaps, r.duplicate, r.illegal, r.cost) == (0, n - 1, n - 1, 3 * (n - 1) + 2)
    assert r.audit == "D" * (n - 1) + "IK" or r.audit.count("D") == n - 1
    assert [(t.role, t.text) for t in repaired.orderBy("piece", "place").collect()] == [("user", "Hello."), ("assistant", "")]
    assert conversations.repair(rows.limit(0))[1].count() == 0


def brute_clusters(rows, k, rounds):
    """Plain k-means in whole numbers over (id, vector) rows."""
    kept = [(i, np.floor(64 * np.asarray(v, dtype=np.float64)).astype(np.int64)) for i, v in rows]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids, x = np.array([v for _, v in first]), np.array([v for _, v in kept])
    for step in range(rounds + 1):
        distances = ((x[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        found = distances.argmin(axis=1)
        if step < rounds:
            centroids = np.array([x[found == c].sum(axis=0) // (found == c).sum() if (found == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return {i: (int(c), int(d[c])) for (i, _), c, d in zip(kept, found, distances)}, centroids


@pytest.mark.parametrize("dimensions", [64, 3])
def test_clusters_equal_plain_k_means(spark, dimensions):
    r = np.random.default_rng(5)
    x = r.normal(size=(700, dimensions)).astype(np.float32) * 0.2 + r.integers(0, 3, size=(700, 1))
    x[100:400] = x[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0] * (dimensions + 1)), (902, [float("nan")] * dimensions), (903, [None] * dimensions),
           (904, [float("inf")] + [0.0] * (dimensions - 1)), (905, [])]
    table = spark.createDataFrame([(*row, 1) for row in rows + odd], "vec_id bigint, embedding array<float>, cluster int").repartition(4)
    got = clusters.cluster(table, dimensions=dimensions).collect()
    want, centroids = brute_clusters(rows, 16, 3)
    assert {g.vec_id: (g.cluster, g.distance) for g in got} == want
    assert {g.inertia for g in got} == {sum(d for _, d in want.values())}
    for g in got[:50]:
        assert g.cluster_inertia == sum(d for c, d in want.values() if c == g.cluster)
        assert g.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[g.cluster])).encode()).hexdigest()
    assert clusters.cluster(table.where("vec_id > 899")).count() == 0


def test_most_vectors_are_assigned_from_their_cells():
    r = np.random.default_rng(2)
    centroids = r.integers(-100, 100, size=(16, 64))
    v = centroids[r.integers(0, 16, 3000)] + r.integers(-20, 21, size=(3000, 64))
    borders = np.sort(np.quantile(v, np.arange(1, 16) / 16, axis=0).astype(np.int64), axis=0).T
    cells = clusters.Cells(borders, v.min(axis=0), v.max(axis=0))
    found, fetched = clusters.nearest(cells.pack(v), v, centroids, cells.tables(centroids))
    assert (found == ((v[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert fetched < 300


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lang = queries.read(spark, folder, "documents").select("doc_id", "lang", "text")
    rows = queries.document_languages(spark, folder).join(lang, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    judged = [r for r in rows if r.lang_pred != languages.UNKNOWN]
    assert len(judged) > 250
    assert sum(r.lang_pred == r.lang for r in judged) / len(judged) > 0.95


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "the cat sat on the mat and the dog", "en", 1), (2, "der Hund und die Katze sind im Haus", "de", 1), (3, None, "en", 1),
         (4, "123 ... \n", "de", 1), (5, "", None, 1), (6, "THE DOG AND THE MAT", None, 1), (7, "a", None, 1), (None, "die Katze", None, 1)],
        "doc_id bigint, text string, lang string, score int")
    names, profiles = languages.learn(docs)
    assert names == ["de", "en"]
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict(docs, names, profiles).collect()}
    assert got[3] == got[4] == got[5] == ("und", 0.0)
    assert got[1][0] == got[6][0] == "en" and got[2][0] == got[None][0] == "de"
    assert all(0 <= score <= 1 for _, score in got.values())
    nothing = languages.learn(docs.limit(0))
    assert {r.lang_pred for r in languages.predict(docs, *nothing).collect()} == {"und"}
