"""Vector codes, quality ranking and Merkle manifests against plain Python."""

import hashlib
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from spendplan.llm import merkle
from spendplan.llm.merkle import manifest, verified_documents
from spendplan.llm.quality_ranking import FEATURES, PENALTY, features, fit_ranking, learn_ranking, scored_documents
from spendplan.llm.vector_codes import exact_products, vector_codes


def test_products_of_large_integers_are_exact():
    draw = np.random.default_rng(1)
    for bits in (10, 26, 29):
        a, b = draw.integers(-2**bits, 2**bits, (2, 5, 9)), draw.integers(-2**bits, 2**bits, (2, 9, 4))
        want = a.astype(object) @ b.astype(object)
        assert (exact_products(a, b) == want).all()


def slow_codes(vectors: dict[int, list[float]]):
    """Codes, errors and codebooks by their definition, with Python's own integers."""
    width = len(next(iter(vectors.values()))) // 8
    parts = {i: [tuple(math.floor(4096 * x) for x in v[p * width:(p + 1) * width]) for p in range(8)] for i, v in vectors.items()}
    books = [[parts[i][p] for i in sorted(parts)[:16]] for p in range(8)]

    def assign(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(6):
        for p in range(8):
            members = defaultdict(list)
            for own in parts.values():
                members[assign(own[p], books[p])[1]].append(own[p])
            books[p] = [tuple(sum(x) // len(members[k]) for x in zip(*members[k])) if members[k] else entry for k, entry in enumerate(books[p])]
    best = {i: [assign(own[p], books[p]) for p in range(8)] for i, own in parts.items()}
    listed = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{k:02x}" for _, k in b), sum(e for e, _ in b)) for i, b in best.items()}, hashlib.sha256(listed.encode()).hexdigest()


@pytest.mark.parametrize(("count", "scale"), [(5, 1.0), (300, 0.1), (300, 9000.0)])
def test_codes_match_their_definition(spark, count, scale):
    draw = np.random.default_rng(count)
    vectors = {i: (draw.normal(size=16) * scale).astype("float32").tolist() for i in range(count)}
    vectors[count] = vectors[1]
    vectors[count + 1] = [0.0] * 16
    rows = [(i, v, i % 3 or None, "x") for i, v in vectors.items()]
    rows += [(9000, None, 1, "x"), (-1, [None] * 16, 1, "x"), (-2, [math.nan] * 16, 1, "x"), (-3, [math.inf] * 16, None, "x")]
    got = vector_codes(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error string").repartition(3)).collect()
    want, books = slow_codes(vectors)
    assert {r.vec_id: (r.code, r.error) for r in got} == want and {r.codebooks_sha256 for r in got} == {books}
    by_label = defaultdict(int)
    for i, (_, error) in want.items():
        by_label[i % 3] += error
    assert all(r.label_error == by_label[r.vec_id % 3] for r in got)


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0] * 8, None), (1, [1.0] * 8, None), (2, [0.5] * 5, 3), (None, [2.0] * 8, 3), (4, [], 3)]
    got = vector_codes(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 5 and all(r.error == 0 for r in got)
    with pytest.raises(Exception, match="don't fit 64 bits"):
        vector_codes(spark.createDataFrame([(1, [1e30] * 8, None)], schema)).collect()


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_tree(leaves: list[str]):
    """The root over ``leaves`` and each leaf's siblings from the bottom up."""
    siblings, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for own, i in zip(siblings, at):
            own += nodes[i ^ 1:(i ^ 1) + 1]
        nodes, at = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], siblings


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("span", [2, 10])
def test_proofs_match_a_whole_tree(spark, monkeypatch, span):
    monkeypatch.setattr(merkle, "SPAN", span)
    draw = random.Random(span)
    langs = ["en"] * 6 + ["de", "é", "", None]
    rows = [(i, draw.choice(["x", "", None, "Zürich"]) and f"text {i} ü", draw.choice(langs), draw.choice(["s", None]), draw.choice([i, None])) for i in range(150)]
    rows += [(500, "one of its kind", "zz", "s", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r for r in verified_documents(docs.repartition(5)).collect()}
    leaf = {i: h(*map(field, (i, source, lang, chars, text))) for i, text, lang, source, chars in rows}
    by_lang = defaultdict(list)
    for i, _, lang, _, _ in sorted(rows):
        by_lang[lang].append(i)
    names = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: slow_tree([leaf[i] for i in by_lang[lang]]) for lang in names}
    root, above = slow_tree([trees[lang][0] for lang in names])
    for lang, upper in zip(names, above):
        for i, own in zip(by_lang[lang], trees[lang][1]):
            r = got[i]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf[i], trees[lang][0], root, h(*own, *upper))
    chars = {r[0]: r[4] for r in rows}
    changed = {i for i in leaf if zlib.crc32(str(i).encode()) % 7 == 0 and chars[i] is not None}
    assert changed and {i for i, r in got.items() if not r.verified} == changed
    assert all((r.folded_root == root) == r.verified for r in got.values())


def test_manifests_of_odd_tables(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    assert verified_documents(spark.createDataFrame([], schema)).count() == 0
    (one,) = verified_documents(spark.createDataFrame([(1, "a", None, None, None)], schema)).collect()
    assert one.leaf == one.subroot == one.root and one.verified and one.proof_sha256 == h()
    same = [(3, "a", "en", "s", 1)] * 5 + [(None, None, None, None, None)]
    assert [r.verified for r in verified_documents(spark.createDataFrame(same, schema)).collect()] == [True] * 6
    kept = manifest(spark.createDataFrame([(1, "k", "d1", "x"), (2, "k", "d2", "y")], "id long, key string, digest string, part string").selectExpr("id", "key", "digest", "struct(part) more"), "key", "id")
    assert [r.more.part for r in kept.orderBy("id").collect()] == ["x", "y"]


def prose(draw: random.Random, poor: bool) -> str:
    words = draw.choices(["ale", "brook", "cinder", "dune", "ember", "frost", "gale", "heath", "isle", "jetty"], k=draw.randint(3, 300))
    if poor:
        words = [w + "$$$" for w in words] if draw.random() < 0.5 else [w.upper() + "!!" for w in words]
    return " ".join(words) + "."


def test_ranking_tells_held_out_documents_apart(spark):
    draw = random.Random(5)
    poor = {i: draw.random() < 0.2 for i in range(600)}
    docs = spark.createDataFrame([(i, prose(draw, p), "x") for i, p in poor.items()] + [(900, None, "x"), (901, "", None), (3, "twice", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(not p)) for i, p in poor.items()] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = scored_documents(docs, labels).collect()
    assert len(got) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    judged = [r for r in got if r.held_out and r.doc_id in poor]
    assert len(judged) > 100 and sum(r.predicted != poor[r.doc_id] for r in judged) >= 0.98 * len(judged)


def test_ranking_without_both_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, 0)]):
        ranking = fit_ranking(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert ranking.scores(np.ones((2, len(ranking.weights)))).tolist() == pytest.approx([0.7, 0.7])
    assert scored_documents(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_weights_recover_preferences():
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(4000, 3))
    good = rows @ [2.0, -1.0, 0.0] + draw.logistic(size=4000) > 0
    weights = learn_ranking(rows, good).weights
    assert weights[0] > 0 > weights[1] and abs(weights[0] / weights[1] + 2) < 0.3 and abs(weights[2]) < 0.2 * weights[0]


def test_every_labelled_document_and_pair_counts():
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(300, len(FEATURES)))
    good = rows[:, 0] - rows[:, 1] + draw.logistic(size=300) > 0.5
    ranking = learn_ranking(rows, good)
    pairs = (rows[good][:, None] - rows[~good][None]).reshape(-1, len(FEATURES))
    scale = np.sqrt((pairs * pairs).mean(axis=0))
    slope = (pairs / scale).T @ (1 / (1 + np.exp(pairs @ ranking.weights))) / len(pairs) - PENALTY * ranking.weights * scale
    assert np.abs(slope).max() < 1e-3  # no better weights over all pairs
    assert ranking.cut == pytest.approx(np.quantile(rows @ ranking.weights, 1 - good.mean(), method="midpoint"))


def test_ranking_learns_from_labels_in_every_partition(spark):
    draw = random.Random(6)
    rows = [(i, prose(draw, i % 3 == 0), int(i % 3 > 0)) for i in range(300)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string, quality int"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    whole = learn_ranking(np.array([features(r[1]) for r in rows]), np.array([r[2] == 1 for r in rows]))
    spread = fit_ranking(docs.drop("quality").repartition(7), labels)
    assert spread.weights == pytest.approx(whole.weights, rel=1e-3, abs=1e-3) and spread.cut == pytest.approx(whole.cut, rel=1e-3, abs=1e-3)
