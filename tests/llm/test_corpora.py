"""Operators that compare, mix or learn from many rows, against brute force or held-out rows."""

import json
import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from strata.llm.chat import format_messages
from strata.llm.components import connected_components
from strata.llm.mixing import mix, mixed_sizes
from strata.llm.neighbours import nearest_neighbours
from strata.llm.quality_model import isotonic, score_quality
from strata.llm.simhash import drop_near_duplicates, near_duplicates, near_pairs

WORDS = "amber birch cedar dune ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain quarry ridge".split()


def prose(draw, words):
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words)) + "."


def plain_fingerprint(text, size=3):
    words = [w.encode() for w in "".join(c.lower() if c.isascii() else c for c in text or "").split()]
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_anchors_lose_no_near_pair(spark, distance):
    draw = random.Random(distance)
    values = {draw.getrandbits(64) for _ in range(150)}
    for value in list(values):
        for flips in range(1, 7):
            values.add(value ^ sum(1 << bit for bit in draw.sample(range(64), flips)))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    assert {(r.low, r.high) for r in near_pairs(prints, distance).collect()} == expected


def test_fingerprints_at_anchors_are_not_broadcast(spark):
    prints = spark.range(1000).selectExpr("xxhash64(id) AS fingerprint")
    assert "Broadcast" not in near_pairs(prints, 3)._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(1, 60)] + [(100, n) for n in range(101, 130)] + [(7, 7), (2, 1)]
    random.Random(1).shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 1 for n in range(2, 61)} | {n: 100 for n in range(101, 130)}


@pytest.fixture(scope="module")
def copied_docs(spark):
    """Prose with exact and near copies, null and empty texts, repeated rows and a clashing column."""
    draw = random.Random(3)
    rows = [(n, prose(draw, 200)) for n in range(40)]
    rows += [(100 + n, rows[n][1].upper()) for n in range(10)]
    rows += [(200 + n, rows[n][1] + " extra") for n in range(20)]
    rows += [(300, None), (301, ""), (302, "a b"), rows[0], rows[0], (None, rows[1][1]), (None, "only one without id here")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS fingerprint")


def test_near_duplicates_equal_brute_force(copied_docs):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in copied_docs.collect()]
    smallest = {}
    for _, start in rows:
        reached, todo = {start}, [start]
        while todo:
            at = todo.pop()
            near = {other for _, other in rows if (at ^ other).bit_count() <= 3} - reached
            reached |= near
            todo += near
        smallest[start] = min((i for i, p in rows if p in reached and i is not None), default=None)
    found = near_duplicates(copied_docs).collect()
    key = lambda row: tuple((v is None, v) for v in row)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    assert sorted(map(tuple, found), key=key) == sorted(((i, signed(p), smallest[p]) for i, p in rows), key=key)


def test_one_document_of_each_group_stays(copied_docs):
    groups = {(r.component_id, r.fingerprint if r.component_id is None else 0) for r in near_duplicates(copied_docs).collect()}
    left = drop_near_duplicates(copied_docs)
    assert left.columns == copied_docs.columns
    rows = left.collect()
    assert len(rows) == len(groups) and {r.doc_id for r in rows} == {component for component, _ in groups}
    assert drop_near_duplicates(copied_docs.limit(0)).count() == 0


def test_mixture_meets_its_targets(spark):
    draw = random.Random(9)
    rows = [(n, prose(draw, draw.randrange(1, 60)), f"s{n % 6}" if n % 3 else "big") for n in range(3000)]
    rows += [(5000, None, "s1"), (5001, "", None), (5002, "a few words", None), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size")
    found = mixed_sizes(docs)
    result = [tuple(r) for r in found.collect()]
    assert sorted(result) == sorted(tuple(r) for r in mixed_sizes(docs).collect())
    targets, taken, sizes = {}, {}, {}
    for _, size, source_size, target, words in result:
        assert 0 <= words <= 2 * size
        targets[source_size] = target
        taken[source_size] = taken.get(source_size, 0) + words
        sizes[source_size] = sizes.get(source_size, 0) + size
    assert all(size == own for own, size in sizes.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 60 and targets[s] <= 2 * s for s in targets)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert mix(docs.limit(0)).count() == 0


def level_targets(sizes, weights, total, epochs):
    """Targets by sharing out the words by weight again and again, each time fixing the sources that are full."""
    share, full = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), weights * len(sizes))), {}
    while True:
        left, open_ = total - sum(full.values()), [s for s in sizes if s not in full]
        wanted = {s: left * share[s] / sum(share[o] for o in open_) for s in open_}
        over = {s: epochs * sizes[s] for s in open_ if wanted[s] > epochs * sizes[s]}
        if not over:
            return full | wanted
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 900, "c": 40, "d": 300, None: 70}, {"a": 500, "b": 400}, {"x": 7}])
def test_each_source_has_its_target_by_weight(spark, sizes):
    rows = [(n, "word " * (size // 5 or 1), s) for s, size in sizes.items() for n in range(5)]
    rows = [(at, text, source) for at, (_, text, source) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = {s: 5 * (size // 5 or 1) for s, size in sizes.items()}
    want = level_targets(words, (5, 2, 1), 1.5 * sum(words.values()), 2.0)
    found = {rows[r.doc_id][2]: r.target for r in mixed_sizes(docs).collect()}
    assert found == {source: pytest.approx(target) for source, target in want.items()}


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1500, 24)).round(3)
    vectors[700:900] = vectors[700]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0]), (None, rows[1][1])]
    table = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<double>").selectExpr("*", "0 AS score")
    found = nearest_neighbours(table.where("vec_id % 20 = 0"), table).collect()
    hits = 0
    for query in range(0, 1500, 20):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10].tolist()
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(r.score == pytest.approx(distance[r.vec_id], abs=1e-12) for r in own)
        hits += len(set(best) & {r.vec_id for r in own})
        if query in range(700, 900):
            assert [r.vec_id for r in own] == best
    assert hits >= 0.9 * 10 * 75
    few = table.where("vec_id < 5")
    assert nearest_neighbours(few.where("vec_id = 0"), few).count() == 4
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_repeated_rows_take_no_places_of_other_neighbours(spark):
    vectors = np.random.default_rng(8).normal(size=(300, 8))
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] * 12
    rows += [(n, (v + 9).tolist()) for n, v in enumerate(vectors[:50])]  # ids with a second, farther vector
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = spark.createDataFrame(rows[100:300:20], table.schema)
    found = nearest_neighbours(asked, table, depth=2, search_share=1.0).orderBy("query_id", "rank").collect()
    for query in range(100, 300, 20):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert [r.vec_id for r in found if r.query_id == query] == np.argsort(distance)[:10].tolist()


def test_isotonic_pools_falling_neighbours():
    _, shares = isotonic(np.arange(4.0), np.array([0, 2, 1, 4]), np.array([4, 4, 4, 4]))
    assert shares.tolist() == [0.0, 0.375, 1.0]


def test_quality_scores_separate_held_out_rows(spark):
    draw = random.Random(6)
    junk = lambda: " ".join(w.upper() + "!!" for w in prose(draw, 80).split())
    rows = [(n, junk() if n % 5 == 0 else prose(draw, 80)) for n in range(800)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "x")], "doc_id long, text string").selectExpr("*", "1 AS score")
    labels = spark.createDataFrame([(n, int(n % 5 > 0)) for n in range(800)] + [(901, None)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 800]
    assert len(found) == 803 and 100 < len(held) < 220 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == int(r.doc_id % 5 > 0) for r in held]) > 0.98
    assert score_quality(docs.limit(0), labels).count() == 0
    assert score_quality(docs, labels.limit(0)).count() == 803


def test_chat_messages_are_linked_ordered_and_checked(spark):
    # Invented conversation: the result of the first call is logged after the next question.
    rows = [
        (1, 0, "user", "How long?", None, None, None),
        (1, 1, "assistant", None, "a", "measure", '{"unit": "m",  "length": 3}'),
        (1, 2, "user", "And wide?", None, None, None),
        (1, 3, "tool", "3 m", "a", None, None),
        (1, 4, "assistant", None, "b", "measure", '{"length": "x", "depth": 1}'),
        (1, 5, "assistant", None, None, "weigh", "not json"),
        (1, 6, "tool", None, "zz", None, None),
        (None, None, None, None, None, None, None),
    ]
    names = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string"
    tools = spark.sql(
        "SELECT 'measure' AS name, array(named_struct('name', 'length', 'type', 'integer', 'required', true),"
        " named_struct('name', 'unit', 'type', 'string', 'required', false)) AS parameters"
    )
    messages = spark.createDataFrame(rows, names).selectExpr("*", "1 AS place")
    found = format_messages(messages, tools).where("conv_id = 1").orderBy("place").collect()
    assert [r.place.logged for r in found] == [0, 1, 3, 2, 4, 5, 6]
    assert found[1].message == (
        '{"arguments":{"length":3,"unit":"m"},"call_id":"a","role":"assistant","tool":"measure"}'
    )
    assert [r.problems for r in found] == [
        [], [], [], [],
        ["call without result", "unknown argument", "argument of wrong type"],
        ["call without id", "call without result", "unknown tool", "arguments are not an object"],
        ["result without call"],
    ]
    assert json.loads(found[5].message)["arguments"] == "not json"
    long_number = spark.createDataFrame([(1, 0, "assistant", None, "a", "measure", f'{{"length": {n}}}') for n in ("1" * 20, "1.5")], names)
    wrong = ["argument of wrong type" in r.problems for r in format_messages(long_number, tools).orderBy("message").collect()]
    assert wrong == [True, False]  # 1.5 sorts first
    assert format_messages(messages, tools).count() == len(rows)
    assert format_messages(messages.limit(0), tools).count() == 0


def test_pipeline_cleans_deduplicates_redacts_mixes_and_encodes(spark, tmp_path):
    draw = random.Random(8)
    text = lambda: "\n".join(prose(draw, 30) for _ in range(5))
    rows = [(n, text(), "en", f"s{n % 3}", 0) for n in range(60)]
    rows += [(100 + n, rows[n][1], "en", "s0", 0) for n in range(5)]  # copies
    rows += [(200, "Home | News | Help | About\n" * 20, "en", "s1", 0), (201, None, None, None, None)]
    rows[9] = (9, rows[9][1] + '\nThe token = "abcd1234efgh5678" leaked.', "en", "s0", 0)  # invented credential
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", "'mine' AS kept", "1 AS copies")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {r.doc_id: r for r in docs.collect()}
    assert sorted(left) == list(range(60))
    assert "abcd1234" not in left[9].text and left[9].n_chars == len(left[9].text) and left[9].kept == "mine"
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in encoded.collect()} <= set(range(60))
    assert encoded.where("n_tokens <> size(token_ids) or n_tokens = 0").count() == 0
