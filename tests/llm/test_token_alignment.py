"""Aligned tokens against a plain walk over both token sequences."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from strata.llm import token_alignment
from strata.llm.token_alignment import TokenizerPair, align_tokens, score_alignment

ODD_TEXTS = [
    None, "", "=", "=" * 3001, " " * 997 + "x", "\n\n  \n\t a", "<|endoftext|> x </s> <s>", "▁a b", "é́ ﬁ 한국어 текст 中文字符 🙂👩‍👩‍👧",
    "a\x00b", "\r\n\r\n", " lead", "trail  ", "　x y", "the same text", "the same text", "x" * 50_000,
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def pair(files):
    return TokenizerPair(*files)


def walked(pair, text):
    """Counts, groups and links of a text, token by token."""
    raw = (text or "").encode()
    a, b = pair.first.encode(" " + (text or ""), add_special_tokens=False).ids, pair.second.encode(text or "")
    spelled = [pair.first_bytes[i] for i in a], [pair.second_bytes[i] for i in b]
    if not raw or any(b"".join(side) != b" " + raw for side in spelled):
        return (0, 0, 0, 0, ""), Counter()
    ends = [list(accumulate(map(len, side))) for side in spelled]
    groups, links, taken = [], Counter(), [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        upto = [side.index(cut) + 1 for side in ends]
        groups.append((a[taken[0] : upto[0]], b[taken[1] : upto[1]]))
        taken = upto
    for left, right in groups:
        for one, n in Counter(left).items():
            links.update({(one, other): n * m for other, m in Counter(right).items()})
    printed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    return (len(a), len(b), len(groups), sum(links.values()), printed), links


def test_aligned_groups_and_links(spark, pair, files):
    draw = random.Random(2)
    mixed = ["".join(draw.choice(["=", "==", "-", " ", "  ", "é", "한", "🙂", "a", "the ", "\n", "9"]) for _ in range(200)) for _ in range(60)]
    texts = ODD_TEXTS + mixed
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS Groups")
    rows = align_tokens(spark, docs, *files).collect()
    assert len(rows) == len(texts)
    for row in rows:
        figures, links = walked(pair, texts[row.doc_id])
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == figures
        assert {(link.a, link.b): link.times for link in row.links} == links
    assert align_tokens(spark, docs.limit(0), *files).count() == 0


@pytest.mark.parametrize("broadcast_links", [1 << 18, 4])
def test_scores_count_the_documents_that_hold_a_link(spark, pair, files, monkeypatch, broadcast_links):
    monkeypatch.setattr(token_alignment, "BROADCAST_LINKS", broadcast_links)
    found = [walked(pair, text) for text in ODD_TEXTS]
    documents = Counter(link for _, links in found for link in links)
    highest = {}
    for (one, _), count in documents.items():
        highest[one] = max(highest.get(one, 0), count)
    rows = score_alignment(spark, spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string"), *files).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        figures, links = found[row.doc_id]
        assert row.n_best == sum(n for link, n in links.items() if documents[link] == highest[link[0]])
        assert row.count_sum == sum(n * documents[link] for link, n in links.items())
        assert row.groups_sha256 == (hashlib.sha256(figures[-1].encode()).hexdigest() if figures[0] else "")
    assert score_alignment(spark, spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
