"""Connected copies, ranked search and spelling variants against brute-force versions.

All texts are made up for these tests. They hold NULL, empty and very long texts, repeats,
ties, rows without an id, and columns whose names clash with an operator's own.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from railhouse.llm.components import components
from railhouse.llm.copy_forest import connected_copies
from railhouse.llm.ranked_search import search
from railhouse.llm.spelling import Acceptor, spelling_variants, vocabulary

SCHEMA = "doc_id long, text string, member string, score string, n string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


def _lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def _words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdé", k=pick.randint(1, 4))) for _ in range(count)]


def _edited(seed: int, words: list[str], edits: int) -> str:
    pick = random.Random(seed)
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.randrange(10**6)}"
    return " ".join(words)


def _component_rows(docs) -> Counter:
    """Every pair compared on its full shingle sets."""
    sets = []
    for _, text in docs:
        words = re.findall("[^\x20\x09-\x0d]+", _lower(text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    part = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 85 * len(sets[i] | sets[j]):
            part = [part[i] if p == part[j] else p for p in part]
    rows = Counter()
    for (doc_id, _), own, p in zip(docs, sets, part, strict=True):
        least = min((d for (d, _), q in zip(docs, part, strict=True) if p == q and d is not None), default=None)
        rows[doc_id, len(own), least, doc_id is not None and doc_id == least] += 1
    return rows


@pytest.mark.parametrize("most", [800, 6])
def test_connected_copies_match_all_pairs(spark, most):
    family = _words(1, 200)
    texts = [None, "", " \n", "One two", "one  TWO", "three", " ".join(_words(2, 30_000))]
    texts += [_edited(i, family, i % 9) for i in range(60)] + [" ".join(_words(i, 60)) for i in range(3, 23)]
    docs = [(500 - i, t) for i, t in enumerate(texts)] + [(500, None), (441, texts[59]), (None, texts[8]), (None, "alone here")]
    got = connected_copies(_docs(spark, docs), most, 100)
    assert Counter(tuple(r) for r in got.collect()) == _component_rows(docs)


def test_connected_copies_of_nothing(spark):
    assert connected_copies(_docs(spark, [])).collect() == []
    assert [tuple(r) for r in connected_copies(_docs(spark, [(1, None)])).collect()] == [(1, 0, 1, True)]


def test_a_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(1, 300)] + [(1000, 999), (999, 999)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 301)} | {999: 999, 1000: 999}


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _ranked(docs, items, results):
    """Every document scored for every item."""
    counted = [(d, Counter(TERM.findall(_lower(t or "")))) for d, t in docs]
    counted = [(d, c, c.total()) for d, c in counted if c]
    total, length = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc_id, counts, n in counted:
            m = 50 + 50 * n * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(TERM.findall(_lower(text or "")))
                if t in counts
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows |= {(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:results])}
    return rows


def test_search_matches_scoring_every_document(spark):
    docs = [(i, " ".join(_words(i, 5 + i * i % 97)).title()) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "!?"), (303, docs[5][1]), (304, docs[5][1]), (None, docs[6][1]), (305, " ".join(_words(9, 40_000)))]
    docs += [(i, "the same text, again and again") for i in range(400, 440)]
    items = [(1, docs[5][1]), (2, docs[6][1]), (3, "again"), (4, "nowhere 42"), (5, None), (6, ""), (None, "same TEXT")]
    asked = spark.createDataFrame([(*i, 7) for i in [*items, items[0]]], "item_id long, text string, rank int")
    got = search(_docs(spark, docs), asked, results=10).collect()
    assert {tuple(r) for r in got} == _ranked(docs, items, 10)
    assert len(got) == len(set(got))


def test_repeated_documents_rank_one_by_one(spark):
    asked = spark.createDataFrame([("q", "rare")], "item_id string, text string")
    got = search(_docs(spark, [(1, "rare"), (1, "rare"), (2, "rare"), (3, "other words")]), asked).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"]) for r in got] == [(1, 1), (2, 1), (3, 2)]
    assert search(_docs(spark, []), asked).collect() == []
    assert search(_docs(spark, [(1, "rare")]), asked.limit(0)).collect() == []


def _one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variant_rows(words: dict[str, int]) -> set:
    near = {w: [v for v in words if _one_edit_apart(w, v)] for w in words}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= 5 * words[word] else None
    rows = set()
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, words[word], len(near[word]), words.get(forms[word])))
    return rows


def test_spelling_variants_match_all_pairs(spark):
    pick = random.Random(3)
    words = {"".join(pick.choices("abé", k=pick.randint(6, 9))): 5 ** pick.randint(1, 6) for _ in range(500)}
    # A chain of ever more frequent forms, and words that a doubled letter tells apart.
    words |= {"mmmmmm": 5, "mmmmmmm": 25, "mmmmmmmm": 125, "mmmmmmmmm": 625, "mmmmmmmmmm": 3125, "z" * 3000: 5, "z" * 2999: 50}
    got = spelling_variants(spark.createDataFrame([(w, n, 0) for w, n in words.items()], "word string, n long, root int"))
    assert {tuple(r) for r in got.collect()} == _variant_rows(words)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_vocabulary_counts_whole_texts(spark):
    docs = [(1, "Ärger ärger"), (2, None), (3, ""), (4, "STATION station, station-Station 1station"), (5, "Été-étés ÉTÉSSS étésss €station")]
    docs += [(6, "étésss " * 50_000)]
    got = {r.word: r.n for r in vocabulary(_docs(spark, docs), occurrences=1).collect()}
    assert got == {"station": 6, "ÉtÉsss": 1, "étésss": 50_001}
    assert vocabulary(_docs(spark, [])).collect() == []


def test_acceptor_is_minimal():
    acceptor = Acceptor()
    acceptor.add(["talked", "talking", "walked", "walking"])
    # One path of states for t and w, and one final state for both endings.
    assert len(acceptor.arcs) == 4 + 1 + 1 + 1 + 2
