"""Each text operator against a brute-force version or known answers, on small made-up rows.

The rows hold NULL and empty texts, repeats, ties and columns whose names clash
with an operator's own.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railhouse.llm import (
    decontamination,
    fingerprints,
    license_scan,
    main_text,
    near_copies,
    quality_votes,
    repeated_passages,
    source_mix,
    token_counts,
)

SCHEMA = "doc_id long, text string, source string, n_chars long, slot string, label string, n_words string"


def _docs(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else None, None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgé", k=pick.randint(2, 8))) for _ in range(words))


BASE = _prose(1)
TEXTS = [None, "", "...", BASE, BASE, BASE.replace(" ", "  "), BASE + " more words", _prose(2), _prose(3, 3), _prose(3, 3), _prose(4, 4000)]


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_copies_match_brute_force(spark):
    got = _by_id(near_copies.near_copies(_docs(spark, TEXTS)))
    assert len(got) == len(TEXTS)
    assert {i: (r.class_id, r.n_links) for i, r in got.items()} == {
        0: (0, 0), 1: (1, 0), 2: (2, 0), 3: (3, 3), 4: (3, 3), 5: (3, 3), 6: (3, 3), 7: (7, 0), 8: (8, 1), 9: (8, 1), 10: (10, 0),
    }


def test_one_row_of_each_class_of_copies_stays(spark):
    rows = [(7, BASE), (7, BASE), (3, BASE + " more words"), (None, BASE), (5, _prose(2)), (5, _prose(2)), (5, _prose(4)), (None, _prose(6)), (8, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([rows[2], rows[4], rows[6], rows[7], rows[8]])


def test_near_copies_of_rows_without_ids_of_their_own(spark):
    other, third = _prose(2), _prose(3)
    rows = [(5, BASE), (5, other), (1, BASE + " more words"), (2, other + " more words"), (None, BASE), (None, third), (None, third), (9, None)]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(5, 1, 2), (5, 2, 1), (1, 1, 2), (2, 2, 1), (None, 1, 2), (None, None, 1), (None, None, 1), (9, 9, 0)]
    assert Counter(map(tuple, got)) == Counter(want)


def test_large_groups_of_near_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    texts = [f"{BASE} end{i}" for i in range(15)]
    got = _by_id(near_copies.near_copies(_docs(spark, texts)))
    assert {(r.class_id, r.n_links) for r in got.values()} == {(0, 14)}


def test_pruning_keeps_pairs_at_the_threshold():
    for compared in range(16, 129, 16):
        least = near_copies.least_matches(compared, 0.8)
        assert 0 < least < 0.8 * compared + 1


def _repeated(texts, length):
    held = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in held for i in range(len(t) - length + 1))
    for text in held:
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        yield len(text), len(gone), bytes(b for i, b in enumerate(text) if i not in gone)


def test_repeated_passages_match_brute_force(spark):
    shared = _prose(9, 60)
    texts = [*TEXTS[:8], shared + _prose(5), _prose(6) + shared[:120] + _prose(7), "ab" * 200, "x" + shared[3:200], shared[50:] + "y"]
    got = _by_id(repeated_passages.remove_repeats(_docs(spark, texts), passage=60, gram=32))
    for i, (size, gone, kept) in enumerate(_repeated(texts, 60)):
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (size, gone, kept), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_passages_of_rows_without_ids_of_their_own(spark):
    rows = [(1, BASE), (1, _prose(2)), (None, BASE), (None, _prose(3)), (2, _prose(3)), (2, _prose(3)), (None, None)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), passage=60, gram=32)
    want = Counter((i, size, gone) for (i, _), (size, gone, _) in zip(rows, _repeated([t for _, t in rows], 60), strict=True))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed) for r in got.collect()) == want


def test_fingerprints_and_their_search(spark):
    got = _by_id(fingerprints.edited_fingerprints(_docs(spark, TEXTS), F.lit(True)))
    texts = [t or "" for t in TEXTS]
    prints = [int(got[i].fingerprint, 16) for i in range(len(texts))]
    assert prints[3] == prints[4] and prints[0] == prints[1] == prints[2]
    for i, text in enumerate(texts):
        quarter, following = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - quarter] + following[:quarter]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_next == 1 - (prints[i] ^ prints[(i + 1) % len(texts)]).bit_count() / 64
        assert got[i].n_close == sum((p ^ prints[i]).bit_count() <= fingerprints.RADIUS for p in prints) - 1


def test_fingerprints_of_repeated_rows(spark):
    rows = [(1, BASE), (1, BASE), (1, BASE), (2, _prose(2)), (None, _prose(3)), (None, None)]
    got = fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    assert Counter((r.doc_id, r.n_chars) for r in got) == Counter((i, len(t or "")) for i, t in rows)
    copies = sorted((r for r in got if r.doc_id == 1), key=lambda r: r.near_next)
    assert len({r.fingerprint for r in copies}) == 1 and [r.near_next == 1 for r in copies] == [False, True, True]
    quarter = len(BASE) // 4
    edited = [BASE[:-quarter] + following[:quarter] for following in (_prose(2), BASE, BASE)]
    assert [r.edited_sha256 for r in copies] == [hashlib.sha256(e.encode()).hexdigest() for e in edited]
    assert {r.n_close for r in copies} == {2}


def test_license_rules(spark):
    texts = [None, "", "Licensed under the Apache License, Version 2.0.", "MIT License mit license", "GNU Lesser General Public License version 3",
             "under CC BY-NC 4.0 and the GNU General\nPublic License", "submit licenses", "All rights reserved."]
    got = _by_id(license_scan.license_scan(_docs(spark, texts)))
    assert [(got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) for i in range(8)] == [
        (0, None, None, ""), (0, None, None, ""), (1, 3, 3, "apache"), (2, 0, 2, "mit"), (0, None, None, ""), (2, 1, 8, "cc-by,gpl"),
        (0, None, None, ""), (0, None, None, ""),
    ]
    assert got[4].labels == "lgpl" and got[7].labels == "all-rights-reserved" and got[2].n_words == 8


def test_every_name_of_a_license_is_found(spark):
    # Names that also stand alone, and short ones that count only in a statement.
    names = {
        "gpl": "General Public License;GNU GPL;GPL;GPLv3", "lgpl": "Lesser General Public License;GNU LGPL;LGPLv3",
        "agpl": "Affero General Public License;GNU AGPL;AGPL", "gfdl": "GNU Free Documentation License;GFDL",
        "apache": "Apache Software License", "mit": "MIT License", "bsd": "BSD 3-Clause License;2-clause BSD;BSD-3-Clause;New BSD License",
        "isc": "ISC License", "mpl": "Mozilla Public License", "epl": "Eclipse Public License", "edl": "Eclipse Distribution License",
        "cddl": "Common Development and Distribution License;CDDL", "cpl": "Common Public License", "eupl": "European Union Public Licence;EUPL",
        "artistic": "Artistic License", "zlib": "zlib/libpng License", "boost": "Boost Software License", "unlicense": "Unlicense",
        "wtfpl": "WTFPL", "python": "Python License", "php": "PHP License", "ruby": "Ruby License", "openssl": "OpenSSL License",
        "postgresql": "PostgreSQL License", "ofl": "SIL Open Font License", "odbl": "Open Database License;Open Data Commons Open Database License;ODbL",
        "ms-pl": "Microsoft Public License", "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives", "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
        "cc-by-nc": "Attribution-NonCommercial", "cc-by-nd": "Attribution-NoDerivs", "cc-by-sa": "Attribution Share Alike;Creative Commons Attribution-ShareAlike",
        "cc-by": "CC BY", "cc-by-name": "Creative Commons Attribution", "cc0": "CC0;Creative Commons Zero", "public-domain": "Public Domain",
    }
    short = {"apache": "Apache 2.0", "mit": "MIT", "bsd": "BSD", "isc": "ISC", "mpl": "MPL-2.0", "epl": "EPL-2.0", "artistic": "Artistic-2.0", "ofl": "OFL-1.1"}
    assert set(names) == set(license_scan.NAMES)
    plain = [(label, name) for label, listed in names.items() for name in listed.split(";")]
    cases = [*plain, *[(label, f"{how} {name}") for label, name in [*plain, *short.items()]
                       for how in ("Released under the", "Released to the", "SPDX-License-Identifier:")]]
    got = _by_id(license_scan.license_scan(_docs(spark, [*[text for _, text in cases], *short.values(), "mit Version 3"])))
    assert [(text, got[i].labels) for i, (_, text) in enumerate(cases)] == [(text, label) for label, text in cases]
    assert {got[len(cases) + i].labels for i in range(len(short) + 1)} == {""}


def test_benchmark_passages(spark):
    items = [(1, _prose(20, 12)), (2, "Two words"), (3, None), (4, "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    passage = items[0][1]
    texts = [None, "clean text", f"before {passage.upper()} after", "has two, WORDS here", " ".join(passage.split()[:9])]
    hits = decontamination.benchmark_hits(F.col("text"), benchmark)
    got = _by_id(_docs(spark, texts).select("doc_id", hits.alias("h")).select("doc_id", "h.*"))
    # Upper case É is another word here, as only A-Z count as a-z.
    assert [got[i].n_hit for i in (0, 1, 3, 4)] == [0, 0, 2, 0]
    assert got[3].cleaned == "has here" and got[3].items_sha256 == hashlib.sha256(b"2").hexdigest()
    nothing = decontamination.benchmark_hits(F.col("text"), benchmark.limit(0))
    assert _docs(spark, texts).filter(nothing["contaminated"]).count() == 0


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    texts = [*TEXTS, "don't <|endoftext|> stop  \n\n 12ab", " \t ", "日本語 text…"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = _by_id(token_counts.token_counts(_docs(spark, texts)))
    for i, text in enumerate(texts):
        assert got[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False)), text


def test_main_text():
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
        "<p>One\n two<br>three.<p>Ti.</p><div class='comments'>Nice!</div></article><footer>&copy;</footer></body>"
    )
    assert main_text.extract(page) == "A & B\nOne two three.\nTi."
    plain = f"<div><a href=/>Home</a></div><div>{BASE}</div><p>{BASE}</p><div class=footer>Imprint</div>"
    assert main_text.extract(plain) == f"{BASE}\n{BASE}"
    assert [main_text.extract(p) for p in (None, "", "<p></p>", "<script>x")] == [""] * 4


def test_main_text_inside_layout_elements():
    article = "<article><header class='entry-header'><h1>Title</h1></header><p>Text.</p></article>"
    comments = "<div class=comments><article>Nice!</article></div>"
    for opening, closing in (("<div class='layout has-sidebar'>", "</div>"), ("<form id=page-form>", "</form>")):
        assert main_text.extract(f"<body>{opening}<nav>Menu</nav>{article}{comments}{closing}</body>") == "Title\nText."
        assert main_text.extract(f"<body>{opening}<nav>Menu</nav><p>{BASE}</p>{closing}</body>") == BASE


def test_main_text_after_elements_without_closing_tag():
    article = "<article><p>One.</p><svg class=icon /><p>Two.</p><svg><text>no</text></svg><p>Three.</p></article>"
    assert main_text.extract(f"<html><head><title>t</title><script>'<p>'</script><body>{article}") == "One.\nTwo.\nThree."
    assert main_text.extract(f"<head><meta charset=utf-8><title>t</title>{article}") == "One.\nTwo.\nThree."
    assert main_text.extract("<article><button>Go<p>One.</p></article>") == "Go\nOne."


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p class=ad>Buy now<p>Real text.<p>More text.", "Real text.\nMore text."),
        ('<section id="related-work"><h2>Work</h2><p>Text.</p></section>', "Work\nText."),
        ('<p data-id="form-1">Text.</p>', "Text."),
        ("<ul><li class=share>Share<li>Item</ul>", "Item"),
        ('<div class="entry-header"><h1>Title</h1></div>', "Title"),
        ('<p>Text <span class="ad">Buy now</span> goes on.</p>', "Text goes on."),
        ("<p title=don't>Text.</p>", "Text."),
        ('<p title="a > b">Text.</p><h2 id="comments">On comments</h2>', "Text.\nOn comments"),
        ('<div class="post-comments"><p>Nice!</div><div class=noteAd>x</div>', "x"),
        ("<table><tr><td class=ads>Buy<td>One<tr><td>Two</table>", "One\nTwo"),
        ("<a href=/x><div>Linked</div></a><b>bold</i> text</b>", "Linked\nbold text"),
    ],
)
def test_main_text_keeps_the_whole_article(inside, text):
    page = f"<body><div class=sidebar><article>{'Other. ' * 99}</article></div><article>{inside}</article><p>After</p>"
    assert main_text.extract(page) == text


def test_main_text_of_pages_that_mark_no_article():
    menu = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
    lines = ["Title", "One.", "Two.", "Three.", BASE, "A source", BASE, "Four.", "Five.", "Six.", "The end."]
    body = "".join(f"<p>{line}</p>" for line in lines).replace("A source", "<a href=/source>A source</a>")
    assert main_text.extract(f"<body>{menu}{body}{menu}<div>Imprint</div>") == "\n".join(lines)
    assert main_text.extract(menu) == ""


@pytest.mark.parametrize("part", ["<p>", "<b>", "<button>x", "<a ", "<a href='", "<div></b>", "<li><div>", "<select>"])
def test_main_text_of_broken_pages_takes_linear_time(part):
    begun = time.process_time()
    main_text.extract(part * 100_000 + "<b></b>" * 100_000)
    assert time.process_time() - begun < 30


def test_mix_stays_within_a_block_of_its_weights(spark):
    # The last two: one source with most of the weight, and more sources than any of them has blocks.
    for weights in ([6.0, 3.0, 1.0], [0.9] + [0.1 / 19] * 19, [40.0] + [float(i % 7 + 1) for i in range(1500)]):
        upto, total = 6000, sum(weights)
        order = source_mix.block_order(weights, [int(upto * w / total) + 1 for w in weights])
        given = [0] * len(weights)
        for slot, source in zip(order["slot"][:upto], order["source"]):
            given[source] += 1
            if slot % 50 == 0 or len(weights) < 50:
                assert all(abs(n - (slot + 1) * w / total) < 1 + 1e-9 for n, w in zip(given, weights))
        assert list(order["slot"][: upto // 2]) == list(range(upto // 2))
    texts = [None, "", *[_prose(i, 20) for i in range(40)]]
    docs = _docs(spark, texts, [["a", "b", None][i % 3] for i in range(len(texts))])
    mixed = source_mix.mix_sources(docs, source_mix.damped_weights(docs), block_chars=200)
    rows = mixed.collect()
    assert len(rows) == len(texts) and all(r.release <= r.slot < r.deadline for r in rows)
    # A block starts with the document that the texts before it have filled the last one up to.
    for source in ("a", "b", None):
        before = 0
        for row in sorted((r for r in rows if r.source == source), key=lambda r: r.place):
            assert row.block == before // 200
            before += len(row.text or "")
    again = source_mix.mix_sources(docs.union(docs), source_mix.damped_weights(docs), block_chars=200)
    assert again.count() == 2 * len(texts)
    assert source_mix.mix_sources(docs.limit(0), source_mix.damped_weights(docs)).count() == 0


def test_mix_of_more_than_a_thousand_sources(spark):
    texts = [_prose(i, 5) for i in range(1200)]
    docs = _docs(spark, texts, [f"site{i}.example" for i in range(1200)])
    slots = [r.slot for r in source_mix.mix_sources(docs, source_mix.damped_weights(docs)).collect()]
    assert sorted(slots) == list(range(1200))


def test_mix_replaces_columns_of_its_own_names_and_keeps_others(spark):
    docs = spark.createDataFrame(
        [(1, "Some text", "a", "x", 1, 2, 3), (2, None, "b", "y", 4, 5, 6)],
        "doc_id long, text string, source string, Slot string, _source int, _chunk int, _doc int",
    )
    mixed = source_mix.mix_sources(docs, source_mix.damped_weights(docs))
    assert mixed.columns == ["doc_id", "text", "source", "_source", "_chunk", "_doc", *source_mix.ADDED]
    assert sorted((r.doc_id, r._source, r._chunk, r._doc) for r in mixed.collect()) == [(1, 1, 2, 3), (2, 4, 5, 6)]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """A folder with made-up documents, labels and a benchmark."""
    folder = tmp_path_factory.mktemp("corpus")
    mail = "Write to jo@example.com for more. "
    texts = [None, "", BASE, BASE, BASE + " more words", mail + _prose(2), _prose(8, 30), _prose(5) + " " + _prose(8, 30), _prose(4, 4000)]
    rows = [(i if i % 4 else None, t, ["a", "b", None][i % 3], i, i, i, i, i) for i, t in enumerate([*texts, texts[5]])]
    schema = "doc_id long, text string, source string, slot int, row int, hits int, found int, doc int"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", _prose(8, 30)), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_every_stage_keeps_odd_columns_and_takes_an_empty_table(spark, source, stage):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    kept = stage(spark, docs, source)
    extra = ["row", "hits", "found", "doc"]
    assert [c for c in kept.columns if c in docs.columns and c != "slot"] == [c for c in docs.columns if c != "slot"]
    rows = kept.collect()
    assert rows and all(len({r[c] for c in extra}) == 1 for r in rows)
    assert stage(spark, docs.limit(0), source).count() == 0


def test_the_pipeline_as_a_whole(spark, source):
    kept = {r.row: r for r in corpus_pipeline.run(spark, source).collect()}
    # Of copies one row stays, the one with the smallest doc_id; row 6 is nothing but a benchmark passage.
    assert sorted(kept) == [0, 1, 2, 5, 7, 8]
    assert "jo@example.com" not in kept[5].text and _prose(2) in kept[5].text
    assert _prose(8, 30) not in kept[7].text and _prose(5) in kept[7].text
    assert kept[8].text == _prose(4, 4000) and kept[0].text is None


def test_quality_on_held_out_rows(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{source}/labels.parquet")
    scored = quality_votes.quality_votes_job(spark, source)
    held = scored.filter("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in held) >= 0.95 * len(held) > 0
    unlabelled = quality_votes.quality_votes(_docs(spark, TEXTS), labels.limit(0))
    assert {r.score for r in unlabelled.collect()} == {0.5}


@pytest.mark.parametrize(
    "operator",
    [near_copies.near_copies, repeated_passages.remove_repeats, fingerprints.edited_fingerprints, license_scan.license_scan, token_counts.token_counts],
)
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
