import os
import random
import time
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourcast.llm import html_text, license_scan, lm_scoring, packing, toxicity
from hourcast.llm.words import hash_words, slices

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_hashes():
    texts = pa.array(["Hello, wörld HELLO", "", None, "x hello", "hello"])
    words, starts = hash_words(texts)
    assert starts.tolist() == [0, 3, 3, 3, 5, 6]
    assert words[0] == words[2] == words[4] == words[5] and len(set(words.tolist())) == 3
    assert hash_words(texts.slice(3))[0].tolist() == words[3:].tolist()
    long = pa.array(["ab cd " * 400_000 + "hello"])
    words, starts = hash_words(long)
    assert starts.tolist() == [0, 800_001] and len(set(words.tolist())) == 3
    assert [len(part) for part in slices(pa.array(["a" * 10, "b" * 90, None, "c" * 5]), most=20)] == [1, 1, 2]


def toxic_rows(n, seed):
    """Made-up sentences for the test; those with an insult are labelled toxic."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"word{rnd.randrange(300)}" for _ in range(30)]
        toxic = i % 4 == 0
        if toxic:
            for at in rnd.sample(range(30), 2):
                words[at] = rnd.choice(["idiot", "moron", "scum"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_on_held_out_rows(spark):
    seen = spark.createDataFrame(toxic_rows(600, 1) + [(-1, None, 0), (-2, "", None), (None, "idiot", 0)], "i bigint, text string, toxic int")
    model = toxicity.train(seen, seen.select("i", "toxic"), "i", "text", "toxic")
    assert 0 < len(model.feature) < 100
    new = spark.createDataFrame(toxic_rows(400, 2) + [(-1, None, 0), (-2, "", 0), (-3, "calm " * 50_000, 0)], "i bigint, text string, toxic int")
    rows = new.select("toxic", model.score(F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == r.toxic for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "i bigint, text string, toxic int")
    model = toxicity.train(none, none, "i", "text", "toxic")
    assert model.scores(pa.array(["anything", None])).tolist() == [0.5, 0.5]


def test_likelihood_equals_a_loop_and_prefers_order(spark):
    rnd = random.Random(4)
    follows = {"the": ["cat", "dog"], "cat": ["sat"], "dog": ["ran"], "sat": ["and"], "ran": ["and"], "and": ["the"]}
    texts = []
    for _ in range(300):
        words = ["the"]
        while len(words) < 30:
            words.append(rnd.choice(follows[words[-1]]))
        texts.append(words)
    shuffled = [rnd.sample(words, len(words)) for words in texts[:50]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "i bigint, text string")
    model = lm_scoring.train(docs, "text")
    more = [(1000 + i, " ".join(words)) for i, words in enumerate(shuffled)] + [(-1, None), (-2, "")]
    scored = {r.i: r for r in lm_scoring.score(spark.createDataFrame(rows + more, "i bigint, text string"), "i", "text", model).collect()}
    assert min(scored[i].per_word for i in range(50)) > max(scored[1000 + i].per_word for i in range(50))
    assert scored[-1].n_words == scored[-2].n_words == 0 and scored[-1].per_word is None
    # The same by a loop, from counts of the words as strings.
    pairs = Counter(pair for words in texts for pair in zip(["", *words], [*words, ""]))
    count, kept = Counter(), Counter()
    for (left, right), n in pairs.items():
        count[left] += n
        kept[left] += (n - 1) * (right != "")
    column = pa.array(list(follows))
    word_class = dict(zip(follows, model.classes.of(column, lm_scoring.word_ids(column)[0]).tolist())) | {"": lm_scoring.EDGE}
    size = len(model.classes)
    chances = np.exp(model.network.log_p(*np.indices((size, size, size))))
    assert chances.sum(1) == pytest.approx(1)
    total = 0
    for left, word, right in zip(["", *texts[0]], texts[0], [*texts[0][1:], ""]):
        share = count[word] / (sum(count[w] for w in follows if word_class[w] == word_class[word]) + 1)
        network = chances[word_class[left], word_class[word], word_class[right]] * share
        total += np.log(max(pairs[left, word] - 1, 0) / count[left] + (1 - kept[left] / count[left]) * network)
    assert scored[0].log_likelihood == pytest.approx(total)


def test_word_pairs_are_sent_once_and_in_few_bytes():
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(300)], k=200)) for _ in range(100)] + [None, ""]
    pairs = Counter(pair for text in texts if text for pair in zip(["", *text.split()], [*text.split(), ""]))
    rows = lm_scoring.in_ranges(lm_scoring.text_pairs(pa.array(texts)), 7, 5)
    assert rows.nbytes < 9 * len(pairs)
    left, right, n = lm_scoring.numbers(rows["follows"]), lm_scoring.unpack(rows["right"]), lm_scoring.numbers(rows["n"])
    left = np.repeat(lm_scoring.unpack(rows["words"]), left)
    names = [f"w{i}" for i in range(300)]
    name = dict(zip(lm_scoring.word_ids(pa.array(names))[0].tolist(), names)) | {lm_scoring.EDGE: ""}
    sent = [((name[a], name[b]), c) for a, b, c in zip(left.tolist(), right.tolist(), n.tolist())]
    assert len(sent) == len(pairs) and dict(sent) == pairs


def test_likelihood_knows_rare_words_and_their_neighbours(spark):
    rnd = random.Random(5)
    # Made-up words for the test, which all have the same ending and occur equally often; each has one follower.
    pairs = [(f"a{i}xyz", f"b{i}xyz") for i in range(3000)]
    texts = [" ".join(word for pair in rnd.sample(pairs, len(pairs)) for word in pair) for _ in range(4)]
    model = lm_scoring.train(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    assert model.n_words == 6001  # with the edge
    new = ["a1xyz b1xyz a2xyz b2xyz", "a1xyz b2xyz a2xyz b1xyz", "a1xyz b1xyz a2xyz q2xyz"]
    rows = lm_scoring.score(spark.createDataFrame(list(enumerate(new)), "i int, text string"), "i", "text", model).collect()
    known, swapped, garbled = (r.log_likelihood for r in sorted(rows))
    assert known > swapped + 5 > garbled + 5


def test_cheapest_labels_equal_a_search_of_all():
    rnd = random.Random(1)
    for _ in range(150):
        n = rnd.randint(1, 8)
        costs = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rnd.uniform(0, 2)) for a in range(n) for b in range(a) if rnd.random() < 0.5]

        def total(labels, costs=costs, edges=edges):
            own = sum(max(c, 0) if not label else max(-c, 0) for c, label in zip(costs, labels))
            return own + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert total(html_text.cheapest_labels(costs, edges)) == pytest.approx(min(map(total, product([False, True], repeat=n))))


# A made-up page for the test, with unclosed tags and one kind of boilerplate after the other.
PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><p>Site name and a slogan that is long enough to look like text.</p></header>
<nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site better for you and for us. Do you agree to that?</p></div>
<article><header><h1>A &amp; B</h1></header><p>First   paragraph<br>of <b>some</b> length.<p>Second&nbsp;one&#33;
<div class="ad"><p>Buy this now, it is the best thing that you will ever have bought, says everyone.</p></div>
<ul><li>point one<li>point two</ul>
<section class="comments"><p>I read this article and have to say that I do not agree with it at all, sorry.</p></section></article>
<aside><p>Related reading that has nothing to do with the article above but is rather long.</p></aside>
<form><p>Your mail address</p><input><button>Send</button></form><footer>&copy; someone</footer></body></html>"""


def test_main_text_of_a_page(spark):
    expected = "A & B\nFirst paragraph of some length.\nSecond one!\npoint one\npoint two"
    pages = spark.createDataFrame([(PAGE,), (None,), ("",), ("<![odd[ x ]]><p",), ("<div>" * 3000 + "deep",)], "html string")
    texts = [r.text for r in pages.select(html_text.extract(F.col("html")).alias("text")).collect()]
    assert texts[:4] == [expected, "", "", ""]


@pytest.mark.parametrize("wrapper", ['form action="/page.aspx"', 'div class="page has-sidebar"'])
def test_main_text_inside_a_wrapper_of_the_whole_page(wrapper):
    start, end = PAGE.index("<header>"), PAGE.index("</body>")
    wrapped = f"{PAGE[:start]}<{wrapper}>{PAGE[start:end]}</{wrapper.split()[0]}>{PAGE[end:]}"
    assert html_text.main_text(wrapped) == html_text.main_text(PAGE) != ""
    plain, wrapped = (page.replace("article>", "div>").replace("First", "First " * 60) for page in (PAGE, wrapped))
    assert html_text.main_text(wrapped) == html_text.main_text(plain) != ""
    # An article that holds little of the page's text, and a teaser that has a better one beside it.
    short = f"<{wrapper}><article><p>A short text, which is all that the page is about.</p></article></{wrapper.split()[0]}>"
    assert html_text.main_text(short + "<footer>" + "Terms of use. " * 50 + "</footer>").startswith("A short text")
    teaser = '<div class="related"><article><p>Another text that you may like to read after this one.</p></article></div>'
    assert html_text.main_text(PAGE.replace("<aside>", teaser + "<aside>")) == html_text.main_text(PAGE)


def test_names_and_formulas_within_an_article():
    words = "and enough further words to tell that this is a paragraph"
    page = f'<article><p>First {words}.</p><p class="social-history">Second {words}.</p><p>So <math><mi>x</mi></math> it is.</p></article>'
    more = "".join(f'<div class="{name}">Not this</div>' for name in ("social-links", "site-footer", "cookie_banner", "widget box"))
    assert html_text.main_text(page + more) == f"First {words}.\nSecond {words}.\nSo x it is."


def test_a_very_long_page_takes_seconds():
    rnd = random.Random(4)
    blocks = [f"<div>{'<a href=x>' * rnd.randrange(2)}Block {i} {'word ' * rnd.randrange(120)}</a></div>" for i in range(40_000)]
    start = time.process_time()
    assert html_text.main_text("".join(blocks))
    assert time.process_time() - start < 30


def test_licenses_by_canonical_text(spark):
    known = license_scan.known_licenses(spark)
    mit = (license_scan.Path(license_scan.__file__).parent / "licenses" / "MIT.txt").read_text()
    own = mit.replace("Copyright (c) <year> <copyright holders>", "Copyright 2020, A. Nobody\n© 2021 B").replace("sublicense", "sub-license")
    rows = [
        (1, own.upper()),
        (2, mit.replace("free of charge", "for a fee")),
        (3, "Some text\n# Released under the MIT licence!\nmore"),
        (4, None),
        (5, ""),
        (6, "This work is licensed under a poem"),
    ]
    found = license_scan.scan(spark.createDataFrame(rows, "i bigint, text string"), "i", "text", known).collect()
    assert {(r.i, r.line, r.license) for r in found if r.i != 2} == {(1, 0, "MIT"), (3, 2, "MIT")}
    assert not [r for r in found if r.i == 2 and r.line == 0]


def test_whole_licenses_with_and_without_title(spark):
    folder = license_scan.Path(license_scan.__file__).parent / "licenses"
    texts = {path.stem: path.read_text() for path in folder.glob("*.txt")}
    rows = [(key, text) for key, text in texts.items()]
    rows += [(key, texts[key].partition("\n\n")[2]) for key in ("MIT", "ISC", "Zlib", "GPL-3.0")]
    rows += [("BSD-3-Clause", "BSD 3-Clause License\n\n" + texts["BSD-3-Clause"]), ("MIT", "The " + texts["MIT"])]
    rows += [("Apache-2.0", texts["Apache-2.0"].partition("   APPENDIX:")[0])]
    docs = spark.createDataFrame([(f"{i} {key}", text) for i, (key, text) in enumerate(rows)], "i string, text string")
    found = license_scan.scan(docs, "i", "text", license_scan.known_licenses(spark)).filter("line = 0").collect()
    assert sorted((r.i, r.license) for r in found) == sorted((f"{i} {key}", key) for i, (key, _) in enumerate(rows))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"} <= set(texts)


def test_only_copyright_statements_are_left_out_of_licenses(spark):
    isc = (license_scan.Path(license_scan.__file__).parent / "licenses" / "ISC.txt").read_text()
    wrapped = isc.replace("above copyright notice", "above\ncopyright notice").replace("<year> <copyright holders>", "2020 A. Nobody")
    rows = [
        (1, wrapped),
        (2, wrapped.replace("copyright notice and this permission notice", "copyright notice and a fee")),
        (3, "text\n© 2020 A. Licensed under the MIT License."),
        (4, "text\nCopyright (c) 2020 A. All rights reserved. This file is licensed under the MIT License."),
    ]
    docs = spark.createDataFrame(rows, "i int, text string")
    found = license_scan.scan(docs, "i", "text", license_scan.known_licenses(spark)).collect()
    assert sorted((r.i, r.line, r.license) for r in found if r.i != 2 and (r.i != 1 or r.line == 0)) == [(1, 0, "ISC"), (3, 2, "MIT"), (4, 2, "MIT")]
    assert not [r for r in found if r.i == 2 and r.line == 0]


def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(product(range(8), repeat=3)))
    keys = packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_packed_ids_make_the_documents_again(spark):
    rnd = random.Random(3)
    texts = ["Hello, World! it's 42 <|endoftext|> Ärger ΣΑΣ İx  y", None, "", "word " * 9000, "á ﬁn 日本語 \x1c z", "An <|ENDOFTEXT|> <|endoftext|>END"]
    texts += [" ".join(rnd.choice(["red", "Green.", "blue's", "(x)"]) for _ in range(rnd.randrange(900))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, place int, Part string")
    pieces = packing.pack(docs, "doc_id", "text", TOKENIZER, partitions=3).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1], dtype="<u4")
        assert b"".join(own.ids) == ids.tobytes(), i
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and set(own.doc_tokens) == {len(ids)}
        assert [zlib.crc32(x) for x in own.ids] == own.ids_crc32.tolist()
    assert set(pieces.doc_id) == set(range(len(texts)))
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        total = int(own.length.sum())
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert total <= 2048 and total & (total - 1) == 0
    assert packing.pack(docs.limit(0), "doc_id", "text", TOKENIZER, partitions=3).count() == 0
