"""Secrets, web pages and addresses. All credentials and pages here are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from creditlab.llm import main_text, secrets, url_filter
from rows import documents, odd_texts, sentence

HEX = "0123456789abcdef0123"
SECRETS = {
    f'Token = "{HEX}" end': [("assign", 0, 29), ("hex", 9, 29)],
    "password=secret: abcdefghijklmnop": [],
    "api_key: 'Ab1+/_.=-Ab1'": [("assign", 0, 22)],
    "see AKIAABCDEFGHIJKLMN now": [("access", 4, 22)],
    "AKIASHORT and \u212aEY": [],
    f"{HEX} {HEX}": [("hex", 0, 20), ("hex", 21, 41)],
}


def test_known_forms_and_odd_texts(spark):
    texts = [*SECRETS, *odd_texts(), *(sentence(random.Random(i), 200) for i in range(20))]
    found = {row.doc_id: [tuple(span) for span in row.spans] for row in secrets.find_secrets(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, wanted in enumerate(SECRETS.values()):
        assert [span for span in found[i] if span[0] != "random"] == wanted


def test_models_tell_new_random_strings_from_words(spark, small_dir, medium_dir):
    ratios = secrets.train(spark.read.parquet(f"{small_dir}/documents.parquet"))
    new = secrets.random_strings(500, 2)
    assert sum(secrets.is_random(each, ratios) for each in new) > 0.95 * len(new)
    texts = [row.text or "" for row in spark.read.parquet(f"{medium_dir}/documents.parquet").select("text").collect()]
    words = {word for text in texts for word in secrets.CANDIDATE.findall(text) if not secrets.known_spans(word)}
    assert words and sum(secrets.is_random(each, ratios) for each in words) <= 0.02 * len(words)


def test_words_of_all_documents_train_the_model(spark):
    texts = [sentence(random.Random(i), 5) for i in range(3_000)]
    words = [word for text in texts for word in secrets.WORD.findall(text)]
    generated = secrets.pair_counts(secrets.random_strings(secrets.RANDOM_STRINGS, 1))
    assert secrets.train(documents(spark, texts)) == secrets.log_ratios(generated, secrets.pair_counts(words))


def test_random_strings_beside_known_forms_are_found(spark, small_dir):
    ratios = secrets.train(spark.read.parquet(f"{small_dir}/documents.parquet"))
    number, rest = "1234567890123456789", "Zq7RkX2vTb9LmW4sYp8JhN3cGd6FxV5uKe1QzA0t"  # made up for this test
    assert secrets.all_spans(f"see {number}-{rest} now", ratios) == [(4, 2, 23), (23, 3, 64)]
    assert secrets.all_spans(f"see {rest}/{number}/{rest} now", ratios) == [(4, 3, 45), (45, 2, 64), (64, 3, 105)]
    assert secrets.all_spans(f"see {number}-ordinary-words-follow now", ratios) == [(4, 2, 23)]


def test_masked_texts_hold_no_secret(spark):
    docs = documents(spark, [*SECRETS, *odd_texts()])
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert not any(HEX in (row.text or "") for row in masked.collect())


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy this fine thing today.</div><article><h1>Head &amp; line</h1>
<p><b>First   words of a text that is long enough to count.<br><p>Short.<p>More words &eacute; here,
over two lines.<div class="comments"><p>A reader writes this.</div></article><aside>Other news</aside><footer>&copy; us</footer>"""
LONG = "A sentence that is long enough to count as content of the page."


@pytest.mark.parametrize("html, text", [
    (PAGE, "Head & line\nFirst words of a text that is long enough to count.\nShort.\nMore words é here, over two lines."),
    ("", ""), ("<article></article>", ""), ("just text", "just text"), ("<nav>menu</nav>", ""),
    ("<div><p>" + "word " * 40 + "<p>Brief.<p>" + "word " * 40 + "</div><form>Name</form>", " ".join(["word"] * 40) + "\nBrief.\n" + " ".join(["word"] * 40)),
    (f"<nav>menu</nav><main><h1>Title</h1><p>Lead</p><article><p>{LONG}</article></main>", f"Title\nLead\n{LONG}"),
    (f"<article><p>{LONG}</article><article><p>Then {LONG}</article><article class=related><p>{LONG}</article>", f"{LONG}\nThen {LONG}"),
    (f"<p>{LONG}<p>{LONG}<article><p>{LONG}</article><p>{LONG}", "\n".join([LONG] * 4)),
    # Names that describe the page, and elements that wrap it, hide nothing.
    (f"<body class='no-sidebar'><div class='with-sidebar comments-open'><p>{LONG}</div><div class=site-footer>us</div>", LONG),
    (f"<div class=sidebar><article><p>{LONG}</article></div>", LONG),
    (f"<form id=page><nav>menu</nav><div><p>{LONG}<p>{LONG}</div><input></form>", f"{LONG}\n{LONG}"),
    (f"<form><main><p>{LONG}</main><p>Name</form>", LONG),
    (f"<article><p>{LONG}</article><aside><article><p>{LONG} {LONG}</article></aside>", LONG),
    (f"<div><p>{LONG}<p>{LONG}</div><aside><article><p>Another story.</article></aside>", f"{LONG}\n{LONG}"),
    (f"<![foo[bar]]><p>{LONG}<![if IE]><p>{LONG}", f"{LONG}\n{LONG}"), ("<![foo", ""), (f"<p>{LONG}<![CDATA[x", LONG),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("html", ["<b>" * 100_000 + "</i>" * 100_000, "<b>" * 50_000 + "<p></p>" * 50_000, "<div>" * 100_000 + "</div></p>" * 100_000])
def test_unmatched_tags_take_little_time(html):
    started = time.monotonic()
    assert main_text.main_text(f"<p>{LONG}</p>{html}") == LONG
    assert time.monotonic() - started < 10


def test_pages_with_null_html_have_an_empty_text(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, PAGE, "y"), (2, PAGE, "y")], "page_id bigint, html string, text string")
    found = main_text.extract_main_text(pages).collect()
    assert sorted(len(row.text) > 0 for row in found) == [False, True, True]
    assert main_text.extract_main_text(pages.where("false")).count() == 0


RULES = [("com/", "allow"), ("a.com/en/", "block"), ("www.a.com/en/", "allow")]
URLS = {
    "https://B.A.com/en/1?x#y": ("b.a.com", "/en/1", "a.com/en/", "block"),
    "http://www.a.com/en/": ("www.a.com", "/en/", "www.a.com/en/", "allow"),
    "http://xa.com/en/": ("xa.com", "/en/", "com/", "allow"),
    "http://a.com": ("a.com", "", None, None),
    "a.com/en/": ("", "", None, None),
    "x://h#/p://q/": ("h", "", None, None),
    "": ("", "", None, None),
}


def test_rules_and_parts_of_addresses(spark):
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate([*URLS, None])], "page_id bigint, url string, host string")
    found = {row.page_id: row for row in url_filter.judge_urls(pages, RULES, url_filter.labelled_urls(spark)).collect()}
    for i, (host, path, rule, verdict) in enumerate([*URLS.values(), ("", "", None, None)]):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == (verdict or ("block" if found[i].block_chance > 0.5 else "allow"))


def test_model_on_new_addresses(spark):
    urls = ["http://mega-casino.example.org/en/9", "https://casino-poker.example.net/win", "http://county-library.example.net/en/77", "https://blog.history.example.org/de/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_filter.judge_urls(pages, [], url_filter.labelled_urls(spark)).orderBy("page_id").collect()
    assert [row.verdict for row in found] == ["block", "block", "allow", "allow"]


# Labelled addresses that the model never saw, made up for this test on reserved domains.
NEW_UNWANTED = """
http://casino-jackpot.example.org/en/44 https://win-slots.example.com/free-spins http://poker-odds.example.net/bonus
https://cheap-viagra.example.com/buy-pills http://adult-videos.example.org/xxx https://live-cams.example.net/sex
http://crack-download.example.com/keygen https://fast-payday.example.org/loans http://cialis-pharmacy.example.net/cheap
https://betting-win.example.com/casino
""".split()
NEW_WANTED = """
http://library.example.com/en/771 https://blog.gardener.example.org/fr/12 http://science-news.example.net/research/88
https://history.museum.example.org/en/collection http://recipes-diary.example.org/es/soup https://docs.forum.example.com/guide
http://weather-news.example.net/de/forecast/3 https://university-journal.example.com/en/article/5
http://school-library.example.net/fr/lessons https://encyclopedia.example.org/de/bridge
""".split()


def test_model_on_labelled_addresses_it_was_not_trained_on(spark):
    labelled = {url: verdict for urls, verdict in ((NEW_UNWANTED, "block"), (NEW_WANTED, "allow")) for url in urls}
    assert not {*labelled} & {*url_filter.UNWANTED, *url_filter.WANTED}
    pages = spark.createDataFrame(list(enumerate(labelled)), "page_id bigint, url string")
    found = {row.page_id: row.verdict for row in url_filter.judge_urls(pages, [], url_filter.labelled_urls(spark)).collect()}
    assert sum(found[i] == verdict for i, verdict in enumerate(labelled.values())) >= 18
