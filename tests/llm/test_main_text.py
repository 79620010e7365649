"""Test main-text extraction and block classification on hand-written HTML pages."""

import pytest

from idlewatch.llm.main_text import extract_main_text
from tests.helpers import physical_plan, collect_tuples
from tests.llm.corpora import prose, table

PAGE_SCHEMA = "page_id long, url string, html string"
LONG = prose(1, 80)
OTHER = prose(2, 80)
MEDIUM = f"the cat and {prose(3, 20)}"
NAV_LINKS = "<div><a href=/>Home</a> <a href=/x>News</a></div>"
SPAM_KEYWORDS = "cheap pills casino " * 8
CASES = {
    "short blocks between good ones stay": (
        f"{NAV_LINKS}<p>{LONG}<p>Yes.<p>No.<p>{OTHER}{NAV_LINKS}",
        f"{LONG}\nYes.\nNo.\n{OTHER}",
    ),
    "short blocks beside bad ones go": (
        f"{NAV_LINKS}<p>Sign in<p>{LONG}<p>Top{NAV_LINKS}Bye",
        LONG,
    ),
    "short blocks side with the good ones in their container": (
        f"<div>Sign in</div><div><p>Hello.<p>{LONG}<ul><li>Yes.</ul><p>© 2020</div><div>Bye</div>",
        f"Hello.\n{LONG}\nYes.",
    ),
    "an article in an article is a comment": (
        f"<article><article><p>{LONG}<article><p>{OTHER}</article></article></article>",
        LONG,
    ),
    "a nearly good block carries the good side on": (
        f"{NAV_LINKS}<p>Out<p>{MEDIUM}<p>In<p>{LONG}<p>In<p>{MEDIUM}<p>Out{NAV_LINKS}",
        f"{MEDIUM}\nIn\n{LONG}\nIn\n{MEDIUM}",
    ),
    "a nearly good block among bad ones goes": (
        f"<p>{LONG}{NAV_LINKS}<p>{MEDIUM}{NAV_LINKS}",
        LONG,
    ),
    "a nearly good block may be all there is": (
        f"{NAV_LINKS}<p>{MEDIUM}{NAV_LINKS}",
        MEDIUM,
    ),
    "a heading belongs to what follows": (
        f"<h2>Top</h2><p>{LONG}<h2>More</h2>",
        f"Top\n{LONG}",
    ),
    "text without stop words goes": (f"<p>{SPAM_KEYWORDS}<p>{LONG}", LONG),
    "markup names the boilerplate": (
        f"<header>{OTHER}</header><div class='cookie-notice'>{OTHER}</div><p>{LONG}</p>"
        f"<form><p>{OTHER}</form><aside>{OTHER}</aside><div hidden>{OTHER}</div>"
        f"<section id=comments><article>{OTHER}</article></section>",
        LONG,
    ),
    "a marked article keeps its odd blocks": (
        f"<form><p>{OTHER}<div class=has-sidebar><article><h1><a href=/>Title</a></h1><p>{SPAM_KEYWORDS}"
        "<div class=ad>Buy</div><p>The <span class=ad>Buy</span>end.</article></div></form>",
        f"Title\n{SPAM_KEYWORDS.strip()}\nThe end.",
    ),
    "names of states and contents do not make boilerplate": (
        f"<div class=page-with-sidebar><article class='post comments-open'><p>{LONG}"
        f"<div class='share share-open'>{OTHER}</div><div class=promo-with-image>{OTHER}</div>",
        LONG,
    ),
    "an endless class name": (f"<article class={'a-' * 200_000}><p>{LONG}", LONG),
    "link lists in an article go": (
        f"<main><p>{LONG}{NAV_LINKS}<p>See also{NAV_LINKS}</main>",
        LONG,
    ),
    "references, breaks and scripts": (
        "<title>x</title><article><p>a&amp;b &lt;i&gt;&#233;\n\t c<b>d</b><br>e<br> <br>f"
        "<script>var t='</p>';</script><!-- <p>no --><style>p{}</style>g",
        "a&b <i>é cd e\nfg",
    ),
    "broken markup": (f"</div><![if x]><![?]><p><b>{LONG}</i></span><p", LONG),
    "deep and long": (
        "<div>" * 20_000 + f"<p>{LONG}<p>Hm." * 3000 + f"<p>{LONG}",
        f"{LONG}\nHm.\n" * 3000 + LONG,
    ),
    "an endless reference": (f"<article>a&#{'9' * 5000};b", "a\ufffdb"),
    "null": (None, ""),
    "empty": ("", ""),
    "only a menu": (NAV_LINKS, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = table(
        spark, [(None, name, html) for name, (html, _) in CASES.items()], PAGE_SCHEMA
    )
    return dict(collect_tuples(extract_main_text(pages), "url", "text"))


@pytest.mark.parametrize("name", CASES)
def test_main_text(extracted, name):
    assert extracted[name] == CASES[name][1]


def test_preserves_duplicate_rows_and_declared_language(spark):
    pages = table(spark, [(1, None, f"<html lang=pt-BR><p>{LONG}")] * 2, PAGE_SCHEMA)
    assert collect_tuples(extract_main_text(pages)) == [(1, None, LONG, "pt-BR")] * 2


def test_declared_language_falls_back_to_meta_tags(spark):
    expected = {
        "<meta charset=utf-8><meta http-equiv=Content-Language content=de>": "de",
        "<html lang=''><meta property=og:locale content=es_CL>": "es_CL",
        "<meta name=language><meta name=language content=fr><meta name=language content=de>": "fr",
        "<meta name=language content=fr><html lang=en>": "en",
        "<meta name content=en><meta name=description content=de>": None,
    }
    pages = table(spark, [(None, html, html) for html in expected], PAGE_SCHEMA)
    assert (
        dict(collect_tuples(extract_main_text(pages), "url", "declared_language"))
        == expected
    )


def test_replaces_invalid_utf8_bytes(spark):
    pages = table(
        spark, [(1, None, b"<main>a\xffb")], "page_id long, url string, html binary"
    )
    assert collect_tuples(extract_main_text(pages), "text") == [("a\ufffdb",)]


def test_plan_has_no_shuffle(spark, small_data):
    pages = spark.read.parquet(f"{small_data}/pages.parquet")
    assert "Exchange" not in physical_plan(extract_main_text(pages))


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).count() == 0
