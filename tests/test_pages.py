import re

import pytest

from pricelake.functions import html as H
from pricelake.plans import collection, raw_layer

from .conftest import duck

# Pages below are made up for the tests.
CARD = '<div class="product-card" data-nm-id="{i}"><a><span class="goods-name"> Item {i} </span></a>' \
       '<div><ins class="price__lower-price">1 2{i}9 ₽</ins></div><p class="rating">4.5</div>'


def test_cards_first_five_of_seven():
    page = "<html><body>" + "".join(CARD.format(i=i) for i in range(7)) + "</body></html>"
    got = H.extract(page, H.PRODUCT_CARDS)
    assert [g[0] for g in got] == [0, 1, 2, 3, 4]
    assert got[2] == (2, "2", "Item 2", 1229.0)


def test_card_fallbacks():
    assert H.extract('<div data-nm-id="7"><ins>1 200 ₽</ins></div>', H.PRODUCT_CARDS) == [(0, "7", "WB product 7", 1200.0)]
    assert H.extract('<div data-nm-id="8"><span class="product-card__name"></span><ins>нет в наличии</ins></div>',
                     H.PRODUCT_CARDS) == [(0, "8", "", 0.0)]
    assert H.extract('<div data-nm-id="9"><b class="goods-name">A &amp; <i>B</i></b></div>', H.PRODUCT_CARDS) \
        == [(0, "9", "A &B", 0.0)]


def test_comments_part_text():
    name = "Foo <!-- c --> Bar"
    assert H.extract(f'<div data-nm-id="9"><b class="goods-name">{name}</b></div>', H.PRODUCT_CARDS)[0][2] == "FooBar"
    assert H.extract(f'<div data-widget="searchResultsV2"><a>{name}</a></div>', H.RESULT_TILES)[0][2] == "FooBar"
    assert H.extract(f"<article><h3>{name}</h3></article>", H.ARTICLES)[0][2] == "FooBar"
    assert H.extract(f'<a href="/product/1">{name}</a>', H.PRODUCT_LINKS)[0][2] == "Foo Bar"


def test_truncated_page_is_read_as_far_as_it_goes():
    page = CARD.format(i=1) + '<div data-nm-id="2"><span class="goods-name">Cut'
    assert H.extract(page, H.PRODUCT_CARDS) == [(0, "1", "Item 1", 1219.0), (1, "2", "Cut", 0.0)]


def test_articles_and_titles():
    assert H.extract("<article><h3>Red <b>Mug</b></h3></article>", H.ARTICLES) == [(0, "ym-0", "RedMug", 0.0)]
    page = '<article><p>x</p></article><article><span data-auto="snippet-title"> T </span></article>'
    assert H.extract(page, H.ARTICLES) == [(0, "ym-0", "YM product 0", 0.0), (1, "ym-1", "T", 0.0)]


def test_tiles_only_inside_results_widget():
    page = ('<a href="/x">outside</a><section data-widget="searchResultsV2"><div><a href="/1"><img></a>'
            '<a href="/1">  Phone  X </a></div></section><a>after</a>')
    assert H.extract(page, H.RESULT_TILES) == [(0, "oz-0", "Ozon product 0", 0.0), (1, "oz-1", "Phone  X", 0.0)]


def test_links_rendered_text_and_limit():
    page = "".join(f'<a href="https://s/product/{i}/">\n  Name {i}\n  <small>1 ₽</small></a>' for i in range(4))
    got = H.extract(page, H.PRODUCT_LINKS, limit=3)
    assert got == [(i, f"oz-sel-{i}", f"Name {i} 1 ₽", 0.0) for i in range(3)]


def test_no_cards_page():
    assert H.extract("<html><body><h1>503 Service Unavailable</h1></body></html>", H.PRODUCT_CARDS) == []
    assert H.extract(None, H.ARTICLES) == []


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_card_counts_on_stored_pages(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {}
    for r in collection.html_product_cards(spark, data_dir).collect():
        got[r.page_id] = got.get(r.page_id, 0) + 1
    for pid, html in duck(data_dir).execute(
            "SELECT page_id, html FROM market_pages WHERE source = 'polka' AND fetch_mode = 'http'").fetchall():
        assert got.get(pid, 0) == min(5, len(re.findall(r"<[a-z]+[^>]*\sdata-nm-id=", html))), pid


def test_page_extraction_union(spark, sf01):
    every = collection.page_offer_extraction(spark, sf01)
    assert every.count() == every.select("page_id", "idx").distinct().count()
    parts = sum(f(spark, sf01).count() for f in (collection.html_product_cards, collection.html_result_tiles,
                                                 collection.html_articles, collection.html_product_links))
    assert every.count() == parts
    union = collection.union_sources(spark, sf01)
    assert union.count() == parts + raw_layer.csv_offers(spark, sf01).count()


def test_parser_ships_to_workers_without_install(tmp_path):
    # A fresh process started outside the repository: the workers cannot
    # import the package, so the parsing code must travel with the tasks.
    import subprocess
    import sys
    from pathlib import Path

    repo = str(Path(__file__).resolve().parents[1])
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "from pricelake.sources import pages\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "df = spark.createDataFrame([(1, 'rynok', 'http', '<article><h3>A</h3></article>')],"
        " 'page_id long, source string, fetch_mode string, html string')\n"
        "print('ROWS', pages.extract_offers(df).count())\n"
    ) % repo
    env = {k: v for k, v in __import__("os").environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=300)
    assert "ROWS 1" in out.stdout, out.stderr[-2000:]


def test_entities_comments_scripts_and_void_tags():
    # Made-up card markup exercising the text rules.
    page = ('<div data-nm-id="1"><!-- promo --><span class="goods-name"> A&nbsp;B &#1041; </span>'
            '<script>var t = "<ins>9</ins>";</script><ins>1&thinsp;200 ₽</ins></div>')
    assert H.extract(page, H.PRODUCT_CARDS) == [(0, "1", "A\xa0B Б", 1200.0)]
    assert H.extract('<article><h3>Red<br>Mug<img src="x"></h3></article>', H.ARTICLES) == [(0, "ym-0", "RedMug", 0.0)]


def test_nested_cards_each_count():
    page = '<div data-nm-id="1"><div data-nm-id="2"><ins>5</ins></div></div><div data-nm-id="3"></div>'
    assert H.extract(page, H.PRODUCT_CARDS) == [
        (0, "1", "WB product 1", 5.0), (1, "2", "WB product 2", 5.0), (2, "3", "WB product 3", 0.0)]


def test_stray_end_tags_are_ignored():
    page = '</span></div><article></b><h3>T</h3></p></article>'
    assert H.extract(page, H.ARTICLES) == [(0, "ym-0", "T", 0.0)]
