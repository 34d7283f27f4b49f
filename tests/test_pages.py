"""Page parsing, article selection and page summaries."""

from __future__ import annotations

from collections import Counter

import brute
import pytest
from conftest import bag, data_dir
from pyspark.sql import functions as F

from lexigraph.operators import pages as ops
from lexigraph.operators.links import extract_links
from lexigraph.plans import page_jobs


def xml_df(spark, records):
    return spark.createDataFrame([("p", x) for x in records], "path string, xml string")


def test_parse_decodes_entities_and_concatenates_revisions(spark):
    records = [
        "<page><title>A &amp; B</title><revision><text>x &lt;y&gt; </text></revision>"
        "<revision><text>z</text></revision></page>",
        "<page><title>E</title><revision><text/></revision></page>",
        "<page><title>N</title><ns>0</ns></page>",
        "<page><title>A<revision><text>x</text></revision></page>",
        "<page><title>B</title><revision><text>x & y</text></revision></page>",
        "<page><title>C</title><revision><text>cut",
    ]
    got = [tuple(r) for r in ops.parse_pages(xml_df(spark, records)).collect()]
    assert got == [
        ("p", "A & B", "x <y> z", False),
        ("p", "E", "", False),
        ("p", "N", "", False),
        ("p", None, None, True),
        ("p", None, None, True),
        ("p", None, None, True),
    ]


def test_text_content_and_record_end(spark):
    page = "<page><title>T</title><revision>{}</revision></page>"
    good = {
        page.format("<text>x</text><text>y</text>"): "xy",
        page.format("<text>a<b>c</b>d &amp; &lt;e&gt;</text>"): "acd & <e>",
        page.format("<text bytes='3'>a<!-- note --><![CDATA[<b>]]></text>"): "a<b>",
        page.format("<text />") + " \n": "",
        page.format("<text>z</text>") + "<!-- end -->": "z",
    }
    bad = [page.format("<text>x</text>") + "more", page.format("") * 2, page.format("") + "<other/>", page.format("") + "</page>"]
    got = ops.parse_pages(xml_df(spark, [*good, *bad])).collect()
    assert [(r.text, r.corrupt) for r in got] == [(t, False) for t in good.values()] + [(None, True)] * len(bad)
    kept, aside = ops.split_bad_records(xml_df(spark, [*good, *bad]))
    assert [r.xml for r in kept.collect()] == list(good) and [r.xml for r in aside.collect()] == bad


def test_markup_in_titles_and_page_ends_that_are_only_characters(spark):
    page = "<page><title>{}</title><revision><text>{}</text></revision></page>"
    good = [
        (page.format("a<b>c</b>d", "x"), "acd", "x"),
        (page.format("a<!-- b -->c &amp; <![CDATA[<d>]]>", "x &lt;"), "ac & <d>", "x <"),
        (page.format("T", "x<!-- </page> -->y"), "T", "xy"),
        (page.format("T", "x<![CDATA[</page><page>]]>y"), "T", "x</page><page>y"),
        (page.format("T", "x<![CDATA[<!-- ]]>y<?note </page>?>"), "T", "x<!-- y"),
        (page.format("T", "x") + "<!-- </page> more -->\n", "T", "x"),
    ]
    bad = [page.format("T", "x<!-- </page> -->") + "more", page.format("T", "x<!-- </page>"), page.format("a<b>c", "x"),
           page.format("T", "<![CDATA[</page>]]>") * 2]
    got = ops.parse_pages(xml_df(spark, [x for x, *_ in good] + bad)).collect()
    assert [(r.title, r.text, r.corrupt) for r in got] == [(t, x, False) for _, t, x in good] + [(None, None, True)] * len(bad)
    kept, aside = ops.split_bad_records(xml_df(spark, [x for x, *_ in good] + bad))
    assert [r.xml for r in kept.collect()] == [x for x, *_ in good] and [r.xml for r in aside.collect()] == bad


def test_records_are_parsed_once(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/page_lines.parquet")
    articles = ops.filter_articles(ops.parse_pages(pages))
    for df in (articles, ops.select_persons(articles), extract_links(articles)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_xml(") == 1, plan


ARTICLE_CASES = [
    ("see #ReDirect here", False, False),
    ("{{Geo-Stub}}", False, False),
    ("{{disambig}}", False, False),
    ("{{Disambiguation}}", False, False),
    ("{{stub}}", True, False),
    ("{{disambiguation|geo}}", True, False),
    ("[[Category:1947 births]]", True, True),
    ("[[Category:1947 Births]]", True, True),
    ("[[Category:1947 births|Doe]]", True, False),
    ("[[Category:1940s births]]", True, False),
    ("[[category:1947 births]]", True, False),
]


@pytest.mark.parametrize("text,article,person", ARTICLE_CASES)
def test_article_and_person_rules(spark, text, article, person):
    df = spark.createDataFrame([("t", text)], "title string, text string")
    row = df.select(ops.is_article().alias("a"), ops.is_person().alias("p")).first()
    assert row.a == article
    if article:
        assert row.p == person


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_parse_matches_strict_parser(spark, scale):
    folder = data_dir("sf0.01") if scale == "sf0.01" else data_dir("odd")
    pages = spark.read.parquet(f"{folder}/page_lines.parquet")
    want = bag((p, *brute.parse(x)) for p, x in pages.collect())
    assert bag(ops.parse_pages(pages).collect()) == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_articles_persons_and_kinds(spark, scale):
    folder = data_dir("sf0.01") if scale == "sf0.01" else data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/page_lines.parquet").collect()]
    arts = brute.articles(rows)
    assert bag(page_jobs.filter_articles(spark, folder).collect()) == bag(arts)
    persons = {t for _, t, x in arts if brute.PERSON.search(x)}
    assert {r.title for r in page_jobs.select_persons(spark, folder).collect()} == persons
    kinds = page_jobs.page_kind_counts(spark, folder).first()
    parsed = [brute.parse(x) for _, x in rows]
    good = [(t, x) for t, x, bad in parsed if not bad]
    assert kinds.n_records == len(rows)
    assert kinds.n_corrupt == len(rows) - len(good)
    assert kinds.n_redirect == sum("#redirect" in x.lower() for _, x in good)
    assert kinds.n_articles == len(arts)
    assert kinds.n_persons == sum(1 for _, _, x in arts if brute.PERSON.search(x))


def test_duplicate_titles_and_quarantine(spark):
    folder = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/page_lines.parquet").collect()]
    parsed = [brute.parse(x) for _, x in rows]
    by_title: dict[str, list[str]] = {}
    for t, x, bad in parsed:
        if not bad:
            by_title.setdefault(t, []).append(x)
    want = {(t, len(xs), len(set(xs))) for t, xs in by_title.items() if len(xs) >= 2}
    assert {tuple(r) for r in page_jobs.duplicate_page_titles(spark, folder).collect()} == want
    bad = page_jobs.quarantine_bad_page_records(spark, folder).collect()
    assert Counter((r.path, r.xml) for r in bad) == Counter(
        (p, x) for (p, x), (_, _, b) in zip(rows, parsed) if b
    )
    assert all(r.reason for r in bad)


def test_quarantine_hands_good_records_on(spark, tmp_path):
    pages = spark.read.parquet(f"{data_dir('odd')}/page_lines.parquet")
    good, bad = page_jobs.run_quarantine(pages, str(tmp_path))
    assert good.columns == pages.columns and bad.count() > 0
    assert bag(good.collect()) + bag(bad.select(*pages.columns).collect()) == bag(pages.collect())


def test_wiki_article_job_totals(spark):
    folder = data_dir("sf0.01")
    job = page_jobs.wiki_article_job(spark, folder).first()
    freq = page_jobs.article_word_frequencies(spark, folder)
    totals = freq.agg(F.sum("n").alias("n"), F.count("*").alias("u")).first()
    assert job.n_articles == page_jobs.filter_articles(spark, folder).count()
    assert (job.n_words, job.n_unique) == (totals.n, totals.u)


def test_article_tsv_round_trip(spark):
    folder = data_dir("sf0.01")
    arts = page_jobs.filter_articles(spark, folder).select(
        "title", F.translate("text", "\r\n", "  ").alias("text")
    )
    assert bag(page_jobs.read_article_tsv(spark, folder).collect()) == bag(arts.collect())


def test_article_count_and_word_stats(spark):
    folder = data_dir("sf0.01")
    parsed = page_jobs.parsed_pages(spark, folder)
    arts = ops.filter_articles(parsed)
    assert ops.count_articles(parsed).first().n_articles == arts.count()
    stats = ops.article_word_stats(arts).first()
    job = page_jobs.wiki_article_job(spark, folder).first()
    assert (stats.n_words, stats.n_unique) == (job.n_words, job.n_unique)
