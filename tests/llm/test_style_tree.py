"""Test main-text extraction on the corpus pages and on synthetic sites with known articles."""

import math
import random
import re
from collections import Counter
from html import unescape

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callgauge.llm import style_tree
from callgauge.llm.style_tree import extract_articles, main_text

PAGES_SCHEMA = "page_id long, url string, html string"

# One template per markup style: semantic tags, descriptive class names, no semantic hints, and a table layout.
TEMPLATES = {
    "tags": """<header><h1>The Daily Site</h1></header><nav>{links}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{advert}</aside>
        <section id="comments"><article><p>{comment}</p></article></section></article></main>
        <footer>{advert}</footer>""",
    "classes": """<form id="page"><div class="cookie-notice">We use cookies.</div><div class="layout has-sidebar">
        <div class="post"><h1>{title}</h1><div class="entry">{body}<div class="adBox">{advert}</div></div></div>
        <div class="sidebar"><p>{advert}</p></div>
        <ol class="comment-list"><li>{comment}<li>{comment}</ol></div></form>""",
    "nothing": """<div><div>{links}</div><div>Welcome to a site that greets all with the same words.</div></div>
        <div><div class="k7"><h1>{title}</h1>{body}<div class="q2">Did you like this? Tell your friends about it.</div>
        <ul>{links}</ul></div><div class="z1"><p>{advert}</p></div></div><div>Imprint and small print.</div>""",
    "table": """<title>{title} | Site</title><table><tr><td>{links}<td><h2>{title}</h2>{body}<td>Buy our things today.
        <tr><td>Last changed long ago.</table>""",
}


def make_site(template_name, n_pages):
    rng = random.Random(template_name)

    def make_words(count):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(count))

    for page_number in range(n_pages):
        title, paragraphs = make_words(5), [
            make_words(40) for _ in range(rng.randint(1, 6))
        ] + ["All rights reserved."]
        html = TEMPLATES[template_name].format(
            title=title,
            body="".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>",
            links="".join(
                f'<li><a href="/{link}">{make_words(2)}</a></li>' for link in range(5)
            ),
            advert=make_words(8),
            comment=make_words(300),
        )
        yield f"https://{template_name}{n_pages}.example/{page_number}", html, "\n".join(
            [title, *paragraphs]
        )


def extract_article_texts(spark, pages):
    pages_df = spark.createDataFrame(
        [(page_id, url, html) for page_id, (url, html, *_) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [row.text for row in extract_articles(pages_df).orderBy("page_id").collect()]


def test_extracts_articles_from_corpus_pages(spark, corpus_dir):
    expected = {}
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        article = (
            re.search("<article>(.*)</article>|$", page["html"] or "", re.DOTALL)[1]
            or ""
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row.page_id: row[1:] for row in main_text(spark, corpus_dir).collect()
    } == expected


@pytest.mark.parametrize("broadcast_nodes", [0, 10_000])
def test_templates_are_learned_per_site(spark, monkeypatch, broadcast_nodes):
    monkeypatch.setattr(style_tree, "_MAX_BROADCAST_NODES", broadcast_nodes)
    sites = [(name, n_pages) for name in TEMPLATES for n_pages in (3, 30)] + [
        ("tags", 1),
        ("classes", 1),
    ]
    pages = [page for site in sites for page in make_site(*site)]
    assert extract_article_texts(spark, pages) == [text for _, _, text in pages]


def test_unlabeled_block_is_removed_only_when_repeated_across_pages(spark):
    pages = list(make_site("nothing", 4))
    single_page_text, multi_page_text = extract_article_texts(
        spark, [("https://elsewhere.example/", pages[0][1]), *pages]
    )[:2]
    assert (
        single_page_text
        == f"{multi_page_text}\nDid you like this? Tell your friends about it."
    )


def test_removes_unlabeled_block_with_rotating_ads(spark):
    articles = [
        f"Title {i}\nThe story of number {i}, which is told on this page alone."
        for i in range(400)
    ]
    layout = "<article><h1>{}</h1><div class=x9>Offer {advert} is cheap today.</div><p>{}</p></article>"
    pages = [
        ("http://a.example/", layout.format(*text.split("\n"), advert=n % 40))
        for n, text in enumerate(articles)
    ]
    assert extract_article_texts(spark, pages) == articles


def test_boilerplate_keyword_in_class_or_id_does_not_remove_content(spark):
    layouts = [
        '<div class="post comments-open"><h2>{0}</h2><p>{1}<p>{2}</div>',
        '<main><h1>{0}</h1><div class="article-body social-enabled"><p>{1}<p>{2}</div></main>',
        '<article><h1>{0}</h1><p>{1}</p><section id="side-effects"><p>{2}</p></section></article>',
        '<article><h1>{0}</h1><h2 id="binary-search">{1}</h2><p>{2}</p></article>',
        '<article><h1>{0}</h1><h2 id="search">{1}</h2><pre><span class="comment">{2}</span></pre></article>',
        '<article><h1>{0}</h1><p>{1}</p><pre><span class="hljs-comment">{2}</span></pre></article>',
        '<article><h1>{0}</h1><h2><a href="#s">{1}</a></h2><p>{2}</p></article>',
        '<article><h1>{0}</h1><p>{1}<p>{2}</p><div class="kommentare">{3}</div><div id="ad-slot-2">{3}</div></article>',
    ]
    pages = []
    for site, layout in enumerate(layouts):
        for page_number in range(31):
            texts = [f"Text {part} of page {page_number}." for part in range(4)]
            pages.append(
                (
                    f"http://site{site}-{page_number // 30}.example/",
                    layout.format(*texts),
                    "\n".join(texts[:3]),
                )
            )
    assert extract_article_texts(spark, pages) == [text for _, _, text in pages]


def test_uses_entropy_scores_without_semantic_markup(spark, monkeypatch):
    def make_blocks(page_number):
        story = [
            f"Line {line} of the story that page {page_number} alone tells."
            for line in range(2 + page_number % 3)
        ]
        return (
            ["A greeting that is the same everywhere. " * 9],
            story,
            [f"Offer {page_number % 4}."],
            ["Tell a friend."],
        )

    def render_html(page_number):
        greeting, story, offer, share_prompt = (
            "".join(f"<p>{text}</p>" for text in block)
            for block in make_blocks(page_number)
        )
        separator = "<section></section>" * (page_number % 5 == 0)
        return f"<div>{greeting}</div><div>{story}<div>{offer}</div>{separator}<div>{share_prompt}</div></div>"

    def entropy(counts):
        return -sum(
            count / sum(counts) * math.log(count / sum(counts)) for count in counts
        )

    def compute_content_score(texts):
        mean_entropy = sum(
            len(text) * entropy([1] * Counter(texts)[text]) for text in texts
        ) / sum(map(len, texts))
        return 1 - mean_entropy / math.log(41)

    pages, stories = zip(
        *(
            (("http://plain.example/", render_html(n)), "\n".join(make_blocks(n)[1]))
            for n in range(40)
        )
    )
    tree_dfs = []
    original_weigh_nodes = style_tree._weigh_nodes
    monkeypatch.setattr(
        style_tree,
        "_weigh_nodes",
        lambda outlines: tree_dfs.append(original_weigh_nodes(outlines)) or tree_dfs[0],
    )
    assert extract_article_texts(spark, pages) == list(stories)

    nodes = tree_dfs[0].collect()
    expected = [
        compute_content_score(
            [text for n in range(40) for text in make_blocks(n)[block]]
        )
        for block in range(4)
    ]
    assert sorted(node.content for node in nodes if node.chars) == pytest.approx(
        sorted(expected)
    )
    presentation_scores = [
        node.presentation for node in nodes if node.presentation > 1e-9
    ]
    assert presentation_scores == pytest.approx([entropy([8, 32]) / math.log(41)])

    uniform_scores = dict.fromkeys(["content", "presentation"], F.lit(1.0))
    monkeypatch.setattr(
        style_tree,
        "_weigh_nodes",
        lambda outlines: original_weigh_nodes(outlines).withColumns(uniform_scores),
    )
    assert not set(extract_article_texts(spark, pages)) & set(stories)


def test_text_repeated_within_a_page_is_not_boilerplate(spark):
    songs = [[f"Song {i}", *[f"Refrain of song {i}."] * 40] for i in range(2)]
    pages = [
        ("http://songs.example/", f"<h1>{title}</h1><p>{'<p>'.join(lines)}")
        for title, *lines in songs
    ]
    assert extract_article_texts(spark, pages) == list(map("\n".join, songs))


def test_keeps_article_when_all_site_pages_are_duplicates(spark):
    pages = [page for name in ("tags", "classes") for page in make_site(name, 1)] * 20
    assert extract_article_texts(spark, pages) == [text for _, _, text in pages]


def test_rerun_reuses_parsed_pages(spark, tmp_path):
    site = list(make_site("tags", 3))
    pages_df = spark.createDataFrame(
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(site)],
        PAGES_SCHEMA,
    )
    unreadable_df = pages_df.withColumn("html", F.raise_error(F.lit("parsed again")))
    for input_df in (pages_df, unreadable_df):
        result_df = extract_articles(input_df, outline_dir=str(tmp_path))
        assert [row.text for row in sorted(result_df.collect())] == [
            text for *_, text in site
        ]
    assert len(list(tmp_path.iterdir())) == 1


def test_edge_case_markup(spark):
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        "<article><p>first</p></article><article><p>other</p></article>": "first",
        "<nav>Home</nav><footer>Imprint</footer>": "",
        "<p>a &amp;lt; b&nbsp;&#x1F600;\n\t c<b>d</b> < e<BR>f<p title='>'>g": "a &lt; b 😀 cd < e\nf\ng",
        "<script>'</p>'</script><!-- <p>no --><p>yes<span hidden>no<span>no</span>no</span>!<style>p{}": "yes!",
        "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div></article>e": "T\na\nb\nc\nd",
        f"<p>&#{'9' * 5000};</p><p>cut <a href=": "�\ncut",
        "<div>" * 20_000 + "deep": "deep",
        "".join(f"<p>line {n}" for n in range(20_000)): "\n".join(
            f"line {n}" for n in range(20_000)
        ),
    }
    assert extract_article_texts(spark, [(None, html) for html in cases]) == list(
        cases.values()
    )


def test_duplicate_rows_column_name_collisions_and_empty_input(spark):
    extra_columns = {name: F.lit("x") for name in ("text", "layout", "blocks", "kept")}
    pages_df = spark.createDataFrame(
        [(None, "nowhere", "<p>a</p>")] * 2, PAGES_SCHEMA
    ).withColumns(extra_columns)
    assert extract_articles(pages_df).collect() == [(None, "nowhere", "a")] * 2
    assert extract_articles(pages_df.limit(0)).collect() == []
