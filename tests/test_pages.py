"""Tests for converting web pages to plain text and Markdown. The inline HTML snippets are synthetic."""

import re
from html.parser import HTMLParser

from callgauge.plans import pages
from tests.support import assert_rows_equal, get_latest_version_dir, read_jsonl


class TextNodeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.nodes = [""]
        self.feed(html)
        self.close()

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.nodes[-1] += data

    def end_node(self, *_):
        self.nodes.append("")

    handle_starttag = handle_endtag = handle_comment = handle_decl = end_node


def get_http_pages(data):
    return [
        page
        for page in data["pages"]
        if (page["url"] or "").startswith(("http://", "https://"))
    ]


def test_page_text_matches_html_parser(spark, data, out):
    expected = [
        (
            page["page_id"],
            page["url"],
            page["html"]
            and "\n".join(
                filter(None, map(str.strip, TextNodeParser(page["html"]).nodes))
            ),
        )
        for page in get_http_pages(data)
    ]
    assert_rows_equal(pages.page_text(spark, data.path, out), expected)
    assert len(
        read_jsonl(get_latest_version_dir(out) / "invalid_addresses.jsonl")
    ) == len(data["pages"]) - len(expected)


def test_markdown_preserves_visible_text_in_order(spark, data):
    markdown_by_page_id = {
        row.page_id: row.markdown
        for row in pages.page_markdown(spark, data.path).collect()
    }
    assert markdown_by_page_id.keys() == {
        page["page_id"] for page in get_http_pages(data)
    }
    for page in get_http_pages(data):
        if "<body>" in (page["html"] or ""):
            visible_text = "".join(
                TextNodeParser(page["html"].partition("<body>")[2]).nodes
            )
            assert re.sub(
                r"\]\([^)]*\)|\W", "", markdown_by_page_id[page["page_id"]]
            ) == re.sub(r"\W", "", visible_text)


def test_converts_html_to_markdown(spark, make_data):
    cases = [
        ("<title>t</title><h2>A &amp; B</h2><p>one\n two</p>", "## A & B\n\none two"),
        (
            '<p>a <b>bold </b><i><a href="/x y">link</a></i></p>',
            "a **bold** *[link](/x%20y)*",
        ),
        (
            "<ul><li>a<ol><li>b<li><p>c</p></ol><li>d</ul>after",
            "- a\n    1. b\n    2. c\n- d\n\nafter",
        ),
        ("<p><b>left open<br></article><footer>end", "**left open**\n\nend"),
        (
            "<pre><code>x =  1\n  y</code></pre><hr><img src=s alt=t>",
            "```\nx =  1\n  y\n```\n\n---\n\n![t](s)",
        ),
        ("<table><tr><th>a<th>b<tr><td>1<td>2</table>", "a | b\n\n1 | 2"),
        ('<script>"</p>"</script><!-- c --><![odd]><h1></h1><b></b>', ""),
        (
            "<ol><li>a<ul><li>b</ul><li>c</ol><OL><LI>d<br> e</OL>",
            "1. a\n    - b\n2. c\n\n1. d  \ne",
        ),
        (
            "<p><code>&lt;b&gt;</code> <a name=x>plain</a> <a href=''>too</a><img src='a'>",
            "`<b>` plain too![](a)",
        ),
        ("<b>" + "long " * 50_000, f"**{' '.join(['long'] * 50_000)}**"),
        (None, None),
    ]
    data = make_data(
        pages=[
            {"page_id": n, "url": "http://x", "html": html}
            for n, (html, _) in enumerate(cases)
        ]
    )
    actual = pages.page_markdown(spark, data.path).orderBy("page_id").collect()
    assert [row.markdown for row in actual] == [markdown for _, markdown in cases]
