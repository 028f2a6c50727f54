"""Extract the main text of web pages with a style tree per site (after Yi, Liu and Li, 2003).

Pages on the same host share a template, so content they have in common is treated as boilerplate.

1. Each page is parsed once into block elements and their text. Elements with the same path of tags and classes on
   the same host map to one *node*, so grouping by node merges a site's pages into its style tree.
2. A node has high *content* importance if its text is not repeated across many pages, and high *presentation*
   importance if its children vary between pages. Both are based on entropy, normalized by the node's page count.
3. Node statistics are joined back to each page. The subtree that concentrates the important non-link text is kept,
   and any of its subtrees that have low importance or consist mostly of links are pruned.

Ads and reader comments vary as much as articles do, and a site may have only one page. A subtree is therefore also
pruned if its tag, or a whole class, id or role name, identifies it as a menu, ad, comment or similar. A partial match,
as in `side-effects` or `comments-open`, is ignored and the entropy scores decide.

A site's full tree is never materialized on one machine, so the pages may be arbitrarily skewed by host.
"""

import re
from collections import Counter, namedtuple
from collections.abc import Callable
from functools import lru_cache
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from callgauge.sources.folders import list_completed_versions, new_version_path

# HTML tags grouped by layout behavior. All other tags are treated as block containers.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_NO_NODE_TAGS = set(
    "area base body br col embed head hr html link meta param track".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTENT_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
    "tbody": {"thead", "tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {
    tag: group for group in ({"dd", "dt"}, {"td", "th"}, _HEADING_TAGS) for tag in group
}

# Tags, and keywords in classes, ids and roles, that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert anzeige banner breadcrumb breadcrumbs "
    "comentario comentarios comment commentaire commentaires commentlist comments complementary consent contentinfo "
    "cookie cookies copyright disqus foot footer gdpr kommentar kommentare login menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo publicidad publicite related replies reply search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar werbung widget".split()
)
_HEADER_WORDS = {"head", "header", "masthead"}
# Words that only describe an element's structure or position, as in `comment-list` or `left-sidebar`.
_LAYOUT_WORDS = set(
    "area article articles bar block body bottom box button buttons col column container content desktop form global "
    "icons inline inner item items left link links list main media mobile outer page panel post posts primary reader "
    "right secondary section site slot sticky text thread top unit user wrap wrapper".split()
)

# Bit flags derived from an element's markup and stored in `marks`. `_FURNITURE` flags boilerplate.
_FURNITURE, _HEADER, _MAIN, _ARTICLE, _HEADLINE, _IS_PROSE, _UNNAMED = (
    1 << bit for bit in range(7)
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_NON_RENDERED_TAGS_PATTERN = "script|style|title|textarea|noscript|iframe"
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_NON_RENDERED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_FRAGMENT_LINK_PATTERN = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_OUTLINE_SCHEMA = """
    elements array<struct<node: long, parent: int, marks: int, style: long>>,
    blocks array<struct<element: int, text: string, linked: int>>
"""

_Figures = namedtuple("_Figures", "presentation content chars unlinked")

# Statistics for this many nodes take about 50 MB.
_MAX_BROADCAST_NODES = 1_000_000


def _describe_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's signature (its tag plus the words in its class, id and role) and its bit flags."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    # Names such as `has-sidebar` or `tag-sports` vary between pages with the same template and would split the node.
    names = re.sub(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*", "", names)
    names = [
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names.split()
    ]
    words = set().union(*names)

    def matches_keywords(keywords: set[str]) -> bool:
        # Skip headings, whose names reflect their text rather than their role.
        return tag not in _HEADING_TAGS and any(
            name & keywords and name - _LAYOUT_WORDS <= keywords for name in names
        )

    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    marks = {
        _FURNITURE: is_hidden
        or tag in _BOILERPLATE_TAGS
        or matches_keywords(_BOILERPLATE_WORDS),
        _HEADER: tag == "header" or matches_keywords(_HEADER_WORDS),
        _MAIN: tag == "main" or attrs.get("role") == "main",
        _ARTICLE: tag == "article",
        _HEADLINE: tag == "h1",
        _IS_PROSE: tag in _CONTENT_TAGS,
        _UNNAMED: not words or tag in _HEADING_TAGS,
    }
    return " ".join([tag, *sorted(words)]), sum(
        mark for mark, applies in marks.items() if applies
    )


def _parse_html(
    html: str, site: str, describe: Callable[[str, str], tuple[str, int]]
) -> tuple[list[tuple], list[tuple]]:
    """Parse a page into elements (parents first) and text blocks, recovering from malformed markup as browsers do."""
    elements = [[xxh3_64_intdigest(site.encode()) >> 1, 0, 0]]
    child_counts = [{}]
    stack = [("", 0)]
    open_counts = Counter()
    blocks = []
    text_parts = []
    link_chars = 0
    in_link = False
    in_code = False
    skipped_tags = []
    title = ""

    tokens = iter([*_MARKUP_PATTERN.split(html), None, None, "/", "html", ""])
    for text, raw_tag, raw_text, is_end_tag, tag, attributes in zip(*[tokens] * 6):
        if text and not skipped_tags:
            text_parts.append(
                unescape(re.sub(r"(&#0*+[0-9]{8})[0-9]+", r"\1", text))
                if "&" in text
                else text
            )
            link_chars += len(text) * in_link
        if tag is None:
            title = title or (
                " ".join(raw_text.split())
                if raw_tag and raw_tag.lower() == "title"
                else ""
            )
            continue
        tag = tag.lower()
        if tag in _INLINE_TAGS:
            if tag == "a":
                is_heading_anchor = stack[-1][
                    0
                ] in _HEADING_TAGS and _FRAGMENT_LINK_PATTERN.search(attributes)
                in_link = (
                    not is_end_tag
                    and "href" in attributes.lower()
                    and not is_heading_anchor
                )
            elif tag == "code":
                in_code = not is_end_tag
            # Inside code, classes such as `comment` are syntax highlighting and do not indicate boilerplate.
            may_be_boilerplate = (
                attributes
                and tag in ("a", "span", "ins")
                and not (in_code or open_counts["pre"])
            )
            if skipped_tags and tag == skipped_tags[0]:
                skipped_tags = skipped_tags[1:] if is_end_tag else [*skipped_tags, tag]
            elif (
                may_be_boilerplate
                and not skipped_tags
                and describe(tag, attributes)[1] & _FURNITURE
            ):
                skipped_tags = [tag]
            continue

        if text_parts and (block := " ".join("".join(text_parts).split())):
            open_tag, element = stack[-1]
            blocks.append((element, block, min(link_chars, len(block))))
            if open_tag in _HEADING_TAGS and title.startswith(block):
                elements[element][2] |= _HEADLINE
        text_parts, link_chars, skipped_tags = [], 0, []

        if tag in _NO_NODE_TAGS or tag == "svg" and attributes.endswith("/"):
            continue
        if is_end_tag:
            remaining = max(open_counts[tag] - 1, 0)
            while open_counts[tag] > remaining:
                open_counts[stack.pop()[0]] -= 1
            in_link = False
            continue
        while stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            open_counts[stack.pop()[0]] -= 1
        parent, (signature, marks) = stack[-1][1], describe(tag, attributes)
        position = child_counts[parent][signature] = (
            child_counts[parent].get(signature, 0) + 1
        )
        # Unnamed containers are keyed by position. Other siblings with the same signature share a node.
        path_segment = (
            f"{signature} {position}"
            if signature in ("div", "td", "table", "ul")
            else signature
        )
        stack.append((tag, len(elements)))
        open_counts[tag] += 1
        elements.append(
            [
                xxh3_64_intdigest(path_segment.encode(), elements[parent][0]) >> 1,
                parent,
                marks,
            ]
        )
        child_counts.append({})
    styles = (
        xxh3_64_intdigest("/".join(signatures).encode()) >> 1
        for signatures in child_counts
    )
    return [(*element, style) for element, style in zip(elements, styles)], blocks


def _weigh_nodes(outlines: DataFrame) -> DataFrame:
    """Compute the `presentation` and `content` importance (0 to 1) of each `node` in every site's style tree.

    `chars` is the average length per page of the node's own text, and `unlinked` is the same excluding link text.
    """
    page_counts = (
        outlines.select(F.explode(F.array_distinct("elements.node")).alias("node"))
        .groupBy("node")
        .count()
    )
    # Normalize by the maximum entropy for one extra page, since a small page count is weak evidence.
    max_entropy = F.log(F.col("count") + 1)

    uses = F.col("uses")
    style_stats = (
        outlines.select(F.inline("elements"))
        .groupBy("node", "style")
        .agg(F.count("*").alias("uses"))
        .groupBy("node")
        .agg(
            (F.log(F.sum(uses)) - F.sum(uses * F.log(uses)) / F.sum(uses)).alias(
                "style_entropy"
            )
        )
    )

    # A text that occurs n times has entropy log n. Each text is weighted by its non-link length.
    text_stats = (
        outlines.select(F.col("elements.node").alias("nodes"), F.inline("blocks"))
        .groupBy(F.get("nodes", "element").alias("node"), F.xxhash64("text"))
        .agg(
            F.count("*").alias("uses"),
            F.sum(F.length("text")).alias("chars"),
            F.sum("linked").alias("linked"),
        )
        .withColumn("unlinked", F.col("chars") - F.col("linked"))
        .groupBy("node")
        .agg(
            F.sum("chars").alias("chars"),
            F.sum("unlinked").alias("unlinked"),
            F.sum(F.col("unlinked") * F.log(uses)).alias("spread"),
        )
    )
    # Cap the entropy at log(page count), which duplicates within a page could otherwise exceed.
    text_entropy = (
        F.least(F.try_divide("spread", "unlinked"), F.log("count")) / max_entropy
    )
    return (
        page_counts.join(style_stats, "node")
        .join(text_stats, "node", "left")
        .select(
            "node",
            F.least(F.col("style_entropy") / max_entropy, F.lit(1.0)).alias(
                "presentation"
            ),
            F.greatest(1 - text_entropy, F.lit(0.0)).alias("content"),
            *(
                F.coalesce(F.col(name) / F.col("count"), F.lit(0.0)).alias(name)
                for name in ("chars", "unlinked")
            ),
        )
    )


def _classify_elements(
    nodes: list[int],
    parents: list[int],
    marks: list[int],
    node_stats: dict,
    min_importance: float,
) -> list[bool]:
    """Return a boolean mask of the page's elements that belong to the article."""
    n_elements = len(nodes)
    node_counts = Counter(nodes)
    bottom_up = range(n_elements - 1, 0, -1)
    top_down = range(1, n_elements)

    # Use site-wide average lengths, so a short article is still found in the node that usually holds long ones.
    chars = [node_stats[node].chars / node_counts[node] for node in nodes]
    non_link_chars = [node_stats[node].unlinked / node_counts[node] for node in nodes]
    scores = [
        node_stats[node].content * length for node, length in zip(nodes, non_link_chars)
    ]
    node_scores = [score * node_counts[node] for node, score in zip(nodes, scores)]
    raw_scores = scores.copy()
    subtree_marks = marks.copy()
    for element in bottom_up:
        raw_scores[parents[element]] += raw_scores[element]
        subtree_marks[parents[element]] |= subtree_marks[element]

    # Propagate flags to descendants. A form or container that wraps the article is not boilerplate, whatever its name.
    path_marks = marks.copy()
    for element in top_down:
        has_article = subtree_marks[element] & _HEADLINE and (
            subtree_marks[element] & _ARTICLE or 2 * raw_scores[element] > raw_scores[0]
        )
        is_wrapper = subtree_marks[element] & _MAIN or has_article
        path_marks[element] = path_marks[parents[element]] | marks[element] & ~(
            _FURNITURE | _HEADER if is_wrapper else 0
        )
    for element in bottom_up:
        if not path_marks[element] & _FURNITURE:
            scores[parents[element]] += scores[element]
            chars[parents[element]] += chars[element]
            non_link_chars[parents[element]] += non_link_chars[element]

    def content_importance(element: int) -> float:
        return (
            scores[element] / non_link_chars[element]
            if non_link_chars[element]
            else 0.0
        )

    def is_important(element: int, ancestor: int) -> bool:
        """Check that a subtree is important enough relative to an ancestor's content and is not mostly links."""
        composite = (
            content_importance(element)
            + (1 - content_importance(element))
            * node_stats[nodes[element]].presentation
            / 2
        )
        return (
            composite > min_importance * content_importance(ancestor)
            and 2 * non_link_chars[element] >= chars[element]
        )

    candidates = [
        element for element in range(n_elements) if not path_marks[element] & _FURNITURE
    ]
    headline = max(
        (
            element
            for element in candidates
            if marks[element] & _HEADLINE and chars[element]
        ),
        key=lambda element: (
            path_marks[element] & (_ARTICLE | _MAIN),
            not path_marks[element] & _HEADER,
            scores[element],
        ),
        default=None,
    )
    # A heading outside the article that repeats across pages is the site name, not a headline.
    if (
        headline
        and not path_marks[headline] & (_ARTICLE | _MAIN)
        and not is_important(headline, 0)
    ):
        headline = None
    headline_path, element = set(), headline
    while element:
        headline_path.add(element)
        element = parents[element]

    # Root the article at an `<article>` element, or else at the nearest container of its start with most of the text.
    articles = [
        e
        for e in candidates
        if marks[e] & _ARTICLE and (e in headline_path or 3 * scores[e] > scores[0])
    ]
    if articles:
        article_root = max(
            articles, key=lambda element: (element in headline_path, scores[element])
        )
    else:
        article_root = headline or max(
            candidates, key=lambda element: node_scores[element]
        )
        min_score = scores[0] * (0.5 if headline else 0.8)
        while article_root and not marks[article_root] & _MAIN:
            is_unique_container = node_counts[nodes[article_root]] == 1 and not marks[
                article_root
            ] & (_IS_PROSE | _HEADER)
            if is_unique_container and scores[article_root] > max(
                min_score, scores[headline] if headline else 0
            ):
                break
            article_root = parents[article_root]

    keep_mask = [element == article_root for element in range(n_elements)]
    for element in range(article_root + 1, n_elements):
        if keep_mask[parents[element]] and not path_marks[element] & _FURNITURE:
            # Plain paragraphs and headings may legitimately repeat within a site, but a list of links is a menu.
            is_plain = (
                marks[element] & _UNNAMED
                and (marks[element] | marks[parents[element]]) & _IS_PROSE
            )
            is_header = (
                path_marks[element] & marks[element] & _HEADER
                and not path_marks[element] & _ARTICLE
            )
            is_relevant = (
                is_important(element, article_root)
                or 2 * scores[element] > scores[article_root]
            )
            keep_mask[element] = (
                element in headline_path
                or not is_header
                and bool(is_relevant or is_plain and scores[element])
            )
    return keep_mask


def _load_or_build_outlines(pages: DataFrame, outline_dir: str | None) -> DataFrame:
    """Load each page's `elements` and text `blocks` from `outline_dir`, or parse and save them if not cached."""
    spark = pages.sparkSession
    if outline_dir and (
        versions := list_completed_versions(spark, outline_dir, "outlines")
    ):
        return spark.read.parquet(f"{versions[max(versions)]}/outlines")

    @F.arrow_udf(_OUTLINE_SCHEMA)
    def parse_pages(html_column: pa.Array, hosts: pa.Array) -> pa.Array:
        describe = lru_cache(1 << 14)(_describe_element)
        element_type = pa.struct(
            {
                "node": pa.int64(),
                "parent": pa.int32(),
                "marks": pa.int32(),
                "style": pa.int64(),
            }
        )
        block_type = pa.struct(
            {"element": pa.int32(), "text": pa.string(), "linked": pa.int32()}
        )
        outline_type = pa.struct(
            {"elements": pa.list_(element_type), "blocks": pa.list_(block_type)}
        )
        decoded = (
            (value.as_py() or b"").decode("utf-8-sig", "replace")
            for value in html_column.cast(pa.large_binary())
        )
        outlines = (
            _parse_html(html, host or html, describe)
            for html, host in zip(decoded, hosts.to_pylist())
        )
        return pa.concat_arrays(
            [
                pa.array(batch, outline_type)
                for batch in iter(lambda: list(islice(outlines, 64)), [])
            ]
        )

    host = F.lower(
        F.regexp_extract(
            "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
        )
    )
    path = f"{new_version_path(spark, outline_dir)}/outlines"
    parsed = pages.select(
        "page_id",
        "url",
        parse_pages(F.col("html").cast("string"), host).alias("outline"),
    )
    parsed.select("page_id", "url", "outline.*").write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def extract_articles(
    pages: DataFrame, min_importance: float = 0.75, outline_dir: str | None = None
) -> DataFrame:
    """Extract the main text of each page, returning `page_id`, `url` and `text`. Other columns are ignored.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in document order. `<br>` ends a block. A subtree of the article is pruned unless its importance exceeds
    `min_importance` times the content importance of the whole article.

    Parsed pages are cached in `outline_dir`, or written to the shared scratch directory if it is not set. Later calls
    with the same `outline_dir` read the cache instead of `pages`, so use a separate directory for each dataset.

    Null or empty HTML and boilerplate-only pages produce empty text. A page whose `url` has no host is treated as its
    own site. Each input row produces one output row, so duplicate and null ids are safe. Ties between articles go to
    the first. Pages are never truncated by length or depth, and empty input produces an empty result.
    """
    outlines = _load_or_build_outlines(pages, outline_dir)

    # Pages with the same set of nodes share a *layout*, which is the join key for their node statistics.
    nodes = F.sort_array(F.array_distinct("elements.node"))
    layouts = (
        outlines.select(nodes.alias("nodes"))
        .distinct()
        .select(F.xxhash64("nodes").alias("layout"), F.explode("nodes").alias("node"))
        .join(_weigh_nodes(outlines).checkpoint(), "node")
        .groupBy("layout")
        .agg(
            F.collect_list(
                F.struct("node", F.array(*_Figures._fields).alias("values"))
            ).alias("tree")
        )
        .checkpoint()
    )
    if (layouts.agg(F.sum(F.size("tree"))).first()[0] or 0) <= _MAX_BROADCAST_NODES:
        layouts = F.broadcast(layouts)

    @F.arrow_udf("array<boolean>")
    def build_masks(
        nodes: pa.Array,
        parents: pa.Array,
        marks: pa.Array,
        layout_nodes: pa.Array,
        layout_stats: pa.Array,
    ) -> pa.Array:
        masks = []
        for page in zip(nodes, parents, marks, layout_nodes, layout_stats):
            *outline, tree_nodes = (
                column.values.to_numpy().tolist() for column in page[:4]
            )
            rows = (
                page[4]
                .values.flatten()
                .to_numpy()
                .reshape(len(tree_nodes), -1)
                .tolist()
            )
            node_stats = dict(zip(tree_nodes, map(_Figures._make, rows)))
            masks.append(_classify_elements(*outline, node_stats, min_importance))
        return pa.array(masks, pa.list_(pa.bool_()))

    article_blocks = F.filter("blocks", lambda block: F.get("kept", block["element"]))
    return (
        outlines.withColumn("layout", F.xxhash64(nodes))
        .join(layouts, "layout")
        .withColumn(
            "kept",
            build_masks(
                "elements.node",
                "elements.parent",
                "elements.marks",
                "tree.node",
                "tree.values",
            ),
        )
        .select(
            "page_id", "url", F.array_join(article_blocks["text"], "\n").alias("text")
        )
    )


def main_text(
    spark: SparkSession, data_dir: str, outline_dir: str | None = None
) -> DataFrame:
    """Extract each page's article text, removing menus, headers, footers, sidebars, ads and comments."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_articles(pages, outline_dir=outline_dir).withColumn(
        "n_chars", F.length("text").cast("long")
    )
