"""Jobs that convert the web pages fetched by search agents into the plain text or Markdown those agents read."""

from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.sources.folders import new_version_path
from callgauge.sources.schemas import PAGES

HTTP_URL_PATTERN = "^https?://"

# Markup that separates text nodes: comments, entire script and style elements, tags, and declarations.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = "|".join(
    (
        r"<!--.*?(?:-->|\z)",
        rf"<(script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*>|\z)",
        rf"</?[a-z]{_ATTRIBUTES}(?:>|\z)",
        r"<[!?/][^>]*+>",
    )
)

# HTML elements handled by the Markdown conversion. Emphasis markers are ordered from innermost to outermost.
_HIDDEN_TAGS = "script|style|title|template|noscript"
_BLOCK_TAGS = "p|div|article|section|header|footer|nav|main|aside|blockquote|table|tr|h[1-6]|ul|ol|li|pre|hr"
_EMPHASIS_MARKERS = {"i|em": "*", "b|strong": "**"}


def _unescape_html(array_col: str) -> Column:
    """Decode the HTML character references in each string of an array column.

    Spark has no built-in decoder for them, so a Python UDF is used, but only for strings containing an ampersand.
    """

    @F.arrow_udf("array<string>")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(map(unescape, texts or ())) for texts in batch.to_pylist()],
            pa.list_(pa.string()),
        )

    indexed = F.transform(
        array_col,
        lambda text, index: F.struct(index.alias("place"), text.alias("text")),
    )
    escaped = F.filter(indexed, lambda item: item["text"].contains("&"))
    plain = F.filter(indexed, lambda item: ~item["text"].contains("&"))
    decoded = F.zip_with(
        escaped,
        decode(escaped["text"]),
        lambda item, text: item.withField("text", text),
    )
    return F.sort_array(F.concat(plain, decoded))["text"]


def page_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each page's text nodes, one per line, excluding scripts, styles and comments.

    Pages without an HTTP(S) URL are reported in `invalid_addresses`.
    """
    pages = spark.read.schema(PAGES).parquet(f"{data_dir}/pages.parquet")

    has_http_url = F.col("url").rlike(HTTP_URL_PATTERN)
    invalid_pages = pages.filter(F.col("url").isNull() | ~has_http_url).select(
        "page_id", "url"
    )
    invalid_pages.write.json(
        f"{new_version_path(spark, out_dir)}/invalid_addresses.jsonl"
    )

    # Repartition only when there are fewer partitions than cores, so larger tables avoid a shuffle.
    if pages.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        pages = pages.repartition(spark.sparkContext.defaultParallelism, "page_id")
    whitespace = r"[\s\x1c-\x1f]"
    trimmed = F.transform(
        "nodes",
        lambda node: F.regexp_replace(
            node, rf"(?U)\A{whitespace}++|(?<!{whitespace}){whitespace}++\z", ""
        ),
    )
    return (
        pages.filter(has_http_url)
        .withColumn("nodes", F.array_remove(F.split("html", f"(?is){_MARKUP}"), ""))
        .withColumn("nodes", _unescape_html("nodes"))
        .select(
            "page_id",
            "url",
            F.array_join(F.array_remove(trimmed, ""), "\n").alias("text"),
        )
    )


def _start_tag_pattern(names: str) -> str:
    """Return a regex that matches a start tag with any of the pipe-separated `names`."""
    return rf"<(?:{names})(?=[\s/>]){_ATTRIBUTES}>"


def _attribute_pattern(name: str) -> str:
    """Return a regex lookahead, placed after a tag name, that captures the non-empty value of attribute `name`."""
    return rf"""(?=[^>]*?\s{name}\s*=\s*["']?+((?<=")[^"]++|(?<=')[^']++|(?<!["'])[^\s>]++))"""


def _convert_inline_to_markdown(html: Column) -> Column:
    """Convert a block's images, links, emphasis and line breaks to Markdown. Unclosed elements end with the block."""

    def content_pattern(names: str) -> str:
        # Capture leading and trailing spaces separately so they stay outside the Markdown markers.
        word = rf"(?:[^< ]++|<(?!/(?:{names})\s*>))++"
        return rf"( *+)({word}(?: ++{word})*+)( *+)(?:</(?:{names})\s*>|\z)"

    rules = [
        (r"[ \t\r\n\f]+", " "),
        (
            rf"<img{_attribute_pattern('src')}(?:{_attribute_pattern('alt')}|){_ATTRIBUTES}>",
            "![$2]($1)",
        ),
        (_start_tag_pattern("code") + content_pattern("code"), "$1`$2`$3"),
        (
            rf"<a(?=\s){_attribute_pattern('href')}{_ATTRIBUTES}>{content_pattern('a')}",
            "$2[$3]($1)$4",
        ),
        (r"(\]\(|\G(?!\A))([^ )]*+) (?=[^()]*+\))", "$1$2%20"),
        (rf"(?: ?{_start_tag_pattern('br')})++ ?(?=(?:</[^>]*+> ?)*+\z)", ""),
        *(
            (
                _start_tag_pattern(names) + content_pattern(names),
                f"$1{marker}$2{marker}$3",
            )
            for names, marker in _EMPHASIS_MARKERS.items()
        ),
        (rf"\A ?{_start_tag_pattern('td|th')}", ""),
        (rf" ?{_start_tag_pattern('td|th')} ?", " | "),
        (rf" ?{_start_tag_pattern('br')} ?", "  \n"),
        (_MARKUP, ""),
    ]
    for pattern, replacement in rules:
        html = F.regexp_replace(html, f"(?is){pattern}", replacement)
    return F.btrim(html, F.lit(" \n"))


def page_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert pages with an HTTP(S) URL to Markdown, preserving headings, lists, emphasis and links.

    Each page is split into fragments at its block tags. Window functions compute the state that depends on earlier
    fragments: list nesting depth, item numbers, and any pending bullet or heading marker not yet attached to text.
    """
    pages = (
        spark.read.schema(PAGES)
        .parquet(f"{data_dir}/pages.parquet")
        .filter(F.col("url").rlike(HTTP_URL_PATTERN))
    )

    hidden_pattern = rf"(?is)<!--.*?(?:-->|\z)|<({_HIDDEN_TAGS})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*>|\z)"
    block_tag_pattern = rf"<(/?(?:{_BLOCK_TAGS}))(?=[\s/>]){_ATTRIBUTES}>"
    tag = F.col("tag")
    inner_html = F.regexp_replace("piece", rf"(?i)\A{block_tag_pattern}", "")
    preformatted_text = F.nullif(
        F.btrim(F.regexp_replace(inner_html, f"(?is){_MARKUP}", ""), F.lit("\n")),
        F.lit(""),
    )
    text = (
        F.when(
            tag == "pre", F.concat(F.lit("```\n"), preformatted_text, F.lit("\n```"))
        )
        .when(tag == "hr", F.btrim(F.concat(F.lit("---\n\n"), "inline"), F.lit("\n")))
        .when(F.col("inline") != "", F.col("inline"))
    )
    split_html = F.split(
        F.regexp_replace("html", hidden_pattern, ""), f"(?i)(?={block_tag_pattern})"
    )
    fragments = (
        pages.repartition("page_id")
        .select(
            "page_id", "url", F.posexplode_outer(split_html).alias("place", "piece")
        )
        .withColumn(
            "tag", F.lower(F.regexp_extract("piece", rf"(?i)\A{block_tag_pattern}", 1))
        )
        .withColumn("inline", _convert_inline_to_markdown(inner_html))
        .select("page_id", "url", "place", "tag", text.alias("text"))
    )

    is_list_start = tag.isin("ul", "ol")
    is_list_item = tag == "li"
    depth_delta = F.when(is_list_start, 1).when(tag.isin("/ul", "/ol"), -1).otherwise(0)
    page_window = Window.partitionBy("page_id").orderBy("place")
    depth_window = Window.partitionBy("page_id", "depth").orderBy("place")
    item_number = (F.col("items") - F.col("list.items")).cast("string")
    bullet = F.when(
        F.col("list.tag") == "ol", F.concat(item_number, F.lit(". "))
    ).otherwise("- ")
    # An end tag clears any pending marker that has not been attached to text.
    marker = (
        F.when(
            is_list_item,
            F.concat(
                F.repeat(F.lit("    "), F.greatest(F.col("depth") - 1, F.lit(0))),
                bullet,
            ),
        )
        .when(
            tag.rlike("^h[1-6]"),
            F.concat(
                F.repeat(F.lit("#"), F.right(tag, F.lit(1)).cast("int")), F.lit(" ")
            ),
        )
        .when(tag.startswith("/"), "")
    )
    last_unused_marker = F.last(
        F.when(F.col("text").isNull(), F.col("mark")).otherwise(""), ignorenulls=True
    )
    pending_marker = last_unused_marker.over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    separator = F.when(F.col("depth") > 0, "\n").otherwise("\n\n")
    block = F.concat(F.coalesce("mark", pending_marker, F.lit("")), "text", separator)
    list_end_newline = F.when((depth_delta < 0) & (F.col("depth") == 0), "\n")

    markdown = F.btrim(F.array_join("blocks", ""), F.lit("\n"))
    return (
        fragments.withColumn("depth", F.sum(depth_delta).over(page_window).cast("int"))
        .withColumn("items", F.count_if(is_list_item).over(depth_window))
        .withColumn(
            "list",
            F.last(
                F.when(is_list_start, F.struct("tag", "items")), ignorenulls=True
            ).over(depth_window),
        )
        .withColumn("mark", marker)
        .withColumn("block", F.concat_ws("", list_end_newline, block))
        .groupBy("page_id", "url")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "block")))["block"].alias(
                "blocks"
            ),
            F.max("place").alias("last"),
        )
        .withColumn("blocks", _unescape_html("blocks"))
        .select(
            "page_id",
            "url",
            F.when(F.col("last").isNotNull(), markdown).alias("markdown"),
        )
    )
