"""Extract the main text of web pages by inferring each site's template (Arasu and Garcia-Molina, SIGMOD 2003).

Tokens that a template emits together have equal counts on every page, so they share an occurrence vector. Large,
frequent equivalence classes of such tokens, ordered and nested, form the template. The gaps in the template are slots,
and the slots containing the site's body text form the article.

An occurrence vector has one entry per page, so it is represented as a sum of hashes that is partially aggregated before
the shuffle. Every page is used, and no task has to hold all pages of a site.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from heartwood.functions.columns import make_unique_name, quoted
from heartwood.llm.batches import chunks, with_chunk_results
from heartwood.llm.markup import Page
from heartwood.llm.slots import (
    EquivalenceClass,
    BlockPrefixSums,
    content_block_mask,
    extract_article_text,
)
from heartwood.llm.words import text_or_empty
from heartwood.operators.joins import lookup_join
from heartwood.operators.tables import require_columns
from heartwood.storage import materialize

# Minimum support for a frequent class, as a page count and as a fraction of the site's pages. The fraction bounds a
# template's size at ten times the token count of an average page.
MIN_PAGES = 3
MIN_PAGE_FRACTION = 0.1
_OCCURRENCE_COLUMNS = ("site", "page", "token", "count", "opens", "closes", "text")


def _site(url: str) -> Column:
    """Return a hash of the URL's host, or null if it has none."""
    host = lower(regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))
    return when(host != "", xxhash64(host))


def _iter_token_stats(page: Page) -> Iterator[tuple]:
    """Yield each distinct start tag and content block with its count, first open and close positions, and text size."""
    content_mask = content_block_mask(page)
    first_pos = {}
    stats = {}
    for pos, token in enumerate(page.tokens):
        first_pos.setdefault(token, pos)
    text_size = BlockPrefixSums(
        block.unlinked * is_content
        for block, is_content in zip(page.blocks, content_mask)
    )
    tags = ((element.role, text_size(element)) for element in page.elements[1:])
    for token, size in (
        *tags,
        *(
            (block.token, 0)
            for block, is_content in zip(page.blocks, content_mask)
            if is_content
        ),
    ):
        count, total_size = stats.get(token, (0, 0))
        stats[token] = count + 1, total_size + size
    return (
        (token, count, first_pos[token], first_pos.get(token + 1), size)
        for token, (count, size) in stats.items()
    )


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        pages = zip(*(values.to_pylist() for values in chunk.columns))
        if rows := [
            (site, page, *stats)
            for html, site, page in pages
            for stats in _iter_token_stats(Page(html))
        ]:
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*rows)],
                names=_OCCURRENCE_COLUMNS,
            )


def infer_templates(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return ``site`` (the host hash) and its frequent equivalence ``classes`` as JSON, omitting hosts with none.

    A class must contain a tag: co-occurring text alone, such as a passage shared by several pages, is not a template.
    """
    content = make_valid_utf8(text_or_empty(html))
    pages_with_host = (
        require_columns(pages, [url, html])
        .select(content.alias("html"), _site(url).alias("site"))
        .dropna()
    )
    occurrences = pages_with_host.withColumn("page", xxhash64("html")).mapInArrow(
        _extract_occurrences,
        ", ".join(f"{name} bigint" for name in _OCCURRENCE_COLUMNS),
    )
    token_stats = occurrences.groupBy("site", "token").agg(
        F.count("*").alias("pages"),
        F.sum(F.hash("page", "count")).alias("vector"),
        *(F.sum(name).alias(name) for name in ("count", "opens", "closes", "text")),
    )
    page_counts = pages_with_host.groupBy("site").agg(F.count("*").alias("site_pages"))
    candidates = lookup_join(
        materialize(token_stats.filter(col("pages") >= MIN_PAGES)),
        page_counts,
        ["site"],
    )
    frequent_tokens = candidates.filter(
        col("pages") >= MIN_PAGE_FRACTION * col("site_pages")
    )
    classes = frequent_tokens.groupBy("site", "pages", "count", "vector").agg(
        sort_array(collect_list(struct("opens", "closes", "token", "text"))).alias(
            "members"
        )
    )
    classes_with_tags = classes.filter(
        exists("members", lambda member: member["closes"].isNotNull())
    )
    sorted_classes = sort_array(collect_list(struct("pages", "count", "members")))
    return classes_with_tags.groupBy("site").agg(
        to_json(sorted_classes).alias("classes")
    )


def _read_classes(classes_json: str | None) -> list[EquivalenceClass]:
    """Parse classes from JSON. Members occur on the same pages, so their summed positions give their typical order."""
    classes = []
    for entry in json.loads(classes_json or "[]"):
        tags = [
            member for member in entry["members"] if member.get("closes") is not None
        ]
        token_positions = [
            (member["opens"], member["token"]) for member in entry["members"]
        ]
        token_positions += [(tag["closes"], tag["token"] + 1) for tag in tags]
        mean_text_sizes = {tag["token"]: tag["text"] / entry["count"] for tag in tags}
        tokens = [token for _, token in sorted(token_positions)]
        classes.append(
            EquivalenceClass(
                tokens, entry["pages"], mean_text_sizes, entry["count"] / entry["pages"]
            )
        )
    return classes


def _extract(htmls: pa.Array, templates: pa.Array) -> list:
    json_templates = templates.to_pylist()
    classes = {template: _read_classes(template) for template in set(json_templates)}
    return [
        [
            extract_article_text(Page(html), classes[template])
            for html, template in zip(htmls.to_pylist(), json_templates)
        ]
    ]


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    output: str = "text",
    templates: DataFrame | None = None,
) -> DataFrame:
    """Add each page's article text as ``output``: one block per line, entities decoded and whitespace collapsed.

    Templates are inferred from ``pages`` unless provided. A page with no host, or whose host has too few pages, is
    extracted using only its own structure. Null or empty HTML yields an empty string, and long HTML is never truncated.
    Duplicate rows each count towards inference and get the same text. Empty input gives empty output. Other columns
    pass through, but an existing ``output`` column is replaced.
    """
    site_col, classes_col = (
        make_unique_name(name, pages.columns) for name in ("_site", "_classes")
    )
    templates = infer_templates(pages, url, html) if templates is None else templates
    # Give pages without a host a sentinel site with no template, so a large number of them is handled as one hot key.
    keyed = require_columns(pages, [url, html]).withColumn(
        site_col, coalesce(_site(url), lit(0))
    )
    joined = lookup_join(
        keyed,
        templates.select("site", "classes").toDF(site_col, classes_col),
        [site_col],
    )
    content = make_valid_utf8(text_or_empty(html))
    return with_chunk_results(
        joined, _extract, f"{quoted(output)} string", content, col(classes_col)
    ).drop(site_col, classes_col)
