"""Extract the main text of web pages by removing boilerplate with a site style tree.

Pages from the same host are merged into a tree with one node per layout position (Yi, Liu and Li,
"Eliminating Noisy Information in Web Pages for Data Mining", 2003). A node's importance measures
how much it varies across pages. Presentation importance is the entropy of its child sequences, and
content importance is one minus the entropy of its words across pages. Low-importance branches are
removed from every page.

Entropy alone cannot handle single-page sites, rotating ads or user comments, so importance is also
discounted for link text and for elements whose markup identifies them as boilerplate. Text directly
inside an element marked as an article is kept, however often the site repeats it.

Each page is parsed once. The tree is built with per-node aggregations, so a whole host is never
collected into one task. Each input row produces one output row, even if `page_id` is null or
duplicated. Null HTML is treated as an empty page, a page without a host is treated as its own site,
and other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintrail.llm.corpus import broadcast_if_small
from chaintrail.llm.dom import Element, Page, parse_page, stable_hash, normalize_numbers
from chaintrail.llm.tasks import Columns, map_texts
from chaintrail.operators.joins import splittable_join
from chaintrail.sources.scratch import materialize

_HOST_PATTERN = re.compile(r"\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)")
# Blocks of up to this many words are compared word by word; longer blocks are compared whole.
_SHORT_BLOCK = 12
_PARSED_PAGE_SCHEMA = """
    page_id long, url string, copy_of long, layout long,
    blocks array<struct<node:long,text:string>>,
    elements array<struct<
        node:long, path:array<long>, style:long,
        words:long, link_words:long, furniture:boolean, article:boolean
    >>,
    features array<struct<node:long,feature:long,times:long,words:long>>
"""


@dataclass(frozen=True)
class StyleTreeOptions:
    min_importance: float = 0.3
    # Fraction of a single-style node's importance that comes from the content beneath it.
    attenuation: float = 0.9
    # Minimum page count used to normalize entropy: two similar pages do not imply a template.
    min_pages: int = 4
    # Importance multiplier for elements marked up as boilerplate. Set to 1 to disable the penalty.
    furniture_weight: float = 0.1
    # A branch with at least this share of its site's importance-weighted text is never removed
    # whole, though nodes within it can be.
    main_branch_share: float = 0.25


def extract_main_text(
    pages_df: DataFrame, options: StyleTreeOptions = StyleTreeOptions()
) -> DataFrame:
    """Return each page's `page_id`, `url` and the main `text` extracted from its `html`.

    The text consists of the retained blocks in document order, joined by single spaces.
    """
    parsed_df = materialize(parse_pages(pages_df))
    noise_df = build_style_tree(parsed_df, options).filter("noise").select("node")
    # Pages with the same layout drop the same nodes, and there are far fewer layouts than pages.
    layouts_df = parsed_df.select(
        "layout", F.explode("elements.node").alias("node")
    ).distinct()
    removals_df = materialize(
        splittable_join(layouts_df, noise_df, ["node"], "left_semi")
    )
    removals_by_layout_df = removals_df.groupBy("layout").agg(
        F.collect_list("node").alias("removed")
    )
    retained_blocks_sql = "filter(blocks, block -> removed IS NULL OR NOT array_contains(removed, block.node))"
    joined_df = parsed_df.join(
        broadcast_if_small(removals_by_layout_df, removals_df.count()), "layout", "left"
    )
    return joined_df.selectExpr(
        "page_id", "url", f"array_join({retained_blocks_sql}.text, ' ') AS text"
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page into text blocks, elements and content features."""

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        page_rows = list(
            map(_build_page_row, batch["url"].to_pylist(), batch["text"].to_pylist())
        )
        columns = {name: [page[name] for page in page_rows] for name in page_rows[0]}
        return columns | {"page_id": batch["page_id"], "url": batch["url"]}

    source_df = pages_df.selectExpr("page_id", "url", "make_valid_utf8(html) AS text")
    return map_texts(source_df, parse_batch, _PARSED_PAGE_SCHEMA).withColumn(
        "key", F.monotonically_increasing_id()
    )


def build_style_tree(
    parsed_df: DataFrame, options: StyleTreeOptions = StyleTreeOptions()
) -> DataFrame:
    """Build the style tree nodes for all sites from materialized `parse_pages` output.

    Pages are deduplicated within each site. Each node has its `path`, `pages` count, `presentation`
    and `content` scores, their combined `importance`, and a `noise` flag that is set if the node
    has low importance or belongs to a low-importance branch.
    """
    first_keys_df = (
        parsed_df.groupBy("copy_of").agg(F.min("key").alias("key")).select("key")
    )
    deduplicated_df = parsed_df.select("key", "elements", "features").join(
        broadcast_if_small(first_keys_df, parsed_df.count()), "key", "left_semi"
    )
    content_score = F.expr(
        f"1 - coalesce(spread, 0) / ln(greatest(pages, {options.min_pages}, 2))"
    )
    content_weight = F.pow(F.lit(options.attenuation), "styles")
    combined_score = (1 - content_weight) * F.col(
        "presentation"
    ) + content_weight * F.col("content")
    discount = (1 - F.col("linked")) * (
        1 - (1 - options.furniture_weight) * F.col("furniture")
    )
    nodes_df = materialize(
        _compute_presentation_importance(deduplicated_df)
        .join(_compute_content_entropy(deduplicated_df), "node", "left")
        .withColumn("content", content_score)
        .withColumn(
            "importance",
            F.when(F.col("article"), 1.0).otherwise(combined_score * discount),
        )
        .drop("spread", "linked", "furniture")
    )

    ancestors_df = nodes_df.select(
        "*", F.posexplode(F.reverse("path")).alias("distance", "branch")
    )
    pruned_df = splittable_join(
        ancestors_df.filter("NOT article").select("node", "branch"),
        _find_low_importance_branches(ancestors_df, options),
        ["branch"],
        "left_semi",
    )
    pruned_df = pruned_df.select("node", F.lit(True).alias("cut_off")).distinct()
    is_noise = F.col("cut_off").isNotNull() | (
        F.col("importance") < options.min_importance
    )
    return (
        nodes_df.join(pruned_df, "node", "left")
        .withColumn("noise", is_noise)
        .drop("cut_off")
    )


def _compute_presentation_importance(pages_df: DataFrame) -> DataFrame:
    styles_df = (
        pages_df.select(F.inline("elements"))
        .groupBy("node", "path", "style")
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("sum(words) AS words"),
            F.expr("sum(link_words) AS link_words"),
            F.expr("count_if(furniture) AS disowned"),
            F.expr("every(article) AS article"),
        )
    )
    entropy_sql = "1 - sum(uses * ln(uses)) / sum(uses) / ln(sum(uses))"
    return styles_df.groupBy("node", "path").agg(
        F.expr("sum(uses) AS pages"),
        F.expr("count(*) AS styles"),
        F.expr(f"if(sum(uses) = 1, 1D, {entropy_sql}) AS presentation"),
        F.expr("sum(words) AS words"),
        F.expr("sum(link_words) / greatest(sum(words), 1) AS linked"),
        F.expr("sum(disowned) / sum(uses) AS furniture"),
        F.expr("every(article) AS article"),
    )


def _compute_content_entropy(pages_df: DataFrame) -> DataFrame:
    """Compute each node's mean feature entropy across pages, in nats, weighted by word count."""
    return (
        pages_df.select(F.inline("features"))
        .groupBy("node", "feature")
        .agg(
            F.expr("ln(sum(times)) - sum(times * ln(times)) / sum(times) AS entropy"),
            F.expr("sum(times * words) AS words"),
        )
        .groupBy("node")
        .agg(F.expr("sum(entropy * words) / sum(words) AS spread"))
    )


def _find_low_importance_branches(
    ancestors_df: DataFrame, options: StyleTreeOptions
) -> DataFrame:
    """Find branches with low composite importance (a word-weighted mean that decays with depth)."""
    weight_sql = f"words * pow({options.attenuation}, distance)"
    ancestors_df = ancestors_df.filter("words > 0").withColumn("site", F.col("path")[0])
    branches_df = ancestors_df.groupBy("site", "branch").agg(
        F.expr(f"sum({weight_sql} * importance) / sum({weight_sql}) AS composite"),
        F.expr("sum(words * importance) AS substance"),
    )
    sites_df = branches_df.filter("branch = site").selectExpr(
        "site", "substance AS site_substance"
    )
    low_importance_df = branches_df.filter(F.col("composite") < options.min_importance)
    is_minor_branch = F.col("substance") < options.main_branch_share * F.col(
        "site_substance"
    )
    return (
        splittable_join(low_importance_df, sites_df, ["site"])
        .filter(is_minor_branch)
        .select("branch")
    )


def _build_page_row(url: str | None, html: str | None) -> dict:
    host = _HOST_PATTERN.match((url or "").lower())[1]
    page = parse_page(html or "", host or html or "")
    content_text = "\n".join(
        text for element, text in page.blocks if not element.furniture
    )
    layout_hash = stable_hash(str([element.path[-1] for element in page.elements]))
    return {
        "copy_of": stable_hash(f"{layout_hash} {content_text}"),
        "layout": layout_hash,
        "blocks": [(element.path[-1], text) for element, text in page.blocks],
        "elements": [_build_element_row(element) for element in page.elements],
        "features": _extract_features(page),
    }


def _build_element_row(element: Element) -> tuple:
    style_hash = stable_hash("\n".join(element.children))
    role_flags = (element.furniture is not None, element.is_article)
    return (
        element.path[-1],
        element.path,
        style_hash,
        element.words,
        element.link_words,
        *role_flags,
    )


def _extract_features(page: Page) -> list[tuple[int, int, int, int]]:
    feature_counts = Counter()
    for element, text in page.blocks:
        node, num_words = element.path[-1], text.count(" ") + 1
        if num_words <= _SHORT_BLOCK:
            feature_counts.update(
                (node, word, 1) for word in normalize_numbers(text).split()
            )
        else:
            feature_counts[node, text, num_words] += 1
    return [
        (node, stable_hash(text), count, num_words)
        for (node, text, num_words), count in feature_counts.items()
    ]
