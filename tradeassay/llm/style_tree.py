"""Extract the main text of web pages using a per-site style tree.

The pages of a host are merged node by node. A node's importance reflects how much its presentation
and content vary across pages, both measured by entropy. Low-importance subtrees are pruned from
every page (based on Yi, Liu and Li, "Eliminating noisy information in web pages", 2003).

Menus, ads and comments may differ on every page, and a small site has too few pages to compare, so
importance is also weighted by markup: link text and declared boilerplate get zero weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.llm.columns import (
    pack_input_columns,
    input_split_salt,
    null_to_empty,
    restore_input_columns,
)
from tradeassay.llm.markup import DECLARED, SUGGESTED, Node, Page
from tradeassay.llm.parcels import settle
from tradeassay.llm.tasks import apply_in_blocks
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import materialize

_FEATURES_SCHEMA = "array<struct<node: long, feature: long, chars: long>>"
_FEATURES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("node", "feature", "chars")])
)
_ROOT = 0
_DEFAULT_IMPORTANCE = (1.0, 1.0)


@dataclass(frozen=True)
class PruningConfig:
    """Settings for building a site's style tree and pruning its pages."""

    # Minimum distinct pages a node must appear on to be in the tree, regardless of site size.
    # Other nodes are treated as page-specific and get full importance.
    min_pages: int = 3
    # Prune subtrees whose importance is below this fraction of the main content's importance.
    min_importance: float = 0.4
    # If the top-scoring node's importance is below this, the page has no main content baseline.
    min_main_importance: float = 0.16
    presentation_weight: float = 0.2
    use_markup: bool = True

    def __post_init__(self):
        if self.min_pages < 2:
            raise ValueError("a style tree needs at least two pages")


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Add ``text``, the blocks of the full ``html`` that remain after pruning, and ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with newlines.
    Every row is returned. Null or empty HTML yields an empty string. Pages without a usable ``url``
    are treated as one site, and duplicate rows and exact copies count once in the tree. If nodes
    tie for the top score, the first is the main content.
    """
    trees = Lookup(settle(_build_page_trees(pages, pruning)), ["host", "page"])
    keyed_df = pack_input_columns(
        pages,
        host=_extract_host(),
        page=_hash_page(),
        spread=F.xxhash64("page_id", "url"),
    )
    keyed_df = trees.attach(keyed_df, spread_by="spread")
    text = apply_in_blocks(
        partial(_extract_main_text_batch, pruning),
        "string",
        F.col("carried.html"),
        "tree",
    )
    extracted_df = keyed_df.select("carried", text.alias("text"))
    return restore_input_columns(
        extracted_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def build_site_style_trees(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return the ``presentation`` and ``content`` importance for each ``host`` and ``node``.

    Presentation is the entropy of the node's styles. Content is one minus the length-weighted mean
    entropy of its text blocks across pages. Both use the node's page count as the log base. A tree
    includes every node that reaches ``min_pages`` and is built from aggregates, so a site's pages
    are never collected in a single task.
    """
    return _merged(_extract_page_features(pages), pruning)


def _extract_page_features(pages: DataFrame) -> DataFrame:
    features = apply_in_blocks(_extract_features_batch, _FEATURES_SCHEMA, "html")
    return pages.select(
        _extract_host().alias("host"),
        _hash_page().alias("page"),
        features.alias("features"),
    )


def _merged(page_features: DataFrame, pruning: PruningConfig) -> DataFrame:
    # Features with chars = 0 are styles. A node has one per page, so they sum to its page count.
    return (
        page_features.select("host", "page", F.inline("features"))
        .groupBy("host", "node", "feature", "chars")
        .agg(F.count_distinct("page").alias("n"))
        .groupBy("host", "node")
        .agg(
            F.expr("sum(n) FILTER (WHERE chars = 0) AS n_pages"),
            F.expr("sum(n * ln(n)) FILTER (WHERE chars = 0) AS style_sameness"),
            F.expr(
                "try_divide(sum(chars * n * ln(n)), sum(chars * n)) AS text_sameness"
            ),
        )
        .filter(F.col("n_pages") >= pruning.min_pages)
        .selectExpr(
            "host",
            "node",
            "n_pages",
            "round(1 - style_sameness / n_pages / ln(n_pages), 9) AS presentation",
            "round(1 - coalesce(text_sameness, ln(n_pages)) / ln(n_pages), 9) AS content",
        )
    )


def _build_page_trees(pages: DataFrame, pruning: PruningConfig) -> DataFrame:
    """Build each page's ``tree`` from its own nodes only, so rows do not grow with site size."""
    page_features = materialize(_extract_page_features(pages))
    keys = F.array_distinct("features.node")
    nodes = page_features.select("host", "page", F.explode(keys).alias("node"))
    salted_df = nodes.withColumn("spread", F.xxhash64("page", input_split_salt()))
    return (
        Lookup(
            settle(_merged(page_features, pruning).drop("n_pages")), ["host", "node"]
        )
        .attach(salted_df, "inner", spread_by="spread")
        .groupBy("host", "page")
        .agg(F.collect_set(F.struct("node", "presentation", "content")).alias("tree"))
    )


def prune_page(
    page: Page, tree: dict[int, tuple[float, float]], pruning: PruningConfig
) -> str:
    """Return the pruned text. ``tree`` maps node keys to presentation and content importance."""
    nodes = page.nodes
    presentation, content = zip(
        *(tree.get(node.key, _DEFAULT_IMPORTANCE) for node in nodes)
    )
    markup_weights = (
        _compute_markup_weights(nodes) if pruning.use_markup else [1.0] * len(nodes)
    )
    chars = [node.chars * (weight > 0) for node, weight in zip(nodes, markup_weights)]
    node_importance = [
        importance * weight for importance, weight in zip(content, markup_weights)
    ]
    main_index = max(
        range(len(nodes)),
        key=lambda i: (chars[i] * node_importance[i], chars[i] * markup_weights[i]),
    )

    # A node marked up as an article counts as content even if it appears on every page.
    is_article = pruning.use_markup and nodes[main_index].in_article
    is_content = (
        is_article or node_importance[main_index] >= pruning.min_main_importance
    )
    threshold = pruning.min_importance * (content[main_index] if is_content else 1.0)
    main_path = {main_index}
    for i in reversed(range(main_index + 1)):
        if i in main_path:
            main_path.add(nodes[i].parent)

    subtree_chars = _sum_subtrees(nodes, chars)
    subtree_scores = _sum_subtrees(
        nodes, [size * importance for size, importance in zip(chars, node_importance)]
    )
    is_retained = [True] * len(nodes)
    for i, node in enumerate(nodes):
        mean_content = subtree_scores[i] / max(subtree_chars[i], 1)
        importance = mean_content + pruning.presentation_weight * (
            presentation[i] - mean_content
        )
        is_retained[i] = i in main_path or (
            is_retained[node.parent] and importance >= threshold
        )
    content_blocks = (
        text
        for i, text in page.blocks
        if is_retained[i] and chars[i] and node_importance[i] >= threshold
    )
    return "\n".join(content_blocks)


def _compute_markup_weights(nodes: list[Node]) -> list[float]:
    """Return the fraction of each node's direct text that can be content, based on its markup."""
    subtree_chars = _sum_subtrees(nodes, [node.chars for node in nodes])
    subtree_titles = _sum_subtrees(nodes, [node.has_title for node in nodes])
    boilerplate_mask = [False] * len(nodes)
    for i, node in enumerate(nodes):
        # A class such as "with-sidebar", or a form around the whole page, wraps the content.
        wraps_content = subtree_titles[i] and (
            node.in_article or 2 * subtree_chars[i] > subtree_chars[_ROOT]
        )
        is_flagged = node.mark == DECLARED or (
            node.mark == SUGGESTED and not wraps_content
        )
        boilerplate_mask[i] = is_flagged or boilerplate_mask[node.parent]
    weights = [
        0.0 if is_boilerplate else 1 - node.link_chars / max(node.chars, 1)
        for node, is_boilerplate in zip(nodes, boilerplate_mask)
    ]
    content_chars = [weight * node.chars for node, weight in zip(nodes, weights)]
    article_chars = sum(
        n_chars for node, n_chars in zip(nodes, content_chars) if node.in_article
    )
    has_article = 2 * article_chars > sum(content_chars) or any(
        node.in_article and node.has_title and weight
        for node, weight in zip(nodes, weights)
    )
    return [
        weight * (node.in_article or not has_article)
        for node, weight in zip(nodes, weights)
    ]


def _sum_subtrees(nodes: list[Node], values: list[float]) -> list[float]:
    sums = list(values)
    for i in range(len(nodes) - 1, _ROOT, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(null_to_empty("url"), r"//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )


def _hash_page() -> Column:
    return F.xxhash64(null_to_empty("html"))


def _extract_features_batch(sources: pa.Array) -> pa.Array:
    def extract_features(page: Page) -> list[tuple[int, int, int]]:
        digest = xxhash.xxh64_intdigest
        styles = [(node.key, digest(repr(node.style)) >> 1, 0) for node in page.nodes]
        texts = [
            (page.nodes[i].key, digest(text) >> 1, len(text)) for i, text in page.blocks
        ]
        return styles + texts

    return pa.array(
        [extract_features(Page(source)) for source in sources.to_pylist()],
        _FEATURES_ARROW_TYPE,
    )


def _extract_main_text_batch(
    pruning: PruningConfig, sources: pa.Array, trees: pa.Array
) -> pa.Array:
    keys, presentation, content = (
        field.to_numpy() for field in trees.flatten().flatten()
    )
    texts, offset = [], 0
    for source, n_nodes in zip(
        sources.to_pylist(), trees.value_lengths().fill_null(0).to_pylist()
    ):
        page_slice = slice(offset, offset := offset + n_nodes)
        tree = dict(
            zip(
                keys[page_slice].tolist(),
                zip(presentation[page_slice].tolist(), content[page_slice].tolist()),
            )
        )
        texts.append(prune_page(Page(source), tree, pruning))
    return pa.array(texts, pa.string())
