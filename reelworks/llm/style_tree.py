"""Extract the main text of pages with a site style tree (Yi, Liu and Li, 2003).

A host's DOM trees are merged by aggregating on node path, so no task has to hold an entire host. A node's
importance measures how much it varies across pages: *presentation* importance is the entropy of its children's
layout styles, and *content* importance is one minus the entropy of each text block's distribution over pages.
Menus, footers and notices repeat, so their branches are pruned.

Entropy cannot detect boilerplate whose text changes, such as reader comments, and gives no signal for a single
page. The markup therefore provides a prior for each node's importance, and declared boilerplate (``Role.FURNITURE``)
and forms are down-weighted regardless of entropy, unless one of them contains the layout's main varying text.

Pages that contain the same article with different ads form one *story*. Their shared content is counted once;
otherwise a heavily duplicated article would look like a template.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from reelworks.llm.dom import Page, Role
from reelworks.llm.tasks import Batches, map_slices, sanitize_text
from reelworks.llm.urls import host_of
from reelworks.operators.joins import Lookup, join_lookup, join_salted
from reelworks.scratch import stage

TREE_SCHEMA = """layout bigint,
    nodes array<struct<key: bigint, parent: int, role: int, set_apart: boolean, style: bigint, link_chars: bigint>>,
    blocks array<struct<key: bigint, role: int, feature: bigint, chars: bigint>>,
    leads array<struct<key: bigint, role: int, feature: bigint, chars: bigint>>"""
BLOCK_SCHEMA = "page_id bigint, url string, layout bigint, blocks array<struct<node: int, text: string>>"


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds and weights for pruning a site style tree.

    A branch is pruned if its importance is below ``threshold``, unless it has at least ``main_share`` of the
    informative text. ``attenuation`` weights a node's content and children against its own presentation. The prior
    has a pseudo-count of ``prior_pages``, or ``article_prior_pages`` for a declared article so that a few near
    duplicates do not make it look like a template. ``furniture_weight`` scales the importance of declared boilerplate.
    """

    threshold: float = 0.25
    main_share: float = 0.2
    attenuation: float = 0.9
    prior_pages: float = 0.25
    article_prior_pages: float = 20.0
    furniture_weight: float = 0.1

    def importance(self, observed: Column, prior: Column) -> Column:
        """Smooth a node's observed importance towards its prior. The first page gives no evidence of repetition."""
        role = F.col("role")
        n_samples = F.col("pages") - 1
        prior_weight = F.when(
            role == Role.ARTICLE.value, self.article_prior_pages
        ).otherwise(self.prior_pages)
        return (n_samples * F.coalesce(observed, F.lit(0.0)) + prior_weight * prior) / (
            n_samples + prior_weight
        )

    def weights(self, nodes: list[dict]) -> list[float]:
        """Return the importance multiplier for each node of a layout. Parents must precede their children.

        One ``set_apart`` branch may be treated as main content and keep full weight: the form or disputed article
        with the most varying text, if ordinary nodes have less than ``main_share`` of their combined total. The
        fallback is the boilerplate branch with the most, if the layout declares no article and would have no text.
        A form never overrides a declared article's text, and boilerplate nested in the branch is still down-weighted.
        """
        branches: list[int] = []
        scores: Counter[int] = Counter()
        for idx, node in enumerate(nodes):
            branch = (
                0
                if node["role"] < Role.FORM
                else idx if node["set_apart"] else branches[node["parent"]]
            )
            branches.append(branch)
            if node["content"] >= self.threshold and (
                node["role"] < Role.FURNITURE or node["pages"] > 1
            ):
                scores[branch] += node["chars"] * node["content"]
        base_score = scores.pop(0, 0)
        has_article = any(
            node["role"] == Role.ARTICLE and node["content"] >= self.threshold
            for node in nodes
        )
        candidate_roles = {Role.DISPUTED} if has_article else {Role.DISPUTED, Role.FORM}
        main_branch = max(
            (idx for idx in scores if nodes[idx]["role"] in candidate_roles),
            key=scores.get,
            default=0,
        )
        if base_score >= self.main_share * (base_score + scores[main_branch]):
            has_content = base_score or any(
                node["role"] in (Role.ARTICLE, Role.DISPUTED) for node in nodes
            )
            main_branch = 0 if has_content else max(scores, key=scores.get, default=0)
        return [
            1.0 if branch in (0, main_branch) else self.furniture_weight
            for branch in branches
        ]

    def keeps(self, nodes: list[dict]) -> list[bool]:
        """Return a mask of the layout's nodes whose own text is kept. Parents must precede their children."""
        nodes = [
            node
            | {
                "presentation": weight * node["presentation"],
                "content": weight * node["content"],
            }
            for node, weight in zip(nodes, self.weights(nodes))
        ]
        chars = [node["chars"] for node in nodes]
        weighted_chars = [node["chars"] * node["content"] for node in nodes]
        content_scores = [
            weight * (node["content"] >= self.threshold)
            for node, weight in zip(nodes, weighted_chars)
        ]
        composite = [0.0] * len(nodes)
        for idx, node in reversed(list(enumerate(nodes))):
            subtree_importance = weighted_chars[idx] / chars[idx] if chars[idx] else 0.0
            composite[idx] = (1 - self.attenuation) * node[
                "presentation"
            ] + self.attenuation * subtree_importance
            if (parent := node["parent"]) >= 0:
                chars[parent] += chars[idx]
                weighted_chars[parent] += chars[idx] * composite[idx]
                content_scores[parent] += content_scores[idx]
        branch_mask = [True]
        for idx, node in enumerate(nodes[1:], 1):
            is_important = (
                composite[idx] >= self.threshold
                or content_scores[idx] >= self.main_share * content_scores[0]
            )
            branch_mask.append(branch_mask[node["parent"]] and is_important)
        return [
            keep_branch and node["content"] >= self.threshold
            for node, keep_branch in zip(nodes, branch_mask)
        ]


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The retained blocks are joined with newlines in page order. Null or empty HTML gives an empty string, and
    long pages are not truncated. A page without a host is treated as its own site. Duplicate pages count once
    in the site's tree, even if their ads differ, but each gets an output row. The importance threshold is
    inclusive. Other columns are ignored. Empty input returns an empty result.
    """
    html = sanitize_text("html")
    site = F.xxhash64(F.coalesce(host_of(F.col("url")), html)).alias("site")
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        site,
        html.alias("html"),
    )
    trees = stage(
        _map_pages(
            pages.select("site", "html"), _extract_tree_features, TREE_SCHEMA
        ).distinct(),
        "page-trees",
    )
    keep_masks = _prune_layouts(trees, build_site_style_tree(trees, config), config)
    # Parsing the pages again is cheaper than writing their text out and reading it back.
    blocks = _map_pages(
        pages,
        lambda row, page: (row["page_id"], row["url"], page.layout, page.blocks),
        BLOCK_SCHEMA,
    )
    content_blocks = F.filter("blocks", lambda block: F.col("keeps")[block["node"]])
    blocks_with_masks = join_lookup(blocks, Lookup.of(keep_masks), ["layout"])
    return blocks_with_masks.select(
        "page_id", "url", F.array_join(content_blocks["text"], "\n").alias("text")
    )


def build_site_style_tree(trees: DataFrame, config: PruningConfig) -> DataFrame:
    """Merge page trees into one row per node ``key``, with the mean length of its own text (``chars``) and its
    ``presentation`` and ``content`` importance. Entropies use the node's story count as log base, so lie in [0, 1].
    """
    pages = F.col("pages")
    chars = F.col("chars")
    trees = _add_story_weights(trees)
    node_aggs = [F.max(name).alias(name) for name in ("role", "set_apart")]
    node_aggs += [F.sum(name).alias(name) for name in ("link_chars", "copies")]
    page_nodes = trees.select("stories", F.inline("nodes"), F.lit(1).alias("copies"))
    story = F.when(_is_article(), F.col("stories.inside")).otherwise(
        F.col("stories.outside")
    )
    story_nodes = page_nodes.groupBy("key", story.alias("story")).agg(
        F.min("style").alias("style"), *node_aggs
    )
    styles = story_nodes.groupBy("key", "style").agg(
        F.count("*").alias("pages"), *node_aggs
    )
    style_concentration = F.sum(pages * F.log(pages)).alias("sameness")
    nodes = styles.groupBy("key").agg(
        F.sum(pages).alias("pages"), style_concentration, *node_aggs
    )

    blocks = trees.select("stories", F.inline("blocks")).groupBy(
        "key", "feature", story.alias("story")
    )
    features = blocks.agg(
        F.sum(chars).alias("chars"), F.max(chars).alias("once")
    ).groupBy("key", "feature")
    content_entropy = F.sum(F.col("once") * F.log(pages)) / F.sum("once")
    content_stats = (
        features.agg(
            F.count("*").alias("pages"),
            F.sum(chars).alias("chars"),
            F.sum("once").alias("once"),
        )
        .groupBy("key")
        .agg(F.sum(chars).alias("chars"), content_entropy.alias("spread"))
    )

    style_entropy = F.try_divide(F.log(pages) - F.col("sameness") / pages, F.log(pages))
    prior = F.greatest(1 - F.col("link_chars") / chars, F.lit(0.0))
    return nodes.join(content_stats, "key", "left").select(
        "key",
        "role",
        "set_apart",
        pages,
        F.coalesce(chars / F.col("copies"), F.lit(0.0)).alias("chars"),
        config.importance(style_entropy, F.lit(1.0)).alias("presentation"),
        config.importance(1 - F.try_divide("spread", F.log(pages)), prior).alias(
            "content"
        ),
    )


def _is_article() -> Column:
    return F.col("role").isin(Role.ARTICLE.value, Role.DISPUTED.value)


def _add_story_weights(trees: DataFrame) -> DataFrame:
    """Add ``stories``, each page's deduplication keys for nodes ``inside`` and ``outside`` its declared article.

    A story is identified by the lead of the layout's main node: the one with the longest and most varied text,
    preferring a declared article. If that lead never varies, only the markup can distinguish article from template,
    so pages are still counted separately outside a declared article.
    """
    role = F.col("role")
    variants = F.col("variants")
    is_article = _is_article()
    leads = trees.select("layout", F.inline("leads"))
    distinct_leads = leads.groupBy("key", "feature").agg(F.max("chars").alias("chars"))
    node_stats = distinct_leads.groupBy("key").agg(
        F.count("*").alias("variants"), F.avg("chars").alias("chars")
    )
    score = F.col("chars") * F.log(variants + is_article.cast("int"))
    rank = F.struct(score > 0, is_article, role < Role.FURNITURE.value, score, "key")
    candidates = join_salted(
        leads.select("layout", "key", role).distinct(), node_stats, ["key"]
    )
    main_nodes = candidates.groupBy("layout").agg(
        F.max_by(F.struct("key", variants), rank).alias("main")
    )

    page_hash = F.xxhash64("nodes", "blocks")
    lead_hash = F.get(
        F.filter("leads", lambda lead: lead["key"] == F.col("main.key")), 0
    )["feature"]
    inside = F.coalesce(lead_hash, page_hash)
    outside = F.coalesce(F.when(F.col("main.variants") > 1, lead_hash), page_hash)
    stories = F.struct(inside.alias("inside"), outside.alias("outside")).alias(
        "stories"
    )
    return join_lookup(trees, Lookup.of(main_nodes), ["layout"], "left").select(
        "nodes", "blocks", stories
    )


def _map_pages(
    pages: DataFrame, extract: Callable[[dict, Page], tuple], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def parse_pages(slices: Batches) -> Batches:
        for batch in slices:
            records = [
                extract(row, Page(row["html"], row["site"]))
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(list(zip(*records)), schema=arrow_schema)

    return map_slices(pages, parse_pages, schema, "html")


def _extract_tree_features(_: dict, page: Page) -> tuple:
    """Return a page's structure with its text hashed. Blocks that differ only in digits (e.g. dates) share a feature.

    A node's *lead* is the feature of its longest block, paired with the node's total count of non-link characters.
    """
    feature_chars: Counter[tuple[int, int]] = Counter()
    node_chars: Counter[int] = Counter()
    longest: dict[int, tuple[int, int]] = {}
    for idx, text in page.blocks:
        content = text.encode()
        non_digits = content.translate(None, b"0123456789")
        feature = (
            xxh3_64_intdigest(
                non_digits if 2 * len(non_digits) > len(content) else content
            )
            >> 1
        )
        feature_chars[idx, feature] += len(text)
        node_chars[idx] += len(text)
        longest[idx] = max(longest.get(idx, (0, 0)), (len(text), feature))
    nodes = [
        (node.key, node.parent, node.role, node.set_apart, node.style, node.link_chars)
        for node in page.nodes
    ]
    key_roles = [(node.key, node.role) for node in page.nodes]
    blocks = [
        (*key_roles[idx], feature, chars)
        for (idx, feature), chars in feature_chars.items()
    ]
    leads = [
        (*key_roles[idx], feature, node_chars[idx] - page.nodes[idx].link_chars)
        for idx, (_, feature) in longest.items()
    ]
    return page.layout, nodes, blocks, leads


def _prune_layouts(
    trees: DataFrame, style_tree: DataFrame, config: PruningConfig
) -> DataFrame:
    """Compute the per-node ``keeps`` mask for each distinct ``layout``. Each group has at most one page's nodes."""
    layouts = trees.selectExpr("layout", "nodes.key", "nodes.parent").distinct()
    layout_nodes = layouts.select(
        "layout", F.posexplode(F.arrays_zip("key", "parent")).alias("at", "node")
    )
    nodes = join_salted(
        layout_nodes.select("layout", "at", "node.*"), style_tree, ["key"]
    )
    node_struct = F.struct(
        "at", "parent", "role", "set_apart", "pages", "chars", "presentation", "content"
    )
    sorted_nodes = F.sort_array(F.collect_list(node_struct))

    def prune(batches: Batches) -> Batches:
        for batch in batches:
            keep_masks = [config.keeps(layout.as_py()) for layout in batch["nodes"]]
            yield pa.record_batch({"layout": batch["layout"], "keeps": keep_masks})

    return (
        nodes.groupBy("layout")
        .agg(sorted_nodes.alias("nodes"))
        .mapInArrow(prune, "layout bigint, keeps array<boolean>")
    )
