"""Extract the main text of web pages using a style tree for each site.

The element trees of a host's pages are merged by grouping on their paths. Layout and text that are
identical on every page carry no information, so each node is scored by the entropy of its layouts
and texts (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003).
Counting and scoring use aggregations, so neither the pages nor the nodes of a large host are
collected into a single task.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from storepanel.llm.batches import batch_udf
from storepanel.llm.documents import sanitize_text
from storepanel.llm.html_blocks import Page, hash_text
from storepanel.llm.page_cleaning import extract_article_text
from storepanel.operators.joins import skew_aware_join
from storepanel.sources.scratch import materialize

# Larger trees are split into rows of about this many nodes and boilerplate text hashes.
ENTRIES_PER_ROW = 1_000

# A block is boilerplate, even inside the article, if it appears on at least this fraction and this
# number of the pages that contain its node.
STOCK_SHARE, STOCK_PAGES = 0.8, 4

# The weight of the children's importance decays by this factor for each additional layout of a node.
ATTENUATION = 0.9

# The minimum importance of a node that is not noise.
MIN_IMPORTANCE = 0.1

PAGE_FEATURES_SCHEMA = """content long, features array<struct<
    node: long, parent: long, is_text: boolean, feature: long, chars: long, prose: long>>"""
NODE_KEY = ["host", "node"]


def build_site_style_trees(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Build the style tree of each ``host`` that has a template, split across ``parts`` rows.

    ``nodes`` holds an ``importance`` for each node shared by two or more distinct articles, computed
    over the pages that contain it. Importance is 0 for a noisy subtree, in which every node scores
    below ``threshold`` times the node with the most original prose on those pages. ``stock_texts``
    holds the hashes of boilerplate blocks, which appear in nearly every occurrence of their node.
    Duplicate pages are counted once, and pages without a host are ignored.
    """
    page_features = batch_udf(_extract_page_features, PAGE_FEATURES_SCHEMA)(
        sanitize_text("html")
    ).alias("page")
    distinct_pages = materialize(
        pages.select(_extract_host(), page_features)
        .filter("host != ''")
        .select("host", "page.*")
        .dropDuplicates(["host", "content"])
    )
    features = distinct_pages.select(
        "host", col("content").alias("page"), inline("features")
    )
    feature_counts = materialize(
        features.groupBy(*NODE_KEY, "parent", "is_text", "feature").agg(
            F.count("*").alias("pages"),
            *(F.sum(name).alias(name) for name in ("chars", "prose")),
        )
    )
    nodes = materialize(_find_recurring_nodes(feature_counts))
    template_nodes = materialize(
        nodes.join(
            _find_nodes_shared_by_articles(features, feature_counts, nodes), NODE_KEY
        )
    )
    scored_nodes = materialize(_compute_node_importance(template_nodes, threshold))

    part_count = ceil(F.sum(1 + array_size("stock_texts")) / ENTRIES_PER_ROW).alias(
        "parts"
    )
    return (
        skew_aware_join(
            scored_nodes,
            materialize(scored_nodes.groupBy("host").agg(part_count)),
            ["host"],
            spread_by=["node"],
        )
        .groupBy("host", "parts", pmod("node", "parts").alias("part"))
        .agg(
            collect_list(struct("node", "importance")).alias("nodes"),
            flatten(collect_list("stock_texts")).alias("stock_texts"),
        )
        .drop("part")
    )


def extract_main_text(pages: DataFrame, trees: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of the ``html`` in each row of ``pages``.

    Menus, headers, footers, sidebars, notices, ads, forms and reader comments are removed, and the
    remaining blocks are joined in page order, separated by a blank line. ``trees`` is the output of
    :func:`build_site_style_trees` and is built from ``pages`` by default.

    Null or empty markup, or markup without an article, yields an empty string; markup is never
    truncated by length or depth. A page with no URL or no other page on its host is scored on its
    own markup alone. If branches tie in weight, the first is chosen as the article. Null ids and
    duplicate rows are preserved.
    """
    trees = materialize(build_site_style_trees(pages) if trees is None else trees)
    host_pages = pages.select("page_id", "url", _extract_host(), sanitize_text("html"))
    single_part_trees = (
        trees.filter("parts = 1").drop("parts").withColumn("tree", xxhash64("host"))
    )
    multi_part_trees = trees.filter("parts > 1")
    salt_columns = ["page_id", "url"]
    if multi_part_trees.isEmpty():
        pages_with_tree = skew_aware_join(
            host_pages, single_part_trees, ["host"], "left", salt_columns
        )
    else:
        large_hosts = materialize(multi_part_trees.select("host").distinct())
        small_host_pages = skew_aware_join(
            host_pages, large_hosts, ["host"], "left_anti", salt_columns
        )
        large_host_pages = skew_aware_join(
            host_pages, large_hosts, ["host"], "left_semi", salt_columns
        )
        pages_with_tree = skew_aware_join(
            small_host_pages, single_part_trees, ["host"], "left", salt_columns
        ).unionByName(_join_page_ratings(large_host_pages, multi_part_trees))
    cleaned = batch_udf(_clean_pages, "text string")(
        "html", "tree", "nodes", "stock_texts"
    )
    return pages_with_tree.select("page_id", "url", cleaned["text"].alias("text"))


def _extract_host() -> Column:
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract(sanitize_text("url"), pattern, 1)).alias("host")


def _entropy(count: Column, base: Column) -> Column:
    """Return an aggregate expression for the entropy of the distribution given by ``count``."""
    return (log(F.sum(count)) - F.sum(count * log(count)) / F.sum(count)) / log(base)


def _extract_page_features(markup: pa.Array) -> dict:
    """Extract one feature per node layout and per distinct text in a node, for each page.

    ``prose`` counts the characters outside links and elements marked up as boilerplate; the root's
    layout feature holds the page total.
    """
    content_hashes, features = [], []
    for html in markup.to_pylist():
        page = Page(html)
        parents = {0: None}
        child_styles = defaultdict(list)
        char_counts = defaultdict(int)
        char_counts[0] = page.elements[0].chars
        for element in page.elements[1:]:
            parents[element.node] = element.parent.node
            child_styles[element.parent.node].append(element.style)
            char_counts[element.node] += element.chars

        page_features = {}
        content_hash = 0
        page_prose_chars = 0
        for element, text, link_chars in page.blocks:
            node = element.node
            prose_chars = 0 if element.furniture else len(text) - link_chars
            if (text_hash := hash_text(text, node)) not in page_features:
                page_features[text_hash] = (
                    node,
                    parents[node],
                    True,
                    text_hash,
                    len(text),
                    prose_chars,
                )
                content_hash ^= text_hash if prose_chars else 0
                page_prose_chars += prose_chars
        for node, parent in parents.items():
            layout_hash = hash_text("\n".join(child_styles[node]))
            page_features[node] = (
                node,
                parent,
                False,
                layout_hash,
                char_counts[node],
                0 if node else page_prose_chars,
            )
        content_hashes.append(content_hash)
        features.append(list(page_features.values()))
    return {"content": content_hashes, "features": features}


def _find_recurring_nodes(feature_counts: DataFrame) -> DataFrame:
    """Return the entropies and sizes of each node that appears on more than one page of its host."""
    node_page_counts = (
        feature_counts.filter("NOT is_text")
        .groupBy(*NODE_KEY)
        .agg(F.sum("pages").alias("node_pages"))
    )
    is_text = col("is_text")
    feature_pages = col("pages")
    node_pages = col("node_pages")
    text_length = when(is_text, col("chars") / feature_pages)
    is_boilerplate = (
        is_text
        & (feature_pages >= STOCK_PAGES)
        & (feature_pages >= STOCK_SHARE * node_pages)
    )
    layout_pages = when(~is_text, feature_pages)
    # A text that appears on n pages has entropy log(n), with its node's page count as the base.
    content_score = 1 - F.sum(text_length * log(feature_pages)) / F.sum(
        text_length
    ) / log(node_pages)
    return (
        skew_aware_join(
            feature_counts,
            materialize(node_page_counts.filter(node_pages > 1)),
            NODE_KEY,
            spread_by=["feature"],
        )
        .groupBy(*NODE_KEY, "parent", "node_pages")
        .agg(
            F.count(layout_pages).alias("layouts"),
            _entropy(layout_pages, node_pages).alias("presentation"),
            greatest(content_score, lit(0.0)).alias("content"),
            F.sum(when(~is_text, col("chars"))).alias("chars"),
            F.sum(when(is_text, col("chars")).otherwise(0)).alias("own_chars"),
            F.sum(when(is_text, col("prose")).otherwise(0)).alias("prose"),
            F.sum(when(is_boilerplate, col("prose")).otherwise(0)).alias("stock_prose"),
            collect_list(when(is_boilerplate, col("feature"))).alias("stock_texts"),
        )
    )


def _find_nodes_shared_by_articles(
    features: DataFrame, feature_counts: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the nodes shared by distinct articles, with the mean ``article_content`` of their pages.

    A page's article is in its node with the most original prose. Pages where that node's text is
    mostly duplicated are versions of one article and carry no information about the template.
    """
    is_repetitive = (col("content") < MIN_IMPORTANCE) | (
        2 * col("stock_prose") > col("prose")
    )
    node_stats = nodes.select(*NODE_KEY, "content", is_repetitive.alias("repeats"))
    shared_texts = materialize(
        feature_counts.filter("is_text AND pages > 1").select(
            "host", "feature", "pages"
        )
    )
    features_with_counts = skew_aware_join(
        features, shared_texts, ["host", "feature"], "left", ["page"]
    )
    # On some sites every article has a different path, so a page's non-recurring nodes are merged.
    page_nodes = (
        skew_aware_join(features_with_counts, node_stats, NODE_KEY, "left", ["page"])
        .withColumn("node", when(isnotnull("content"), col("node")))
        .fillna({"pages": 1, "content": 1.0, "repeats": False})
        .groupBy("host", "page", "node", "content", "repeats")
        .agg(
            F.sum(when(col("is_text"), col("prose")).otherwise(0)).alias("prose"),
            F.sum(when(col("is_text"), col("prose") / col("pages"))).alias("own_prose"),
        )
    )

    # A page counts as a fraction of an article, discounted by the text it shares with other pages.
    article_weight = when(~col("repeats"), try_divide("own_prose", "prose")).alias(
        "articles"
    )
    original_prose = (col("prose") * col("content")).alias("original")
    candidate = struct(original_prose, "prose", "content", article_weight)
    page_candidates = page_nodes.groupBy("host", "page").agg(
        F.max(when(isnotnull("node"), candidate)).alias("listed"),
        F.max(when(isnull("node"), candidate)).alias("unlisted"),
        F.sum("prose").alias("prose"),
        collect_list("node").alias("nodes"),
    )
    prose_threshold = greatest("listed.original", MIN_IMPORTANCE * col("prose"))
    best_candidate = when(
        col("unlisted.prose") > prose_threshold, col("unlisted")
    ).otherwise(col("listed"))
    weighted_content = F.sum(col("richest.articles") * col("richest.content"))
    return (
        page_candidates.select(
            "host", best_candidate.alias("richest"), explode("nodes").alias("node")
        )
        .groupBy(*NODE_KEY)
        .agg(
            F.sum("richest.articles").alias("articles"),
            weighted_content.alias("weighted"),
        )
        .filter(F.round("articles") > 1)
        .select(*NODE_KEY, (col("weighted") / col("articles")).alias("article_content"))
    )


def _compute_node_importance(nodes: DataFrame, threshold: float) -> DataFrame:
    """Compute the composite ``importance`` of each node that contains text.

    A node's noise, measured in characters, is the sum of the noise in its own text and its children.
    The more layouts it has, the less weight that sum gets relative to the layout entropy.
    """
    parents = nodes.select(
        "host", col("parent").alias("node"), lit(True).alias("is_parent")
    )
    nodes = nodes.join(parents.distinct(), NODE_KEY, "left")
    content_weight = when(
        col("is_parent"), F.pow(lit(ATTENUATION), "layouts")
    ).otherwise(1.0)
    own_noise_chars = col("own_chars") * (1 - col("content"))
    noise_chars = content_weight * own_noise_chars + (1 - content_weight) * col(
        "chars"
    ) * (1 - col("presentation"))
    nodes = _with_descendant_sum(nodes, "lacking", noise_chars, content_weight)

    content_importance = coalesce(
        1 - try_divide(own_noise_chars + col("lacking"), "chars"), lit(0.0)
    )
    importance = content_weight * content_importance + (1 - content_weight) * col(
        "presentation"
    )
    is_below_threshold = greatest(importance, content_importance) < threshold * col(
        "article_content"
    )
    nodes = _with_descendant_sum(
        nodes, "telling", (~is_below_threshold).cast("double"), lit(1.0)
    )

    is_noisy = is_below_threshold & (col("telling") == 0)
    final_importance = when(is_noisy, 0.0).otherwise(
        greatest(importance, lit(MIN_IMPORTANCE))
    )
    return nodes.filter("chars > 0").select(
        *NODE_KEY, final_importance.alias("importance"), "stock_texts"
    )


def _with_descendant_sum(
    nodes: DataFrame, column_name: str, value: Column, factor: Column
) -> DataFrame:
    """Add a column that sums, over each node's children, ``value`` plus ``factor`` times their own sum.

    Uses pointer jumping: each pass doubles the levels covered, so depth n takes log2(n) passes.
    """
    # Invariant: the sums cover as many levels as a link spans, and a link's factor is the product of
    # the factors along its path.
    link_columns = {"above": col("parent"), "factor": factor}
    child_sums = nodes.groupBy("host", col("parent").alias("node")).agg(
        F.sum(value).alias(column_name)
    )
    links = materialize(
        nodes.withColumns(link_columns)
        .select(*NODE_KEY, *link_columns)
        .dropna(subset="above")
    )
    sums = materialize(child_sums.dropna(subset="node"))
    while not links.isEmpty():
        propagated_sums = links.join(sums, NODE_KEY).select(
            "host", "above", col("factor") * col(column_name)
        )
        sums = materialize(
            sums.union(propagated_sums)
            .groupBy(*NODE_KEY)
            .agg(F.sum(column_name).alias(column_name))
        )
        next_links = links.toDF("host", "above", "beyond", "further")
        doubled_links = skew_aware_join(
            links, next_links, ["host", "above"], spread_by=["node"]
        ).withColumns(
            {"above": col("beyond"), "factor": col("factor") * col("further")}
        )
        links = materialize(doubled_links.select(*links.columns))
    return materialize(nodes.join(sums, NODE_KEY, "left").fillna({column_name: 0.0}))


def _join_page_ratings(pages: DataFrame, trees: DataFrame) -> DataFrame:
    """Join each page to the ``nodes`` and ``stock_texts`` of its host's tree that occur on that page."""
    stock_texts = trees.select("host", explode("stock_texts").alias("node"))
    tree_entries = trees.select("host", inline("nodes")).unionByName(stock_texts, True)

    pages = pages.withColumn("page", xxhash64("host", "html"))
    features = batch_udf(_extract_page_features, PAGE_FEATURES_SCHEMA)("html")[
        "features"
    ]
    keys = transform(features, lambda x: when(x.is_text, x.feature).otherwise(x.node))
    page_keys = materialize(pages.select("host", "page", explode(keys).alias("node")))
    is_node = isnotnull("importance")
    ratings = (
        skew_aware_join(
            page_keys, materialize(tree_entries), NODE_KEY, spread_by=["page"]
        )
        .groupBy("page")
        .agg(
            collect_set(when(is_node, struct("node", "importance"))).alias("nodes"),
            collect_set(when(~is_node, col("node"))).alias("stock_texts"),
        )
    )
    salt_columns = ["page_id", "url"]
    pages_with_ratings = skew_aware_join(
        pages, materialize(ratings), ["page"], "left", salt_columns, may_broadcast=False
    )
    return pages_with_ratings.withColumnRenamed("page", "tree")


def _clean_pages(
    markup: pa.Array, keys: pa.Array, nodes: pa.Array, stock_texts: pa.Array
) -> dict:
    """Extract each page's article text, caching the ratings shared by pages with equal ``keys``."""
    tree_cache, texts = {}, []
    for i, (html, key) in enumerate(zip(markup.to_pylist(), keys.to_pylist())):
        if key not in tree_cache:
            importance = {
                node["node"]: node["importance"] for node in nodes[i].as_py() or ()
            }
            tree_cache[key] = importance, set(stock_texts[i].as_py() or ())
        texts.append(extract_article_text(Page(html), *tree_cache[key]))
    return {"text": texts}
