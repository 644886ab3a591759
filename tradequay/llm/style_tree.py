"""Extracting the main text of web pages with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. A node's *presentation* importance is the entropy of the ways in which
pages lay out its children, and its *content* importance is one less the entropy of its texts over the pages: 0 if all
pages say the same there, 1 if each says something else. Branches whose combined importance is low are the site's
template and are removed from each page.

Entropy cannot tell an article from adverts or comments that differ on every page, and knows nothing about a host with
a page or two. So what a page's own markup declares to be a menu, an advert and the like has no importance either.

Pages are merged and importances combined by aggregations on nodes, so no host's tree has to fit one task. Verdicts go
back to a page by its *outline*, a hash of its set of nodes, so a page meets only those on its own nodes. Each page is
parsed once, and only those that have noise to lose are shuffled, without their markup.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tradequay.llm.batches import Batches, map_batches, split_batches
from tradequay.llm.dom import Page
from tradequay.llm.hot_joins import salted_join
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import split_by_key_filter
from tradequay.operators.shaping import union_by_name
from tradequay.sources.scratch import materialize, materialize_with_metrics

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_FEATURE_COLUMNS = ["host", "node", "feature", "parent", "depth"]
_PARSED_SCHEMA = """page_id bigint, url string, host string, outline bigint, text string,
    branches array<struct<node: bigint, parent: bigint>>,
    blocks array<struct<node: bigint, is_prose: boolean, standing: int>>,
    sightings array<struct<node: bigint, feature: bigint, parent: bigint, depth: bigint, chars: bigint>>"""


@dataclass(frozen=True)
class StyleTreeConfig:
    """A node is judged if at least ``min_pages`` of its host's pages have it; rarer ones count as content.

    A branch is removed if its importance is under ``min_importance`` and it holds less than ``max_loss`` of the host's
    varying text. The more layouts a node has, the less its children count, by a factor of ``attenuation`` each.
    """

    min_pages: int = 3
    min_importance: float = 0.3
    max_loss: float = 0.1
    attenuation: float = 0.9


def build_site_style_trees(
    pages: DataFrame, settings: StyleTreeConfig = StyleTreeConfig()
) -> DataFrame:
    """One row for each judged ``node`` of each ``host``, with its importances and what is noise: branch or own text."""
    return _score_nodes(
        _aggregate_shared_nodes(_explode_node_occurrences(_parsed(pages)), settings),
        settings,
    )


def extract_main_text(
    pages: DataFrame, settings: StyleTreeConfig = StyleTreeConfig()
) -> DataFrame:
    """Each row's ``page_id``, ``url`` and main ``text``: its remaining blocks, joined by empty lines.

    Of the blocks that neither the markup nor the host's tree rules out, those are taken that the markup most surely
    declares to be the article; all of them if it declares nothing. No choice depends on a text's length.

    Null or empty ``html`` gives an empty text. A page whose ``url`` is null or names no host is judged by its markup
    alone. Repeated rows each get their row, and a host whose pages are all alike loses nothing by that.
    """
    parsed, keys = _parsed(pages), ["host", "outline"]
    seen = _explode_node_occurrences(parsed)
    noise = _noise_by_outline(
        seen, _score_nodes(_aggregate_shared_nodes(seen, settings), settings)
    )
    suspect, clean = split_by_key_filter(parsed.drop("sightings"), noise, keys)
    with_noise = union_by_name(
        salted_join(suspect, noise, keys, ["page_id", "url"], "left"), clean
    ).drop(*keys)
    return map_batches(
        with_noise, _extract_text_batches, "page_id bigint, url string, text string"
    )


def _parsed(pages: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(_PARSED_SCHEMA)
    return materialize(
        map_batches(
            _with_hosts(pages), partial(_parse_pages, to_arrow_schema(schema)), schema
        ),
        "pages",
    )


def _explode_node_occurrences(parsed: DataFrame) -> DataFrame:
    return parsed.where("host != ''").select("host", "outline", F.inline("sightings"))


def _aggregate_shared_nodes(seen: DataFrame, settings: StyleTreeConfig) -> DataFrame:
    features = summarize(seen, _FEATURE_COLUMNS, n="count(*)", length="sum(chars)")
    is_layout = "FILTER (WHERE depth IS NOT NULL)"
    is_text = "FILTER (WHERE depth IS NULL)"
    nodes = summarize(
        features,
        ["host", "node"],
        parent="max(parent)",
        depth="max(depth)",
        pages=f"sum(n) {is_layout}",
        layouts=f"count(*) {is_layout}",
        branch_chars=f"sum(length) {is_layout}",
        own_chars=f"coalesce(sum(length) {is_text}, 0)",
        layout_sharing=f"sum(n * ln(n)) {is_layout}",
        text_sharing=f"sum(length * ln(n)) {is_text}",
    )
    importances = {
        "presentation": F.expr("1 - layout_sharing / (pages * ln(pages))"),
        "content": F.expr(
            "coalesce(1 - try_divide(text_sharing, own_chars * ln(pages)), 0)"
        ),
    }
    shared = nodes.where(F.col("pages") >= max(settings.min_pages, 2)).withColumns(
        importances
    )
    return shared.drop("layout_sharing", "text_sharing")


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = F.coalesce(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit(""))
    html = F.coalesce("html", F.lit(""))
    return pages.select(
        F.col("page_id").cast("long"), "url", html.alias("html"), host.alias("host")
    )


def _parse_pages(schema: pa.Schema, batches: Batches) -> Batches:
    for piece in split_batches(batches, "html"):
        found = [
            (
                _outline_hash(page),
                *_extract_candidates(page),
                _extract_node_features(page),
            )
            for page in map(Page, piece["html"].to_pylist())
        ]
        yield pa.record_batch(
            [*piece.drop_columns("html").columns, *zip(*found)], schema
        )


def _outline_hash(page: Page) -> int:
    return (
        xxh64_intdigest(
            str(sorted({element.node for element in page.elements})).encode()
        )
        >> 1
    )


def _extract_candidates(page: Page) -> tuple[str, list[tuple], list[tuple]]:
    """The text, the nodes with their parents, and the blocks that a page's markup does not rule out.

    The plain paragraphs of a declared article stand or fall with it, so one stays even where other pages have it too.
    """
    branches = {
        element.node: element.parent.node
        for element in page.elements[1:]
        if not element.is_furniture
    }
    kept = [block for block in page.blocks if not block.is_furniture]
    blocks = [
        (
            (element.region if element.is_plain_prose else element).node,
            element.is_plain_prose,
            int(element.standing),
        )
        for element, *_ in kept
    ]
    return "\n\n".join(block.text for block in kept), list(branches.items()), blocks


def _extract_node_features(page: Page) -> list[tuple]:
    """Each node's layout and texts, with their amounts of text. Texts that differ only in digits are the same."""
    features, below = Counter(), Counter()
    for element, text, _ in page.blocks:
        if not element.is_furniture:
            wording = xxh64_intdigest(text.encode().translate(None, b"0123456789")) >> 1
            features[element.node, wording, None, None] += len(text)
            below[element] += len(text)
    first_of_node, branch_chars = {}, Counter()
    for element in reversed(page.elements):
        first_of_node[element.node] = element
        branch_chars[element.node] += below[element]
        below[element.parent] += below[element]
    for node, element in first_of_node.items():
        layout = xxh64_intdigest(" ".join(element.children).encode()) >> 1
        features[
            node, layout, element.parent and element.parent.node, element.depth
        ] = branch_chars[node]
    return [(*feature, chars) for feature, chars in features.items()]


def _score_nodes(nodes: DataFrame, settings: StyleTreeConfig) -> DataFrame:
    """Combine each host's importances from the leaves up, with children weighed by their amounts of text."""
    nodes, extent = materialize_with_metrics(
        nodes, "style-nodes", depth="coalesce(max(depth), 0)"
    )
    children = summarize(nodes, ["host", "parent"], judged_chars="sum(branch_chars)")
    judged_chars = F.coalesce("judged_chars", F.lit(0))
    own_chars = F.col("own_chars")
    rare_chars = F.greatest(F.col("branch_chars") - own_chars - judged_chars, F.lit(0))
    own_varying = F.col("content") * own_chars + rare_chars
    damping = F.when(
        judged_chars + rare_chars > 0, F.pow(F.lit(settings.attenuation), "layouts")
    ).otherwise(1.0)
    gain = damping / F.greatest("branch_chars", F.lit(1))
    alone = nodes.join(
        children.withColumnRenamed("parent", "node"), ["host", "node"], "left"
    ).select(
        *nodes.columns,
        ((1 - damping) * F.col("presentation") + gain * own_varying).alias(
            "importance"
        ),
        own_varying.alias("varying"),
        gain.alias("gain"),
    )
    tree = _aggregate_branches(alone, extent.depth)
    hosts = tree.where("depth = 0").selectExpr(
        "host", "pages AS host_pages", "varying AS host_varying"
    )

    def is_noise(importance: str, varying_chars: str) -> Column:
        is_little = F.rint(F.expr(varying_chars)) < settings.max_loss * F.rint(
            "host_varying"
        )
        return (F.col(importance) < settings.min_importance) & is_little

    return salted_join(tree, hosts, "host", "node").select(
        *nodes.columns,
        "host_pages",
        "importance",
        is_noise("importance", "varying").alias("branch_is_noise"),
        ((F.col("own_chars") > 0) & is_noise("content", "content * own_chars")).alias(
            "text_is_noise"
        ),
    )


def _aggregate_branches(tree: DataFrame, depth: int) -> DataFrame:
    """Add to each node its children's final ``varying``, and ``gain`` times their ``branch_chars * importance``.

    Both sums are linear, so a node can pass what it has gathered straight to a distant ``ancestor``, with the
    ``weight`` of the path between them. That distance doubles with each step: 5,000 unclosed tags take 13 steps.
    """
    keys = ["host", "ancestor"]
    tree = materialize(
        tree.selectExpr("*", "parent AS ancestor", "double(branch_chars) AS weight"),
        "style-sums",
    )
    for steps_left in reversed(range(depth.bit_length())):
        rising = tree.where("ancestor IS NOT NULL")
        sums = summarize(
            rising,
            keys,
            count="count(*)",
            weighed="sum(weight * importance)",
            below="sum(varying)",
        )
        if steps_left:
            sums = materialize(sums, "style-branches")
            onward = tree.selectExpr(
                "host",
                "node AS ancestor",
                "ancestor AS further",
                "gain * weight AS factor",
            )
            moved = salted_join(rising, onward, keys, "node", sizes=sums)
            moved = moved.withColumns(
                {"ancestor": F.col("further"), "weight": F.expr("weight * factor")}
            )
            tree = tree.where("ancestor IS NULL").unionByName(
                moved.drop("further", "factor")
            )
        added = {
            "importance": F.expr("importance + gain * coalesce(weighed, 0)"),
            "varying": F.expr("varying + coalesce(below, 0)"),
        }
        tree = tree.join(
            sums.withColumnRenamed("ancestor", "node"), ["host", "node"], "left"
        ).withColumns(added)
        tree = materialize(tree.drop("count", "weighed", "below"), "style-sums")
    return tree


def _noise_by_outline(seen: DataFrame, trees: DataFrame) -> DataFrame:
    """The ``noisy_branches`` and ``noisy_texts`` among the nodes of each ``host`` and ``outline`` that hold text."""
    members = (
        seen.where("depth IS NOT NULL AND chars > 0")
        .select("host", "outline", "node")
        .distinct()
    )
    noisy = trees.where("branch_is_noise OR text_is_noise")
    noise = summarize(
        salted_join(
            materialize(members, "outlines"), noisy, ["host", "node"], "outline"
        ),
        ["host", "outline"],
        noisy_branches="collect_list(node) FILTER (WHERE branch_is_noise)",
        noisy_texts="collect_list(node) FILTER (WHERE text_is_noise)",
    )
    # Written out, its size is known, so that no page is shuffled while it is small enough to broadcast.
    return materialize(noise, "style-noise")


def _extract_text_batches(batches: Batches) -> Batches:
    for piece in split_batches(batches, "text"):
        found = [
            _select_main_text(page)
            for page in piece.drop_columns(["page_id", "url"]).to_pylist()
        ]
        yield piece.select(["page_id", "url"]).append_column(
            "text", pa.array(found, pa.string())
        )


def _select_main_text(page: dict) -> str:
    noisy = set(page["noisy_branches"] or ())
    noisy_texts = set(page["noisy_texts"] or ())
    for branch in page["branches"]:
        if branch["parent"] in noisy:
            noisy.add(branch["node"])
    kept = [
        (block["standing"], text)
        for block, text in zip(page["blocks"], page["text"].split("\n\n"))
        if block["node"] not in noisy
        and (block["is_prose"] or block["node"] not in noisy_texts)
    ]
    best = max((standing for standing, _ in kept), default=None)
    return "\n\n".join(text for standing, text in kept if standing == best)
