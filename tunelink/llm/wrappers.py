"""Extract the main text of web pages using per-host wrapper induction.

The DOM trees of a host are merged into a template, and every page is aligned with it. Spark
then compares the text in each template slot across pages. A slot that nearly always holds the same
text is boilerplate. Slots that vary are content, and the article is the subtree in which the
content weight is concentrated.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from tunelink.llm.dom import (
    PARAGRAPH_TAGS,
    ROOT,
    BODY_TEXT_TAGS,
    Page,
    Tree,
    align_trees,
    merge,
)
from tunelink.llm.tasks import Columns, map_batches, map_groups, map_texts
from tunelink.scaling.joins import lookup_join, materialize_join_side
from tunelink.scaling.scratch import materialize, materialize_with_count, release

# Approximate number of trees merged per group. Larger hosts need additional passes.
MERGE_FAN_IN = 32
MIN_PAGES = 3
CONSTANT_TEXT_THRESHOLD = 0.9

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = """host string, shape string,
    texts array<struct<node:int, value:long, size:int, prose:int>>"""
_PATH_SCHEMA = "host string, shape_key long, count long, paths array<long>"
_SHAPE_SCHEMA = "host string, shape string, count long"
_MERGED_SCHEMA = f"{_SHAPE_SCHEMA}, group long"
_ALIGNMENT_SCHEMA = "host string, shape string, slots array<int>"
_MENU_LINK_DENSITY = 0.8
_SHARE_WITH_HEADLINE = 1 / 3
_SHARE_WITHOUT_HEADLINE = 2 / 3


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    return coalesce(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def induce_wrappers(
    pages: DataFrame, url: str = "url", markup: str = "html"
) -> DataFrame:
    """Return one row per ``host`` with its ``template`` tree and the ``slots`` that hold text.

    A slot is ``constant`` if at least ``MIN_PAGES`` pages fill it and the fraction with the same
    text is at least ``CONSTANT_TEXT_THRESHOLD``. Its ``size`` is the total length of its distinct
    texts averaged over those pages, and ``prose`` is the part of that outside links. All pages are
    counted after deduplication, and the aggregation is distributed rather than run in one task.
    """
    outlines = map_texts(
        pages, _outline_pages, _OUTLINE_SCHEMA, markup, extract_host(url)
    )
    outlines = materialize(outlines.distinct())
    shapes = materialize(outlines.groupBy("host", "shape").count())
    templates = _templates(_prune_to_shared_paths(shapes))
    alignments = map_batches(
        lookup_join(shapes, templates, "host"), _align_batches, _ALIGNMENT_SCHEMA
    )
    value_stats = (
        lookup_join(outlines, alignments, "host", "shape")
        .select("host", "slots", inline("texts"))
        .withColumn("slot", get("slots", col("node")))
        .filter(col("slot").isNotNull())
        .groupBy("host", "slot", "value")
        .agg(
            count("*").alias("pages"),
            *(F.max(name).alias(name) for name in ("size", "prose")),
        )
    )
    page_count = F.sum("pages")
    slots = value_stats.groupBy("host", "slot").agg(
        (
            (page_count >= MIN_PAGES)
            & (F.max("pages") >= CONSTANT_TEXT_THRESHOLD * page_count)
        ).alias("constant"),
        (F.sum("size") / page_count).alias("size"),
        (F.sum("prose") / page_count).alias("prose"),
    )
    slot_list = collect_list(struct("slot", "constant", "size", "prose")).alias("slots")
    return templates.join(slots.groupBy("host").agg(slot_list), "host", "left")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    id_column: str = "page_id",
    url: str = "url",
    markup: str = "html",
) -> DataFrame:
    """Return the id, URL and article ``text`` for each row of ``pages``.

    If ``wrappers`` is omitted, it is induced from ``pages``. Character references are decoded,
    whitespace is collapsed, and text blocks are joined with a space in document order.

    Null or empty markup gives an empty string, and pages are never truncated by length or depth.
    Pages without a host are grouped as one host. Extraction falls back to the page's own text when
    its host has no wrapper or too few pages, and for an ``article`` element repeated on nearly all
    of the host's pages. Duplicate rows get identical text, weight ties go to the first candidate,
    other columns are ignored, and empty input gives an empty result.
    """
    if wrappers is None:
        wrappers = induce_wrappers(pages, url, markup)
    renamed = pages.select(id_column, col(url).cast("string"), markup).toDF(
        "id", "url", "markup"
    )
    joined = lookup_join(
        renamed.withColumn("host", extract_host("url")),
        materialize_join_side(wrappers),
        "host",
    )
    schema = (
        f"id {renamed.schema['id'].dataType.simpleString()}, url string, text string"
    )
    texts = map_texts(
        joined,
        _extract_text_batch,
        schema,
        "markup",
        "host",
        "template",
        "slots",
        "id",
        "url",
    )
    return texts.toDF(id_column, url, "text")


def _outline_pages(markups: Sequence[str], hosts: pa.Array) -> Columns:
    """Return each page's host and shape, plus the hash, size and prose length of each node's text."""
    shapes, outlines = [], []
    for page in map(Page, markups):
        blocks_by_node = defaultdict(list)
        for block in page.blocks:
            blocks_by_node[block.node].append(block)
        outline = []
        for node, node_blocks in blocks_by_node.items():
            text = " ".join(block.text for block in node_blocks)
            text_hash = xxhash.xxh3_64_intdigest(text.encode()) >> 1
            outline.append(
                (node, text_hash, len(text), sum(block.prose for block in node_blocks))
            )
        shapes.append(page.tree.shape())
        outlines.append(outline)
    return hosts, shapes, outlines


def _prune_to_shared_paths(shapes: DataFrame) -> DataFrame:
    """Prune nodes whose label path occurs on only one page of the host.

    Such a node cannot match a node on another page, so its slot would add no information. Keeping
    labels such as ``id=post123`` would only make the template grow with every page.
    """
    keyed = shapes.withColumn("shape_key", xxhash64("shape"))
    singleton_paths = (
        map_batches(keyed, _hash_path_batches, _PATH_SCHEMA)
        .withColumn("path", explode("paths"))
        .groupBy("host", "path")
        .agg(F.sum("count").alias("pages"), F.min("shape_key").alias("shape_key"))
        .filter(col("pages") == 1)
        .groupBy("host", "shape_key")
        .agg(collect_list("path").alias("lone"))
    )
    pruned = map_batches(
        lookup_join(keyed, singleton_paths, "host", "shape_key"),
        _drop_singleton_paths,
        _SHAPE_SCHEMA,
    )
    return materialize(
        pruned.groupBy("host", "shape").agg(F.sum("count").alias("count"))
    )


def _hash_label_paths(tree: Tree) -> list[int]:
    """Return a hash of the label path from the root to each node."""
    paths = [0]
    for parent, label in zip(tree.parents[1:], tree.labels[1:]):
        paths.append(xxhash.xxh3_64_intdigest(f"{paths[parent]}:{label}".encode()) >> 1)
    return paths


def _hash_path_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        paths = [
            list(set(_hash_label_paths(Tree.from_shape(shape))))
            for shape in batch["shape"].to_pylist()
        ]
        yield batch["host"], batch["shape_key"], batch["count"], paths


def _drop_singleton_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    def prune_shape(shape: str, singleton_paths: list[int] | None) -> str:
        tree = Tree.from_shape(shape)
        pruned = Tree()
        node_map = {ROOT: ROOT}
        paths_to_drop = set(singleton_paths or ())
        for node, path in enumerate(_hash_label_paths(tree)):
            if node != ROOT and path not in paths_to_drop:
                node_map[node] = pruned.add(
                    node_map[tree.parents[node]], tree.labels[node]
                )
        return pruned.shape()

    for batch in batches:
        shapes = map(prune_shape, batch["shape"].to_pylist(), batch["lone"].to_pylist())
        yield batch["host"], list(shapes), batch["count"]


def _templates(shapes: DataFrame) -> DataFrame:
    """Merge each host's shapes in groups over repeated passes until one ``template`` remains."""
    group_counts = shapes.groupBy("host").agg(
        ceil(count("*") / MERGE_FAN_IN).alias("groups")
    )
    group_id = pmod(xxhash64("shape"), col("groups"))
    trees = lookup_join(shapes, group_counts, "host").withColumn("group", group_id)
    superseded = []
    while True:
        merged, pending_count = materialize_with_count(
            map_groups(trees, ["host", "group"], _merge_shape_group, _MERGED_SCHEMA),
            col("group") > 0,
        )
        release(*superseded)
        if not pending_count:
            return merged.select("host", col("shape").alias("template"))
        trees = merged.withColumn("group", floor(col("group") / MERGE_FAN_IN))
        superseded = [merged]


def _merge_shape_group(shapes: pa.Table) -> Columns:
    ordered = shapes.sort_by([("count", "descending"), ("shape", "ascending")])
    merged = reduce(merge, map(Tree.from_shape, ordered["shape"].to_pylist()))
    page_count = sum(shapes["count"].to_pylist())
    return shapes["host"][:1], [merged.shape()], [page_count], shapes["group"][:1]


def _make_aligner() -> Callable[[str, str], list[int | None]]:
    """Return a cached function that maps a shape to template slots, parsing each template once."""
    parse_template = cache(Tree.from_shape)
    return cache(
        lambda shape, template: align_trees(
            Tree.from_shape(shape), parse_template(template)
        )
    )


def _align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        slots = map(
            _make_aligner(), batch["shape"].to_pylist(), batch["template"].to_pylist()
        )
        yield batch["host"], batch["shape"], list(slots)


def _extract_text_batch(
    markups: Sequence[str],
    hosts: pa.Array,
    templates: pa.Array,
    slots: pa.Array,
    *carried: pa.Array,
) -> Columns:
    align = _make_aligner()
    wrappers_by_host = {}
    texts = []
    for row, (page, host) in enumerate(zip(map(Page, markups), hosts.to_pylist())):
        if host not in wrappers_by_host:
            slots_by_id = {slot["slot"]: slot for slot in slots[row].as_py() or ()}
            wrappers_by_host[host] = templates[row].as_py() or "", slots_by_id
        template, slots_by_id = wrappers_by_host[host]
        page_slots = [
            slots_by_id.get(slot_id) for slot_id in align(page.tree.shape(), template)
        ]
        for node in _find_duplicated_article_nodes(page, page_slots):
            page_slots[node] = None
        article_nodes = _select_article_nodes(
            page.tree, _compute_content_weights(page, page_slots)
        )
        texts.append(
            " ".join(block.text for block in page.blocks if block.node in article_nodes)
        )
    return *carried, texts


def _find_duplicated_article_nodes(
    page: Page, slots: Sequence[dict | None]
) -> set[int]:
    """Return the page's ``article`` nodes if its headline and longest block are marked constant.

    This happens when nearly all pages of a host show the same article with varying text around it.
    """
    tree, nodes = page.tree, range(len(slots))
    constant_nodes = {node for node in nodes if slots[node] and slots[node]["constant"]}
    headlines = {block.node for block in page.blocks if tree.tag(block.node) == "h1"}
    if not headlines <= constant_nodes:
        return set()
    articles = {
        ancestor
        for node in headlines
        for ancestor in tree.ancestry(node)
        if tree.tag(ancestor) == "article"
    }
    if not articles:
        return set()
    article_nodes = {
        node for node in nodes if not articles.isdisjoint(tree.ancestry(node))
    }
    longest_block = max(
        (block for block in page.blocks if block.node in article_nodes),
        key=lambda block: block.prose,
    )
    return article_nodes if longest_block.node in constant_nodes else set()


def _compute_content_weights(
    page: Page, slots: Sequence[dict | None]
) -> dict[int, float]:
    """Map each content node to its weight: the average prose length of its slot.

    A node without a slot has no cross-page statistics, so its own text is used instead.
    """
    text_lengths = defaultdict(int)
    prose_lengths = defaultdict(int)
    for block in page.blocks:
        text_lengths[block.node] += len(block.text)
        prose_lengths[block.node] += block.prose
    weights = {}
    for node, text_length in text_lengths.items():
        slot = slots[node] or {
            "constant": False,
            "size": text_length,
            "prose": prose_lengths[node],
        }
        mostly_links = slot["prose"] < (1 - _MENU_LINK_DENSITY) * slot["size"]
        if not slot["constant"] and (
            not mostly_links or page.tree.tag(node) in PARAGRAPH_TAGS
        ):
            weights[node] = slot["prose"]
    return weights


def _select_article_nodes(tree: Tree, weights: dict[int, float]) -> set[int]:
    """Return the content nodes around the headline, or around the highest-weight node if none.

    The nodes come from the enclosing ``article`` element, or else from the smallest container that
    meets the weight threshold and has no content-bearing sibling with the same label.
    """
    if not weights:
        return set()
    subtree_weights = defaultdict(float)
    headlines = [node for node in weights if tree.tag(node) == "h1"]
    for node in weights.keys() - headlines:
        for ancestor in tree.ancestry(node):
            subtree_weights[ancestor] += weights[node]
    min_weight = subtree_weights[ROOT] * (
        _SHARE_WITH_HEADLINE if headlines else _SHARE_WITHOUT_HEADLINE
    )
    ancestors = tree.ancestry(max(headlines or weights, key=weights.get))

    def is_standalone_container(node: int) -> bool:
        siblings = (
            other for other in tree.children[tree.parents[node]] if other != node
        )
        is_repeated = any(
            subtree_weights[other] and tree.labels[other] == tree.labels[node]
            for other in siblings
        )
        return not is_repeated and tree.tag(node) not in BODY_TEXT_TAGS

    containers = [
        node
        for node in ancestors
        if subtree_weights[node] >= min_weight and is_standalone_container(node)
    ]
    articles = [
        node
        for node in ancestors
        if tree.tag(node) == "article" and subtree_weights[node]
    ]
    article_root = (articles or containers)[0]
    return {node for node in weights if article_root in tree.ancestry(node)}
