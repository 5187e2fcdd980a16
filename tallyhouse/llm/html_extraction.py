"""Main text extraction from web pages, using a wrapper (page template) inferred from all pages of each host.

The wrapper's text slots hold statistics that a single page cannot provide: which text is static, which is mostly
links, and where the long, variable text is. This locates the article even when it is shorter than the boilerplate.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.html_tree import BOILERPLATE_TAGS, parse
from tallyhouse.llm.runtime import (
    rows_to_batches,
    broadcast_if_small,
    map_batches,
    make_text_udf,
    batches_to_rows,
)
from tallyhouse.llm.urls import url_host
from tallyhouse.llm.wrappers import PROSE_TAGS, TEXT, Term, align, generalise
from tallyhouse.sources.scratch import materialize

MAX_LINK_SHARE = 0.7

# Maximum number of partial wrappers per host after each round of the tree aggregation.
_PARTS_PER_HOST = (4096, 64, 1)
# Wrappers above this size are sent once per shard of the host's pages instead of being joined to every page.
_MAX_JOIN_BYTES = 16 << 10
_SHARDS_PER_HOST = 256
_HOST_CACHE_SIZE = 256
_PARTIAL_WRAPPERS_SCHEMA = pa.schema(
    {"host": pa.string(), "part": pa.int64(), "wrapper": pa.binary()}
)

_Match = tuple[Term, Term]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one serialized ``wrapper`` per ``host`` from ``pages`` (``url``, ``html``), skipping pages with no host.

    A wrapper contains every node of all its host's layouts, and duplicates of an article count as one page. Only
    page trees are shuffled, not their text. Trees are merged in several rounds to spread large hosts across tasks.
    The merge order is determined by content, so the result is independent of row order and partitioning.
    """

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                (host, *_parse_with_dedup_key(html))
                for host, html in batches_to_rows(batches)
            ),
            _PARTIAL_WRAPPERS_SCHEMA,
        )

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            _merge_partial_wrappers(batches_to_rows(batches)),
            _PARTIAL_WRAPPERS_SCHEMA,
            _HOST_CACHE_SIZE,
        )

    host_pages = pages.select(url_host(F.col("url")).alias("host"), "html").filter(
        "host != '' AND html != ''"
    )
    partials = (
        map_batches(host_pages, parse_batches, _PARTIAL_WRAPPERS_SCHEMA)
        .groupBy("host", "part")
        .agg(F.min("wrapper").alias("wrapper"))
    )
    for num_parts in _PARTS_PER_HOST:
        partials = partials.withColumn(
            "part", F.pmod("part", F.lit(num_parts))
        ).repartition("host", "part")
        partials = map_batches(
            partials.sortWithinPartitions(*_PARTIAL_WRAPPERS_SCHEMA.names),
            merge_batches,
            _PARTIAL_WRAPPERS_SCHEMA,
        )
    return materialize(partials.drop("part"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace the ``text`` column of ``pages`` with each page's article text.

    Blocks appear in document order, one per line, with character references decoded and whitespace collapsed.
    ``html`` is never truncated. Null or empty HTML and pages without an article produce empty text. A page with no
    host, or whose host has no wrapper, is processed using only its own structure. Duplicate rows are preserved.

    Args:
        wrappers: Output of :func:`infer_wrappers`. Inferred from ``pages`` by default.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers

    def extract_batch(htmls: pa.Array, wrapper_blobs: pa.Array) -> list[str]:
        return [
            main_text(html, blob and _deserialize_wrapper(blob))
            for html, blob in zip(htmls.to_pylist(), wrapper_blobs.to_pylist())
        ]

    is_large = F.octet_length("wrapper") > _MAX_JOIN_BYTES
    small_wrappers = wrappers.filter(~is_large)
    large_wrappers = wrappers.filter(is_large)

    def extract_by_join(df: DataFrame) -> DataFrame:
        wrapper_lookup = broadcast_if_small(
            small_wrappers, F.octet_length("host") + F.octet_length("wrapper")
        )
        text = make_text_udf(extract_batch, pa.string())("page.html", "wrapper")
        return df.join(wrapper_lookup, "host", "left").select(
            "page", text.alias("text")
        )

    host_pages = pages.select(
        F.struct("*").alias("page"), url_host(F.col("url")).alias("host")
    )
    if large_wrappers.isEmpty():
        texts = extract_by_join(host_pages)
    else:
        sharded_hosts = broadcast_if_small(
            large_wrappers.select("host"), F.octet_length("host")
        )
        texts = extract_by_join(host_pages.join(sharded_hosts, "host", "left_anti"))
        texts = texts.union(
            _extract_by_shard(
                host_pages.join(sharded_hosts, "host", "left_semi"), large_wrappers
            )
        )
    return texts.select(
        F.col("page").withField("text", F.col("text")).alias("page")
    ).select("page.*")


def main_text(html: str | None, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page."""
    page, blocks = parse(html)
    root_match = (page, wrapper or page)
    regions = _find_article_regions(root_match)
    slots = [slot for region in regions for slot in _content_slots(region)]
    # If nearly all text is static, the host's pages are duplicates of one article, so keep the static slots.
    variable_slots = [
        (node, template)
        for node, template in slots
        if not _is_template(template, regions[0][1])
    ]
    if 4 * sum(template.chars for _, template in variable_slots) > sum(
        template.chars for _, template in slots
    ):
        slots = variable_slots
    block_indices = {index for node, _ in slots for index in node.blocks}
    if block_indices:
        headlines = [
            index
            for region in regions
            for index in _find_headlines(region, in_article=True)
        ]
        block_indices.update(
            headlines
            or [
                index
                for index in _find_headlines(root_match)
                if index < min(block_indices)
            ][-1:]
        )
    return "\n".join(blocks[index] for index in sorted(block_indices))


def _parse_with_dedup_key(html: str) -> tuple[int, bytes]:
    """Parse a page and return its deduplication key and serialized tree.

    Pages with the same article and layout share a key regardless of boilerplate and links. Single-page extraction can
    mistake a notice for the article, so the key covers all content unless ``article`` or ``main`` tags delimit it.
    """
    page, blocks = parse(html)
    root_match = (page, page)
    tagged_regions = [
        region
        for region in _find_article_regions(root_match)
        if region[0].tag in ("article", "main")
    ]
    slots = [
        node for region in tagged_regions for node, _ in _content_slots(region)
    ] or [node for node, _ in _content_slots(root_match)]
    content_nodes = set(slots or page.walk())

    def build_outline(term: Term) -> list:
        items = [blocks[index] for index in term.blocks if term in content_nodes]
        items += filter(None, map(build_outline, term.children))
        return items and [term.name, term.titles, *items]

    return (
        xxh3_64_intdigest(json.dumps(build_outline(page)).encode()) >> 1,
        page.to_bytes(),
    )


def _merge_partial_wrappers(
    partials: Iterable[tuple[str, int, bytes]],
) -> Iterator[tuple[str, int, bytes]]:
    """Merge consecutive rows with the same host and part into one wrapper."""
    for key, rows in groupby(partials, lambda row: row[:2]):
        first_blob, wrapper = next(rows)[2], None
        for *_, blob in rows:
            wrapper = wrapper or Term.from_bytes(first_blob)
            generalise(wrapper, Term.from_bytes(blob))
        yield *key, wrapper.to_bytes() if wrapper else first_blob


def _extract_by_shard(host_pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each ``page`` and its ``text``, streaming each shard of a host's pages with its wrapper sorted first."""

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_blob = wrapper = None
        for batch in batches:
            texts = []
            for html, blob in zip(batch["page"].field("html"), batch["wrapper"]):
                if blob.is_valid and blob.as_py() != current_blob:
                    wrapper = Term.from_bytes(current_blob := blob.as_py())
                texts.append(
                    None if blob.is_valid else main_text(html.as_py(), wrapper)
                )
            yield pa.record_batch(
                {"page": batch["page"], "text": pa.array(texts, pa.string())}
            )

    sharded = host_pages.withColumn(
        "share", F.pmod(F.xxhash64("page.url"), F.lit(_SHARDS_PER_HOST))
    )
    shard_wrappers = sharded.select("host", "share").distinct().join(wrappers, "host")
    sharded = sharded.unionByName(shard_wrappers, allowMissingColumns=True).repartition(
        "host", "share"
    )
    sharded = sharded.sortWithinPartitions("host", F.isnull("wrapper")).select(
        "page", "wrapper"
    )
    return sharded.mapInArrow(
        extract_batches,
        StructType([sharded.schema["page"]]).add("text", "string").toNullable(),
    ).dropna()


@lru_cache(maxsize=_HOST_CACHE_SIZE)
def _deserialize_wrapper(wrapper: bytes) -> Term:
    return Term.from_bytes(wrapper)


def _match_children(match: _Match) -> list[_Match]:
    """Pair each child of a page node with its matching wrapper node, or with itself if there is no match."""
    node, template = match
    alignment = {} if node is template else align(template.children, node.children)
    repeated_by_name = {term.name: term for term in template.children if term.repeated}
    return [
        (child, alignment.get(child) or repeated_by_name.get(child.name, child))
        for child in node.children
    ]


def _find_article_regions(match: _Match) -> list[_Match]:
    """Descend by highest content score until the text splits into paragraphs or sections, or a headline is reached."""
    while match[0].tag != "article":
        children = [
            (child, _content_score(child[1])) for child in _match_children(match)
        ]
        prose = [
            (template, score)
            for (_, template), score in children
            if template.tag in PROSE_TAGS
        ]
        containers = [
            (child, score)
            for child, score in children
            if child[1].tag not in PROSE_TAGS
        ]
        best, best_score = max(containers, key=lambda item: item[1], default=(None, 0))
        if best_score <= 2 * sum(score for _, score in prose) or any(
            _is_headline(template) for template, _ in prose
        ):
            break
        if any(
            _is_minor_sibling(best[1], sibling, match[1].seen)
            for sibling in match[1].children
        ):
            return []
        peers = [child for child, _ in containers if child[0].name == best[0].name]
        if best[1].repeated or (best[0].tag == "section" and len(peers) > 1):
            return peers
        match = best
    return [match]


def _is_minor_sibling(term: Term, sibling: Term, page_count: int) -> bool:
    """Return whether ``term`` usually co-occurs with a much higher-scoring ``sibling``.

    A page missing that sibling has no article.
    """
    return (
        _content_score(sibling) > 5 * _content_score(term)
        and term.seen + sibling.seen - page_count > term.seen / 2
    )


def _content_slots(match: _Match) -> Iterator[_Match]:
    node, template = match
    if node.name == TEXT:
        if template.link_chars <= MAX_LINK_SHARE * template.chars:
            yield match
        return
    children = [
        child for child in _match_children(match) if not _is_boilerplate(child[1])
    ]
    for child in children:
        if not _is_record(child[1]) or all(
            _content_score(child[1]) >= _content_score(sibling)
            for _, sibling in children
        ):
            yield from _content_slots(child)


def _find_headlines(match: _Match, in_article: bool = False) -> list[int]:
    """Return the block indices of ``h1`` headings that are in an article (including its header) or vary by page."""
    node, template = match
    in_article = in_article or node.tag in ("article", "main")
    if _is_boilerplate(template) and not (in_article and "header" in node.name):
        return []
    if node.tag == "h1":
        return sorted(
            index
            for slot in node.walk()
            for index in slot.blocks
            if in_article or _is_headline(template)
        )
    return [
        index
        for child in _match_children(match)
        for index in _find_headlines(child, in_article)
    ]


@lru_cache(maxsize=4096)
def _content_score(term: Term) -> float:
    """Score how likely a node is to be the article, mainly by its variable, non-link characters per page."""
    if term.name == TEXT:
        return (
            (term.chars - term.link_chars)
            / term.seen
            * (0.1 if _is_static_slot(term, term.seen) else 1)
        )
    if _is_boilerplate(term):
        return 0
    score = sum(
        _content_score(child) * min(child.seen / term.seen, 1)
        for child in term.children
    )
    if any(map(_is_headline, term.children)) or (
        term.tag in ("article", "main") and not term.repeated
    ):
        return 10 * score + 1
    return score / 2 if _is_record(term) else score


@lru_cache(maxsize=4096)
def _is_boilerplate(term: Term) -> bool:
    """Return whether a node is boilerplate.

    Forms and labels such as ``with-sidebar`` can wrap a whole page, so they count only if they contain no article.
    """
    if term.tag in BOILERPLATE_TAGS or term.tag == "header":
        return True
    if term.tag != "form" and not term.name.endswith("!"):
        return False
    tags = {node.tag for node in term.walk()}
    return not ("main" in tags or ("p" in tags and any(map(_is_headline, term.walk()))))


def _is_record(term: Term) -> bool:
    """Return whether a node is, or just wraps, a repeated multi-field container such as a comment or teaser."""
    if term.tag not in ("div", "section", "article"):
        return False
    if term.repeated:
        return term.tag != "section" and len(term.children) > 1
    body = [
        child
        for child in term.children
        if child.tag not in ("h2", "h3", "h4") and not _is_boilerplate(child)
    ]
    return len(body) == 1 and _is_record(body[0])


def _is_headline(term: Term) -> bool:
    return term.tag == "h1" and any(
        slot.name == TEXT and not _is_static_slot(slot, slot.seen)
        for slot in term.walk()
    )


def _is_template(slot: Term, region: Term) -> bool:
    """Return whether a slot's text recurs across different articles. Near-duplicates share a title and count as one."""
    return _is_static_slot(slot, region.seen) and (
        len(slot.titles) > len(slot.digests) or not _has_several_titles(region)
    )


@lru_cache(maxsize=4096)
def _has_several_titles(term: Term) -> bool:
    return len({title for slot in term.walk() for title in slot.titles}) > 1


def _is_static_slot(slot: Term, page_count: int) -> bool:
    """Return whether a slot is frequent relative to ``page_count`` and has very few distinct texts."""
    distinct_count = len(slot.digests)
    return (
        4 * slot.seen >= page_count
        and distinct_count <= 8
        and slot.seen >= 3 * distinct_count - 1
    )
