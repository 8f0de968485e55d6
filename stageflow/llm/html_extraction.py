"""Main-text extraction from HTML pages, using the main slot of each host's template.

A slot is a container that occurs a fixed number of times in the template. Each text block belongs to its innermost
enclosing slot and is weighted by its element's average prose length across the host's pages, so short and long
articles resolve to the same slot. The main slot is the first one with enough weight at or after the headline.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.html_outline import CONTAINER_TAGS, ROOT, Block, Element, Outline
from stageflow.llm.html_templates import (
    ANY_LAYOUT,
    infer_templates,
    select_pages_with_host,
)
from stageflow.operators.joins import lookup_join
from stageflow.sources.storage import materialize

# Weight of repeated records, such as comments and teasers, relative to body text.
RECORD_WEIGHT = 0.25
# Minimum fraction of the highest slot weight that makes a slot a candidate for the main slot.
MIN_SLOT_WEIGHT_SHARE = 0.3


class TemplateToken(NamedTuple):
    """Statistics for a single template token."""

    is_steady: bool
    is_record: bool
    prose: float
    linked: float


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its ``html``.

    Templates are inferred from ``pages`` unless precomputed ones are provided. Static template text, link lists
    and elements marked up as boilerplate are removed. HTML entities are decoded, and whitespace within and between
    blocks is collapsed to one space. Each page uses the template for its layout, falling back to the host-wide
    template. If neither exists, token statistics are inferred from the page alone.

    Null, empty or article-less HTML yields empty text. Malformed HTML is parsed best-effort, and long HTML is never
    truncated. Rows are not deduplicated, other columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, hosts, token_lists in batches:
            templates_by_host, texts = {}, []
            for html, host, tokens in zip(
                htmls, hosts.to_pylist(), token_lists, strict=True
            ):
                if host not in templates_by_host:
                    templates_by_host[host] = _group_by_layout(tokens.as_py() or [])
                page = Outline(html.as_py(), host)
                templates_by_layout = templates_by_host[host]
                texts.append(
                    extract_page_text(
                        page,
                        templates_by_layout.get(
                            page.layout(), templates_by_layout[ANY_LAYOUT]
                        ),
                    )
                )
            yield pa.array(texts, pa.string())

    templates = infer_templates(pages) if templates is None else templates
    if "layout" not in templates.columns:
        templates = templates.withColumn("layout", F.lit(ANY_LAYOUT))
    host_tokens = templates.groupBy("host").agg(
        F.collect_list(F.struct("layout", "token", *TemplateToken._fields)).alias(
            "parts"
        )
    )
    joined = lookup_join(
        select_pages_with_host(pages),
        materialize(host_tokens),
        "host",
        spread_by="page_id",
    )
    return joined.select(
        "page_id", "url", extract("html", "host", "parts").alias("text")
    )


def extract_page_text(page: Outline, template: dict[int, TemplateToken]) -> str:
    """Return the content of the main slot's region, the headline's slot and the blocks between them."""
    token_stats = _infer_page_tokens(page) | template
    elements = page.elements
    non_boilerplate = [
        block for block in page.blocks if not elements[block.element].is_furniture
    ]
    content_blocks = [
        block
        for block in non_boilerplate
        if _is_content_block(block, elements[block.element], token_stats, template)
    ]
    headline = next(
        (block for block in non_boilerplate if _is_headline(block, page, template)),
        None,
    )
    slots, weights = _weigh_slots(page, token_stats, content_blocks, template)
    if not weights:
        return headline.text if headline else ""
    min_weight = MIN_SLOT_WEIGHT_SHARE * max(weights.values())
    candidate_slots = {slot for slot, weight in weights.items() if weight >= min_weight}

    selected_ids = {id(block) for block in (headline, *content_blocks)}
    blocks = [block for block in non_boilerplate if id(block) in selected_ids]
    headline_idx = next(
        (idx for idx, block in enumerate(blocks) if block is headline), None
    )
    candidate_indices = [
        idx
        for idx, block in enumerate(blocks)
        if slots[block.element] in candidate_slots
    ]
    main_start = next(
        (idx for idx in candidate_indices if idx >= (headline_idx or 0)),
        candidate_indices[0],
    )
    main_slot = slots[blocks[main_start].element]
    main_tokens = {
        elements[block.element].token
        for block in content_blocks
        if slots[block.element] == main_slot
    }
    similar_slots = {
        slots[block.element]
        for block in content_blocks
        if elements[block.element].token in main_tokens
    }
    mask = _region_mask(page, main_slot, candidate_slots & similar_slots)
    if headline and (headline_slot := slots[headline.element]) != ROOT:
        mask = [
            in_region or slot == headline_slot
            for in_region, slot in zip(mask, slots, strict=True)
        ]
    lead_range = range(main_start if headline_idx is None else headline_idx, main_start)
    return " ".join(
        block.text
        for idx, block in enumerate(blocks)
        if mask[block.element] or idx in lead_range
    )


def _group_by_layout(rows: list[dict]) -> dict[int, dict[int, TemplateToken]]:
    templates = {ANY_LAYOUT: {}}
    for row in rows:
        templates.setdefault(row["layout"], {})[row["token"]] = TemplateToken(
            *map(row.get, TemplateToken._fields)
        )
    return templates


def _infer_page_tokens(page: Outline) -> dict[int, TemplateToken]:
    """Infer statistics for each element token from a single page."""
    counts = Counter(element.token for element in page.elements)
    prose_chars = Counter()
    link_chars = Counter()
    for block in page.blocks:
        prose_chars[page.elements[block.element].token] += (
            len(block.text) - block.linked
        )
        link_chars[page.elements[block.element].token] += block.linked
    parent_tokens = {page.elements[element.parent].token for element in page.elements}
    return {
        token: TemplateToken(
            count == 1,
            count > 1 and token in parent_tokens,
            prose_chars[token],
            link_chars[token],
        )
        for token, count in counts.items()
    }


def _is_content_block(
    block: Block,
    element: Element,
    token_stats: dict[int, TemplateToken],
    template: dict[int, TemplateToken],
) -> bool:
    """Return whether a block is content rather than static template text or a link-list entry.

    Static text in an element that also holds content is treated as a line shared between articles and is kept.
    """
    element_stats = token_stats[element.token]
    if block.token in template and not element_stats.prose:
        return False
    is_link = (
        2 * block.linked > len(block.text)
        and element_stats.linked > element_stats.prose
    )
    return not is_link or element.in_article and element.tag == "p"


def _is_headline(
    block: Block, page: Outline, template: dict[int, TemplateToken]
) -> bool:
    element = page.elements[block.element]
    is_heading = (
        element.tag == "h1"
        or 2 * len(block.text) > len(page.title)
        and block.text in page.title
    )
    return is_heading and (element.in_article or block.token not in template)


def _weigh_slots(
    page: Outline,
    token_stats: dict[int, TemplateToken],
    content_blocks: list[Block],
    template: dict[int, TemplateToken],
) -> tuple[list[int], Counter]:
    """Return each element's slot and the weight of each slot that has content."""
    slots, multipliers = [ROOT], [1.0]
    for idx, element in enumerate(page.elements[1:], start=1):
        element_stats = token_stats[element.token]
        is_slot = (
            element.tag in CONTAINER_TAGS
            and element_stats.is_steady
            and multipliers[element.parent] == 1
        )
        slots.append(idx if is_slot else slots[element.parent])
        multipliers.append(
            RECORD_WEIGHT if element_stats.is_record else multipliers[element.parent]
        )
    sizes = [
        1 if block.token in template else len(block.text) for block in content_blocks
    ]
    size_by_token, weights = Counter(), Counter()
    for block, size in zip(content_blocks, sizes, strict=True):
        size_by_token[page.elements[block.element].token] += size
    for block, size in zip(content_blocks, sizes, strict=True):
        token = page.elements[block.element].token
        weights[slots[block.element]] += (
            multipliers[block.element]
            * token_stats[token].prose
            * size
            / size_by_token[token]
        )
    return slots, weights


def _region_mask(page: Outline, slot: int, peer_slots: set[int]) -> list[bool]:
    """Return a mask of the elements in the slot's enclosing article, the slot itself or a continuation of it.

    A continuation has the slot's token and is either distinctive (named, or a ``section``) or in ``peer_slots``.
    """
    region_root = slot
    while region_root != ROOT and page.elements[region_root].tag != "article":
        region_root = page.elements[region_root].parent
    region_root = slot if region_root == ROOT else region_root
    slot_element = page.elements[slot]
    mask = [region_root == ROOT]
    for idx, element in enumerate(page.elements[1:], start=1):
        is_continuation = element.token == slot_element.token and (
            idx in peer_slots
            or slot_element.name != ""
            or slot_element.tag == "section"
        )
        mask.append(mask[element.parent] or idx == region_root or is_continuation)
    return mask
