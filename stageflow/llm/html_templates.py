"""Per-host page template inference based on token equivalence classes.

Follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token is a block-level
element or text block, identified by its path. Tokens generated by the same part of a template have equal counts
on every page, so they share an occurrence vector. The template consists of the frequent equivalence classes
that are ordered and properly nested. All other text is content that fills the template's slots.

Occurrence vectors are aggregated as order-independent hashes, so a host's pages are never shuffled to a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from stageflow.llm.html_outline import Block, Outline
from stageflow.llm.tables import repartition_if_small, sanitize_text
from stageflow.llm.url_filter import url_host
from stageflow.operators.joins import lookup_join
from stageflow.schemas import BIGINT, BOOLEAN, build_schema
from stageflow.sources.storage import materialize

# Minimum support for a class, as a page count and as a fraction of the template's pages. The fraction limits
# template size to a multiple of the average page size.
MIN_PAGES = 3
MIN_SHARE = 0.1
# Minimum fraction of a class's pages on which its tokens must appear in the same order.
MIN_ORDERED_SHARE = 0.9
# Pages that share more than this fraction of their prose are treated as duplicates, not instances of a template.
MAX_FIXED_PROSE_SHARE = 0.95
# An optional class's pages are also duplicates if its text in other classes' slots exceeds this fraction of their prose.
DUPLICATE_PROSE_SHARE = 0.5

# Layout id of the host-wide template, which is inferred from all of a host's pages.
ANY_LAYOUT = 0

OCCURRENCE_TYPE = build_schema(
    layout=BIGINT,
    token=BIGINT,
    parent=BIGINT,
    is_text=BOOLEAN,
    count=BIGINT,
    prose=BIGINT,
    linked=BIGINT,
)


def select_pages_with_host(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url``, ``host`` and untruncated ``html``. ``host`` is an empty string if the URL has none."""
    return repartition_if_small(
        pages.select(
            "page_id",
            "url",
            url_host().alias("host"),
            sanitize_text("html").alias("html"),
        )
    )


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return one row per ``host``, ``layout`` and ``token``, with its ``class_id`` and enclosing ``parent_class``.

    Each host gets an ``ANY_LAYOUT`` template. If it has multiple layouts, each with at least ``min_pages`` gets one too.

    ``is_steady`` marks tokens with the same count on all their ``pages``. ``is_record`` marks tokens in a repeated
    multi-element class. ``prose`` and ``linked`` are an element's average number of content characters per page,
    outside and inside links respectively. No template is inferred for pages without a host, or for hosts with too
    few pages or only duplicates of one page.
    """
    parsed = (
        select_pages_with_host(pages)
        .where("host != ''")
        .select("host", _token_occurrences().alias("occurrences"))
    )
    page_prose = F.expr(
        "aggregate(occurrences, 0L, (so_far, found) -> so_far + IF(found.is_text, found.prose, 0))"
    )
    indexed = parsed.withColumns(
        {"page": F.monotonically_increasing_id(), "page_prose": page_prose}
    )
    exploded = indexed.select(
        "host", "page", "page_prose", F.posexplode_outer("occurrences")
    )
    occurrences = materialize(
        exploded.select("host", "page", "page_prose", "pos", "col.*")
    )
    occurrences = _expand_by_layout(occurrences, min_pages)

    tokens = materialize(_find_frequent_tokens(occurrences, min_pages, min_share))
    classes = _build_class_hierarchy(
        tokens.join(_check_class_order(occurrences, tokens), "vector")
    )

    is_text = F.col("is_text")
    class_window = Window.partitionBy("host", "class_id")
    element_window = Window.partitionBy(
        "host", F.when(is_text, F.col("parent")).otherwise(F.col("token"))
    )
    content_stats = {
        name: F.sum(F.when(is_text, -F.col(name)).otherwise(F.col(name))).over(
            element_window
        )
        / F.col("pages")
        for name in ("prose", "linked")
    }
    prose_margin = F.sum(
        F.when(is_text, -1).otherwise(MAX_FIXED_PROSE_SHARE) * F.col("prose")
    )
    flags = {
        "is_record": ~F.col("is_steady")
        & (F.count_if(~is_text).over(class_window) > 1),
        "is_template": prose_margin.over(Window.partitionBy("host", "layout")) >= 0,
    }
    id_cols = [
        _xor_with_layout(name).alias(name)
        for name in ("class_id", "parent_class", "token")
    ]
    output_cols = (
        "host",
        "layout",
        *id_cols,
        "is_text",
        "pages",
        "is_steady",
        "is_record",
        *content_stats,
    )
    return (
        classes.withColumns(content_stats | flags)
        .where("is_template")
        .select(*output_cols)
    )


def _xor_with_layout(column: str) -> Column:
    """XOR an id with the layout to make it unique across templates. Applying it again restores the original id."""
    return F.col(column).bitwiseXOR(F.col("layout"))


def _expand_by_layout(occurrences: DataFrame, min_pages: int) -> DataFrame:
    """Return all occurrences under ``ANY_LAYOUT``, plus a copy for each layout with enough pages on a multi-layout host."""
    layout_counts = (
        occurrences.where("token = parent").groupBy("host", "layout").count()
    )
    multi_layout_hosts = (
        layout_counts.groupBy("host").count().where("count > 1").select("host")
    )
    frequent_layouts = (
        layout_counts.where(F.col("count") >= min_pages)
        .join(multi_layout_hosts, "host")
        .select("host", "layout")
    )
    per_layout = lookup_join(
        occurrences,
        materialize(frequent_layouts),
        ["host", "layout"],
        spread_by="page",
        how="inner",
    )
    per_layout = per_layout.withColumns(
        {name: _xor_with_layout(name) for name in ("page", "token", "parent")}
    )
    return occurrences.withColumn("layout", F.lit(ANY_LAYOUT).cast(BIGINT)).unionByName(
        per_layout
    )


def _token_occurrences() -> Column:
    """Return a column of each page's distinct tokens in document order. Elements count only their direct text."""
    arrow_type = to_arrow_type(ArrayType(OCCURRENCE_TYPE))

    def tokenize_page(html: pa.Scalar, host: pa.Scalar) -> list[dict]:
        outline = Outline(html.as_py(), host.as_py())
        occurrences = {}
        defaults = dict(layout=outline.layout(), count=0, prose=0, linked=0)
        for node in outline.sequence:
            is_text = isinstance(node, Block)
            parent = outline.elements[node.element if is_text else node.parent]
            new_entry = dict(
                defaults, token=node.token, parent=parent.token, is_text=is_text
            )
            occurrences.setdefault(node.token, new_entry)["count"] += 1
            if is_text and not parent.is_furniture:
                for token in (node.token, parent.token):
                    occurrences[token]["prose"] += len(node.text) - node.linked
                    occurrences[token]["linked"] += node.linked
        return list(occurrences.values())

    @F.arrow_udf(ArrayType(OCCURRENCE_TYPE))
    def tokenize_pages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, hosts in batches:
            yield pa.array(
                map(tokenize_page, htmls, hosts), arrow_type, size=len(htmls)
            )

    return tokenize_pages("html", "host")


def _find_frequent_tokens(
    occurrences: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the frequent tokens with their occurrence ``vector`` hash and mean ``position``.

    The root token is its own parent and appears on every page, so it provides the total page count.
    A token that occurs k times on each of its pages is treated as k roles that each occur once.
    """
    has_fixed_count = F.min("count") == F.max("count")
    vector = F.when(has_fixed_count, F.bit_xor(F.xxhash64("page"))).otherwise(
        F.bit_xor(F.xxhash64("page", "count"))
    )
    tokens = occurrences.groupBy("host", "layout", "token", "parent", "is_text").agg(
        F.count("*").alias("pages"),
        vector.alias("vector"),
        has_fixed_count.alias("is_steady"),
        F.avg("pos").alias("position"),
        F.sum("prose").alias("prose"),
        F.sum("linked").alias("linked"),
        F.sum("page_prose").alias("page_prose"),
    )
    tokens = materialize(tokens.where(F.col("pages") >= min_pages))
    page_counts = tokens.where("token = parent").select(
        "host", "layout", F.col("pages").alias("all_pages")
    )
    tokens = lookup_join(tokens, page_counts, ["host", "layout"], spread_by="token")
    return tokens.where(F.col("pages") >= min_share * F.col("all_pages"))


def _check_class_order(occurrences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Flag each ``vector`` as ``is_ordered`` if its tokens appear in mean-position order on enough of its pages."""
    token_positions = tokens.select("token", "vector", "position")
    members = lookup_join(
        occurrences.select("page", "token", "pos"),
        token_positions,
        "token",
        spread_by="page",
        how="inner",
    )
    positions = F.sort_array(F.collect_list(F.struct("pos", "position")))[
        "position"
    ].alias("positions")
    page_positions = members.groupBy("vector", "page").agg(positions)
    ordered_share = F.avg((F.col("positions") == F.sort_array("positions")).cast("int"))
    return page_positions.groupBy("vector").agg(
        (ordered_share >= MIN_ORDERED_SHARE).alias("is_ordered")
    )


def _build_class_hierarchy(tokens: DataFrame) -> DataFrame:
    """Keep the tokens of valid classes and assign each a ``class_id`` and ``parent_class``.

    A class is valid if it is ordered and has elements, all nested within a single other class. An invalid class is
    split into one class per element, including the text that always co-occurs with it; its remaining text is
    content. Duplicates of one article also form a class, whose text is all treated as content.
    """
    is_text = F.col("is_text")
    vector = F.col("vector")
    vector_window = Window.partitionBy("host", "vector")
    class_window = Window.partitionBy("host", "class_id")
    outer_vector = F.when(~is_text, F.nullif("parent_vector", vector))
    is_nested = (
        F.min(outer_vector)
        .over(vector_window)
        .eqNullSafe(F.max(outer_vector).over(vector_window))
    )
    outer_slot_prose = F.sum(
        F.when(is_text & (F.col("parent_vector") != vector), F.col("prose")).otherwise(
            0
        )
    )
    is_optional = F.col("pages") < F.col("all_pages")
    is_duplicate = is_optional & (
        outer_slot_prose.over(vector_window)
        > DUPLICATE_PROSE_SHARE * F.col("page_prose")
    )
    is_valid = (
        F.col("is_ordered")
        & is_nested
        & F.bool_or(~is_text).over(vector_window)
        & ~is_duplicate
    )
    class_id = F.when(is_valid, F.min("token").over(vector_window)).when(
        ~is_text, F.col("token")
    )
    class_id = class_id.when(
        (F.col("parent_vector") == vector) & ~is_duplicate, F.col("parent")
    )
    classified = materialize(
        _with_parent_column(tokens, "vector")
        .withColumn("class_id", class_id)
        .dropna(subset="class_id")
    )
    parent_class = F.max(
        F.when(~is_text, F.nullif("parent_class_id", "class_id"))
    ).over(class_window)
    return _with_parent_column(classified, "class_id").withColumn(
        "parent_class", parent_class
    )


def _with_parent_column(tokens: DataFrame, column: str) -> DataFrame:
    """Self-join to add ``column`` from each token's parent element. A parent is at least as frequent as its children."""
    return tokens.join(
        tokens.select(
            F.col("token").alias("parent"), F.col(column).alias(f"parent_{column}")
        ),
        "parent",
    )
