"""Extract the main text of web pages using wrappers inferred per host.

Inference uses every page without shuffling the raw HTML. Tasks pre-aggregate pages by host and shape, distinct shapes
are aligned within a fixed number of buckets per outline, and finally each host's buckets are aligned. Each merge
streams over sorted input and starts a new wrapper when the current one reaches its size limit, so large hosts need
no more memory than small ones and the wrappers are independent of the input partitioning.

Similar shapes have keys that sort together. A wrapper covers the key range from its first shape to the next wrapper's.
"""

import json
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.llm.article_slots import article_slots, heading_slots
from meancross.llm.frames import (
    broadcast_if_small,
    text_or_empty,
    unique_column_name,
    with_arrow_columns,
)
from meancross.llm.texts import blocks
from meancross.llm.url_filter import host_and_path
from meancross.llm.wrappers import TEXT, Page, Pattern, align, text_hash
from meancross.scratch import materialize

PARTS_PER_OUTLINE = 64
HTML_BYTES_PER_BLOCK = 1 << 22
# Start a new wrapper once the current one has this many more elements than the next shape.
MAX_WRAPPER_SIZE = 5_000
# Text inside the article is treated as template text only if it appears on every page, over at least this many pages.
MIN_PAGES_FOR_NOTICE = 4
PARTIAL_SCHEMA = "host string, shape string, wrapper string"


class _Guide(NamedTuple):
    """A `wrapper`, its main `article` slots, and the subset of those that are body text, not headings (`story`)."""

    wrapper: Pattern
    article: set[Pattern]
    story: set[Pattern]

    @classmethod
    def from_json(cls, text: str) -> "_Guide":
        wrapper_json, indices_json = text.split("\n")
        nodes = list(Pattern.from_json(wrapper_json).walk())
        article = {nodes[index] for index in json.loads(indices_json)}
        return cls(nodes[0], article, article - heading_slots(nodes[0]))


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Return one row per inferred wrapper: `host`, first `shape` key and `wrapper` (JSON for `Pattern.from_json`).

    Only hosts with highly varied markup get multiple wrappers. URLs without a host are grouped under the empty string.
    """
    host_pages = pages.select(
        host_and_path(url)["host"].alias("host"), text_or_empty(html).alias("html")
    )
    shapes = host_pages.mapInArrow(_aggregate_shapes, PARTIAL_SCHEMA)
    first_byte = F.conv(F.substring_index("shape", "-", -1).substr(1, 2), 16, 10).cast(
        "int"
    )
    bucket_keys = {
        "outline": F.substring_index("shape", "-", 2),
        "part": F.floor(first_byte * PARTS_PER_OUTLINE / 256),
    }
    return _merge_wrappers_by_key(
        _merge_wrappers_by_key(shapes.withColumns(bucket_keys), ["host", *bucket_keys]),
        ["host"],
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a `text` column with the article's headline and blocks, decoded, cleaned and space-joined in page order.

    `wrappers` are inferred from `pages` by default. Pages or subtrees not covered by a wrapper fall back to the
    page's own statistics, as do pages whose URL is null or has no host. Null or empty HTML yields an empty string.
    If a page has no body text in its host's usual article region, one is chosen from its layout using host statistics.
    Pages are never truncated, duplicate rows get the same text, and empty input returns no rows.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url, html)
    host_col, shape_col, guide_col = (
        unique_column_name(pages, name)
        for name in ("wrapper_host", "wrapper_shape", "guide")
    )
    host_wrappers = wrappers.filter(F.col("host") != "").select(
        "host", "shape", "wrapper"
    )
    guides = with_arrow_columns(
        host_wrappers,
        ["wrapper"],
        "guide string",
        lambda block: [_serialize_guides(block)],
    ).drop("wrapper")
    guides = materialize(guides)
    start_keys = guides.groupBy("host").agg(
        F.sort_array(F.collect_list("shape")).alias("starts")
    )
    multi_wrapper_hosts = start_keys.filter(F.size("starts") > 1)
    with_host = pages.withColumn(host_col, host_and_path(url)["host"])
    if multi_wrapper_hosts.isEmpty():
        with_guide = with_host.join(
            broadcast_if_small(guides.drop("shape").toDF(host_col, guide_col)),
            host_col,
            "left",
        )
    else:
        with_start_keys = with_host.join(
            broadcast_if_small(materialize(start_keys).toDF(host_col, shape_col)),
            host_col,
            "left",
        )
        with_wrapper_key = with_arrow_columns(
            with_start_keys,
            [html, shape_col],
            f"{shape_col} string",
            _find_wrapper_keys,
        )
        with_guide = with_wrapper_key.join(
            broadcast_if_small(guides.toDF(host_col, shape_col, guide_col)),
            [host_col, shape_col],
            "left",
        )
    return with_arrow_columns(
        with_guide.drop(host_col, shape_col), [html, guide_col], "text string", _extract
    ).drop(guide_col)


def _shape_key(pattern: Pattern) -> str:
    """Build a sort key from hashes of a page's outline (leading markup and top-level labels) and its full shape."""
    features = pattern.lead(), [child.label for child in pattern.parts], pattern
    return "-".join(
        xxhash.xxh3_64_hexdigest(str(feature).encode()) for feature in features
    )


def _find_wrapper_keys(pages: pa.Array, starts: pa.Array) -> list[pa.Array]:
    """Return the start key of the wrapper covering each page, given its host's sorted start keys in `starts`."""

    def find_start_key(html: str, start_keys: pa.Array) -> str:
        page_key = _shape_key(Page.parse(html).pattern) if len(start_keys) > 1 else ""
        return str(start_keys[bisect_right(start_keys, page_key, lo=1, key=str) - 1])

    pairs = zip(pages.fill_null("").to_pylist(), starts)
    return [
        pa.array(
            [
                find_start_key(html, host_keys.values) if host_keys.is_valid else None
                for html, host_keys in pairs
            ],
            pa.string(),
        )
    ]


def _aggregate_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "html", HTML_BYTES_PER_BLOCK):
        wrappers_by_key: dict[tuple[str, str], Pattern] = {}
        for host, html in zip(block["host"].to_pylist(), block["html"].to_pylist()):
            wrapper = Page.parse(html).as_wrapper()
            existing = wrappers_by_key.setdefault((host, _shape_key(wrapper)), wrapper)
            if existing is not wrapper:
                existing.absorb(wrapper)
        rows = [
            (host, shape, wrapper.to_json())
            for (host, shape), wrapper in wrappers_by_key.items()
        ]
        yield pa.record_batch(
            list(map(list, zip(*rows))), names=["host", "shape", "wrapper"]
        )


def _merge_wrappers_by_key(
    partial_wrappers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge partial wrappers grouped by `keys`, labelling each result with the key of its first shape."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for block in blocks(batches, "wrapper") for row in block.to_pylist()
        )
        for _, group in groupby(rows, itemgetter(*keys)):
            shapes = (
                (key, _merge_patterns(shape_rows))
                for key, shape_rows in groupby(group, itemgetter("host", "shape"))
            )
            (host, shape), wrapper = next(shapes)
            for (_, next_shape), next_wrapper in shapes:
                if _size(wrapper) < MAX_WRAPPER_SIZE + _size(next_wrapper):
                    wrapper.absorb(next_wrapper)
                    continue
                wrapper.share_template_texts(next_wrapper)
                yield pa.record_batch(
                    {"host": [host], "shape": [shape], "wrapper": [wrapper.to_json()]}
                )
                shape, wrapper = next_shape, next_wrapper
            yield pa.record_batch(
                {"host": [host], "shape": [shape], "wrapper": [wrapper.to_json()]}
            )

    return (
        partial_wrappers.repartition(*keys)
        .sortWithinPartitions(*keys, "shape")
        .mapInArrow(merge_partition, PARTIAL_SCHEMA)
    )


def _size(wrapper: Pattern) -> int:
    return sum(1 for _ in wrapper.walk())


def _merge_patterns(rows: Iterator[dict]) -> Pattern:
    wrappers = (Pattern.from_json(row["wrapper"]) for row in rows)
    merged = next(wrappers)
    for wrapper in wrappers:
        merged.absorb(wrapper)
    return merged


def _serialize_guides(wrappers: pa.Array) -> pa.Array:
    return pa.array(
        [
            _serialize_guide(Pattern.from_json(wrapper))
            for wrapper in wrappers.to_pylist()
        ],
        pa.string(),
    )


def _serialize_guide(wrapper: Pattern) -> str:
    """Serialize a wrapper for `_Guide.from_json`, pruning text hashes since extraction only needs the template's."""
    article = article_slots(wrapper)
    for slot in wrapper.walk():
        if slot.evidence and not slot.evidence.template_texts():
            slot.evidence = slot.evidence._replace(fixed=[], stories=[0, 0])
    article_indices = [
        index for index, node in enumerate(wrapper.walk()) if node in article
    ]
    return f"{wrapper.to_json()}\n{json.dumps(article_indices)}"


def _extract(pages: pa.Array, guides: pa.Array) -> list[pa.Array]:
    parsed_guides = {
        text: _Guide.from_json(text) for text in guides.unique().drop_null().to_pylist()
    }
    pairs = zip(pages.fill_null("").to_pylist(), guides.to_pylist())
    return [
        pa.array(
            [
                _main_text(Page.parse(html), parsed_guides.get(guide))
                for html, guide in pairs
            ],
            pa.string(),
        )
    ]


def _main_text(page: Page, guide: _Guide | None) -> str:
    alignment = (
        {
            page_node: wrapper_node
            for wrapper_node, page_node in guide.wrapper.counterparts(page.pattern)
        }
        if guide
        else {}
    )

    def get_content_blocks(slot: Pattern) -> list[int]:
        stats = alignment[slot].evidence if slot in alignment else None
        template_hashes = (
            stats.template_texts()
            if stats and stats.pages >= MIN_PAGES_FOR_NOTICE
            else None
        )
        return [
            i
            for i in slot.blocks
            if not template_hashes
            or text_hash(page.blocks[i].text) not in template_hashes
        ]

    if any(
        wrapper_node in guide.story and get_content_blocks(page_node)
        for page_node, wrapper_node in alignment.items()
    ):
        slots = {
            page_node
            for page_node, wrapper_node in alignment.items()
            if wrapper_node in guide.article
        }
        if unmatched_slots := {
            node
            for node in page.pattern.walk()
            if node.label == TEXT and node not in alignment
        }:
            slots |= article_slots(page.as_wrapper()) & unmatched_slots
    else:
        slots = article_slots(_with_evidence(page, alignment))
    return " ".join(
        page.blocks[i].text
        for i in sorted(i for slot in slots for i in get_content_blocks(slot))
    )


def _with_evidence(page: Page, alignment: dict[Pattern, Pattern]) -> Pattern:
    """Return the page's pattern with wrapper statistics averaged per page, so rare and common layouts weigh equally."""
    pattern = page.as_wrapper()
    for page_node, wrapper_node in alignment.items():
        page_node.repeated |= wrapper_node.repeated
        if stats := wrapper_node.evidence:
            avg_chars, avg_link_chars = (
                -(-total // stats.pages) for total in (stats.characters, stats.linked)
            )
            page_node.evidence = stats._replace(
                pages=1, characters=avg_chars, linked=avg_link_chars
            )
    return pattern
