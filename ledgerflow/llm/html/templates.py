"""Infer each host's template from the tokens of all its pages.

A token's occurrence vector holds its count on each page of its host. Tokens that a template emits
together have the same vector and form an equivalence class. Vectors are compared by a sum of
per-page hashes, which can be aggregated under any partitioning: a host's pages are never collected
in one place, and only hashes and counts are shuffled. Pages with identical prose are deduplicated
and count once.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import lengths_to_offsets
from ledgerflow.llm.batches import Columns, map_batches, to_strings
from ledgerflow.llm.html.furniture import count_prose_per_block
from ledgerflow.llm.html.page import HEADING_TAGS, Block, Page
from ledgerflow.llm.storage import store
from ledgerflow.operators.lookup import lookup_join

_DIGEST_COLUMNS = ("content", "headings", "longest")
_TOKEN_FIELDS = ("token", "slot", "count", "position", "prose", "share")
_NO_SLOT = -1
# Shares are stored as integer millionths so that their sums don't depend on page order.
_SHARE_SCALE = 10**6
# A slot holds boilerplate (``stock``) text, such as rotating ads, if on average more than this
# share of its text also appears alongside other articles.
_STOCK_SHARE = 0.9
# Split a host's template by page if its token count exceeds this multiple of the per-page average.
_PAGES_PER_TEMPLATE = 10
_TEMPLATE_AGG_SQL = "to_json(sort_array(collect_list(entry), false)) AS template"
_STOCK_AGG_SQL = "collect_set(token) FILTER (WHERE token % 2 = 0) AS stock"


def _extract_page_tokens(
    page: Page, prose_lengths: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield (token, slot, count, first position, prose length, share) for each distinct token.

    Only text tokens have a slot. An element's start token counts all prose inside the element, and
    its end token counts the prose in its own slot. A text token's share is its fraction of the
    slot's prose; any other token with prose gets a full share.
    """
    prose: Counter[int] = Counter()
    for element, length in page.sums(prose_lengths).items():
        prose[element.role] += length
    slot_by_token = {}
    for block, length in zip(page.blocks, prose_lengths):
        slot_by_token[block.token] = block.element.slot
        prose[block.token] += length
        prose[block.element.slot + 1] += length
    first_positions = {token: i for i, token in reversed(list(enumerate(page.tokens)))}
    for token, count in Counter(page.tokens).items():
        slot = slot_by_token.get(token, _NO_SLOT)
        length = prose[token]
        share = length and _SHARE_SCALE * length // (
            length if slot == _NO_SLOT else prose[slot + 1]
        )
        yield token, slot, count, first_positions[token], length, share


def _hash_blocks(blocks: Iterable[Block]) -> int:
    return (
        xxhash.xxh3_64_intdigest(
            np.array([block.token for block in blocks], "<i8").tobytes()
        )
        >> 1
    )


def _compute_page_digests(blocks: Sequence[Block]) -> tuple[int, int, int]:
    """Hash all blocks, the headings (falling back to the longest block), and the longest block."""
    longest = sorted(blocks, key=lambda block: block.prose)[-1:]
    headings = [block for block in blocks if block.element.tag in HEADING_TAGS]
    return (
        _hash_blocks(blocks),
        _hash_blocks(headings or longest),
        _hash_blocks(longest),
    )


def _build_outlines(batch: pa.RecordBatch) -> Columns:
    digests, tokens = [], []
    for page in map(Page, to_strings(batch["html"])):
        prose_lengths = count_prose_per_block(page)
        digests.append(
            _compute_page_digests(list(compress(page.blocks, prose_lengths)))
        )
        rows = list(_extract_page_tokens(page, prose_lengths)) if page.blocks else []
        tokens.append(np.array(rows, np.int64).reshape(-1, len(_TOKEN_FIELDS)))
    offsets = pa.array(lengths_to_offsets(list(map(len, tokens))), pa.int32())
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values) for values in np.concatenate(tokens).T
    )
    return {
        "host": batch["host"],
        "page_key": batch["page_key"],
        **dict(zip(_DIGEST_COLUMNS, zip(*digests))),
        **dict(zip(_TOKEN_FIELDS, list_arrays)),
    }


def _aggregate_recurring_tokens(unique_pages: DataFrame, min_pages: int) -> DataFrame:
    """Aggregate statistics for each token that appears on at least ``min_pages`` pages of a host.

    ``is_shared`` flags tokens that appear with different articles. Articles are distinguished by
    their headings, or by their longest block if all of the host's pages have the same headings.
    """
    tokens = store(
        unique_pages.select(
            "host", *_DIGEST_COLUMNS, F.inline(F.arrays_zip(*_TOKEN_FIELDS))
        )
        .groupBy("host", "token", "slot")
        .agg(
            F.count("*").alias("pages"),
            F.sum("count").alias("occurrences"),
            F.sum(F.shiftrightunsigned(F.xxhash64("content", "count"), 33)).alias(
                "vector"
            ),
            *(F.sum(name).alias(name) for name in ("position", "prose", "share")),
            F.expr("min(headings) < max(headings) AS headings_vary"),
            F.expr("min(longest) < max(longest) AS longest_varies"),
        )
        .where(f"pages >= {min_pages}")
    )
    host_stats = tokens.where("token = 0").selectExpr(
        "host", "pages AS host_pages", "headings_vary AS has_headlines"
    )
    is_shared = F.expr("if(has_headlines, headings_vary, longest_varies)")
    return lookup_join(tokens, host_stats, ["host"], "inner").withColumn(
        "is_shared", is_shared
    )


def _find_stock_texts(tokens: DataFrame) -> DataFrame:
    """Find boilerplate: text tokens shared across articles, in slots dominated by shared text."""
    shared_texts = tokens.where(f"slot != {_NO_SLOT} AND prose > 0 AND is_shared")
    slot_totals = tokens.selectExpr("host", "token - 1 AS slot", "share AS whole")
    slots = (
        shared_texts.groupBy("host", "slot")
        .agg(F.sum("share").alias("shared"))
        .join(slot_totals, ["host", "slot"])
        .where(f"shared > {_STOCK_SHARE} * whole")
    )
    return lookup_join(
        shared_texts, store(slots), ["host", "slot"], "left_semi"
    ).select("host", "token")


def _classes(tokens: DataFrame, min_share: float) -> DataFrame:
    """Return a template ``entry`` and a representative ``token`` for each class containing a tag.

    Rare classes confined to one article are excluded: they are that article's text, repeated
    across near-duplicate pages.
    """
    members_sql = "sort_array(collect_list(struct(position, token, prose / pages AS prose))) AS members"
    entry_sql = """struct(pages, size(members) AS size, members.token AS tokens, members.prose,
                      pages = occurrences AS is_single) AS entry"""
    return (
        tokens.where(f"is_shared OR pages >= {min_share} * host_pages")
        .groupBy("host", "pages", "occurrences", "vector")
        .agg(
            F.expr(members_sql),
            F.expr("min(token) FILTER (WHERE token % 2 = 1) AS token"),
        )
        .where("token IS NOT NULL")
        .selectExpr("host", "token", entry_sql)
    )


def _build_page_templates(outlines: DataFrame, entries: DataFrame) -> DataFrame:
    """For each ``page_key``, collect the host's classes and boilerplate that appear on the page."""
    occurrences = outlines.selectExpr("host", "page_key", "explode(token) AS token")
    matched = lookup_join(
        occurrences.distinct(), entries, ["host", "token"], "inner", like=occurrences
    )
    return matched.groupBy("page_key").agg(
        F.expr(_TEMPLATE_AGG_SQL), F.expr(_STOCK_AGG_SQL)
    )


def infer_templates(
    pages: DataFrame, min_pages: int, min_share: float
) -> tuple[DataFrame, DataFrame | None]:
    """Infer the ``template`` and boilerplate (``stock``) tokens of each host.

    ``pages`` must have ``host``, ``html`` and a ``page_key`` derived from both. Return one
    DataFrame keyed by ``host`` and another keyed by ``page_key`` for hosts flagged ``is_split``.
    The second is None if no host is split.

    Classes are sorted by descending support. Each records whether it occurs once per page and
    lists its tokens in order, with their mean prose lengths. A host with very many layouts or
    boilerplate texts is split: each page gets only the entries that appear on it, which bounds
    row size without changing the results.
    """
    columns = [f"{name} long" for name in _DIGEST_COLUMNS] + [
        f"{name} array<long>" for name in _TOKEN_FIELDS
    ]
    schema = f"host string, page_key long, {', '.join(columns)}"
    outlines = store(map_batches(pages, _build_outlines, schema, sized_by="html"))
    first_page = F.min_by(
        F.struct("headings", "longest", *_TOKEN_FIELDS), "page_key"
    ).alias("first")
    unique_pages = store(
        outlines.groupBy("host", "content")
        .agg(first_page)
        .select("host", "content", "first.*")
    )
    tokens = store(_aggregate_recurring_tokens(unique_pages, min_pages))
    entries = store(
        _classes(tokens, min_share).unionByName(
            _find_stock_texts(tokens), allowMissingColumns=True
        )
    )
    hosts = store(
        entries.groupBy("host")
        .agg(F.expr("sum(coalesce(entry.size, 1)) AS tokens"))
        .join(
            unique_pages.groupBy("host").agg(F.expr("avg(size(token)) AS per_page")),
            "host",
        )
        .selectExpr("host", f"tokens > {_PAGES_PER_TEMPLATE} * per_page AS is_split")
    )
    split_hosts = hosts.where("is_split").select("host")
    unsplit = lookup_join(entries, split_hosts, ["host"], "left_anti").groupBy("host")
    by_host = store(
        hosts.join(
            unsplit.agg(F.expr(_TEMPLATE_AGG_SQL), F.expr(_STOCK_AGG_SQL)),
            "host",
            "left",
        )
    )
    if split_hosts.isEmpty():
        return by_host, None
    by_page = _build_page_templates(
        lookup_join(outlines, split_hosts, ["host"], "left_semi"), entries
    )
    return by_host, store(by_page)
