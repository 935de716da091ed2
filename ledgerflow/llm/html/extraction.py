"""Extract each page's main text in two passes: infer per-host templates, then apply them."""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import Columns, map_batches, to_strings
from ledgerflow.llm.html.page import Page
from ledgerflow.llm.html.slots import Template, extract_main_blocks
from ledgerflow.llm.html.templates import infer_templates
from ledgerflow.llm.urls import extract_host
from ledgerflow.operators.lookup import lookup_join

_get_cached_template = lru_cache(maxsize=256)(Template)


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    pages = map(Page, to_strings(batch["html"]))
    templates = map(_get_cached_template, batch["template"].to_pylist())
    texts = [
        "\n\n".join(
            block.text
            for block in extract_main_blocks(page, template, boilerplate or ())
        )
        for page, template, boilerplate in zip(
            pages, templates, batch["stock"].to_pylist()
        )
    ]
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` from its full ``html``.

    Markup and text are part of a host's template if they repeat on at least ``min_pages`` pages
    that either don't all show the same article or make up ``min_share`` of the host's pages, so
    rare layouts also get a template. The article is the template slot containing most of the
    variable prose, excluding anything whose tag or attributes mark it as a menu, ad, form or
    comment. Blocks are joined by a blank line, with entities decoded and whitespace collapsed.

    Duplicate pages count once. In a slot with rotating content, a text is removed only if it
    appears on at least ``min_pages`` pages and alongside different articles.

    Extraction falls back to the page's own markup if it has no host, or if its host has too few
    pages or only duplicates of one page. Null HTML, or HTML without an article, yields empty text.
    Duplicate rows get the same text. Other columns are ignored.
    """
    typed_df = pages.selectExpr("bigint(page_id)", "string(url)", "string(html)")
    with_host_df = typed_df.withColumn("host", extract_host(F.col("url")))
    keyed_df = with_host_df.withColumn("page_key", F.xxhash64("host", "html"))
    host_templates, page_templates = infer_templates(
        keyed_df.where("host != ''").select("host", "page_key", "html"),
        min_pages,
        min_share,
    )
    joined_df = lookup_join(keyed_df, host_templates, ["host"])
    if page_templates is not None:
        split_df = lookup_join(
            joined_df.where("is_split").drop("template", "stock"),
            page_templates,
            ["page_key"],
        )
        joined_df = joined_df.where("is_split IS NOT TRUE").unionByName(split_df)
    schema = "page_id long, url string, text string"
    return map_batches(joined_df, _extract_batch, schema, sized_by="html")
