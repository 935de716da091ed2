"""Match a host's template against a page and extract the page's main content."""

import json
from collections.abc import Collection, Mapping, Sequence
from itertools import chain, compress

from ledgerflow.llm.html.furniture import starts_with_heading, count_prose_per_block
from ledgerflow.llm.html.page import HEADING_TAGS, TEXT_TAGS, Block, Element, Page

# Minimum share of its parent's prose that a child needs to become the main slot: when it contains
# the headline, when it is part of the host's template, and otherwise.
_SHARE_WITH_HEADLINE = 0.25
_SHARE_IN_TEMPLATE = 0.6
_SHARE_ALONE = 0.8
# Pages are treated as duplicates if the template accounts for more than this share of their prose.
_DUPLICATE_SHARE = 0.8
# With this many prose characters, the headline's container can be an article whatever its share.
_ARTICLE_PROSE_CHARS = 500


class Template:
    """A host's equivalence classes from ``infer_templates``, in descending order of support."""

    def __init__(self, description: str | None) -> None:
        self._classes = json.loads(description or "[]")
        self._places = {
            token: (class_id, rank)
            for class_id, entry in enumerate(self._classes)
            for rank, token in enumerate(entry["tokens"])
        }

    def _first_invalid(self, positions: Sequence[tuple[int, int]]) -> int | None:
        """Return the first class that is out of order, incomplete or badly nested, if any.

        When two classes overlap instead of nesting, return the one with lower support.
        """
        open_classes: list[int] = []
        expected_ranks: dict[int, int] = {}
        for class_id, rank in positions:
            if rank != expected_ranks.get(class_id, 0):
                return class_id
            if rank == 0:
                open_classes.append(class_id)
            elif open_classes[-1] != class_id:
                return max(class_id, open_classes[-1])
            expected_ranks[class_id] = (rank + 1) % len(
                self._classes[class_id]["tokens"]
            )
            if expected_ranks[class_id] == 0:
                open_classes.pop()
        return open_classes[-1] if open_classes else None

    def valid_tokens(self, page: Page) -> dict[int, float | None]:
        """Return the tokens of the classes that are correctly ordered and nested on this page.

        Each token maps to its mean prose length across the host's pages, or to None if its class
        repeats within a page.
        """
        positions = [
            self._places[token] for token in page.tokens if token in self._places
        ]
        while (invalid_class := self._first_invalid(positions)) is not None:
            positions = [
                position for position in positions if position[0] != invalid_class
            ]
        return {
            token: mean_prose if entry["is_single"] else None
            for entry in (
                self._classes[index] for index in {index for index, _ in positions}
            )
            for token, mean_prose in zip(entry["tokens"], entry["prose"])
        }


def _find_headline(
    page: Page, lengths: Sequence[int], weights: Mapping[Element, float]
) -> int | None:
    """Return the article's first block index, if the title, an ``h1`` or ``article`` marks it."""
    headings = [
        i
        for i, block in enumerate(page.blocks)
        if lengths[i] and block.element.tag in HEADING_TAGS
    ]
    titles = [i for i in headings if page.is_titled_by(page.blocks[i])]
    h1_headings = [i for i in headings if page.blocks[i].element.tag == "h1"]
    articles = [
        elem for elem in page.elements if elem.tag == "article" and weights[elem]
    ]
    article_starts = (
        [max(articles, key=weights.__getitem__).first_block] if articles else []
    )
    return next(
        chain(sorted({*titles} & {*h1_headings}), h1_headings, titles, article_starts),
        None,
    )


def _is_standalone_article(
    element: Element, siblings: Sequence[Element], weight: float
) -> bool:
    """Return whether an element is a complete article rather than one of several sections."""
    is_section = (
        element.tag == "section"
        or sum(elem.role == element.role for elem in siblings) > 1
    )
    return element.tag == "article" or (
        weight >= _ARTICLE_PROSE_CHARS and not is_section
    )


def _find_inner_slot(
    slot: Element,
    weights: Mapping[Element, float],
    template_tokens: Collection[int],
    headline: int | None,
) -> Element | None:
    """Return the child that contains the entire article, or None if no single child does."""
    nonempty = [child for child in slot.children if weights[child]]
    containers = [child for child in nonempty if child.tag not in TEXT_TAGS]
    if not containers:
        return None
    for child in containers:
        has_headline_and_body = headline in range(
            child.first_block, child.stop_block - 1
        )
        meets_min_share = weights[child] >= _SHARE_WITH_HEADLINE * weights[slot]
        if has_headline_and_body and (
            meets_min_share or _is_standalone_article(child, nonempty, weights[child])
        ):
            return child
    largest = max(containers, key=weights.__getitem__)
    min_share = _SHARE_IN_TEMPLATE if largest.role in template_tokens else _SHARE_ALONE
    has_peers = any(
        child.tag == "p" or child.role == largest.role
        for child in nonempty
        if child is not largest
    )
    return (
        largest
        if weights[largest] >= min_share * weights[slot] and not has_peers
        else None
    )


def _count_template_prose(
    page: Page,
    boilerplate: Collection[int],
    tokens: Mapping[int, float | None],
    lengths: Sequence[int],
) -> list[int] | None:
    """Return each block's prose length if it is template or boilerplate text, otherwise 0.

    Return None if the page is one of many duplicates, which reveal nothing about their template.
    """
    template_lengths = [
        length * (block.token in tokens or block.token in boilerplate)
        for block, length in zip(page.blocks, lengths)
    ]
    threshold = _DUPLICATE_SHARE * (tokens.get(page.root.role) or 0)
    if sum(template_lengths) < sum(lengths):
        return None if sum(template_lengths) > threshold else template_lengths
    # The page has no unique prose: either it has no article, or many pages share the same one.
    boilerplate_slots = {
        block.element.slot for block in page.blocks if block.token in boilerplate
    }
    mean_boilerplate = sum(tokens.get(slot + 1) or 0 for slot in boilerplate_slots)
    has_headline = _find_headline(page, lengths, page.sums(lengths)) is not None
    return (
        None
        if has_headline or sum(template_lengths) + mean_boilerplate > threshold
        else template_lengths
    )


def _find_record_list_elements(
    page: Page, tokens: Mapping[int, float | None]
) -> set[Element]:
    """Return all elements in lists of repeated records (e.g. comments) under a template heading."""
    headline_counts = page.sums(
        [
            block.token not in tokens
            and (block.element.tag == "h1" or page.is_titled_by(block))
            for block in page.blocks
        ]
    )

    def is_record_list(element: Element) -> bool:
        if not starts_with_heading(page, element) or headline_counts[element]:
            return False
        records = [child for child in element.children[1:] if not child.is_furniture]
        return (
            page.blocks[element.first_block].token in tokens
            and len({record.role for record in records}) == 1
            and records[0].tag not in TEXT_TAGS
            and (len(records) > 1 or tokens.get(records[0].role, 0) is None)
        )

    return page.within(is_record_list) if headline_counts[page.root] else set()


def extract_main_blocks(
    page: Page, template: Template, boilerplate: Collection[int] = ()
) -> list[Block]:
    """Return the main slot's blocks from the headline onward, excluding template text.

    ``boilerplate`` holds the tokens of texts that the host rotates across its pages.
    """
    tokens, prose_lengths = template.valid_tokens(page), count_prose_per_block(page)
    if (
        template_lengths := _count_template_prose(
            page, set(boilerplate), tokens, prose_lengths
        )
    ) is None:
        tokens, template_lengths = {}, [0] * len(prose_lengths)
    record_elements = _find_record_list_elements(page, tokens)
    content_lengths = [
        (length - template_length) * (block.element not in record_elements)
        for block, length, template_length in zip(
            page.blocks, prose_lengths, template_lengths
        )
    ]

    # Weight template slots by their mean prose length across the host, not their length here.
    prose_totals, template_totals, content_totals = map(
        page.sums, (prose_lengths, template_lengths, content_lengths)
    )
    weights = {
        elem: max((tokens.get(elem.role) or length) - template_totals[elem], 1)
        * (content_totals[elem] > 0)
        for elem, length in prose_totals.items()
    }
    headline, slot = _find_headline(page, content_lengths, weights), page.root
    while slot.tag != "article" and (
        inner := _find_inner_slot(slot, weights, tokens, headline)
    ):
        slot = inner
    start = slot.first_block if headline is None else min(slot.first_block, headline)
    return [page.blocks[i] for i in range(start, slot.stop_block) if content_lengths[i]]
