"""Detect boilerplate (menus, ads, forms, comments) from a page's markup, regardless of host."""

import re

from ledgerflow.llm.html.page import HEADING_TAGS, Block, Element, Page

# A block with any other tag is a menu entry if its share of non-link text is below the minimum.
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote", "figcaption"}
_MIN_PROSE_SHARE = 0.2

# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments|responses|replies|kommentare|commentaires|comentarios)"
    r"(?: \(\d+\))?:?|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def starts_with_heading(page: Page, element: Element) -> bool:
    """Return whether the element has multiple blocks and the first is a direct child heading."""
    if element.stop_block - element.first_block < 2:
        return False
    first_element = page.blocks[element.first_block].element
    return first_element.tag in HEADING_TAGS and first_element.parent is element


def _is_marked_boilerplate(page: Page, element: Element) -> bool:
    return element.is_furniture or (
        starts_with_heading(page, element)
        and _COMMENTS_HEADING.fullmatch(page.blocks[element.first_block].text)
        is not None
    )


def _find_headline_candidates(page: Page) -> set[Element]:
    """Return every ``h1`` and the longest heading that matches the page title."""
    title_block = max(
        filter(page.is_titled_by, page.blocks),
        key=lambda block: block.prose,
        default=None,
    )
    return {
        block.element
        for block in page.blocks
        if block is title_block or block.element.tag == "h1"
    }


def _find_marked_boilerplate(page: Page, headlines: set[Element]) -> set[Element]:
    """Return the elements marked as boilerplate, excluding article wrappers.

    Wrappers can also carry names such as ``has-sidebar``. A wrapper contains a headline and most of
    the prose outside other boilerplate. If named like a header, it must contain most of all prose.
    """
    marked = {node for node in page.elements if _is_marked_boilerplate(page, node)}
    headline_counts = page.sums([block.element in headlines for block in page.blocks])
    wrapper_candidates = {
        node for node in marked if headline_counts[node] and node.tag != "header"
    }
    if not wrapper_candidates:
        return marked
    known_boilerplate = page.within((marked - wrapper_candidates).__contains__)
    all_prose = page.sums([block.prose for block in page.blocks])
    content_prose = page.sums(
        [
            block.prose * (block.element not in known_boilerplate)
            for block in page.blocks
        ]
    )

    def is_wrapper(element: Element) -> bool:
        prose = all_prose if element.is_header else content_prose
        has_multiple_blocks = element.stop_block - element.first_block > 1
        return has_multiple_blocks and 2 * prose[element] > prose[page.root]

    return marked - set(filter(is_wrapper, wrapper_candidates))


def _find_boilerplate(page: Page) -> set[Element]:
    """Return marked elements and their descendants, excluding headlines in the article header.

    A header belongs to the article if it is nested in one, or if it matches the title and there is
    no headline outside it. A top-level header is treated as the site header.
    """
    headlines = _find_headline_candidates(page)
    marked = _find_marked_boilerplate(page, headlines)
    boilerplate = page.within(marked.__contains__)
    if boilerplate.isdisjoint(headlines):
        return boilerplate
    article_headlines = (
        page.within(lambda node: node.tag in ("article", "main")) & headlines
    )
    if headlines <= boilerplate:
        article_headlines |= {
            block.element for block in page.blocks if page.is_titled_by(block)
        } & headlines
    site_boilerplate = page.within(
        lambda node: node in marked and (not node.is_header or node.parent is page.root)
    )
    return boilerplate - (article_headlines - site_boilerplate)


def count_prose_per_block(page: Page) -> list[int]:
    """Count non-link characters per block: 0 for boilerplate and menu entries, else at least 1."""
    boilerplate = _find_boilerplate(page)

    def is_content(block: Block) -> bool:
        is_paragraph = block.element.tag in _PARAGRAPH_TAGS
        is_menu_entry = not is_paragraph and block.prose < _MIN_PROSE_SHARE * len(
            block.text
        )
        return not is_menu_entry and block.element not in boilerplate

    return [max(block.prose, 1) * is_content(block) for block in page.blocks]
