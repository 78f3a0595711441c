"""Match a page against its host's wrapper, and extract the slots that contain the article.

The wrapper identifies static template text, slots that are link lists, and where the host's pages
have most of their unique text. Explicit boilerplate hints in the markup are trusted.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from logscope.llm.web_pages.markup import HEADINGS
from logscope.llm.web_pages.wrappers import GROUP, PAGE, TEXT, Term, align

CONTAINERS = frozenset("article center div form main section table td tr".split())
NON_LAYOUT_TAGS = frozenset("aside dialog footer menu nav".split())
ARTICLE_WORDS = ("article", "entry", "post", "story")
SUBHEADINGS = HEADINGS - {"h1"}
MIN_PAGES_FOR_STATIC_TEXT = 3
MENU_LINK_SHARE = 0.8
DOMINANT_SHARE = 0.6


@dataclass(slots=True)
class _Region:
    """Terms enclosed by the same boilerplate elements, starting with the innermost such element.

    `outer` is the parent region. `may_frame` is true if all the enclosing boilerplate elements
    could be layout containers around the article.
    """

    terms: list[Term]
    outer: Self | None
    may_frame: bool


class _SubtreeStats(NamedTuple):
    """A subtree's tags, repeated tags, and text length as measured by _non_link_text_length."""

    tags: set[str]
    repeated: set[str]
    text: float


def main_text(page: Term, wrapper: Term | None) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    if wrapper:
        _copy_host_stats(page, wrapper)
    _unmark_article_containers(page)
    _strip_template(page)
    terms = (term for part in _article_parts(page) for term in part.walk())
    # Deduplicate blocks, because an unclosed headline also contains the article.
    blocks = {block for term in terms for block in term.blocks}
    return "\n\n".join(content for _, content in sorted(blocks))


def _copy_host_stats(page: Term, wrapper: Term) -> None:
    """Copy host-level statistics from the wrapper to the page's matching terms."""
    pairs = [(page, wrapper)]
    for term, host_term in pairs:
        term.pages, term.chars, term.link_chars = (
            host_term.pages,
            host_term.chars,
            host_term.link_chars,
        )
        term.wording = term.wording if term.wording == host_term.wording else None
        term.page, term.is_repeated = (
            host_term.page,
            term.is_repeated or host_term.is_repeated,
        )
        for host_run, page_run in (
            align(host_term.children, term.children) if term.children else ()
        ):
            matches = host_run * len(page_run) if len(host_run) == 1 else host_run
            if len(matches) == len(page_run):
                pairs.extend(zip(page_run, matches))


def _unmark_article_containers(page: Term) -> None:
    """Clear the boilerplate flag on elements that wrap the article, such as forms and layouts."""
    root, *nested = _iter_regions(page)
    main_regions = [r for r in nested if any(term.tag == "main" for term in r.terms)]
    if main_regions:
        _unmark_boilerplate(*main_regions)
        root, *nested = _iter_regions(page)
    h1_ids = _find_h1_term_ids(page)
    candidates = [
        region for region in nested if _could_be_article(region, root, h1_ids)
    ]
    has_h1_and_paragraph = {"h1", "p"} <= {term.tag for term in root.terms}
    if candidates and (has_h1_and_paragraph or _has_h1_term(root, h1_ids, "article")):
        candidates.insert(0, root)
    _unmark_boilerplate(
        max(
            candidates,
            key=lambda region: _non_link_text_length(region.terms),
            default=root,
        )
    )


def _iter_regions(page: Term) -> Iterator[_Region]:
    stack = [_Region([page], None, True)]
    while stack:
        region, boilerplate = stack.pop(), []
        for term in region.terms:
            for child in term.children:
                (boilerplate if child.is_furniture else region.terms).append(child)
        yield region
        for element in reversed(boilerplate):
            may_wrap_article = region.may_frame and element.tag not in NON_LAYOUT_TAGS
            stack.append(_Region([element], region, may_wrap_article))


def _unmark_boilerplate(*regions: _Region) -> None:
    for region in regions:
        while region.terms[0].is_furniture:
            region.terms[0].is_furniture = False
            region = region.outer


def _could_be_article(region: _Region, root: _Region, h1_ids: set[int]) -> bool:
    if not region.may_frame:
        return False
    if _has_h1_term(region, h1_ids, "article", "form"):
        return True
    if not {"h1", "p"} <= {term.tag for term in region.terms} or _is_header(
        region.terms[0]
    ):
        return False
    return _non_link_text_length(
        region.terms
    ) >= DOMINANT_SHARE * _non_link_text_length(region.terms + root.terms)


def _find_h1_term_ids(page: Term) -> set[int]:
    """Return the ids of terms that are or contain an h1."""
    h1_ids = set()
    for term in reversed(list(page.walk())):
        if term.tag == "h1" or not h1_ids.isdisjoint(map(id, term.children)):
            h1_ids.add(id(term))
    return h1_ids


def _has_h1_term(region: _Region, h1_ids: set[int], *tags: str) -> bool:
    return any(term.tag in tags and id(term) in h1_ids for term in region.terms)


def _strip_template(page: Term) -> None:
    """Remove boilerplate top-down, then static text and menus bottom-up."""
    elements = [(page, page.pages, False)]
    for element, page_count, in_article in elements:
        for child in element.children:
            if child.is_furniture:
                is_header = _is_header(child)
                child.children = (
                    _find_headlines(child, element, in_article) if is_header else []
                )
            if child.children:
                container_pages = child.pages if child.tag in CONTAINERS else page_count
                elements.append(
                    (
                        child,
                        container_pages,
                        in_article or child.tag in ("article", "main"),
                    )
                )
    for element, page_count, in_article in reversed(elements):
        _strip_children(element, page_count, in_article)


def _strip_children(element: Term, page_count: int, in_article: bool) -> None:
    """Remove static text and menus from an element.

    `page_count` is the number of pages that have the enclosing container. A static subheading, such
    as "Ingredients" in every recipe, is kept if more text follows it.
    """
    retained = []
    for child in element.children:
        if child.tag == TEXT:
            retained += (
                []
                if _is_template_text(child, element, page_count, in_article)
                else [child]
            )
        elif retained or in_article or not _is_static_subheading(child, page_count):
            retained += (
                child.children if child.tag == GROUP or not child.children else [child]
            )
    while retained and _is_static_subheading(retained[-1], page_count):
        retained.pop()
    element.children = retained


def _is_header(element: Term) -> bool:
    return "header" in element.label.lower()


def _find_headlines(header: Term, parent: Term, in_article: bool) -> list[Term]:
    """Return all headings of an article header; for other headers, only h1s that vary by page."""
    has_article_hint = any(
        word in (header.label + parent.label).lower() for word in ARTICLE_WORDS
    )
    has_paragraph_sibling = parent.tag != PAGE and any(
        child.tag == "p" for child in parent.children
    )
    if in_article or has_article_hint or has_paragraph_sibling:
        return _find_headings(header)
    return [
        heading
        for heading in _find_headings(header)
        if heading.tag == "h1"
        and any(term.tag == TEXT and term.wording is None for term in heading.walk())
    ]


def _is_template_text(
    text: Term, parent: Term, page_count: int, in_article: bool
) -> bool:
    is_prose = parent.tag in HEADINGS or parent.label == "p"
    is_menu = text.link_chars > MENU_LINK_SHARE * text.chars
    is_caption = (
        parent.tag in SUBHEADINGS or in_article and parent.tag in ("dt", "h1", "th")
    )
    return (
        is_menu and not is_prose or _is_static_text(text, page_count) and not is_caption
    )


def _is_static_subheading(term: Term, page_count: int) -> bool:
    return term.tag in SUBHEADINGS and all(
        _is_static_text(child, page_count) for child in term.children
    )


def _is_static_text(text: Term, page_count: int) -> bool:
    # Duplicates of a single page always match, so they are not evidence of static text.
    is_constant = text.wording is not None and text.page is None
    return is_constant and text.pages >= max(MIN_PAGES_FOR_STATIC_TEXT, page_count / 2)


def _article_parts(element: Term) -> Iterator[Term]:
    """Descend to the innermost article container, yielding skipped headlines and the container."""
    subtree_stats = _compute_subtree_stats(element)
    while container := _find_article_container(element, subtree_stats):
        if "h1" in subtree_stats[id(element)].tags - subtree_stats[id(container)].tags:
            yield from (
                heading for heading in _find_headings(element) if heading.tag == "h1"
            )
        element = container
    yield element


def _find_article_container(
    element: Term, subtree_stats: dict[int, _SubtreeStats]
) -> Term | None:
    def get_stats(term: Term) -> _SubtreeStats:
        return subtree_stats[id(term)]

    if element.tag == "article" or not element.children:
        return None
    with_article = [
        child
        for child in element.children
        if get_stats(child).tags & {"article", "main"}
    ]
    if not with_article:
        with_prose = [
            child for child in element.children if "p" in get_stats(child).repeated
        ]
    elif all(
        "article" in s.repeated and "h1" not in s.tags
        for s in map(get_stats, with_article)
    ):
        # Repeated articles without an h1 are comments or teasers if a sibling has an h1 and prose.
        with_prose = [
            child for child in element.children if "p" in get_stats(child).tags
        ]
    else:
        with_prose = with_article
    with_h1 = [child for child in with_prose if "h1" in get_stats(child).tags]
    candidates = with_h1 or with_article or element.children
    best = max(candidates, key=lambda child: get_stats(child).text)
    has_duplicate_label = (
        sum(child.label == best.label for child in candidates) > 1 and not with_h1
    )
    is_dominant = get_stats(best).text >= DOMINANT_SHARE * sum(
        get_stats(child).text for child in candidates
    )
    has_h1_and_paragraph = {"h1", "p"} <= {child.tag for child in candidates}
    is_unambiguous = (
        is_dominant and not has_duplicate_label and not has_h1_and_paragraph
    )
    return best if is_unambiguous and (with_article or best.tag in CONTAINERS) else None


def _compute_subtree_stats(element: Term) -> dict[int, _SubtreeStats]:
    """Compute stats for every subtree in one pass, so descending a deep page takes linear time."""
    subtree_stats = {}
    for term in reversed(list(element.walk())):
        tags = {term.tag}
        text_length = _non_link_text_length([term])
        repeated = {term.tag} if term.is_repeated else set()
        for child in term.children:
            child_stats = subtree_stats[id(child)]
            tags |= child_stats.tags
            repeated |= child_stats.repeated
            text_length += child_stats.text
        subtree_stats[id(term)] = _SubtreeStats(tags, repeated, text_length)
    return subtree_stats


def _non_link_text_length(terms: Iterable[Term]) -> float:
    """Return the average number of non-link characters per page, summed over the terms."""
    return sum((term.chars - term.link_chars) / term.pages for term in terms)


def _find_headings(element: Term) -> list[Term]:
    """Return the outermost headings in an element."""
    headings, stack = [], [element]
    while stack:
        term = stack.pop()
        if term.tag in HEADINGS:
            headings.append(term)
        else:
            stack += reversed(term.children)
    return headings
