"""Wrappers: union-free regular expressions over a host's token streams.

A wrapper is built from one page and generalised by aligning it with others (Crescenzi et al.,
"RoadRunner: Towards Automatic Data Extraction from Large Web Sites", 2001). Text mismatches become
slots, differing repeat counts become repeated groups, and terms found on only one side become
optional. Two wrappers align in the same way, so a host's pages can be split across any number of
tasks. Pages can nest arbitrarily deep, so all tree traversals are iterative.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby, islice
from operator import attrgetter
from zlib import crc32

from logscope.llm.web_pages.markup import END, HEADINGS, StartTag, Text, Token

TEXT, GROUP, PAGE = "#text", "#group", "#page"
# Without an id or class, these tags are layout containers, so short runs are matched by position.
LAYOUT_TAGS = frozenset(["div", "section", "table", "td", "tr"])
MAX_LAYOUT_RUN = 6
MAX_GROUP_LENGTH = 4
# Headings that identify an unnamed section as boilerplate.
BOILERPLATE_HEADING = re.compile(
    r"(?i)\d+ (?:comments?|repl(?:y|ies)|responses?)|(?:reader )?comments(?: \(\d+\))?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|advertisement"
)


@dataclass(slots=True)
class Term:
    """An element, text or group node, with statistics over the pages that contain it.

    Terms align only if their labels are equal. `wording` is the hash of the text, or None once the
    text has varied (a slot). Likewise, `page` is the content hash of the source page, or None once
    the text has been seen on distinct pages.
    """

    label: str
    tag: str
    is_furniture: bool = False
    is_optional: bool = False
    is_repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    wording: int | None = None
    page: int | None = None
    children: list[Term] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def __str__(self) -> str:
        """Render the expression, with TEXT for static text and SLOT for variable text."""
        rendered: dict[int, str] = {}
        for term in reversed(list(self.walk())):
            inner = " ".join(rendered.pop(id(child)) for child in term.children)
            if term.tag == TEXT:
                inner = "SLOT" if term.wording is None else "TEXT"
            elif term.tag not in (GROUP, PAGE):
                inner = f"<{term.tag}>{inner}</{term.tag}>"
            suffix = ("", "?", "+", "*")[term.is_optional + 2 * term.is_repeated]
            rendered[id(term)] = f"({inner}){suffix}" if suffix else inner
        return rendered[id(self)]

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            yield term
            terms.extend(term.children)

    def shape(self) -> str:
        """Return the structure without text or stats. Same-shape pages align term by term."""
        return repr(
            [(term.label, term.is_repeated, len(term.children)) for term in self.walk()]
        )

    def to_json(self) -> str:
        """Serialize the wrapper for transfer between tasks, omitting page text."""
        rows = [(*_STORED_FIELDS(term), len(term.children)) for term in self.walk()]
        return json.dumps(rows, separators=(",", ":"))

    @classmethod
    def from_json(cls, content: str) -> Term:
        """Deserialize a wrapper produced by to_json."""
        rows = json.loads(content)
        terms = [cls(*row[:-1]) for row in rows]
        descendants = iter(terms[1:])
        for term, row in zip(terms, rows):
            term.children = list(islice(descendants, row[-1]))
        return terms[0]


_STORED_FIELDS = attrgetter(*Term.__slots__[:-2])
Run = list[Term]
# (target term, term to merge into it, whether both come from the same page)
Merge = tuple[Term, Term, bool]


def build_page_wrapper(tokens: list[Token]) -> Term:
    """Build the wrapper for a single page. Its text terms store the page's indexed text blocks."""
    stack = [Term(PAGE, PAGE)]
    texts = []
    content_hash = 0
    boilerplate_hash = 0
    # Number of open boilerplate elements, and of outermost open elements that contain an h1.
    boilerplate_depth = h1_depth = 0
    for token in tokens:
        if token is END:
            element = stack.pop()
            boilerplate_depth -= element.is_furniture
            stack[-1].children.append(
                _finalize_element(element, is_titled=h1_depth > len(stack))
            )
            if h1_depth > len(stack) or element.tag == "h1" and element.children:
                h1_depth = len(stack)
        elif isinstance(token, StartTag):
            label = token.name + "!" * token.is_furniture
            stack.append(Term(label, token.tag, token.is_furniture))
            boilerplate_depth += token.is_furniture
        else:
            texts.append(_make_text_term(token, len(texts)))
            stack[-1].children.append(texts[-1])
            if boilerplate_depth:
                boilerplate_hash = crc32(
                    texts[-1].wording.to_bytes(4), boilerplate_hash
                )
            else:
                content_hash = crc32(texts[-1].wording.to_bytes(4), content_hash)
    # Pages that differ only in boilerplate are treated as duplicates.
    for text in texts:
        text.page = content_hash or boilerplate_hash
    return _finalize_element(stack[0], is_titled=h1_depth > 0)


def generalise(wrapper: Term, other: Term, same_page: bool = False) -> Term:
    """Merge two wrappers with the same label into one that covers both. Mutates both inputs."""
    stack = [(wrapper, other, same_page)]
    while stack:
        stack += reversed(_merge(*stack.pop()))
    return wrapper


def align(left_terms: list[Term], right_terms: list[Term]) -> Iterator[tuple[Run, Run]]:
    """Align runs of equal labels in two sequences, pairing unmatched runs with an empty run.

    Ties go to the earliest run on the left. Runs with an id or class match even out of order,
    because partial wrappers list a host's layouts in the order they were encountered.
    """
    labels = _labels(left_terms)
    if labels == _labels(right_terms) and len(set(labels)) == len(labels):
        yield from (([a], [b]) for a, b in zip(left_terms, right_terms))
        return
    left = _split_into_runs(_wrap_matching_groups(right_terms, left_terms))
    right = _split_into_runs(_wrap_matching_groups(left_terms, right_terms))
    left_pos = right_pos = 0
    run_labels = (tuple(run[0].label for run in runs) for runs in (left, right))
    pairs = _longest_common_subsequence(*run_labels)
    moved = _match_moved_runs(left, right, pairs)
    for i, j in [*pairs, (len(left), len(right))]:
        yield from ((left[idx], moved.get(idx, [])) for idx in range(left_pos, i))
        yield from (([], run) for run in right[right_pos:j] if run)
        if i < len(left):
            yield left[i], right[j]
        left_pos, right_pos = i + 1, j + 1


def _match_moved_runs(
    left: list[Run], right: list[Run], pairs: list[tuple[int, int]]
) -> dict[int, Run]:
    """Match unpaired left runs that have an id or class, emptying the matched `right` entries."""
    matches, moved = dict(pairs), {}
    unmatched: dict[str, list[int]] = {}
    for j in sorted(set(range(len(right))) - set(matches.values()), reverse=True):
        if "." in right[j][0].label:
            unmatched.setdefault(right[j][0].label, []).append(j)
    for i, run in enumerate(left if unmatched else ()):
        if i not in matches and unmatched.get(run[0].label):
            j = unmatched[run[0].label].pop()
            moved[i], right[j] = right[j], []
    return moved


def _merge(wrapper: Term, other: Term, same_page: bool) -> list[Merge]:
    """Shallow-merge two terms, and return the pending merges of their children in order."""
    if not same_page:
        wrapper.pages += other.pages
    wrapper.is_optional |= other.is_optional
    wrapper.is_repeated |= other.is_repeated
    if wrapper.tag == TEXT:
        wrapper.chars += other.chars
        wrapper.link_chars += other.link_chars
        wrapper.wording = wrapper.wording if wrapper.wording == other.wording else None
        wrapper.page = wrapper.page if wrapper.page == other.page else None
        wrapper.blocks += other.blocks if same_page else []
        return []
    children, merges = [], []
    for left, right in align(wrapper.children, other.children):
        if not left or not right:
            for term in left or right:
                term.is_optional = True
        elif len(left) == len(right):
            merges += [
                (target, source, same_page) for target, source in zip(left, right)
            ]
        else:
            merges += [
                *_plan_run_merges(left),
                *_plan_run_merges(right),
                (left[0], right[0], same_page),
            ]
            left = left[:1]
        children += left or right
    wrapper.children = children
    return merges


def _merge_run(run: Run) -> Term:
    """Merge siblings with the same label into one repeated term. Mutates the input terms."""
    for merge in _plan_run_merges(run):
        generalise(*merge)
    return run[0]


def _plan_run_merges(run: Run) -> list[Merge]:
    """Mark same-label siblings as repeated, and return the merges that combine them into the first.

    Divide and conquer avoids aligning each of thousands of dissimilar siblings against the
    accumulated result of all the previous ones.
    """
    run[0].is_repeated, middle = True, len(run) // 2
    if not middle:
        return []
    return [
        *_plan_run_merges(run[:middle]),
        *_plan_run_merges(run[middle:]),
        (run[0], run[middle], True),
    ]


def _make_text_term(text: Text, index: int) -> Term:
    term = Term(TEXT, TEXT, chars=len(text.content), link_chars=text.link_chars)
    term.wording, term.blocks = crc32(text.content.encode()), [(index, text.content)]
    return term


def _finalize_element(element: Term, is_titled: bool) -> Term:
    """Drop empty children, collapse repeats, and label layout elements by their first child."""
    children = [
        child for child in element.children if child.children or child.tag == TEXT
    ]
    if children and element.label in LAYOUT_TAGS:
        element.label += f">{children[0].tag}"
    if element.tag == "article" and is_titled:
        element.label += "+h1"
    elif (
        element.tag in ("div", "section")
        and children
        and _is_boilerplate_heading(children[0])
    ):
        element.label, element.is_furniture = element.label.rstrip("!") + "!", True
    element.children = (
        _collapse_tandem_repeats(_collapse_runs(children))
        if len(children) > 1
        else children
    )
    return element


def _is_boilerplate_heading(term: Term) -> bool:
    blocks = (
        term.children[0].blocks if term.tag in HEADINGS and term.tag != "h1" else ()
    )
    return any(BOILERPLATE_HEADING.fullmatch(content) for _, content in blocks)


def _collapse_runs(terms: list[Term]) -> list[Term]:
    collapsed = []
    for run in _split_into_runs(terms):
        is_layout = ">" in run[0].label and len(run) <= MAX_LAYOUT_RUN
        collapsed += run if is_layout or len(run) == 1 else [_merge_run(run)]
    return collapsed


def _collapse_tandem_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a term sequence, such as dt dd dt dd, into a group."""
    labels, collapsed, start = _labels(terms), [], 0
    while start < len(terms):
        for length in range(2, MAX_GROUP_LENGTH + 1):
            pattern, stop = labels[start : start + length], start + length
            while (
                len(set(pattern)) == length and labels[stop : stop + length] == pattern
            ):
                stop += length
            if stop > start + length:
                repeats = [
                    _make_group(terms[i : i + length])
                    for i in range(start, stop, length)
                ]
                collapsed.append(_merge_run(repeats))
                start = stop
                break
        else:
            collapsed.append(terms[start])
            start += 1
    return collapsed


def _wrap_matching_groups(other: list[Term], terms: list[Term]) -> list[Term]:
    """Wrap single occurrences of the other side's groups, so that both sides align."""
    for label in dict.fromkeys(term.label for term in other if term.tag == GROUP):
        pattern, wrapped = tuple(label.split()), []
        for term in terms:
            wrapped.append(term)
            if (
                term.label == pattern[-1]
                and _labels(wrapped[-len(pattern) :]) == pattern
            ):
                wrapped[-len(pattern) :] = [_make_group(wrapped[-len(pattern) :])]
        terms = wrapped
    return terms


def _make_group(members: list[Term]) -> Term:
    page_count = max(member.pages for member in members)
    return Term(" ".join(_labels(members)), GROUP, pages=page_count, children=members)


def _labels(terms: list[Term]) -> tuple[str, ...]:
    return tuple([term.label for term in terms])


def _split_into_runs(terms: list[Term]) -> list[Run]:
    return [list(run) for _, run in groupby(terms, attrgetter("label"))]


@lru_cache(256)
def _longest_common_subsequence(
    left: tuple[str, ...], right: tuple[str, ...]
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence, using a bit-vector algorithm.

    Each row of the DP table is one integer, in which a zero bit marks where the row's value
    increases (Crochemore et al., 2001).
    """
    match_masks: dict[str, int] = {}
    for i, label in enumerate(left):
        match_masks[label] = match_masks.get(label, 0) | 1 << i
    rows = [(1 << len(left)) - 1]
    for label in right:
        matched = rows[-1] & match_masks.get(label, 0)
        rows.append(((rows[-1] + matched) | (rows[-1] - matched)) & rows[0])
    pairs, i, j = [], len(left) - 1, len(right) - 1
    while i >= 0 and j >= 0:
        if rows[j + 1] >> i & 1:
            i -= 1
            continue
        if left[i] == right[j]:
            pairs.append((i, j))
            i -= 1
        j -= 1
    return pairs[::-1]
