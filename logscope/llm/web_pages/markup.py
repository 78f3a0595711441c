"""Tokenize HTML, even if malformed, into a well-nested stream of block tags and text.

Inline markup, comments, scripts and styles produce no tokens. Character references are decoded, and
runs of whitespace are collapsed to a single space.
"""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by how browsers handle them.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table td th tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
CONTROL_TAGS = frozenset("audio button canvas datalist object select svg video".split())
DOCUMENT_TAGS = frozenset(["html", "head", "body"])
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Hints in an element's tag, role, class or id that mark it as boilerplate rather than content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adsense advert adverts advertisement advertising alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disqus footer gdpr header masthead menu menubar modal nav navbar navigation
    newsletter notice notices pager pagination popup promo related replies reply respond search
    share sharing side sidebar skip social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Section ids are often derived from the heading, where these words may just describe the topic.
AMBIGUOUS_WORDS = frozenset(
    "alert cookie cookies header menu search share side skip social".split()
)
MAX_NAME_LENGTH = 64
MAX_CACHED_TAG_LENGTH = 500

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({'|'.join(RAW_TAGS)})(?=[\s/>]).*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Keep digits that distinguish col1 from col2, but drop page ids such as those in post-17 or p4711.
_NAME_PART = re.compile(r"[A-Za-z]+(?:[0-9]{1,2}(?![0-9]))?")
_STATE_CLASS = re.compile(r"(?:^|[-_])(?:has|no|with|without)[-_]|^(?:tag|category)-")
_STATE_ENDING = re.compile(r"[-_](?:closed|disabled|enabled|free|open)$")
_LAYOUT_ENDING = re.compile(
    r"(?:area|block|box|container|list|slot|unit|wrap|wrapper)$"
)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class StartTag(NamedTuple):
    """An opening tag. `name` combines the tag with the words of its id and first class."""

    tag: str
    name: str
    is_furniture: bool = False
    is_hidden: bool = False


class Text(NamedTuple):
    """A text block and the number of its characters that are inside links."""

    content: str
    link_chars: int


END = None
Token = StartTag | Text | None


def tokenize(html: str) -> list[Token]:
    """Tokenize a page in linear time. Every StartTag has a matching END."""
    balancer = _TagBalancer()
    parts = _MARKUP.split(html)
    balancer.add_text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            balancer.end(tag[1:].lower())
        elif tag:
            balancer.start(tag.lower(), attributes)
        if text:
            balancer.add_text(text)
    return balancer.finish()


class _TagBalancer:
    """Inserts missing end tags and ignores unmatched ones."""

    def __init__(self):
        self._tokens: list[Token] = []
        self._open: list[tuple[str, bool, bool]] = []
        self._open_blocks: list[str] = []
        self._open_count = Counter(a=0, p=0)
        self._pieces: list[str] = []
        self._link_chars = self._depth = self._muting = 0

    def add_text(self, text: str) -> None:
        if not self._muting:
            self._pieces.append(_decode_entities(text) if "&" in text else text)
            if self._open_count["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._start_block(tag, _get_start_tag(tag, attributes))
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._flush()
        elif tag not in VOID_TAGS and tag not in DOCUMENT_TAGS:
            is_plain = (
                not (attributes or "-" in tag)
                or tag == "a"
                and attributes.count(" ") == 1
            )
            suppress = (
                tag in CONTROL_TAGS
                or not is_plain
                and _is_boilerplate_or_hidden(_get_start_tag(tag, attributes))
            )
            is_code = (
                self._open_count["pre"] or self._open_count["code"]
                if suppress
                else False
            )
            is_anchor = tag == "a" and not suppress and "href" not in attributes.lower()
            if not is_anchor:
                self._push(
                    tag,
                    False,
                    suppress and not is_code and not attributes.endswith("/"),
                )

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._flush()
        if self._open_count[tag]:
            # An inline element's end tag does not close the blocks that were opened inside it.
            while (
                tag in BLOCK_TAGS or self._open[-1][0] not in BLOCK_TAGS
            ) and self._pop() != tag:
                pass

    def finish(self) -> list[Token]:
        self._flush()
        return self._tokens + [END] * self._depth

    def _start_block(self, tag: str, element: StartTag) -> None:
        self.end("p")
        while self._open_blocks and self._open_blocks[-1] in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.end(self._open_blocks[-1])
        # Close any unclosed inline boilerplate so it does not suppress the article.
        while (
            tag in ("article", "main")
            and self._muting
            and self._open[-1][0] not in BLOCK_TAGS
        ):
            self._pop()
        is_emitted = not element.is_hidden and not self._muting
        if is_emitted:
            self._tokens.append(element)
        self._push(
            tag, is_emitted, not is_emitted and _is_boilerplate_or_hidden(element)
        )

    def _push(self, tag: str, is_emitted: bool, suppress: bool) -> None:
        self._open.append((tag, is_emitted, suppress))
        if tag in BLOCK_TAGS:
            self._open_blocks.append(tag)
        self._open_count[tag] += 1
        self._depth += is_emitted
        self._muting += suppress

    def _pop(self) -> str:
        tag, is_emitted, suppress = self._open.pop()
        if tag in BLOCK_TAGS:
            self._open_blocks.pop()
        self._open_count[tag] -= 1
        self._depth -= is_emitted
        self._muting -= suppress
        if is_emitted:
            self._tokens.append(END)
        return tag

    def _flush(self) -> None:
        if self._pieces:
            if content := " ".join("".join(self._pieces).split()):
                self._tokens.append(Text(content, min(self._link_chars, len(content))))
            self._pieces, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    # Truncate numeric references: int() rejects thousands of digits, and eight exceed Unicode.
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))


def _is_boilerplate_or_hidden(element: StartTag) -> bool:
    return element.is_furniture or element.is_hidden


def _get_start_tag(tag: str, attributes: str) -> StartTag:
    is_cacheable = len(attributes) <= MAX_CACHED_TAG_LENGTH
    return (_parse_start_tag if is_cacheable else _parse_start_tag.__wrapped__)(
        tag, attributes
    )


@lru_cache(4096)
def _parse_start_tag(tag: str, attributes: str) -> StartTag:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in attrs or bool(
        _INVISIBLE_STYLE.search(attrs.get("style", ""))
    )
    is_hidden |= attrs.get("aria-hidden") == "true" and tag in BLOCK_TAGS
    if tag in HEADINGS:
        # A heading's id is derived from its text, so it does not indicate the element's role.
        return StartTag(tag, tag, is_hidden=is_hidden)
    element_id = attrs.get("id", "")
    role = attrs.get("role", "")
    classes = attrs.get("class", "").split()
    words = _extract_hint_words(*classes, role, tag * ("-" in tag))
    id_words = _extract_hint_words(element_id)
    words |= (
        id_words - AMBIGUOUS_WORDS
        if tag == "section" and len(id_words) > 1
        else id_words
    )
    if (
        len(aria_words := attrs.get("aria-label", "").split()) <= 2
        and tag in BLOCK_TAGS
    ):
        words |= _extract_hint_words(*aria_words)
    if role in ("main", "article") or attrs.get("itemprop") == "articleBody":
        tag = role if role == "main" else "article"
    name = ".".join([tag, *_NAME_PART.findall(" ".join([element_id, *classes[:1]]))])
    is_boilerplate = tag in BOILERPLATE_TAGS or not words.isdisjoint(BOILERPLATE_WORDS)
    return StartTag(tag, name[:MAX_NAME_LENGTH], is_boilerplate, is_hidden)


def _extract_hint_words(*hints: str) -> set[str]:
    """Extract words from hints that describe an element's role, skipping hints about its state."""
    role_hints = (
        h for h in hints if not (_STATE_CLASS.search(h) or _STATE_ENDING.search(h))
    )
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(role_hints))
    return {_LAYOUT_ENDING.sub("", word.lower()) for word in words} - {""}
