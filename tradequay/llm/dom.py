"""Parse HTML into block elements and their text, tolerating unclosed and unmatched tags as browsers do."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption tr th".split()
)
_TABLE_TAGS = frozenset("table thead tbody tfoot td".split())
_LANDMARK_TAGS = frozenset("nav header footer aside menu dialog".split())
_BOILERPLATE_TAGS = _LANDMARK_TAGS | {"form"}
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _TABLE_TAGS
    | _BOILERPLATE_TAGS
    | set("div section article main address center details summary hgroup".split())
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe template".split()
)
_CONTROL_TAGS = frozenset("button select svg canvas audio video object".split())
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(["td", "th"], ("td", "th"))

# Words in a class, id or role that mark an element as boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Words that only describe a boilerplate element's position or contents.
_NEUTRAL_WORDS = _ARTICLE_WORDS | set(
    """area articles bar block body bottom box button buttons container content form icons inline inner item items left
    links list main media page panel posts primary reader right section site slot stories text thread top unit user wrap
    wrapper""".split()
)
_ARTICLE_ID_PATTERN = re.compile(
    r"(?:main[-_]?)?(?:content|article|entry|post|story)(?:[-_]?(?:body|content|text|\d+))?"
)
_WORD_CHAR_PATTERN = re.compile(r"\w")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


class ArticleConfidence(IntEnum):
    """How strongly the markup indicates that an element is part of the page's article."""

    UNDECLARED = 0
    MAIN = 1
    ARTICLE = 2
    TITLED_ARTICLE = 3


class _Tag(NamedTuple):
    """A parsed start tag. ``look`` is its signature: the tag name plus the words of its class, id and role.

    A label such as ``share-buttons`` clearly marks boilerplate (``is_furniture``), while ``related-work`` is only a
    weak signal (``hints_at_furniture``).
    """

    look: str = ""
    is_hidden: bool = False
    is_furniture: bool = False
    hints_at_furniture: bool = False
    standing: ArticleConfidence = ArticleConfidence.UNDECLARED
    has_story_id: bool = False


class _InlineContext(NamedTuple):
    name: str = ""
    is_muted: bool = False
    is_link: bool = False
    is_code: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``node`` is a hash of its DOM path, which is stable across pages with the same layout."""

    name: str = ""
    tag: _Tag = _Tag()
    node: int = 0
    parent: Element | None = None
    depth: int = 0
    region: Element | None = None
    """The nearest enclosing ``article`` or ``main``, which may be the element itself."""
    form: Element | None = None
    is_plain_prose: bool = False
    """Whether the path from its region contains only paragraphs, lists and tables without a class."""
    seems_furniture: bool = False
    is_furniture: bool = False
    """Whether the element or one of its ancestors is boilerplate, such as a menu, an advert or a comment."""
    standing: ArticleConfidence = ArticleConfidence.UNDECLARED
    children: dict[str, int] = field(default_factory=dict)
    inlines: list[_InlineContext] = field(default_factory=lambda: [_InlineContext()])


class TextBlock(NamedTuple):
    element: Element
    text: str
    is_links: bool
    """Whether the block contains a link and has no words outside links."""

    @property
    def is_furniture(self) -> bool:
        """Whether the block is boilerplate. A link-only block outside the article counts as a menu unless it is a heading."""
        element = self.element
        return (
            element.is_furniture
            or self.is_links
            and not element.region
            and element.name not in _HEADING_TAGS
        )


@lru_cache(maxsize=4_096)
def _parse_tag(name: str, source: str) -> _Tag:
    attributes = {
        key: "".join(values)
        for key, *values in _ATTRIBUTE_PATTERN.findall(source.lower())
    }
    # Ignore a heading's id, since it is a slug of the heading text.
    keys = ("class", "role") if name in _HEADING_TAGS else ("class", "id", "role")
    labels = re.sub(
        r"\b(?:has|with|no|tag|category)-\S+",
        "",
        " ".join(attributes.get(key, "") for key in keys),
    )
    label_word_sets = [set(re.findall("[a-z]+", label)) for label in labels.split()]
    words = set().union(*label_word_sets)
    boilerplate_labels = [
        label for label in label_word_sets if label & _BOILERPLATE_WORDS - {"header"}
    ]
    is_header = "header" in words | {name} and not words & _ARTICLE_WORDS
    has_article_label = any(
        label and label <= _ARTICLE_WORDS for label in label_word_sets
    )
    is_explicit_boilerplate = any(
        label <= _BOILERPLATE_WORDS | _NEUTRAL_WORDS for label in boilerplate_labels
    )
    name_and_role = {name, attributes.get("role")}
    return _Tag(
        look=".".join([name, *sorted(words)]),
        is_hidden="hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", ""),
        is_furniture=name in _BOILERPLATE_TAGS - {"header"} or is_explicit_boilerplate,
        hints_at_furniture=is_header
        or bool(boilerplate_labels)
        and not has_article_label,
        standing=(
            ArticleConfidence.ARTICLE
            if "article" in name_and_role
            else ArticleConfidence("main" in name_and_role)
        ),
        has_story_id=bool(_ARTICLE_ID_PATTERN.fullmatch(attributes.get("id", ""))),
    )


class Page:
    """A parsed page: its ``elements``, parents first, and its text ``blocks`` in document order with whitespace collapsed."""

    def __init__(self, html: str):
        self.elements, self.blocks = [Element()], []
        self._open = self.elements[0]
        self._open_names = Counter()
        self._text: list[str] = []
        self._has_link = self._has_own_word = False
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, name, attributes = markup.groups("")
            name = name.lower()
            if is_end_tag:
                self._end(name)
            elif name in _RAW_TEXT_TAGS:
                position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
            elif name and name not in _IGNORED_TAGS:
                self._start(name, attributes)
        self._add_text(html[position:])
        self._end_block()
        self._settle_furniture()
        self._settle_standings()

    def _add_text(self, source: str) -> None:
        inline = self._open.inlines[-1]
        if not inline.is_muted:
            self._text.append(unescape(source))
            if inline.is_link:
                self._has_link = True
            elif not self._has_own_word:
                self._has_own_word = bool(_WORD_CHAR_PATTERN.search(self._text[-1]))

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    TextBlock(
                        self._open, text, self._has_link and not self._has_own_word
                    )
                )
            self._text, self._has_link, self._has_own_word = [], False, False

    def _seems_furniture(self, tag: _Tag) -> bool:
        """Check for boilerplate. Weak signals count only outside the declared article, and no signal counts inside code."""
        if self._open.inlines[-1].is_code:
            return False
        return (
            tag.is_furniture
            or tag.hints_at_furniture
            and not (self._open.region or tag.standing)
        )

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            while self._open.name == "p" or self._open.name in _IMPLIED_END_TAGS.get(
                name, ()
            ):
                self._close()
            self._open_element(name, _parse_tag(name, attributes))
        elif name == "br":
            self._add_text(" ")
        elif name == "hr":
            self._end_block()
        elif name == "a" or not attributes.endswith("/"):
            tag = _parse_tag(name, attributes)
            outer = self._open.inlines[-1]
            is_suppressed = (
                outer.is_muted
                or tag.is_hidden
                or self._seems_furniture(tag)
                or name in _CONTROL_TAGS
            )
            is_link = outer.is_link or name == "a"
            is_code = outer.is_code or name == "code"
            self._open.inlines.append(
                _InlineContext(name, is_suppressed, is_link, is_code)
            )

    def _open_element(self, name: str, tag: _Tag) -> None:
        parent = self._open
        inline = self._open.inlines[-1]
        parent.children[tag.look] = count = parent.children.get(tag.look, 0) + 1
        # Paragraphs and list items with the same signature share a node; containers are distinguished by sibling index.
        path_segment = tag.look if name in _PROSE_TAGS else f"{tag.look}#{count}"
        # Treat an article nested in another article as a comment on it.
        is_comment = tag.standing == parent.standing == ArticleConfidence.ARTICLE
        is_plain = tag.look == name and (name in _PROSE_TAGS or name in _TABLE_TAGS)
        element = Element(
            name,
            tag,
            node=xxh64_intdigest(path_segment.encode(), parent.node) >> 1,
            parent=parent,
            depth=parent.depth + 1,
            is_plain_prose=bool(tag.standing) or parent.is_plain_prose and is_plain,
            seems_furniture=is_comment or self._seems_furniture(tag),
            standing=max(tag.standing, parent.standing),
            inlines=[
                _InlineContext(
                    "",
                    inline.is_muted or tag.is_hidden,
                    inline.is_link,
                    inline.is_code or name == "pre",
                )
            ],
        )
        element.region = element if tag.standing else parent.region
        element.form = element if name == "form" else parent.form
        self._open = element
        self._open_names[name] += 1
        self.elements.append(element)

    def _close(self) -> str:
        closed, self._open = self._open, self._open.parent
        self._open_names[closed.name] -= 1
        return closed.name

    def _end(self, name: str) -> None:
        if self._open_names.get(name):
            self._end_block()
            while self._close() != name:
                pass
        else:
            inlines = self._open.inlines
            if start := next(
                (i for i in range(len(inlines) - 1, 0, -1) if inlines[i].name == name),
                0,
            ):
                del inlines[start:]

    def _settle_furniture(self) -> None:
        """Resolve boilerplate flags, exempting article wrappers such as a form or a container named after its sidebar."""
        articles = [
            element
            for element in self.elements
            if element.tag.standing or _looks_like_article(element)
        ]
        for article in articles:
            if article.form and not article.form.region:
                article.form.seems_furniture = False
        self._unwrap(
            next(
                (
                    article
                    for article in articles
                    if article.tag.standing == ArticleConfidence.MAIN
                ),
                None,
            ),
            spare=(),
        )

        titles = [element for element in self.elements if element.name == "h1"]
        if titles and all(title.is_furniture for title in titles):
            self._unwrap(
                next(
                    (
                        title.region
                        for title in titles
                        if title.standing == ArticleConfidence.ARTICLE
                    ),
                    None,
                )
            )
        if articles and all(block.element.is_furniture for block in self.blocks):
            self._unwrap(next(filter(_looks_like_article, articles), None))

    def _unwrap(
        self, target: Element | None, spare: Collection[str] = _LANDMARK_TAGS
    ) -> None:
        """Clear the boilerplate flag on ``target`` and its ancestors, except tags in ``spare``, then propagate flags down."""
        while target:
            target.seems_furniture &= target.name in spare
            target = target.parent
        for element in self.elements[1:]:
            element.is_furniture = (
                element.seems_furniture or element.parent.is_furniture
            )

    def _settle_standings(self) -> None:
        """Resolve article confidence. An article containing the page title ranks highest; one with no heading gets the title.

        If the page has an undeclared article, any declared article whose heading is a link is demoted as a teaser.
        """
        blocks = [block for block in self.blocks if not block.element.is_furniture]
        headings = [block for block in blocks if block.element.name in _HEADING_TAGS]
        article_headings = [
            block
            for block in headings
            if block.element.standing == ArticleConfidence.ARTICLE
        ]
        titles = [
            title
            for title, *_ in headings
            if title.name == "h1" and title.standing < ArticleConfidence.ARTICLE
        ]
        overrides = {}
        if any(_looks_like_article(title.parent) for title in titles):
            overrides = {
                heading.region: heading.region.parent.standing
                for heading, _, is_link in article_headings
                if is_link
            }
        overrides |= {
            heading.region: ArticleConfidence.TITLED_ARTICLE
            for heading, *_ in article_headings
            if heading.name == "h1"
        }
        for element in self.elements if overrides else ():
            element.standing = overrides.get(element.region, element.standing)
        max_confidence = max(
            (block.element.standing for block in blocks),
            default=ArticleConfidence.UNDECLARED,
        )
        if titles and all(
            heading.standing < max_confidence for heading, *_ in headings
        ):
            titles[-1].standing = max_confidence


def _looks_like_article(element: Element) -> bool:
    return element.tag.has_story_id or {"h1", "p"} <= {
        signature.partition(".")[0] for signature in element.children
    }
