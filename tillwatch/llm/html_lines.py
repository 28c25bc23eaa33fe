"""Extract the visible text lines of an HTML page and classify each by its markup."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate


class LineKind(IntEnum):
    """The markup-based classification of a line. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = 0
    UNDECIDED = 1
    ARTICLE = 2


# Tags grouped by how they render text: invisible, void, inline, and block-level prose.
_INVISIBLE_TAGS = frozenset(
    "script style title template noscript svg iframe object select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption".split()
)

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu aside footer dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search dialog alert".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb
    breadcrumbs pager pagination masthead footer sidebar widget related share sharing social cookie cookies consent
    notice popup modal newsletter subscribe signup login comment comments reply replies""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar or tag-social describe an element's surroundings or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_OUTSIDE, _IN_MAIN, _IN_ARTICLE = range(3)
_MAX_LINK_DENSITY = 0.8

# A label, such as a date or a name, is short and has no sentence-ending punctuation.
_MAX_LABEL_CHARS = 20
_SENTENCE_END_PATTERN = re.compile(r"[.!?…](?!\w)|[。！？؟।]")


def extract_page_lines(html: str) -> list[tuple[str, LineKind]]:
    """Return each block's text and kind in document order, with entities decoded and whitespace collapsed.

    Boilerplate covers elements marked as such, link-heavy lines, and anything outside the article or main content. If
    a page marks neither, its main content is the smallest element with a title and most of the text, plus the text on
    each side unless that is only labels. Prose inside a marked article is classified as ``ARTICLE``. Malformed HTML
    is parsed on a best-effort basis.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but older versions of the parser raise on unknown ones.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    if not any(block.context.depth for block in parser.blocks):
        _clear_wrapper_hint(parser.blocks)
    contexts = [block.context for block in parser.blocks]
    # Ancestors of an article's title are only wrappers, even if their class or id suggests boilerplate.
    titles = [
        context
        for context in contexts
        if context.tag == "h1" and context.depth == _IN_ARTICLE
    ]
    wrapper_hints = min(
        (title.hints for title in titles if not title.declared), default=0
    )
    content_depth = max(
        (
            context.depth
            for context in contexts
            if not context.is_furniture(wrapper_hints)
        ),
        default=_OUTSIDE,
    )
    kinds = [block.standing(wrapper_hints, content_depth) for block in parser.blocks]
    main_range = (
        range(len(kinds)) if content_depth else _find_article_range(parser, kinds)
    )
    return [
        (block.text, kind if index in main_range else LineKind.FURNITURE)
        for index, (block, kind) in enumerate(zip(parser.blocks, kinds))
    ]


@dataclass
class _ElementContext:
    """The state of an open element, including what it inherits from its ancestors.

    ``declared`` is set when a tag or role explicitly marks boilerplate. ``hints`` counts the enclosing elements that
    are only likely to be boilerplate, and ``last_hint`` identifies the innermost of them.
    """

    tag: str = ""
    depth: int = _OUTSIDE
    invisible: bool = False
    declared: bool = False
    hints: int = 0
    last_hint: object = None
    in_header: bool = False
    heading: bool = False
    prose: bool = False
    link: bool = False
    first_line: int = 0

    def is_furniture(self, wrapper_hints: int) -> bool:
        has_hint = self.hints > (wrapper_hints if self.depth == _IN_ARTICLE else 0)
        return (
            self.declared
            or has_hint
            or (self.in_header and not (self.heading and self.depth))
        )


@dataclass
class _Block:
    text: str
    link_share: float
    context: _ElementContext

    def standing(self, wrapper_hints: int, content_depth: int) -> LineKind:
        depth = self.context.depth
        if self.context.is_furniture(wrapper_hints) or (
            depth < content_depth and not (depth and self.context.tag == "h1")
        ):
            return LineKind.FURNITURE
        if depth == _IN_ARTICLE and self.context.prose:
            return LineKind.ARTICLE
        is_menu = self.link_share > _MAX_LINK_DENSITY and not self.context.heading
        return LineKind.FURNITURE if is_menu else LineKind.UNDECIDED

    def is_label(self) -> bool:
        return not (
            self.context.heading
            or len(self.text) > _MAX_LABEL_CHARS
            or _SENTENCE_END_PATTERN.search(self.text)
        )


class _BlockParser(HTMLParser):
    """Collects text ``blocks``, and records each element's block range in ``spans``, inner elements first."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.spans: list[range] = []
        self._open = [_ElementContext()]
        self._open_blocks = [self._open[0]]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if _breaks_line(tag) and not self._open[-1].invisible:
            self._end_line()
            while tag != "br" and (
                (open_tag := self._open_blocks[-1].tag) == "p"
                or tag in _CLOSED_BY.get(open_tag, ())
            ):
                self.handle_endtag(open_tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                _child_context(
                    self._open[-1], tag, {name: value or "" for name, value in attrs}
                )
            )
            self._open_tags[tag] += 1
            if _breaks_line(tag):
                self._open[-1].first_line = len(self.blocks)
                self._open_blocks.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            element = self._open[-1]
            if element is self._open_blocks[-1]:
                # A misnested inline end tag does not close the blocks that were opened inside its element.
                if tag in _INLINE_TAGS:
                    return
                if not element.invisible:
                    self._end_line()
                self.spans.append(
                    range(self._open_blocks.pop().first_line, len(self.blocks))
                )
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        block = self._open_blocks[-1]
        # Drop inline boilerplate, such as an advert in a span, from the line.
        if not context.invisible and (context.declared, context.hints) == (
            block.declared,
            block.hints,
        ):
            self._parts.append(data)
            self._link_chars += len(data.strip()) * context.link

    def close(self) -> None:
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        words = "".join(self._parts).split()
        if words:
            # Exclude separators between links, such as pipes and dots, so they don't lower a menu's link density.
            num_chars = (
                sum(len(word) for word in words if len(word) > 1 or word.isalnum())
                if self._link_chars
                else 1
            )
            self.blocks.append(
                _Block(
                    " ".join(words),
                    self._link_chars / max(1, num_chars),
                    self._open_blocks[-1],
                )
            )
        self._parts, self._link_chars = [], 0


def _clear_wrapper_hint(blocks: list[_Block]) -> None:
    """Clear the boilerplate hint of an element with a title and over half of the text, such as a page-wide form."""
    candidates = [
        block
        for block in blocks
        if not (block.context.declared or block.context.in_header)
    ]
    char_counts: Counter[object] = Counter()
    for block in candidates:
        char_counts[block.context.last_hint] += len(block.text)
    wrapper = max(char_counts, key=char_counts.get, default=None)
    contexts = [
        block.context for block in candidates if block.context.last_hint is wrapper
    ]
    if (
        2 * char_counts[wrapper] > char_counts.total()
        and len(contexts) > 1
        and any(context.tag == "h1" for context in contexts)
    ):
        for context in contexts:
            context.hints = 0


def _find_article_range(parser: _BlockParser, kinds: list[LineKind]) -> range:
    """Return the line range of the smallest element with an ``h1`` and over half of the text, or else all lines.

    An article may extend beyond that element, so each side with more than labels is kept whole for later differencing.
    """
    content = [
        block if kind != LineKind.FURNITURE else None
        for block, kind in zip(parser.blocks, kinds)
    ]
    cum_chars = list(
        accumulate((len(block.text) if block else 0 for block in content), initial=0)
    )
    cum_titles = list(
        accumulate(
            (block is not None and block.context.tag == "h1" for block in content),
            initial=0,
        )
    )
    for span in parser.spans:
        has_title = len(span) > 1 and cum_titles[span.stop] > cum_titles[span.start]
        if (
            has_title
            and 2 * (cum_chars[span.stop] - cum_chars[span.start]) > cum_chars[-1]
        ):
            start = (
                span.start
                if all(block.is_label() for block in content[: span.start] if block)
                else 0
            )
            stop = (
                span.stop
                if all(block.is_label() for block in content[span.stop :] if block)
                else len(content)
            )
            return range(start, stop)
    return range(len(kinds))


def _breaks_line(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS


def _child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str]
) -> _ElementContext:
    """Build an element's context from its parent, tag and attributes."""
    role = attributes.get("role", "").lower()
    class_and_id = (
        f"{attributes.get('class', '')} {attributes.get('id', '')}"
        if tag not in ("html", "body")
        else ""
    )
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", class_and_id)
        )
    }
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    has_hint = tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS)
    context = _ElementContext(
        tag=tag,
        depth=parent.depth,
        invisible=parent.invisible or tag in _INVISIBLE_TAGS or is_hidden,
        declared=parent.declared
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES,
        hints=parent.hints + has_hint,
        last_hint=object() if has_hint else parent.last_hint,
        in_header=parent.in_header or tag == "header" or "header" in words,
        heading=parent.heading or tag in _HEADING_TAGS,
        prose=parent.prose or tag in _PROSE_TAGS,
        link=parent.link or tag == "a",
    )
    if tag == "main" or role == "main":
        return replace(
            context, depth=max(parent.depth, _IN_MAIN), hints=0, in_header=False
        )
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        return replace(context, depth=_IN_ARTICLE)
    return context
