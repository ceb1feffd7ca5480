"""Extract text lines from HTML and classify them by their enclosing markup."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from operator import attrgetter

# Tag categories: void (no content), inline, prose (body text) and hidden (not shown as page text).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)

# Tags, roles and class or id keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo "
    "related replies share sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_MARKERS = frozenset(("article", "articlebody"))
# A class containing one of these keywords describes the element's state, as in "has-sidebar" or "comments-open".
_STATE_KEYWORDS = frozenset(
    "category closed has is layout no open tag with without".split()
)
# A marked article with less than this fraction of the candidate text is treated as a teaser.
_MIN_ARTICLE_SHARE = 0.15
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class ElementContext:
    """Flags that a text node inherits from its enclosing elements."""

    unseen: bool = False
    furniture: bool = False
    form: bool = False
    main: bool = False
    article: bool = False
    prose: bool = False
    link: bool = False


@dataclass(frozen=True)
class Line:
    """The text of one block. ``certain`` flags prose in a main or article element, which is never boilerplate."""

    text: str
    certain: bool


def extract_content_lines(html: str) -> list[Line]:
    """Return the lines that pass markup-based filtering, in document order.

    Hidden elements and boilerplate are dropped, as are link-only lines unless they are ``certain``. If the page has
    a main or article element with enough text, everything outside it is dropped too.
    """
    parser = _LineParser()
    # Treat marked sections as comments, as browsers do. The parser would otherwise raise on a malformed one.
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    lines = [
        (text, context)
        for text, context in parser.lines
        if _is_main_content(context) or not context.link
    ]
    for is_in_section in (attrgetter("main"), attrgetter("article")):
        section_lines = [
            (text, context) for text, context in lines if is_in_section(context)
        ]
        if sum(len(text) for text, _ in section_lines) >= _MIN_ARTICLE_SHARE * sum(
            len(text) for text, _ in lines
        ):
            lines = section_lines
    return [Line(text, _is_main_content(context)) for text, context in lines]


def _is_main_content(context: ElementContext) -> bool:
    return context.prose and (context.main or context.article)


class _LineParser(HTMLParser):
    """Line parser that tolerates unclosed and unmatched tags. An end tag also closes all open descendants."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[str, ElementContext]] = []
        self._stack: list[tuple[str, ElementContext]] = [("", ElementContext())]
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[str, ElementContext]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_line_at(tag)
        if tag in _VOID_TAGS:
            return
        if (
            self._open["p"]
            and tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._stack[-1][1].unseen
        ):
            self.handle_endtag("p")
        if tag in _PROSE_TAGS and tag == self._stack[-1][0] != "blockquote":
            self.handle_endtag(tag)
        self._stack.append(
            (tag, _get_child_context(self._stack[-1][1], tag, dict(attrs)))
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_line_at(tag)
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, _ = self._stack.pop()
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        context = self._stack[-1][1]
        if not (context.unseen or context.furniture or context.form):
            self._parts.append((data, context))

    def close(self) -> None:
        super().close()
        self._end_line()

    def _end_line_at(self, tag: str) -> None:
        if (
            self._parts
            and tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._stack[-1][1].unseen
        ):
            self._end_line()

    def _end_line(self) -> None:
        if text := " ".join("".join(part for part, _ in self._parts).split()):
            contexts = [
                context for part, context in self._parts if part.strip(" \t\r\n|·•/")
            ] or [self._parts[0][1]]
            self.lines.append((text, min(contexts, key=lambda context: context.link)))
        self._parts = []


def _get_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None]
) -> ElementContext:
    if parent.unseen or parent.furniture:
        return parent
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if tag in _HIDDEN_TAGS or "hidden" in attributes or "display:none" in style:
        return replace(parent, unseen=True)
    names = (
        " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        .lower()
        .split()
    )
    keywords = {
        word
        for name in names
        if _STATE_KEYWORDS.isdisjoint(parts := re.split("[-_]", name))
        for word in parts
    }
    markers = {tag, attributes.get("role"), (attributes.get("itemprop") or "").lower()}
    is_main = "main" in markers
    is_article = not markers.isdisjoint(_ARTICLE_MARKERS)
    # Within an article, a header contains the title and a nested article is a user comment.
    is_boilerplate_tag = (
        tag == "article"
        if parent.article and tag in ("header", "article")
        else tag in _BOILERPLATE_TAGS
    )
    return ElementContext(
        furniture=is_boilerplate_tag
        or not (
            tag in ("html", "body")
            or is_main
            or keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
        ),
        # Some sites wrap the whole page in a form.
        form=tag == "form" or (parent.form and not is_main and not is_article),
        main=parent.main or is_main,
        article=parent.article or is_article,
        prose=tag in _PROSE_TAGS or (parent.prose and tag in _INLINE_TAGS),
        link=tag == "a" or (parent.link and tag in _INLINE_TAGS),
    )
