"""Tokenize an HTML page into block-level tags and the text blocks between them.

A token's key is a hash of its full path in the page, so the same tag or text gets a different key
under each path. Malformed markup is tolerated: missing end tags are inferred as in browsers, and
unmatched ones are ignored. Every block is tokenized, even if it looks like boilerplate.
"""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from quarterlight.llm.html_hints import (
    CERTAIN,
    NAMED,
    UNHINTED,
    caption_hint,
    describe_tag,
)

# Token kinds. Kinds >= BLOCK open an element, and kinds >= CONTAINER are article candidates.
CLOSE, TEXT, HEADING, HEADLINE, BLOCK, CONTAINER, SECTION, MAIN, ARTICLE = range(9)
TEXT_KINDS = (TEXT, HEADING, HEADLINE)

# HTML elements grouped by parsing behaviour.
_UNRENDERED_TAGS = (
    "script style title textarea iframe noembed noframes noscript template".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_TAG_KINDS = {
    **dict.fromkeys(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure
        footer form h1 h2 h3 h4 h5 h6 header hgroup legend li menu nav ol p pre summary table
        tbody tfoot th thead tr ul""".split(),
        BLOCK,
    ),
    **dict.fromkeys(("center", "div", "td"), CONTAINER),
    "section": SECTION,
    "main": MAIN,
    "article": ARTICLE,
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 caption dt legend summary th".split())
_BOLD_TAGS = frozenset(("b", "strong"))
_LANDMARK_TAGS = frozenset(("h1", "main", "article"))
# Elements that a start tag implicitly closes; any block closes an open paragraph or heading.
_AUTO_CLOSED_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_UNRENDERED_END = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>|\Z", re.I) for tag in _UNRENDERED_TAGS
}


class Token(NamedTuple):
    """A tag or text block. ``prose`` is the number of text characters outside links."""

    key: int
    kind: int
    prose: int = 0
    hint: int = UNHINTED
    text: str = ""


@dataclass(slots=True)
class _Element:
    name: str
    kind: int
    label: str = ""
    hint: int = UNHINTED
    in_article: bool = False
    holds_landmark: bool = False


def _key(parent_key: int, label: str) -> int:
    return xxh3_64_intdigest(label.encode(), parent_key) >> 1


class _PageParser:
    """Parse markup into ``parts``: an element per block start, a token per text, None per end."""

    def __init__(self, markup: str):
        self._blocks = [_Element("", CONTAINER)]
        self.parts: list[_Element | Token | None] = [*self._blocks]
        self._open = Counter()
        self._pieces: list[str] = []
        self._prose, self._is_all_bold = 0, True
        self._in_link = self._in_bold = False
        # The inline boilerplate tag being skipped, such as a button, and the tags open within it.
        self._skipping = ""
        self._open_in_skipped = Counter()
        self._read(markup)

    def _add_text(self, raw: str) -> None:
        if not self._skipping:
            text = html.unescape(raw)
            self._pieces.append(text)
            self._prose += 0 if self._in_link else len(text.strip())
            self._is_all_bold &= self._in_bold or text.isspace()

    def _end_text_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                tag = self._blocks[-1].name
                kind = HEADING if tag in _HEADING_TAGS or self._is_all_bold else TEXT
                kind = HEADLINE if tag == "h1" else kind
                self.parts.append(Token(0, kind, self._prose, caption_hint(text), text))
            self._pieces, self._prose, self._is_all_bold = [], 0, True

    def _close_block(self) -> str:
        self._end_text_block()
        name = self._blocks.pop().name
        self._open[name] -= 1
        self.parts.append(None)
        self._skipping, self._in_link, self._in_bold = "", False, False
        return name

    def _open_block(self, name: str, attribute_text: str) -> None:
        self._end_text_block()
        implied_end_tags = _IMPLIED_END_TAGS.get(name, ())
        while (
            self._blocks[-1].name in _AUTO_CLOSED_TAGS
            or self._blocks[-1].name in implied_end_tags
        ):
            self._close_block()
        kind = _TAG_KINDS[name]
        in_article = self._blocks[-1].in_article
        label, hint = describe_tag(name, attribute_text, in_article)
        hint = UNHINTED if name in _HEADING_TAGS and hint < CERTAIN else hint
        self._blocks.append(
            _Element(name, kind, label, hint, in_article or kind >= MAIN)
        )
        self.parts.append(self._blocks[-1])
        self._open[name] += 1
        for element in reversed(self._blocks) if name in _LANDMARK_TAGS else ():
            if element.holds_landmark:
                break
            element.holds_landmark = True

    def _start_tag(self, name: str, attribute_text: str) -> None:
        if self._skipping and name not in _LANDMARK_TAGS:
            self._open_in_skipped[name] += 1
        elif name in _TAG_KINDS:
            self._skipping = ""
            self._open_block(name, attribute_text)
        elif name in ("br", "hr"):
            self._end_text_block()
        elif name not in _VOID_TAGS and name not in _DOCUMENT_TAGS:
            hint_threshold = (
                CERTAIN if self._blocks[-1].name in _HEADING_TAGS else NAMED
            )
            is_boilerplate = (
                describe_tag(name, attribute_text, True).hint >= hint_threshold
            )
            if is_boilerplate and not attribute_text.endswith("/"):
                self._skipping, self._open_in_skipped = name, Counter([name])
            else:
                self._in_link |= name == "a"
                self._in_bold |= name in _BOLD_TAGS

    def _end_tag(self, name: str) -> None:
        if self._skipping and self._open_in_skipped[name]:
            self._open_in_skipped[name] -= 1
            if not self._open_in_skipped[self._skipping]:
                self._skipping = ""
        elif name in _TAG_KINDS:
            self._end_text_block()
            while self._open[name] and self._close_block() != name:
                continue
        else:
            self._in_link &= name != "a"
            self._in_bold &= name not in _BOLD_TAGS

    def _read(self, markup: str) -> None:
        position = int(markup.startswith("\ufeff"))
        while tag := _MARKUP.search(markup, position):
            if tag.start() > position:
                self._add_text(markup[position : tag.start()])
            position = tag.end()
            closing_slash, name, attribute_text = tag.groups()
            if not name:
                continue
            name = name.lower()
            if closing_slash:
                self._end_tag(name)
            elif name not in _UNRENDERED_END:
                self._start_tag(name, attribute_text)
            elif not attribute_text.endswith("/"):
                position = _UNRENDERED_END[name].search(markup, position).end()
        self._add_text(markup[position:])
        while self._blocks:
            self._close_block()


def tokenize_page(markup: str) -> list[Token]:
    """Return a page's properly nested tokens, wrapped in a single root container.

    Sibling containers with the same label and hint are numbered. Numbering restarts after one that
    contains a headline or an article, so its key and later keys do not depend on how many boxes
    precede it.
    """
    tokens, path = [], [(0, defaultdict(int))]
    for part in _PageParser(markup).parts:
        parent_key, sibling_counts = path[-1]
        if part is None:
            tokens.append(Token(_key(path.pop()[0], "/"), CLOSE))
        elif isinstance(part, _Element):
            path_segment = f"{part.label} {part.hint}"
            if part.kind in (CONTAINER, SECTION):
                sibling_counts["landmarks"] += part.holds_landmark
                path_segment += f" {sibling_counts['landmarks']} {part.holds_landmark}"
                sibling_counts[path_segment] += 1
                path_segment += f" {sibling_counts[path_segment]}"
            path.append((_key(parent_key, path_segment), defaultdict(int)))
            tokens.append(Token(path[-1][0], part.kind, 0, part.hint))
        else:
            tokens.append(Token(_key(parent_key, "'" + part.text), *part[1:]))
    return tokens
