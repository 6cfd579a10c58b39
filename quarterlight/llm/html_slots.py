"""Match a page against its host's template: validate equivalence classes and extract slot text."""

from bisect import bisect
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from quarterlight.llm.html_hints import CERTAIN, NAMED, SUSPECT
from quarterlight.llm.html_tokens import (
    ARTICLE,
    BLOCK,
    CLOSE,
    CONTAINER,
    HEADING,
    HEADLINE,
    MAIN,
    TEXT,
    TEXT_KINDS,
    Token,
)

# Minimum share of a page's prose for an element to qualify as the article, with and without a
# supporting hint from the markup or the headline.
_HINTED_SHARE = 1 / 4
_PLAIN_SHARE = 2 / 3
# Score multipliers for prose under a headline, in an article element, and outside boilerplate.
_HEADLINE_ODDS = 8
_MARKED_ODDS = 2
_UNHINTED_ODDS = 8
# A box with less prose than this is treated as a teaser or a notice rather than article content.
_BLURB_CHARACTERS = 200


class Template(NamedTuple):
    """Token keys of a host's fixed texts, article slots and boilerplate boxes."""

    fixed_texts: Collection[int] = ()
    article_slots: Sequence[int] = ()
    boxes: Collection[int] = ()


class Slot(NamedTuple):
    """An element's span; ``start`` and ``end`` are the token indices of its start and end tags."""

    key: int
    kind: int
    start: int
    end: int


@dataclass(slots=True)
class _Zone:
    """The page or an element flagged as boilerplate, excluding any nested zones."""

    hint: int
    start: int
    end: int = 0
    prose: int = 0
    has_headline: bool = False
    is_marked: bool = False

    def claim(self, page: "_Zone") -> int:
        """Score how likely this zone is to contain the article."""
        signal_count = self.has_headline + self.is_marked
        if self is not page and (
            signal_count < 1 + (self.hint == CERTAIN)
            or page.has_headline > self.has_headline
        ):
            return 0
        odds = _HEADLINE_ODDS**self.has_headline * _MARKED_ODDS**self.is_marked
        return self.prose * odds * _UNHINTED_ODDS ** (self is page)


def _iter_slots(tokens: Sequence[Token], min_kind: int = CONTAINER) -> Iterator[Slot]:
    """Yield the elements whose kind is at least ``min_kind``, children before their parents."""
    open_positions = []
    for position, token in enumerate(tokens):
        if token.kind >= BLOCK:
            open_positions.append(position)
        elif token.kind == CLOSE:
            start = open_positions.pop()
            if tokens[start].kind >= min_kind:
                yield Slot(tokens[start].key, tokens[start].kind, start, position)


def hash_class_orders(
    tokens: Sequence[Token], class_by_key: Mapping[int, int]
) -> dict[int, int | None]:
    """Map each equivalence class on the page to a hash of its token order, or None if invalid.

    A class is valid on a page if every occurrence has the same token order, begins and ends with a
    tag, and lies entirely between two adjacent tokens of any enclosing class.
    """
    members = [token for token in tokens if token.key in class_by_key]
    keys_by_class = defaultdict(list)
    for token in members:
        keys_by_class[class_by_key[token.key]].append(token.key)
    text_keys = {token.key for token in members if token.kind in TEXT_KINDS}
    orders = {}
    for class_id, keys in keys_by_class.items():
        order = list(dict.fromkeys(keys))
        if keys == order * (len(keys) // len(order)) and text_keys.isdisjoint(
            (keys[0], keys[-1])
        ):
            orders[class_id] = order

    open_classes = []
    for token in members:
        class_id = class_by_key[token.key]
        if class_id in orders:
            if token.key == orders[class_id][0]:
                open_classes.append(class_id)
            while open_classes[-1] != class_id:
                del orders[open_classes.pop()]
            if token.key == orders[class_id][-1]:
                open_classes.pop()
    return {
        class_id: hash(tuple(orders[class_id])) if class_id in orders else None
        for class_id in keys_by_class
    }


def _non_template_prose_length(token: Token, fixed_keys: Collection[int]) -> int:
    return (
        token.prose
        if token.prose and token.kind != HEADLINE and token.key not in fixed_keys
        else 0
    )


def _prose_prefix_sums(
    tokens: Sequence[Token], fixed_keys: Collection[int]
) -> list[int]:
    return list(
        accumulate(
            (_non_template_prose_length(token, fixed_keys) for token in tokens),
            initial=0,
        )
    )


def _remove_elements(
    tokens: Sequence[Token], elements: Iterable[Slot | _Zone]
) -> list[Token]:
    depth_deltas = [0] * (len(tokens) + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.end + 1] -= 1
    return [
        token for token, depth in zip(tokens, accumulate(depth_deltas)) if not depth
    ]


def _remove_boilerplate(
    tokens: Sequence[Token], fixed_keys: Collection[int]
) -> list[Token]:
    """Remove an element's descendants flagged as boilerplate, unless they wrap the article."""
    page = _Zone(0, 0, len(tokens) - 1)
    zones, zone_stack = [page], [page]
    for position, token in enumerate(tokens[1:-1], 1):
        zone = zone_stack[-1]
        if token.kind >= BLOCK:
            if token.hint >= NAMED:
                zone = _Zone(max(token.hint, zone.hint), position)
                zones.append(zone)
            zone.is_marked |= token.kind >= MAIN
            zone_stack.append(zone)
        elif token.kind == CLOSE:
            zone_stack.pop().end = max(position, zone.end)
        else:
            zone.prose += _non_template_prose_length(token, fixed_keys)
            zone.has_headline |= token.kind == HEADLINE and token.key not in fixed_keys
    article_zone = max(zones, key=lambda zone: zone.claim(page))
    return _remove_elements(
        tokens,
        (zone for zone in zones if not zone.start <= article_zone.start < zone.end),
    )


def _find_headline(tokens: Sequence[Token], fixed_keys: Collection[int]) -> int:
    """Return the position of the first non-template headline, or -1 if there is none."""
    headline_positions = (
        i
        for i, token in enumerate(tokens)
        if token.kind == HEADLINE and token.key not in fixed_keys
    )
    return next(headline_positions, -1)


def _find_marked_article(
    tokens: Sequence[Token], fixed_keys: Collection[int]
) -> Slot | None:
    """Find the ``article``, or failing that ``main``, that has the headline or enough prose."""
    prose_sums = _prose_prefix_sums(tokens, fixed_keys)
    headline_pos = _find_headline(tokens, fixed_keys)

    def prose_length(slot: Slot) -> int:
        return prose_sums[slot.end] - prose_sums[slot.start]

    candidates = [
        slot
        for slot in _iter_slots(tokens)
        if slot.kind >= MAIN
        and slot.end > slot.start + 1
        and (
            slot.start < headline_pos < slot.end
            or prose_length(slot) >= _HINTED_SHARE * prose_sums[-1]
        )
    ]
    return max(
        candidates,
        key=lambda slot: (slot.kind, prose_length(slot), -slot.start),
        default=None,
    )


def select_article_slot(
    tokens: Sequence[Token], template_keys: Collection[int]
) -> tuple[Slot, bool] | None:
    """Return the template slot holding the article, if any, and whether it is page-specific.

    An article is page-specific if a headline or most of its prose is not part of the template.
    """
    tokens = _remove_boilerplate(tokens, template_keys)
    slot = _find_marked_article(tokens, template_keys)
    if slot is None or slot.key not in template_keys:
        prose_sums = _prose_prefix_sums(tokens, template_keys)
        headline_pos = _find_headline(tokens, template_keys)
        min_prose = max(
            1, prose_sums[-1] * (_PLAIN_SHARE if headline_pos < 0 else _HINTED_SHARE)
        )
        candidates = (
            slot
            for slot in _iter_slots(tokens)
            if slot.key in template_keys
            and prose_sums[slot.end] - prose_sums[slot.start] >= min_prose
            and (headline_pos < 0 or slot.start < headline_pos < slot.end)
        )
        slot = next(candidates, None)
    if slot is None:
        return None
    slot_tokens = tokens[slot.start : slot.end]
    non_template_prose, total_prose = (
        _prose_prefix_sums(slot_tokens, keys)[-1] for keys in (template_keys, ())
    )
    return (
        slot,
        _find_headline(slot_tokens, template_keys) >= 0
        or 2 * non_template_prose > total_prose,
    )


def _iter_captioned_elements(
    tokens: Sequence[Token], fixed_keys: Collection[int]
) -> Iterator[tuple[Slot, Token, range]]:
    """Yield (slot, first text, prose range) for each inner element with text but no headline."""
    prose_sums = _prose_prefix_sums(tokens, fixed_keys)
    headline_pos = _find_headline(tokens, fixed_keys)
    text_positions = [i for i, token in enumerate(tokens) if token.kind in TEXT_KINDS]
    for slot in _iter_slots(tokens, BLOCK):
        first = bisect(text_positions, slot.start)
        if (
            slot.start
            and first < bisect(text_positions, slot.end)
            and not slot.start < headline_pos < slot.end
        ):
            yield slot, tokens[text_positions[first]], range(
                prose_sums[slot.start], prose_sums[slot.end]
            )


def find_empty_boxes(
    tokens: Sequence[Token], template_keys: Collection[int]
) -> set[int]:
    """Return the keys of template containers with a fixed caption but no page-specific prose.

    A real article section would have content under its caption.
    """
    return {
        slot.key
        for slot, caption, prose_range in _iter_captioned_elements(
            tokens, template_keys
        )
        if slot.kind == CONTAINER
        and slot.key in template_keys
        and caption.key in template_keys
        and not prose_range
    }


def _find_template_boxes(tokens: Sequence[Token], template: Template) -> Iterator[Slot]:
    """Yield the boilerplate containers that the host's template inserts into an article.

    A recurring heading alone is not enough evidence: papers and recipes have those too.
    """
    total_prose = _prose_prefix_sums(tokens, template.fixed_texts)[-1]
    for slot, caption, prose_range in _iter_captioned_elements(
        tokens, template.fixed_texts
    ):
        is_small = len(prose_range) < _HINTED_SHARE * total_prose
        follows_content = prose_range.start > _HINTED_SHARE * prose_range.stop
        is_known_box = slot.kind >= CONTAINER and (
            caption.hint == NAMED or slot.key in template.boxes
        )
        is_suspect = tokens[slot.start].hint == SUSPECT or (
            caption.key in template.fixed_texts and tokens[0].kind != ARTICLE
        )
        is_blurb = len(prose_range) < (_BLURB_CHARACTERS if caption.kind == TEXT else 1)
        if (
            is_known_box and (is_small or follows_content or caption.kind == HEADING)
        ) or (is_suspect and is_blurb and is_small and slot.kind == CONTAINER):
            yield slot


def _get_slot_contents(tokens: Sequence[Token], key: int) -> list[Sequence[Token]]:
    return [
        tokens[slot.start : slot.end + 1]
        for slot in _iter_slots(tokens)
        if slot.key == key
    ]


def _extract_article_blocks(tokens: Sequence[Token], template: Template) -> list[str]:
    """Return an article's non-template texts and the recurring headings and labels before them."""
    fixed_keys, tokens = template.fixed_texts, _remove_elements(
        tokens, _find_template_boxes(tokens, template)
    )
    label_keys = set()
    if fixed_keys and tokens[0].kind == ARTICLE:
        label_keys = {
            caption.key
            for _, caption, prose_range in _iter_captioned_elements(tokens, fixed_keys)
            if prose_range
        }
    blocks = [
        token
        for token in tokens
        if token.text
        and (
            token.key not in fixed_keys
            or (
                token.hint != NAMED
                and (token.kind == HEADING or token.key in label_keys)
            )
        )
    ]
    while blocks and blocks[-1].key in fixed_keys:
        blocks.pop()
    return [token.text for token in blocks]


def _iter_articles(
    tokens: Sequence[Token], template: Template
) -> Iterator[Sequence[Token]]:
    page_keys = {token.key for token in tokens}
    slot_key = next(
        (key for key in template.article_slots if key in page_keys), tokens[0].key
    )
    for slot_tokens in _get_slot_contents(tokens, slot_key):
        slot_tokens = _remove_boilerplate(slot_tokens, template.fixed_texts)
        if marked_article := _find_marked_article(slot_tokens, template.fixed_texts):
            yield from _get_slot_contents(slot_tokens, marked_article.key)
        else:
            yield [
                token
                for token in slot_tokens
                if token.prose >= _HINTED_SHARE * len(token.text)
            ]


def extract_article_text(
    tokens: Sequence[Token], template: Template = Template()
) -> str:
    """Extract the non-template text from the first of the host's article slots found on the page.

    The slot is used regardless of its markup hints, and is narrowed to a nested ``article`` or
    ``main`` element. If there is none, blocks that are mostly links are dropped as navigation.
    """
    articles = _iter_articles(tokens, template)
    return "\n".join(
        block
        for article in articles
        for block in _extract_article_blocks(article, template)
    )
