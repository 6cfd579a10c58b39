"""Markup and text heuristics for distinguishing HTML boilerplate from article content.

A hint does not remove anything by itself. It is attached to its token and evaluated once the
template and the page's article have been identified.
"""

import re
from typing import NamedTuple

# Boilerplate confidence levels. For example, "market-share" is only SUSPECT, "share-buttons" is
# NAMED, and a <nav> element is CERTAIN.
UNHINTED, SUSPECT, NAMED, CERTAIN = range(4)

_TAG_HINTS = {
    "form": NAMED,
    **dict.fromkeys(
        "aside audio button canvas dialog footer header menu nav object select svg video".split(),
        CERTAIN,
    ),
}
# Keywords in classes, ids and roles: boilerplate indicators, ambiguous words that can also be
# article topics, and filler words that only describe structure or position.
_FURNITURE_WORDS = frozenset(
    """ads advert adverts advertisement breadcrumb breadcrumbs comment comments complementary
    contentinfo footer masthead modal nav navbar newsletter pagination popup promo sidebar
    sponsored subscribe widget""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """ad banner consent cookie cookies menu navigation notice related replies share sharing social
    sponsor""".split()
)
_FILLER_WORDS = frozenset(
    """area article articles bar block bottom box buttons container content icons item left links
    list main page panel post posts primary right section site slot stories top wrapper""".split()
)
# Names such as "has-sidebar" describe the layout around an article.
_LAYOUT_WORDS = frozenset(("has", "no", "with", "without", "tag", "category"))

# Common captions for comments, adverts and recommendations.
_FURNITURE_CAPTION = re.compile(
    r"""(?: (?:\d+\ |readers?'?\ )?(?:comments?|replies) | leave\ a\ (?:comment|reply)
    | what\ (?:our\ )?readers\ (?:say|think) | advertisement | sponsored(?:\ content|\ links)?
    | from\ our\ (?:partners|sponsors) | related\ (?:articles|links|posts|stories)
    | you\ (?:may|might)\ also\ like | share\ this(?:\ article|\ post|\ story)? )[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HINT_ATTRIBUTE = re.compile(r"class|id|role|style", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TagDescription(NamedTuple):
    """An element's ``label``, built from its tag and first class, and its boilerplate ``hint``."""

    label: str
    hint: int


def _name_hint(attribute: str, words: list[str], in_article: bool) -> int:
    boilerplate_words = (
        _FURNITURE_WORDS if in_article else _FURNITURE_WORDS | {"header"}
    )
    keywords = [word for word in words if word not in _FILLER_WORDS]
    matches = [
        word in boilerplate_words or word in _AMBIGUOUS_WORDS for word in keywords
    ]
    if not any(matches) or not _LAYOUT_WORDS.isdisjoint(words):
        return UNHINTED
    # Ids are often generated from headings, so only the last keyword indicates the element's role.
    role_keywords = keywords[-1:] if attribute == "id" else keywords
    return (
        NAMED
        if all(matches) or not boilerplate_words.isdisjoint(role_keywords)
        else SUSPECT
    )


def describe_tag(tag: str, attribute_text: str, in_article: bool) -> TagDescription:
    """Parse a start tag into a label and hint. Headers inside an article count as its content."""
    hint = UNHINTED if tag == "header" and in_article else _TAG_HINTS.get(tag, UNHINTED)
    if not _HINT_ATTRIBUTE.search(attribute_text):
        return TagDescription(tag, hint)
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(attribute_text)
    }
    names = [
        (attribute, [word.lower() for word in _NAME_WORD.findall(name)])
        for attribute in ("class", "id", "role")
        for name in attributes.get(attribute, "").split()
    ]
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        hint = CERTAIN
    elif tag != "main":
        hint = max([hint, *(_name_hint(*name, in_article) for name in names)])
    first_class = names[0][1] if names and names[0][0] == "class" else ()
    return TagDescription(" ".join([tag, *first_class]), hint)


def caption_hint(text: str) -> int:
    """Return ``NAMED`` for boilerplate captions such as "Advertisement" or "12 comments"."""
    return NAMED if _FURNITURE_CAPTION.fullmatch(text) else UNHINTED
