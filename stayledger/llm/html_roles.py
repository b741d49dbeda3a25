"""Classification of HTML elements by tag, class, id and ARIA role."""

import re
from enum import IntEnum
from functools import lru_cache


class Role(IntEnum):
    """An element's role. ``SUSPECT`` looks like boilerplate by name only, and may actually wrap the whole page."""

    CONTAINER = 0
    PROSE = 1
    HEADLINE = 2
    ARTICLE = 3
    MAIN = 4
    HEADER = 5
    SUSPECT = 6
    FURNITURE = 7


# Tags that contain prose, tags that make up a table, and all tags that start a new text block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dd dt blockquote pre figcaption caption summary".split()
)
TABLE_TAGS = frozenset("thead tbody tfoot tr th td".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | TABLE_TAGS
    | frozenset(
        """address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol
    search section table template ul""".split()
    )
)

# Tags and ARIA roles that never contain the main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav search select svg template video".split()
)
BOILERPLATE_ARIA_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Keywords found in the classes and ids of menus, sidebars, ads, notices and user comments.
BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar footer copyright sidebar
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    cookie cookies consent notice popup modal newsletter subscribe signup login
    share sharing social related comment comments replies""".split()
)

_LANDMARKS = {
    "article": Role.ARTICLE,
    "articlebody": Role.ARTICLE,
    "main": Role.MAIN,
    "h1": Role.HEADLINE,
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or tag-social describe the content rather than identify the element.
_MODIFIER_PREFIX = re.compile("(?:has|is|no|with|without|category|tag)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@lru_cache(1 << 12)
def describe_element(tag: str, attribute_text: str) -> tuple[str, Role]:
    """Return the element's signature, which is stable across the pages of a site, and its role."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    # Ignore heading ids, which repeat the heading text and do not indicate a role.
    names = attributes.get("class", "").split() + (
        [] if tag in HEADING_TAGS else [attributes.get("id", "")]
    )
    semantic_names = " ".join(
        name for name in names if not _MODIFIER_PREFIX.match(name)
    )
    words = [word.lower() for word in _NAME_WORD.findall(semantic_names)]
    role = _classify_element(tag, attributes, words)
    return " ".join([tag, role.name, *words]), role


def _classify_element(tag: str, attributes: dict[str, str], words: list[str]) -> Role:
    declared_role = (attributes.get("role") or attributes.get("itemprop", "")).lower()
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    if is_hidden or tag in BOILERPLATE_TAGS or declared_role in BOILERPLATE_ARIA_ROLES:
        return Role.FURNITURE
    landmark = _LANDMARKS.get(declared_role) or _LANDMARKS.get(tag)
    if landmark != Role.MAIN and (
        tag == "form" or BOILERPLATE_KEYWORDS.intersection(words)
    ):
        return Role.SUSPECT
    if landmark:
        return landmark
    if tag not in PROSE_TAGS and "header" in (tag, *words):
        return Role.HEADER
    return (
        Role.PROSE if tag in PROSE_TAGS | TABLE_TAGS and not words else Role.CONTAINER
    )
