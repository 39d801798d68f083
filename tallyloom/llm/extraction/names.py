"""Infer an element's role from its tag and attributes, and detect when its structure makes that role ambiguous.

Names are only hints: `related-work` may mark a sidebar or a chapter, and `comment` a user comment or a code comment.
When an element is named like boilerplate but structured like body text, the hint and its source are passed to the
model as features for it to weigh.
"""

import re
from collections import Counter
from typing import NamedTuple

from tallyloom.llm.extraction.dom import Block, Element

CONTENT = "content"
COMMENTS = "comments"
DOUBTFUL = "doubtful"
# Keywords commonly used in tags, classes and ids for each page role.
ROLE_KEYWORDS = {
    COMMENTS: "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo promoted sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "form": "form login newsletter search signup subscribe",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination share sharing social tags toc",
    "footer": "byline colophon contentinfo copyright foot footer legal meta",
    "header": "banner head header masthead topbar",
    CONTENT: "article content entry main post story",
}
ROLE_BY_KEYWORD = {
    word: role for role, words in ROLE_KEYWORDS.items() for word in words.split()
}
# Roles an article element can have other than main content.
SECONDARY_ARTICLE_ROLES = (COMMENTS, "advert", "sidebar")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as 'has-sidebar' or 'tag-cookies' describe state or metadata, not the element's role.
MODIFIER_NAME_PATTERN = re.compile(
    r"#?(?:has|is|no|with|tag|category)[-_].*|.*-(?:open|closed|free|enabled)"
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
SHORT_TEXT_THRESHOLD = 500
CONTAINER_TAGS = frozenset("article aside div form nav".split())


class RoleHint(NamedTuple):
    """An inferred `role`, the matched keyword (`word`), and its `source`: a tag, or all or part of a class or id."""

    role: str = ""
    word: str = ""
    source: str = ""


def infer_role_hint(tag: str, names: str) -> RoleHint:
    """Return an element's highest-priority role hint. ARIA roles are treated as tags, and custom tags as classes."""
    hints_by_role = (
        {ROLE_BY_KEYWORD[tag]: RoleHint(ROLE_BY_KEYWORD[tag], tag, "tag")}
        if tag in ROLE_BY_KEYWORD
        else {}
    )
    if tag not in ("html", "body"):
        for name in [*names.split(), tag] if "-" in tag else names.split():
            words = (
                []
                if MODIFIER_NAME_PATTERN.fullmatch(name)
                else [word.lower() for word in NAME_TOKEN_PATTERN.findall(name)]
            )
            source = {"#": "id", "@": "tag"}.get(name[0], "class") + " part" * (
                len(words) > 1
            )
            for word in filter(ROLE_BY_KEYWORD.__contains__, words):
                hints_by_role.setdefault(
                    ROLE_BY_KEYWORD[word], RoleHint(ROLE_BY_KEYWORD[word], word, source)
                )
    role_priority = (
        (*SECONDARY_ARTICLE_ROLES, CONTENT)
        if ROLE_BY_KEYWORD.get(tag) == CONTENT
        else ROLE_KEYWORDS
    )
    return (
        next(hints_by_role[role] for role in role_priority if role in hints_by_role)
        if hints_by_role
        else RoleHint()
    )


def stands_out(tag: str, names: str) -> bool:
    """Return whether an inline or custom element has a role hint other than main content."""
    return infer_role_hint(tag, names).role not in ("", CONTENT)


def find_ambiguous_elements(
    elements: list[Element], blocks: list[Block], hints: list[RoleHint]
) -> dict[Element, str]:
    """Return the structure type of each element that resembles content but has a boilerplate class or id."""
    candidates = [
        e
        for e in elements
        if hints[e.order].role not in ("", CONTENT) and hints[e.order].source != "tag"
    ]
    if not candidates:
        return {}
    child_counts = Counter((element.parent, element.tag) for element in elements)
    parents = {element.parent for element in elements}
    text_lengths = Counter()
    prose_lengths = Counter()
    for block in blocks:
        if block.element.tag not in HEADING_TAGS:
            text_lengths[block.element] += len(block.text)
            prose_lengths[block.element] += len(block.text) * (block.link_share < 0.5)
    # Text in nested containers does not count as prose, unless the container is a lone div wrapping paragraphs.
    for element in reversed(elements[1:]):
        if hints[element.order].role in ("", CONTENT):
            is_wrapper = (
                element.tag == "div"
                and child_counts[element.parent, "div"] == 1
                and child_counts[element, "p"]
            )
            is_container = not is_wrapper and (
                element.tag in CONTAINER_TAGS
                or element.tag == "li"
                and element in parents
            )
            text_lengths[element.parent] += text_lengths[element]
            prose_lengths[element.parent] += (
                0 if is_container else prose_lengths[element]
            )

    def classify_structure(element: Element) -> str | None:
        is_id_hint = hints[element.order].source.startswith("id")
        if element not in parents:
            return (
                "inline"
                if element.is_inline
                else (
                    "passage"
                    if is_id_hint and element.tag not in CONTAINER_TAGS
                    else None
                )
            )
        starts_with_heading = elements[element.order + 1].tag in HEADING_TAGS
        if 3 * prose_lengths[element] > text_lengths[element] and (
            starts_with_heading or is_id_hint or child_counts[element, "p"] > 1
        ):
            return "section" if starts_with_heading else "paragraphs"
        # Comments are the only boilerplate that is commonly longer than all of a page's non-boilerplate text.
        dominates_page = (
            text_lengths[element] > max(text_lengths[elements[0]], SHORT_TEXT_THRESHOLD)
            and hints[element.order].role != COMMENTS
        )
        return "bulk" if dominates_page else None

    return {
        element: structure
        for element in candidates
        if (structure := classify_structure(element))
    }
