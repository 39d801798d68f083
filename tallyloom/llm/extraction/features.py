"""Build CRF features for each block from its ancestors' tags and attributes, its page position and its text."""

from collections import Counter
from itertools import pairwise
from typing import NamedTuple

from tallyloom.llm.extraction.dom import Block, Element, extract_leaf_blocks
from tallyloom.llm.extraction.names import (
    COMMENTS,
    CONTENT,
    DOUBTFUL,
    RoleHint,
    find_ambiguous_elements,
    infer_role_hint,
    stands_out,
)

WRAPPER_ROLES = ("advert", "form", "header", "notice", "sidebar")
FEATURE_TAGS = frozenset(
    "article aside blockquote dl figure footer form header main nav ol table ul".split()
)
BOILERPLATE_KEYWORDS = (
    "©",
    "cookie",
    "rights reserved",
    "advertisement",
    "sponsored",
    "subscribe",
    "privacy",
    "comments",
)
# Transition types between consecutive blocks.
(
    TO_TWIN,
    TO_SIBLING,
    TO_OR_FROM_BOX,
    TO_COUSIN,
    TO_STRANGER,
    TO_OTHER_ROLE,
    TO_OR_FROM_DOUBT,
) = range(STEP_KINDS := 7)


class Page(NamedTuple):
    """A page's blocks, with the feature names and incoming transition type (`steps`) of each."""

    blocks: list[Block]
    features: list[list[str]]
    steps: list[int]


class _Ancestry(NamedTuple):
    """Feature tags and roles of an element and its ancestors, plus the two innermost distinct roles."""

    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    outer: str = ""
    inner: str = ""

    def below(self, tag: str, role: str) -> "_Ancestry":
        result = self._replace(tags=self.tags | {tag}) if tag in FEATURE_TAGS else self
        # All descendants of a comment inherit its role, even articles.
        if role in ("", self.inner) or self.inner == COMMENTS:
            return result
        return _Ancestry(result.tags, self.roles | {role}, self.inner, role)


def extract_page_features(html: str) -> Page:
    blocks, elements = extract_leaf_blocks(html, stands_out)
    if not blocks:
        return Page([], [], [])
    hints = [infer_role_hint(element.tag, element.names) for element in elements]
    roles, ambiguous = [hint.role for hint in hints], find_ambiguous_elements(
        elements, blocks, hints
    )
    content_root = _find_content_root(blocks, _build_ancestries(elements, roles))
    roles = _clear_wrapper_roles(roles, content_root, blocks)
    ambiguous = {
        element: structure
        for element, structure in ambiguous.items()
        if roles[element.order]
    }
    ancestries = _build_ancestries(
        elements, [DOUBTFUL if e in ambiguous else roles[e.order] for e in elements]
    )
    candidate_blocks = [
        block
        for block in blocks
        if ancestries[block.element.order].roles <= {CONTENT, DOUBTFUL}
    ]
    page_features = [
        f"core={ancestries[content_root.order].inner}",
        f"rivals={min(len(candidate_blocks).bit_length(), 3)}",
    ]

    # Assign zones relative to both the content root and the headline's parent, in case comments outscore the article.
    titles = [
        block.element
        for block in candidate_blocks
        if block.element.tag == "h1" and block.link_share < 1
    ]
    headline_parents = [
        title.parent
        for title in titles
        if DOUBTFUL not in ancestries[title.order].roles
    ]
    zones = _assign_zones(elements, content_root)
    headline_zones = (
        _assign_zones(elements, headline_parents[-1])
        if headline_parents
        else [""] * len(elements)
    )
    sibling_context = _SiblingContext(elements, candidate_blocks)
    features = []
    ambiguity_features = _build_ambiguity_features(
        elements, ambiguous, hints, ancestries, zones
    )
    block_types = ["edge", *map(_classify_block, blocks), "edge"]
    for block, prev_type, block_type, next_type in zip(
        blocks, block_types, block_types[1:], block_types[2:], strict=False
    ):
        ancestry, zone, headline_zone = (
            values[block.element.order]
            for values in (ancestries, zones, headline_zones)
        )
        headline_features = [
            f"from headline={headline_zone} role={ancestry.inner}",
            f"from headline={headline_zone} zone={zone}",
        ]
        block_features = (
            _build_block_features(block, ancestry, zone, page_features)
            + ambiguity_features[block.element.order]
        )
        if ancestry.roles <= {CONTENT, DOUBTFUL}:
            block_features += [
                f"{prev_type} then {block_type} zone={zone}",
                f"{block_type} before {next_type} zone={zone}",
            ]
        features.append(
            block_features
            + headline_features
            + sibling_context.features(block.element, ancestry.inner, zone)
        )
    containers = [elements[0], *(block.element for block in blocks)]
    transition_types = [
        _classify_transition(before, after, ancestries)
        for before, after in pairwise(containers)
    ]
    return Page(blocks, features, transition_types)


class _SiblingContext:
    """Features comparing an element with its siblings, to detect outliers such as an advert among paragraphs."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        text_blocks = [block for block in blocks if block.link_share < 0.5]
        self.twins = Counter(map(_get_element_signature, elements))
        self.paragraphs = Counter(
            _get_element_signature(block.element)
            for block in text_blocks
            if len(block.text) > 40
        )
        self.siblings = Counter(parent for parent, _, _ in self.paragraphs.elements())
        self.with_p = {
            block.element.parent for block in text_blocks if block.element.tag == "p"
        }
        self.text_below = Counter()
        for block in text_blocks:
            self.text_below[block.element.parent] += len(block.text)
        self.most_text = max(self.text_below.values(), default=1)

    def features(self, element: Element, role: str, zone: str) -> list[str]:
        tag = element.tag
        parent = element.parent or element
        n_similar = self.paragraphs[_get_element_signature(element)]
        similarity_feature = f"alike={min(n_similar, 3)} unlike={min(self.siblings[element.parent] - n_similar, 2)}"
        length_feature = f"bulk={4 * self.text_below[element.parent] // self.most_text}"
        return [
            f"parent={parent.tag} named={bool(parent.names)} series={self.twins[_get_element_signature(parent)] > 1} zone={zone}",
            f"tag={tag} first={element.order == parent.order + 1} zone={zone}",
            f"tag={tag} beside p={parent in self.with_p} zone={zone}",
            f"tag={tag} beside p={parent in self.with_p} named={bool(element.names)} {length_feature}",
            f"tag={tag} only links={parent not in self.text_below}",
            f"tag={tag} any p={bool(self.with_p)} {length_feature}",
            f"tag={tag} {similarity_feature} role={role}",
            f"alike={min(n_similar, 3)} zone={zone} role={role}",
            f"{length_feature} role={role}",
        ]


def _classify_block(block: Block) -> str:
    if block.element.tag == "h1":
        return "headline"
    return (
        "links"
        if block.link_share > 0.5
        else "prose" if len(block.text) > 80 else "phrase"
    )


def _get_element_signature(element: Element) -> tuple:
    """Return a key for grouping similar siblings. The id is included only for a div with no other names."""
    classes = element.names.partition("#")[0].rstrip()
    return (
        element.parent,
        element.tag,
        classes if classes or element.tag != "div" else element.names,
    )


def _clear_wrapper_roles(
    roles: list[str], content_root: Element, blocks: list[Block]
) -> list[str]:
    """Clear misleading roles from wrappers that contain the content root plus marked content or the whole page."""
    roles, has_content = roles.copy(), False
    first_path = _get_path_to_root(blocks[0].element)
    last_path = _get_path_to_root(blocks[-1].element)
    for ancestor in _get_path_to_root(content_root):
        has_content |= roles[ancestor.order] == CONTENT
        if roles[ancestor.order] in WRAPPER_ROLES and (
            has_content or ancestor in first_path and ancestor in last_path
        ):
            roles[ancestor.order] = ""
    return roles


def _assign_zones(elements: list[Element], reference: Element) -> list[str]:
    """Assign each element a zone: inside `reference` (with depth), around it, or before or after it.

    Siblings of `reference` and their descendants get a "-near" suffix.
    """
    zones = []
    ancestors = _get_path_to_root(reference)
    for element in elements:
        zone = zones[element.parent.order] if element.parent else ""
        if element is reference or zone.startswith("inside"):
            zone = "inside" if element is reference else (zone + "+")[:9]
        elif element in ancestors:
            zone = "around"
        elif element.parent in ancestors:
            zone = (
                "before" if element.order < reference.order else "after"
            ) + "-near" * (element.parent is reference.parent)
        zones.append(zone)
    return zones


def _build_ambiguity_features(
    elements: list[Element],
    ambiguous: dict[Element, str],
    hints: list[RoleHint],
    ancestries: list[_Ancestry],
    zones: list[str],
) -> list[list[str]]:
    """Build role, structure and position features from each element's nearest ambiguous ancestor (or itself)."""
    features = [[]]
    for element in elements[1:]:
        if structure := ambiguous.get(element):
            (role, word, source), parent_ancestry = (
                hints[element.order],
                ancestries[element.parent.order],
            )
            position = f"zone={zones[element.order].rstrip('+')} in={parent_ancestry.inner} article={'article' in parent_ancestry.tags}"
            hint_features = [
                source,
                f"{source} role={role}",
                f"{source} word={word}",
                f"role={role}",
                f"word={word}",
            ]
            display = "inline" if structure == "inline" else "block"
            element_features = [
                f"{display} {feature}"
                for feature in (*hint_features, f"{source.split()[0]} {position}")
            ]
            features.append(
                [
                    *element_features,
                    f"{structure} {source}",
                    f"{structure} role={role}",
                    f"{structure} of {element.block_tag}",
                ]
            )
        else:
            features.append(
                features[element.parent.order]
                if ancestries[element.order].inner in (DOUBTFUL, CONTENT)
                else []
            )
    return features


def _get_path_to_root(element: Element | None) -> dict[Element, None]:
    """Return the element and its ancestors, innermost first."""
    path = {}
    while element:
        path[element], element = None, element.parent
    return path


def _build_ancestries(elements: list[Element], roles: list[str]) -> list[_Ancestry]:
    ancestries = [_Ancestry()]
    for element in elements[1:]:
        ancestries.append(
            ancestries[element.parent.order].below(element.tag, roles[element.order])
        )
    return ancestries


def _find_content_root(blocks: list[Block], ancestries: list[_Ancestry]) -> Element:
    """Return the element with the most non-link text in its children and grandchildren, weighted by ancestor roles."""
    scores = Counter()
    for block in blocks:
        ancestry = ancestries[block.element.order]
        role_weight = 0.03 ** len(ancestry.roles - {CONTENT}) * 5 ** (
            (ancestry.inner == CONTENT) + ("article" in ancestry.tags)
        )
        score = (
            (len(block.text) + 200 * (block.element.tag == "h1"))
            * (1.01 - block.link_share)
            * role_weight
        )
        container = block.element.parent or block.element
        scores[container] += score
        # Article sections should add up in their parent. Discount named containers, which often hold comments or teasers.
        scores[container.parent or container] += (
            0.2 if container.names and container.tag != "section" else 0.6
        ) * score
    return max(scores, key=scores.get)


def _build_block_features(
    block: Block, ancestry: _Ancestry, zone: str, page_features: list[str]
) -> list[str]:
    text = block.text
    tag = block.element.tag
    role = ancestry.inner
    base_zone = zone.partition("-")[0].rstrip("+")
    link_bucket = int(block.link_share * 2.5)
    length_bucket = min(len(text).bit_length() // 2, 5)
    boilerplate_keyword = (
        next(filter(text.lower().__contains__, BOILERPLATE_KEYWORDS), "")
        if len(text) < 200
        else ""
    )
    return [
        "block",
        *(f"tag above={name}" for name in ancestry.tags),
        *(f"role above={name}" for name in ancestry.roles),
        f"role={role}",
        f"all roles={sorted(ancestry.roles)} article={'article' in ancestry.tags}",
        f"roles={ancestry.outer}>{role}",
        f"tag={tag}",
        f"tag={tag} roles={ancestry.outer}>{role}",
        f"tag={tag} zone={zone}",
        f"zone={zone}",
        f"zone={zone} role={role}",
        *(f"side={base_zone} role={role} {feature}" for feature in page_features),
        f"links={link_bucket} side={base_zone}",
        f"links={link_bucket} tag={tag} role={role}",
        f"size={length_bucket} role={role} side={base_zone}",
        f"sentence={text[-1] in '.!?。'} role={role}",
        f"small print={boilerplate_keyword} role={role}",
        f"small print={bool(boilerplate_keyword)} side={base_zone}",
    ]


def _classify_transition(
    before: Element, after: Element, ancestries: list[_Ancestry]
) -> int:
    if (
        len(roles := {ancestries[before.order].inner, ancestries[after.order].inner})
        > 1
    ):
        return TO_OR_FROM_DOUBT if DOUBTFUL in roles else TO_OTHER_ROLE
    if _get_element_signature(before) == _get_element_signature(after):
        return TO_TWIN
    prev_parent = before.parent or before
    next_parent = after.parent or after
    if prev_parent is next_parent:
        return TO_OR_FROM_BOX if "div" in (before.tag, after.tag) else TO_SIBLING
    return (
        TO_COUSIN
        if {prev_parent, prev_parent.parent} & {next_parent, next_parent.parent}
        else TO_STRANGER
    )
