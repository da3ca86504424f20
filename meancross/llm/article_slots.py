"""Identify the wrapper slots that contain the main article content.

A slot's weight is the length of its text, excluding links and template text repeated on every page. Starting at the
root, the search descends into the highest-scoring container as long as it outweighs its sibling prose. All slots in
the final region are selected, except those in link lists or in elements with boilerplate labels.
"""

from meancross.llm.html_tokens import is_boilerplate_label
from meancross.llm.wrappers import GROUP, TEXT, Pattern

# Tags that hold prose, as opposed to layout containers.
PROSE_TAGS = frozenset(
    f"{TEXT} blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARK_TAGS = frozenset(["article", "h1", "main"])
LANDMARK_BONUS = 3.0
# Repeated multi-field records are more likely to be comments or teasers than article content.
RECORD_DISCOUNT = 0.2
MAX_LINK_DENSITY = 0.7


def article_slots(wrapper: Pattern) -> set[Pattern]:
    """Return the article's text slots, or an empty set if the pages contain only boilerplate."""
    weights: dict[Pattern, float] = {}
    _compute_weights(wrapper, _content_length(wrapper), weights)
    region = wrapper
    while _tag(region) != "article" and (
        container := _dominant_container(region, weights)
    ):
        region = container
    slots = {slot for slot in region.walk() if slot.label == TEXT and slot in weights}
    headline_candidates = region.walk() if _tag(region) == "article" else weights
    headlines = [
        node
        for node in headline_candidates
        if _tag(node) == "h1" and _content_length(node) > 0
    ]
    return slots and slots | {
        slot for headline in headlines for slot in headline.walk() if slot.label == TEXT
    }


def heading_slots(wrapper: Pattern) -> set[Pattern]:
    """Return the text slots inside headings of any level."""
    headings = (node for node in wrapper.walk() if _tag(node) in HEADING_TAGS)
    return {
        slot for heading in headings for slot in heading.walk() if slot.label == TEXT
    }


def _tag(pattern: Pattern) -> str:
    return pattern.label.partition(" ")[0]


def _content_length(pattern: Pattern) -> int:
    """Count the characters in a subtree across all pages, excluding link and template text."""
    slot_stats = (slot.evidence for slot in pattern.walk() if slot.evidence)
    return sum(
        max(0, s.characters - max(s.linked, s.pages * sum(s.template_texts().values())))
        for s in slot_stats
    )


def _is_boilerplate(pattern: Pattern, page_length: int) -> bool:
    """Check for a boilerplate label such as "has-sidebar", unless the element holds h1/main and most of the text."""
    if not is_boilerplate_label(pattern.label):
        return False
    return not (
        any(_tag(node) in ("h1", "main") for node in pattern.walk())
        and 2 * _content_length(pattern) > page_length
    )


def _is_link_list(parent: Pattern, child: Pattern) -> bool:
    if child.label != TEXT or _tag(parent) in PROSE_TAGS:
        return False
    return child.evidence.linked > MAX_LINK_DENSITY * child.evidence.characters


def _compute_weights(
    pattern: Pattern, page_length: int, weights: dict[Pattern, float]
) -> float:
    """Populate `weights` for a pattern and its non-boilerplate descendants, and return the pattern's weight."""
    children = [
        child
        for child in pattern.parts
        if not (_is_boilerplate(child, page_length) or _is_link_list(pattern, child))
    ]
    weight = (
        _content_length(pattern)
        if pattern.label == TEXT
        else sum(_compute_weights(child, page_length, weights) for child in children)
    )
    num_fields = (
        sum(node.label == TEXT for node in pattern.walk()) if pattern.repeated else 0
    )
    is_record = num_fields > 1 and not pattern.label.startswith((GROUP, "section"))
    weights[pattern] = weight * RECORD_DISCOUNT if is_record else weight
    return weights[pattern]


def _dominant_container(
    region: Pattern, weights: dict[Pattern, float]
) -> Pattern | None:
    """Return the top-scoring container if it far outweighs sibling prose and has no similar sibling, else None."""

    def score(child: Pattern) -> float:
        has_landmark = any(
            _tag(node) in LANDMARK_TAGS and node in weights for node in child.walk()
        )
        return weights[child] * (LANDMARK_BONUS if has_landmark else 1)

    children = [child for child in region.parts if weights.get(child)]
    containers = [
        child
        for child in children
        if _tag(child) not in PROSE_TAGS and not child.repeated
    ]
    if not containers:
        return None
    best = max(containers, key=score)
    has_similar_sibling = any(
        child is not best and child.lead() == best.lead() for child in containers
    )
    prose_weight = sum(map(weights.get, children)) - sum(map(weights.get, containers))
    return best if not has_similar_sibling and score(best) > 2 * prose_weight else None
