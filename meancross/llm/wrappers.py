"""Wrapper induction by page alignment (Crescenzi, Mecca and Merialdo, VLDB 2001).

A wrapper is a union-free regular expression (no alternation) over page tokens, initialised from a single page.
Aligning it with another page or wrapper generalises it at each mismatch: differing texts become a slot, consecutive
repeats become a repeated group, and a part missing from either side becomes optional.
"""

import json
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from meancross.llm.html_tokens import Block, is_boilerplate_label, tokens

TEXT, GROUP, ROOT = "#text", "#group", "#page"
MAX_GROUP_LENGTH = 4
# Fall back to greedy alignment when the optimal alignment would take more steps than this.
MAX_ALIGNMENT_STEPS = 40_000


class Evidence(NamedTuple):
    """Statistics for one text slot, aggregated across pages.

    `fixed` holds the hash and length of each text present in the slot on all its `pages`. `stories` holds the min
    and max content hash of those pages, which distinguishes template text from text shared by duplicate articles.
    """

    pages: int
    characters: int
    linked: int
    fixed: list[list[int]]
    stories: list[int]

    def joined(self, other: "Evidence") -> "Evidence":
        """Merge the evidence from two disjoint sets of pages."""
        other_fixed = dict(other.fixed)
        content_hashes = self.stories + other.stories
        fixed = [entry for entry in self.fixed if entry[0] in other_fixed]
        totals = (
            self.pages + other.pages,
            self.characters + other.characters,
            self.linked + other.linked,
        )
        return Evidence(*totals, fixed, [min(content_hashes), max(content_hashes)])

    def template_texts(self) -> dict[int, int]:
        """Return a hash-to-length map of the texts that are constant across pages with different content."""
        return dict(self.fixed) if self.stories[0] != self.stories[1] else {}


@dataclass(eq=False)
class Pattern:
    """A pattern tree node: an element or group with child `parts`, or a text slot.

    A slot stores text block indices in `blocks` for a single page, and `evidence` once it is part of a wrapper.
    """

    label: str
    parts: list["Pattern"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    evidence: Evidence | None = None
    blocks: list[int] = field(default_factory=list)

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        body = (
            TEXT
            if self.label == TEXT
            else inner if self.label[0] == "#" else f"<{self.label}>{inner}</>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def lead(self) -> tuple[str, ...]:
        """Return the tag path to the first text, used to distinguish elements with the same label."""
        return (self.label, *self.parts[0].lead()) if self.parts else (self.label,)

    def walk(self) -> Iterator["Pattern"]:
        """Yield this pattern and its descendants in document order."""
        stack = [self]
        while stack:
            pattern = stack.pop()
            yield pattern
            stack += reversed(pattern.parts)

    def absorb(self, other: "Pattern") -> None:
        """Generalise this pattern in place to also match `other`, which must not be reused afterwards."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.label == TEXT:
            self.blocks += other.blocks
            self.evidence = self.evidence and self.evidence.joined(other.evidence)
            return
        pairs = align(self.parts, other.parts)
        self.parts = [left or right for left, right in pairs]
        for left, right in pairs:
            if left and right:
                left.absorb(right)
            else:
                (left or right).optional = True

    def share_template_texts(self, other: "Pattern") -> None:
        """Mark text that is constant across both wrappers' articles as template text in each, without merging them."""
        for left, right in self.counterparts(other):
            if (
                left.evidence
                and (merged := left.evidence.joined(right.evidence)).template_texts()
            ):
                for slot in (left, right):
                    if not slot.evidence.template_texts():
                        slot.evidence = slot.evidence._replace(
                            fixed=merged.fixed, stories=merged.stories
                        )

    def counterparts(self, other: "Pattern") -> Iterator[tuple["Pattern", "Pattern"]]:
        """Yield pairs of aligned nodes from this pattern and `other`, at every depth."""
        stack = [(self, other)]
        while stack:
            left, right = stack.pop()
            yield left, right
            if left.parts and right.parts:
                stack += filter(all, align(left.parts, right.parts))

    def to_json(self) -> str:
        """Serialise the wrapper to JSON."""
        return json.dumps(
            self,
            default=lambda p: [p.label, p.parts, p.optional, p.repeated, p.evidence],
        )

    @classmethod
    def from_json(cls, text: str) -> "Pattern":
        """Deserialise a wrapper written by `to_json`."""

        def decode(
            label: str,
            parts: list,
            optional: bool,
            repeated: bool,
            evidence: list | None,
        ) -> "Pattern":
            return cls(
                label,
                [decode(*part) for part in parts],
                optional,
                repeated,
                evidence and Evidence(*evidence),
            )

        return decode(*json.loads(text))


class Page(NamedTuple):
    """A parsed page: its text `blocks` and its token `pattern`, with consecutive repeats collapsed."""

    pattern: Pattern
    blocks: list[Block]

    @classmethod
    def parse(cls, html: str) -> "Page":
        """Parse HTML into a pattern tree and text blocks."""
        blocks, open_elements = [], [Pattern(ROOT)]
        for token in tokens(html):
            if token is None:
                closed_element = open_elements.pop()
                closed_element.parts = _collapse_repeats(closed_element.parts)
                open_elements[-1].parts.append(closed_element)
            elif isinstance(token, Block):
                open_elements[-1].parts.append(Pattern(TEXT, blocks=[len(blocks)]))
                blocks.append(token)
            else:
                open_elements.append(Pattern(token))
        return cls(Pattern(ROOT, _collapse_repeats(open_elements[0].parts)), blocks)

    def as_wrapper(self) -> Pattern:
        """Attach this page's evidence to each slot in place and return the pattern."""
        content_hash = self._story()
        for slot in self.pattern.walk():
            if slot.blocks:
                texts, linked = zip(*(self.blocks[index] for index in slot.blocks))
                fixed = sorted([text_hash(text), len(text)] for text in set(texts))
                slot.evidence = Evidence(
                    1,
                    sum(map(len, texts)),
                    sum(linked),
                    fixed,
                    [content_hash, content_hash],
                )
        return self.pattern

    def _story(self) -> int:
        """Hash the page's headlines and all text that is not obvious boilerplate."""
        indices, stack = [], [
            self.pattern,
            *(part for part in self.pattern.walk() if part.label.startswith("h1")),
        ]
        while stack:
            pattern = stack.pop()
            indices += pattern.blocks
            stack += (
                part for part in pattern.parts if not is_boilerplate_label(part.label)
            )
        return text_hash("".join(self.blocks[index].text for index in indices))


def text_hash(text: str) -> int:
    """Return the CRC32 hash that identifies a text in `Evidence`."""
    return zlib.crc32(text.encode())


def align(
    left: Sequence[Pattern], right: Sequence[Pattern]
) -> list[tuple[Pattern | None, Pattern | None]]:
    """Align two pattern sequences in order, pairing unmatched parts with None."""
    if [part.label for part in left] == [part.label for part in right]:
        return list(zip(left, right))
    left, right = _group_known_repeats(left, right), _group_known_repeats(right, left)
    matcher = (
        _weighted_lcs_matches
        if len(left) * len(right) <= MAX_ALIGNMENT_STEPS
        else _greedy_matches
    )
    pairs, i, j = [], 0, 0
    for next_i, next_j in [*matcher(left, right), (len(left), len(right))]:
        pairs += [(part, None) for part in left[i:next_i]] + [
            (None, part) for part in right[j:next_j]
        ]
        i, j = next_i + 1, next_j + 1
        pairs += zip(left[next_i:i], right[next_j:j])
    return pairs


def _weighted_lcs_matches(
    left: Sequence[Pattern], right: Sequence[Pattern]
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of the weighted longest common subsequence of labels. Equal tag paths get triple weight."""
    left_paths, right_paths = ([part.lead() for part in side] for side in (left, right))
    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_path in reversed(list(enumerate(left_paths))):
        for j, right_path in reversed(list(enumerate(right_paths))):
            match_score = scores[i + 1][j + 1] + (
                3 if left_path == right_path else left_path[0] == right_path[0]
            )
            scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])
    i = j = 0
    while scores[i][j]:
        if scores[i][j] == scores[i + 1][j] and left_paths[i] != right_paths[j]:
            i += 1
        elif scores[i][j] == scores[i][j + 1] and left_paths[i] != right_paths[j]:
            j += 1
        else:
            yield i, j
            i, j = i + 1, j + 1


def _greedy_matches(
    left: Sequence[Pattern], right: Sequence[Pattern]
) -> Iterator[tuple[int, int]]:
    indices_by_label = defaultdict(deque)
    last_match = -1
    for i, part in enumerate(left):
        indices_by_label[part.label].append(i)
    for j, part in enumerate(right):
        candidates = indices_by_label[part.label]
        while candidates and candidates[0] <= last_match:
            candidates.popleft()
        if candidates:
            last_match = candidates[0]
            yield last_match, j


def _make_group(parts: Sequence[Pattern]) -> Pattern:
    return Pattern("|".join([GROUP, *(part.label for part in parts)]), list(parts))


def _collapse_repeats(parts: list[Pattern]) -> list[Pattern]:
    """Collapse runs of matching parts into repeated parts, then runs of matching sequences into repeated groups."""
    for period in range(1, MAX_GROUP_LENGTH + 1):
        if len(parts) < 2 * period:
            break
        tag_paths, collapsed, start = [part.lead() for part in parts], [], 0
        while start < len(parts):
            end = start + period
            while tag_paths[end : end + period] == tag_paths[start : start + period]:
                end += period
            if end == start + period:
                collapsed.append(parts[start])
                start += 1
                continue
            repeats = [
                parts[offset : offset + period] for offset in range(start, end, period)
            ]
            first, *others = (
                parts[start:end] if period == 1 else map(_make_group, repeats)
            )
            for other in others:
                first.absorb(other)
            first.repeated, start = True, end
            collapsed.append(first)
        parts = collapsed
    return parts


def _group_known_repeats(
    parts: Sequence[Pattern], others: Sequence[Pattern]
) -> list[Pattern]:
    """Group each sequence that occurs once in `parts` but matches a repeated group in `others`."""
    known = {other.label for other in others if other.label.startswith(GROUP)}
    regrouped, start = [], 0
    while start < len(parts):
        candidates = (
            _make_group(parts[start : start + period])
            for period in range(MAX_GROUP_LENGTH, 1, -1)
            if known
        )
        group = next(
            (candidate for candidate in candidates if candidate.label in known), None
        )
        regrouped.append(group or parts[start])
        start += len(group.parts) if group else 1
    return regrouped
