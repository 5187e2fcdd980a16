"""Wrapper induction: infer union-free regular expressions over tags and text slots by aligning pages.

Each page starts as a wrapper that matches only itself. Aligning it with another generalises it, as in RoadRunner
(Crescenzi et al., 2001): text becomes a slot, unmatched terms become optional, and adjacent similar terms become a
repeat. Wrappers merge with each other the same way they merge with pages, so partial results can be combined.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT = "#text"
# Body text elements. Same-name siblings with these tags collapse into a repeat regardless of their count.
PROSE_TAGS = frozenset(
    f"{TEXT} p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
)

# Maximum number of same-name layout elements that can each keep a distinct role.
_MAX_ROLES = 6
_MAX_DIGESTS = 9
_SIMILARITY_THRESHOLD = 0.75


@dataclass(slots=True, eq=False)
class Term:
    """A node in a wrapper tree: an element with its children, or a text slot.

    Attributes:
        name: The tag, followed by ``.`` and a label if it has one, and ``!`` if its attributes mark it as boilerplate.
        grouped: Whether the term is in the same repeated group as its previous sibling.
        seen: The match count. Slots also accumulate ``chars`` and ``link_chars``, and keep a sample of content hashes
            in ``digests`` and of page title hashes in ``titles``.
        blocks: Text block indices, set only on the slots of a single page.
    """

    name: str
    children: list[Term] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    grouped: bool = False
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    digests: list[int] = field(default_factory=list)
    titles: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.name.partition(".")[0].removesuffix("!")

    def walk(self) -> Iterator[Term]:
        """Yield this term and all its descendants."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def expression(self) -> str:
        """Render the term in regular expression notation."""
        groups: list[list[str]] = []
        for child in self.children:
            if not (child.grouped and groups):
                groups.append([])
            groups[-1].append(child.expression())
        content = "".join(
            f"({''.join(group)})+" if len(group) > 1 else group[0] for group in groups
        )
        body = TEXT if self.name == TEXT else f"<{self.name}>{content}</{self.tag}>"
        quantifier = {(True, True): "*", (True, False): "?", (False, True): "+"}.get(
            (self.optional, self.repeated)
        )
        return f"({body}){quantifier}" if quantifier else body

    def to_bytes(self) -> bytes:
        def serialize(term: Term) -> list:
            attributes = [
                term.optional,
                term.repeated,
                term.grouped,
                term.seen,
                term.chars,
                term.link_chars,
            ]
            return [
                term.name,
                list(map(serialize, term.children)),
                *attributes,
                term.digests,
                term.titles,
            ]

        return zlib.compress(json.dumps(serialize(self)).encode())

    @classmethod
    def from_bytes(cls, data: bytes) -> Term:
        def deserialize(values: list) -> Term:
            return cls(values[0], list(map(deserialize, values[1])), *values[2:])

        return deserialize(json.loads(zlib.decompress(data)))


def generalise(wrapper: Term, other: Term) -> None:
    """Extend ``wrapper`` in place to match everything ``other`` matches. ``other`` is mutated; do not reuse it."""
    for term in other.walk():
        term.blocks.clear()
    _merge_term_into(wrapper, other)


def collapse_repeats(terms: list[Term]) -> list[Term]:
    """Merge unambiguous sibling repeats into their first occurrence. Terms in between join the repeated group."""
    counts = Counter(term.name for term in terms)
    collapsed, first_indices, group_ends = [], {}, {}
    for term in terms:
        index = first_indices.setdefault(term.name, len(collapsed))
        if index == len(collapsed) or (
            term.tag not in PROSE_TAGS and counts[term.name] <= _MAX_ROLES
        ):
            collapsed.append(term)
            continue
        _merge_term_into(collapsed[index], term)
        collapsed[index].repeated = True
        for sibling in collapsed[group_ends.get(index, index + 1) :]:
            sibling.grouped = sibling.optional = True
        group_ends[index] = len(collapsed)
    return collapsed


def align(targets: list[Term], sources: list[Term]) -> dict[Term, Term]:
    """Map each source term to its matching target, if any. Same-name terms are paired in order, by similarity."""
    by_name = defaultdict(lambda: ([], []))
    for side, terms in enumerate((targets, sources)):
        for term in terms:
            by_name[term.name][side].append(term)
    matches = {}
    for target_group, source_group in by_name.values():
        if len(target_group) == len(source_group) == 1:
            matches[source_group[0]] = target_group[0]
        elif target_group and source_group:
            matches.update(_best_alignment(target_group, source_group))
    return matches


def _merge_term_into(target: Term, source: Term) -> None:
    target.optional |= source.optional
    target.repeated |= source.repeated
    target.seen += source.seen
    if target.name == TEXT:
        target.chars += source.chars
        target.link_chars += source.link_chars
        target.digests = sorted({*target.digests, *source.digests})[:_MAX_DIGESTS]
        target.titles = sorted({*target.titles, *source.titles})[:_MAX_DIGESTS]
        target.blocks += source.blocks
    else:
        target.children = _merge_term_lists(target.children, source.children)


def _merge_term_lists(targets: list[Term], sources: list[Term]) -> list[Term]:
    if len(targets) == len(sources) == 1 and targets[0].name == sources[0].name:
        _merge_term_into(targets[0], sources[0])
        return targets

    matches = align(targets, sources)
    insertions = defaultdict(list)
    anchor = None
    for term in sources:
        if term in matches:
            _merge_term_into(anchor := matches[term], term)
        else:
            insertions[anchor].append(term)
    merged = [
        *insertions[None],
        *(term for target in targets for term in (target, *insertions[target])),
    ]
    for term in set(merged) - set(matches.values()):
        term.optional = True

    # Terms that are grouped or ordered differently in the source must end up in the same repeated group.
    positions = {term: index for index, term in enumerate(merged)}
    for prev, curr in zip(sources, sources[1:]):
        prev_pos = positions[matches.get(prev, prev)]
        curr_pos = positions[matches.get(curr, curr)]
        if curr.grouped or curr_pos < prev_pos:
            merged[min(prev_pos, curr_pos)].optional |= curr_pos < prev_pos
            for term in merged[
                min(prev_pos, curr_pos) + 1 : max(prev_pos, curr_pos) + 1
            ]:
                term.grouped = term.optional = True
    has_duplicate_names = len({term.name for term in merged}) < len(merged)
    return (
        collapse_repeats(_collapse_adjacent_repeats(merged))
        if has_duplicate_names
        else merged
    )


def _collapse_adjacent_repeats(terms: list[Term]) -> list[Term]:
    """Merge adjacent terms with the same name and a similar shape into a repeat when either is optional."""
    collapsed = terms[:1]
    for term in terms[1:]:
        prev = collapsed[-1]
        is_candidate = prev.name == term.name and (prev.optional or term.optional)
        if (
            is_candidate
            and _shape_similarity(
                _slot_path_frequencies(prev), _slot_path_frequencies(term)
            )
            >= _SIMILARITY_THRESHOLD
        ):
            optional = prev.optional and term.optional
            _merge_term_into(prev, term)
            prev.optional, prev.repeated = optional, True
        else:
            collapsed.append(term)
    return collapsed


def _best_alignment(
    targets: list[Term], sources: list[Term]
) -> tuple[tuple[Term, Term], ...]:
    shapes = {term: _slot_path_frequencies(term) for term in (*targets, *sources)}
    digests = {
        term: {digest for node in term.walk() for digest in node.digests}
        for term in shapes
    }
    best = [(0.0, ())] * (len(sources) + 1)
    for target in targets:
        row = best[:1]
        for index, source in enumerate(sources):
            overlap = sum(
                min(frequency, shapes[source].get(path, 0))
                for path, frequency in shapes[target].items()
            )
            score = (
                0.1
                + overlap * _shape_similarity(shapes[target], shapes[source])
                + bool(digests[target] & digests[source])
            )
            paired = (best[index][0] + score, (*best[index][1], (source, target)))
            row.append(
                max(
                    best[index + 1], row[-1], paired, key=lambda candidate: candidate[0]
                )
            )
        best = row
    return best[-1][1]


def _slot_path_frequencies(term: Term, depth: int = 4) -> dict[tuple, float]:
    """Return the relative frequency of each path to a slot. Paths end in a flag for slots that are mostly links."""
    if term.name == TEXT:
        return {(2 * term.link_chars > term.chars,): 1.0}
    return {
        (child.name, *path): frequency * min(child.seen / term.seen, 1)
        for child in (term.children if depth else ())
        for path, frequency in _slot_path_frequencies(child, depth - 1).items()
    }


def _shape_similarity(left: dict[tuple, float], right: dict[tuple, float]) -> float:
    """Return the fraction of the two shapes' total frequency that falls on shared paths."""
    total = sum(left.values()) + sum(right.values())
    return (
        sum(left[path] + right[path] for path in left.keys() & right.keys()) / total
        if total
        else 1.0
    )
