"""Extract a page's main article from the variable slots of its host's template."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from itertools import accumulate

from rainfare.llm.markup import HEADINGS, PROSE_TAGS, Block, Page

_MAIN_TAGS = ("article", "main")
_TABLE_TAGS = ("table", "tbody", "tfoot", "thead", "tr", "th")
# Score multipliers for a slot that contains the headline and for one within <article> or <main>.
_HEADLINE_WEIGHT, _MARKED_WEIGHT = 50, 1000
# A nested slot counts as an insert if its mean text length is below this fraction of the article's.
_INSERT_SHARE = 0.1
# Link density above which a list is treated as a menu.
_MENU_SHARE = 0.8
# Minimum number of characters for text to count as a paragraph without paragraph markup.
_PARAGRAPH_CHARS = 100


@dataclass(frozen=True)
class Template:
    """A host's boilerplate tokens (``texts``) and mean variable text length by role (``slots``)."""

    texts: Collection[int] = frozenset()
    slots: Mapping[int, float] = field(default_factory=dict)


class Layout:
    """Maps each element of a page to its ``slot`` and flags page chrome in ``is_chrome``.

    A slot is the container of a sequence of paragraphs or other repeated elements.
    """

    def __init__(self, page: Page) -> None:
        self._elements = page.elements
        self._blocks = page.blocks
        self._prose = self._totals([block.prose for block in page.blocks])
        self._counts = self._totals([1] * len(page.blocks))
        self.slot = [0]
        self.is_chrome = [False]
        self._marked = [0]
        sibling_counts = Counter((e.parent, e.tag, e.label) for e in page.elements)
        landmarks = [0, *accumulate(e.tag in ("h1", "main") for e in page.elements)]
        for index, element in enumerate(page.elements[1:], 1):
            parent, tag = element.parent, element.tag
            is_paragraph = tag in PROSE_TAGS or tag in _TABLE_TAGS
            if sibling_counts[parent, tag, element.label] > 1 and tag not in _MAIN_TAGS:
                is_record = bool(element.label) or tag == "section"
                is_paragraph |= is_record or self._counts[index] == 1
            self.slot.append(self.slot[parent] if is_paragraph else index)
            # A form or a class such as "has-sidebar" may wrap the whole page.
            has_landmark = landmarks[element.stop] > landmarks[index]
            is_wrapper = has_landmark and 2 * self._prose[index] > self._prose[0]
            self.is_chrome.append(
                self.is_chrome[parent] or element.is_chrome and not is_wrapper
            )
            self._marked.append(index if tag in _MAIN_TAGS else self._marked[parent])

    def article(self, template: Template) -> list[Block]:
        """Return the main slot, its headline and adjacent prose, without chrome or boilerplate."""
        candidates = [block for block in self._blocks if self._is_shown(block)]
        content = [block for block in candidates if block.token not in template.texts]
        # If a host's pages are duplicates of one article, that article looks like boilerplate.
        headline = self._headline(candidates)
        if (
            not content
            or headline
            and not self._headline(content)
            and _has_prose_majority(candidates, content)
        ):
            content, template = candidates, Template()
        if not content:
            return []

        headline = self._headline(content)
        main_slot = self._main_slot(content, headline, template)
        region = self._marked[main_slot] or main_slot
        excluded = self._inserts(region, main_slot, template)
        subtree = range(region, self._elements[region].stop)
        included, wrapper = set(subtree) - excluded, region
        if not self._marked[main_slot]:
            wrapper = self._outermost(main_slot)
            included |= self._other_parts(
                wrapper, main_slot, content, headline, template
            )
        blocks = [block for block in content if block.element in included]
        is_above = headline and headline.element < region and not self._headline(blocks)
        add_headline = is_above and any(
            self._adjoins(headline, slot) for slot in (region, wrapper)
        )
        return [headline, *blocks] if add_headline else blocks

    def _outermost(self, index: int) -> int:
        """Return the outermost element that contains only this element's text."""
        while (
            index and self._counts[self._elements[index].parent] == self._counts[index]
        ):
            index = self._elements[index].parent
        return index

    def _other_parts(
        self,
        wrapper: int,
        main_slot: int,
        content: list[Block],
        headline: Block | None,
        template: Template,
    ) -> set[int]:
        """Return the elements to include from siblings of ``wrapper`` that continue the article.

        A sibling qualifies if it does not end before the headline and most of its paragraph text
        is outside comments and teasers. Headings between these siblings are also included.
        """
        if not wrapper:
            return set()
        parent = self._elements[wrapper].parent
        part_of = {parent: parent}
        for index in range(parent + 1, self._elements[parent].stop):
            container = self._elements[index].parent
            part_of[index] = index if container == parent else part_of[container]
        menus, inserts = (
            self._inserts(parent, main_slot, t) for t in (Template(), template)
        )
        blocks = [
            b
            for b in content
            if part_of.get(b.element, wrapper) != wrapper and b.element not in menus
        ]
        entries = self._entries(parent, blocks)
        scores = Counter()
        for block in filter(self._is_paragraph, blocks):
            sign = -1 if block.element in entries else 1
            scores[part_of[block.element]] += sign * block.prose
        start = min(headline.element, wrapper) if headline else 0
        parts = {
            p
            for p, score in scores.items()
            if score > 0 and self._elements[p].stop > start
        }
        last = max(parts | {wrapper})

        def should_include(block: Block) -> bool:
            part = part_of[block.element]
            if part in parts:
                return block.element not in inserts or self._is_paragraph(block)
            return (
                start < part < last
                and self._counts[part] == 1
                and self._is_heading(block)
            )

        return {block.element for block in blocks if should_include(block)}

    def _entries(self, region: int, blocks: list[Block]) -> set[int]:
        """Return elements in repeated or small containers that start with a name, date or link."""
        first_blocks, entries = {region: None}, set()
        for block in blocks:
            index = block.element
            while index not in first_blocks:
                first_blocks[index], index = block, self._elements[index].parent
        for index in sorted(first_blocks.keys() - {region}):
            parent = self._elements[index].parent
            first_block = first_blocks[index]
            is_item = (
                self.slot[index] != index
                or parent != region
                and self._counts[index] <= 3
            )
            has_byline = not self._is_paragraph(first_block) and not self._is_heading(
                first_block
            )
            if parent in entries or is_item and has_byline:
                entries.add(index)
        return entries

    def _is_paragraph(self, block: Block) -> bool:
        tag = self._elements[block.element].tag
        is_body_text = tag in PROSE_TAGS or block.prose >= _PARAGRAPH_CHARS
        return is_body_text and tag not in HEADINGS and block.prose > block.linked

    def _is_heading(self, block: Block) -> bool:
        return (
            self._elements[block.element].tag in HEADINGS and block.prose > block.linked
        )

    def _totals(self, values: list[int]) -> list[int]:
        """Sum per-block values over each element's subtree."""
        totals = [0] * len(self._elements)
        for block, value in zip(self._blocks, values):
            totals[block.element] += value
        for index in range(len(totals) - 1, 0, -1):
            totals[self._elements[index].parent] += totals[index]
        return totals

    def _is_shown(self, block: Block) -> bool:
        """Return whether the block is outside page chrome or a heading in the article's header."""
        if not self.is_chrome[block.element]:
            return True
        element = self._elements[block.element]
        header = self._elements[element.parent]
        in_article = header.tag == "header" and self._marked[header.parent]
        return (
            bool(in_article)
            and element.tag in HEADINGS
            and not self.is_chrome[header.parent]
        )

    def _headline(self, blocks: list[Block]) -> Block | None:
        return next((b for b in blocks if self._elements[b.element].tag == "h1"), None)

    def _adjoins(self, headline: Block, slot: int) -> bool:
        """Return whether the headline is in the slot's parent, or alone in one of its siblings."""
        h1_slot = self.slot[headline.element]
        parent = self._elements[slot].parent
        is_standalone = (
            self._counts[h1_slot] <= 2 and self._elements[h1_slot].parent == parent
        )
        return h1_slot == self.slot[parent] or is_standalone

    def _main_slot(
        self, content: list[Block], headline: Block | None, template: Template
    ) -> int:
        """Return the top slot, scored by non-boilerplate prose on this page and across the host."""
        prose = Counter()
        for block in content:
            prose[self.slot[block.element]] += block.prose * (block is not headline)
        h1_slot = self.slot[headline.element] if headline else None
        if headline and not prose[h1_slot]:
            h1_slot = min(
                (slot for slot in prose if slot > headline.element), default=h1_slot
            )

        def score_slot(slot: int) -> float:
            score = (1 + prose[slot]) * (
                1 + template.slots.get(self._role(slot), prose[slot])
            )
            score *= _HEADLINE_WEIGHT if slot == h1_slot else 1
            return score * (_MARKED_WEIGHT if self._marked[slot] else 1)

        return max(prose, key=score_slot)

    def _inserts(self, region: int, main_slot: int, template: Template) -> set[int]:
        """Return the elements in the region that belong to menus or minor template slots."""
        linked = self._totals([block.linked for block in self._blocks])
        headings = self._totals(
            [self._elements[b.element].tag in HEADINGS for b in self._blocks]
        )
        cutoff = _INSERT_SHARE * template.slots.get(self._role(main_slot), 0)
        excluded = set()
        for index in range(region + 1, self._elements[region].stop):
            element = self._elements[index]
            if index <= main_slot < element.stop:
                continue
            is_link_dense = linked[index] > _MENU_SHARE * (
                linked[index] + self._prose[index]
            )
            is_minor = (
                self.slot[index] == index
                and template.slots.get(element.role, cutoff) < cutoff
            )
            is_insert = is_minor and element.label and not headings[index]
            if (
                element.parent in excluded
                or is_insert
                or is_link_dense
                and self._counts[index] > 1
            ):
                excluded.add(index)
        return excluded

    def _role(self, index: int) -> int:
        return self._elements[index].role


def _has_prose_majority(candidates: list[Block], content: list[Block]) -> bool:
    return sum(block.prose for block in candidates) > 2 * sum(
        block.prose for block in content
    )
