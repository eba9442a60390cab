"""Wrapper induction and main content extraction for pages from the same host.

Each page's DOM tree is aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched subtrees are added
as optional nodes (Zhai and Liu, 2005). Text that appears in the same *slot* (wrapper node) on nearly all pages is
template text. The content is the variable text in the slot that holds most of it, plus the title and nearby prose.

Every decision uses additive per-host statistics, so pages can be aggregated in batches (*cohorts*) and then merged.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

from lapledger.llm.dom import (
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HIDDEN,
    PROSE_TAGS,
    Page,
)

# Text is constant if it appears in its slot on at least this fraction of the distinct pages that have the slot.
TEMPLATE_TEXT_SHARE = 0.8

# Pages may quote the same passage, so text inside the content must also appear on this many pages to be template text.
# Near-duplicates count as one page. If most of the content is still constant, none of it is treated as template text.
MIN_PAGES_WITHIN_CONTENT = 4

# A page is one of n near-duplicates if more than this fraction of its content appears on n pages. The threshold is
# higher when the content is the whole page, since it then includes the template.
NEAR_COPY_SHARE = 0.5
NEAR_COPY_SHARE_OF_PAGE = 0.8

# Length of the prefix and suffix used to match edited versions of a block.
AFFIX_CHARS = 32

# Text shorter than this may be just a label, date or counter.
MIN_PROSE_CHARS = 80

# The content slot is narrowed to a child that holds at least this fraction of its variable text.
DOMINANT_SHARE = 0.7

# Same-tag siblings with more distinct names than this are treated as list records rather than layout sections.
MAX_LAYOUT_PARTS = 16


@dataclass(eq=False)
class Shape:
    """The structure of a subtree. Siblings with the same shape, such as paragraphs, collapse into one child."""

    tag: str
    names: str
    children: Sequence[Shape]


class Block(NamedTuple):
    """A text block, represented by its length and the hashes of its full text, prefix and suffix."""

    element: int
    size: int
    linked: bool
    text: int
    opening: int
    ending: int


class Outline(NamedTuple):
    """A page's elements and block fingerprints. Content selection doesn't need the raw text."""

    elements: list[tuple[int, str, str]]
    blocks: list[Block]


def simple_tree_matching(
    left: Shape, right: Shape, memo: dict
) -> tuple[int, dict[int, int]]:
    """Return the score of the best ordered top-down matching and a map of ``right`` to ``left`` child indexes.

    Nodes match if their tags are equal, and score higher if their names are also equal.
    """
    if left.tag != right.tag:
        return 0, {}
    if (left, right) not in memo:
        scores = [[0] * (len(right.children) + 1)]
        for left_child in left.children:
            prev, row = scores[-1], [0]
            for col, right_child in enumerate(right.children):
                row.append(
                    max(
                        row[-1],
                        prev[col + 1],
                        prev[col]
                        + simple_tree_matching(left_child, right_child, memo)[0],
                    )
                )
            scores.append(row)
        matches = {}
        i = len(left.children)
        j = len(right.children)
        while i and j:
            if scores[i][j] == scores[i - 1][j]:
                i -= 1
            elif scores[i][j] == scores[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                matches[j] = i
        node_score = 1 if left.names != right.names else 8 if left.names else 2
        memo[left, right] = node_score + scores[-1][-1], matches
    return memo[left, right]


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag elements whose markup identifies them as boilerplate. Their text can vary, so page comparison misses them.

    Markers are ignored on ancestors of the main content (e.g. ``has-sidebar``) and on an article's own header.
    """
    encloses_main = [tag in ("main", "h1") for _, tag, _ in page.elements]
    for element in range(len(page.elements) - 1, 0, -1):
        encloses_main[page.elements[element][0]] |= encloses_main[element]
    is_boilerplate, in_article = [False], [False]
    for element, (parent, tag, names) in enumerate(page.elements[1:], start=1):
        markers = BOILERPLATE_WORDS.intersection(names.split()) | (
            BOILERPLATE_TAGS & {tag}
        )
        if encloses_main[element]:
            markers &= {"header", "masthead", "banner"} | ({tag} - {"form"})
        if in_article[parent]:
            markers -= {"header"}
        is_boilerplate.append(
            is_boilerplate[parent] or bool(markers) or names == HIDDEN
        )
        in_article.append(in_article[parent] or tag in ("article", "main"))
    return is_boilerplate


def _layout_names(page: Page) -> list[str]:
    """Return each element's names, blanking record identifiers so that records share a shape and are aligned once."""
    n_names = Counter(
        (parent, tag) for parent, tag, _ in set(map(tuple, page.elements))
    )
    return [
        names if n_names[parent, tag] <= MAX_LAYOUT_PARTS else ""
        for parent, tag, names in page.elements
    ]


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 4


def outlined(page: Page) -> tuple[Outline, list[str]]:
    """Return a page's outline and block texts, excluding blocks flagged as boilerplate."""
    is_boilerplate = _flag_boilerplate(page)
    layout_names = _layout_names(page)
    filtered_blocks = [block for block in page.blocks if not is_boilerplate[block[0]]]
    elements = [
        (parent, tag, names)
        for (parent, tag, _), names in zip(page.elements, layout_names, strict=True)
    ]
    blocks = [
        Block(
            element,
            len(text),
            linked,
            _hash_text(text),
            _hash_text(text[:AFFIX_CHARS]),
            _hash_text(text[-AFFIX_CHARS:]),
        )
        for element, text, linked in filtered_blocks
    ]
    return Outline(elements, blocks), [text for _, text, _ in filtered_blocks]


def _shapes(outline: Outline, cache: dict[tuple, Shape]) -> list[Shape]:
    """Return the shape of each element, interning equal shapes in ``cache``."""
    child_shapes: list[list[Shape]] = [[] for _ in outline.elements]
    shapes = []
    for (parent, tag, names), children in zip(
        reversed(outline.elements), reversed(child_shapes), strict=True
    ):
        key = tag, names, tuple(dict.fromkeys(reversed(children))) if children else ()
        shapes.append(cache.get(key) or cache.setdefault(key, Shape(*key)))
        if parent >= 0:
            child_shapes[parent].append(shapes[-1])
    return shapes[::-1]


def _serialize_shape(shape: Shape) -> str:
    return json.dumps(shape, default=vars)


def _read(layout: str) -> Shape:
    return json.loads(layout, object_hook=lambda fields: Shape(**fields))


def layout_of(outline: Outline) -> str:
    """Return the shape of the whole page, serialized as JSON."""
    return _serialize_shape(_shapes(outline, {})[0])


def _merge_shape(slot: Shape, shape: Shape, memo: dict) -> None:
    matches = simple_tree_matching(slot, shape, memo)[1]
    n_inserted, position = 0, -1
    for index, child in enumerate(shape.children):
        if index in matches:
            position = matches[index] + n_inserted
            _merge_shape(slot.children[position], child, memo)
        else:
            position = position + 1
            n_inserted = n_inserted + 1
            slot.children.insert(position, child)


def merge_layouts(layouts: Iterable[str]) -> str:
    """Merge layouts into a wrapper, independent of input order. The result is a layout and can be merged again."""
    root = Shape("body", "", [])
    for layout in sorted(set(layouts), key=lambda layout: (-len(layout), layout)):
        _merge_shape(root, _read(layout), {})
    return _serialize_shape(root)


class _Aligner:
    """Assigns slot keys to elements. The wrapper is never modified, so keys are consistent across the host."""

    def __init__(self, wrapper: str, host: str):
        self._root = _hash_text(host)
        self._slots = {self._root: _read(wrapper)}
        self._known = {}
        self._alignments = {}
        self._memo = {}

    def slots(self, outline: Outline) -> list[int]:
        shapes = _shapes(outline, self._known)
        slots = [self._root]
        for (parent, _, _), shape in zip(outline.elements[1:], shapes[1:], strict=True):
            cache_key = slots[parent], shapes[parent]
            if cache_key not in self._alignments:
                self._alignments[cache_key] = self._place_children(*cache_key)
            slots.append(self._alignments[cache_key][shape])
        return slots

    def _place_children(self, parent_key: int, shape: Shape) -> dict[Shape, int]:
        slot, child_keys = self._slots[parent_key], {}
        matches = simple_tree_matching(slot, shape, self._memo)[1]
        for index, child in enumerate(shape.children):
            position = matches.get(index, (index, child.tag, child.names))
            child_keys[child] = child_key = _hash_text(f"{parent_key} {position}")
            self._slots[child_key] = (
                slot.children[position]
                if index in matches
                else Shape(child.tag, child.names, ())
            )
        return child_keys


def align(
    outlines: Sequence[Outline], wrapper: str | None = None, host: str = ""
) -> list[list[int]]:
    """Return the slot of each element on each page. If no wrapper is given, induce one from ``outlines``."""
    return list(
        map(
            _Aligner(wrapper or merge_layouts(map(layout_of, outlines)), host).slots,
            outlines,
        )
    )


class _AlignedOutline(NamedTuple):
    """An outline with the slot of each element."""

    elements: list[tuple[int, str, str]]
    blocks: list[Block]
    slots: list[int]

    @property
    def unlinked(self) -> list[Block]:
        """The blocks that aren't mostly links."""
        return [block for block in self.blocks if not block.linked]

    def slots_of(self, tags: Container[str]) -> list[int]:
        """Return the slots of elements whose tag is in ``tags``."""
        return [
            slot
            for slot, (_, tag, _) in zip(self.slots, self.elements, strict=True)
            if tag in tags
        ]

    def amounts(self, blocks: Iterable[Block]) -> dict[int, int]:
        """Return the character count of ``blocks`` in each slot's subtree, omitting slots with none."""
        subtree_sizes = [0] * len(self.elements)
        slot_sizes = {}
        for block in blocks:
            subtree_sizes[block.element] += block.size
        for element in range(len(subtree_sizes) - 1, 0, -1):
            subtree_sizes[self.elements[element][0]] += subtree_sizes[element]
        for slot, size in zip(self.slots, subtree_sizes, strict=True):
            if size:
                slot_sizes[slot] = slot_sizes.get(slot, 0) + size
        return slot_sizes

    def within(self, *slots: int) -> list[bool]:
        """Return a mask of the elements in ``slots`` and their descendants."""
        target_slots, mask = set(slots), []
        for (parent, _, _), slot in zip(self.elements, self.slots, strict=True):
            mask.append(slot in target_slots or (parent >= 0 and mask[parent]))
        return mask


# A slot's page count is stored under the slot key. Every other statistic is keyed by the hash of its type and integer
# identifiers. Unlike string hashes, these hashes are deterministic across processes.
_TEXT, _END, _VARYING, _ORIGINALS, _BALANCE = range(5)

# The weight of a page with no near-duplicates. Weights are integers so that sums don't depend on aggregation order.
_FIXED_POINT_SCALE = 1 << 32


def _total_size(blocks: Iterable[Block]) -> int:
    return sum(block.size for block in blocks)


class Cohort:
    """A batch of pages from one host, with the slots of their elements.

    Pages whose ``counted`` flag is false contribute zero, so each aggregation still emits every key the cohort needs.
    """

    def __init__(
        self,
        outlines: Sequence[Outline],
        slots: Sequence[list[int]],
        counted: Sequence[bool],
    ):
        self._pages = [
            _AlignedOutline(*outline, keys)
            for outline, keys in zip(outlines, slots, strict=True)
        ]
        self._counted = list(zip(self._pages, map(int, counted), strict=True))
        self._sums: dict[int, int] = {}

    def _count_pages(self) -> Counter:
        """Count pages per slot, per (slot, text) and per (slot, prefix or suffix)."""
        sums = Counter()
        for (_, blocks, slots), counted in self._counted:
            keys = set(slots)
            for element, _, _, text_hash, prefix, suffix in blocks:
                slot = slots[element]
                keys.update(
                    (
                        hash((_TEXT, slot, text_hash)),
                        hash((_END, slot, prefix)),
                        hash((_END, slot, suffix)),
                    )
                )
            sums.update(keys if counted else dict.fromkeys(keys, 0))
        return sums

    def _count_characters(self) -> Counter:
        """Count the characters of variable text in each slot's subtree."""
        sums = Counter()
        for page, counted in self._counted:
            slot_sizes = page.amounts(self._varying(page))
            for slot in set(page.slots):
                sums[hash((_VARYING, slot))] += counted * slot_sizes.get(slot, 0)
        return sums

    def _count_originals(self) -> Counter:
        """Sum page weights per slot and repeated text, and the weighted margin of variable over other content."""
        sums = Counter()
        for page, counted in self._counted:
            in_content = page.within(content_slot := self._content_slot(page))
            weight = counted * -(
                -_FIXED_POINT_SCALE // self._n_near_copies(page, in_content)
            )
            text_keys = {
                (page.slots[block.element], block.text) for block in page.blocks
            }
            for key in (
                *zip(set(page.slots)),
                *(key for key in text_keys if self._sum(_TEXT, *key) > 1),
            ):
                sums[hash((_ORIGINALS, *key))] += weight
            total_size = _total_size(
                block for block in page.blocks if in_content[block.element]
            )
            variable_size = _total_size(
                block for block in self._varying(page) if in_content[block.element]
            )
            sums[hash((_BALANCE, content_slot))] += (
                weight * (2 * variable_size - total_size) // max(total_size, 1)
            )
        return sums

    # Aggregation passes, in order. Each depends on the host-level totals of the previous passes.
    COUNTS = (_count_pages, _count_characters, _count_originals)

    def learn(
        self, host_sums: Mapping[int, int], n_passes: int | None = None
    ) -> Cohort:
        """Run the first ``n_passes`` of ``COUNTS``, or all. ``host_sums`` holds totals for keys that span cohorts."""
        self._sums = dict(host_sums)
        for aggregate in self.COUNTS[:n_passes]:
            self._sums = {**aggregate(self), **self._sums}
        return self

    def _sum(self, *key: int) -> int:
        return self._sums.get(hash(key), 0)

    def _is_constant(self, slot: int, text_hash: int) -> bool:
        n_pages = self._sum(_TEXT, slot, text_hash)
        return n_pages >= 2 and n_pages >= TEMPLATE_TEXT_SHARE * self._sums[slot]

    def _varying(self, page: _AlignedOutline) -> list[Block]:
        """Return the blocks that are neither constant nor links."""
        unlinked = (block for block in page.blocks if not block.linked)
        return [
            block
            for block in unlinked
            if not self._is_constant(page.slots[block.element], block.text)
        ]

    def _n_near_copies(self, page: _AlignedOutline, in_content: list[bool]) -> int:
        """Estimate how many pages contain most of this page's content, ignoring slots that never vary."""
        blocks = [block for block in page.unlinked if in_content[block.element]]
        informative_blocks = [
            block for block in blocks if self._sum(_VARYING, page.slots[block.element])
        ]
        if _total_size(informative_blocks) >= (1 if in_content[0] else MIN_PROSE_CHARS):
            blocks = informative_blocks
        chars_by_frequency = Counter()
        for element, size, _, _, prefix, suffix in blocks:
            slot = page.slots[element]
            chars_by_frequency[
                max(1, self._sum(_END, slot, prefix), self._sum(_END, slot, suffix))
            ] += size
        remaining_chars = (
            NEAR_COPY_SHARE_OF_PAGE if in_content[0] else NEAR_COPY_SHARE
        ) * chars_by_frequency.total()
        for n_pages in sorted(chars_by_frequency, reverse=True):
            if (remaining_chars := remaining_chars - chars_by_frequency[n_pages]) < 0:
                return n_pages
        return 1

    def _content_slot(self, page: _AlignedOutline) -> int:
        """Find the slot with most variable text. Near-empty pages fall back to an article or the host's usual slot."""
        variable_blocks = self._varying(page)
        if (variable_size := _total_size(variable_blocks)) >= MIN_PROSE_CHARS:
            return self._descend(page, variable_blocks)
        slot_sizes = page.amounts(page.unlinked)
        if articles := [
            slot
            for slot in page.slots_of({"article"})
            if slot_sizes.get(slot, 0) > variable_size
        ]:
            return max(
                articles, key=lambda slot: (self._sum(_VARYING, slot), slot_sizes[slot])
            )
        fallback_blocks = [
            block
            for block in page.unlinked
            if self._sum(_VARYING, page.slots[block.element])
        ]
        return self._descend(page, fallback_blocks or variable_blocks)

    def _descend(self, page: _AlignedOutline, blocks: list[Block]) -> int:
        """Descend towards ``blocks`` until no child slot dominates or going deeper would exclude prose."""
        sizes, children_by_slot = page.amounts(blocks), {}
        host_sizes = {slot: self._sum(_VARYING, slot) for slot in sizes}
        for (parent, tag, _), slot in zip(page.elements, page.slots, strict=True):
            if parent >= 0 and slot in sizes:
                children_by_slot.setdefault(page.slots[parent], {})[slot] = tag
        slot, tag = page.slots[0], "body"
        while tag != "article" and (children := children_by_slot.get(slot)):
            largest = max(children, key=host_sizes.get)
            tags = list(children.values())
            is_dominant = (
                host_sizes[largest] >= DOMINANT_SHARE * host_sizes[slot] > 0
                or sizes[largest] == sizes[slot]
            )
            if not is_dominant or not PROSE_TAGS.isdisjoint(tags):
                break
            if children[largest] == "section" and tags.count("section") > 1:
                break
            slot, tag = largest, children[largest]
        return slot

    def _is_template(
        self, page: _AlignedOutline, block: Block, content_slot: int
    ) -> bool:
        slot = page.slots[block.element]
        tag = page.elements[block.element][1]
        weight = self._sum(_ORIGINALS, slot, block.text)
        if weight < 2 * _FIXED_POINT_SCALE or weight < TEMPLATE_TEXT_SHARE * self._sum(
            _ORIGINALS, slot
        ):
            return False
        if content_slot == page.slots[0]:
            return True
        return (
            self._sum(_BALANCE, content_slot) > 0
            and tag != "h1"
            and weight >= MIN_PAGES_WITHIN_CONTENT * _FIXED_POINT_SCALE
        )

    def _title(self, page: _AlignedOutline, body: list[int]) -> list[int]:
        """Find the last non-template ``h1`` block before the body, unless the body already contains an ``h1``."""
        headings = [
            index
            for index, block in enumerate(page.blocks)
            if page.elements[block.element][1] == "h1"
        ]
        if not set(body).isdisjoint(headings):
            return []
        preceding = (index for index in headings if index < body[0])
        return [
            index
            for index in preceding
            if not self._is_template(page, page.blocks[index], page.slots[0])
        ][-1:]

    def _beside(
        self, page: _AlignedOutline, content_slot: int, body: list[int]
    ) -> list[int]:
        """Select blocks to add to the body: its title and, unless the body is an ``article``, page-specific text.

        Labels and counters also vary, so short non-prose text counts only before the body, as a title or byline.
        """
        selected = self._title(page, body)
        if page.elements[page.slots.index(content_slot)][1] == "article":
            return selected
        lead_indexes = range(selected[0] if selected else body[0], body[0])
        in_prose = page.within(*page.slots_of(PROSE_TAGS))
        for index, (element, size, linked, text_hash, _, _) in enumerate(page.blocks):
            slot = page.slots[element]
            if (
                linked
                or self._sum(_ORIGINALS, slot, text_hash) >= 2 * _FIXED_POINT_SCALE
            ):
                continue
            is_variable = self._sum(_VARYING, slot) or not self._is_constant(
                slot, text_hash
            )
            is_prose = (
                size >= MIN_PROSE_CHARS or page.elements[element][1] in PROSE_TAGS
            )
            allow_short_text = self._sums[slot] > 1 and (
                in_prose[element] or index < body[0]
            )
            if index in lead_indexes or (
                is_variable and (is_prose or allow_short_text)
            ):
                selected.append(index)
        return selected

    def _kept(self, page: _AlignedOutline) -> list[int]:
        in_content = page.within(content_slot := self._content_slot(page))
        body = [
            index
            for index, block in enumerate(page.blocks)
            if in_content[block.element]
        ]
        selected = {
            index
            for index in body
            if not self._is_template(page, page.blocks[index], content_slot)
        }
        if 0 < len(body) < len(page.blocks):
            selected.update(self._beside(page, content_slot, body))
        return sorted(selected)

    def contents(self) -> list[list[int]]:
        """Return the indexes of each page's content blocks in ascending order."""
        return [self._kept(page) for page in self._pages]


class Wrapper:
    """In-memory extractor for all pages of a host. Duplicates count once so their text isn't mistaken for template."""

    def __init__(self, pages: Sequence[Page]):
        outlined_pages = list(map(outlined, pages))
        first_seen = {}
        self._texts = [texts for _, texts in outlined_pages]
        counted = [
            first_seen.setdefault(tuple(texts), index) == index
            for index, texts in enumerate(self._texts)
        ]
        outlines = [outline for outline, _ in outlined_pages]
        self._cohort = Cohort(outlines, align(outlines), counted).learn({})

    def contents(self) -> list[list[str]]:
        """Return the text of each page's content blocks in document order."""
        pages = zip(self._texts, self._cohort.contents(), strict=True)
        return [
            [texts[index] for index in content_indexes]
            for texts, content_indexes in pages
        ]
