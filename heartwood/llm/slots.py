"""Match a page against its site's template and extract the article text from the template's content slots."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from heartwood.llm.markup import CONTAINERS, HEADINGS, Block, Element, Page

# Fraction of its parent's slot text a child needs to be the article container. The lower one applies with the title.
MAIN_CONTENT_FRACTION = 0.6
TITLED_CONTENT_FRACTION = 0.25
# Repeated text among an article's paragraphs may be a shared quotation, so drop it only if this many pages have it.
PAGES_TO_DROP_PARAGRAPH = 8


@dataclass(frozen=True, eq=False)
class EquivalenceClass:
    """``tokens`` with the same occurrence vector across a site, in their usual order, and their number of ``pages``.

    ``typical_text`` maps each start tag to the mean number of non-link characters inside its element, and
    ``per_page`` is the mean number of occurrences per page.
    """

    tokens: Sequence[int]
    pages: int
    typical_text: dict[int, float]
    per_page: float = 1

    @property
    def is_one_element(self) -> bool:
        """Whether the class is just a start tag and its end tag."""
        return len(self.tokens) == 2 * len(self.typical_text) == 2


def _find_invalid_class(
    tokens: Sequence[int], classes: Iterable[EquivalenceClass]
) -> EquivalenceClass | None:
    """Return a class that is out of order on the page, or the rarer of two that overlap without nesting, if any."""
    token_positions = {
        token: (eq_class, pos)
        for eq_class in classes
        for pos, token in enumerate(eq_class.tokens)
    }
    stack, expected_pos = [], Counter()
    for eq_class, pos in filter(None, map(token_positions.get, tokens)):
        if pos != expected_pos[eq_class]:
            return eq_class
        if pos == 0:
            stack.append(eq_class)
        elif stack[-1] is not eq_class:
            return min(
                eq_class,
                stack[-1],
                key=lambda candidate: (candidate.pages, len(candidate.tokens)),
            )
        expected_pos[eq_class] = (pos + 1) % len(eq_class.tokens)
        if expected_pos[eq_class] == 0:
            stack.pop()
    return stack[-1] if stack else None


def valid_classes(
    tokens: Sequence[int], classes: Iterable[EquivalenceClass]
) -> list[EquivalenceClass]:
    """Return the page's template: the site's classes that are complete, ordered and properly nested on this page.

    Elements may share an occurrence vector by chance, so an invalid class is split into one class per element.
    The markup itself guarantees that those are ordered and nested.
    """
    page_tokens = set(tokens)
    valid = [eq_class for eq_class in classes if eq_class.tokens[0] in page_tokens]
    while invalid := _find_invalid_class(
        tokens, (eq_class for eq_class in valid if not eq_class.is_one_element)
    ):
        valid.remove(invalid)
        for role, mean_length in invalid.typical_text.items():
            valid.append(
                replace(
                    invalid, tokens=[role, role + 1], typical_text={role: mean_length}
                )
            )
    return valid


class BlockPrefixSums:
    """Prefix sums of a per-block value. Call with an element to get the total over its blocks."""

    def __init__(self, values: Iterable[int]):
        self._before = [0, *accumulate(values)]

    def __call__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.first]


def content_block_mask(page: Page) -> list[bool]:
    """Return a mask of the blocks outside elements marked as boilerplate, such as menus, adverts and comments.

    The marker is ignored on a wrapper that contains the title and most of the text. Headings in an article's own
    header are retained.
    """
    title_count = BlockPrefixSums(block.owner.tag == "h1" for block in page.blocks)
    body_length = BlockPrefixSums(
        block.unlinked * (block.owner.tag not in HEADINGS) for block in page.blocks
    )
    content_mask = [True] * len(page.blocks)
    root = page.elements[0]
    stack = [(root, False)]
    while stack:
        element, in_article = stack.pop()
        if not element.is_furniture or (
            title_count(element) and 2 * body_length(element) > body_length(root)
        ):
            stack += (
                (child, in_article or element.tag in ("article", "main"))
                for child in element.children
            )
            continue
        for i in range(element.first, element.end):
            content_mask[i] = (
                in_article
                and element.tag == "header"
                and page.blocks[i].owner.tag in HEADINGS
            )
    return content_mask


def _find_template_tokens(
    blocks: Sequence[Block], template: Sequence[EquivalenceClass]
) -> set[int]:
    """Return the tokens of blocks that are template text rather than page-specific content.

    Duplicate articles also look like a template. They are detected by having no unique body text, or less unique than
    shared text in the same role, in which case all their text is treated as page-specific.
    """
    page_counts = {
        token: eq_class.pages for eq_class in template for token in eq_class.tokens
    }
    shared_chars, unique_chars = Counter(), Counter()
    for block in blocks:
        if block.owner.tag not in HEADINGS:
            (shared_chars if block.token in page_counts else unique_chars)[
                block.owner.role
            ] += len(block.text)
    main_role = max(unique_chars, key=unique_chars.get, default=None)
    if main_role is None or shared_chars[main_role] > unique_chars[main_role]:
        return set()
    return {
        block.token
        for block in blocks
        if block.token in page_counts
        and (
            page_counts[block.token] >= PAGES_TO_DROP_PARAGRAPH
            or not (unique_chars[block.owner.role] or block.owner.tag == "h1")
        )
    }


def _find_article_element(
    page: Page,
    region: Element,
    content_mask: list[bool],
    slot_mask: list[bool],
    template: Sequence[EquivalenceClass],
) -> Element:
    """Descend from ``region`` to the element that contains the article.

    Template elements are scored by their site-wide mean text length, so long comments or a short article on this page
    don't skew the result. Siblings with the same role are sections of one text, unless every page has the same number.
    """

    def build_masked_sums(
        mask: list[bool], value_fn: Callable[[Block], int]
    ) -> BlockPrefixSums:
        return BlockPrefixSums(
            value_fn(block) if included else 0
            for block, included in zip(page.blocks, mask)
        )

    text_length, slot_length = (
        build_masked_sums(mask, lambda block: block.unlinked)
        for mask in (content_mask, slot_mask)
    )
    title_count = build_masked_sums(slot_mask, lambda block: block.owner.tag == "h1")
    slot_count = BlockPrefixSums(slot_mask)
    mean_role_counts = {
        role: eq_class.per_page
        for eq_class in template
        for role in eq_class.typical_text
    }
    mean_lengths = {
        role: length
        for eq_class in template
        if eq_class.per_page == 1
        for role, length in eq_class.typical_text.items()
    }
    page_role_counts = Counter(element.role for element in page.elements)

    def is_layout(element: Element) -> bool:
        return (
            element.tag != "section"
            and mean_role_counts.get(element.role) == page_role_counts[element.role]
        )

    def score(element: Element) -> float:
        template_length = text_length(element) - slot_length(element)
        return max(
            mean_lengths.get(element.role, text_length(element)) - template_length, 0
        )

    def contains_article(child: Element, sibling_text_score: float) -> bool:
        if not title_count(region):
            return not sibling_text_score and score(
                child
            ) >= MAIN_CONTENT_FRACTION * score(region)
        has_title = title_count(region) == title_count(child) < slot_count(child)
        return has_title and score(child) >= max(
            TITLED_CONTENT_FRACTION * score(region),
            sibling_text_score / TITLED_CONTENT_FRACTION,
        )

    while region.tag != "article":
        nonempty_children = [child for child in region.children if slot_length(child)]
        role_counts = Counter(
            child.role for child in nonempty_children if not is_layout(child)
        )
        text_score = sum(
            score(child) for child in nonempty_children if child.tag not in CONTAINERS
        )
        containers = (
            child
            for child in nonempty_children
            if child.tag in CONTAINERS and role_counts[child.role] <= 1
        )
        candidates = [
            child for child in containers if contains_article(child, text_score)
        ]
        if not candidates:
            break
        region = max(candidates, key=score)
    return region


def extract_article_text(page: Page, classes: Iterable[EquivalenceClass]) -> str:
    """Return the article's slot text, one block per line. Without classes, all non-boilerplate text is slot text."""
    template = valid_classes(page.tokens, classes)
    content_mask = content_block_mask(page)
    text_length = BlockPrefixSums(
        block.unlinked * is_content
        for block, is_content in zip(page.blocks, content_mask)
    )
    region = page.elements[0]
    for tag in ("main", "article"):
        candidates = (
            elem
            for elem in page.elements
            if elem.tag == tag and region.first <= elem.first < region.end
        )
        region = max(filter(text_length, candidates), key=text_length, default=region)

    template_tokens = _find_template_tokens(
        [page.blocks[i] for i in range(region.first, region.end) if content_mask[i]],
        template,
    )
    slot_mask = [
        is_content and block.token not in template_tokens
        for block, is_content in zip(page.blocks, content_mask)
    ]
    region = _find_article_element(page, region, content_mask, slot_mask, template)
    blocks = (page.blocks[i] for i in range(region.first, region.end) if slot_mask[i])
    # If no article container was found, treat link-only blocks as navigation and drop them.
    return "\n".join(
        block.text
        for block in blocks
        if block.unlinked or region.tag not in ("html", "body")
    )
