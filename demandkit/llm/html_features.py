"""Score each block of a page independently as article content, using a linear classifier with fixed weights."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import accumulate

from demandkit.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Tags, ARIA roles and class or id keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "byline comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion "
    "disqus foot footer gdpr header login masthead menu menubar meta modal nav navbar navigation newsletter notice "
    "overlay pager pagination popup promo promoted recommended related replies reply respond responses search share "
    "sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
# Tags that structure content inside an article and are never its container.
_INNER_TAGS = HEADING_TAGS | frozenset(
    "a b blockquote code dd dl dt em figcaption figure font i li ol p pre span strong tbody thead tr ul".split()
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that do not describe the element itself: state classes like "has-sidebar" and generated names like "3ad9f".
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)[-_]|\S*?[0-9][A-Za-z])\S*"
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?。！？][\"'”’»)]?(?: |$)")
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|our newsletter|^(?:advertisement|sponsored|share this)\b",
    re.IGNORECASE,
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader |readers' )?comments?|replies|responses|kommentare|commentaires|comentarios)(?: \(\d+\))?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|you m\w+ also like|most (?:read|popular)",
    re.IGNORECASE,
)

_LONG_BLOCK_LENGTH = 400
_SHORT_BLOCK_LENGTH = 60
# Each feature's contribution to the log-odds.
_FEATURE_WEIGHTS = {
    "bias": -4.5,
    "length": 2.5,
    "sentence": 0.5,
    "links": -5.0,
    "notice": -6.0,
    "inset": -2.0,
    "linked_inset": -6.5,
    "furniture": -14.0,
    "in_article": 7.0,
    "before_article": 4.0,
    "headline": 14.0,
}


def compute_content_log_odds(page: Page) -> list[float]:
    """Return the log-odds that each block is part of the article."""
    prose_lengths = [len(block.text) * (1 - block.link_share) for block in page.blocks]
    headline_idx = _find_headline(page)
    boilerplate = _find_boilerplate_elements(page, prose_lengths, headline_idx)
    is_boilerplate = [block.element in boilerplate for block in page.blocks]
    if headline_idx is not None and is_boilerplate[headline_idx]:
        headline_idx = None
    article_range = _find_article_blocks(
        page,
        [
            0 if excluded else length
            for length, excluded in zip(prose_lengths, is_boilerplate)
        ],
        headline_idx,
    )

    total_paragraph_length = sum(
        prose_lengths[idx] for idx in article_range if page.blocks[idx].box().tag == "p"
    )
    is_mostly_paragraphs = 2 * total_paragraph_length > sum(
        prose_lengths[idx] for idx in article_range
    )

    log_odds = []
    for idx, block in enumerate(page.blocks):
        is_inset = is_mostly_paragraphs and block.box().tag == "div"
        features = {
            "bias": 1,
            "length": min(prose_lengths[idx] / _LONG_BLOCK_LENGTH, 1),
            "sentence": bool(_SENTENCE_END_PATTERN.search(block.text)),
            "links": block.link_share**2,
            "notice": len(block.text) < 3 * _SHORT_BLOCK_LENGTH
            and bool(_NOTICE_PATTERN.search(block.text)),
            "inset": is_inset,
            "linked_inset": is_inset and block.link_share > 0,
            "furniture": is_boilerplate[idx],
            "in_article": idx in article_range,
            "before_article": headline_idx is not None
            and headline_idx < idx < article_range.start,
            "headline": idx == headline_idx and idx < article_range.stop,
        }
        # Skip the notice penalty for plain article paragraphs, which may legitimately quote a notice.
        features["notice"] &= not (
            features["in_article"] and _is_plain_paragraph(block)
        )
        log_odds.append(
            sum(_FEATURE_WEIGHTS[name] * value for name, value in features.items())
        )
    return log_odds


def _is_plain_paragraph(block: Block) -> bool:
    return block.element.tag in _INNER_TAGS and not block.element.attributes


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", names))
    )


def _get_attribute_tokens(element: Element) -> frozenset[str]:
    if not element.attributes:
        return frozenset()
    return _tokenize_names(
        " ".join(
            element.attributes.get(key) or ""
            for key in ("class", "id", "role", "itemprop")
        )
    )


def _find_marked_article_elements(page: Page) -> set[Element]:
    article_elements: set[Element] = set()
    for element in page.elements:
        if (
            element.parent in article_elements
            or element.tag in ("article", "main")
            or _get_attribute_tokens(element) & _ARTICLE_KEYWORDS
        ):
            article_elements.add(element)
    return article_elements


def _find_enclosing_element(element: Element | None, *tags: str) -> Element | None:
    while element is not None and element.tag not in tags:
        element = element.parent
    return element


def _find_headline(page: Page) -> int | None:
    """Return the headline's block index: the heading that best matches the page title, or else an unlinked ``h1``."""

    def score_heading(heading: Element) -> tuple:
        block = page.blocks[heading.first]
        return (
            block.link_share < 0.5,
            len(block.text) * (block.text in page.title),
            heading.tag == "h1",
        )

    headings = [
        element
        for element in page.elements
        if element.tag in HEADING_TAGS
        and element.first < element.end
        and (element.tag == "h1" or page.blocks[element.first].text in page.title)
    ]
    return max(headings, key=score_heading).first if headings else None


def _find_boilerplate_elements(
    page: Page, prose_lengths: list[float], headline_idx: int | None
) -> set[Element]:
    """Return boilerplate elements, such as menus, notices and comments, and their descendants."""
    prefix_sums = list(accumulate(prose_lengths, initial=0))
    boilerplate = _find_comment_like_elements(page, headline_idx)
    article_elements = _find_marked_article_elements(page)
    headline_container = (
        None
        if headline_idx is None
        else _find_enclosing_element(
            page.blocks[headline_idx].element, "article", "main"
        )
    )
    for element in page.elements[1:]:
        if element.parent in boilerplate:
            boilerplate.add(element)
        if (
            element in boilerplate
            or element.first >= element.end
            or element.tag in ("html", "body", "main")
        ):
            continue

        markers = (
            _get_attribute_tokens(element) & _BOILERPLATE_KEYWORDS
            | {element.tag} & _BOILERPLATE_TAGS
        )
        first_text = page.blocks[element.first].text
        if len(
            first_text
        ) < _SHORT_BLOCK_LENGTH and _BOILERPLATE_HEADING_PATTERN.fullmatch(
            first_text.rstrip(":")
        ):
            markers |= {"heading"}
        has_headline = (
            headline_idx is not None and element.first <= headline_idx < element.end
        )
        prose_ratio = (prefix_sums[element.end] - prefix_sums[element.first]) / (
            prefix_sums[-1] or 1
        )
        # Ignore markers on the article's own header and on wrappers around the article or most of the page.
        is_article_header = (
            has_headline
            and markers == {"header"}
            and (element in article_elements or first_text == page.title)
        )
        if has_headline:
            is_wrapper = (
                prose_ratio > 0.5
                and element.end - element.first > 1
                or headline_container
                and element.depth <= headline_container.depth
            )
        else:
            is_wrapper = (
                headline_idx is None
                and prose_ratio > 0.95
                and markers == {"form"}
                and prefix_sums[-1] > _LONG_BLOCK_LENGTH
            )
        if markers and not (is_article_header or is_wrapper):
            boilerplate.add(element)
    return boilerplate


def _find_comment_like_elements(page: Page, headline_idx: int | None) -> set[Element]:
    """Find unmarked comments and teasers: similar siblings that follow prose and each start with a short label."""
    heading_indices = {
        element.first for element in page.elements if element.tag in HEADING_TAGS
    }
    prose_indices = (
        idx
        for idx, block in enumerate(page.blocks)
        if _SENTENCE_END_PATTERN.search(block.text)
    )
    first_prose_idx = next(
        (idx for idx in prose_indices if headline_idx is None or idx > headline_idx),
        len(page.blocks),
    )
    sibling_groups: dict[tuple, list[Element]] = defaultdict(list)
    for element in page.elements:
        if (
            element.tag in ("article", "div", "li")
            and element.first > first_prose_idx
            and element.end - element.first > 1
        ):
            lead, body = page.blocks[element.first : element.first + 2]
            is_title = element.first in heading_indices and lead.link_share < 0.5
            is_label = (
                len(lead.text) < _SHORT_BLOCK_LENGTH
                and not is_title
                and not lead.text.endswith((".", "!", "?"))
            )
            if (
                is_label
                and lead.element is not element
                and _SENTENCE_END_PATTERN.search(body.text)
            ):
                sibling_groups[
                    element.parent, element.tag, element.attributes.get("class")
                ].append(element)
    return {
        element
        for siblings in sibling_groups.values()
        if len(siblings) > 1
        for element in siblings
    }


def _find_article_blocks(
    page: Page, prose_lengths: list[float], headline_idx: int | None
) -> range:
    """Return the block range of the element most directly containing the prose, favouring prose after the headline."""
    containers = {page.elements[0]: page.elements[0]}
    for element in page.elements[1:]:
        containers[element] = (
            containers[element.parent] if element.tag in _INNER_TAGS else element
        )

    scores: Counter[Element] = Counter()
    proximity_weights: dict[Element, float] = {}
    for idx, (block, score) in enumerate(zip(page.blocks, prose_lengths)):
        container = containers[block.element]
        if headline_idx is not None and score:
            score *= (
                proximity_weights.setdefault(
                    container, max(0.5 ** len(proximity_weights), 0.1)
                )
                if idx > headline_idx
                else 0.1
            )
        # Propagate the score to ancestors, decaying at each level. Single-block wrappers decay it less.
        for _ in range(5):
            scores[container] += score
            score *= 0.9 if container.end - container.first == 1 else 0.7
            container = container.parent or container
            if container.parent is None:
                break
    if not scores:
        return range(0)
    if (
        headline_idx is not None
        and (headline_container := containers[page.blocks[headline_idx].element]).end
        > headline_idx + 2
    ):
        scores[headline_container] *= 1.5
    article_elements = _find_marked_article_elements(page)
    best = max(
        scores,
        key=lambda element: scores[element]
        * (1.5 if element in article_elements else 1),
    )
    if enclosing_article := _find_enclosing_element(best, "article"):
        return range(enclosing_article.first, enclosing_article.end)

    # An article may span several matching sections. Exclude any text before the headline if it is relatively short.
    sections = [
        element
        for element in page.elements
        if element is best or _are_matching_sections(element, best)
    ]
    first, end = sections[0].first, sections[-1].end
    if headline_idx in range(first, end) and 3 * sum(
        prose_lengths[first:headline_idx]
    ) < sum(prose_lengths[headline_idx:end]):
        first = headline_idx
    return range(first, end)


def _are_matching_sections(left: Element, right: Element) -> bool:
    class_names = left.attributes.get("class")
    is_match = (
        left.parent is right.parent
        and left.tag == right.tag
        and class_names == right.attributes.get("class")
    )
    return is_match and (bool(class_names) or left.tag == "section")
