"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density.
The second pass resolves the undecided blocks, mostly short ones, from the labels of their nearest
classified neighbours.

Notices, adverts and user comments can also look like prose, so markup hints are used to filter
blocks between the passes. The first pass can override a hint: an element that is named like
boilerplate but contains the page's main prose is treated as a wrapper and kept.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import map_texts
from fleetgauge.llm.html_blocks import (
    COMMENTS,
    FURNITURE,
    HEADING_TAGS,
    TOPIC,
    WRAPPER,
    Block,
    Element,
    parse_blocks,
)
from fleetgauge.llm.text import STOP_WORDS
from fleetgauge.plans.shaping import repartition_small_input

GOOD = "good"
NEAR_GOOD = "near good"
UNDECIDED = "undecided"
BAD = "bad"

# Weight of an element's prose, by markup hint, when scoring it as the article candidate, and the
# multiplier applied if it contains a main heading or an article element.
_HINT_WEIGHTS = {None: 1.0, TOPIC: 1.0, WRAPPER: 0.5, FURNITURE: 0.1, COMMENTS: 0.0001}
_MARKED = 8
# Tags that contain body text, as opposed to layout containers.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Patterns for the heading of a comment section, and for the byline or footer of a single comment.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(?:(?:\d+|no|one|readers?'?|user) )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: ?\(\d+\))?:?"
    r"|(?:\d+|one) (?:comments?|responses?|reply|replies|thoughts?)(?: (?:on|to) .*)?"
    r"|(?:leave|add|post|write) a (?:comment|reply)|join the (?:discussion|conversation)"
)
_BYLINE_PATTERN = re.compile(
    r"(?i).*\b(?:says|wrote|replied|schrieb|sagt|a écrit|dice)\b.*:|.*\d \w+ ago|reply|posted by .*"
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in UTF-8 bytes to avoid penalising dense scripts such as CJK. Densities are fractions
    of characters (links) or words (stop words).
    """

    short: int = 70
    long: int = 200
    max_link_density: float = 0.5
    low_stop_density: float = 0.10
    high_stop_density: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars`` for each row of ``pages``.

    The text is empty if the page is null, empty or all boilerplate. Pages of any length are parsed in
    full, in linear time. Each page is processed independently, with no shuffle by key, so null and
    duplicate ids and URLs pass through. Empty input returns no rows.
    """

    def extract(html: bytes) -> tuple[str, int]:
        text = extract_page_text(html.decode(errors="replace"), rules)
        return text, len(text)

    html_df = repartition_small_input(pages).select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("text")
    )
    return map_texts(html_df, extract, "text STRING, n_chars BIGINT")


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the page's main text, one block per line in document order."""
    blocks, page_title = parse_blocks(html)
    labels = classify_context_free(blocks, rules)
    labels = _drop_boilerplate_blocks(labels)
    labels = _trim_before_title(labels, page_title)
    labels = _truncate_at_comments(labels, rules)
    labels, in_article = _restrict_to_article(labels)
    return "\n".join(block.text for block in classify_by_neighbors(labels, in_article))


def classify_context_free(blocks: list[Block], rules: BlockRules) -> dict[Block, str]:
    """Label each block independently (first pass).

    If most of the page has few known stop words, only length and link density are used.
    """

    def stop_word_density(block: Block) -> float:
        words = block.text.lower().split()
        return sum(map(rules.stop_words.__contains__, words)) / len(words)

    def is_bad(block: Block) -> bool:
        return block.link_chars > rules.max_link_density * len(
            block.text
        ) or block.text.startswith("©")

    lengths = {
        block: len(block.text.encode(errors="replace"))
        for block in blocks
        if not is_bad(block)
    }
    densities = {
        block: stop_word_density(block)
        for block, length in lengths.items()
        if length >= rules.short
    }
    low_density_bytes = sum(
        lengths[block]
        for block, density in densities.items()
        if density < rules.low_stop_density
    )
    use_stop_words = 3 * low_density_bytes <= 2 * sum(map(lengths.get, densities))

    def classify(block: Block) -> str:
        if block not in densities:
            return UNDECIDED if block in lengths else BAD
        density = densities[block] if use_stop_words else 1.0
        if density >= rules.high_stop_density and lengths[block] >= rules.long:
            return GOOD
        return NEAR_GOOD if density >= rules.low_stop_density else UNDECIDED

    return {block: classify(block) for block in blocks}


def classify_by_neighbors(labels: dict[Block, str], in_article: bool) -> list[Block]:
    """Return the blocks to keep, resolving undecided ones from their neighbours (second pass).

    The boundaries of a marked-up article count as good neighbours, and page boundaries as bad ones.
    A block between a good and a bad neighbour needs evidence that it belongs with the good one.
    If the page has no good blocks, its near-good blocks are promoted to good.
    """
    if GOOD not in labels.values():
        labels = {
            block: GOOD if label == NEAR_GOOD else label
            for block, label in labels.items()
        }

    def find_neighbors(blocks: list[Block]) -> dict[Block, Block | None]:
        neighbors, last_classified = {}, None
        for block in blocks:
            neighbors[block] = last_classified
            last_classified = block if labels[block] in (GOOD, BAD) else last_classified
        return neighbors

    before = find_neighbors(list(labels))
    after = find_neighbors(list(reversed(labels)))

    def should_keep(block: Block) -> bool:
        if labels[block] in (GOOD, BAD):
            return labels[block] == GOOD
        good_neighbors = [
            other
            for other in (before[block], after[block])
            if (labels[other] == GOOD if other else in_article)
        ]
        if len(good_neighbors) != 1 or in_article:
            return bool(good_neighbors) or (in_article and labels[block] == NEAR_GOOD)
        (neighbor,) = good_neighbors
        if block.tag in HEADING_TAGS and neighbor is after[block]:
            return True
        is_text = (
            block.tag in _TEXT_TAGS
            or block.tag == neighbor.tag
            or labels[block] == NEAR_GOOD
        )
        return is_text and (
            block.number in neighbor.container.blocks or neighbor.tag in HEADING_TAGS
        )

    return list(filter(should_keep, labels))


def _prose_blocks(labels: dict[Block, str]) -> list[Block]:
    return [block for block, label in labels.items() if label in (GOOD, NEAR_GOOD)]


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _drop_boilerplate_blocks(labels: dict[Block, str]) -> dict[Block, str]:
    """Drop blocks in elements with a boilerplate hint, except the article's element and its ancestors."""
    labels_by_zone: dict[Element, dict[Block, str]] = defaultdict(dict)
    for block, label in labels.items():
        if label != BAD:
            labels_by_zone[block.element.zone][block] = label

    def score_zone(zone: Element) -> float:
        zone_labels = labels_by_zone[zone]
        prose = _prose_blocks(labels_by_zone[zone])
        titles = [block for block in zone_labels if block.tag == "h1"]
        articles = {block.element.article for block in prose}
        has_article = bool(titles) or (
            len(articles) == 1 and None not in articles and not zone.article
        )
        n_blocks = (
            len(zone_labels)
            if has_article
            else len(prose) + any(block.tag in HEADING_TAGS for block in zone_labels)
        )
        if zone.suggestion and n_blocks < 2:
            return 0.0
        return (
            _total_text_length([*prose, *titles])
            * _HINT_WEIGHTS[zone.suggestion]
            * (_MARKED if has_article else 1)
        )

    allowlist: set[Element] = set()
    element = max(filter(score_zone, labels_by_zone), key=score_zone, default=None)
    while element:
        allowlist.add(element)
        element = element.parent

    def is_allowed(zone: Element) -> bool:
        return not zone.suggestion or zone in allowlist

    topic_zones = [
        zone
        for zone, zone_labels in labels_by_zone.items()
        if zone.suggestion == TOPIC and _prose_blocks(zone_labels)
    ]
    allowlist.update([zone for zone in topic_zones if is_allowed(zone.parent.zone)])
    return {
        block: label
        for block, label in labels.items()
        if is_allowed(block.element.zone)
    }


def _trim_before_title(labels: dict[Block, str], page_title: str) -> dict[Block, str]:
    """Label the article's heading as good and drop the blocks before it, unless too much prose precedes it."""
    headings = [
        block
        for block, label in labels.items()
        if block.tag in HEADING_TAGS and label != BAD
    ]
    title_matches = [
        block
        for block in headings
        if block.text in page_title and 2 * len(block.text) > len(page_title)
    ]
    for title in [*title_matches, *(block for block in headings if block.tag == "h1")][
        :1
    ]:
        prose = _prose_blocks(labels)
        preceding = [block for block in prose if block.number < title.number]
        if 3 * _total_text_length(preceding) <= _total_text_length(prose) or (
            title_matches and len(preceding) == 1
        ):
            return {
                block: label
                for block, label in labels.items()
                if block.number >= title.number
            } | {title: GOOD}
    return labels


def _truncate_at_comments(
    labels: dict[Block, str], rules: BlockRules
) -> dict[Block, str]:
    """Truncate at the start of user comments, detected by a comments heading or a thread of entries with bylines."""
    prose = [block for block in _prose_blocks(labels) if block.tag not in HEADING_TAGS]
    if not prose:
        return labels
    short_blocks = [
        block
        for block in labels
        if block.number > prose[0].number and len(block.text) < rules.short
    ]
    comment_starts = [
        block
        for block in short_blocks
        if block.tag in HEADING_TAGS and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
    ]
    threads: dict[Element | None, list[Block]] = defaultdict(list)
    for block in short_blocks:
        entry = (
            block.element.holder
            if len(block.element.holder.blocks) > 1
            else block.container
        )
        starts_entry = (
            entry.blocks.start == block.number
            and len(entry.blocks) > 1
            and entry.tag in ("div", "li")
        )
        outside_body = block.number not in prose[0].container.blocks
        if (
            outside_body
            and labels[block] != BAD
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            comment_starts.append(block)
        elif _BYLINE_PATTERN.fullmatch(block.text) and (starts_entry or outside_body):
            threads[None].append(block)
        elif (
            starts_entry
            and outside_body
            and block.tag not in HEADING_TAGS
            and not block.text.endswith((".", "!", "?"))
        ):
            threads[entry.parent].append(block)
    comment_starts += [entries[0] for entries in threads.values() if len(entries) > 1]
    cutoff = min((block.number for block in comment_starts), default=None)
    return {
        block: label
        for block, label in labels.items()
        if cutoff is None or block.number < cutoff
    }


def _restrict_to_article(labels: dict[Block, str]) -> tuple[dict[Block, str], bool]:
    """Restrict the blocks to the article element with the most prose, falling back to a content element.

    Also returns whether such an element was found. To exclude teasers, it must contain the title
    or at least a fifth of the prose.
    """
    prose = _prose_blocks(labels) or [
        block for block, label in labels.items() if label != BAD
    ]
    total_length = _total_text_length(prose)
    for ancestor_attr in ("article", "region"):
        weights: Counter[Element] = Counter()
        for block in prose:
            if element := getattr(block.element, ancestor_attr):
                is_title = block.tag == "h1" and element.tag in ("article", "main")
                weights[element] += len(block.text) + (total_length if is_title else 0)
        for element, weight in weights.most_common(1):
            article_labels = {
                block: label
                for block, label in labels.items()
                if block.number in element.blocks
            }
            if 5 * weight >= total_length and (
                len(article_labels) > 1 or 2 * weight >= total_length
            ):
                title_labels = {
                    block: GOOD
                    for block in prose[:1]
                    if block.tag in HEADING_TAGS and labels[block] == GOOD
                }
                return (
                    dict(
                        sorted(
                            (title_labels | article_labels).items(),
                            key=lambda item: item[0].number,
                        )
                    ),
                    True,
                )
    return labels, False
