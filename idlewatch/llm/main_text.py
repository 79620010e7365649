"""Extract the main text of web pages with two-pass, rule-based block classification.

The first pass labels unambiguous blocks good or bad by length, link density and stop-word density.
The second assigns ambiguous blocks the label of their nearest good or bad neighbours
(Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora", 2011). Only HTML parsing
runs in Python; both passes are column expressions and require no shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    exists,
    flatten,
    get,
    greatest,
    lower,
    make_valid_utf8,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from idlewatch.llm.columns import index_array, let
from idlewatch.llm.html_blocks import CONTENT, PAGE_SCHEMA, PLAIN, cut_page
from idlewatch.llm.tasks import map_column

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it not of on or she that the "
    "their they this to was we were which will with you "
    "au aux avec ce dans de des du elle en est et il la le les ne nous par pas pour que qui se "
    "sont sur un une vous "
    "als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie sind und "
    "von wird zu "
    "al como con del el las lo los más no o para pero por su sus una y".split()
)

_GOOD, _BAD, _NEAR_GOOD, _HEADING, _SHORT = range(5)


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.6
    low_stop_word_density: float = 0.12
    high_stop_word_density: float = 0.2
    stop_words: Collection[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, config: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``declared_language`` for each row of ``pages``.

    ``text`` contains the good blocks in page order, joined by newlines, with character references
    decoded and whitespace collapsed. Blocks marked up as menus, footers, ads, forms or comments are
    labelled bad. If a page marks up its article, only blocks inside it are classified, its
    boundaries count as good neighbours, and low stop-word density alone does not reject a block.

    Null, empty or textless ``html`` yields an empty string. Malformed markup is parsed best-effort,
    with no length or depth limit. Null ids and URLs pass through, and duplicate rows are preserved.
    """
    html = make_valid_utf8(col("html").cast("string")).alias("html")
    parsed_pages = map_column(
        pages.select("page_id", "url", html), "html", cut_page, PAGE_SCHEMA
    )
    article_blocks = F.filter("blocks", lambda block: block.zone == CONTENT)
    has_article = exists("blocks", lambda block: block.zone == CONTENT)
    sentinel = array(when(has_article, _GOOD).otherwise(_BAD))

    def build_main_text(blocks: Column) -> Column:
        labels = let(
            transform(blocks, lambda block: _classify_block(block, config)),
            _promote_near_good_blocks,
        )
        page = struct(
            concat(sentinel, labels, sentinel).alias("labels"),
            blocks.text.alias("texts"),
            blocks.container.alias("containers"),
        )
        good_texts = let(
            page,
            lambda page: _filter_blocks_by_context(
                page.labels, page.texts, page.containers
            ),
        )
        return array_join(good_texts, "\n")

    text = let(
        when(has_article, article_blocks).otherwise(col("blocks")), build_main_text
    )
    return parsed_pages.select(
        "page_id", "url", text.alias("text"), "declared_language"
    )


def _classify_block(block: Column, config: BlockThresholds) -> Column:
    """Classify a block independently of its neighbours (first pass)."""
    length = F.length(block.text)
    in_article = block.zone == CONTENT
    link_threshold = when(in_article, config.max_link_density_in_article)

    def stop_word_density(words: Column) -> Column:
        matches = F.filter(words, lambda word: word.isin(*sorted(config.stop_words)))
        return size(matches) / size(words)

    def label_by_density(density: Column) -> Column:
        return (
            when(
                (density >= config.high_stop_word_density)
                & (length > config.long_length),
                _GOOD,
            )
            .when((density >= config.low_stop_word_density) | in_article, _NEAR_GOOD)
            .otherwise(_BAD)
        )

    return (
        when(~block.zone.isin(PLAIN, CONTENT), _BAD)
        .when(block.text.contains("©") & ~in_article, _BAD)
        .when(block.is_heading & in_article, _HEADING)
        .when(
            block.n_link_chars
            > length * link_threshold.otherwise(config.max_link_density),
            _BAD,
        )
        .when(block.is_heading, _HEADING)
        .when(length < config.short_length, _SHORT)
        .otherwise(
            let(let(split(lower(block.text), " "), stop_word_density), label_by_density)
        )
    )


def _promote_near_good_blocks(labels: Column) -> Column:
    """Promote near-good blocks to good as a fallback when the page has no good blocks."""
    promoted = transform(
        labels, lambda label: when(label == _NEAR_GOOD, _GOOD).otherwise(label)
    )
    return when(array_contains(labels, _GOOD), labels).otherwise(promoted)


def _filter_blocks_by_context(
    labels: Column, texts: Column, containers: Column
) -> Column:
    """Resolve ambiguous blocks from their neighbours and return the good texts (second pass).

    ``labels`` is padded with a sentinel at each end. A run of ambiguous blocks inherits its
    neighbours' label if they agree. Otherwise it is kept from the good side up to the farthest block
    that is near-good or shares the good neighbour's container. Headings preceding good text are
    also kept.
    """

    def shares_good_container(i: Column, neighbour: Column) -> Column:
        same_container = get(containers, i - 1) == get(containers, neighbour - 1)
        return (labels[neighbour] == _GOOD) & same_container & (labels[i] != _BAD)

    def filter_run(left: Column, right: Column) -> Column:
        run = sequence(left, right)
        start_candidates = F.filter(
            run,
            lambda i: labels[i].isin(_NEAR_GOOD, _GOOD, _HEADING)
            | shares_good_container(i, right),
        )
        end_candidates = F.filter(
            run,
            lambda i: labels[i].isin(_NEAR_GOOD, _GOOD)
            | shares_good_container(i, left),
        )
        start = greatest(array_min(start_candidates), left + 1)
        good_texts = F.slice(texts, start, array_max(end_candidates) - start + 1)
        return when((labels[left] == _GOOD) | (labels[right] == _GOOD), good_texts)

    def filter_all_runs(boundaries: Column) -> Column:
        run_indices = index_array(size(boundaries) - 1)
        return transform(
            run_indices, lambda i: filter_run(boundaries[i], boundaries[i + 1])
        )

    boundaries = F.filter(
        index_array(size(labels)), lambda i: labels[i].isin(_GOOD, _BAD)
    )
    return flatten(array_compact(let(boundaries, filter_all_runs)))
