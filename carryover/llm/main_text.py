"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The model is trained on pages labelled with their main text. Features describe a block's text, its ancestors, and
its position relative to the headline and to the element with the most body text. Extraction is a single pass over
the pages with no shuffle; the model has only a few hundred weights.
"""

from __future__ import annotations

from collections import Counter
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.crf import LinearChainCRF, Item
from carryover.llm.html_blocks import HEADINGS, Element, Page, parse_page
from carryover.llm.tasks import Columns, map_slices, text_or_empty

MAX_TRAINING_PAGES = 2000
MAX_TRAINING_BLOCKS = 500

BLOCK_SEPARATOR = "\n\n"
_BOUNDARY_KINDS = 4
_PENALTY = 0.3
_BOILERPLATE_WEIGHT = 1e-4
_GRANDCHILD_WEIGHT = 0.7
# Roles to ignore on an element that wraps the whole page, such as a page-wide form or a "has-sidebar" class.
_WRAPPER_ROLES = {"form", "aside"}
_EXAMPLE_SCHEMA = (
    "items array<struct<features array<string>, boundary int>>, labels binary"
)


class _ElementContext(NamedTuple):
    """Features and roles that blocks inherit from an element and its ancestors. ``is_apart`` flags boilerplate."""

    features: frozenset[str] = frozenset()
    nearest_roles: frozenset[str] = frozenset(["none"])
    is_apart: bool = False


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> LinearChainCRF:
    """Train the CRF on rows of ``html`` and ``main_text``, where blank lines separate the ``main_text`` blocks.

    Samples up to ``max_pages`` distinct pages by hash, then drops those with more than ``max_blocks`` blocks.
    Rows containing a null are skipped. A model trained on no pages extracts nothing.
    """
    distinct_df = labelled_df.select("html", "main_text").dropna().distinct()
    sample_df = distinct_df.orderBy(F.xxhash64("html", "main_text")).limit(max_pages)
    repartitioned_df = sample_df.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism
    )
    examples = sorted(
        map_slices(repartitioned_df, _featurize_batch, _EXAMPLE_SCHEMA)
        .where(F.size("items") <= max_blocks)
        .collect()
    )
    sequences, labels = (
        [example[column] for example in examples] for column in ("items", "labels")
    )
    return LinearChainCRF.fit(sequences, labels, _BOUNDARY_KINDS, _PENALTY)


def extract_main_text(pages_df: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``: the main-content blocks of each row's ``html``, in page order.

    Null HTML or a page with no main text yields an empty string. Each input row produces one output row, including
    duplicates and rows with a null id or URL. Other columns are ignored, and empty input gives empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["page_id"],
            batch["url"],
            predict_main_texts(batch["html"].to_pylist(), model),
        )

    input_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    )
    return map_slices(input_df, extract_batch, "page_id long, url string, text string")


def predict_main_texts(htmls: list[str], model: LinearChainCRF) -> list[str]:
    """Return the predicted main text of each HTML page."""
    pages = list(map(parse_page, htmls))
    decoded = zip(pages, model.decode(list(map(block_items, pages))))
    return [
        BLOCK_SEPARATOR.join(block.text for block in compress(page.blocks, labels))
        for page, labels in decoded
    ]


def block_items(page: Page) -> list[Item]:
    """Build the CRF features for each block. The boundary type encodes changes of parent and of nearest role."""
    headline_index = _find_headline(page)
    contexts = _build_contexts(page, headline_index)
    # Score body text by length: zero for blocks that are at least half links, near zero for boilerplate.
    text_scores = [
        len(block.text)
        * max(1 - 2 * block.link_share, 0)
        * (_BOILERPLATE_WEIGHT if contexts[block.element].is_apart else 1)
        for block in page.blocks
    ]
    article = body = _find_densest_element(page, text_scores)
    while (
        headline_index is not None and not article.first <= headline_index < article.end
    ):
        article = article.parent
    items = []
    prev_element = page.elements[0]
    total_score = sum(text_scores) or 1
    for index, block in enumerate(page.blocks):
        element, context = block.element, contexts[block.element]
        zone = (
            "body"
            if body.first <= index < body.end
            else "story" if article.first <= index < article.end else "rest"
        )
        headline_side = (
            "none"
            if headline_index is None
            else (index > headline_index) - (index < headline_index)
        )
        link_bucket = round(block.link_share * 4)
        length_bucket = min(len(block.text).bit_length(), 10)
        features = [
            f"first={index == 0},last={index == len(page.blocks) - 1},apart={context.is_apart}",
            f"tag={element.tag}",
            f"parent={element.parent and element.parent.tag}",
            f"zone={zone},apart={context.is_apart}",
            f"zone={zone},headline={headline_side}",
            f"zone={zone},tag={element.tag}",
            f"only_text={text_scores[index] > 0.99 * total_score},apart={context.is_apart}",
            f"headline={headline_side}",
            f"links={link_bucket}",
            f"links={link_bucket},tag={element.tag}",
            f"length={length_bucket}",
            f"share={round(3 * text_scores[index] / total_score)},apart={context.is_apart},headline={headline_side}",
            f"sentence={block.text[-1] in '.!?…。'}",
            f"copyright={block.text.startswith(('©', 'Copyright'))}",
            *[f"nearest={role}" for role in context.nearest_roles],
            *context.features,
        ]
        role_changed = context.nearest_roles != contexts[prev_element].nearest_roles
        items.append(
            Item(
                features, (element.parent is not prev_element.parent) + 2 * role_changed
            )
        )
        prev_element = element
    return items


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    items, labels = [], []
    for row in batch.to_pylist():
        page = parse_page(row["html"])
        main_blocks = {
            " ".join(block.split()) for block in row["main_text"].split(BLOCK_SEPARATOR)
        }
        items.append(block_items(page))
        labels.append(bytes(block.text in main_blocks for block in page.blocks))
    return items, labels


def _find_headline(page: Page) -> int | None:
    """Return the index of the most likely headline block (an h1 or a heading matching the title), or None."""
    contexts = _build_contexts(page, None)
    scores = Counter({None: 1})
    for index, block in enumerate(page.blocks):
        if block.element.tag in HEADINGS:
            in_content = "role=content" in contexts[block.element].features
            # A header inside the content belongs to the article; any other header holds the site name.
            penalized_roles = contexts[block.element].nearest_roles - {
                "none",
                "content",
                *["header"] * in_content,
            }
            matches_title = block.text in page.title and 2 * len(block.text) >= len(
                page.title
            )
            scores[index] = (
                3 * matches_title + 2 * (block.element.tag == "h1") + in_content
            )
            scores[index] -= 3 * bool(penalized_roles) + 2 * (
                "header" in penalized_roles
            )
    return scores.most_common(1)[0][0]


def _build_contexts(
    page: Page, headline_index: int | None
) -> dict[Element | None, _ElementContext]:
    """Build each element's context. Elements containing the headline wrap the article and are never boilerplate."""
    contexts: dict[Element | None, _ElementContext] = {None: _ElementContext()}
    for element in page.elements:
        inherited = contexts[element.parent]
        wraps_headline = (
            None
            if headline_index is None
            else element.first <= headline_index < element.end
        )
        roles = element.roles & {"content"} if wraps_headline else element.roles
        if element.end - element.first == len(page.blocks):
            roles -= _WRAPPER_ROLES
        features = [
            f"within={element.tag},wraps={wraps_headline}",
            *(f"role={role}" for role in roles),
        ]
        is_boilerplate = inherited.is_apart or not roles <= {"content"}
        contexts[element] = _ElementContext(
            inherited.features.union(features),
            roles or inherited.nearest_roles,
            is_boilerplate,
        )
    return contexts


def _find_densest_element(page: Page, text_scores: list[float]) -> Element:
    """Return the element with the most body text, summing child and down-weighted grandchild ``text_scores``."""
    element_scores: Counter[Element] = Counter({page.elements[0]: 0})
    for block, score in zip(page.blocks, text_scores):
        container = (
            block.element
            if "content" in block.element.roles
            else block.element.parent or block.element
        )
        element_scores[container] += score
        element_scores[container.parent or container] += _GRANDCHILD_WEIGHT * score
    return element_scores.most_common(1)[0][0]
