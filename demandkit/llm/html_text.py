"""Extract the main text of web pages using a minimum cut between content and boilerplate."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from demandkit.llm.html_blocks import Block, Element, parse_page
from demandkit.llm.html_features import compute_content_log_odds
from demandkit.llm.min_cut import solve_min_cut
from demandkit.llm.tasks import Columns, with_computed_columns

# Penalty, in log-odds, for labelling consecutive blocks differently, indexed by their distance in the DOM tree.
_ADJACENT_COSTS = (2.0, 2.0, 2.0, 1.2, 0.8, 0.4, 0.2)
# Penalty for labelling non-consecutive sibling blocks differently.
_SIBLING_COST = 1.0
_CAPACITY_SCALE = 100


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column computed by :func:`extract_article_text`.

    Each page is parsed in full and independently, so ids, duplicates and other columns have no effect, and empty input
    gives empty output. Null pages and pages without an article produce an empty string.
    """

    def extract_batch(column: pa.Array) -> Columns:
        return [[extract_article_text(html or "") for html in column.to_pylist()]]

    return with_computed_columns(
        pages_df, "html", extract_batch, "text string", keep_source=False
    )


def extract_article_text(html: str) -> str:
    """Return the text of a page's article blocks in document order, separated by blank lines.

    A classifier sets each block's capacity towards content or boilerplate. Smoothness edges connect consecutive and
    sibling blocks, so a short line within prose is kept and an isolated sentence among links is dropped.
    """
    page = parse_page(html)
    terminal_capacities = [
        round(_CAPACITY_SCALE * log_odds) for log_odds in compute_content_log_odds(page)
    ]
    edges = [
        (a, b, round(_CAPACITY_SCALE * cost))
        for a, b, cost in _build_smoothness_edges(page.blocks)
    ]
    return "\n\n".join(
        block.text
        for block, is_content in zip(
            page.blocks, solve_min_cut(terminal_capacities, edges)
        )
        if is_content
    )


def _build_smoothness_edges(
    blocks: Sequence[Block],
) -> Iterator[tuple[int, int, float]]:
    last_idx_by_parent: dict[Element | None, int] = {}
    containers = [block.box() for block in blocks]
    for idx, container in enumerate(containers):
        if idx:
            yield idx - 1, idx, _ADJACENT_COSTS[
                _tree_distance(containers[idx - 1], container)
            ]
        sibling_idx = last_idx_by_parent.get(container.parent, idx)
        if sibling_idx < idx - 1:
            yield sibling_idx, idx, _SIBLING_COST
        last_idx_by_parent[container.parent] = idx


def _tree_distance(left: Element, right: Element) -> int:
    """Return the tree distance between two elements, capped at the last index of ``_ADJACENT_COSTS``."""
    distance = 0
    while left is not right and distance < len(_ADJACENT_COSTS) - 1:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
