"""Main content extraction: select a page's article blocks, using repetition across the host to detect boilerplate."""

import math
from collections import Counter
from collections.abc import Container, Sequence
from itertools import accumulate
from typing import NamedTuple

from loadwarden.llm.markup import (
    ARTICLE,
    FURNITURE,
    HEADLINE,
    LINKS,
    MAIN,
    WRITTEN,
    Page,
    Region,
)

# Minimum count and fraction of a host's distinct pages that must contain a block for it to count as boilerplate.
# The more a block resembles the surrounding article, the higher the thresholds.
TEMPLATE_PAGE_THRESHOLDS = {
    "set apart": (2, 0),
    "like the article": (2, 0.5),
    "like a declared article": (5, 0.75),
}
# Weight multiplier for the text that follows the headline.
HEADLINE_BOOST = 20
# Maximum word count of a label, such as a date or a comment's author name.
LABEL_WORDS = 8


class RepetitionStats(NamedTuple):
    """A host's distinct page count (``pages``), pages per block (``sharing``) and mostly repeated paths (``slots``)."""

    pages: int
    sharing: Sequence[int]
    slots: Container[int] = ()


def find_article_blocks(page: Page, repetition: RepetitionStats) -> list[int]:
    """Return the indices of the article's blocks."""
    return _ArticleLocator(page, repetition).run()


class _ArticleLocator:
    """Locate the article by block weight: text length divided by the number of pages containing the block."""

    def __init__(self, page: Page, repetition: RepetitionStats):
        (self._texts, self._blocks, self._regions), self._repetition = page, repetition
        self._weights = [
            0 if block.marks & (FURNITURE | LINKS) else len(text) / page_count
            for text, block, page_count in zip(
                page.texts, page.blocks, repetition.sharing
            )
        ]
        self._before = [0, *accumulate(self._weights)]
        # A heading that appears on most pages is the site name, not a headline.
        headlines = [
            idx
            for idx, block in enumerate(page.blocks)
            if block.marks == HEADLINE
            and repetition.sharing[idx] < max(5, repetition.pages / 2)
        ]
        self._headline = max(headlines, key=self._weights.__getitem__, default=None)
        after_headline = range(self._headline + 1, len(page.texts)) if headlines else ()
        self._opening = next(
            (
                idx
                for idx in after_headline
                if self._weights[idx] and not self._is_label(idx)
            ),
            -1,
        )

    def run(self) -> list[int]:
        if not any(self._weights):
            return []
        scope = self._scope()
        candidates = [
            idx for idx in range(scope.first, scope.end) if self._weights[idx]
        ]
        body = self._body(candidates)
        selected = (
            candidates if scope.kind == ARTICLE else self._around(body, candidates)
        )
        trailing = self._appended_records(body[-1])
        selected = [idx for idx in selected if idx not in trailing]
        if self._headline is not None and self._headline < selected[0]:
            selected.insert(0, self._headline)

        max_weight_idx = max(body, key=self._weights.__getitem__)
        unique = [
            idx for idx in selected if not self._is_template(idx, max_weight_idx, scope)
        ]
        # If nearly all of the text is repeated, it is a duplicate article rather than boilerplate.
        total_length, unique_length = (
            sum(len(self._texts[idx]) for idx in indices)
            for indices in (selected, unique)
        )
        return unique if 5 * unique_length >= total_length else selected

    def _weight(self, region: Region) -> float:
        return self._before[region.end] - self._before[region.first]

    def _is_label(self, idx: int) -> bool:
        return (
            not self._blocks[idx].marks & (WRITTEN | HEADLINE)
            and self._texts[idx].count(" ") < LABEL_WORDS
        )

    def _scope(self) -> Region:
        """Return the article region declared in markup unless it is a teaser, else the main region, else the page."""

        def score(region: Region) -> float:
            return self._weight(region) * (
                HEADLINE_BOOST if region.first <= self._opening < region.end else 1
            )

        scope = self._regions[-1]
        for kind in (MAIN, ARTICLE):
            best = max(
                (region for region in self._regions if region.kind == kind),
                key=score,
                default=scope,
            )
            scope = best if 4 * score(best) >= self._weight(scope) else scope
        return scope

    def _body(self, candidates: list[int]) -> list[int]:
        """Return the indices of the body paragraphs: the blocks on the highest-scoring path."""
        container_weights = Counter()
        path_scores = Counter()
        for idx in candidates:
            container_weights[self._blocks[idx][1:]] += (
                0 if idx == self._headline else self._weights[idx]
            )
        # The L2 norm scores text in one container higher than the same amount spread over many small ones.
        for (path, _), weight in container_weights.items():
            path_scores[path] = math.hypot(path_scores[path], weight)
        if candidates[0] <= self._opening <= candidates[-1]:
            path_scores[self._blocks[self._opening].path] *= (
                HEADLINE_BOOST if self._opens_body() else 2
            )
        [(path, _)] = path_scores.most_common(1)
        return [idx for idx in candidates if self._blocks[idx].path == path]

    def _opens_body(self) -> bool:
        """Check whether the first text after the headline starts the body, rather than being a standalone summary."""
        opening_block = self._blocks[self._opening]
        region = self._regions[self._blocks[self._opening].region]
        later_blocks = self._blocks[self._opening + 1 : region.end]
        return not later_blocks or any(
            block.path == opening_block.path for block in later_blocks
        )

    def _around(self, body: list[int], candidates: list[int]) -> list[int]:
        """Expand the body with adjacent prose and with blocks between its paragraphs in the same containers."""
        containers = {self._blocks[idx].region for idx in body}
        contained = {
            idx
            for region_idx in containers
            for idx in range(*self._regions[region_idx][:2])
        }
        nearby = containers | {
            self._regions[region_idx].parent for region_idx in containers
        }
        start, end = min(contained), max(contained)
        if self._headline is not None and self._headline <= body[0]:
            start, nearby = self._headline, nearby | {
                self._blocks[self._headline].region
            }

        def is_article_block(idx: int) -> bool:
            if idx in contained and body[0] <= idx <= body[-1]:
                return True
            flags, path, region = self._blocks[idx]
            is_byline = self._headline is not None and self._is_label(idx)
            is_direct_text = (
                region in containers
                and path == self._regions[region].path
                and not is_byline
            )
            return start <= idx <= end and (
                is_direct_text
                or (flags == WRITTEN and (idx in contained or region in nearby))
            )

        return list(filter(is_article_block, candidates))

    def _appended_records(self, last_body_idx: int) -> set[int]:
        """Find comment and teaser blocks after the body: regions that start with a label, and lists of such regions."""
        record_block_counts, outermost = Counter(), []
        for region_idx, region in enumerate(self._regions):
            if region.first > last_body_idx:
                if (
                    self._is_label(region.first)
                    or 2 * record_block_counts[region_idx] > region.end - region.first
                ):
                    record_block_counts[region.parent] += region.end - region.first
                    while outermost and outermost[-1].first >= region.first:
                        outermost.pop()
                    outermost.append(region)
        return {idx for region in outermost for idx in range(region.first, region.end)}

    def _is_template(self, idx: int, max_weight_idx: int, scope: Region) -> bool:
        (total_pages, page_counts, template_paths), (flags, path, _) = (
            self._repetition,
            self._blocks[idx],
        )
        resembles_body = (
            flags & (WRITTEN | HEADLINE) or path == self._blocks[max_weight_idx].path
        )
        if (
            not resembles_body
            and path in template_paths
            and self._blocks[max_weight_idx].path not in template_paths
        ):
            return True
        category = (
            "set apart"
            if not resembles_body
            else "like a declared article" if scope.kind else "like the article"
        )
        min_pages, min_fraction = TEMPLATE_PAGE_THRESHOLDS[category]
        return page_counts[idx] >= max(
            min_pages, min_fraction * total_pages, page_counts[max_weight_idx] + 1
        )
