"""Main text extraction for web pages, based on line-block text density.

Stripping the markup turns a page into a sequence of lines, with blank lines in place of layout elements. Text
density is the sum of line lengths over a sliding window. It rises sharply where body text begins and drops to zero
where it ends, and the text between those points is kept.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from hoopstats.llm.frames import column, apply_in_slices, with_struct_fields
from hoopstats.llm.markup import Line, extract_lines


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size and density thresholds for detecting content regions.

    Attributes:
        window: Sliding window size in lines. This many consecutive blank lines end a region.
        surge_chars: Window sum that a region must reach. Capped at the page's peak so short articles are still found.
        surge_share: Fraction of the page's peak that a region must also reach.
    """

    window: int = 3
    surge_chars: int = 100
    surge_share: float = 0.25

    def main_text(self, html: str) -> str:
        """Return the lines of the page's content regions, joined by newlines."""
        profile = list(self._profile(extract_lines(html)))
        spans = self._regions([length for _, length in profile])
        regions = [
            [line for line, _ in profile[start:end] if line] for start, end in spans
        ]
        return "\n".join(
            line.text for region in _filter_article_regions(regions) for line in region
        )

    def _profile(self, lines: Sequence[Line]) -> Iterator[tuple[Line | None, int]]:
        """Yield each line (None if blank) with the length it contributes to the window sums.

        Inside an article, all text counts and layout elements produce no blank lines. Elsewhere, link text is
        excluded. If the page has an article or main element, everything outside it is treated as blank.
        """
        has_main = any(line.in_main for line in lines)
        has_article = any(line.article and line.in_main == has_main for line in lines)
        previous_article = 0
        for line in lines:
            n_blanks = (
                self.window
                if line.article != previous_article
                else 0 if line.article else line.gap
            )
            yield from itertools.repeat((None, 0), min(n_blanks, self.window))
            previous_article = line.article
            if (has_main and not line.in_main) or (has_article and not line.article):
                yield None, 0
            else:
                yield line, len(line.text) - (0 if line.article else line.link_chars)

    def _regions(self, lengths: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the ``[start, end)`` line range of each run of non-zero window sums that reaches the threshold.

        Each range stops after the last line with a non-zero length.
        """
        sums = [
            sum(lengths[max(0, end - self.window) : end])
            for end in range(1, len(lengths) + self.window + 1)
        ]
        peak = max(sums)
        threshold = max(min(self.surge_chars, peak), self.surge_share * peak, 1)
        start, reached_threshold = 0, False
        for index, window_sum in enumerate(sums):
            reached_threshold |= window_sum >= threshold
            if window_sum == 0:
                if reached_threshold:
                    yield start, index + 1 - self.window
                start, reached_threshold = index + 1, False


def _filter_article_regions(regions: list[list[Line]]) -> list[list[Line]]:
    """Drop non-article regions that the markup does not identify as boilerplate, such as unlabelled comments.

    If a region contains the headline, keep only regions that share a container path (``slot``) with it or with the
    largest region.
    """
    headline_regions = [
        region
        for region in regions
        if any(line.is_headline and not line.in_main for line in region)
    ]
    if not headline_regions:
        return regions
    largest_region = max(
        regions, key=lambda region: sum(len(line.text) for line in region)
    )
    path_ids = {
        line.slot for region in (*headline_regions, largest_region) for line in region
    }
    return [
        region for region in regions if any(line.slot in path_ids for line in region)
    ]


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig(), html: str = "html"
) -> DataFrame:
    """Add each page's main ``text``, one block per line, and its length in code points as ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed. Null,
    empty and boilerplate-only pages yield an empty string. Each page is processed independently and in full, in
    linear time and without a shuffle, so duplicate rows yield the same text and empty input yields empty output.
    Existing ``text`` and ``n_chars`` columns are replaced; all other columns pass through.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, pa.Array]:
        texts = [config.main_text(page or "") for page in html_batch.to_pylist()]
        return {
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(map(len, texts), pa.int64()),
        }

    return with_struct_fields(
        pages,
        apply_in_slices(
            extract_batch, "text string, n_chars long", make_valid_utf8(column(html))
        ),
    )
