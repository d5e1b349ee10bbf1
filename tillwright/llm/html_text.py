"""Extract the main text of web pages with two-pass block classification (Pomikálek, 2011).

A Python UDF only splits each page into blocks. Both passes are column expressions over the block
array, so no shuffle is needed.

1. Classify each block as *good* or *bad* by link density, length and stop-word density, or leave it
   undecided as *likely* or *short*.
2. Resolve each run of undecided blocks from the nearest decided blocks before and after it.

Markup adjusts the thresholds. Inside a marked article, blocks with few stop words are undecided
rather than bad, which preserves tables, code and other languages, and the article boundaries count
as good. Blocks outside it go through both passes as on an unmarked page. Prose directly after the
article is treated as a continuation; a block separate from it must be longer to be good on its own.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    ltrim,
    overlay,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rtrim,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from tillwright.llm.batches import per_document_udf
from tillwright.llm.html_blocks import (
    APART,
    ARTICLE,
    BLOCKS_TYPE,
    FURNITURE,
    page_blocks,
)
from tillwright.llm.rows import null_to_empty
from tillwright.llm.stop_words import STOP_WORDS

_GOOD = "G"
_BAD = "B"
_LIKELY = "l"
_HEADING = "h"
_SHORT = "s"
_INSIDE, _OUTSIDE = "I", "O"


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters and densities are fractions."""

    short_below: int = 70
    long_from: int = 200
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.66
    few_stop_words: float = 0.15
    many_stop_words: float = 0.22
    stop_words: frozenset[str] = STOP_WORDS
    long_from_apart: int = 400

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main ``text`` extracted from each page's full ``html``, and its length ``n_chars``.

        Blocks are joined with newlines in document order. Null, empty and boilerplate-only pages
        produce an empty string; malformed HTML is parsed on a best-effort basis. Duplicate rows get
        identical text. Existing output columns are overwritten, and other columns pass through.
        """
        blocks = per_document_udf(page_blocks, BLOCKS_TYPE)(null_to_empty("html"))
        candidate_blocks = F.filter(blocks, lambda block: block["zone"] != FURNITURE)
        extracted = pages.withColumn("text", _let(candidate_blocks, self._main_text))
        return extracted.withColumn("n_chars", F.length("text").cast("bigint"))

    def _main_text(self, blocks: Column) -> Column:
        resolved = _let(
            transform(blocks, self._label),
            lambda labels: _resolve_labels(blocks, labels),
        )
        texts = zip_with(
            blocks, resolved, lambda block, label: when(label == _GOOD, block["text"])
        )
        return array_join(texts, "\n")

    def _label(self, block: Column) -> Column:
        length = F.length(block["text"])
        in_article = block["zone"] == ARTICLE
        words = regexp_extract_all(lower(block["text"]), lit(r"\p{L}+"), 0)
        stop_words = sorted(self.stop_words)
        stop_word_density = _let(
            words,
            lambda tokens: size(F.filter(tokens, lambda word: word.isin(stop_words)))
            / greatest(size(tokens), lit(1)),
        )
        long_threshold = when(block["zone"] == APART, self.long_from_apart).otherwise(
            self.long_from
        )
        is_long = length >= long_threshold
        stop_word_label = _let(
            stop_word_density,
            lambda density: when((density >= self.many_stop_words) & is_long, _GOOD)
            .when((density >= self.few_stop_words) | in_article, _LIKELY)
            .otherwise(_BAD),
        )
        max_link_density = when(in_article, self.max_link_density_in_article).otherwise(
            self.max_link_density
        )
        return (
            when(block["link_chars"] > max_link_density * length, _BAD)
            .when(~in_article & block["text"].contains("©"), _BAD)
            .when(block["is_heading"], _HEADING)
            .when(
                length < self.short_below, when(in_article, _LIKELY).otherwise(_SHORT)
            )
            .otherwise(stop_word_label)
        )


def _resolve_labels(blocks: Column, labels: Column) -> Column:
    """Return the final labels, resolving each article or non-article segment independently."""

    def prefix_with_zone(block: Column, label: Column) -> Column:
        return concat(
            when(block["zone"] == ARTICLE, _INSIDE).otherwise(_OUTSIDE), label
        )

    def resolve_segment(segment: Column) -> Column:
        boundary_label = when(segment.startswith(_INSIDE), _GOOD).otherwise(_BAD)
        return _propagate_labels(
            translate(segment, _INSIDE + _OUTSIDE, ""), boundary_label
        )

    page_labels = array_join(zip_with(blocks, labels, prefix_with_zone), "")
    promoted_labels = regexp_replace(
        page_labels, f"(?<={_INSIDE}.{_OUTSIDE}){_LIKELY}", _GOOD
    )
    segment_pattern = f"{_INSIDE}[^{_OUTSIDE}]+|{_OUTSIDE}[^{_INSIDE}]+"
    segments = regexp_extract_all(promoted_labels, lit(segment_pattern), 0)
    return split(array_join(transform(segments, resolve_segment), ""), "")


def _propagate_labels(labels: Column, boundary_label: Column) -> Column:
    """Promote undecided labels in a label string to good; any left unchanged are treated as bad.

    After a good block, a run is good up to its last likely block. Before a good block, it is good
    from its first likely block or heading. Between good blocks, the whole run is good. Between bad
    blocks, promotion requires at least two likely blocks, or just one inside an article.
    """

    def resolve_runs(runs: Column) -> Column:
        def resolve_run(run: Column, idx: Column) -> Column:
            before, after = (
                coalesce(get(runs, idx + offset), boundary_label) for offset in (-1, 1)
            )
            run_length = F.length(run)
            start = when(before == _GOOD, 0).otherwise(
                run_length - F.length(ltrim(run, lit(_SHORT)))
            )
            end = when(after == _GOOD, run_length).otherwise(
                F.length(rtrim(run, lit(_SHORT + _HEADING)))
            )
            is_promotable = concat(before, after, boundary_label).contains(_GOOD) | (
                regexp_count(run, lit(_LIKELY)) > 1
            )
            is_good = ~run.isin(_GOOD, _BAD) & is_promotable & (end > start)
            return when(
                is_good, overlay(run, repeat(lit(_GOOD), end - start), start + 1)
            ).otherwise(run)

        return array_join(transform(runs, resolve_run), "")

    decided = _GOOD + _BAD
    return _let(
        regexp_extract_all(labels, lit(f"[{decided}]|[^{decided}]+"), 0), resolve_runs
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` or its nested lambdas reference it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
