"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Article blocks share a few tag paths with high text and punctuation density, while menus and notices
have low density. For each page:

1. Aggregate text length, link length and punctuation count per path.
2. Combine them into one score, with bounded adjustments from `MarkupHints`. The top-scoring path
   is the article's core path, regardless of how its enclosing elements are named.
3. Smooth scores over the tree, so headings and lists next to the core inherit its score, and in
   document order, so a block between high-scoring neighbours is boosted.
4. Select the paths that reach a fraction of the core's score and output their blocks.

Pages are processed independently, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from playlake.llm.html_blocks import AD_KEYWORDS, Block, TagPath, parse_blocks

# Elements that the HTML standard defines as separate from a page's main content.
LANDMARK_TAGS = frozenset("aside dialog fieldset footer menu nav search".split())
# Class, id or role keywords that usually indicate boilerplate.
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comentarios comment commentaires comments complementary
    consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr kommentare
    login masthead menu modal nav navbar navigation newsletter notice pagination popup related
    replies respond share sharing sidebar signup social subscribe toolbar widget""".split()
)
_CONTAINER_TAGS = frozenset("div section".split())
_EMBEDDED_CONTENT_TAGS = frozenset("blockquote figure pre table".split())

_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：،؛؟।]")

# Fraction of the core's score retained when propagating to a parent element or to the page root.
_ANCESTOR_DECAY = 0.5
_ROOT_DECAY = 0.1
# Weight of a path's own score, used when it inherits nothing from the core.
_SELF_WEIGHT = 0.5
# Interpolation weight towards the lower score of a block's two neighbours.
_NEIGHBOUR_WEIGHT = 0.4


@dataclass(frozen=True)
class MarkupHints:
    """Markup-based score adjustments. No hint includes or excludes a path outright.

    Attributes:
        landmark: Score multiplier inside a landmark, page header or nested article.
        name: Score multiplier inside an element that matches a boilerplate keyword.
        factor: Added to a base multiplier of 1 per signal: inside an article, next to a headline.
        credit: Added to the score itself per signal. A short sentence scores about 20.
    """

    landmark: float = 0.05
    name: float = 0.3
    factor: float = 1.0
    credit: float = 20.0


NO_HINTS = MarkupHints(landmark=1.0, name=1.0, factor=0.0, credit=0.0)


class PathRatios(NamedTuple):
    """Per-path block count (`blocks`), non-link text length (`prose`) and two derived metrics.

    `density` is the geometric mean of the text-to-path and punctuation-to-path ratios. `trust`
    falls from 1 to 0 as link density rises from 50% to 100%.
    """

    blocks: np.ndarray
    prose: np.ndarray
    density: np.ndarray
    trust: np.ndarray

    @property
    def fused(self) -> np.ndarray:
        return np.sqrt(self.prose * self.density)


def extract_main_text(
    pages: DataFrame,
    *,
    html_column: str = "html",
    output: str = "text",
    threshold: float = 0.35,
    hints: MarkupHints = MarkupHints(),
) -> DataFrame:
    """Replace the HTML column with an `output` column of article text, one block per line.

    `threshold` is the fraction of the top score that a path needs to be selected. Character
    references are decoded and whitespace within a block is collapsed. The whole page is parsed,
    even if it is very long, deeply nested, truncated or misnested. Null or empty pages give an
    empty string, as do pages with only a little text in landmarks. Tied paths are all selected.
    Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Other columns pass through, including nulls; an existing `output` column is overwritten.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = (
                extract_page_text(page.as_py() or "", threshold, hints)
                for page in batch
            )
            yield pa.array(texts, pa.string())

    text = arrow_udf(extract, "string")(make_valid_utf8(html_column))
    extracted_df = pages.withColumn(output, text)
    return extracted_df if output == html_column else extracted_df.drop(html_column)


def extract_page_text(
    html: str, threshold: float = 0.35, hints: MarkupHints = MarkupHints()
) -> str:
    """Extract the main text from a single page."""
    paths, blocks = parse_blocks(html)
    if not blocks:
        return ""
    ratios = compute_path_ratios(paths, blocks)
    block_paths = np.array([block.path for block in blocks])
    own_penalties, penalties, signals = _compute_hint_factors(paths, hints)
    scores = (
        (ratios.fused + hints.credit * signals)
        * (1 + hints.factor * signals)
        * penalties
    )
    core = int(scores.argmax())
    if scores[core] <= (penalties[core] < hints.name) * threshold * hints.credit:
        return ""

    inherited, min_penalties = _smooth_along_tree(
        paths, block_paths, ratios, own_penalties, core
    )
    tree_scores = (
        np.maximum(_SELF_WEIGHT * scores / scores[core], inherited * min_penalties)
        * ratios.trust
    )
    padded = np.pad(tree_scores[block_paths], 1)
    block_scores = padded[1:-1] + _NEIGHBOUR_WEIGHT * (
        np.minimum(padded[:-2], padded[2:]) - padded[1:-1]
    )
    neighbour_scores = (
        np.bincount(block_paths, block_scores, len(paths))
        / ratios.blocks
        * min_penalties
        * ratios.trust
    )
    selected = (
        np.maximum(tree_scores, neighbour_scores) >= threshold * tree_scores[core]
    )

    lines = groupby(
        (block for block in blocks if selected[block.path]), lambda block: block.line
    )
    texts = (
        " ".join("".join(block.text for block in line_blocks).split())
        for _, line_blocks in lines
    )
    return "\n".join(texts)


def compute_path_ratios(paths: list[TagPath], blocks: list[Block]) -> PathRatios:
    """Aggregate block statistics by path."""
    block_stats = (
        (
            block.path,
            1,
            block.length,
            block.linked,
            len(_PUNCTUATION.findall(block.text)),
        )
        for block in blocks
    )
    block_paths, *columns = zip(*block_stats)
    counts, length, link_length, punctuation = (
        np.bincount(block_paths, c, len(paths)) for c in columns
    )
    counts = np.maximum(counts, 1)
    non_link_length = length - link_length
    link_penalty = np.minimum(1, 2 - 2 * link_length / np.maximum(length, 1))
    return PathRatios(
        counts,
        non_link_length,
        np.sqrt(non_link_length / counts * (1 + punctuation / counts)),
        link_penalty,
    )


def _compute_hint_factors(
    paths: list[TagPath], hints: MarkupHints
) -> tuple[list[float], np.ndarray, np.ndarray]:
    """Return each path's penalty factor, minimum factor from the root, and article signal count.

    An element containing a headline is treated as an article wrapper, even if it is a form or
    matches a boilerplate keyword.
    """
    own_penalties = [1.0]
    min_penalties = [1.0]
    signals = [0]
    scopes = [""]
    headline_parents = {path.parent for path in paths if path.tag == "h1"} - {0}
    for parent, tag, _, name_tokens, has_headline in paths[1:]:
        is_landmark = (
            tag in LANDMARK_TAGS
            or (tag == "header" and not scopes[parent])
            or (
                not has_headline
                and (tag == "form" or tag == scopes[parent] == "article")
            )
        )
        is_boilerplate = not has_headline and name_tokens & BOILERPLATE_KEYWORDS
        own_penalties.append(
            hints.landmark if is_landmark else hints.name if is_boilerplate else 1.0
        )
        min_penalties.append(
            1.0 if tag == "main" else min(min_penalties[parent], own_penalties[-1])
        )
        scopes.append(tag if tag in ("article", "main") else scopes[parent])
        signals.append(
            (tag == "p") * (bool(scopes[parent]) + (parent in headline_parents))
        )
    return own_penalties, np.array(min_penalties), np.array(signals)


def _smooth_along_tree(
    paths: list[TagPath],
    block_paths: np.ndarray,
    ratios: PathRatios,
    penalties: list[float],
    core: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's inherited score fraction and minimum penalty factor en route to the core.

    The core's score propagates to the flow content in its container and decays through ancestor
    containers. It propagates in full within the enclosing `article` (or, failing that, the
    headline's parent) and never beyond it. A container with its own class inherits only within
    that element, only after the headline, and in proportion to its density relative to the core.
    """
    lineage = [core]
    while lineage[-1]:
        lineage.append(paths[lineage[-1]].parent)
    headline_parents = {path.parent for path in paths if path.tag == "h1"} - {0}
    enclosing_articles = [path for path in lineage if paths[path].tag == "article"]
    article = next(
        iter(
            enclosing_articles or [path for path in lineage if path in headline_parents]
        ),
        len(paths),
    )
    inherited = np.zeros(len(paths))
    min_penalties = np.ones(len(paths))
    inherited[core] = 1
    for path, parent in zip(lineage, lineage[1:]):
        skip_decay = path > article or paths[path].tag == "p"
        decay = (
            0
            if path == article
            else 1 if skip_decay else _ANCESTOR_DECAY if parent else _ROOT_DECAY
        )
        inherited[parent] = decay * inherited[path]

    in_article = {path: path >= article for path in lineage}
    in_styled_container = np.zeros(len(paths), bool)
    ancestors = set(lineage)
    for path, (parent, tag, classes, _, has_headline) in enumerate(paths):
        if path not in ancestors:
            # Siblings of the core's table cell are layout containers; cells in other tables hold data.
            is_container = not has_headline and (
                tag in _CONTAINER_TAGS or (tag == "td" and parent in ancestors)
            )
            in_article[path] = in_article[parent]
            inherited[path] = inherited[parent] * (in_article[path] or not is_container)
            min_penalties[path] = min(min_penalties[parent], penalties[path])
            in_styled_container[path] = bool(is_container and classes) or (
                in_styled_container[parent] and tag not in _EMBEDDED_CONTENT_TAGS
            )

    is_headline = np.array(
        [path.tag == "h1" and in_article[index] for index, path in enumerate(paths)]
    )
    follows_headline = (
        np.bincount(
            block_paths[is_headline[block_paths].argmax() :], minlength=len(paths)
        )
        > 0
    )
    relative_density = (
        np.minimum(ratios.density / max(ratios.density[core], 1), 1) * follows_headline
    )
    # Headings and lists in a container take the density of its densest child path.
    parents = np.array([path.parent for path in paths])
    max_child_density = np.zeros(len(paths))
    np.maximum.at(max_child_density, parents, relative_density)
    relative_density = np.maximum(
        relative_density, max_child_density[parents] * in_styled_container[parents]
    )
    return (
        np.where(in_styled_container, inherited * relative_density, inherited),
        min_penalties,
    )
