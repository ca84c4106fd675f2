"""Main content extraction using tag-path ratios (Wu et al., 2013).

Blocks with the same root-to-leaf tag path play the same role on a page, and article paths contain long, punctuated
text. Text length and punctuation are aggregated per path, smoothed over the path tree, combined into one score and
thresholded relative to the page's maximum. Smoothing retains an article's headings, lists and short lines.

Each page is processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm.batches import map_blocks, text_or_empty
from riskframe.llm.html_blocks import Element, Page

THRESHOLD = 0.5

# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright disclaimer discussion footer hidden login masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAMES = frozenset({"article", "entry", "post", "story"})
# Elements used for text structure rather than page layout. Tables can be used for either.
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre section ul".split()
)
_TABLE_TAGS = frozenset({"caption", "table", "td", "th", "tr"})
_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؛؟।]")

# Ratio multipliers for smoothing across a layout element, and for paths outside the `article` or `main` landmark.
_LAYOUT_DECAY = 0.4
_OUTSIDE_WEIGHT = 0.02


@dataclass(eq=False)
class TagPath:
    """Aggregated statistics for the elements that share the same path of tags and names from the root."""

    parent: "TagPath | None"
    tag: str
    in_article: bool = False
    in_main: bool = False
    surrounding: bool = False
    blocks: int = 0
    length: float = 0.0
    link_length: float = 0.0
    punctuation: float = 0.0
    elements: set[Element] = field(default_factory=set)
    containers: set[Element | None] = field(default_factory=set)


def main_text(html: Column | str, threshold: float = THRESHOLD) -> Column:
    """Extract a page's article text, removing menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace is collapsed within each block, and blocks are joined with newlines in
    document order. Returns an empty string for null or empty pages and pages without an article. Handles malformed
    markup of any length or depth. Rows are processed independently, so ids, duplicates and other columns have no effect.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page, threshold) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_blocks(extract_batch, F.make_valid_utf8(text_or_empty(html)), "string")


def extract_article(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of all paths whose combined score is at least `threshold` times the maximum, including ties."""
    page = Page(html)
    path_by_element = _aggregate_tag_paths(page)
    paths = [
        path for path in dict.fromkeys(path_by_element.values()) if not path.surrounding
    ]
    weights = _landmark_weights(paths)
    text_ratios = _smooth_ratios(
        {path: weights[path] * _density_ratio(path, path.length) for path in paths}
    )
    punctuation_ratios = _smooth_ratios(
        {
            path: weights[path] * _density_ratio(path, path.punctuation + 1)
            for path in paths
        }
    )
    scores = {
        path: math.sqrt(text_ratios[path] * punctuation_ratios[path])
        for path in paths
        if _is_text_path(path)
    }
    cutoff = threshold * max(scores.values(), default=0)
    # Use a lower cutoff for headlines, which are often one layout element away from the body text.
    selected_paths = {
        path
        for path, score in scores.items()
        if score >= cutoff * (_LAYOUT_DECAY**2 if path.tag == "h1" else 1)
    }
    return "\n".join(
        block.text
        for block in page.blocks
        if path_by_element[block.element] in selected_paths
    )


def _aggregate_tag_paths(page: Page) -> dict[Element, TagPath]:
    """Map elements to tag paths, parents first, and sum block statistics per path. Both ratios exclude link text."""
    root, *descendants = page.elements
    path_by_element = {root: TagPath(None, root.tag)}
    path_by_key = {}
    wrappers = _find_article_wrappers(page)
    for element in descendants:
        parent = path_by_element[element.parent]
        path_key = parent, element.tag, element.names
        if path_key not in path_by_key:
            path_by_key[path_key] = TagPath(
                parent,
                element.tag,
                in_article=parent.in_article or element.tag == "article",
                in_main=parent.in_main or element.tag == "main",
                surrounding=parent.surrounding
                or (element not in wrappers and _is_boilerplate(element, parent)),
            )
        path_by_element[element] = path_by_key[path_key]
    for block in page.blocks:
        path = path_by_element[block.element]
        path.blocks += 1
        path.length += len(block.text) * (1 - block.link_share)
        path.link_length += len(block.text) * block.link_share
        path.punctuation += len(_PUNCTUATION.findall(block.text)) * (
            1 - block.link_share
        )
        path.elements.add(block.element)
        path.containers.add(block.element.parent)
    return path_by_element


def _is_boilerplate(element: Element, parent: TagPath) -> bool:
    if element.tag in _BOILERPLATE_TAGS or element.names & _BOILERPLATE_NAMES:
        return True
    if element.tag == "header" or "header" in element.names:
        return not (
            parent.in_article or parent.in_main or element.names & _ARTICLE_NAMES
        )
    # By convention, a nested article is a reader comment.
    return element.tag == "article" and parent.in_article


def _find_article_wrappers(page: Page) -> set[Element]:
    """Find the elements that wrap the article, so a name like "with-sidebar" does not mark them as boilerplate.

    A wrapper contains `main`, or an `h1` together with either an `article` or most of the page's text.
    """
    text_lengths = Counter()
    landmarks = defaultdict(set)
    for block in page.blocks:
        text_lengths[block.element] += (
            0 if block.element.tag == "h1" else len(block.text) * (1 - block.link_share)
        )
    for element in reversed(page.elements):
        landmarks[element] |= {element.tag} & {"article", "h1", "main"}
        landmarks[element.parent] |= landmarks[element]
        text_lengths[element.parent] += text_lengths[element]
    return {
        element
        for element, tags in landmarks.items()
        if "main" in tags
        or (
            "h1" in tags
            and ("article" in tags or text_lengths[element] > text_lengths[None] / 2)
        )
    }


def _landmark_weights(paths: list[TagPath]) -> dict[TagPath, float]:
    """Downweight paths outside `article`, falling back to `main`. Landmarks without text are ignored."""
    text_paths = [path for path in paths if _is_text_path(path)]
    has_article = any(path.in_article for path in text_paths)
    has_main = any(path.in_main for path in text_paths)
    in_landmark = {
        path: path.in_article if has_article else path.in_main or not has_main
        for path in paths
    }
    return {
        path: 1.0 if is_inside else _OUTSIDE_WEIGHT
        for path, is_inside in in_landmark.items()
    }


def _is_text_path(path: TagPath) -> bool:
    return path.blocks > 0 and (path.tag == "h1" or path.link_length <= 2 * path.length)


def _density_ratio(path: TagPath, count: float) -> float:
    """Return the geometric mean of `count` per block and per container. Article paragraphs share one container."""
    return (
        count / math.sqrt(path.blocks * len(path.containers))
        if _is_text_path(path)
        else 0.0
    )


def _smooth_ratios(ratios: dict[TagPath, float]) -> dict[TagPath, float]:
    """Propagate maximum ratios up and then down the path tree, applying a decay at each layout element."""
    smoothed, (_, *descendants) = dict(ratios), ratios
    for path in reversed(descendants):
        is_paragraph = path.tag == "div" and len(path.elements) > len(path.containers)
        is_text = path.parent.in_article or path.tag in _TEXT_TAGS or is_paragraph
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * _propagation_factor(path, is_text)
        )
    for path in descendants:
        is_text = (
            path.parent.in_article or path.tag in _TEXT_TAGS or path.tag in _TABLE_TAGS
        )
        smoothed[path] = max(
            smoothed[path], smoothed[path.parent] * _propagation_factor(path, is_text)
        )
    return smoothed


def _propagation_factor(path: TagPath, is_text: bool) -> float:
    """Return the ratio multiplier between a path and its parent. It is lowest at `article` and `main` boundaries."""
    if path.tag in ("article", "main") and not path.parent.in_article:
        return _OUTSIDE_WEIGHT if path.tag == "main" else _LAYOUT_DECAY**2
    return 1.0 if is_text else _LAYOUT_DECAY
