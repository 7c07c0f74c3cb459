"""Extract the main text of web pages using tag path ratios.

Within a page, article text shares a few root-to-leaf tag paths and is long and punctuated, while
boilerplate is short, unpunctuated or link-heavy (Wu et al., "Web News Extraction via Path Ratios",
2013). Text length and punctuation are aggregated per path, smoothed over related paths so that
headings and lists benefit from adjacent paragraphs, combined into one score, and compared with a
fraction of the page's top score. Paths are also weighted by their tags, class names and proximity
to the headline, because a one-line article has worse ratios than its comments.
"""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from math import sqrt

from pyspark.sql import DataFrame

from claimlake.llm.html_blocks import TextBlock, Element, parse_page
from claimlake.llm.tasks import text_of, with_computed_columns

# Tags, and words in class names, ids and roles, that indicate boilerplate such as menus, notices, ads and comments.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header label menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header "
    "hidden login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo "
    "recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Class names with these prefixes describe an element's state or topic, not its role in the page.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "overflow-", "tag-", "with-")

# Tags that structure body text. Smoothing propagates ratios across them without decay.
_TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary table "
    "tbody td tfoot th thead tr ul".split()
)

# Decay factor applied when smoothing propagates a ratio across any other element.
_DECAY = 0.2
# Weight of a path outside the article, on pages with article markup.
_OUTSIDE_ARTICLE_WEIGHT = 0.05
# Weight of a path far from the headline. A path next to the headline has weight 1.
_FAR_FROM_HEADLINE_WEIGHT = 0.3

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class _Path:
    parent: "_Path | None" = field(repr=False)
    tag: str = ""
    is_furniture: bool = False
    # Content priority: 2 inside <article>, 1 elsewhere inside <main>, otherwise 0.
    standing: int = 0
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    # Number of paths with text in this subtree, including this path.
    kinds_of_text: int = 0

    @property
    def is_record(self) -> bool:
        """Whether the path repeats and contains several text paths, such as a comment body and its author."""
        return self.elements > 1 and self.kinds_of_text > 1 and self.tag != "section"

    @property
    def conductance(self) -> float:
        """The smoothing factor applied to a ratio propagated between this path and its parent."""
        is_paragraph = self.elements > 1 and self.blocks > 1 and self.kinds_of_text == 1
        is_part_of_article = (
            self.parent.standing == 2 and self.tag != "article" and not self.is_record
        )
        return (
            1.0
            if self.tag in _TEXT_STRUCTURE_TAGS or is_paragraph or is_part_of_article
            else _DECAY
        )


def with_main_text(
    pages: DataFrame, *, threshold: float = 0.5, html_column: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks whose paths score at least ``threshold`` times the page's top score, one per line.

    Character references are decoded, and whitespace within a block, including a single ``<br>``,
    collapses to one space. Null, empty and boilerplate-only pages yield an empty string. Long or
    malformed pages are parsed in full, and tied paths are treated equally. All rows are preserved,
    an existing ``text`` column is replaced, and empty input produces empty output.
    """
    return with_computed_columns(
        pages,
        lambda html_batch: [
            [extract_main_text(html, threshold) for html in html_batch.to_pylist()]
        ],
        "text string",
        text_of(html_column),
    )


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single HTML page."""
    elements, blocks = parse_page(html)
    element_paths = _build_tag_paths(elements, blocks)
    for block in blocks:
        path = element_paths[block.element]
        path.blocks += 1
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.marks += len(_PUNCTUATION.findall(block.text))
    headlines = (
        block
        for block in blocks
        if block.element.tag == "h1" and not element_paths[block.element].is_furniture
    )
    headline = max(headlines, key=lambda block: len(block.text), default=None)
    scores = _score_paths(
        list(dict.fromkeys(element_paths.values())),
        headline and element_paths[headline.element],
    )
    min_score = threshold * max(scores.values(), default=0)
    selected_paths = {
        path for path, score in scores.items() if score > 0 and score >= min_score
    }
    return "\n".join(
        block.text for block in blocks if element_paths[block.element] in selected_paths
    )


@lru_cache(maxsize=4_096)
def _tokenize_names(names: str) -> frozenset[str]:
    structural_names = (
        name for name in names.split() if not name.startswith(_MODIFIER_PREFIXES)
    )
    return frozenset(
        word.lower() for name in structural_names for word in _WORD.findall(name)
    )


def _build_tag_paths(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, _Path]:
    """Map each element to its path, parents first. Elements share a path if their tags and names match up to the root.

    An element containing a headline is distinguished from its siblings even if it has no name of its own.
    """
    headline_containers = _find_elements_containing(elements, "h1")
    wrappers = _find_wrappers(elements, blocks, headline_containers)
    paths_by_key = {}
    element_paths = {elements[0]: _Path(None)}
    for element in elements[1:]:
        parent = element_paths[element.parent]
        tag = element.tag
        words = _tokenize_names(element.names)
        if (
            tag == "h1"
            and parent.standing == 2
            and "header" in (element.parent.tag, *_tokenize_names(element.parent.names))
        ):
            parent = parent.parent
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_WORDS)
        ) and element not in wrappers
        if (
            key := (parent, tag, words, is_boilerplate, element in headline_containers)
        ) not in paths_by_key:
            priority = max(
                parent.standing, 2 if tag == "article" else int(tag == "main")
            )
            paths_by_key[key] = _Path(
                parent, tag, parent.is_furniture or is_boilerplate, priority
            )
        element_paths[element] = paths_by_key[key]
        paths_by_key[key].elements += 1
    return element_paths


def _find_elements_containing(elements: list[Element], *tags: str) -> set[Element]:
    """Return the elements with any of the given tags, along with their ancestors."""
    matches = set()
    for element in reversed(elements[1:]):
        if element.tag in tags or element in matches:
            matches |= {element, element.parent}
    return matches


def _find_wrappers(
    elements: list[Element], blocks: list[TextBlock], headline_containers: set[Element]
) -> set[Element]:
    """Find elements wrapping ``<main>``, or a headline and most of the text. Their boilerplate markers are ignored."""
    char_counts = dict.fromkeys(elements, 0)
    for block in blocks:
        char_counts[block.element] += (
            0 if block.element.tag == "h1" else len(block.text) - block.link_chars
        )
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
    containers = (
        element
        for element in headline_containers
        if element.tag in ("article", "div", "form", "section")
    )
    large_containers = {
        element
        for element in containers
        if 2 * char_counts[element] > char_counts[elements[0]]
    }
    return large_containers | _find_elements_containing(
        elements, "html", "body", "main"
    )


def _score_paths(paths: list[_Path], headline: _Path | None) -> dict[_Path, float]:
    """Compute the combined score of every non-boilerplate path that has text."""
    text_paths = [
        path for path in paths if path.chars > path.link_chars and not path.is_furniture
    ]
    for path in reversed(paths[1:]):
        path.kinds_of_text += path.blocks > 0
        path.parent.kinds_of_text += path.kinds_of_text
    record_counts = {paths[0]: 1}
    for path in paths[1:]:
        record_counts[path] = (
            path.elements if path.is_record else record_counts[path.parent]
        )
    proximity = _smooth_ratios(paths, {headline: 1.0} if headline else {})
    max_priority = max((path.standing for path in text_paths), default=0)

    def compute_weight(path: _Path) -> float:
        prior = _OUTSIDE_ARTICLE_WEIGHT ** (max_priority - path.standing) * max(
            sqrt(proximity[path]), _FAR_FROM_HEADLINE_WEIGHT
        )
        # Square-root normalization rewards total text length as well as length per block and per record.
        return prior / sqrt(path.blocks * record_counts[path])

    weights = {path: compute_weight(path) for path in text_paths}
    lengths = _smooth_ratios(
        paths,
        {path: (path.chars - path.link_chars) * weights[path] for path in text_paths},
    )
    punctuation = _smooth_ratios(
        paths, {path: (path.marks + 1) * weights[path] for path in text_paths}
    )
    return {
        path: sqrt(lengths[path] * punctuation[path])
        * (1 - path.link_chars / path.chars)
        for path in text_paths
    }


def _smooth_ratios(
    paths: list[_Path], ratios: dict[_Path, float]
) -> dict[_Path, float]:
    """Propagate ratios through the path tree with per-edge decay, keeping the maximum for each path."""
    smoothed = dict.fromkeys(paths, 0.0) | ratios
    for path in reversed(paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * path.conductance
        )
    for path in paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * path.conductance)
    return smoothed
