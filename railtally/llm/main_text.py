"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013 and 2016).

An article's paragraphs share a few tag paths with high text length and punctuation counts, both in
total and per block. These four features are smoothed over the path tree so that headings, lists
and short lines are boosted by nearby paragraphs. The features are then combined into one score,
and blocks whose path scores close enough to the maximum are selected as content.

Pages are processed independently, so the job runs in a single pass with no shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtally.llm.columns import utf8_bytes
from railtally.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_TAGS,
    Block,
    TagPath,
    parse_blocks,
)
from railtally.llm.tasks import Batches, map_batches, iter_values

SCORE_THRESHOLD = 0.45

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？]")

# Decay factors for features propagating out of and into a layout container, e.g. a div or article.
_LEAVING, _ENTERING = 0.1, 0.8

# Weight applied to text outside the article element, or inside comments and teasers.
_ASIDE_WEIGHT = 0.05

# Maximum length of a label such as an author name, date or teaser title.
_MAX_LABEL_CHARS = 80


def extract_main_text(
    pages: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` from ``html``, and ``n_chars`` for each row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines in document order. A ``br`` ends a block. ``threshold`` is the
    fraction of the top path score that a path must exceed.

    Null, empty or content-free HTML yields an empty string. Malformed markup is parsed on a
    best-effort basis, with no length or depth limit. Ids and URLs pass through unchanged, including
    nulls and duplicates. Other columns are ignored. Empty input produces empty output.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in batches:
            decoded_pages = (
                html.decode(errors="replace") for html in iter_values(batch["html"])
            )
            texts = pa.array(
                [extract_page_text(html, threshold) for html in decoded_pages],
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    encoded_pages = pages.select("page_id", "url", utf8_bytes("html").alias("html"))
    schema = StructType(encoded_pages.schema.fields[:2]).add("text", "string").toDDL()
    extracted = map_batches(encoded_pages, extract_batches, schema)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, threshold: float = SCORE_THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    blocks, paths = parse_blocks(html)
    scores = score_paths(blocks, paths)
    score_cutoff = threshold * max(scores.values(), default=0)
    content = [block for block in blocks if scores[block.path] > score_cutoff]
    if not content:
        return ""
    headline = _find_headline(blocks[: blocks.index(content[0])], content[0].path)
    return "\n".join(block.text for block in headline + content)


def score_paths(
    blocks: Sequence[Block], paths: Sequence[TagPath]
) -> dict[TagPath, float]:
    """Score each path as the geometric mean of its smoothed features, penalized by link density."""
    blocks_by_path: dict[TagPath, list[Block]] = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    aside_paths = _paths_outside_article(blocks_by_path) | _paths_in_labelled_entries(
        blocks_by_path, paths
    )

    features, non_link_ratio = {}, {}
    for path, path_blocks in blocks_by_path.items():
        n_chars = sum(len(block.text) for block in path_blocks)
        n_punct = sum(
            len(_PUNCTUATION.findall(block.text)) + 1 for block in path_blocks
        )
        n_link_chars = (
            0
            if path.tag in HEADING_TAGS
            else sum(block.n_link_chars for block in path_blocks)
        )
        non_link_ratio[path] = 1 - n_link_chars / n_chars
        weight = non_link_ratio[path] * (_ASIDE_WEIGHT if path in aside_paths else 1)
        features[path] = [
            weight * n
            for n in (
                n_chars,
                n_chars / len(path_blocks),
                n_punct,
                n_punct / len(path_blocks),
            )
        ]

    containers = set(_layout_containers(paths))
    smoothed = [
        _smooth_over_tree(dict(zip(features, values)), paths, containers)
        for values in zip(*features.values())
    ]
    return {
        path: math.prod(feature[path] for feature in smoothed) ** (1 / len(smoothed))
        * min(2 * non_link_ratio[path], 1)
        for path in blocks_by_path
    }


def _find_headline(
    preceding_blocks: Sequence[Block], first_content_path: TagPath
) -> list[Block]:
    """Return the last h1 before the content, if it is in the same, parent or a sibling container.

    The result is empty if the content already starts with a heading.
    """
    h1_blocks = [block for block in preceding_blocks if block.path.tag == "h1"]
    if first_content_path.tag in HEADING_TAGS or not (
        h1_blocks and first_content_path.parent
    ):
        return []
    h1_container = h1_blocks[-1].path.parent
    container = first_content_path.parent
    are_siblings = (
        h1_container.parent is container.parent
        and container.parent
        and container.parent.parent
    )
    return (
        h1_blocks[-1:]
        if h1_container in (container, container.parent) or are_siblings
        else []
    )


def _paths_outside_article(
    blocks_by_path: Mapping[TagPath, list[Block]],
) -> set[TagPath]:
    """Return the paths outside articles with an h1, or outside all articles if none has an h1.

    The result is empty if the page has no articles.
    """
    article_paths = [path for path in blocks_by_path if path.article]
    headline_paths = [
        path
        for path in article_paths
        if path.tag == "h1" and path.article.tag == "article"
    ]
    articles = {path.article for path in headline_paths or article_paths}
    return {
        path for path in blocks_by_path if articles and path.article not in articles
    }


def _paths_in_labelled_entries(
    blocks_by_path: Mapping[TagPath, list[Block]], paths: Sequence[TagPath]
) -> set[TagPath]:
    """Return the paths in repeated containers with one label each, such as comments and teasers."""

    def is_label(block: Block) -> bool:
        is_subheading = block.path.tag in HEADING_TAGS and not block.n_link_chars
        is_sentence = _PUNCTUATION.match(block.text[-1]) and not block.n_link_chars
        return len(block.text) <= _MAX_LABEL_CHARS and not (
            is_subheading or is_sentence
        )

    entry_paths = {
        path.parent
        for path, path_blocks in blocks_by_path.items()
        if path.parent and path.parent.tag in ("article", "div", "li")
        if path.parent.n_elements == len(path_blocks) > 1
        and all(map(is_label, path_blocks))
    }
    # A label may be wrapped in its own container within the entry.
    for path in reversed(paths[1:]):
        if path in entry_paths and path.parent.n_elements == path.n_elements:
            entry_paths.add(path.parent)
    for path in paths:
        if path.parent in entry_paths:
            entry_paths.add(path)
    return entry_paths


def _layout_containers(paths: Sequence[TagPath]) -> Iterator[TagPath]:
    """Yield the containers that form separate layout regions rather than just subdividing text."""
    for parent in (path for path in paths if path.children and path.tag != "article"):
        children = parent.children.values()
        has_direct_text = parent.parent and any(
            child.tag in (*HEADING_TAGS, "p") for child in children
        )
        is_continuous_text = has_direct_text or not any(
            child.children for child in children
        )
        for path in children:
            is_container = path.tag not in TEXT_TAGS or (
                path.tag == "td" and path.children
            )
            if (
                is_container
                and path.n_elements == 1
                and not (path.is_nameless and is_continuous_text)
            ):
                yield path


def _smooth_over_tree(
    values: Mapping[TagPath, float], paths: Sequence[TagPath], containers: set[TagPath]
) -> dict[TagPath, float]:
    """Add all other paths' values to each path's value, decayed at every container boundary.

    Runs one bottom-up pass over the tree, followed by one top-down pass.
    """
    subtree_sums = {path: values.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        subtree_sums[path.parent] += (
            _LEAVING if path in containers else 1
        ) * subtree_sums[path]
    smoothed = {paths[0]: subtree_sums[paths[0]]}
    for path in paths[1:]:
        exit_decay, entry_decay = (
            (_LEAVING, _ENTERING) if path in containers else (1, 1)
        )
        outside_sum = max(smoothed[path.parent] - exit_decay * subtree_sums[path], 0)
        smoothed[path] = subtree_sums[path] + entry_decay * outside_sum
    return smoothed
