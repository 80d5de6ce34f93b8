"""Parse HTML into text blocks, each associated with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role. Unlisted tags are treated as inline and don't end a block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    """blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot
    th thead tr ul""".split()
)
_BLOCK_TAGS = TEXT_TAGS | frozenset(
    """address article aside center details dialog div fieldset footer form header main menu nav
    section""".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header iframe label menu nav noembed noframes
    noscript object script select style svg template textarea title video""".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer
    gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    recommended related replies share sidebar signup social sponsor sponsored subscribe toolbar
    topbar trending""".split()
)
# Modifiers such as "has-sidebar" or "tag-cookies" describe the content and don't mark boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|no)[-_]|^(?:tag|category)-"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+$")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, shared by elements with the same tag and names.

    If no element on the path has a class, role or id, containers are keyed by position instead.
    ``article`` is the path of the innermost article or main element on this path.
    """

    tag: str
    parent: "TagPath | None"
    article: "TagPath | None" = None
    is_nameless: bool = True
    n_elements: int = 0
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


class Block(NamedTuple):
    path: TagPath
    text: str
    n_link_chars: int
    # Id of the innermost enclosing container suspected of being boilerplate, or 0 if none.
    suspect: int


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return a page's text blocks in document order and its tag paths, parents before children.

    Text that the markup identifies as hidden or as boilerplate is excluded.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but the stdlib parser rejects unknown ones.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<!_"))
    parser.close()
    allowed_ids = {0, _find_article_wrapper(parser.blocks)}
    return [
        block for block in parser.blocks if block.suspect in allowed_ids
    ], parser.paths


def _find_article_wrapper(blocks: list[Block]) -> int:
    """Return the id of the suspected boilerplate container that holds the article, or 0 if none.

    It must have an h1 and more non-link text than the unflagged part of the page. Some sites wrap
    the article in a form, or in a container named after its sidebar or comments.
    """
    text_lengths: Counter[int] = Counter()
    for block in blocks:
        text_lengths[block.suspect] += len(block.text) - block.n_link_chars
    ids_with_headline = (block.suspect for block in blocks if block.path.tag == "h1")
    return max((0, *ids_with_headline), key=text_lengths.__getitem__)


class _Element(NamedTuple):
    tag: str
    path: TagPath
    is_link: bool = False
    is_clutter: bool = False
    suspect: int = 0


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.paths = [TagPath("", None)]
        self._open = [_Element("", self.paths[0])]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_link_chars = 0
        self._suspect_tags = [""]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag in _BREAK_TAGS:
            self._end_block()
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
                *(HEADING_TAGS if tag in TEXT_TAGS else ()),
            }
            while self._open[-1].path.tag in tags_to_close:
                self.handle_endtag(self._open[-1].path.tag)

        parent, attributes = self._open[-1], dict(attrs)
        # Ignore heading ids: they are slugs of the text (e.g. "market-share"), not role hints.
        names = _names(attributes | {"id": None} if tag in HEADING_TAGS else attributes)
        is_article_header = tag == "header" and self._n_open["article"] > 0
        extends_path = tag in _BLOCK_TAGS and not is_article_header
        has_boilerplate_name = any(map(_is_boilerplate_name, names)) or (
            not parent.path.article
            and (attributes.get("id") == "header" or "site-header" in names)
        )
        is_boilerplate = (
            (tag in _BOILERPLATE_TAGS and not is_article_header)
            or (has_boilerplate_name and not extends_path)
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        self._open.append(
            _Element(
                tag,
                self._step(parent.path, tag, names) if extends_path else parent.path,
                is_link=parent.is_link or "href" in attributes,
                is_clutter=is_boilerplate or self._inherits_clutter(tag),
                suspect=self._suspect(tag, has_boilerplate_name and extends_path),
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
        # Closing a formatting element must not close a block that was opened inside it.
        closes_blocks = tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or tag == "a"
        while closes_blocks or self._open[-1].tag not in _BLOCK_TAGS:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_clutter:
            self._parts.append(data)
            self._n_link_chars += len(data.strip()) if element.is_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            n_link_chars = min(self._n_link_chars, len(text))
            self.blocks.append(Block(element.path, text, n_link_chars, element.suspect))
        self._parts, self._n_link_chars = [], 0

    def _inherits_clutter(self, tag: str) -> bool:
        """Return whether the tag inherits the boilerplate flag. ``main`` and its h1 are exempt."""
        parent = self._open[-1]
        if tag == "h1" and parent.tag == "header" and parent.path.article:
            return self._open[-2].is_clutter
        return parent.is_clutter and tag != "main"

    def _suspect(self, tag: str, has_boilerplate_name: bool) -> int:
        """Return the id of the element's suspected boilerplate container, or 0 if none.

        Forms, containers with boilerplate names and nested articles (comments) each get a new id.
        """
        enclosing_id = self._open[-1].suspect
        if tag == "main":
            return 0
        if (
            has_boilerplate_name
            or tag == "form"
            or (tag == "article" and self._n_open[tag])
        ):
            self._suspect_tags.append(tag)
            return len(self._suspect_tags) - 1
        return (
            0
            if tag == "article" and self._suspect_tags[enclosing_id] == "form"
            else enclosing_id
        )

    def _step(self, parent: TagPath, tag: str, names: tuple[str, ...]) -> TagPath:
        is_article = tag in ("article", "main")
        is_nameless = parent.is_nameless and not (names or is_article)
        position = (
            len(parent.children) if is_nameless and tag in ("div", "td") else None
        )
        if (key := (tag, names, position)) not in parent.children:
            parent.children[key] = TagPath(tag, parent, is_nameless=is_nameless)
            self.paths.append(parent.children[key])
        path = parent.children[key]
        path.article = path if is_article else parent.article
        path.n_elements += 1
        return path


def _names(attributes: dict[str, str | None]) -> tuple[str, ...]:
    """Return an element's classes, role and id, stripping any numeric suffix from the id."""
    classes, role, element_id = (
        attributes.get(key) or "" for key in ("class", "role", "id")
    )
    return tuple(
        f"{classes} {role} {_NUMERIC_SUFFIX_PATTERN.sub('', element_id)}".split()
    )


def _is_boilerplate_name(name: str) -> bool:
    words = (word.lower() for word in _NAME_WORD_PATTERN.findall(name))
    return not (
        _BOILERPLATE_WORDS.isdisjoint(words) or _MODIFIER_CLASS_PATTERN.search(name)
    )
