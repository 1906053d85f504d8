"""Lenient single-pass parser that splits HTML into text blocks and the subtrees that span them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# Block elements start a new text block; void elements never have an end tag.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block element also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)

# Also matches markup truncated at the end of the input, so it is not treated as text.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unseen>script|style|title|textarea|noscript|iframe|template)(?=[\s/>])
        .*?(?:</(?P=unseen)\s*+>|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
      | \Z
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+"""
)


@dataclass
class Block:
    text: str
    is_links: bool


@dataclass
class Subtree:
    """An element spanning blocks `first` to `end` (exclusive), with a hash of its tags and text.

    `marks` holds the tag and attribute keywords that mark it as boilerplate, if any.
    """

    tag: str
    marks: Set[str]
    digest: int
    first: int
    end: int = 0


class Outline:
    """A parsed page: `blocks` in document order and the `subtrees` containing text in post-order.

    Unclosed elements end with their parent or the page, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [Subtree("", set(), 0, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0

        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if tag := markup["tag"]:
                self._add_tag(tag.lower(), bool(markup["slash"]), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append(unescape(text))
            self._linked += len(self._pieces[-1].strip()) if self._in_link else 0

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if is_end_tag:
            if tag in _BLOCK_TAGS or self._open_tags[tag]:
                self._end_block()
            while self._open_tags[tag] and self._close() != tag:
                pass
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            self._start(tag, _find_boilerplate_markers(tag, attributes.lower()))
        elif tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "a":
            self._in_link = not is_end_tag

    def _start(self, tag: str, markers: Set[str]) -> None:
        """Open a subtree, unless the element is plain inline markup."""
        if not (tag in _BLOCK_TAGS or markers or self._open_tags[tag]):
            return
        self._end_block()
        if tag in _BLOCK_TAGS and self._open[-1].tag == "p":
            self._close()
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        self._open.append(
            Subtree(tag, markers, xxh3_64_intdigest(tag), len(self.blocks))
        )
        self._open_tags[tag] += 1

    def _close(self) -> str:
        subtree = self._open.pop()
        self._open_tags[subtree.tag] -= 1
        subtree.end = len(self.blocks)
        if subtree.end > subtree.first:
            self.subtrees.append(subtree)
            self._absorb(subtree.digest.to_bytes(8))
        return subtree.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, is_links=2 * self._linked > len(text)))
            self._absorb(text.encode())
        self._pieces, self._linked = [], 0

    def _absorb(self, content: bytes) -> None:
        parent = self._open[-1]
        parent.digest = xxh3_64_intdigest(content, parent.digest) >> 1


def _find_boilerplate_markers(tag: str, attributes: str) -> Set[str]:
    markers = {tag} & BOILERPLATE_TAGS
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            markers.add("hidden")
        elif name in ("class", "id", "role"):
            markers |= _BOILERPLATE_WORDS.intersection(re.findall("[a-z0-9]+", value))
    return markers
