"""A lenient HTML parser that builds a tree of block elements in a single linear pass, without recursion."""

import re
from enum import IntFlag, auto
from html import unescape


class NodeFlag(IntFlag):
    """Node properties derived from the tag and from keywords in the class, id and role attributes."""

    PARAGRAPH = auto()
    HEADLINE = auto()
    HEADING = auto()
    LIST = auto()
    TABLE = auto()
    LOOSE_TEXT = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FORM = auto()
    FURNITURE = auto()
    CONTENT_WORD = auto()
    HEADER_WORD = auto()
    FURNITURE_WORD = auto()
    INVISIBLE = auto()


def _table(names_by_flag: dict[int, str]) -> dict[str, int]:
    return {
        name: int(flag)
        for flag, names in names_by_flag.items()
        for name in names.split()
    }


# Maps each block-level tag to its flag.
_BLOCK_TAG_FLAGS = _table(
    {
        0: "div section center figure details summary address hgroup fieldset legend",
        NodeFlag.PARAGRAPH: "p blockquote pre figcaption",
        NodeFlag.HEADLINE: "h1",
        NodeFlag.HEADING: "h2 h3 h4 h5 h6",
        NodeFlag.LIST: "ul ol li dl dt dd",
        NodeFlag.TABLE: "table caption thead tbody tfoot tr td th",
        NodeFlag.ARTICLE: "article",
        NodeFlag.MAIN: "main",
        NodeFlag.HEADER: "header",
        NodeFlag.FORM: "form",
        NodeFlag.FURNITURE: "nav aside footer menu dialog search",
        NodeFlag.INVISIBLE: "template svg select datalist label button canvas video audio object",
    }
)
# Maps each keyword in class, id and role attributes to its flag.
_ATTRIBUTE_WORD_FLAGS = _table(
    {
        NodeFlag.CONTENT_WORD: "article content entry main post story body text prose",
        NodeFlag.HEADER_WORD: "header head masthead top topbar logo",
        NodeFlag.FURNITURE_WORD: "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar footer foot "
        "contentinfo copyright legal sidebar side aside complementary widget related recommended popular trending "
        "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner cookie cookies "
        "consent gdpr notice alert modal popup overlay dialog newsletter subscribe signup login share sharing social "
        "comment comments reply replies respond discussion disqus",
    }
)
# Inside an article, an id is usually a section title, so these words name a topic rather than indicate boilerplate.
_TOPIC_WORDS = frozenset(
    "navigation menu foot copyright legal side complementary related recommended popular trending advertising cookie "
    "cookies consent gdpr notice alert login share sharing social discussion head top".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTES}"
    r"(?:(?<=/)>|.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS_NAME = re.compile(
    r"(?<![\w-])(?:category|tag|topic|has|with|no)[-_]\S++"
)
_LAYOUT_NAME = re.compile(r"sidebar[-_]|[-_]sidebar")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")
_INVISIBLE = int(NodeFlag.INVISIBLE)
_LOOSE_TEXT = int(NodeFlag.LOOSE_TEXT)
_HIDDEN_OR_BOILERPLATE_FLAGS = int(NodeFlag.INVISIBLE | NodeFlag.FURNITURE_WORD)
_HEADING_FLAGS = int(NodeFlag.HEADLINE | NodeFlag.HEADING)
_PROSE_FLAGS = int(NodeFlag.PARAGRAPH) | _HEADING_FLAGS
_NON_LABEL_FLAGS = int(NodeFlag.ARTICLE | NodeFlag.MAIN) | _PROSE_FLAGS


def _parse_attribute_flags(attributes: str, in_prose: bool) -> int:
    flags = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(_MODIFIER_CLASS_NAME.sub("", value)):
                if not (in_prose and name == "id" and word.lower() in _TOPIC_WORDS):
                    flags |= _ATTRIBUTE_WORD_FLAGS.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            flags |= _INVISIBLE
    return flags


def _decoded(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#0\1", text) if "&#" in text else text)


class Forest:
    """The block trees of a batch of pages, stored as parallel lists with one entry per node in document order.

    The subtree of node `i` spans `[i, ends[i])`, and each page's root is its own parent. Only leaves have `texts`,
    with character references decoded and whitespace normalised. Text next to block elements gets its own leaf.
    Scripts, styles, form controls and hidden elements produce no text.
    """

    def __init__(self, pages: list[str]):
        self.roots: list[int] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.marks: list[int] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        for page in pages:
            self._read(page)

    def _read(self, page: str) -> None:
        self.roots.append(len(self.parents))
        self._open, self._n_open = [("", self._add(len(self.parents), 0))], {}
        self._pieces, self._linked, self._in_link, self._hidden = [], 0, False, 0
        self._maybe_layouts: set[int] = set()
        # Stack depths of hidden inline elements, which are tracked as open but do not become nodes.
        self._gaps: list[int] = []
        parts = _MARKUP.split(page)
        self._collect(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._collect(text)
        while self._open:
            self._close()

    def _add(self, parent: int, flags: int) -> int:
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.marks.append(flags)
        self.texts.append("")
        self.link_chars.append(0)
        return len(self.parents) - 1

    def _collect(self, text: str) -> None:
        if not self._hidden:
            self._pieces.append(_decoded(text))
            if self._in_link:
                self._linked += len(text)

    def _flush(self, closing: bool) -> None:
        """Flush buffered text to a new leaf, or to the innermost open node if it is closing without children."""
        text = " ".join("".join(self._pieces).split())
        if text:
            node = self._open[-1][1]
            if not closing or node != len(self.parents) - 1:
                node = self._add(node, _LOOSE_TEXT)
            self.texts[node], self.link_chars[node] = text, min(self._linked, len(text))
        self._pieces, self._linked = [], 0

    def _close(self) -> str:
        is_hidden_inline = self._gaps[-1:] == [len(self._open)]
        if self._pieces and not is_hidden_inline:
            self._flush(closing=True)
        tag, node = self._open.pop()
        self._n_open[tag] = self._n_open.get(tag, 1) - 1
        self._hidden -= is_hidden_inline or bool(self.marks[node] & _INVISIBLE)
        if is_hidden_inline:
            self._gaps.pop()
            return tag
        self.ends[node] = len(self.parents)
        if node in self._maybe_layouts and self._has_columns(node):
            self.marks[node] &= ~int(NodeFlag.FURNITURE_WORD)
        return tag

    def _has_columns(self, node: int) -> bool:
        """Check for both article and boilerplate children, in which case a name like `sidebar-right` denotes layout."""
        child = node + 1
        has_article = False
        has_boilerplate = False
        while child < self.ends[node]:
            if self.marks[child] & (NodeFlag.FURNITURE | NodeFlag.FURNITURE_WORD):
                has_boilerplate = True
            elif self.marks[child] & (NodeFlag.ARTICLE | NodeFlag.MAIN):
                has_article = True
            child = self.ends[child]
        return has_article and has_boilerplate

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS:
            tag_flags = _BLOCK_TAG_FLAGS.get(tag, 0)
            in_prose = bool(tag_flags & _HEADING_FLAGS or self._n_open.get("article"))
            flags = tag_flags | (
                _parse_attribute_flags(attributes, in_prose) if attributes else 0
            )
            if tag in _BLOCK_TAG_FLAGS and tag_flags != _INVISIBLE:
                end_tags = _IMPLIED_END_TAGS.get(tag, ())
                unclosed_tag = "label" if tag_flags & _NON_LABEL_FLAGS else "p"
                while (
                    self._n_open.get("p")
                    or self._n_open.get(unclosed_tag)
                    or self._open[-1][0] in end_tags
                ):
                    self._close()
                self._open_node(tag, flags, attributes)
            elif flags & _INVISIBLE or (self._hidden and self._n_open.get(tag)):
                self._push(tag, self._open[-1][1], hidden=True)
                self._gaps.append(len(self._open))
            elif (
                flags & _HIDDEN_OR_BOILERPLATE_FLAGS and not self._in_running_text()
            ) or self._n_open.get(tag):
                self._open_node(tag, flags, attributes)
            if attributes.endswith("/") and flags & _INVISIBLE:
                self._close()

    def _in_running_text(self) -> bool:
        """Return whether an element starting here is part of a sentence, regardless of its class or id."""
        return bool(self.marks[self._open[-1][1]] & _PROSE_FLAGS) or any(
            map(str.strip, self._pieces[-3:])
        )

    def _push(self, tag: str, node: int, hidden: bool) -> None:
        self._open.append((tag, node))
        self._n_open[tag] = self._n_open.get(tag, 0) + 1
        self._hidden += hidden

    def _open_node(self, tag: str, flags: int, attributes: str) -> None:
        if self._pieces:
            self._flush(closing=False)
        self._push(
            tag, self._add(self._open[-1][1], flags), hidden=bool(flags & _INVISIBLE)
        )
        if flags & _HIDDEN_OR_BOILERPLATE_FLAGS and _LAYOUT_NAME.search(attributes):
            self._maybe_layouts.add(self._open[-1][1])

    def _end_tag(self, tag: str) -> None:
        if self._n_open.get(tag):
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAG_FLAGS or tag == "br":
            self._pieces.append(" ")
