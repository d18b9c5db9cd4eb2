"""Lenient HTML parser that builds a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape

# Bit flags derived from an element's tag and attributes.
ARTICLE, MAIN, FURNITURE, LANDMARK, HIDDEN = (1 << n for n in range(5))
PARAGRAPH, HEADING, TITLE, ITEM, ROW = (1 << n for n in range(5, 10))


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


_VOID = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE = _name_set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span"
    " strike strong sub sup time tt u var"
)
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_TAG_FLAGS = {
    **dict.fromkeys(_name_set("p pre blockquote"), PARAGRAPH),
    **dict.fromkeys(_HEADINGS, PARAGRAPH | HEADING),
    **dict.fromkeys(_name_set("li dt dd"), ITEM),
    **dict.fromkeys(
        _name_set("nav aside header footer menu dialog"), FURNITURE | LANDMARK
    ),
    **dict.fromkeys(
        _name_set("button select label svg template object video audio canvas"), HIDDEN
    ),
    "h1": PARAGRAPH | HEADING | TITLE,
    "tr": ROW,
    "form": FURNITURE,
    "article": ARTICLE,
    "main": MAIN,
}
# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    **dict.fromkeys(("dt", "dd"), _name_set("dt dd")),
    **dict.fromkeys(("td", "th"), _name_set("td th")),
    "tr": _name_set("td th tr"),
    "option": _name_set("option"),
}

# Keywords in class names, ids and roles that indicate boilerplate or article content.
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert adverts advertisement advertising banner promo sponsor sponsored"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar search"
    " header masthead footer foot contentinfo copyright legal disclaimer"
    " sidebar side aside rail complementary widget related recommended trending share social tags"
    " notice cookie cookies consent gdpr alert popup modal dialog newsletter subscribe signup login"
    " comment comments reply replies responses discussion disqus feedback"
)
_ARTICLE_WORDS = _name_set("article post entry story")
_MAIN_WORDS = _name_set("main content")

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-menu" describe an element's context, not its role.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
# Cap the digit count: no code point is this long, and Python rejects very long integer strings.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Trees:
    """DOM trees of multiple pages, stored as flat lists in document order (parents first).

    A leaf's ``texts`` entry has character references decoded and whitespace collapsed, and
    ``link_chars`` counts its characters inside links. Element nodes have empty text.
    """

    def __init__(self) -> None:
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.marks: list[int] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []

    def add_page(self, html: str) -> None:
        """Parse and add a page. Unmatched end tags are ignored, and missing ones are inferred."""
        parser = _PageParser(self)
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        parser.add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                parser.end(tag.lower())
            elif tag:
                parser.start(tag.lower(), attributes)
            if text:
                parser.add_text(text)
        parser.finish_text()

    def add_node(
        self,
        parent: int,
        depth: int,
        flags: int = 0,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        self.parents.append(parent)
        self.depths.append(depth)
        self.marks.append(flags)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


class _PageParser:
    """Single-page parser that tracks the stack of open elements and buffers pending text."""

    def __init__(self, trees: Trees) -> None:
        self.trees = trees
        self.open = [("", trees.add_node(-1, 0))]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.link_depth = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
        self.pieces.append(text)
        if self.link_depth:
            self.link_chars += len(text.strip())

    def finish_text(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.link_chars, len(text))
                self.trees.add_node(
                    self.open[-1][1], len(self.open), 0, text, link_chars
                )
            self.pieces, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.pieces.append(" ")
            return
        if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            return
        flags = (
            _attribute_flags(attributes)
            if _RELEVANT_ATTRIBUTE.search(attributes)
            else 0
        )
        if tag in _HEADINGS or self.open_tags["pre"]:
            # Here, names like "discussion" or "comment" are section anchors or syntax highlighting.
            flags &= HIDDEN
        if tag in _INLINE:
            if tag == "a" and "href" in attributes.lower():
                self.link_depth = len(self.open)
            flags &= FURNITURE | HIDDEN
            if not flags and not self.open_tags[tag]:
                return
        else:
            while self.open[-1][0] == "p" or self.open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
        self.finish_text()
        flags |= _TAG_FLAGS.get(tag, 0)
        self.open.append(
            (tag, self.trees.add_node(self.open[-1][1], len(self.open), flags))
        )
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if self.open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag not in _INLINE:
            self.pieces.append(" ")

    def _close(self) -> str:
        self.finish_text()
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        return tag


@lru_cache(maxsize=1024)
def _attribute_flags(attributes: str) -> int:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return HIDDEN
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))}
    rules = (
        (FURNITURE, _BOILERPLATE_WORDS),
        (ARTICLE, _ARTICLE_WORDS),
        (MAIN, _MAIN_WORDS),
    )
    return next((flag for flag, keywords in rules if words & keywords), 0)
