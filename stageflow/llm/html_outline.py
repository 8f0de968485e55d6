"""A lenient, linear-time HTML parser that splits a page into block-level elements and text blocks."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape

from xxhash import xxh64_intdigest

# HTML tags grouped by how the parser handles them. All other tags are inline, and their text stays in the current block.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt fieldset figcaption figure hgroup "
    "li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and keywords in a class, id or ARIA role, that mark an element as boilerplate.
BOILERPLATE_TAGS = CONTROL_TAGS | {"aside", "dialog", "footer", "form", "menu", "nav"}
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe".split()
)
# Keywords that mark an article. An article's header contains the headline, so it is not boilerplate.
ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
# Modifier classes such as "has-comments" describe an element without identifying its role.
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>])[^>]*>?(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

ROOT = 0


def hash_token(text: str, seed: int) -> int:
    """Return a 63-bit hash. The seed distinguishes identical tags or text at different paths."""
    return xxh64_intdigest(text.encode(), seed) >> 1


@dataclass(slots=True)
class Element:
    """An HTML element. ``token`` hashes its path from the root, using each tag and its class- or id-derived ``name``."""

    token: int
    parent: int
    tag: str
    name: str = ""
    is_furniture: bool = False
    in_article: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. ``linked`` is the number of characters inside links."""

    token: int
    element: int
    text: str
    linked: int


class Outline:
    """A parsed page: its ``title``, ``elements`` and text ``blocks``. ``sequence`` lists the last two in document order."""

    def __init__(self, html: str, host: str):
        self.title = ""
        self.elements = [Element(hash_token(host, 0), ROOT, "body")]
        self.blocks: list[Block] = []
        self.sequence: list[Element | Block] = [self.elements[ROOT]]
        self._open = [("", ROOT)]
        self._open_tags = Counter()
        self._chunks, self._linked, offset = [], 0, 0
        for match in MARKUP_PATTERN.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            if match["closes"]:
                self._close(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
            elif match["raw"] and match["raw"].lower() == "title":
                self.title = self.title or " ".join(
                    _decode_entities(match["content"]).split()
                )
        self._add_text(html[offset:])
        self._end_block()
        self._settle_furniture()

    def layout(self) -> int:
        """Hash the distinct top-level container tokens, descending while a level has exactly one non-boilerplate container."""
        children = defaultdict(list)
        for idx, element in enumerate(self.elements[1:], start=1):
            if element.tag in CONTAINER_TAGS or element.tag in ("table", "tbody", "tr"):
                children[element.parent].append(idx)
        tokens = {self.elements[ROOT].token}
        wrappers = [ROOT]
        while len(wrappers) == 1:
            child_indices = children[wrappers[0]]
            tokens.update(self.elements[idx].token for idx in child_indices)
            wrappers = [
                idx for idx in child_indices if not self.elements[idx].is_furniture
            ]
        return hash_token(str(sorted(tokens)), 0)

    def _add_text(self, raw: str) -> None:
        self._chunks.append(text := _decode_entities(raw))
        if self._open_tags["a"]:
            self._linked += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._chunks and (text := " ".join("".join(self._chunks).split())):
            element_idx = self._open[-1][1]
            block = Block(
                hash_token(text, self.elements[element_idx].token),
                element_idx,
                text,
                min(self._linked, len(text)),
            )
            self.blocks.append(block)
            self.sequence.append(block)
        self._chunks, self._linked = [], 0

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            self._chunks.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in CONTROL_TAGS and attribute_text.endswith("/") or tag in VOID_TAGS:
            pass
        elif tag in CONTAINER_TAGS or tag in TEXT_BLOCK_TAGS:
            while (
                current_tag := self.elements[self._open[-1][1]].tag
            ) == "p" or tag in CLOSED_BY.get(current_tag, ()):
                self._close(current_tag)
            self._push(tag, self._add_element(tag, _parse_attributes(attribute_text)))
        elif (
            tag in CONTROL_TAGS
            or _may_be_hidden(attribute_text)
            and _is_hidden(_parse_attributes(attribute_text))
        ):
            self._push(tag, self._add_element(tag, {"hidden": ""}))
        else:
            self._push(tag, self._open[-1][1])

    def _push(self, tag: str, element_idx: int) -> None:
        self._open.append((tag, element_idx))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag and any unclosed descendants. Unmatched end tags are ignored."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_block()
            self._open_tags[self._open.pop()[0]] -= 1

    def _add_element(self, tag: str, attributes: dict[str, str]) -> int:
        self._end_block()
        parent = self.elements[self._open[-1][1]]
        # Ignore a heading's id: it is an anchor generated from the heading text and does not indicate its role.
        label_attributes = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        labels = [
            label
            for name in label_attributes
            for label in attributes.get(name, "").split()
        ]
        label_text = " ".join(
            label for label in labels if not label.startswith(MODIFIER_PREFIXES)
        )
        words = {tag, *map(str.lower, NAME_WORD_PATTERN.findall(label_text))}
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or not words.isdisjoint(BOILERPLATE_WORDS)
            or _is_hidden(attributes)
        )
        in_article = (
            parent.in_article or tag == "main" or not words.isdisjoint(ARTICLE_WORDS)
        )
        is_boilerplate |= "header" in words and not in_article
        name = "".join(NAME_WORD_PATTERN.findall(labels[0])) if labels else ""
        token = hash_token(f"<{tag}\n{name}", parent.token)
        element = Element(
            token, self._open[-1][1], tag, name, is_boilerplate, in_article
        )
        self.elements.append(element)
        self.sequence.append(element)
        return len(self.elements) - 1

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting wrappers that hold a landmark and most of the text."""
        first_article = next(
            (element for element in self.elements if element.tag == "article"), None
        )
        has_landmark = [
            element.tag in ("h1", "main") or element is first_article
            for element in self.elements
        ]
        prose_chars = Counter()
        for block in self.blocks:
            prose_chars[block.element] += len(block.text) - block.linked
        for idx in reversed(range(1, len(self.elements))):
            prose_chars[self.elements[idx].parent] += prose_chars[idx]
            has_landmark[self.elements[idx].parent] |= has_landmark[idx]
        for idx, element in enumerate(self.elements):
            is_wrapper = (
                element.tag != "header"
                and has_landmark[idx]
                and 2 * prose_chars[idx] > prose_chars[ROOT]
            )
            element.is_furniture = (
                self.elements[element.parent].is_furniture
                or element.is_furniture
                and not is_wrapper
            )


def _decode_entities(raw: str) -> str:
    return (
        unescape(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw))
        if "&" in raw
        else raw
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return (
        {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(text)
        }
        if text
        else {}
    )


def _may_be_hidden(attribute_text: str) -> bool:
    return "hidden" in attribute_text or "none" in attribute_text


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
