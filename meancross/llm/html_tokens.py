"""Tokenize HTML into a well-nested stream of block tags and text blocks, tolerating malformed markup."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

MAX_DEPTH = 100
# Elements whose content is never rendered as text.
HIDDEN_TAGS = frozenset(
    "script style title noscript template textarea select iframe svg object".split()
)
# Elements that neither end a text block nor affect page structure.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Void elements, plus elements that are implicit in every page.
NON_STRUCTURAL_TAGS = frozenset(
    "area base br col embed hr input link meta param source track html head body".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Tags, and words in class, id or role attributes, that indicate boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright foot footer header hidden masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)

MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
END_TAGS = {
    name: re.compile(rf"</{name}\s*>|\Z", re.IGNORECASE) for name in HIDDEN_TAGS
}


class Block(NamedTuple):
    """Decoded, whitespace-normalized text between block tags, with the number of characters inside links."""

    text: str
    linked: int


# A token is a start tag's label, None for the end of the innermost open element, or a block of text.
Token = str | None | Block


def tokens(page: str) -> Iterator[Token]:
    """Tokenize a page, inserting missing end tags, dropping unmatched ones and flattening nesting past `MAX_DEPTH`."""
    open_tags: list[str] = []
    for name, attributes, block in _tags_and_blocks(page):
        if block.text:
            yield block
        if attributes is None:
            while name in open_tags:
                yield None
                if open_tags.pop() == name:
                    break
            continue
        while open_tags and (
            open_tags[-1] == "p" or open_tags[-1] in IMPLIED_END_TAGS.get(name, ())
        ):
            open_tags.pop()
            yield None
        if len(open_tags) < MAX_DEPTH:
            open_tags.append(name)
            yield _label(name, attributes) if attributes else name
    yield from (None for _ in open_tags)


def is_boilerplate_label(label: str) -> bool:
    """Return whether a start tag's label marks its element as boilerplate."""
    tag, *words = label.split(" ")
    return tag[0].isalpha() and (
        tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)
    )


def _tags_and_blocks(page: str) -> Iterator[tuple[str, str | None, Block]]:
    """Yield each block tag's name, attributes (None for an end tag) and preceding text, then the trailing text."""
    parts = []
    link_chars = 0
    in_link = False
    position = 0
    while match := MARKUP.search(page, position):
        if match.start() > position:
            parts.append(_decode_entities(page[position : match.start()]))
            link_chars += in_link * len(parts[-1].strip())
        (is_end_tag, name, attributes), position = match.groups(), match.end()
        name = name and name.lower()
        if name == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif name in HIDDEN_TAGS:
            if not is_end_tag and not attributes.endswith("/"):
                position = END_TAGS[name].search(page, position).end()
        elif name in NON_STRUCTURAL_TAGS:
            parts.append(" ")
        elif name and name not in INLINE_TAGS:
            yield name, None if is_end_tag else attributes, Block(
                " ".join("".join(parts).split()), link_chars
            )
            parts = []
            link_chars = 0
            in_link = in_link and not is_end_tag
    yield "", None, Block(
        " ".join("".join([*parts, _decode_entities(page[position:])]).split()),
        link_chars,
    )


def _decode_entities(text: str) -> str:
    # A numeric reference with thousands of digits is not a valid code point and exceeds Python's int conversion limit.
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _label(name: str, attributes: str) -> str:
    """Build a label from the tag name and its class, id and role words. Numbers vary across pages and are omitted."""
    words = []
    for key, *value_groups in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        if key in ("class", "id", "role"):
            words += NAME_WORD.findall(value)
        elif (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            words.append("hidden")
    return " ".join([name, *words]).lower()
