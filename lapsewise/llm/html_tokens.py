"""Tokenize an HTML page into a flat sequence of tags and text runs, each with the feature used to weight it.

Pages are rarely well formed, so no DOM tree is built: a single pass tracks the open elements on a stack.
"""

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

# HTML elements that end a text block, void elements, and elements whose content is not rendered as text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table td th tr "
    "ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe|select"
# Tags, and keywords in class, id and role values, that suggest boilerplate around the main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav svg".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo related share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Attributes on these elements describe the whole page or article, as in <body class="left-sidebar">.
PAGE_CONTAINER_TAGS = frozenset("html body main article".split())

_MARKUP_RE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unshown>{NON_RENDERED_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=unshown)\s*>|\Z)|<[!?][^>]*>?"
    r"""|<(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
# Matches each word in an identifier such as cookie-banner, cookieBanner or AD_2.
_NAME_PART_RE = re.compile(
    r"[A-Z]?[a-z]+(?:\d+[a-z][a-z\d]*)?|[A-Z]+(?![a-z])|\d[a-z\d]*"
)
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Numbers this long are not valid code points, and Python raises an error when parsing very long integers.
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class Token(NamedTuple):
    """A tag (`text` is None) or the decoded text between two tags. `marked` is the token's content label."""

    feature: str
    text: str | None
    ends_block: bool
    marked: bool

    @property
    def size(self) -> int:
        """Return the multiplier for the token's weight: 1 for a tag, or the word count for text."""
        return 1 if self.text is None else len(self.text.split())


class _OpenElement(NamedTuple):
    name: str = ""
    block: str = "body"
    link: bool = False
    furniture: frozenset[str] = frozenset()
    marked: bool = False


def tokenize_html(page: str, content_tags: Collection[str] = ()) -> Iterator[Token]:
    """Yield the page's tokens in order, setting `marked` on those inside any of the `content_tags`.

    The markup of a boilerplate element is collapsed into a single tag token.
    """
    stack = [_OpenElement()]
    open_counts = Counter()
    position = 0

    def close_element(name: str) -> None:
        remaining = open_counts[name] - 1
        while open_counts[name] > remaining >= 0:
            open_counts[stack.pop().name] -= 1

    for match in _MARKUP_RE.finditer(page):
        if match.start() > position:
            yield _make_text_token(page[position : match.start()], stack[-1])
        position = match.end()
        if not (name := (match["name"] or "").lower()):
            continue
        is_block = name in BLOCK_TAGS
        if match["closing"] or name == stack[-1].block == "li" or name == "a":
            close_element(name)
        elif is_block and name != "br" and stack[-1].block == "p":
            close_element("p")
        parent = stack[-1]
        boilerplate = (
            frozenset()
            if match["closing"]
            else _get_boilerplate_signals(
                name, match["attributes"], open_counts["article"] > 0
            )
        )
        if not parent.furniture:
            kind = "furniture" if boilerplate else name if is_block else "inline"
            yield Token(f"tag {kind}", None, is_block, parent.marked)
        if (
            not match["closing"]
            and name not in VOID_TAGS
            and (is_block or not match["attributes"].endswith("/"))
        ):
            open_counts[name] += 1
            # Some sites wrap the whole page in a single form.
            resets_boilerplate = (
                name == "main" or name == "article" and parent.furniture == {"form"}
            )
            stack.append(
                _OpenElement(
                    name,
                    name if is_block else parent.block,
                    parent.link or name == "a",
                    (
                        boilerplate
                        if resets_boilerplate
                        else boilerplate | parent.furniture
                    ),
                    parent.marked or name in content_tags,
                )
            )
    if position < len(page):
        yield _make_text_token(page[position:], stack[-1])


def _make_text_token(text: str, parent: _OpenElement) -> Token:
    kind = "furniture" if parent.furniture else "link" if parent.link else parent.block
    decoded = (
        html.unescape(_OVERSIZED_CHAR_REF_RE.sub("�", text)) if "&" in text else text
    )
    return Token(f"word {kind}", decoded, False, parent.marked and not parent.furniture)


def _get_boilerplate_signals(
    name: str, attributes: str, in_article: bool
) -> frozenset[str]:
    """Return the signals that an element is boilerplate, or an empty set if it may be content."""
    signals = {name} & BOILERPLATE_TAGS
    for attribute, *value_groups in (
        _ATTRIBUTE_RE.findall(attributes) if name not in PAGE_CONTAINER_TAGS else ()
    ):
        attribute = attribute.lower()
        value = "".join(value_groups)
        if (
            attribute == "hidden"
            or attribute == "style"
            and _DISPLAY_NONE_RE.search(value)
        ):
            signals.add("hidden")
        elif attribute in ("class", "id", "role"):
            for identifier in value.split():
                parts = [part.lower() for part in _NAME_PART_RE.findall(identifier)]
                if parts and parts[0] not in ("has", "no", "with"):
                    signals |= BOILERPLATE_KEYWORDS.intersection(parts)
    # A header inside an article contains its title, so it is not boilerplate.
    return frozenset(signals - {"header"} if in_article else signals)
