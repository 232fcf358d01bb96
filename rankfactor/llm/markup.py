"""Tokenize an HTML page into tags and text runs, each labelled with its page zone."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Page zones. FURNITURE is boilerplate identified by the markup itself: menus, ads, comments, etc.
ARTICLE = "article"
MAIN = "main"
UNMARKED = "unmarked"
OUTSIDE = "outside"
FURNITURE = "furniture"
# Boilerplate nested inside the article.
INSET = "inset"
# An article nested in boilerplate. Treated as a teaser or comment unless there is no other content.
_DEEP_BOILERPLATE = "buried"
# The top heading of the main section. It belongs to the article even if it comes just before it.
_HEADLINE = "headline"

# Token kinds for text runs. Tag tokens use the tag name as their kind.
WORDS, LINK_WORDS = "#words", "#link"

# HTML element categories: block-level, void (no end tag), invisible and boilerplate.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = "iframe|noscript|script|style|svg|template|textarea|title"
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)

# Keywords in class, id and role attributes that identify a zone.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog disqus foot footer header masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo related"
    " replies reply share sharing side sidebar signup social sponsor sponsored subscribe teaser"
    " toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article articlebody entry post story".split())
_MAIN_NAMES = frozenset("content main maincontent".split())
# A class marks content only if all its words are listed: "post-body" does, "post-date" does not.
_CONTENT_WORDS = (
    _ARTICLE_NAMES | _MAIN_NAMES | {"blog", "body", "news", "page", "site", "text"}
)
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element itself.
_MODIFIERS = frozenset(
    "and category closed enabled has no open tag with without".split()
)

_MARKUP_RE = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<unseen>{_INVISIBLE_TAGS})(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=unseen)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Character references with thousands of digits exceed Python's integer conversion limit.
_OVERLONG_CHAR_REF_RE = re.compile("&#[0-9]{1000,};?")
_HIDDEN_RE = re.compile(
    r"""(?<![\w-])hidden(?:=|/?\s*$)|display:\s*none|aria-hidden=["']?true"""
)
# Headings that start a comment or teaser section, which extends to the end of the parent element.
_TRAILING_SECTION_RE = re.compile(
    r"(?:[0-9]+|no|reader|user) (?:comments?|replies)|comments \([0-9]+\)"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
# Server-side frameworks wrap a whole page in one form, which starts with this hidden field.
_PAGE_STATE_FIELD = 'name="__VIEWSTATE"'


class Token(NamedTuple):
    """A run of decoded ``text``, or a tag (with empty ``text``)."""

    zone: str
    kind: str
    text: str = ""
    closes: bool = False


def tokenize(html: str) -> list[Token]:
    """Tokenize a page. Malformed HTML is tolerated: an end tag also closes any open descendants.

    If the markup identifies an article, or failing that a main section, the rest is ``OUTSIDE``.
    An article with fewer words than the main section may be a teaser, so both keep their zones.
    """
    tokens: list[Token] = []
    stack, open_tags, position = [("", UNMARKED)], Counter(), 0
    page_form_start = html.rfind("<form", 0, max(0, html.find(_PAGE_STATE_FIELD)))

    def add_text(end: int) -> None:
        if end > position:
            tag, zone = stack[-1]
            if tag in _SUBHEADINGS and _TRAILING_SECTION_RE.fullmatch(
                html[position:end].strip()
            ):
                zone = INSET if zone in (ARTICLE, INSET) else FURNITURE
                stack[-2:] = [(name, zone) for name, _ in stack[-2:]]
            kind = LINK_WORDS if open_tags["a"] else WORDS
            tokens.append(Token(stack[-1][1], kind, _unescape_html(html[position:end])))

    def close_tag(name: str) -> None:
        closed_tag, zone = None, stack[-1][1]
        while open_tags[name] and closed_tag != name:
            closed_tag, zone = stack.pop()
            open_tags[closed_tag] -= 1
        tokens.append(Token(zone, name, closes=True))

    for match in _MARKUP_RE.finditer(html):
        add_text(match.start())
        position = match.end()
        name = (match["name"] or "").lower()
        if match["end"]:
            close_tag(name)
        elif name in _VOID_TAGS:
            tokens.append(Token(stack[-1][1], name))
        elif name and match.start() != page_form_start:
            if open_tags["p"] and name in BLOCK_TAGS:
                close_tag("p")
            if name == stack[-1][0] and name in ("a", "dd", "dt", "li", "td", "th"):
                close_tag(name)
            zone = _classify_zone(name, match["attributes"].lower(), stack[-1][1])
            stack.append((name, zone))
            open_tags[name] += 1
            tokens.append(Token(zone, name))
    add_text(len(html))

    zones_with_text = {token.zone for token in tokens if token.text.strip()}
    article_is_primary = ARTICLE in zones_with_text and (
        MAIN not in zones_with_text
        or _count_zone_words(tokens, ARTICLE) >= _count_zone_words(tokens, MAIN)
    )
    zone_mapping = {
        _DEEP_BOILERPLATE: (
            FURNITURE if zones_with_text & {ARTICLE, MAIN, UNMARKED} else ARTICLE
        ),
        _HEADLINE: ARTICLE if article_is_primary else MAIN,
    }
    if zones_with_text & {ARTICLE, MAIN, _HEADLINE}:
        zone_mapping |= {
            UNMARKED: OUTSIDE,
            MAIN: OUTSIDE if article_is_primary else MAIN,
        }
    return [Token(zone_mapping.get(zone, zone), *rest) for zone, *rest in tokens]


def _count_zone_words(tokens: list[Token], zone: str) -> int:
    return sum(
        len(token.text.split()) for token in tokens if token[:2] == (zone, WORDS)
    )


def _unescape_html(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text) if "&#" in text else text)


def _classify_zone(tag: str, attributes: str, parent_zone: str) -> str:
    if tag in ("html", "body"):
        return parent_zone
    if tag == "main":
        return ARTICLE if parent_zone == ARTICLE else MAIN
    if parent_zone == INSET or parent_zone == FURNITURE and tag != "article":
        return parent_zone
    names = _extract_element_names(attributes) if attributes else set()
    boilerplate_markers = names & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
    if parent_zone in (ARTICLE, _DEEP_BOILERPLATE):
        boilerplate_markers -= {"header"}
    if boilerplate_markers or attributes and _HIDDEN_RE.search(attributes):
        return INSET if parent_zone == ARTICLE else FURNITURE
    if parent_zone in (FURNITURE, _DEEP_BOILERPLATE):
        return _DEEP_BOILERPLATE
    if (
        tag == "article"
        or parent_zone == ARTICLE
        or tag in BLOCK_TAGS
        and names & _ARTICLE_NAMES
    ):
        return ARTICLE
    if tag == "h1" and parent_zone == MAIN:
        return _HEADLINE
    return MAIN if tag in BLOCK_TAGS and names & _MAIN_NAMES else parent_zone


def _extract_element_names(attributes: str) -> set[str]:
    """Extract zone keywords from an element's class, id, role and itemprop attributes."""
    names: set[str] = set()
    for name in " ".join(_NAME_ATTRIBUTE_RE.findall(attributes)).split():
        words = set(re.findall("[a-z]+", name))
        if not words & _MODIFIERS:
            names |= words if words <= _CONTENT_WORDS else words & _BOILERPLATE_NAMES
    return names
