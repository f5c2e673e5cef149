"""Parse an HTML page into text lines, weighted for main content extraction.

Each block element becomes a line. Opening and closing container tags also emit a blank line, which
preserves structural distance even in minified pages. Elements that the markup identifies as
boilerplate are dropped without leaving a gap, so an advert does not split an article.
"""

import html
import re
from collections import Counter
from itertools import product
from typing import NamedTuple

# Every branch succeeds once its prefix matches, so malformed markup cannot cause backtracking.
_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
         .*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?
      | (?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# HTML elements grouped by their effect on text flow.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
_CONTAINER_TAGS = set(
    "article aside body dialog div footer form header main menu nav section".split()
)
_SUBHEADING_TAGS = set("h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _SUBHEADING_TAGS).union(
    """address blockquote br caption center dd details dl dt fieldset figcaption figure
    h1 hr li ol p pre summary table td th tr ul""".split()
)
# Words in a class, id or role that indicate boilerplate, and prefixes that mark a name as a
# modifier to be ignored, as in "has-sidebar".
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)
_MODIFIER_PREFIXES = ("has-", "is-", "no-", "with-", "without-", "category-", "tag-")
# Position and layout affixes that attach to boilerplate words without a separator, as in "topnav".
_POSITION_PREFIXES = (
    "",
    "bottom",
    "left",
    "main",
    "page",
    "right",
    "side",
    "site",
    "sub",
    "top",
)
_LAYOUT_SUFFIXES = (
    "",
    "area",
    "bar",
    "block",
    "box",
    "links",
    "list",
    "section",
    "slot",
    "wrap",
    "wrapper",
)
_BOILERPLATE_NAMES = set(
    map("".join, product(_POSITION_PREFIXES, _BOILERPLATE_WORDS, _LAYOUT_SUFFIXES))
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_COMMENTS_HEADING_PATTERN = re.compile(
    r"""\d+\ (?:comments?|repl(?:y|ies)|responses?)(?:\ (?:on|to)\ [“"].*)?
      | (?:comments|replies|responses)\ ?\(\d+\)
      | (?:readers?['’]?|user)\ comments
      | leave\ a\ (?:comment|reply)""",
    re.VERBOSE,
)

_MAX_LINK_DENSITY = 2 / 3
# Anything shorter may be just a greeting, or a headline and byline.
_MIN_BODY_CHARS = 200
_IN_MAIN, _IN_ARTICLE = 1, 2


class Line(NamedTuple):
    """A line of page text.

    ``length`` is 0 for blank and link-heavy lines. ``rank`` is 2 in an article and 1 in ``main``.
    """

    text: str
    length: int
    rank: int


class _Element(NamedTuple):
    """An open element on the parser stack.

    ``furniture`` is the tag that marked it as boilerplate, if any. ``place`` is the index of its
    opening token.
    """

    tag: str = ""
    rank: int = 0
    furniture: str = ""
    in_link: bool = False
    place: int = -1


_BLANK_LINE = Line("", 0, 0)


def extract_page_lines(page: str) -> list[Line]:
    """Return the page's lines in order, with character references decoded and whitespace collapsed.

    Names such as "content-sidebar-wrap" can be mistaken for boilerplate. If no body text remains,
    the page is parsed again, ignoring class, id and role names on the elements that enclose the
    first article headline.
    """
    tokens = [*_TOKEN_PATTERN.findall(page), ("", "", "br", "", "")]
    lines, wrapper_indices = _read(tokens, set())
    if wrapper_indices and sum(line.length for line in lines) < _MIN_BODY_CHARS:
        if not any(line.rank == _IN_ARTICLE for line in lines):
            lines, _ = _read(tokens, wrapper_indices)
    return lines


def _read(tokens: list[tuple], exempt_indices: set[int]) -> tuple[list[Line], set[int]]:
    """Parse tokens into lines, skipping name checks for the elements at ``exempt_indices``.

    Also return the token indices of the elements that enclose the first article headline dropped
    as boilerplate.
    """
    lines = []
    parts = []
    link_chars = 0
    prose_chars = 0
    wrapper_indices = set()
    stack, open_tags = [_Element()], Counter()

    def close_element(tag: str) -> None:
        remaining = open_tags[tag] - 1
        while open_tags[tag] > remaining >= 0:
            open_tags[stack.pop().tag] -= 1

    for index, (_, closing_slash, tag, attributes, text) in enumerate(tokens):
        current, tag = stack[-1], tag.lower()
        if text and not current.furniture:
            parts.append(html.unescape(text))
            link_chars += current.in_link and len(parts[-1].strip())
        if tag in _BLOCK_TAGS:
            if line := " ".join("".join(parts).split()):
                is_prose = link_chars <= _MAX_LINK_DENSITY * len(line) or tag == "h1"
                lines.append(Line(line, len(line) * is_prose, current.rank))
                prose_chars += lines[-1].length
            parts, link_chars = [], 0
        if closing_slash:
            close_element(tag)
            if (
                tag in _SUBHEADING_TAGS
                and line
                and prose_chars >= _MIN_BODY_CHARS
                and _starts_comment_section(lines)
            ):
                lines.pop()
                stack[-1] = stack[-1]._replace(furniture=tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
        ):
            if tag in _BLOCK_TAGS:
                close_element(
                    tag
                    if tag == current.tag and tag in ("li", "dd", "dt", "td")
                    else "p"
                )
            stack.append(
                _open_element(
                    stack[-1], tag, attributes, index, index not in exempt_indices
                )
            )
            open_tags[tag] += 1
            if (
                tag == "h1"
                and current.furniture
                and current.rank == _IN_ARTICLE
                and not wrapper_indices
            ):
                wrapper_indices = {element.place for element in stack}
        lines += [_BLANK_LINE] * _blank_lines_for_tag(tag, current, stack[-1])
    return lines, wrapper_indices


def _starts_comment_section(lines: list[Line]) -> bool:
    """Return whether the last line, a heading, starts a comment section.

    A bare "Comments" may be part of the article, so it only counts at the start of a container
    outside the article.
    """
    heading = lines[-1].text.lower().rstrip(":")
    if heading == "comments":
        return lines[-2:-1] == [_BLANK_LINE] and lines[-1].rank < _IN_ARTICLE
    return bool(_COMMENTS_HEADING_PATTERN.fullmatch(heading))


def _blank_lines_for_tag(tag: str, before: _Element, after: _Element) -> int:
    """Return the number of blank lines to emit for a tag. Tags inside an article emit none."""
    if before.rank != after.rank:
        return 2
    is_visible = not (before.furniture or after.furniture)
    return int(tag in _CONTAINER_TAGS and before.rank < _IN_ARTICLE and is_visible)


def _open_element(
    parent: _Element, tag: str, attribute_text: str, index: int, check_names: bool
) -> _Element:
    if (
        not attribute_text
        and tag not in _CONTAINER_TAGS
        and tag not in _BOILERPLATE_TAGS
    ):
        return _Element(tag, *parent[1:])
    attributes = {
        k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    is_main = "main" in (tag, attributes.get("role", "").lower())
    rank = _IN_ARTICLE if tag == "article" else _IN_MAIN * is_main
    # Some sites wrap the whole page in a form, and main content is never boilerplate.
    resets_boilerplate = rank == _IN_MAIN or (
        rank == _IN_ARTICLE and parent.furniture == "form"
    )
    boilerplate_tag = "" if resets_boilerplate else parent.furniture
    if not boilerplate_tag and rank != _IN_MAIN and tag not in ("html", "body"):
        boilerplate_tag = (
            tag if _is_boilerplate(parent, tag, attributes, check_names) else ""
        )
    in_link = parent.in_link or (tag == "a" and "href" in attributes)
    return _Element(tag, max(rank, parent.rank), boilerplate_tag, in_link, index)


def _is_boilerplate(
    parent: _Element, tag: str, attributes: dict[str, str], check_names: bool
) -> bool:
    style = attributes.get("style", "").lower().replace(" ", "")
    if "hidden" in attributes or "display:none" in style:
        return True
    words = _extract_name_words(attributes) if check_names else set()
    markers = (words & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
    # Keep an article's header, which holds its headline. Treat a nested article as a user comment.
    in_article = parent.rank == _IN_ARTICLE
    if in_article or words & _ARTICLE_WORDS:
        markers -= {"header"}
    return bool(markers) or (in_article and tag == "article")


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    kebab_names = ("-".join(_NAME_WORD_PATTERN.findall(name)).lower() for name in names)
    return {
        word
        for name in kebab_names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in name.split("-")
    }
