"""Extract the heading and hourly cards from a forecast page's HTML.

Spark has no lenient HTML parser, so this step runs in Python, once per page. It returns the text
as displayed; all further parsing is done with column expressions.
"""

import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The tag name and required CSS classes of each element to extract, by role.
_ROLE_SELECTORS = {
    "heading": ("h1", {"header-loc"}),
    "card": ("div", {"accordion-item", "hour"}),
    "date": ("h2", {"date"}),
    "div": ("div", set()),
    "temperature_text": ("div", {"temp", "metric"}),
    "feel_like_text": ("div", {"real-feel__text"}),
    "description_text": ("div", {"phrase"}),
    "precipitation_text": ("div", {"precip"}),
    "paragraph": ("p", set()),
    "value": ("span", {"value"}),
}
# The lowercase label that identifies the paragraph containing each reading.
_LABELS = {
    "wind_text": "wind",
    "humidity_text": "humidity",
    "uv_text": "max uv index",
    "cloud_text": "cloud cover",
    "rain_text": "rain",
}
FIELD_TEXTS = (
    "hour_text",
    *(role for role in _ROLE_SELECTORS if role.endswith("_text")),
)
LABELLED_TEXTS = tuple(_LABELS)
CARD_TEXTS = FIELD_TEXTS + LABELLED_TEXTS

# From the HTML standard: void elements, and block elements, which close an open paragraph.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr li main menu nav ol p pre section summary table
    ul""".split()
)
_CONTAINER_TAGS = _BLOCK_TAGS | {"button", "caption", "td", "th", "tr"}

# Matches a comment, raw text element, tag or declaration. The last group captures only tags.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?i:(script|style|title|textarea|iframe|xmp|noembed|noframes)(?=[\s/>])
                 .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
           | (/?[a-zA-Z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+>?)
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"(/?)([^\s/>]+)(.*)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

_Tag = tuple[str, bool, tuple[str, ...]]
_NO_TAG = ("", False, ())
_TEMPLATE = ("template", False, ())
_CARDS_TYPE = pa.list_(pa.struct([(name, pa.string()) for name in CARD_TEXTS]))
# Keep batches small: cards use far more memory as Python objects than in Arrow.
_PAGE_BATCH_SIZE = 64


def scan_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pages in small batches, replacing the `html` column with `heading` and `cards`."""
    # Cache both levels: pages from one site repeat the same tags, and pages may be duplicated.
    scan = lru_cache(maxsize=16)(
        partial(scan_page, read_tag=lru_cache(maxsize=1024)(_parse_tag))
    )
    for batch in _slice_batches(batches):
        pages = [scan(html.as_py()) for html in batch["html"]]
        yield (
            batch.drop_columns("html")
            .append_column(
                "heading", pa.array([heading for heading, _ in pages], pa.string())
            )
            .append_column(
                "cards", pa.array([cards for _, cards in pages], _CARDS_TYPE)
            )
        )


def scan_page(
    html: str, read_tag: Callable | None = None
) -> tuple[str | None, list[dict]]:
    """Return the page heading and the text fields of each card, in document order."""
    tokens = _MARKUP.split(html)
    texts = [unescape(text) if "&" in text else text for text in tokens[::3]]
    tags = list(map(read_tag or _parse_tag, tokens[2::3]))
    if _TEMPLATE in tags:
        _strip_templates(tags, texts)
    elements = _find_elements(tags)
    heading, cards = None, []
    for index, (roles, start, end) in enumerate(elements):
        if "card" in roles:
            cards.append(_parse_card(elements, index, texts))
        elif heading is None and "heading" in roles:
            heading = _get_element_text(texts, start, end)
    return heading, cards


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGE_BATCH_SIZE):
            yield batch.slice(start, _PAGE_BATCH_SIZE)


def _strip_templates(tags: list[_Tag], texts: list[str]) -> None:
    """Clear the contents of `template` elements in place, since they are not rendered."""
    depth = 0
    for pos, (name, is_end, _) in enumerate(tags):
        if name == "template":
            depth = max(depth + (-1 if is_end else 1), 0)
        if depth:
            tags[pos], texts[pos + 1] = _NO_TAG, ""


def _find_elements(tags: list[_Tag]) -> list[list]:
    """Return `[roles, start, end]` for each selected element, which spans `texts[start:end]`."""
    matches, page_end = [], len(tags) + 1
    # Stack of open elements, innermost last, with a sentinel root that no tag can match.
    open_tags, open_elements = ["#root"], [None]

    def close_elements(depth: int, pos: int) -> None:
        for element in open_elements[depth:]:
            element[2] = pos
        del open_tags[depth:], open_elements[depth:]

    for pos, (name, is_end, roles) in enumerate(tags, 1):
        if is_end and name == open_tags[-1]:
            open_tags.pop()
            open_elements.pop()[2] = pos
        elif is_end and name in open_tags:
            depth = len(open_tags) - 1 - open_tags[::-1].index(name)
            # An inline end tag cannot close an element outside the current block.
            if name in _CONTAINER_TAGS or _CONTAINER_TAGS.isdisjoint(open_tags[depth:]):
                close_elements(depth, pos)
        elif name and not is_end:
            if name in _BLOCK_TAGS and "p" in open_tags:
                close_elements(open_tags.index("p"), pos)
            if name == "h1" == open_tags[-1]:
                close_elements(-1, pos)
            if name not in _VOID_TAGS:
                open_tags.append(name)
                open_elements.append([roles, pos, page_end])
                if roles:
                    matches.append(open_elements[-1])
    return matches


def _parse_tag(tag: str | None) -> _Tag:
    """Parse a tag into `(name, is_end, roles)`. Comments and truncated tags return `_NO_TAG`.

    Any heading end tag closes any open heading, so all headings are normalized to `h1`.
    """
    match = _TAG.fullmatch(tag or "")
    if not match:
        return _NO_TAG
    name = match[2].lower()
    attributes = _ATTRIBUTE.findall(match[3])
    class_values = (
        "".join(value) for key, *value in attributes if key.lower() == "class"
    )
    classes = set(unescape(next(class_values, "")).split())
    roles = (
        role
        for role, (tag_name, required) in _ROLE_SELECTORS.items()
        if tag_name == name and required <= classes
    )
    return "h1" if name in _HEADING_TAGS else name, bool(match[1]), tuple(roles)


def _parse_card(
    elements: list[list], card_index: int, texts: list[str]
) -> dict[str, str]:
    card, labelled_fields = {}, ()
    card_end = elements[card_index][2]
    date_end = 0
    paragraph_end = 0
    for index in range(card_index + 1, len(elements)):
        roles, start, end = elements[index]
        if start >= card_end:
            break
        for role in roles:
            if role == "div":
                if start < date_end and "hour_text" not in card:
                    card["hour_text"] = _get_element_text(texts, start, end)
            elif role == "paragraph":
                paragraph, paragraph_end = (
                    _get_element_text(texts, start, end).lower(),
                    end,
                )
                labelled_fields = [
                    name for name, label in _LABELS.items() if label in paragraph
                ]
            elif role == "value":
                for name in labelled_fields if start < paragraph_end else ():
                    if name not in card:
                        card[name] = _get_element_text(texts, start, end)
                    elif name == "rain_text":
                        card[name] += " " + _get_element_text(texts, start, end)
            elif role == "date":
                date_end = max(date_end, end)
            elif role in FIELD_TEXTS and role not in card:
                card[role] = _get_element_text(texts, start, end)
    return card


def _get_element_text(texts: list[str], start: int, end: int) -> str:
    """Return an element's text with whitespace collapsed and trimmed."""
    return " ".join("".join(texts[start:end]).split())
