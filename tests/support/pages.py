"""Pure Python reference for converting pages to landing lines, using an `html.parser` DOM tree."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import timedelta
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser

from skyledger.schemas import LINE_FIELDS
from tests.support.tables import read_input_rows


@dataclass
class Node:
    tag: str
    classes: set = field(default_factory=set)
    children: list = field(default_factory=list)

    def select(self, tag, *classes):
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag and child.classes >= set(classes):
                    yield child
                yield from child.select(tag, *classes)

    def raw(self):
        return "".join(
            child if isinstance(child, str) else child.raw() for child in self.children
        )

    def text(self):
        return re.sub(r"\s+", " ", self.raw()).strip()


class HtmlTreeParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "title")

    def __init__(self, html):
        super().__init__()
        self.path = [Node("document")]
        self.root = self.path[0]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "div"):
            self.handle_endtag("p")
        node = Node(tag, set((dict(attrs).get("class") or "").split()))
        self.path[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_page(html):
    root = HtmlTreeParser(html).root
    cards = [
        _extract_card_texts(card)
        for card in root.select("div", "accordion-item", "hour")
    ]
    return _first_text(root.select("h1", "header-loc")), cards


@cache
def good_pages(data_dir):
    pages = {}
    for page in read_input_rows(data_dir, "fetched_pages"):
        if page["http_status"] == 200 and page["html"] is not None:
            heading, cards = parse_page(page.pop("html"))
            page["heading"] = heading
            card_rows = [
                page | card | {"card_no": index} for index, card in enumerate(cards, 1)
            ]
            pages[page["fetch_id"]] = page | {"cards": card_rows}
    return [pages[fetch_id] for fetch_id in sorted(pages)]


def cards(data_dir):
    return [card for page in good_pages(data_dir) for card in page["cards"]]


def crawls(data_dir):
    """Return the latest successfully fetched page per day for each crawl of an enabled link."""
    enabled_ids = {
        link["id"] for link in read_input_rows(data_dir, "data_link") if link["flag"]
    }
    requests = read_input_rows(data_dir, "fetched_pages")
    crawl_pages = {
        (request["link_id"], request["fetched_at"]): {} for request in requests
    }
    for page in good_pages(data_dir):
        crawl_pages[page["link_id"], page["fetched_at"]][page["page_day"]] = page
    return {
        key: pages
        for key, pages in sorted(crawl_pages.items())
        if key[0] in enabled_ids
    }


def reference_horizon(data_dir):
    rows = []
    for (_, fetched_at), pages in crawls(data_dir).items():
        crawl_cards = (
            pages[1]["cards"] + pages.get(2, {"cards": []})["cards"]
            if 1 in pages
            else []
        )
        for position, card in enumerate(crawl_cards[:24], 1):
            day = fetched_at.date() + timedelta(card["page_day"] - 1)
            metadata = {
                "position": position,
                "heading": pages[1]["heading"],
                "date_forecast": day,
            }
            rows.append(card | metadata)
    return rows


def readings(card):
    def parse_field(name, convert, default):
        text = card[f"{name}_text"]
        return default if text is None else convert(text)

    def extract_digits(text):
        return "".join(filter(str.isdecimal, text)) or None

    direction, speed, *_ = (card["wind_text"] or "").split() + [None, None]
    fields = {
        "time_forecast": parse_field("hour", _parse_hour, ""),
        "temperature": parse_field("temperature", extract_digits, ""),
        "feel_like": parse_field("feel_like", extract_digits, ""),
        "description": parse_field("description", str, ""),
        "wind_direction": direction,
        "wind_speed": speed,
        "humidity": parse_field("humidity", extract_digits, "0"),
        "uv_index": parse_field("uv", extract_digits, "0"),
        "cloud_cover": parse_field("cloud", extract_digits, "0"),
        "precipitation": parse_field("precipitation", extract_digits, "0"),
        "accumulation": parse_field("rain", millimetres, "0"),
    }
    required_fields = {
        "hour": "time_forecast",
        "wind": "wind_speed",
        "rain": "accumulation",
    }
    reasons = (
        reason for reason, name in required_fields.items() if fields[name] is None
    )
    return card | fields | {"reject_reason": next(reasons, None)}


def landing_lines(data_dir):
    rows = []
    for card in map(readings, reference_horizon(data_dir)):
        values = card | {
            "province": card["heading"],
            "time_record": f"{card['fetched_at']:%H:%M:%S}",
            "date_record": f"{card['fetched_at']:%d-%m-%Y}",
            "date_forecast": f"{card['date_forecast']:%d-%m-%Y}",
        }
        fields = [
            "null" if values[name] is None else values[name] for name in LINE_FIELDS
        ]
        name = f"Crawl_{'_'.join(fields[:3])}.csv".replace(":", "_")
        rows.append(card | {"file_name": name, "line": ";".join(fields)})
    return [row for row in rows if row["reject_reason"] is None]


def landing_files(data_dir):
    files = defaultdict(str)
    for row in landing_lines(data_dir):
        files[row["file_name"]] += row["line"] + "\n"
    return [{"file_path": name, "content": content} for name, content in files.items()]


def millimetres(text):
    amount = text.split(" ")[0]
    if text.endswith("mm"):
        return amount
    factor = {"cm": 10, "dm": 100, " m": 1000}.get(text[-2:])
    if factor is None:
        return text
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", amount):
        return None
    formatted = f"{(Decimal(amount) * factor).normalize():f}"
    return formatted if "." in formatted else f"{formatted}.0"


def _parse_hour(text):
    match = re.fullmatch(r"([0-9]{1,2}) (AM|PM)", text)
    if match and 1 <= int(match[1]) <= 12:
        return f"{int(match[1]) % 12 + 12 * (match[2] == 'PM'):02d}:00"
    return None


def _first_text(nodes):
    return next((node.text() for node in nodes), None)


def _extract_card_texts(card):
    def find_value_spans(label):
        paragraphs = (p for p in card.select("p") if label.lower() in p.text().lower())
        return [span for p in paragraphs for span in p.select("span", "value")]

    rain_spans = find_value_spans("Rain")
    return {
        "hour_text": _first_text(
            div for h2 in card.select("h2", "date") for div in h2.select("div")
        ),
        "temperature_text": _first_text(card.select("div", "temp", "metric")),
        "feel_like_text": _first_text(card.select("div", "real-feel__text")),
        "description_text": _first_text(card.select("div", "phrase")),
        "precipitation_text": _first_text(card.select("div", "precip")),
        "wind_text": _first_text(find_value_spans("Wind")),
        "humidity_text": _first_text(find_value_spans("Humidity")),
        "uv_text": _first_text(find_value_spans("Max UV Index")),
        "cloud_text": _first_text(find_value_spans("Cloud Cover")),
        "rain_text": (
            " ".join(span.text() for span in rain_spans) if rain_spans else None
        ),
    }
