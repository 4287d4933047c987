"""Reference page parsing built on an HTML parser, used to verify the regex-based extraction."""

import re
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser
from typing import NamedTuple

from splitline.course import SPLIT_KEYS
from tests.support.compare import read_table

_SPLIT_LABELS = [
    "5K",
    "10K",
    "15K",
    "20K",
    "HALF",
    "25K",
    "30K",
    "35K",
    "40K",
    "Finish Net",
]
_RACE_STATE_ALIASES = {
    "DNF": ["dnf"],
    "DQ - Over 6h": [
        "dq - over 6h",
        "dq - over 6hs",
        "dq over 6 hours",
        "dq - over 6 hrs",
        "over 6h",
    ],
    "DQ - SWITCH from HALF to MARA": ["dq - switch from half to mara"],
    "DQ - missing split": ["dq - missing split", "missing splits"],
    "DQ - No Reason Was Given": ["dq", "dq -"],
    "DNS -  Did Not Start": ["dns"],
}
_VOID_TAGS = ("br", "meta", "img", "hr")
_TIME_PATTERN = re.compile("[0-9]{2}:[0-9]{2}:[0-9]{2}")


class Element:
    def __init__(self, tag: str = "", attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.content = []
        self.css = self.attributes.get("class") or ""

    @property
    def text(self) -> str | None:
        return next((part for part in self.content if isinstance(part, str)), None)

    def children(self, tag: str | None = None) -> list["Element"]:
        return [
            part
            for part in self.content
            if isinstance(part, Element) and tag in (None, part.tag)
        ]

    def find(self, tag: str, css_class: str | None = None) -> list["Element"]:
        matches, pending = [], self.children()
        while pending:
            element = pending.pop(0)
            matches += [element] * (
                element.tag == tag and css_class in (None, element.css)
            )
            pending[:0] = element.children()
        return matches


class _TreeBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.open = [Element()]
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.open[-1].content.append(element := Element(tag, attrs))
        if tag not in _VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        if self.open[-1].tag == tag:
            self.open.pop()

    def handle_data(self, data):
        self.open[-1].content.append(data)


def parse_html(html: str) -> Element:
    return _TreeBuilder(html).open[0]


class NestedContent(NamedTuple):
    """Content wrapped in ``depth`` nested elements."""

    content: list
    depth: int


def markup_of(part: Element | NestedContent | str) -> str:
    if isinstance(part, str):
        return escape(part)
    content = "".join(map(markup_of, part.content))
    if isinstance(part, NestedContent):
        return "<span>" * part.depth + content + "</span>" * part.depth
    attributes = "".join(
        f' {name}="{escape(value or "")}"' for name, value in part.attributes.items()
    )
    return f"<{part.tag}{attributes}>" + (
        "" if part.tag in _VOID_TAGS else f"{content}</{part.tag}>"
    )


def nth(elements: list[Element], position: int = 1) -> Element:
    return elements[position - 1] if len(elements) >= position else Element()


def is_usable(page: dict) -> bool:
    return page["http_status"] == 200 and "</html>" in (page["html"] or "")


def extract_idp(url: str) -> str | None:
    idp, ampersand, _ = url.partition("idp=")[2].partition("&")
    return idp if idp and ampersand else None


def extract_gender(url: str) -> str | None:
    prefix, separator, _ = url.partition("&num")
    return prefix[-1] if prefix and separator else None


def usable_pages(data_dir: str, table: str) -> Iterator[tuple[dict, dict, Element]]:
    editions = {row["edition_id"]: row for row in read_table(data_dir, "editions")}
    for page in read_table(data_dir, table):
        if is_usable(page) and page["edition_id"] in editions:
            yield page, editions[page["edition_id"]], parse_html(page["html"])


def list_urls(data_dir: str) -> Iterator[dict]:
    page_counts = {}
    for page, edition, root in usable_pages(data_dir, "list_pages"):
        links = list(
            dict.fromkeys(
                link
                for div in root.find("div")
                if "pages" in div.css
                for link in div.find("a")
            )
        )
        if len(links) > 1 and re.fullmatch("[0-9]{1,6}", links[-2].text or ""):
            key = (edition["edition_id"], extract_gender(page["url"]))
            page_counts[key] = max(page_counts.get(key, 0), int(links[-2].text))
    for edition in read_table(data_dir, "editions"):
        edition_id, year, page_size = (
            edition["edition_id"],
            edition["race_year"],
            edition["page_size"],
        )
        page_keys = [
            (gender, index + 1)
            for gender in "MW"
            for index in range(page_counts.get((edition_id, gender), 0))
        ]
        for seq, (gender, page_no) in enumerate(page_keys, 1):
            url = edition["list_url"].format(
                year, page_no, gender, page_size, edition["event_code"] or ""
            )
            yield {
                "edition_id": edition_id,
                "gender": gender,
                "page_no": page_no,
                "seq": seq,
                "url": url,
            }


def filter_unfetched(worklist: Iterator[dict], pages: list[dict]) -> Iterator[dict]:
    for item in worklist:
        attempts = [
            page
            for page in pages
            if (page["edition_id"], page["url"]) == (item["edition_id"], item["url"])
        ]
        if not any(map(is_usable, attempts)):
            last_attempt = max(
                attempts,
                key=lambda page: (page["fetched_at"], page["page_id"]),
                default={},
            )
            history = {
                "last_tried_at": last_attempt.get("fetched_at"),
                "last_status": last_attempt.get("http_status"),
            }
            yield item | {"attempts": len(attempts)} | history


def result_feed(data_dir: str) -> Iterator[dict]:
    for page, edition, root in usable_pages(data_dir, "list_pages"):
        is_table = edition["list_layout"] == "table"
        items = [item for item in root.find("li") if " list-group-item row" in item.css]
        entries = root.find("tr")[1:] if is_table else items
        for entry_no, entry in enumerate(entries, 1):
            link_container = (
                nth(entry.children("td"), 4) if is_table else nth(entry.find("h4"))
            )
            if idp := extract_idp(
                nth(link_container.find("a")).attributes.get("href", "")
            ):
                yield {
                    "page_id": page["page_id"],
                    "entry_no": entry_no,
                    "edition_id": page["edition_id"],
                    "idp": idp,
                    "run_no": _locate(entry, edition["run_no_at"]),
                    "age_cat": _locate(entry, edition["age_cat_at"]),
                    "gender": extract_gender(page["url"]),
                    "half": _locate(entry, edition["half_at"]),
                    "finish": _locate(entry, edition["finish_at"]),
                }


def parse_detail_pages(data_dir: str) -> Iterator[dict]:
    """Yield one record per usable detail page with the page and edition columns, the feed fields and ``cells``."""
    for page, edition, root in usable_pages(data_dir, "detail_pages"):
        race = edition["race"]
        cells = _split_cells(root, edition)
        state = last_split = status_text = age_cat = None
        if edition["state_from"] == "box":
            state = _box_value(root, "state", 1)
            last_split = _box_value(root, "state", 2)
        elif edition["state_from"] == "finish" and _TIME_PATTERN.match(
            cells.get(10, [""])[0] or ""
        ):
            state = "Finished"
            last_split = "Finish" if race == "eskerlyn" else None
        elif edition["state_from"] == "totals":
            status_text = _box_value(root, "totals", 4)
            matched_states = [
                name
                for name, aliases in _RACE_STATE_ALIASES.items()
                if (status_text or "").lower() in aliases
            ]
            state = (
                "Finished"
                if _TIME_PATTERN.match(status_text or "")
                else (matched_states or ["Other"])[0]
            )
        if race == "dunmarsh" and (age_cat := _box_value(root, "general", 3)):
            age_match = re.search("[0-9]{2}-[0-9]{2}|[0-9]{2}.", age_cat, re.DOTALL)
            age_cat = age_match[0] if age_match else age_cat
        fields = {
            "idp": extract_idp(page["url"]),
            "race_state": state,
            "last_split": last_split,
            "status_text": status_text,
        }
        fields |= {
            "age_cat": age_cat,
            "yob": _box_value(root, "general", 6) if race == "corvik" else None,
        }
        for split_no, key in enumerate(SPLIT_KEYS, 1):
            texts = cells.get(split_no)
            list_repr = (
                texts
                and "["
                + ", ".join("None" if text is None else f"'{text}'" for text in texts)
                + "]"
            )
            fields[key] = texts and (list_repr if None in texts else ",".join(texts))
        yield page | edition | fields | {"cells": cells}


def _locate(entry: Element, locator: str | None) -> str | None:
    kind, _, argument = (locator or "").partition(":")
    if kind == "td":
        return nth(entry.children("td"), int(argument)).text
    if kind == "div":
        return nth(entry.find("div", argument)).text
    panel = nth(entry.find("div", f"pull-{kind}"))
    return nth(nth(panel.children("div")).children("div"), int(argument or 1)).text


def _box_rows(root: Element, box: str) -> list[Element]:
    return [
        row
        for div in root.find("div", f"detail-box box-{box}")
        for row in div.find("tr")
    ]


def _box_value(root: Element, box: str, row_no: int) -> str | None:
    return nth(nth(_box_rows(root, box), row_no).children("td")).text


def _split_cells(root: Element, edition: dict) -> dict[int, list[str | None]]:
    rows = _box_rows(root, "splits")[edition["header_rows"] :]
    split_numbers = [
        split_no
        for split_no in range(1, 11)
        if (edition["race"], split_no) != ("fenwarra", 4)
    ]
    if edition["split_match"] == "label":
        labels = ((nth(row.children("th")).text or "").strip() for row in rows)
        split_numbers = [
            label in _SPLIT_LABELS and _SPLIT_LABELS.index(label) + 1
            for label in labels
        ]
    cells_by_split = {}
    for split_no, row in zip(split_numbers, rows):
        cells = row.children("td")
        if edition["split_cells"] == "class":
            selected_cells = [nth([cell for cell in cells if cell.css == "time"])]
            selected_cells += [
                nth([cell for cell in cells if part in cell.css])
                for part in ("min_km", "kmh")
            ]
        else:
            selected_cells = [
                nth(cells, int(position))
                for position in edition["split_cells"].split(",")
            ]
        is_estimate = "estimated" in row.css and edition["race"] != "aldmere"
        if split_no:
            cells_by_split.setdefault(
                split_no, ["-" if is_estimate else cell.text for cell in selected_cells]
            )
    return cells_by_split
