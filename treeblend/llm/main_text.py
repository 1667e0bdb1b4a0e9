"""The main text of web pages, by scoring the page's tree.

Each paragraph gives points for its length and commas to the elements around it,
fewer with each level, and an element's points are discounted by the share of its
text that is links. The best element holds the article; siblings with enough
points, or that read like paragraphs of it, belong to it too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from treeblend.sources.tables import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "object", "canvas", "audio", "video", "fieldset"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Words in class, id and role that mark what stands beside an article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notices?|popup|modal|overlay|"
    r"nav|navigation|navbar|menu|breadcrumbs?|sidebar|side|widget|footer|header|masthead|comments?|commentlist|respond|reply|replies|disqus|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|subscription|signup|login|search|pagination|pager|toolbar|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE = {"article", "main"}


class Element:
    __slots__ = ("name", "parent", "aside", "score", "text", "links")

    def __init__(self, name: str, parent: Element | None, aside: bool):
        self.name, self.parent, self.aside = name, parent, aside
        self.score, self.text, self.links = 0.0, 0, 0


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return main_texts(read_table(spark, folder, "pages"))


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages``, which has page_id, url and html.

    text holds the article's blocks in page order, one to a line, with white space
    inside a block as single spaces and character references decoded. It is empty
    for a null or empty page and for one without text; n_chars counts code points.
    """
    return pages.select("page_id", "url", "html").mapInArrow(extracted, "page_id long, url string, text string, n_chars long")


def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "") for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def main_text(page: str) -> str:
    found = [(element, text, links) for element, text, links in page_blocks(page) if not element.aside]
    if not found:
        return ""
    scored: dict[int, Element] = {}
    for element, text, links in found:
        points = 1 + text.count(",") + min(len(text) / 100, 3) if len(text) >= 25 else 0
        level, share = element if element.name not in ("p", "pre", "blockquote") or element.parent is None else element.parent, 1.0
        while level is not None:
            level.score += points * share
            level.text += len(text)
            level.links += links
            scored[id(level)] = level
            level, share = level.parent, share / 2 if share == 1 else share * 2 / 3

    def value(e: Element) -> float:
        return e.score * (1 - e.links / max(1, e.text)) * (2 if e.name in ARTICLE else 1)

    best = max(scored.values(), key=value)
    if value(best) <= 0:
        return "\n".join(text for _, text, _ in found)
    enough, kept = max(10.0, value(best) / 5), {id(best): True}

    def belongs(element: Element) -> bool:
        key = id(element)
        if key not in kept:
            if element.parent is best.parent and element.parent is not None:
                kept[key] = key in scored and value(element) >= enough and best.name not in ARTICLE
            else:
                kept[key] = element.parent is not None and belongs(element.parent)
        return kept[key]

    lines = []
    for element, text, links in found:
        beside = element.parent is best.parent and best.name not in ARTICLE and element.name == "p"
        if belongs(element) or (beside and len(text) > 80 and links < len(text) / 4):
            lines.append(text)
    return "\n".join(lines)


def page_blocks(page: str) -> Iterator[tuple[Element, str, int]]:
    """(element, text, characters in links) for each block of text; elements know their parents."""
    top = here = Element("body", None, False)
    pieces: list[str] = []
    in_link, links, at = False, 0, 0

    def block() -> str:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        return text

    while at < len(page):
        token = TOKEN.search(page, at)
        stop = token.start() if token else len(page)
        if stop > at:
            pieces.append(page[at:stop])
            links += (stop - at) * in_link
        if not token:
            break
        at, name = token.end(), (token[2] or "").lower()
        if not name:
            continue
        closing = bool(token[1])
        if name in RAW:
            if not closing:
                end = re.compile(f"</{re.escape(name)}\\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page) if name in ("script", "style") else at
            continue
        if name in INLINE:
            in_link = not closing if name == "a" else in_link
            continue
        if text := block():
            yield here, text, min(links, len(text))
        in_link, links = False, 0
        if name in VOID:
            continue
        if closing:
            level = here
            while level is not top and level.name != name:
                level = level.parent
            here = level.parent if level is not top else here
            continue
        if here.name == "p":
            here = here.parent
        while here.name in CLOSED_BY.get(name, ()):
            here = here.parent
        names = " ".join(filter(None, (x for m in NAMES.findall(token[3]) for x in m))) if token[3] else ""
        heading = name == "header" and not inside_article(here)
        beside = name in ASIDE or heading or (names and name not in ARTICLE and name != "body" and BESIDE.search(names) is not None)
        here = Element(name, here, here.aside or bool(beside))
    if text := block():
        yield here, text, min(links, len(text))


def inside_article(element: Element | None) -> bool:
    while element is not None and element.name not in ARTICLE:
        element = element.parent
    return element is not None
