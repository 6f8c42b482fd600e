"""Main text of web pages by composite text density.

Every block element of a page gets a density: its characters per tag, lowered by the share of
them that stands in links. Page furniture that names itself (by element, role or class) holds no
text from the start. The element whose children's densities add up highest is the chosen block,
looked for within article elements if there are any with text of their own, else within main, else
in the whole page; of equal ones the first is chosen. All else in the article or main element around
it belongs to it as well, but for lists of links. Without such an element, the lowest density on the
block's path from the body is the threshold from which neighbouring blocks on that path belong to
it; beside an article, that goes for headings and further articles only.

Names can mislead: a section called "related-work" is no list of related pages. Within the article
a block with such a name goes only if it is also much less dense than the article. Names that can
only mean adverts, sidebars or reader comments always count, as does a section's heading that
says no more than "Comments". Names of elements inside a line of text never count.

Null and empty pages give an empty text, repeated pages are handled one by one, broken markup is
read as far as it goes, and an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = {"h1", "h2", "h3", "header", "hgroup"}
TITLES = {"h2", "h3", "h4", "h5", "h6"}
LINES = {"p", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "pre"}
SILENT = set("applet audio button canvas datalist head iframe map noscript object option script select style svg template textarea title video".split())
FURNITURE = set("aside dialog footer form menu nav".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Parts of class names and ids by which pages mark what is not the article.
NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|sponsor(?:ed)?|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|"
    r"masthead|topbar|footer|sidebar|side|aside|widgets?|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|"
    r"subscribe|subscription|signup|login|search|form|comments?|commentlist|disqus|respond|replies|share|sharing|social|related|"
    r"recommended|pagination|pager|copyright|disclaimer)(?:$|[\s_-])",
    re.I,
)
# Names that leave no doubt, also within an article.
CERTAIN = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|sponsored|sidebar|comments?|commentlist|disqus|respond|replies)(?:$|[\s_-])", re.I
)
COMMENTS = re.compile(r"[\W\d]*(?:(?:reader|user)\s+)?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)[\W\d]*", re.I)
# A block with a doubtful name stays if it has at least this part of the article's density.
DENSE = 0.25
# Outside articles only: an article's own header holds its title.
SITE_HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Elements that end when one of the same group starts, and the elements beyond which they don't.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
PARAGRAPH = ({"p"}, {"table", "td", "th", "button", "div", "article", "section", "li", "blockquote"})


class Page(HTMLParser):
    """The block elements of a page in page order, with their own text blocks and counts."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.silent, self.doubtful = [-1], ["html"], [False], [False]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [0], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.pieces: list[str] = []
        # Tag, block, whether silent, whether in a link, whether in an article
        self.open: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                block = self.open[-1][1]
                self.blocks.append((block, text))
                up = self.parent[block]
                if self.tag[block] in TITLES and self.tag[up] in ("div", "section") and COMMENTS.fullmatch(text):
                    # Only a section that starts with this heading is one of comments.
                    if len(self.blocks) < 2 or self.blocks[-2][0] < up:
                        self.silent[up] = True
            self.pieces = []

    def _close_open(self, ends: set[str], beyond: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ends:
                self._end_block()
                del self.open[k:]
                return
            if self.open[k][0] in beyond:
                return

    def _is_furniture(self, tag: str, attrs: dict[str, str | None]) -> tuple[bool, bool]:
        """Whether an element is page furniture, and whether only a doubtful name says so."""
        if tag in SILENT or tag in FURNITURE or "hidden" in attrs or HIDDEN.search(attrs.get("style") or ""):
            return True, False
        inside = self.open[-1][4]
        if tag == "header":
            return not inside, False
        if tag not in BLOCKS or tag in ("html", "body", "main", "article", "h1"):
            return False, False
        name = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        if CERTAIN.search(name) or (attrs.get("role") or "").lower() in ROLES:
            return True, False
        return False, bool(NAMED.search(name) or (not inside and SITE_HEADER.search(name)))

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self._end_block()
            self.tags[self.open[-1][1]] += 1
            return
        if tag in BLOCKS:
            self._end_block()
            self._close_open(*PARAGRAPH)
            if tag in ENDS:
                self._close_open(*ENDS[tag])
        _, block, silent, link, inside = self.open[-1]
        furniture, doubtful = self._is_furniture(tag, dict(attrs))
        silent = silent or furniture
        if tag in BLOCKS:
            self.parent.append(block)
            self.tag.append(tag)
            self.silent.append(silent)
            self.doubtful.append(doubtful)
            for counts in (self.chars, self.tags, self.link_chars, self.link_tags):
                counts.append(0)
            block = len(self.tag) - 1
        elif not silent:
            self.tags[block] += 1
            self.link_tags[block] += tag == "a"
        self.open.append((tag, block, silent, link or tag == "a", inside or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                if tag in BLOCKS:
                    self._end_block()
                del self.open[k:]
                return
            if tag not in BLOCKS and self.open[k][0] in BLOCKS:
                return  # an inline end tag does not end blocks

    def handle_data(self, data: str) -> None:
        _, block, silent, link, _ = self.open[-1]
        if not silent:
            self.pieces.append(data)
            n = len("".join(data.split()))
            self.chars[block] += n
            self.link_chars[block] += n * link


def densities(page: Page) -> list[float]:
    """Composite text density of every block, from counts that include those of the blocks within.

    Blocks with doubtful names have a density but add nothing to the blocks around them.
    """
    for k in range(1, len(page.parent)):
        page.silent[k] = page.silent[k] or page.silent[page.parent[k]]
    for k in range(len(page.parent) - 1, 0, -1):
        up = page.parent[k]
        if not page.silent[k] and not page.doubtful[k]:
            page.tags[up] += page.tags[k] + 1
            for counts in (page.chars, page.link_chars, page.link_tags):
                counts[up] += counts[k]
    share = page.link_chars[0] / max(1, page.chars[0])
    out = []
    for silent, c, t, lc, lt in zip(page.silent, page.chars, page.tags, page.link_chars, page.link_tags):
        if silent or not c:
            out.append(0.0)
            continue
        t, lc1, lt = max(1, t), max(1, lc), max(1, lt)
        base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
        out.append(c / t * math.log(max(1.0, c / lc1 * t / lt) + 1) / math.log(base + 1))
    return out


def chosen_block(page: Page, density: list[float]) -> int:
    """The block whose children's densities add up highest, within an article or main element if one has text."""
    sums = [0.0] * len(density)
    aside = list(page.doubtful)
    rank = [0] * len(density)  # 2 within an article, 1 within main
    for k in range(1, len(density)):
        up = page.parent[k]
        aside[k] = aside[k] or aside[up]
        holds = not aside[k] and page.chars[k] > 2 * page.link_chars[k]
        rank[k] = max(rank[up], {"article": 2, "main": 1}.get(page.tag[k], 0) if holds else 0)
        if not aside[k]:
            sums[up] += density[k]
    places = [k for k in range(len(sums)) if not aside[k] and not page.silent[k]]
    # A block without blocks inside has no sum; its own density decides between such articles.
    return max(places, key=lambda k: (rank[k], sums[k], density[k] if rank[k] else 0.0))


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block."""
    if not html:
        return ""
    page = Page(html)
    density = densities(page)
    best = chosen_block(page, density)
    taken = [False] * len(density)
    taken[best] = True
    path, k = [best], best
    while page.parent[k] >= 0:
        k = page.parent[k]
        path.append(k)
    threshold = min(density[k] for k in path)
    on_path = set(path)
    tags = [page.tag[k] for k in path]
    holder = next((t for t in ("article", "main") if t in tags), None)
    # The path up to the outermost article, whose sections and own text all count
    within = set(path[: len(path) - tags[::-1].index(holder)]) if holder else set()
    dense = DENSE * density[max(within, key=density.__getitem__) if within else best]
    for k in range(1, len(density)):
        up = page.parent[k]
        if page.silent[k] or k in on_path:
            continue
        if page.doubtful[k]:
            taken[k] = (taken[up] or up in within) and density[k] >= dense
            continue
        beside = up in on_path and up != best
        heading = page.tag[k] in HEADINGS and k < best and page.tag[up] not in ("body", "html")
        links = page.link_chars[k] * 2 > page.chars[k]
        own = not links or (up in within and page.tag[k] in LINES) or (up in within and page.link_tags[k] < 2)
        # Beside an article only further articles can belong to it.
        near = density[k] >= threshold and (not within or page.tag[k] == holder)
        taken[k] = taken[up] or (beside and own and density[k] > 0 and (heading or up in within or near))
    return "\n".join(text for k, text in page.blocks if not page.silent[k] and (taken[k] or k in within))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page."""

    def run(frames):
        for frame in frames:
            out = frame[["page_id", "url"]].assign(text=[main_text(h) for h in frame["html"]])
            out["page_id"] = out["page_id"].astype("Int64")
            yield out

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return columns.mapInPandas(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text and its length for every stored page."""
    found = extract_text(read_table(spark, base, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
