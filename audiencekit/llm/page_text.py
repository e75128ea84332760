"""Main text of web pages by a probability model over their element trees.

Every element is main text or not. What it is (its tag, words in its class, how much of its
text is links) speaks for one or the other, and so does its parent: main text mostly lies in
main text. Messages pass from the leaves to the root and back (sum-product), after which
each element knows the odds given the whole page. All tables are counted on labelled pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.html_tree import SILENT, Page
from audiencekit.llm.labelled_pages import labelled_pages

# Words in classes and ids that name a part of a page.
PARTS = {
    "ad": "advert", "ads": "advert", "advert": "advert", "advertisement": "advert", "banner": "advert", "promo": "advert",
    "sponsored": "advert", "sponsor": "advert",
    "comment": "comment", "comments": "comment", "replies": "comment", "disqus": "comment", "respond": "comment",
    "cookie": "notice", "cookies": "notice", "consent": "notice", "notice": "notice", "alert": "notice", "popup": "notice",
    "modal": "notice", "dialog": "notice", "gdpr": "notice", "paywall": "notice",
    "menu": "menu", "nav": "menu", "navbar": "menu", "navigation": "menu", "breadcrumb": "menu", "breadcrumbs": "menu", "pagination": "menu",
    "toolbar": "menu", "share": "menu", "social": "menu", "tags": "menu", "skip": "menu",
    "sidebar": "side", "aside": "side", "widget": "side", "related": "side", "recommended": "side", "complementary": "side", "popular": "side",
    "header": "frame", "footer": "frame", "masthead": "frame", "logo": "frame", "copyright": "frame", "contentinfo": "frame",
    "newsletter": "form", "subscribe": "form", "signup": "form", "login": "form", "search": "form", "form": "form",
}
# Tags that name such a part themselves.
PART_TAGS = {
    "nav": "menu", "menu": "menu", "aside": "side", "header": "frame", "footer": "frame", "form": "form", "button": "form", "dialog": "notice",
}
# Elements whose ids are mostly targets of links; only reader comments are known by them.
LINK_TARGETS = {"section", "h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "dt", "dd", "table", "figure", "span", "a", "article", "main"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "figure", "ul", "ol", "dl", "article", "main"}
# Odds are kept within e to this power.
FIRM = 30.0


def named_part(tag: str, hints: frozenset[str], ids: frozenset[str]) -> str:
    """The part of a page that an element's names tell, or `none`."""
    for words in (hints, ids):
        part = next((PARTS[word] for word in sorted(words) if word in PARTS), "none")
        if part != "none" and (words is hints or tag not in LINK_TARGETS or part == "comment"):
            return part
    return "none"


def describe(page: Page) -> list[tuple[str, str, str]]:
    """What each element shows: the part it names, its kind of tag, and whether its text is mostly links.

    Links in or around running text, such as an article's sources, are told from those elsewhere."""
    size, linked = [0] * len(page.tags), [0] * len(page.tags)
    for element, text in page.pieces:
        if element >= 0:
            size[element] += len(text)
    for i in range(len(size) - 1, -1, -1):
        if page.tags[i] == "a":
            linked[i] = size[i]
        if i:
            size[page.parents[i]] += size[i]
            linked[page.parents[i]] += linked[i]
    running = [tag == "article" for tag in page.tags]
    for tag, parent, chars, links in zip(page.tags, page.parents, size, linked):
        if tag == "p" and parent > 0 and chars > 2 * links:
            running[parent] = True
    out = []
    for i, (tag, chars, links) in enumerate(zip(page.tags, size, linked)):
        part = PART_TAGS.get(tag) or named_part(tag, page.hints[i], page.ids[i])
        running[i] = part == "none" and (running[i] or (i > 0 and running[page.parents[i]]))
        kind = tag if tag in ("article", "main", "h1") else "text" if tag in TEXT_TAGS else "other"
        out.append((part, kind, "words" if tag == "a" or 2 * links <= chars else "sources" if running[i] else "links"))
    return out


class Model:
    """Log odds of what elements show, and how states follow from parent to child."""

    def __init__(self, pages: Iterable[str]):
        shown: Counter = Counter()
        states, moves = Counter(), Counter()
        for html in pages:
            page = Page(html)
            labels = [False]
            for attributes, parent in zip(page.attributes[1:], page.parents[1:]):
                labels.append("data-main" in attributes or (labels[parent] and "data-other" not in attributes))
            for i, (features, label) in enumerate(zip(describe(page), labels)):
                states[label] += 1
                shown.update((k, value, label) for k, value in enumerate(features))
                if i:
                    moves[labels[page.parents[i]], label] += 1
        self.states = (states[False] + 1, states[True] + 1)
        self.shown = {
            (k, value): log((shown[k, value, True] + 0.5) / self.states[1]) - log((shown[k, value, False] + 0.5) / self.states[0])
            for k, value, _ in shown
        }
        # Chance of a main-text child below other text and below main text.
        self.below = tuple((moves[p, True] + 1) / (moves[p, False] + moves[p, True] + 2) for p in (False, True))

    def odds(self, page: Page) -> list[float]:
        """Log odds that each element is main text, given the whole page."""
        other, main = self.below
        own = [sum(self.shown.get((k, value), 0.0) for k, value in enumerate(features)) for features in describe(page)]
        up = [0.0] * len(own)
        for i in range(len(own) - 1, 0, -1):
            odds = exp(max(-FIRM, min(FIRM, own[i])))
            up[i] = log((main * odds + 1 - main) / (other * odds + 1 - other))
            own[page.parents[i]] += up[i]
        for i in range(1, len(own)):
            odds = exp(max(-FIRM, min(FIRM, own[page.parents[i]] - up[i])))
            own[i] += log((main * odds + other) / ((1 - main) * odds + 1 - other))
        return own

    def main_text(self, html: str) -> str:
        """The page's main text; text that browsers do not show is never part of it."""
        page = Page(html)
        chosen = [odds > 0 for odds in self.odds(page)]
        silent = [False] * len(chosen)
        for i, (tag, parent) in enumerate(zip(page.tags, page.parents)):
            silent[i] = tag in SILENT or (i > 0 and silent[parent])
            chosen[i] = chosen[i] and not silent[i]
        return page.text_of(chosen)


def extract(pages: DataFrame, model: Model, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per input row: id, url, `text` and `n_chars` (its characters).

    A page without main text, or a null one, has an empty text. Ids and urls may be null or
    repeated; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [known.main_text(html) if html else "" for html in rows["html"].to_pylist()]
                columns = [rows["id"], rows["url"], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "url", "text", "n_chars"])

    chosen = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    found = chosen.mapInArrow(run, "id long, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_column, "url": url_column})


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of `pages`."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"), Model(labelled_pages()))
