"""Main text of web pages by composite text density.

A page is read into a light tree of elements.  Parts that never belong to the
article (menus, forms, scripts, notices, adverts, comments of readers) are cut
by their tag, role, class or id, unless they are a frame around the article.
Every other element gets a density: its characters per tag, adjusted for how
much of both lies in links, by the ratio of the whole page.  An element's
density sum adds up those of its children; the element with the largest sum is
the core of the article.  The smallest density on the way from the core up to
the body is the threshold: every other part of the body at least that dense adds
its own core, so an article in several pieces stays whole.  Article marks do not
decide where the text is, as cards that lead to other pages have them too.  They
say how far a part found by density goes, and a further article beside a marked
core needs less density.

Density finds the densest part, but an article has thin ones too: a title above the
text, a short last section, a list of sources, a table.  On the way from the core
up to the body, whatever stands beside it joins it, save for menus, which are
links without a heading, and cards, whose heading is a link.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm.common import read_table

#: Elements whose content is not text of the page at all: those read up to their end tag, and those with elements.
RAW = "script|style|iframe|textarea|title"
SILENT = frozenset("noscript template object svg math canvas audio video select".split()) | frozenset(RAW.split("|"))
#: Elements that stand beside the article.
BESIDE = frozenset("nav footer aside menu dialog button header".split())
LANDMARKS = frozenset("article main".split())
#: Share of the threshold that a further article needs where the core lies in a marked one.
FURTHER_PART = 0.5
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label
    mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
#: A new element of the key closes an open element of the values, up to the containers below.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("""article aside blockquote body div dl footer form header html main nav ol
    section table td th ul""".split())
#: Words of class names and ids for what is never the article, however long it is.
NEVER_NAMES = frozenset("""ad ads advert adverts advertisement advertisements advertising breadcrumb breadcrumbs
    comment comments consent cookie cookies disqus footer nav navbar navigation newsletter pagination
    replies respond siteheader subscribe""".split())
#: Words for parts beside the article that pages also use for the frame around everything.
SELDOM_NAMES = frozenset("""banner menu modal notice notices popup promo promos promotion promotions promoted
    recommended recommendations related share sharing sidebar social sponsor sponsored sponsors toolbar
    widget widgets""".split())
#: Words that may stand with those in one name; any other word, as in has-sidebar, gives it another meaning.
NEUTRAL_NAMES = frozenset("""area article articles bar block body bottom box button buttons column container form
    global header icons inner item items left link links list main media mobile overlay page post posts
    primary right secondary section signup site stories top wrap wrapper x""".split())
KNOWN_NAMES = NEVER_NAMES | SELDOM_NAMES | NEUTRAL_NAMES
NEVER, SELDOM = 2, 1
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})(?=[\s/>])(?!/>)[^>]*+(?<![\s\"']/)>(?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(?:/?[a-z]|[!?/])[^>]*+(?:>|\Z)", re.I | re.S)
#: The slash that ends a tag like <svg/>, not one that ends a value without quotes.
SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")
#: One attribute with its value, so that no value is read as a name.
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")


def named_beside(names: str) -> int:
    """NEVER, SELDOM or 0: whether a part with these class names or this id is the article."""
    found = 0
    for name in names.replace("site-header", "siteheader").split():
        words = set(re.findall(r"[^\W\d_]+", name))
        if words <= KNOWN_NAMES:
            found = max(found, NEVER if words & NEVER_NAMES else SELDOM if words & SELDOM_NAMES else 0)
    return found


def stands_beside(tag: str, attributes: str, in_article: bool) -> int:
    """NEVER, SELDOM or 0: whether an element is the article or holds it."""
    if tag in SILENT or tag in BESIDE and not (tag == "header" and in_article):
        return NEVER
    found = SELDOM if tag == "form" else 0
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return NEVER
        if name == "role" and value in ASIDE_ROLES:
            found = max(found, SELDOM if value == "form" else NEVER)
        if name in ("class", "id") and tag not in ("html", "body", "article", "main"):
            found = max(found, named_beside(value))
    return found


class Page:
    """Elements in page order, as parallel lists; element 0 is the page itself."""

    def __init__(self, source: str | None):
        self.parent, self.tags, self.beside, self.in_link = [-1], ["#page"], [0], [False]
        self.silent = [False]
        self.landmark = [-1]  # nearest article or main element around each element
        self.pieces: list[tuple[int, int, str]] = []  # (element, block, raw text)
        self.links: list[str] = []  # as written, of the page's own elements
        self.language = self.title = ""
        self.block = 0
        self._read(source or "")
        self.dropped = [False] * len(self.tags)

    def _read(self, source: str) -> None:
        stack, at, tags = [0], 0, self.tags
        still_open: dict[str, int] = {}
        for m in TOKEN.finditer(source):
            if m.start() > at and not self.silent[stack[-1]]:
                self.pieces.append((stack[-1], self.block, source[at:m.start()]))
            at = m.end()
            tag = (m["tag"] or "").lower()
            if not tag:
                if (m["raw"] or "").lower() == "title" and not (self.title or self.silent[stack[-1]]):
                    self.title = m["content"]
                continue
            if m["end"]:
                if still_open.get(tag):
                    while tags[top := stack.pop()] != tag:
                        still_open[tags[top]] -= 1
                    still_open[tag] -= 1
            breaks = not (tag in INLINE or tag in SILENT or self.silent[stack[-1]])
            self.block += breaks
            if m["end"]:
                continue
            closes = CLOSES.get(tag) or (None if tag in INLINE or tag in VOID else {"p"})
            if closes and any(still_open.get(t) for t in closes):
                for k in range(len(stack) - 1, 0, -1):
                    name = tags[stack[k]]
                    if name in closes:
                        for gone in stack[k:]:
                            still_open[tags[gone]] -= 1
                        del stack[k:]
                        if tag not in ("tr", "dt", "dd"):
                            break
                    elif name in CONTAINERS:
                        break
            up, me = stack[-1], len(tags)
            self.parent.append(up)
            tags.append(tag)
            self.in_link.append(self.in_link[up] or tag == "a")
            self.silent.append(self.silent[up] or tag in SILENT)
            self.landmark.append(me if tag in LANDMARKS else self.landmark[up])
            if tag in ("a", "html") and not self.silent[me]:
                self._note(tag, m["attributes"])
            self.beside.append(stands_beside(tag, m["attributes"], self.landmark[up] >= 0))
            if tag not in VOID and not SELF_CLOSED.search(m["attributes"]):
                stack.append(me)
                still_open[tag] = still_open.get(tag, 0) + 1
        if at < len(source) and not self.silent[stack[-1]]:
            self.pieces.append((stack[-1], self.block, source[at:]))

    def _note(self, tag: str, attributes: str) -> None:
        values = {}
        for name, value in ATTRIBUTE.findall(attributes):
            values.setdefault(name.lower(), value.strip("\"'"))
        if tag == "a" and values.get("href"):
            self.links.append(values["href"])
        elif tag == "html":
            self.language = self.language or values.get("lang", "")

    def text(self, wanted: Sequence[int]) -> str:
        """Text of the wanted elements: one line per block, single spaces within."""
        blocks: dict[int, list[str]] = {}
        for element, block, raw in self.pieces:
            if wanted[element]:
                blocks.setdefault(block, []).append(raw)
        lines = (" ".join(html.unescape("".join(raw)).split()) for raw in blocks.values())
        return "\n".join(line for line in lines if line)

    def drop_surroundings(self) -> None:
        """Drop what stands beside the article, but no frame around it.

        A form, or a block whose name is also used for frames, stays when it holds the
        main element or most of the text outside links.  Labels of a form are no text here.
        """
        n, parent, dropped = len(self.tags), self.parent, self.dropped
        for i in range(1, n):
            dropped[i] = dropped[parent[i]] or self.beside[i] == NEVER
        if SELDOM not in self.beside:
            return
        plain, has_main = [0] * n, [tag == "main" for tag in self.tags]
        for element, _, raw in self.pieces:
            if not (dropped[element] or self.in_link[element] or self.tags[element] in ("label", "legend")):
                plain[element] += len(raw.strip())
        for i in range(n - 1, 0, -1):
            plain[parent[i]] += plain[i]
            has_main[parent[i]] |= has_main[i]
        for i in range(1, n):
            frame = has_main[i] or 2 * plain[i] > plain[0]
            dropped[i] |= dropped[parent[i]] or self.beside[i] == SELDOM and not frame

    def densities(self) -> tuple[list[float], list[float]]:
        """Composite density of every element, and the sum over its children."""
        n = len(self.tags)
        chars, link_chars, marks, link_marks = ([0] * n for _ in range(4))
        for element, _, raw in self.pieces:
            if not self.dropped[element]:
                size = len(raw.strip())
                chars[element] += size
                link_chars[element] += size * self.in_link[element]
        for i in range(n - 1, 0, -1):
            if not self.dropped[i]:
                up = self.parent[i]
                chars[up] += chars[i]
                link_chars[up] += link_chars[i]
                marks[up] += marks[i] + 1
                link_marks[up] += link_marks[i] + (self.tags[i] == "a")
        linked = link_chars[0] / max(1, chars[0])
        density, total = [0.0] * n, [0.0] * n
        for i in range(n - 1, -1, -1):
            if chars[i]:
                c, lc, t, lt = chars[i], max(1, link_chars[i]), max(1, marks[i]), max(1, link_marks[i])
                base = math.log(c / max(1, c - link_chars[i]) * link_chars[i] + linked * c + math.e)
                density[i] = c / t * max(0.0, math.log(c / lc * t / lt)) / math.log(base + math.e - 1)
            if i:
                total[self.parent[i]] += density[i]
        return density, total

    def thin_parts(self, core: int) -> tuple[list[int], set[int]]:
        """Elements beside the way from ``core`` up to the body that belong to the article, and that way.

        Inside a marked article or main element there are none to look for: all of it is taken.
        """
        if self.landmark[core] >= 0:
            return [], set()
        way, up = {core}, core
        while up > 0 and self.tags[up] != "body":
            up = self.parent[up]
            way.add(up)
        n = len(self.tags)
        plain, linked, titles, linked_titles = ([0] * n for _ in range(4))
        title = [False] * n  # inside a heading
        for i in range(1, n):
            title[i] = title[self.parent[i]] or self.tags[i] in HEADINGS
        for element, _, raw in self.pieces:
            if not self.dropped[element] and (size := len(raw.strip())):
                link = self.in_link[element]
                (linked if link else plain)[element] += size
                if title[element]:
                    (linked_titles if link else titles)[element] += size
        for i in range(n - 1, 0, -1):
            if self.parent[i] not in way:
                for sizes in (plain, linked, titles, linked_titles):
                    sizes[self.parent[i]] += sizes[i]
        return [i for i in range(1, n) if self.parent[i] in way and self.parent[i] != core and i not in way
                and self.tags[i] != "article" and not self.dropped[i]
                and (titles[i] or not linked_titles[i] and plain[i] >= linked[i])], way

    def main_text(self) -> str:
        self.drop_surroundings()
        density, total = self.densities()
        n = len(density)
        core = max(range(n), key=lambda i: (total[i], -i))
        threshold, up = density[core] or math.inf, core
        while up > 0 and self.tags[up] != "body":
            up = self.parent[up]
            threshold = min(threshold, density[up]) if density[up] else threshold
        best = list(range(n))  # the element with the largest sum within each element
        for i in range(n - 1, 0, -1):
            if total[best[i]] > total[best[self.parent[i]]]:
                best[self.parent[i]] = best[i]
        further = threshold * FURTHER_PART if self.landmark[core] >= 0 else threshold
        chosen = [0] * n  # 2: with all it holds; 1: without the articles in it, which may be cards
        for i in {core}.union(best[i] for i in range(1, n) if not self.dropped[i] and density[i] >= (
                further if self.tags[i] == "article" else threshold)):
            chosen[i], mark = 2, self.landmark[i]
            if mark >= 0:
                chosen[mark] = max(chosen[mark], 1 + (self.tags[mark] == "article"))
        beside, way = self.thin_parts(core)
        for i in beside:
            chosen[i] = 2
        for i in range(1, n):
            from_above = chosen[self.parent[i]]
            if from_above == 1 and self.tags[i] == "article":
                from_above = 0
            chosen[i] = 0 if self.dropped[i] else max(chosen[i], from_above)
        return self.text([c or i in way and total[core] > 0 for i, c in enumerate(chosen)])


def main_text(source: Column) -> Column:
    """Column of the main text of whole pages; empty for NULL, empty or textless pages."""
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([Page(p).main_text() for p in batch], dtype=object)

    return F.pandas_udf(extract, "string").asNondeterministic()(source)


def html_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
