"""Extracting the main text of web pages, with containers that pages of one host agree on.

Each page is parsed into blocks of text and the containers that hold them. A page
chooses the container in which its text lies with the fewest links and the least page
furniture (menus, headers, footers, sidebars, notices, adverts, forms, reader comments;
known by element, role, class and id). It votes for that container's path: the elements
and classes from the page's root, with digits made alike. One page can be misled, by a
short article or a long notice, but pages of a host share a template, so each page is
then read again and takes the containers on the path that won most of the host's pages
that have it. Only a page with none of its host's chosen paths keeps its own choice.

Votes are counted in each task before they are shuffled, so a host that holds a large
part of all pages costs no more than another; the pages themselves meet their host's
paths by a join that the planner chooses by size.

A null page is an empty one, and an empty page has an empty text. Pages whose address
is null or has no host share one vote. Repeated rows vote each and have a result each.
An empty table gives an empty result. Columns other than `page_id`, `url` and `html`
are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

#: Elements that can hold an article.
CONTAINERS = frozenset("html body main article section div td center form".split())
#: Other elements that begin and end a block of text.
BLOCKS = frozenset("""address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 head
header hgroup hr iframe li menu nav noscript ol option p pre search select summary svg table tbody template textarea tfoot th thead title
tr ul button audio video canvas object""".split())
VOID = frozenset(["hr"])
#: Elements that an opening tag of the same kind ends.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
            "option": ("option",)}
#: Elements and roles that never belong to an article.
FURNITURE = frozenset("""head title nav aside footer noscript template select textarea button iframe svg canvas audio video object dialog menu
search navigation banner contentinfo complementary alert""".split())
#: Words of classes and ids that name page furniture.
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar
navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice popup modal overlay newsletter subscribe share sharing
social related recommended comment comments disqus reply replies respond toolbar pagination pager login signup copyright""".split())
ARTICLE_NAMES = frozenset("article entry post story content".split())
NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: Containers nested deeper than this count as the one at this depth.
DEEPEST = 60
#: A container is entered if it holds this share of its parent's value.
MAIN_SHARE = 0.7
#: Paths kept per host; a page that has none of them keeps its own choice.
HOST_PATHS = 100


class Page(HTMLParser):
    """A parsed page: `blocks` as [container, text parts, linked characters, furniture, headline] and `containers` as (parent, path)."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.containers: list[tuple[int, str]] = [(0, "")]
        self.forms: set[int] = set()
        self.blocks: list[list] = []
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # element, its container, inside furniture
        self.counts: Counter[str] = Counter()
        self.block: list | None = None
        self.linked = False
        self.feed(html)
        self.close()
        self.values = self._values()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)  # browsers take such a section for a comment
        return len(self.rawdata) if end < 0 else end + 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in CONTAINERS and tag not in BLOCKS:
            if tag == "a":
                self.linked = True
            elif tag == "br":
                self.handle_data(" ")
            return
        self.block = None
        if tag in VOID:
            return
        for ended in SIBLINGS.get(tag, ()):
            if self.open[-1][0] == ended or self.open[-1][0] == "p" and self.open[-2][0] == ended:
                self.handle_endtag(ended)
                break
        if self.open[-1][0] == "p":
            self.handle_endtag("p")
        _, container, furniture = self.open[-1]
        names = dict(attrs)
        if tag in CONTAINERS:
            parent, path = container, self.containers[container][1]
            if path.count("/") < DEEPEST:
                kind = ".".join([tag, *sorted(set(re.sub(r"\d+", "#", names.get("class") or "").split()))])
                path = f"{path}/{kind}"
            container = len(self.containers)
            self.containers.append((parent, path))
            if tag == "form":
                self.forms.add(container)
        if not furniture and tag not in ("html", "body", "main"):
            furniture = self._is_furniture(tag, names)
        self.open.append((tag, container, furniture))
        self.counts[tag] += 1

    def _is_furniture(self, tag: str, names: dict[str, str | None]) -> bool:
        words = {w.lower() for w in NAME.findall(f"{names.get('class') or ''} {names.get('id') or ''}")}
        if tag == "header" or "header" in words:
            # The head of an article holds its title; the head of a page does not.
            return not (self.counts["article"] or self.counts["main"] or words & ARTICLE_NAMES)
        return (tag in FURNITURE or (names.get("role") or "") in FURNITURE or "hidden" in names or names.get("aria-hidden") == "true"
                or bool(words & FURNITURE_NAMES))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.linked = False
        if self.counts[tag]:
            self.block, self.linked = None, False
            while True:
                ended = self.open.pop()[0]
                self.counts[ended] -= 1
                if ended == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.cdata_elem in ("script", "style"):
            return
        if self.block is None:
            if data.isspace():
                return
            tag, container, furniture = self.open[-1]
            self.block = [container, [], 0, furniture, tag == "h1"]
            self.blocks.append(self.block)
        self.block[1].append(data)
        if self.linked:
            self.block[2] += len(data)

    def _values(self) -> list[float]:
        """How much each container and all within it look like an article: plain text counts for it, links and furniture against it."""
        text = [0] * len(self.containers)
        for container, parts, *_ in self.blocks:
            text[container] += sum(map(len, parts))
        for c in range(len(text) - 1, 0, -1):
            text[self.containers[c][0]] += text[c]
        # A form around most of the page is its frame; any other form is furniture.
        forms = {c for c in self.forms if 2 * text[c] <= text[0]}
        within = [False] * len(self.containers)
        values = [0.0] * len(self.containers)
        for c in range(1, len(within)):
            within[c] = within[self.containers[c][0]] or c in forms
        for block in self.blocks:
            container, parts, linked, furniture, _ = block
            block[3] = furniture = furniture or within[container]
            size = sum(map(len, parts))
            values[container] += -size - 10 if furniture else size - 3 * linked - 10
        for c in range(len(values) - 1, 0, -1):
            values[self.containers[c][0]] += values[c]
        return values

    def main_container(self) -> int:
        """The page's own choice: inwards while one container holds most of the value, then outwards to a headline."""
        children: dict[int, list[int]] = {}
        for c, (parent, _) in enumerate(self.containers[1:], 1):
            children.setdefault(parent, []).append(c)
        at = 0
        while at in children and not self.containers[at][1].rpartition("/")[2].startswith("article"):
            best = max(children[at], key=self.values.__getitem__)
            if self.values[best] < MAIN_SHARE * self.values[at] or (self.values[best] <= 0 and self.values[at] > 0):
                break
            at = best
        headlines = {b[0] for b in self.blocks if b[4] and not b[3]}
        up = at
        while up and headlines:
            if up in headlines:
                return up if self.values[up] <= 1.1 * self.values[at] else at
            up = self.containers[up][0]
        return at

    def text(self, path: str) -> str:
        """All blocks within containers on `path`, furniture left out; of several containers, those that look like an article."""
        on_path = [c for c, (_, p) in enumerate(self.containers) if p == path]
        best = max(on_path, key=self.values.__getitem__)
        inside = [False] * len(self.containers)
        for c, (parent, _) in enumerate(self.containers):
            inside[c] = inside[parent] or c == best or self.containers[c][1] == path and self.values[c] > 0
        blocks = (" ".join("".join(b[1]).split()) for b in self.blocks if inside[b[0]] and not b[3])
        return "\n".join(b for b in blocks if b)


def host_of(url: Column) -> Column:
    """The host name in an address, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host and path in a batch: pages that chose a container there, and pages that have one."""
    for batch in batches:
        votes, present = Counter(), Counter()
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            page = Page(html.as_py() or "")
            present.update((host, path) for path in {p for _, p in page.containers})
            votes[host, page.containers[page.main_container()][1]] += 1
        rows = [(host, path, votes[host, path], n) for (host, path), n in present.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["host", "path", "votes", "pages"])


def host_paths(pages: DataFrame) -> DataFrame:
    """For each host: `paths`, those its pages chose, from the one that won the largest share of pages having it."""
    votes = (pages.select(host_of(F.col("url")).alias("host"), "html")
             .mapInArrow(count_votes, "host string, path string, votes long, pages long")
             .groupBy("host", "path").agg(F.sum("votes").alias("votes"), F.sum("pages").alias("pages")).filter("votes > 0"))
    # Of few pages a share says little, so it counts as if some more pages had been against the path.
    ranked = votes.withColumn("place", F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc(F.col("votes") / (F.col("pages") + 3)), "path")))
    best = ranked.filter(F.col("place") <= HOST_PATHS)
    return best.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias("paths"))


def extract(pages: DataFrame) -> DataFrame:
    """One row per row of `pages`: `page_id`, `url` and `text`, its blocks of main text joined by line ends."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, paths in zip(batch["html"], batch["paths"].to_pylist(), strict=True):
                page = Page(html.as_py() or "")
                own = {p for _, p in page.containers}
                path = next((p for p in paths or () if p in own), None)
                texts.append(page.text(page.containers[page.main_container()][1] if path is None else path))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    paths = stored(host_paths(rows), "host-paths").withColumnRenamed("host", "_host")
    both = rows.join(paths, host_of(F.col("url")) == F.col("_host"), "left")
    return both.select("page_id", "url", "html", "paths").mapInArrow(read, "page_id long, url string, text string")
