"""Main text of web pages, without the parts a site repeats on its pages.

A page's menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
left out by their element, role or class. For what such names don't show, each block element is hashed
with all it holds, and Spark counts per host on how many different pages each hash occurs. A subtree that
recurs on many of them belongs to the site's template and is deleted. Paragraphs and headings inside
an article always stay, since pages also copy and quote each other.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.llm.tables import join_counted, stored
from lampkit.llm.words import slices

#: A subtree is template if it is on this share of its host's different pages, and on so many at least.
TEMPLATE_SHARE = 0.3
TEMPLATE_PAGES = 4

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
BLOCKS = PARAGRAPHS | set("html body main article section div ul ol li dl dt dd table thead tbody tfoot tr caption figure figcaption "
                          "address details summary hgroup center header footer nav aside form fieldset".split())
#: Elements, roles and names whose content isn't main text. A class or id has such a name if it is one or ends in one, as
#: site-notice does. A class that begins with a word of state, as has-sidebar does, tells what is near the element.
LEFT_OUT = set("head title script style noscript template nav footer aside form button select textarea input iframe svg canvas object dialog menu".split())
LEFT_OUT_ROLES = set("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
LEFT_OUT_NAMES = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo menu nav navbar navigation breadcrumb breadcrumbs "
                     "masthead footer sidebar cookie cookies consent gdpr notice notices popup modal newsletter subscribe comment comments disqus "
                     "share sharing social related pagination toolbar".split())
STATE_WORDS = set("has have with without no not is are show hide".split())
#: An element that an opening one of the same set closes.
_CLOSES = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]


class _Element:
    """An open element. What is in an inline element counts as its block's, so ``parts`` is the block's list."""

    __slots__ = ("tag", "out", "named", "area", "first", "parts")

    def __init__(self, tag: str, out: bool, named: bool, area: int, first: int, parts: list[str]):
        self.tag, self.out, self.named, self.area, self.first, self.parts = tag, out, named, area, first, parts


class PageReader(HTMLParser):
    """Reads one page into blocks of text and, on the way, the hashes and places of its block elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, False, 0, 0, [])]
        self.opened: Counter[str] = Counter()
        self.line: list[str] = []
        self.blocks: list[tuple[int, str]] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.areas = {0}

    def _end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.blocks.append((self.open[-1].area, text))

    @staticmethod
    def _names(value: str) -> set[str]:
        """The names in a class or id: each whole, and its last word if it has several."""
        names = set()
        for name in value.lower().split():
            words = re.split(r"[^a-z]+", name)
            if words[0] not in STATE_WORDS:
                names |= {name, words[-1]}
        return names

    def _named_out(self, tag: str, attrs: list, area: int) -> bool:
        """Whether a role, class or id says that the element isn't main text. The id of a heading or paragraph is a link target."""
        if tag in ("html", "body"):
            return False
        for name, value in attrs:
            if not value or name not in ("class", "id", "role") or (name == "id" and tag in PARAGRAPHS):
                continue
            names = set(value.lower().split()) if name == "role" else self._names(value)
            if names & (LEFT_OUT_ROLES if name == "role" else LEFT_OUT_NAMES) or ("header" in names and area < 2 and tag not in PARAGRAPHS):
                return True
        return False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.line.append(" ")
            return
        closed = next((c for c in _CLOSES if tag in c), {"p"} if tag in BLOCKS else set())
        if any(self.opened[c] for c in closed):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in closed:
                    self._close(i)
                    break
                if self.open[i].tag in BLOCKS and self.open[i].tag not in PARAGRAPHS:
                    break
        above = self.open[-1]
        # A name doesn't leave out the page's article, only what stands around it.
        inherited = above.out and not (above.named and tag in ("main", "article") and 2 not in self.areas)
        by_tag, named = tag in LEFT_OUT or (tag == "header" and above.area < 2), self._named_out(tag, attrs, above.area)
        out = inherited or by_tag or named
        if tag in BLOCKS or out != above.out:
            self._end_block()
        elif tag in ("td", "th"):
            self.line.append(" ")
        area = above.area if out else max(above.area, {"main": 1, "article": 2}.get(tag, 0))
        self.areas.add(area)
        self.opened[tag] += 1
        parts = [] if tag in BLOCKS or out != above.out else above.parts
        parts.append(tag)
        self.open.append(_Element(tag, out, above.named if inherited else named and not by_tag, area, len(self.blocks), parts))

    def handle_endtag(self, tag: str) -> None:
        if not self.opened[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._close(i)
                return
            if tag not in BLOCKS and self.open[i].tag in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].out:
            self.line.append(data)
            self.open[-1].parts.append(data)

    def _close(self, i: int) -> None:
        """Close the elements from place ``i`` on."""
        while len(self.open) > i:
            e = self.open[-1]
            if e.tag in BLOCKS and not e.out:
                self._end_block()
            self.open.pop()
            self.opened[e.tag] -= 1
            if e.out or e.parts is self.open[-1].parts:
                continue
            own = " ".join("\x00".join(e.parts).split())
            self.open[-1].parts.append(blake2b(own.encode("utf-8", "replace"), digest_size=8).hexdigest())
            fixed = e.tag in ("html", "body", "main", "article") or (e.area == 2 and e.tag in PARAGRAPHS)
            if e.tag in BLOCKS and not fixed and len(self.blocks) > e.first:
                self.subtrees.append((int(self.open[-1].parts[-1], 16) - (1 << 63), e.first, len(self.blocks)))

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def read(self, html: str) -> tuple[list[str], list[tuple[int, int, int]]]:
        """The main text's blocks, and (hash, first block, end) of the subtrees.

        The blocks are those of articles if the page has any, else of its main part, else all.
        """
        cut = html.rfind("<")
        if cut > html.rfind(">") and re.match(r"</?[A-Za-z]|<!|<$", html[cut:]):
            html = html[:cut]  # the page ends within a tag
        self.feed(html)
        self.close()
        self._end_block()
        self._close(1)
        area = max(self.areas)
        places = list(accumulate((a == area for a, _ in self.blocks), initial=0))
        return [text for a, text in self.blocks if a == area], [(h, places[first], places[end]) for h, first, end in self.subtrees]


def host_of(url: Column) -> Column:
    """Host of an address in lower case, without port and ``www.``; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1), F.lit(""))


_READ = pa.struct([("page", pa.int64()), ("blocks", pa.list_(pa.string())), ("subtrees", pa.list_(pa.int64())),
                   ("firsts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])


def read_pages(pages: pa.Array) -> pa.Array:
    """A hash of each page's main text, its blocks, and the hashes and places of its subtrees."""
    rows = []
    for html in pages.to_pylist():
        blocks, subtrees = PageReader().read(html or "")
        blocks = [b.encode("utf-8", "replace") for b in blocks]
        hashes, firsts, ends = zip(*subtrees, strict=True) if subtrees else ((), (), ())
        rows.append({"page": int.from_bytes(blake2b(b"\n".join(blocks), digest_size=8).digest(), "big", signed=True),
                     "blocks": blocks, "subtrees": hashes, "firsts": firsts, "ends": ends})
    return pa.array(rows, _READ)


def site_templates(found: DataFrame) -> DataFrame:
    """(host, template): the hashes of the subtrees that recur on a host's pages (host, page, subtrees).

    Pages with the same main text count once. A host's list is short: as each hash is on a fixed share
    of the pages, there are at most as many as a few pages have subtrees.
    """
    hosts = found.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = (found.select("host", "page", F.explode("subtrees").alias("subtree")).distinct()
              .groupBy("host", "subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= TEMPLATE_PAGES))
    return stored(counts.join(hosts, "host").filter(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
                  .groupBy("host").agg(F.collect_list("subtree").alias("template")), "site_templates")


def without_template(blocks: pa.Array, subtrees: pa.Array, firsts: pa.Array, ends: pa.Array, templates: pa.Array) -> pa.Array:
    """Each page's blocks as one text, less those in a subtree of the template."""
    bounds, places, known = (x.offsets.to_numpy() for x in (blocks, subtrees, templates))
    hashes, firsts, ends, template = (x.values.to_numpy() for x in (subtrees, firsts, ends, templates))
    kept = np.ones(len(blocks.values), bool)
    for i in range(len(blocks)):
        a, b = places[i], places[i + 1]
        for k in a + np.flatnonzero(np.isin(hashes[a:b], template[known[i]:known[i + 1]])):
            kept[bounds[i] + firsts[k]:bounds[i] + ends[k]] = False
    left = np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(left, blocks.values.filter(pa.array(kept))), "\n\n")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The pages with ``main_text``, their blocks in order joined by an empty line, in place of the html.

    A null or empty page has an empty text; pages without an address share one host. Other columns stay;
    one named ``main_text`` is replaced. Each page is parsed once.
    """
    def read(pages: pa.Array) -> pa.Array:
        return pa.concat_arrays([read_pages(x) for x in slices(pages)] or [read_pages(pages)])

    kept = [c for c in pages.columns if c not in ("main_text", html)]
    reader = F.arrow_udf(read, "struct<page:bigint,blocks:array<string>,subtrees:array<bigint>,firsts:array<int>,ends:array<int>>").asNondeterministic()
    found = stored(pages.select(F.struct(*kept).alias("_page"), host_of(F.col(url)).alias("host"), reader(F.col(html)).alias("s"))
                   .select("_page", "host", "s.*"), "page_blocks")
    template = F.coalesce("template", F.array().cast("array<bigint>"))
    text = F.arrow_udf(without_template, "string")("blocks", "subtrees", "firsts", "ends", template)
    return join_counted(found, site_templates(found), ["host"]).select("_page.*", text.alias("main_text"))
