"""Main text of web pages by removing what a site repeats.

Every element outside running prose is hashed with all that it holds.  Spark
counts on how many different pages of a host each hash occurs, and elements
that recur on ``TEMPLATE_PAGES`` pages or more are the site's template: they are
cut out whole.  Inside an article that is not enough, as any sentence may recur
on a large site: there an element must be in ``TEMPLATE_SHARE`` of the host's
articles.  Pages that are copies of one article count once, so a syndicated text
is not mistaken for a menu; paragraphs and headings inside an article are never
counted.

Elements whose tag names them as menu, advert, comment section and the like, and
containers whose class, id or role does, go as well; that covers hosts with few
pages.  A name says nothing of a heading, a paragraph or words in a sentence, nor of
an element that holds the main text, such as a wrapper named after its layout.  If an
article is marked, its text is the result, else all that is left of the page.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder
from tidemark.sources.tables import load_table

TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.5

_BASE, _PRIME = 0x9E3779B97F4A7C15, (1 << 127) - 1

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr figcaption caption".split())
CONTAINERS = set("address article aside body center details dialog div dl fieldset figure footer form header html main menu nav ol section summary table tbody tfoot thead ul".split())
BLOCKS = PROSE | CONTAINERS | {"hr"}
#: Elements that hold no article text, and words in class, id or role that say the same of a container.
ASIDE_TAGS = set("head title script style noscript template nav footer aside form button select textarea iframe object svg menu dialog".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: An opening tag of the first kind ends an open element of the second kind, unless a container lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Page(HTMLParser):
    """Text pieces of a page in order (None: a block's edge) and the elements around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []
        self.tags: list[str] = []
        self.aside: list[bool] = []
        self.named: list[bool] = []
        self.parents: list[int] = []
        self.inside: list[bool] = []
        self.first: list[int] = []
        self.last: list[int] = []
        self.open: list[int] = []
        self.within: Counter[str] = Counter()
        self.feed(html)
        self.close()
        while self.open:
            self._end()
        self._keep_main()

    def _end(self) -> None:
        at = self.open.pop()
        self.within[self.tags[at]] -= 1
        self.last[at] = len(self.pieces)

    def _end_open(self, kinds: set[str]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.tags[self.open[depth]]
            if tag in kinds:
                while len(self.open) > depth:
                    self._end()
                return
            if tag in CONTAINERS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_open(ENDS.get(tag, set()) | {"p"})
            self.pieces.append(None)
        elif tag in ENDS:
            self._end_open(ENDS[tag])
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower()
        within = bool(self.open) and (self.inside[self.open[-1]] or self.tags[self.open[-1]] == "article")
        self.parents.append(self.open[-1] if self.open else -1)
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.within[tag] += 1
        by_tag = tag in ASIDE_TAGS or tag == "header" and not within
        by_name = tag in CONTAINERS - {"html", "body", "main"} and bool(names) and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", names))
        self.aside.append(by_tag or by_name)
        # some sites wrap the whole page in a form
        self.named.append(not by_tag or tag == "form")
        self.inside.append(within)
        self.first.append(len(self.pieces))
        self.last.append(-1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.within[tag] > 0:
            while self.tags[self.open[-1]] != tag:
                self._end()
            self._end()
        if tag in BLOCKS:
            self.pieces.append(None)

    def handle_data(self, data: str) -> None:
        # of an article's own header only the headings are text
        if self.within["header"] > 0 and not any(self.within[f"h{level}"] > 0 for level in range(1, 7)):
            return
        self.pieces.append(data)

    def text(self, start: int, end: int, cut: list[tuple[int, int]] = ()) -> str:
        """Blocks between two pieces, one a line, without the stretches in ``cut``."""
        blocks, now, at = [], [], start
        for low, high in [*sorted(cut), (end, end)]:
            for piece in self.pieces[at : max(at, min(low, end))]:
                if piece is None:
                    blocks.append(now)
                    now = []
                else:
                    now.append(piece)
            at = max(at, high)
        return "\n".join(line for block in [*blocks, now] if (line := " ".join("".join(block).split())))

    def _marks(self, at: int) -> list[int]:
        """The element and those around it that are marked as aside."""
        found = []
        while at >= 0:
            if self.aside[at]:
                found.append(at)
            at = self.parents[at]
        return found

    def _main(self) -> list[int]:
        """The main element, if it has text."""
        found = [at for at, tag in enumerate(self.tags) if tag == "main"][:1]
        return [at for at in found if any(piece and piece.strip() for piece in self.pieces[self.first[at] : self.last[at]])]

    def _keep_main(self) -> None:
        """Take back marks by name around the main element, and around an article that
        has the only main heading or more text than all that isn't marked."""
        main = self._main()
        for at in main:
            self._unmark(at)
        start, end = (self.first[main[0]], self.last[main[0]]) if main else (0, len(self.pieces))
        hidden = [at for at, tag in enumerate(self.tags) if tag == "article" and not self.inside[at] and start <= self.first[at] < end]
        hidden = [at for at in hidden if (marks := self._marks(at)) and all(self.named[mark] for mark in marks)]
        if hidden:
            texts = {at: self.text(self.first[at], self.last[at]) for at in hidden}
            longest = max(hidden, key=lambda at: len(texts[at]))
            heads = [at for at, tag in enumerate(self.tags) if tag == "h1" and start <= self.first[at] < end]
            own = [at for at in heads if self.first[longest] <= self.first[at] < self.last[longest]]
            rest = self.text(start, end, [(max(start, self.first[at]), self.last[at]) for at, aside in enumerate(self.aside) if aside and start <= self.first[at] < end])
            if own == heads != [] or len(texts[longest]) > len(rest):
                self._unmark(longest)

    def _unmark(self, at: int) -> None:
        for mark in self._marks(at):
            self.aside[mark] = not self.named[mark]

    def articles(self) -> list[int]:
        """The outermost articles that aren't aside, of the main element if there is one, or else that element."""
        main = self._main()
        start, end = (self.first[main[0]], self.last[main[0]]) if main else (0, len(self.pieces))
        found = [at for at, tag in enumerate(self.tags) if tag == "article" and not self.inside[at] and not self._marks(at)]
        # a main element may also lie inside the article
        return [at for at in found if start <= self.first[at] < end or main and self.first[at] <= start < self.last[at]] or main

    def _lines(self) -> tuple[list[int], list[int], list[int]]:
        """Where each line of text begins, running hashes of all lines, and the powers that cut them."""
        starts, hashes, powers, begin = [], [0], [1], 0
        for at, piece in enumerate([*self.pieces, None]):
            if piece is None:
                if line := " ".join("".join(self.pieces[begin:at]).split()):
                    starts.append(begin)
                    hashes.append((hashes[-1] * _BASE + xxhash.xxh3_128_intdigest(line)) % _PRIME)
                    powers.append(powers[-1] * _BASE % _PRIME)
                begin = at + 1
        return starts, hashes, powers

    def subtrees(self) -> Iterator[tuple[int, int, bool]]:
        """Number and hash of each element that may be part of a template, and whether it lies in an article.

        An element's hash comes from those of its lines in one step, however deep it is nested."""
        main = self.articles()
        spans = [(self.first[at], self.last[at]) for at in main]
        starts, hashes, powers = self._lines()
        for at, tag in enumerate(self.tags):
            if at in main or tag in ("html", "body", "head", "article", "main"):
                continue
            if tag in CONTAINERS or tag in PROSE and not self.inside[at]:
                begin, end = bisect_left(starts, self.first[at]), bisect_left(starts, self.last[at])
                if begin < end:
                    within = any(low <= self.first[at] < high for low, high in spans)
                    lines = (hashes[end] - hashes[begin] * powers[end - begin]) % _PRIME
                    yield at, xxhash.xxh3_64_intdigest(f"{tag} {within} {end - begin} {lines}") - (1 << 63), within

    def main_text(self, templates: set[int]) -> str:
        cut = [(self.first[at], self.last[at]) for at, digest, _ in self.subtrees() if digest in templates] if templates else []
        cut += [(self.first[at], self.last[at]) for at in range(len(self.tags)) if self.aside[at]]
        spans = [(self.first[at], self.last[at]) for at in self.articles()] or [(0, len(self.pieces))]
        texts = (self.text(start, end, [(max(low, start), min(high, end)) for low, high in cut if low < end and high > start]) for start, end in spans)
        return "\n".join(text for text in texts if text)


def _subtree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page_id, host, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "host", "html"))):
            page = Page(html)
            spans = [(page.first[at], page.last[at]) for at in page.articles()] or [(0, len(page.pieces))]
            article = xxhash.xxh3_64_intdigest("\n".join(page.text(*span) for span in spans)) - (1 << 63)
            # one row without an element stands for the page itself
            found = {(digest, within) for _, digest, within in page.subtrees()} | {(None, False)}
            rows += [(host, digest, within, article, page_id) for digest, within in found]
        types = {"host": pa.string(), "digest": pa.int64(), "within": pa.bool_(), "article": pa.int64(), "page_id": pa.int64()}
        columns = zip(*rows) if rows else [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types.values())], [*types])


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html or "").main_text(set(templates or ())) for html, templates in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    White space inside a block becomes one space and blocks are joined by line
    feeds.  A NULL page has an empty text.  Pages without a host share one,
    named by nothing; rows without an id keep what only the template count
    would remove.  Repeated rows are one page in that count, and each comes
    back.  An empty table gives an empty result.
    """
    given = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:\w+:)?//([^/?#]*)", 1)), F.lit(""))
    subtrees = given.where("page_id is not null and html is not null").select("page_id", host.alias("host"), "html").mapInArrow(
        _subtree_rows, "host string, digest long, within boolean, article long, page_id long"
    )
    folder = run_folder(pages.sparkSession, "templates")
    subtrees.write.parquet(f"{folder}/elements")
    subtrees = pages.sparkSession.read.schema(subtrees.schema).parquet(f"{folder}/elements")
    counted = subtrees.groupBy("host", "digest", "within", "article").count().groupBy("host", "digest", "within").agg(F.count("*").alias("pages"))
    articles = counted.where("digest is null").select("host", F.col("pages").alias("articles"))
    recurring = counted.where((F.col("pages") >= template_pages) & F.col("digest").isNotNull()).join(articles, "host")
    recurring = recurring.where(~F.col("within") | (F.col("pages") >= template_share * F.col("articles")))
    templates = subtrees.join(recurring.select("host", "digest"), ["host", "digest"]).groupBy("page_id").agg(F.collect_set("digest").alias("templates"))
    found = given.join(templates, "page_id", "left").select("page_id", "url", "html", "templates").mapInArrow(_text_rows, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(load_table(spark, tables_dir, "pages"))
