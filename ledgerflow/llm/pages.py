"""Main text of web pages, by markup and by differencing pages with near addresses.

Markup decides where it can: menus, headers, footers, sidebars, notices, adverts, forms,
scripts, styles and comments go, and the blocks of an article stay.  All other blocks are
lines of the page outside any article.  Addresses without their fragments are sorted within
each host; the lines of a page and of those with the nearest address on either side are aligned
by their longest common subsequence, and lines that they share are template text.  A page
without an article keeps its lines that neither neighbour shares.

Null and empty pages have no text.  Repeated rows of one address, and addresses with the same
lines, say nothing about the template and are not compared: the next other page is.  A page
alone on its host keeps all its lines.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import bounded, table
from ledgerflow.operators.ordered import previous_row

# What is left open runs to the end of the page, as in a browser, so each tag is read once.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
                 r"|<(/?)([a-z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.I | re.S)
INLINE = {*("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
            "strike strong sub sup time tt u var wbr").split()}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
DROPPED = {*"head nav header footer aside form button select menu dialog iframe object audio video canvas title".split()}
ARTICLE = {"article", "main"}
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Words for layout count as whole names only: "no-sidebar" tells of a page, not of a sidebar.
LAYOUT = re.compile(r"(?:^|\s)(?:banner|complementary|contentinfo|footer|header|menu|nav\w*|sidebar|toolbar|widget)(?:$|\s)", re.I)
EXTRAS = (r"(?:ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|modal|newsletter|notice|popup|promo\w*|related|share|sharing"
          r"|social|sponsor\w*|subscribe)")
TEMPLATE = re.compile(rf"(?:^|[\s_-]){EXTRAS}(?:$|[\s_-])", re.I)
# Elements of these very names hold articles of their own, such as comments and teasers.
OTHERS = re.compile(rf"(?:^|\s){EXTRAS}(?:$|\s)", re.I)
# Parts of a text are often named by what they tell of, and headings have ids to link to.
TEXT_PARTS = {*"h1 h2 h3 h4 h5 h6 p section blockquote figure table pre dl".split()}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}


def is_template(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is no part of a text, and whether it may still hold the page's article."""
    if tag in DROPPED:
        return True, tag == "form"
    names = " ".join("".join(values) for kind, *values in NAMED.findall(attributes) if kind.lower() != "id" or tag not in HEADINGS)
    others = OTHERS.search(names) is not None
    return others or bool(LAYOUT.search(names) or tag not in TEXT_PARTS and TEMPLATE.search(names)), not others


def blocks(html: str | None) -> tuple[list[str], list[str]]:
    """Text blocks inside articles, and all others that markup doesn't rule out."""
    inside, outside, text = [], [], []
    article, skipped, wrapper, depth, within, at = 0, "", False, 0, 0, 0

    def close() -> None:
        line = " ".join(unescape("".join(text)).split())
        if line:
            (inside if article else outside).append(line)
        text.clear()

    for tag in TAG.finditer(html or ""):
        if not skipped:
            text.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in VOID and name in INLINE:
            if name == "br" and not skipped:
                text.append(" ")
            continue
        if skipped and wrapper and name in ARTICLE and not (tag[2] or article or inside):
            # What seemed template holds the page's article.
            skipped = ""
        if skipped:
            within += name in ARTICLE and (-1 if tag[2] else 1)
            # A paragraph may stay open; the next block or the end of the article closes it.
            if within >= 0 and not (skipped == "p" and not tag[2] and name not in INLINE):
                if name == skipped and not tag[4].endswith("/"):
                    depth += -1 if tag[2] else 1
                    skipped = skipped if depth else ""
                continue
            skipped = ""
        if name not in INLINE:
            close()
        template = False
        if not tag[2] and name not in VOID and name not in ARTICLE and name not in ("html", "body"):
            template, may_wrap = is_template(name, tag[4])
        if template:
            skipped, depth, within, wrapper = name, 1, 0, may_wrap
        elif name in ARTICLE:
            article = max(0, article + (-1 if tag[2] else 1))
    if not skipped:
        text.append((html or "")[at:])
    close()
    return inside, outside


def mark(line: str) -> int:
    """A number of 64 bits that stands for the line when pages are compared."""
    return int.from_bytes(blake2b(line.encode(), digest_size=8).digest(), "little", signed=True)


def shared_lines(a: list, b: list) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    places: dict[object, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    ends, chains = [], []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def near_pages(pages: DataFrame) -> DataFrame:
    """``marks`` of the nearest pages ``before`` and ``after`` each address of a host.

    One page stands for each address, and one address for all with the same lines.
    """
    addresses = pages.where(F.size("marks") > 0).groupBy("host", "path").agg(F.max("marks").alias("marks"))
    ordered = previous_row(addresses.groupBy("host", "marks").agg(F.min("path").alias("path")), "host", ["path"], ["path", "marks"])
    after = ordered.where("has_prev").select("host", F.col("prev_path").alias("path"), F.col("marks").alias("after"))
    near = ordered.join(after, ["host", "path"], "left").select("host", "marks", F.col("prev_marks").alias("before"), "after")
    return addresses.join(near, ["host", "marks"]).drop("marks")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, its blocks two line feeds apart."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            found = [blocks(html) for html in batch.column("html").to_pylist()]
            # Packed, so that less is written than the pages themselves.
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id"), batch.column("url"),
                pa.array([zlib.compress("\n\n".join(inside or outside).encode(), 1) for inside, outside in found], pa.binary()),
                pa.array([bool(inside) for inside, _ in found], pa.bool_()),
                pa.array([[mark(line) for line in outside] for _, outside in found], pa.list_(pa.int64()))],
                ["page_id", "url", "packed", "article", "marks"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def text(packed: bytes, article: bool, marks: list[int], *others: list[int] | None) -> str:
            whole = zlib.decompress(packed).decode()
            if article or not any(others):
                return whole
            shared = set().union(*(shared_lines(marks, other) for other in others if other and other != marks))
            return "\n\n".join(line for i, line in enumerate(whole.split("\n\n")) if i not in shared)

        for batch in bounded(batches, "packed", 1 << 20):
            columns = (batch.column(name).to_pylist() for name in ("packed", "article", "marks", "before", "after"))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(
                [text(*row) for row in zip(*columns, strict=True)], pa.string())], ["page_id", "url", "text"])

    url = F.coalesce("url", F.lit(""))
    found = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
             .mapInArrow(read, "page_id long, url string, packed binary, article boolean, marks array<long>")
             .withColumn("host", F.lower(F.regexp_extract(url, r"^(?:\w+:)?//([^/?#]*)", 1)))
             .withColumn("path", F.regexp_extract(url, r"^(?:(?:\w+:)?//[^/?#]*)?([^#]*)", 1)).checkpoint())
    none = F.lit(None).cast("array<long>")
    return (found.where("article").withColumns({"before": none, "after": none})
            .unionByName(found.where("NOT article").join(near_pages(found), ["host", "path"], "left"))
            .drop("host", "path").mapInArrow(finish, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
