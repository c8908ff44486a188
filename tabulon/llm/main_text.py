"""Extract a page's main text as its best-scoring run of words and tags.

A page is a sequence of words and tags.  Words score positive, tags score what
labelled pages taught; one linear scan finds the contiguous run with the highest
sum.  Elements that never hold main text, such as menus, forms and scripts, are
taken out before, unless they enclose the article or most of the page.  Weights
are learnt from whole pages, with those elements, so that the scan also leaves
out surroundings whose names nobody listed.
"""

from __future__ import annotations

import html
import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import ship_package

PART = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)|<[!?/]?[a-zA-Z](?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^<>])*+>", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][\w-]*)")
CLASS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
#: Tags within a line of text; all others end a block.
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
CONTAINERS = {"div", "section", "span"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and whole names in a class, id or role, that mark what is not main text.
LEFT_OUT = set("nav header footer aside form button select dialog title".split())
LEFT_OUT_NAMES = set(
    "ad ads advert advertisement banner comment comments cookie cookies menu navigation newsletter notice promo related share sidebar social "
    "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu nav-menu newsletter-signup "
    "related-articles related-posts sponsored cookie-bar adsbygoogle user-comments share-buttons sidebar-left sidebar-right site-navigation social-links social-share".split()
)
#: Left out however many of the page's words they hold: a short page may have a long menu.
MENUS = set("nav footer button select title".split())
#: Their ids are often made from their own words.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Labelled pages to learn from, and passes over them.
LABELLED_PAGES, PASSES = 400, 40
#: While learning, words outside the labelled run count this many times, and words within it as
#: many times less, so that longer adverts and shorter paragraphs than those seen do not matter.
MARGIN = 4.0
#: Tags that no labelled page taught anything about.
UNKNOWN_TAG = 0.0


def parts(page: str) -> list[tuple[str, str]]:
    """(tag, text) pieces in order: a tag such as `p` or `/p` with its source, or "" with text.

    Comments, scripts and styles are dropped.
    """
    out, at = [], 0
    for m in PART.finditer(page):
        if m.start() > at:
            out.append(("", page[at : m.start()]))
        if tag := not m[1] and TAG.match(m[0]):
            out.append((tag[1] + tag[2].lower(), m[0]))
        at = m.end()
    return [*out, ("", page[at:])] if at < len(page) else out


def taught(tag: str, source: str) -> str:
    """What a weight belongs to: a tag, or a container by its first name; other containers may hold anything."""
    if tag.lstrip("/") not in CONTAINERS:
        return tag
    name = CLASS.search(source) if "=" in source else None
    return f"{tag}.{' '.join(filter(None, name.groups())).lower().partition(' ')[0]}" if name else ""


def scores(pieces: list[tuple[str, str]], weights: dict[str, float]) -> list[float]:
    """Each word scores 1, a tag its weight, the gap that a left-out element leaves nothing."""
    return [(weights.get(taught(tag, text), UNKNOWN_TAG) if text else 0.0) if tag else float(len(text.split())) for tag, text in pieces]


def best_run(values: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest positive sum; the first of equal ones."""
    best, run, start, found = 0.0, 0.0, 0, (0, 0)
    for i, value in enumerate(values):
        if run <= 0:
            run, start = 0.0, i
        run += value
        if run > best:
            best, found = run, (start, i + 1)
    return found


def labelled_run(pieces: list[tuple[str, str]]) -> tuple[int, int] | None:
    """The run that a page labels itself by its only article element."""
    starts = [i for i, (tag, _) in enumerate(pieces) if tag == "article"]
    ends = [i for i, (tag, _) in enumerate(pieces) if tag == "/article"]
    return (starts[0], ends[0]) if len(starts) == len(ends) == 1 and starts < ends else None


def outermost(pieces: list[tuple[str, str]]) -> set[str]:
    """Tags of elements that lie in no other element of these pieces, and end tags without a start."""
    found, end_of, i = set(), ends(pieces), 0
    while i < len(pieces):
        if pieces[i][0]:
            found.add(taught(*pieces[i]))
        if i in end_of:
            i = end_of[i] - 1
            found.add(taught(*pieces[i]))
        i += 1
    return found - {""}


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Tag weights under which the best run of labelled pages is the labelled one.

    Starts from 0 for every tag.  Where a run is too long, the outermost tags of
    what it has too much lose weight, the label's own among them; where it is too
    short, those of what it lacks gain.  What lies deeper, such as the list in a
    menu, may stand in an article too and stays neutral.  Ends when no page is
    wrong or `PASSES` are over.
    """
    weights: dict[str, float] = {}
    labelled = [(p, run) for p in map(parts, pages) if (run := labelled_run(p))]
    for _ in range(PASSES):
        wrong = 0
        for pieces, (a, b) in labelled:
            values = scores(pieces, weights)
            c, d = best_run([v if pieces[i][0] else v / MARGIN if a <= i < b else v * MARGIN for i, v in enumerate(values)])
            if text_of(pieces[a:b]) != text_of(pieces[c:d]):
                wrong += 1
                more = outermost(pieces[a : max(a, min(b, c))]) | outermost(pieces[min(b, max(a, d)) : b])
                less = {taught(*p) for p in pieces[c : min(a, d)] if p[0]} & outermost(pieces[:a]) | {taught(*p) for p in pieces[max(b, c) : d] if p[0]} & outermost(pieces[b:])
                if c < a < d:
                    less.add(pieces[a][0])
                for tag in more ^ less:
                    weights[tag] = weights.get(tag, UNKNOWN_TAG) + (1 if tag in more else -1)
        if not wrong:
            break
    return weights


def ends(pieces: list[tuple[str, str]]) -> dict[int, int]:
    """Where each element that ends does so: the place of its start tag and the one after its end tag."""
    found, started = {}, {}
    for i, (tag, _) in enumerate(pieces):
        if tag[:1] == "/":
            if own := started.get(tag[1:]):
                found[own.pop()] = i + 1
        elif tag:
            started.setdefault(tag, []).append(i)
    return found


def is_left_out(tag: str, source: str) -> bool:
    """Whether a start tag marks an element that is not main text."""
    if tag in LEFT_OUT:
        return True
    if "=" not in source or tag in HEADINGS or tag in VOID:
        return False
    return any(not LEFT_OUT_NAMES.isdisjoint((m[1] or m[2] or m[3] or "").lower().split()) for m in CLASS.finditer(source))


def content(pieces: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The pieces without elements that hold no main text; an element that never ends stays.

    So does one that encloses the page's only article (or else main) element or,
    unless that stands apart from it, most of the page's words.
    """
    end_of = ends(pieces)
    words = [0, *accumulate(0 if tag else len(text.split()) for tag, text in pieces)]
    marked = [[i for i in end_of if pieces[i][0] == tag] for tag in ("article", "main")]
    first = next((found[0] for found in marked if len(found) == 1), None)
    out, i = [], 0
    while i < len(pieces):
        tag, source = pieces[i]
        if tag and tag[0] != "/" and (end := end_of.get(i)) and is_left_out(tag, source):
            encloses = first is not None and i <= first < end
            apart = first is not None and (end <= first or end_of[first] <= i)
            most = not apart and tag not in MENUS and 2 * (words[end] - words[i]) > words[-1]
            if not encloses and not most:
                out.append(("hr", ""))
                i = end
                continue
        out.append(pieces[i])
        i += 1
    return out


def text_of(pieces: list[tuple[str, str]]) -> str:
    """The text of pieces, one line per block."""
    blocks, current = [], []
    for tag, source in pieces:
        if not tag or tag == "br":
            current.append(source if not tag else " ")
        elif tag.lstrip("/") not in INLINE:
            blocks.append(current)
            current = []
    lines = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, current])
    return "\n".join(line for line in lines if line)


def main_text(page: str | None, weights: dict[str, float]) -> str:
    pieces = content(parts(page or ""))
    start, end = best_run(scores(pieces, weights))
    return text_of(pieces[start:end])


def extract(pages: DataFrame, weights: dict[str, float], html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page; a null or empty page, or one without words, gives an empty text."""
    from pyspark.sql import types as T

    ship_package(pages.sparkSession)
    schema = T.StructType([f for f in pages.schema if f.name != text_col] + [T.StructField(text_col, T.StringType())])

    def run(batches):
        for batch in batches:
            found = pa.array([main_text(p, weights) for p in batch.column(html_col).to_pylist()], pa.string())
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != text_col}
            yield pa.RecordBatch.from_pydict(columns | {text_col: found})

    return pages.mapInArrow(run, schema)


def labelled_sample(pages: DataFrame, html_col: str = "html", count: int = LABELLED_PAGES) -> list[str]:
    """Up to `count` different pages with an article element, drawn by hash.

    The first pass gathers hashes only, so that no more than the drawn pages reach the driver.
    """
    labelled = pages.select(F.col(html_col).alias("html")).filter(F.col("html").contains("</article>")).withColumn("hash", F.xxhash64("html"))
    if not (drawn := [r.hash for r in labelled.select("hash").orderBy("hash").limit(count).collect()]):
        return []
    found = labelled.filter(F.col("hash") <= drawn[-1]).groupBy("hash").agg(F.first("html").alias("html"))
    return [r.html for r in sorted(found.collect(), key=lambda r: r.hash)]


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, with weights learnt from pages that label theirs."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    found = extract(pages.select("page_id", "url", "html"), learn_weights(labelled_sample(pages)))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
