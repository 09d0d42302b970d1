"""Main text of web pages, with a wrapper inferred for every host.

A wrapper is a regular expression over blocks without alternatives.  It
starts as the first page of a host and is aligned with one page after the
other: elements that only one side has become optional, runs of like siblings
become repeated groups.  Each page is then matched with the wrapper of its
host, element by element.  Texts that stand in the same element on most pages
that have it, counted over all pages of the host, belong to its template; the
others are the page's own and make up its text.  Where pages
mark their articles, only these take part, and template texts are left out only
below elements whose names hint at a notice, advert or the like: recipes of one
host all have "Ingredients", and these belong to the article.
Tasks fold their own pages first, so a large host meets only as wrappers.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.text_arrays import text_slices

#: Elements whose content is never text of the article.
SKIPPED = set("nav header footer aside form script style noscript template iframe button select textarea svg menu dialog title head".split())
#: Class and id words that mark notices, adverts, menus and reader comments.
SKIPPED_WORDS = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|nav\w*|menu|breadcrumbs?"
                 r"|header|footer|sidebar|widget|related|share|social|comments?|replies|reply|disqus)")
SKIPPED_NAMES = re.compile(rf"(?:^|[-_ ]){SKIPPED_WORDS}(?:$|[-_ ])", re.I)
#: Words that say nothing about the content; ``comment-list`` marks comments, while ``share-price`` need not be about sharing.
NEUTRAL_WORDS = r"(?:area|bar|block|body|bottom|box|buttons?|container|content|form|group|inner|items?|left|links?|list|main|outer|panel|posts?|right|section|signup|slot|text|thread|top|unit|wrap|wrapper|[0-9]+)"
#: A whole class name or id made of such words only, with at least one that marks what is no article.
MARKED_NAME = re.compile(rf"(?:^| )(?:{NEUTRAL_WORDS}[-_]+)*{SKIPPED_WORDS}(?:[-_]+(?:{SKIPPED_WORDS}|{NEUTRAL_WORDS}))*(?:$| )", re.I)
BLOCKS = set("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()) | SKIPPED
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that end an open element of the same group, as HTML defines it.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b([^>]*)>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*+(?>\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Different pages, and share of those with the same element, that a text must stand on to count as template.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.5


#: Open elements up to which a page's nesting is kept; what lies deeper stands side by side there.
DEEPEST = 150


def parse(page: str) -> list:
    """A page as a tree: elements are ``[tag, names, children]``, texts are strings."""
    root: list = ["", "", []]
    open_elements = [root]
    flat: Counter[str] = Counter()  # open elements by tag that lie too deep to hold others

    def close(tags: set[str], barriers: set[str]) -> None:
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth][0] in tags:
                del open_elements[depth:]
                return
            if open_elements[depth][0] in barriers:
                return

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            open_elements[-1][2].append(page[at:token.start()])
        at = token.end()
        tag = (token[4] or "").lower()
        if not tag:
            continue
        if token[3]:
            if flat[tag]:
                flat[tag] -= 1
            else:
                close({tag}, set())
            continue
        if tag in IMPLIED_ENDS:
            close(IMPLIED_ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        elif tag in BLOCKS:
            close({"p"}, BLOCKS - {"p"})
        element = [tag, " ".join(a or b or c for a, b, c in NAMES.findall(token[5])) if "=" in token[5] else "", []]
        open_elements[-1][2].append(element)
        if tag not in VOID and not token[5].endswith("/"):
            if len(open_elements) < DEEPEST or _skipped(element) and len(open_elements) < 2 * DEEPEST:
                open_elements.append(element)
            else:
                flat[tag] += 1
    if at < len(page):
        open_elements[-1][2].append(page[at:])
    return root


def _skipped(element: list) -> bool:
    return element[0] in SKIPPED or bool(element[1] and element[0] not in ("html", "body", "main") and SKIPPED_NAMES.search(element[1]))


def block_tree(element: list, opened: set[int] = frozenset(), in_article: bool = False, doubtful: bool = True) -> list:
    """An element without skipped ones as ``[tag and names, parts, doubtful]``; parts are texts and blocks, in order.

    Inline elements belong to the text around them.  Numbers in names do not tell elements apart.
    Within an article, an element is skipped by name only if the whole name marks it.  One that a
    part of its name marks is ``doubtful``, with all below it: its template texts are left out.
    """
    parts: list = []
    text: list[str] = []

    def end_text() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            parts.append(joined)

    def read(parent: list) -> None:
        for kid in parent[2]:
            if isinstance(kid, str):
                text.append(html.unescape(kid.replace("\0", " ")).replace("\0", " "))
            elif kid[0] == "br":
                text.append(" ")
            elif (kid[0] in SKIPPED or MARKED_NAME.search(kid[1]) if in_article else _skipped(kid)) and id(kid) not in opened:
                end_text()
            elif kid[0] in BLOCKS:
                end_text()
                parts.append(block_tree(kid, opened, in_article, doubtful or bool(SKIPPED_NAMES.search(kid[1])) and id(kid) not in opened))
            else:
                read(kid)

    read(element)
    end_text()
    return [f"{element[0]}.{re.sub(r'[0-9]+', '9', element[1])}", parts, doubtful]


def text_hash(text: str) -> int:
    """A signed 64-bit hash."""
    return int.from_bytes(xxhash.xxh3_64_digest(text), signed=True)


def texts_of(block: list, template: dict[int, set[int]] | None = None) -> Iterator[str]:
    """Texts of a block and those within it, in order; ``template`` holds hashes of texts to leave out of doubtful blocks, by the block's ``id``."""
    fixed = template.get(id(block)) if template and block[2] else None
    for part in block[1]:
        if not isinstance(part, str):
            yield from texts_of(part, template)
        elif not fixed or text_hash(part) not in fixed:
            yield part


def to_wrapper(block: list, with_blocks: bool = True) -> dict[str, Any]:
    """The wrapper that matches exactly this block, with the blocks that each element stands for if asked."""
    wrapper: dict[str, Any] = {"is": block[0], "optional": False, "repeated": False, "kids": []}
    if with_blocks:
        wrapper["blocks"] = [block]
    kids = wrapper["kids"]
    for part in block[1]:
        if isinstance(part, str):
            continue
        kid = to_wrapper(part, with_blocks)
        # A child joins the group it repeats: the last child, or the last two or three.
        period = next((n for n in (1, 2, 3) if len(kids) >= n and kids[-n]["is"] == kid["is"]), 0)
        if period:
            align(kids[-period], kid)
            for member in kids[-period:]:
                member["repeated"] = True
        else:
            kids.append(kid)
    return wrapper


def pair_up(left: list[dict], right: list[dict]) -> Iterator[tuple[dict | None, dict | None]]:
    """Pair like elements of two lists of siblings, in order; None stands for a missing counterpart.

    Where the next two differ, the side whose counterpart is nearer skips to it.
    Elements of one tag whose names occur on one side only, such as the title of
    an article as an id, are counterparts too.
    """
    i = j = 0
    names = {kid["is"] for kid in left} & {kid["is"] for kid in right}

    def ahead(name: str, kids: list[dict], start: int) -> int:
        return next((k - start for k in range(start, len(kids)) if kids[k]["is"] == name), len(kids)) if name in names else len(kids)

    while i < len(left) and j < len(right):
        a, b = left[i]["is"], right[j]["is"]
        if a != b:
            skip_left, skip_right = ahead(b, left, i), ahead(a, right, j)
            if skip_left < len(left) and (skip_left <= skip_right or skip_right == len(right)):
                yield from ((kid, None) for kid in left[i:i + skip_left])
                i += skip_left
            elif skip_right < len(right):
                yield from ((None, kid) for kid in right[j:j + skip_right])
                j += skip_right
            elif a.partition(".")[0] != b.partition(".")[0]:
                yield left[i], None
                yield None, right[j]
                i, j = i + 1, j + 1
                continue
        yield left[i], right[j]
        i, j = i + 1, j + 1
    yield from ((kid, None) for kid in left[i:])
    yield from ((None, kid) for kid in right[j:])


def align(a: dict, b: dict) -> dict:
    """Widen wrapper ``a`` to match whatever either of two wrappers of like elements matches."""
    if a["is"] != b["is"]:
        a["is"] = a["is"].partition(".")[0] + ".*"
    a["optional"] |= b["optional"]
    a["repeated"] |= b["repeated"]
    if "blocks" in a:
        a["blocks"] += b["blocks"]
    kids = []
    for left, right in pair_up(a["kids"], b["kids"]):
        if left and right:
            kids.append(align(left, right))
        else:
            kids.append(left or right)
            kids[-1]["optional"] = True
    a["kids"] = kids
    return a


def number(wrapper: dict, first: int = 0) -> int:
    """Number an element and those within it from ``first``, in order; return the next free number."""
    wrapper["element"] = first
    first += 1
    for kid in wrapper["kids"]:
        first = number(kid, first)
    return first


def match(wrapper: dict, page: dict) -> Iterator[tuple[int, list]]:
    """Each block of a page that the wrapper of its host matches, with the number of its element."""
    for block in page["blocks"]:
        yield wrapper["element"], block
    for of_host, of_page in pair_up(wrapper["kids"], page["kids"]):
        if of_host and of_page:
            yield from match(of_host, of_page)


def find_articles(element: list, opened: set[int]) -> list[list]:
    """The outermost articles below an element, in order.

    Layout often carries names such as ``has-sidebar``, so where no article
    stands elsewhere, skipped elements are searched too.  The one whose articles
    hold most text is layout if that is more than all text outside; it and the
    like elements within it join ``opened``, the elements to read in spite of their names.
    """
    found: list[list] = []
    closed: list[list] = []

    def find(parent: list) -> None:
        for kid in parent[2]:
            if isinstance(kid, str):
                continue
            if not _skipped(kid):
                found.append(kid) if kid[0] in ("article", "main") else find(kid)
            elif kid[0] not in SKIPPED or kid[0] == "form":
                closed.append(kid)

    find(element)
    if found or not closed:
        return found
    most, chosen = sum(map(len, texts_of(block_tree(element, opened)))), set()
    for kid in closed:
        within = {id(kid)}
        articles = [kid] if kid[0] == "article" else find_articles(kid, within)
        size = sum(len(text) for article in articles for text in texts_of(block_tree(article, within)))
        if size > most:
            most, found, chosen = size, articles, within
    opened |= chosen
    return found


def content(page: str) -> list:
    """The blocks of the page's articles, or of its whole body where it marks none."""
    root = parse(page)
    opened: set[int] = set()
    articles = find_articles(root, opened)
    for article in articles:
        if article[0] == "main":
            find_articles(article, opened)
    return [".", [block_tree(article, opened, True, False) for article in articles], False] if articles else block_tree(root)


def main_text(page: str, wrapper: dict | None = None, template: dict[int, set[int]] | None = None) -> str:
    """Text blocks of the page's content that are not template of its host; ``template`` holds hashes of texts by element."""
    blocks = content(page)
    if not wrapper or not template:
        return "\n".join(texts_of(blocks))
    fixed = {id(block): template[element] for element, block in match(wrapper, to_wrapper(blocks)) if element in template}
    return "\n".join(texts_of(blocks, fixed))


def doubtful_texts(page: str, wrapper: dict) -> tuple[int, set[tuple[int, int | None]]]:
    """A hash of the page's texts, and each element that may hold template texts with the hash of each text in it, and with None."""
    blocks = content(page)
    found: set[tuple[int, int | None]] = set()
    for element, block in match(wrapper, to_wrapper(blocks)):
        if block[2]:
            found.add((element, None))
            found.update((element, text_hash(part)) for part in block[1] if isinstance(part, str))
    return text_hash("\n".join(texts_of(blocks))), found


def host_of(url_col: str) -> Column:
    """The host of a URL in lower case; empty for NULL."""
    rest = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(url_col, F.lit(""))), "^[a-z]+://", ""), "/.*$", "")
    return F.regexp_replace(rest, "^.*@", "")


def infer_wrappers(pages: DataFrame, groups: int = 64) -> DataFrame:
    """Return ``host, wrapper`` (JSON) for every host of ``host, html`` rows, aligned over all of its pages."""

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}

        def drain() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_pydict({"host": pa.array(list(known), pa.string()), "wrapper": pa.array(map(json.dumps, known.values()), pa.string())})
            known.clear()
            return rows

        for batch in text_slices(batches, "html"):
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                wrapper = to_wrapper(content(page or ""), with_blocks=False)
                known[host] = align(known[host], wrapper) if host in known else wrapper
            if len(known) > 5_000:
                yield drain()
        yield drain()

    def one_row(rows: pa.Table, finish: Callable[[dict], Any]) -> pa.Table:
        merged = reduce(align, map(json.loads, sorted(rows["wrapper"].to_pylist())))
        finish(merged)
        return pa.table({"host": rows["host"].slice(0, 1), "wrapper": [json.dumps(merged)]})

    def join(rows: pa.Table) -> pa.Table:
        return one_row(rows, lambda merged: None)

    def join_all(rows: pa.Table) -> pa.Table:
        return one_row(rows, number)

    schema = "host string, wrapper string"
    folded = pages.select("host", "html").mapInArrow(fold, schema)
    halfway = folded.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(groups))).groupBy("host", "part").applyInArrow(join, schema)
    return halfway.groupBy("host").applyInArrow(join_all, schema)


def template_texts(matched: DataFrame) -> DataFrame:
    """Return ``host, template`` for every host with template texts: pairs of an element's number and a text's hash.

    ``matched`` holds ``host, html, wrapper``.  Every page counts; those with the same texts count as one.
    """

    def observe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers = KnownWrappers()
        for batch in text_slices(batches, "html"):
            rows: list[tuple] = []
            for host, page, wrapper in zip(*(batch.column(name).to_pylist() for name in ("host", "html", "wrapper")), strict=True):
                digest, found = doubtful_texts(page or "", wrappers[wrapper])
                rows += ((host, element, text, digest) for element, text in found)
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)], names=["host", "element", "text", "page"])

    seen = matched.mapInArrow(observe, "host string, element int, text long, page long")
    counts = seen.distinct().groupBy("host", "element", "text").agg(F.count("*").alias("pages"))
    # The row without a text counts the pages that have the element.
    having = F.max(F.when(F.col("text").isNull(), F.col("pages"))).over(Window.partitionBy("host", "element"))
    frequent = counts.where(F.col("text").isNull() | (F.col("pages") >= TEMPLATE_PAGES)).withColumn("having", having)
    template = frequent.where(F.col("text").isNotNull() & (F.col("pages") >= TEMPLATE_SHARE * F.col("having")))
    return template.groupBy("host").agg(F.collect_list(F.struct("element", "text")).alias("template"))


class KnownWrappers(dict):
    """Wrappers by their JSON, each read once while there are few."""

    def __missing__(self, wrapper: str) -> dict:
        if len(self) > 1_000:
            self.clear()
        self[wrapper] = json.loads(wrapper)
        return self[wrapper]


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every page.

    NULL and empty pages have an empty text.  Pages with a NULL URL share one
    host.  Repeated rows are extracted each for itself.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers, templates = KnownWrappers(), {}
        for batch in text_slices(batches, "html"):
            texts = []
            for host, page, wrapper, row in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), batch.column("wrapper").to_pylist(), batch.column("template"), strict=True):
                if wrapper is None:
                    texts.append(main_text(page or ""))
                    continue
                if host not in templates:
                    templates = {} if len(templates) > 1_000 else templates
                    templates[host] = defaultdict(set)
                    for pair in row.as_py():
                        templates[host][pair["element"]].add(pair["text"])
                texts.append(main_text(page or "", wrappers[wrapper], templates[host]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    rows = rows.withColumn("host", host_of("url"))
    wrappers = infer_wrappers(rows)
    # Both joins deal the pages by host in the same way, so they are shuffled once.
    templates = template_texts(rows.join(wrappers, "host", "left"))
    matched = rows.join(wrappers.join(templates, "host"), "host", "left")
    return matched.mapInArrow(read, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
