"""Main text of web pages, without the parts that a site repeats on its pages.

Every element below the body is hashed with all that it holds. Spark counts per host on how many different pages each
hash occurs; elements that recur on many of them are the site's template and are deleted. Each section of a host (the first
part of the path) is counted by itself too, so that its own template shows on a host of any size. Elements that HTML or their
class name mark as menus, notices, adverts, forms or comments go on any page.

Sites do repeat sentences inside articles. Paragraphs and headings there are template only if nearly all pages of the host have them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from parcelgrid.llm.storage import stored

#: An element is template if it occurs on at least this many different pages of a host or of one of its sections, and this share of them.
LEAST_PAGES = 5
LEAST_SHARE = 0.2
#: The same for running text of an article, where a wrong deletion costs real text.
TEXT_PAGES = 20
TEXT_SHARE = 0.95

#: Elements whose content is never text of the page.
RAW = ["script", "style", "noscript", "template", "svg", "math", "iframe", "object", "textarea", "title", "select"]
#: Elements that are no part of an article.
ASIDE = ["nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"]
#: Elements without an end tag.
VOID = ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"]
#: Elements inside a line of text.
INLINE = ["a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"]
#: Elements of running text.
PROSE = ["p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dd", "dt", "td", "th", "figcaption", "hr"]
#: Words in a class, id or role that mark what is no part of an article.
MARKED = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|nav|navbar|navigation|menu|"
    r"breadcrumbs?|sidebar|side-?bar|footer|masthead|site-?header|page-?header|share|sharing|social|related|recommended|newsletter|subscribe|"
    r"comments?|comment-?list|respond|disqus|complementary|contentinfo|search|pagination|pager)(?:$|[\s_-])")

#: Class names that say how a wrapper lays out its parts, not what it is.
_LAYOUT = re.compile(r"(?i)(?<!\S)(?:with|without|no|has|hide|show|toggle|left|right)-\S+")

# A quote opens a value only after an equals sign; any other is an ordinary character.
_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
_NAMED = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_HIDDEN = re.compile(r"(?i)(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none")
_SPACE = re.compile(r"\s+")
_CLOSED_BY = {"p": {*PROSE, "div", "article", "section", "ul", "ol", "dl", "table", "main", *ASIDE}, "li": {"li"},
              "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}


@dataclass(eq=False)
class Element:
    """An element with its children: elements and pieces of text in page order. ``running``: it is, or lies in, running text."""

    name: str
    marked: bool = False
    running: bool = False
    inner: list = field(default_factory=list)
    digest: int = 0


def parse(page: str) -> Element:
    """The page's elements. Unclosed elements end with their parent; stray end tags are ignored."""
    root = Element("body")
    stack, at, end = [root], 0, len(page)
    last = page.rfind(">") + 1  # no tag ends after it
    while at < end:
        found = _TOKEN.search(page, at, last)
        if found is None:
            stack[-1].inner.append(html.unescape(page[at:]))
            break
        if found.start() > at:
            stack[-1].inner.append(html.unescape(page[at: found.start()]))
        at = found.end()
        if found[2] is None:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                break
            continue
        name = found[2].lower()
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    del stack[depth:]
                    break
            continue
        if name in ("html", "body"):
            continue
        while len(stack) > 1 and name in _CLOSED_BY.get(stack[-1].name, ()):
            stack.pop()
        names = _LAYOUT.sub("", " ".join(a or b or c for a, b, c in _NAMED.findall(found[3])))
        element = Element(name, bool(names and MARKED.search(names)) or bool(_HIDDEN.search(found[3])), name in PROSE or stack[-1].running)
        stack[-1].inner.append(element)
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.end() if close else end
        elif name not in VOID and not found[3].endswith("/"):
            stack.append(element)
    return root


def hash_elements(root: Element) -> None:
    """Give every element the hash of its name and of all that it holds, white space aside."""
    order = [root]
    for element in order:
        order.extend(x for x in element.inner if isinstance(x, Element))
    for element in reversed(order):
        held = blake2b(element.name.encode(), digest_size=8)
        for x in element.inner:
            held.update(x.digest.to_bytes(8, "little", signed=True) if isinstance(x, Element) else " ".join(x.split()).encode(errors="replace"))
        element.digest = int.from_bytes(held.digest(), "little", signed=True)


def _main(root: Element, template: frozenset[int], anywhere: bool = False) -> tuple[list[Element], bool]:
    """The article elements outside the template (else main, else the whole body), and whether the page marks its article.

    ``anywhere``: look inside elements too whose class names speak against it.
    """
    for name in ("article", "main"):
        found, order = [], [root]
        while order:
            element = order.pop()
            if element.name == name:
                found.append(element)
            elif not (element.marked and not anywhere or element.name in ASIDE or element is not root and element.digest in template):
                order.extend(x for x in reversed(element.inner) if isinstance(x, Element))
        if found:
            return found, True
    return [root], False


def repeatable(root: Element) -> list[int]:
    """Hashes of all elements of the page that hold something, each once; no inline elements."""
    found, order = set(), [root]
    while order:
        element = order.pop()
        if element is not root and element.name not in INLINE and element.inner:
            found.add(element.digest)
        order.extend(x for x in element.inner if isinstance(x, Element))
    return sorted(found)


def main_text(root: Element, template: frozenset[int] = frozenset(), everywhere: frozenset[int] = frozenset()) -> str:
    """Blocks of text of the page's main part, joined by an empty line.

    ``template`` holds hashes of elements to leave out, ``everywhere`` those to leave out of an article's running text too.
    """
    text = _text(*_main(root, template), template, everywhere)
    return text or _text(*_main(root, template, anywhere=True), template, everywhere)


def _text(tops: list[Element], marked: bool, template: frozenset[int], everywhere: frozenset[int]) -> str:
    blocks, block = [], []

    def close() -> None:
        text = _SPACE.sub(" ", "".join(block)).strip()
        if text:
            blocks.append(text)
        block.clear()

    order: list = list(reversed(tops))
    while order:
        x = order.pop()
        if x is None:
            close()
        elif isinstance(x, str):
            block.append(x)
        elif x.name == "br":
            block.append(" ")
        elif x in tops or not (x.marked or x.name in ASIDE or x.name in RAW or x.digest in (everywhere if marked and x.running else template)):
            inline = x.name in INLINE
            if not inline:
                close()
            order.extend([*([] if inline else [None]), *reversed(x.inner)])
    close()
    return "\n\n".join(blocks)


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, section, html) -> (host, section, template, everywhere), one row per section.

    ``template``: hashes of elements on many different pages of the host or the section; ``everywhere``: on nearly all of the host.

    Pages with the same main text count once, so copies of a page do not make its text a template.
    """
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites, texts, hashes = [], [], []
            for host, section, page in zip(*(batch.column(c).to_pylist() for c in ("host", "section", "html")), strict=True):
                root = parse(page or "")
                hash_elements(root)
                own = [root.digest, *repeatable(root)]  # the page itself, to count the host's pages
                text = int.from_bytes(blake2b(main_text(root).encode(errors="replace"), digest_size=8).digest(), "little", signed=True)
                for site in [host, f"{host}/{section}"] if section else [host]:
                    sites += [site] * len(own)
                    texts += [text] * len(own)
                    hashes += [None, *own[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(sites, pa.string()), pa.array(texts, pa.int64()), pa.array(hashes, pa.int64())],
                                             names=["site", "page", "element"])

    seen = (pages.select("host", "section", "html").mapInArrow(elements, "site string, page long, element long").distinct()
            .groupBy("site", "element").agg(F.count("page").alias("n")))
    seen = stored(seen.where(F.col("element").isNull() | (F.col("n") >= LEAST_PAGES)), "elements")
    of_site = seen.where("element is null").select("site", F.col("n").alias("pages"))
    nearly_all = (F.col("n") >= TEXT_PAGES) & (F.col("n") >= TEXT_SHARE * F.col("pages"))
    found = stored(seen.where("element is not null").join(of_site, "site").where(F.col("n") >= LEAST_SHARE * F.col("pages"))
                   .groupBy("site").agg(F.collect_list("element").alias("template"), F.collect_list(F.when(nearly_all, F.col("element"))).alias("everywhere")),
                   "templates")
    of_section = found.select(F.col("site").alias("part"), F.col("template").alias("more"))
    none = F.array().cast("array<long>")
    return stored(pages.select("host", "section").distinct().withColumn("site", F.col("host")).withColumn("part", F.concat_ws("/", "host", "section"))
                  .join(found, "site", "left").join(of_section, "part", "left")
                  .select("host", "section", F.array_union(F.coalesce("template", none), F.coalesce("more", none)).alias("template"), "everywhere"),
                  "sections")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars (code points).

    Null and empty pages, and pages with nothing but template, have an empty text. Pages with a null url form one site
    of their own. Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, template, everywhere in zip(*(batch.column(c).to_pylist() for c in ("html", "template", "everywhere")), strict=True):
                root = parse(page or "")
                if template:
                    hash_elements(root)
                texts.append(main_text(root, frozenset(template or ()), frozenset(everywhere or ())))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    section = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*/([^/?#]+)/", 1), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"), section.alias("section"))
    templates = site_templates(rows)
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return rows.join(templates, ["host", "section"], "left").select("page_id", "url", "html", "template", "everywhere").mapInArrow(extract, schema)
