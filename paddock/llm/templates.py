"""Main text of web pages, by the template that pages of one host share."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import read_table, staged

#: Elements inside a line of text; all others start and end a block.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data dfn del em font i img ins kbd label mark q
    ruby rt s samp small span strike strong sub sup time tt u var wbr""".split())

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that never hold an article's text.
CHROME = frozenset("""aside button dialog footer form head header iframe menu nav noscript object
    select svg template""".split())

#: Words in an element's class or role that hint that it is not the article's text. In an
#: id they do so for DIV and UL only: other ids are mostly anchors made from headings.
CHROME_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments cookie cookies disclaimer footer header login menu modal nav navbar navigation
    newsletter notice notices popup promo promoted related reply replies respond share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split())

#: Names of parts that may be longer than the article, and are still none of it.
LONG_CHROME = frozenset("comments footer menu nav navigation replies".split())

#: Whole class names that mark a part inside an article or main element as none of it.
FOREIGN_NAMES = frozenset("""ad ads advert adverts advertisement advertising comments newsletter replies
    sidebar sponsored""".split())

#: Words that tell an article's own header from the page's.
ARTICLE_NAMES = frozenset("article entry post story".split())

#: Elements made for the main text.
CONTENT = ("article", "main")

#: Elements that may enclose a main text if no element is made for it.
ENCLOSING = ("body", "center", "div", "section", "td")

#: A tag's attributes, whose quoted values may hold ">".
_ATTRIBUTES = r"""(?>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*)"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|svg)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Za-z]+")


def _label(tag: str, attributes: str, in_content: bool) -> tuple[str, int]:
    """An element's name in paths, and whether it is no article text: 0 for no sign
    of that, 1 for a hint, 2 if it is sure."""
    named = [(kind.lower(), v.lower()) for kind, *found in _NAMES.findall(attributes or "") for v in " ".join(found).split()]
    label = ".".join([tag, *[w for _, value in named for w in _WORD.findall(value)]])
    if tag in ("html", "body", *CONTENT):
        return label, 0
    if in_content:
        foreign = (tag in CHROME and tag != "header") or any(k == "class" and v in FOREIGN_NAMES for k, v in named)
        return label, 2 if foreign and tag != "form" else int(foreign)
    values = [v for kind, v in named if kind != "id" or tag in ("div", "ul") or v in CHROME_NAMES]
    names = [w for value in values for w in _WORD.findall(value)]
    signs = CHROME_NAMES.intersection(names) | CHROME.intersection([tag])
    if not ARTICLE_NAMES.isdisjoint(names):
        signs -= {"header"}  # an article's own header is part of it
    sure = (tag in CHROME and tag not in ("form", "header")) or not LONG_CHROME.isdisjoint(values)
    return label, 2 if signs and sure else int(bool(signs))


def page_blocks(page: str) -> list[tuple[str, str, bool]]:
    """Walk a page: each element as (path, "", chrome) and each block of text as
    (path of the element around it, text, chrome).

    Unclosed paragraphs and list items end where the next one starts. Character
    references are decoded and white space is one space. ``chrome`` tells what is
    in a menu, header, advert or the like. An element around the page's longest
    article is none, nor is one that only a hint marks and that holds most of the text.
    """
    paths, parents, signs, made = [""], [0], [0], [False]
    tags, open_, text, at = [""], [0], [], 0
    found: list[tuple[int, str]] = []

    def end_block() -> None:
        if block := " ".join(html.unescape("".join(text)).split()):
            found.append((open_[-1], block))
        text.clear()

    for markup in _MARKUP.finditer(page):
        text.append(page[at : markup.start()])
        at = markup.end()
        closes, tag, attributes = markup[2], (markup[3] or "").lower(), markup[4]
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if not tag:
            continue
        end_block()
        if closes:
            if tag in tags:
                while tags.pop() != tag:
                    open_.pop()
                open_.pop()
        elif tag not in VOID:
            if tags[-1] == "p" or (tags[-1] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
                tags.pop()
                open_.pop()
            label, sign = _label(tag, attributes, any(t in CONTENT for t in tags))
            parents.append(open_[-1])
            paths.append(f"{paths[open_[-1]]}/{label}")
            signs.append(sign)
            made.append(tag in CONTENT)
            tags.append(tag)
            open_.append(len(paths) - 1)
            found.append((open_[-1], ""))
    text.append(page[at:])
    end_block()

    chrome = _chrome(parents, signs, made, found)
    return [(paths[element], block, chrome[element]) for element, block in found]


def _chrome(parents: list[int], signs: list[int], made: list[bool], found: list[tuple[int, str]]) -> list[bool]:
    """Which elements of a page are, or are in, no part of its article."""
    chars = [0] * len(parents)
    for element, block in found:
        chars[element] += len(block)
    held = chars.copy()
    for element in range(len(parents) - 1, 0, -1):  # children stand after their parents
        held[parents[element]] += held[element]
    signs = signs.copy()
    if any(made):
        around = max((e for e, m in enumerate(made) if m), key=held.__getitem__)
        while around:
            signs[around], around = 0, parents[around]
    for element in range(len(parents) - 1, 0, -1):
        if signs[element] < 2:
            chars[parents[element]] += chars[element]
    chrome = [False] * len(parents)
    for element in range(1, len(parents)):
        chrome[element] = chrome[parents[element]] or signs[element] == 2 or (
            signs[element] == 1 and 2 * chars[element] <= chars[0])
    return chrome


def _fingerprint(texts: Iterable[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(texts)) >> 1  # fits a signed number


def _host() -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """One row per host: ``content``, the element that holds its pages' main text, and
    ``fixed``, the elements in it whose text belongs to the template.

    Elements are told apart by path. Those that stand on the same pages form a
    class, and paths nest the classes in each other. Sets of pages are compared by
    fingerprints, which partial sums build up, so a host may have any number of
    pages; those with the same longest text are versions of one and count once.
    The element for main text is an article or main element, or else the innermost
    enclosing one that holds four fifths of the text outside menus and the like,
    and all main headings.

    An element of the content's own class whose text differs between pages is a
    slot; one with the same text on all of them is part of the template. Nothing
    in an article or main element is. Texts that would outweigh the slots are not
    believed to be a template's.
    """
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                found = page_blocks(page or "")
                longest = max((text for _, text, chrome in found if not chrome), key=lambda t: (len(t), t), default="")
                key = _fingerprint([longest])
                times, chars, headings, texts = Counter([""]), Counter(), Counter(), {"": []}
                for path, text, chrome in found:
                    if chrome:
                        continue
                    if not text:
                        times[path] += 1
                        continue
                    texts.setdefault(path, []).append(text)
                    heading = path.rpartition("/")[2].partition(".")[0] == "h1"
                    while True:
                        chars[path] += len(text)
                        headings[path] += heading
                        if not path:
                            break
                        path = path.rpartition("/")[0]
                out += [(host, path, key, n, chars[path], headings[path], sum(map(len, texts.get(path, ()))),
                         _fingerprint(texts.get(path, ()))) for path, n in times.items()]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["host", "path", "page", "times", "chars", "headings", "own", "texts"]
    types = [pa.string(), pa.string(), *[pa.int64()] * 6]
    found = pages.select(_host().alias("host"), "html").mapInArrow(
        elements, "host string, path string, page long, times long, chars long, headings long, own long, texts long")
    found = found.groupBy("host", "path", "page").agg(
        *[F.max(c).alias(c) for c in ("times", "chars", "headings", "own", "texts")])
    vectors = staged(found.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.max("times").alias("most"), F.sum("chars").alias("chars"),
        F.sum("headings").alias("headings"), F.sum("own").alias("own"),
        (F.min("texts") == F.max("texts")).alias("same"), F.bit_xor(F.xxhash64("page")).alias("vector")), "vectors")

    hosts = vectors.where("path = ''").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"),
                                              F.col("headings").alias("all_headings"))
    path = F.col("path")
    element = F.regexp_extract(path, r"/([^/.]*)[^/]*$", 1)
    made_for_text = element.isin(*CONTENT)
    encloses = (element.isin(*ENCLOSING) & (F.col("chars") >= 0.8 * F.col("all_chars"))
                & (F.col("headings") == F.col("all_headings")))
    frame = (vectors.where("most = 1 AND path != ''").join(hosts, "host")
             .where("2 * pages >= all_pages").where(made_for_text | encloses))
    rank = F.when(made_for_text, F.col("chars")).otherwise(F.size(F.split(path, "/")))
    content = frame.groupBy("host").agg(
        F.max(F.struct(made_for_text.alias("made"), rank.alias("rank"), path.alias("content"), "pages", "vector",
                       F.col("chars").alias("content_chars"))).alias("best")).select("host", "best.*")
    fixed = (vectors.where("pages > 1 AND own > 0 AND same").where(~path.rlike(rf"/({'|'.join(CONTENT)})([./]|$)"))
             .join(content.drop("made", "rank"), ["host", "pages", "vector"])
             .where((path == F.col("content")) | path.startswith(F.concat("content", F.lit("/"))))
             .groupBy("host", "content_chars").agg(F.collect_list("path").alias("fixed"), F.sum("own").alias("own"))
             .where("2 * own <= content_chars").select("host", "fixed"))
    return content.select("host", "content").join(fixed, "host", "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: what fills its host template's slots for text.

    Blocks of text inside the template's content element are kept in page order,
    one per line, without the template's own texts and without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and comments. A page that
    lacks that element gives all its text outside such parts.

    Returns page_id, url, text and n_chars. Reads page_id, url and html only. A
    NULL or empty page has an empty text; pages without a host share a template.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, content, fixed in zip(*(batch.column(c).to_pylist() for c in ("html", "content", "fixed"))):
                found = [(path, text) for path, text, chrome in page_blocks(page or "") if text and not chrome]
                inside = [(path, text) for path, text in found
                          if content and (path == content or path.startswith(content + "/"))]
                fixed = set(fixed or ())
                texts.append("\n".join(text for path, text in inside or found if path not in fixed))
            yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]).columns, pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    # Templates are staged so that Spark knows their size when it picks the join.
    templates = staged(deduce_templates(pages), "templates")
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", _host().alias("host"))
            .join(templates, "host", "left").select("page_id", "url", "html", "content", "fixed")
            .mapInArrow(extracted, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
