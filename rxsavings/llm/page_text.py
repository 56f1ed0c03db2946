"""Main text of web pages, found where most pages of the same host have it.

Every page names the article around the container that holds most of its running text, as a
path of tags and classes.  The pages of a host vote on these paths, and the text of each page is then taken
from the path that won.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Container, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsavings.llm.tables import read, written

# Comments, elements whose content is no text, and tags; a cut-off one reaches to the end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*[\"']?\s*([^\s\"'>]+)", re.I)
CONTAINERS = frozenset("html head body main article section div td table aside nav header footer form ul ol dl "
                       "blockquote figure button select fieldset dialog".split())
INLINE = frozenset("a abbr acronym b bdi bdo big blink cite code data del dfn em font i img ins kbd label mark nobr "
                   "output q ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Parts of a page beside the article, as tags and as words in class, id or role.  The words
# also stand in wrappers of whole articles, so there they only make the text inside count less.
BESIDE_TAGS = frozenset("head nav aside footer form button select dialog".split())
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo recommended related replies respond share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
# Words that say nothing of a part's content: "related-posts" is named like "related".
PLAIN_WORDS = frozenset(
    "area bar block bottom box buttons container content footer form group header inner item items left link links "
    "list main outer page panel post posts reader right section site text top user view wrap wrapper".split())
BESIDE_WEIGHT = 0.3


def _beside_tag(tag: str, path: str) -> bool:
    return tag in BESIDE_TAGS or (tag == "header" and "article" not in path and "main" not in path)


def _beside_marks(tag: str, attributes: str) -> str:
    """"!!" for a part named like one beside the article, as in "sidebar" or "comments-list"; "!" where
    that is only a piece of a name, as in "no-sidebar" or "social-policy"; else nothing."""
    if "=" not in attributes or tag in ("html", "body"):
        return ""
    names = [re.split(r"[^a-z]+", name) for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()]
    beside = [words for words in names if not BESIDE_WORDS.isdisjoint(words)]
    if any(BESIDE_WORDS.union(PLAIN_WORDS, ("",)).issuperset(words) for words in beside):
        return "!!"
    return "!" if beside else ""


def text_parts(page: str) -> Iterator[tuple[str, str, bool]]:
    """(container path, text, in a link) in page order; "" as path between blocks.

    Numbers in class names are generalised, so that post-17 and post-18 are one path; a container
    named like a part beside the article ends in "!" or "!!", and paragraphs named so are left out.
    An end tag closes every container opened since its start tag; stray ones are ignored.
    """
    stack, skip, hidden, link, done = [("", ".")], 0, False, False, 0
    for m in _MARKUP.finditer(page):
        if m.start() > done and not skip and not hidden:
            yield stack[-1][1], page[done:m.start()], link
        done = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in INLINE:
            link = not m[2] if tag == "a" else link
            continue
        if not skip:
            yield "", " ", False
        link = False
        if tag != "br":
            hidden = tag not in CONTAINERS and not m[2] and _beside_marks(tag, m[4]) == "!!"
        if tag not in CONTAINERS:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        else:
            if tag == "body":  # ends an unclosed head
                del stack[1:]
                skip = 0
            path = stack[-1][1]
            if not skip and _beside_tag(tag, path):
                skip = len(stack)
            name = _CLASS.search(m[4]) if "=" in m[4] else None
            label = "." + re.sub(r"[0-9]+", "#", re.sub(r"[!/]", "_", name[1])) if name else ""
            stack.append((tag, f"{path}/{tag}{label}{_beside_marks(tag, m[4])}"))
        if skip and len(stack) <= skip:
            skip = 0
    if not skip and not hidden:
        yield stack[-1][1], page[done:], link


def _holds(outer: str, inner: str) -> bool:
    return f"{inner}/".startswith(f"{outer}/")


def _wrapper(path: str) -> str:
    """The innermost container on `path` that is named like a part beside the article."""
    return path[:path.rfind("!") + 1]


@lru_cache(10_000)
def _marked(path: str) -> list[str]:
    """The containers on `path` that are named like parts beside the article."""
    parts = path.split("/")
    return ["/".join(parts[:n]) for n in range(1, len(parts) + 1) if parts[n - 1].endswith("!")]


def _inside(at: str, article: str, wrapper: str, lists: Container[str] = ()) -> bool:
    """Whether `at` is in the article and in no part beside it.

    Containers around `wrapper` hold the article, whatever their names.  Others are parts beside it
    if they are named so, or if a piece of their name says so and they are `lists` of links.
    """
    return _holds(article, at) and all(_holds(part, wrapper) or not (part.endswith("!!") or part in lists)
                                       for part in _marked(at))


def _article_around(path: str, sizes: dict[str, int]) -> str:
    """The article or main element around `path`, or else the lowest container that holds
    nearly all of the running text, whose `sizes` are given by path."""
    parts = path.split("/")
    around = ["/".join(parts[:n]) for n in range(len(parts), 0, -1)]
    for tag in ("article", "main"):
        for outer in around:
            if re.split("[.!]", outer.rpartition("/")[2])[0] == tag:
                return outer
    sizes = {at: size for at, size in sizes.items() if _inside(at, ".", _wrapper(path))}
    enough = 0.95 * sum(sizes.values())
    return next(outer for outer in around
                if outer == "." or sum(size for at, size in sizes.items() if _holds(outer, at)) >= enough)


def best_container(page: str | None) -> str | None:
    """Path of the article around the container with the most running text, a space, and the
    path of that container's wrapper, if any.  Text in links counts against a container."""
    scores, sizes = defaultdict(float), defaultdict(int)
    for path, text, link in text_parts(page or ""):
        size = len(text.strip()) if path else 0
        if size:
            worth = size * BESIDE_WEIGHT ** path.count("!")
            scores[path] += -worth if link else worth
            scores[path.rpartition("/")[0]] += 0 if link else worth / 2
            sizes[path] += 0 if link else size
    scores.pop("", None)
    best = max(scores, key=lambda path: (scores[path], path), default=None)
    return f"{_article_around(best, sizes)} {_wrapper(best)}" if best and scores[best] > 0 else None


def text_at(page: str | None, container: str | None) -> str | None:
    """Text inside a container given by `best_container`; None if the page has none there."""
    if not page or not container:
        return None
    article, _, wrapper = container.partition(" ")
    parts = list(text_parts(page))
    linked = defaultdict(int)  # characters in links less the others
    for at, text, link in parts:
        for part in _marked(at):
            linked[part] += len(text.strip()) * (1 if link else -1)
    lists = {part for part, more in linked.items() if more > 0}
    kept = [text for at, text, _ in parts if not at or _inside(at, article, wrapper, lists)]
    return " ".join(html.unescape("".join(kept)).split()) or None


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text for every row of `pages` (page_id, url, html).

    Character references are decoded and white space becomes single spaces.  Where a page
    lacks its host's winning container, its own best one is used.  Pages without an article,
    null and empty ones give an empty text; pages without a host vote together.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"host": part.host, "path": part.html.map(best_container).astype(object)})

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            texts = [text_at(page, path) or text_at(page, best_container(page)) or ""
                     for page, path in zip(part.html, part.path)]
            yield pd.DataFrame({"page_id": part.page_id, "url": part.url, "text": texts})

    votes = (pages.select("host", "html").mapInPandas(vote, "host string, path string")
             .where("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes")))
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))
    # Written, so that the join goes by its size: mostly the pages need not move, and a large host is split.
    winners = written(votes.withColumn("place", first).where("place = 1").select("host", "path"), "host-paths")
    return pages.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInPandas(
        extract, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the folder, with its length in characters."""
    texts = extract_main_text(read(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
