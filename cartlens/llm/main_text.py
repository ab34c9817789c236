"""The main text of web pages, found by how text is spread over their lines.

Markup is stripped first: every block of the page becomes a line, and parts that never hold an
article (menus, forms, scripts, adverts) become empty lines.  The text lengths of a few
neighbouring lines are then added up.  Where this sum surges the article begins, where it drops
to nothing the article ends, and the lines between are kept.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm import batches

#: Lines whose lengths are added up, and the sum from which on text counts as an article.
WINDOW, SURGE = 3, 80

#: Tags that stay inside a line; all others begin a new one.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that have no end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = "script|style|textarea|title|noscript|template|iframe|xmp|svg"
#: Elements that never belong to an article.
OUTSIDE = set("nav footer aside form button select menu dialog head object audio video canvas map".split())
#: Words in a class, id or role that mark menus, adverts, notices, comments and the like.
BOILERPLATE = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comentarios consent "
    "cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination pager popup promo promoted promotion related replies respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Values of role for the same parts.
ROLES = set("navigation banner complementary contentinfo search alert alertdialog dialog menu menubar toolbar form".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=\s|/|$)", re.I)
_WORD = re.compile(r"[A-Za-z][a-z]*")


def _is_boilerplate(tag: str, attrs: str, in_article: bool) -> bool:
    if tag in OUTSIDE or (tag == "header" and not in_article):
        return True
    if not attrs or tag in ("html", "body", "article", "main") and "comment" not in attrs.lower():
        return False
    for match in _NAMES.finditer(attrs):
        name, value = match[1].lower(), (match[2] or match[3] or match[4] or "").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES):
            return True
        if name in ("class", "id") and not BOILERPLATE.isdisjoint(_WORD.findall(value)):
            return True
    return False


class _Lines:
    """The page as lines of text, with the characters that links take and whether an article holds them."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.linked: list[int] = []
        self.article: list[bool] = []
        self._parts: list[str] = []
        self._links = 0

    def write(self, text: str, in_link: bool) -> None:
        self._parts.append(text)
        if in_link:
            self._links += len(text.strip())

    def end(self, in_article: bool, gap: int = 0) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        for line in [text] * bool(text) + [""] * gap:
            self.texts.append(line)
            self.linked.append(self._links if line else 0)
            self.article.append(in_article)
        self._parts, self._links = [], 0


def page_lines(page: str) -> _Lines:
    """Strip the markup of a page."""
    lines, at = _Lines(), 0
    open_tags: list[str] = []
    skipped = article = links = 0  # depth in open_tags where the part left out began; open articles and links
    for token in _TOKEN.finditer(page):
        if not skipped and token.start() > at:
            lines.write(page[at : token.start()], links > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br" and not skipped:
            lines.write(" ", False)
        if tag in EMPTY:
            if tag == "hr" and not skipped:
                lines.end(article > 0)
            continue
        if tag == "a":
            links = 0 if token["end"] else 1
        if tag in INLINE and (skipped or not _is_boilerplate(tag, token["attrs"], article > 0)):
            continue
        if not token["end"]:
            if not skipped:
                lines.end(article > 0)
            if tag in ("p", "li", "option", "tr", "td", "th", "dt", "dd") and open_tags and open_tags[-1] == tag:
                open_tags.pop()  # these end where the next one begins
                if skipped > len(open_tags):
                    skipped = 0
            if token["attrs"].endswith("/") and tag not in OUTSIDE:
                continue
            open_tags.append(tag)
            if not skipped and _is_boilerplate(tag, token["attrs"], article > 0):
                skipped = len(open_tags)
                lines.end(article > 0, gap=1)
            elif not skipped and tag in ("article", "main"):
                article += 1
        elif tag in open_tags:
            if not skipped:
                lines.end(article > 0)
            while open_tags:
                last = open_tags.pop()
                if not skipped and last in ("article", "main"):
                    article -= 1
                    lines.end(False, gap=WINDOW)
                if skipped > len(open_tags):
                    skipped, links = 0, 0
                if last == tag:
                    break
    if not skipped:
        lines.write(page[at:], links > 0)
    lines.end(article > 0)
    return lines


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by single spaces."""
    lines = page_lines(page or "")
    own = np.array([len(text) for text in lines.texts], np.int64)
    if not own.any():
        return ""
    inside = np.array(lines.article)
    if own[inside].any():
        own[~inside] = 0  # the page says itself where its article is
    else:
        own[2 * np.array(lines.linked) > own] = 0
    # The sum of the lines from each one on; the article begins where it surges and ends where it is nothing.
    total = np.concatenate([[0], np.cumsum(np.concatenate([own, np.zeros(WINDOW, np.int64)]))])
    blocks = total[WINDOW:] - total[:-WINDOW]
    blocks = blocks[: len(own)]
    surge = min(SURGE, int(blocks.max()))
    dives = np.concatenate([[0], np.flatnonzero(blocks == 0), [len(own)]])
    kept = []
    for start, stop in zip(dives[:-1].tolist(), dives[1:].tolist()):
        if stop > start and surge and blocks[start:stop].max() >= surge:
            kept += [lines.texts[i] for i in range(start, stop) if own[i]]
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text (the main text, empty if there is none) and n_chars of every page.

    A missing page counts as empty.  Repeated rows each give a row; other columns are ignored.
    """

    def start():
        def texts(part: pa.RecordBatch) -> dict:
            found = [main_text(page) for page in part["html"].to_pylist()]
            return {"page_id": part["page_id"], "url": part["url"], "text": found, "n_chars": [len(t) for t in found]}

        return texts

    return batches.map_slices(
        pages.select("page_id", "url", "html"), start, "page_id long, url string, text string, n_chars long", column="html"
    )
