"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags. The first pass decides blocks on
their own: by the kind of container they stand in, by link density, and by
length together with the share of stop words. Short or unusual blocks stay open.
In the second pass an open block takes the label of the nearest decided block in
its section. The body of a marked article keeps its short and odd paragraphs, and
so does a page of open blocks only that marks no article.

Names of classes mislead, and some pages stand in one form as a whole. So a form,
and an article in a container whose name marks it as something else, count as text
if they hold much running text, or no less than the rest of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they"
    " this to was we were which will with you"
    " aber als auch auf aus bei das dem den der des die ein eine einer es für hat ich im ist mit nicht sich sie sind"
    " so und von war wie wird zu zum"
    " au aux avec ce ces dans de des du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui"
    " sa se ses son sont sur un une vous"
    " al como con del el ella era esta este fue ha las lo los más no para pero por se sin su sus una y ya".split()
)
LONG_WORDS, STOP_SHARE, LINK_SHARE, MUCH_TEXT = 12, 0.2, 0.5, 100

# A "<" outside quotes ends a tag's attributes, so that broken tags are passed over without a search to the page's end.
_ATTRIBUTES = r"""(?:[^"'<>]|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<svg\b[^<>]*/>"  # an empty drawing; other elements here cannot close themselves
    rf"|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|$)"
    r"|<[!?][^<>]*>"
    rf"|<(/?)([a-zA-Z][\w:-]*)({_ATTRIBUTES})>",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
_VOID = frozenset({"hr"})
_ASIDE = frozenset("nav header footer aside menu dialog fieldset".split())
_TEXT = frozenset({"article", "main"})
# Names in class, id and role attributes that mark what is not the article: one of these words, alone or with
# words of place and shape. Other companions change the meaning, as in has-sidebar or category-social.
_ASIDE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|copyright|disqus|footer|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|site-header|social|sponsor\w*|subscribe|toolbar|widget)"
)
_COMPANION = (
    r"(?:area|article|articles|bar|block|body|bottom|box|button|buttons|container|div|entry|form|global|header|icons|inner|item|items"
    r"|left|links|list|main|mobile|page|post|posts|primary|right|secondary|section|signup|site|slot|top|unit|widgets|wrap|wrapper|\d+)"
)
_ASIDE_NAME = re.compile(rf"(?:{_COMPANION}[_-]+)*{_ASIDE_WORD}(?:[_-]+(?:{_ASIDE_WORD}|{_COMPANION}))*", re.I)
# What readers write is never the article, however long it is.
_READERS = re.compile(r"comment|disqus", re.I)
_AD_LABELS = frozenset({"advertisement", "advertisements", "sponsored", "anzeige", "werbung", "publicité", "publicidad"})
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    text: str
    linked: int
    aside: bool
    section: int
    paragraph: bool
    trial: tuple[str, int] | None  # the form or article, by name and place, whose text decides whether it counts


def page_blocks(html: str) -> tuple[list[Block], dict[int, bool]]:
    """The non-empty blocks of a page in order, and whether each section is an article."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int, int, tuple[str, int] | None]] = []  # name, aside (1 by name, 2 by kind), section, trial
    sections = {0: False}
    parts: list[str] = []
    at = linked = links = 0

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            name, aside, section, trial = open_tags[-1] if open_tags else ("", 0, 0, None)
            paragraph = name in ("p", "pre", "blockquote") or name[:1] == "h" and name[1:].isdigit()
            blocks.append(Block(text, linked, aside > 0, section, paragraph, trial))
        parts.clear()
        linked = 0

    def text(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        if links:
            linked += len(piece.strip())

    for m in _TOKEN.finditer(html):
        text(html[at : m.start()])
        at = m.end()
        if m[3] is None:
            continue
        name = m[3].lower()
        if name == "a":
            links = 0 if m[2] else 1
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            close()
            if m[2]:
                for i in range(len(open_tags) - 1, -1, -1):
                    if open_tags[i][0] == name:
                        del open_tags[i:]
                        break
            elif name not in _VOID:
                if open_tags and open_tags[-1][0] == "p":
                    open_tags.pop()  # a block ends an open paragraph
                _, aside, section, trial = open_tags[-1] if open_tags else ("", 0, 0, None)
                names = " ".join(n.strip("\"'") for n in _NAMES.findall(m[4])).split()
                if name in _ASIDE and not (sections[section] and name == "header"):
                    aside = 2
                elif name != "body" and (marks := [n for n in names if _ASIDE_NAME.fullmatch(n)]):
                    aside = max(aside, 2 if any(map(_READERS.search, marks)) else 1)
                elif name in _TEXT and (aside == 1 or trial and not aside):
                    aside, trial = 0, (name, at)
                elif name == "form" and not aside:
                    trial = (name, at)
                if name in _TEXT and not aside:
                    section = len(sections)
                    sections[section] = True
                open_tags.append((name, aside, section, trial))
    text(html[at:])
    close()
    return blocks, sections


def main_text(html: str | None) -> str:
    """The blocks of the main text joined by line feeds; empty if there are none."""
    blocks, sections = page_blocks(html or "")
    labels: list[bool | None] = []
    running: dict[tuple[str, int] | None, int] = {None: 0}  # words of long plain blocks, by trial
    for b in blocks:
        words = b.text.lower().split()
        dense = b.linked > LINK_SHARE * len(b.text)
        if b.aside or dense and not b.paragraph or b.text.lower() in _AD_LABELS and not b.paragraph:
            labels.append(False)
        elif not dense and len(words) >= LONG_WORDS and sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
            labels.append(True)
            running[b.trial] = running.get(b.trial, 0) + len(words)
        else:
            labels.append(None)
    for i, b in enumerate(blocks):
        if b.trial and not b.aside:
            own = running.get(b.trial, 0)
            if own < min(running[None], MUCH_TEXT) or not own and b.trial[0] == "form":
                b.aside, labels[i] = True, False
    marked = any(sections[b.section] for b in blocks if not b.aside)
    # Nearest decided label on either side, within the section; what stands aside says nothing about its neighbours.
    before: list[tuple[int, bool] | None] = []
    after: list[tuple[int, bool] | None] = []
    for order, out in ((range(len(blocks)), before), (range(len(blocks) - 1, -1, -1), after)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            section = blocks[i].section
            out.append(last.get(section))
            if labels[i] is not None and not blocks[i].aside:
                last[section] = (i, labels[i])
    after.reverse()
    kept = []
    for i, b in enumerate(blocks):
        label = labels[i]
        if label is None:
            near = [x for x in (before[i], after[i]) if x]
            nearest = min(near, key=lambda x: (abs(x[0] - i), not x[1]))[1] if near else not marked
            label = sections[b.section] or nearest
        if label:
            kept.append(b.text)
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``.

    A null or empty page, and one without a main text, has an empty text. Broken
    markup is read as far as it goes: unclosed tags end with their parent or the
    page. Repeated rows are read each; columns besides page_id, url and html are
    ignored.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return pages.mapInArrow(_extract, "page_id bigint, url string, text string, n_chars bigint")
