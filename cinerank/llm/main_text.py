"""Main text of web pages by two passes over their blocks.

A block is the text between two block-level tags.  The first pass decides the
clear cases from the share of stop words, the length and the share of linked
characters.  The second gives each undecided block the label of its nearest
decided neighbours; beyond the first and last block lies other content.
What the markup itself names as something else (menus,
page headers and footers, sidebars, forms, notices, adverts, comments) never
becomes a block, unless it wraps most of the page's prose.  Where a page marks its
article up, only the blocks in it are judged, and only links speak against them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cinerank._shipping import ship_by_value
from cinerank.llm.text import batched

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all an and are as at be been but by can for from had has have he her his if in into is it its
    more no not of on one or our she so that the their there they this to up was we were what when which who will with you
    als am auch auf aus bei das dem den der des die durch ein eine er es für hat ich im ist mit nach nicht noch sich sie sind
    über um und uns von vor war wie wird zu zum zur
    au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous ou où par pas plus pour
    qu que qui sa se ses son sont sur un une vous
    al como con del desde donde el ella era es esta este fue ha hay la las lo los más muy o para pero por se si sin sobre su
    sus también una uno y ya""".split()
)

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|math|iframe|object)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.I | re.S | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp
    small span strike strong sub sup time tt u var wbr""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_OTHER = frozenset("head title nav footer aside form menu dialog select button textarea label fieldset".split())
_OTHER_NAMES = frozenset("""ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget
    complementary contentinfo footer copyright share sharing social related recommended newsletter subscribe subscription
    signup login search pagination pager comment comments disqus replies respond""".split())

LONG, SHORT = 200, 70  # characters
MANY_STOP_WORDS, FEW_STOP_WORDS, HARDLY_A_STOP_WORD = 0.30, 0.15, 0.03
MOSTLY_LINKS = 0.5
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’»)]*\Z""")


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    heading: bool


def _names_other(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _OTHER or (tag == "header" and not in_article):
        return True
    if tag in ("body", "html", "main") or "=" not in attributes:
        return False
    words = " ".join(part for found in _NAMED.findall(attributes) for part in found if part).lower()
    return not _OTHER_NAMES.isdisjoint(re.split(r"[^a-z]+", words))


def _wrappers(page: str, tokens: list[re.Match], closes: dict[int, int]) -> set[int]:
    """Opening tags that are named as something else but hold the page's content:
    articles named for a part of theirs, and elements with more stop words than all
    that stands outside such elements.  One whose class or id is just a listed word,
    such as "comments", is what it says unless the only article is in it."""
    articles = [k for k, token in enumerate(tokens) if (token[3] or "").lower() in ("article", "main") and not token[2]]
    found, named = set(), {}  # named: opening tag -> whether its name is plain
    for k in sorted(closes):
        tag, attributes = tokens[k][3].lower(), tokens[k][4]
        if not _names_other(tag, attributes, False):
            continue
        plain = any(not _OTHER_NAMES.isdisjoint(part.lower().split()) for names in _NAMED.findall(attributes) for part in names)
        if tag == "article" and not plain:
            found.add(k)
        else:
            named[k] = plain or tag == "header" or (tag in _OTHER and tag not in ("form", "fieldset"))
    if not named:
        return found
    stops, at = [0], 0
    for token in tokens:
        stops.append(stops[-1] + sum(word in STOP_WORDS for word in page[at : token.start()].lower().split()))
        at = token.end()
    total = stops[-1] + sum(word in STOP_WORDS for word in page[at:].lower().split())

    def held(k: int) -> int:
        return stops[closes[k] + 1] - stops[k + 1]

    while True:
        outer, last = [], -1
        for k in named:
            if k > last and k not in found:
                outer.append(k)
                last = closes[k]
        free = any(not any(k <= article <= closes[k] for k in outer) for article in articles)
        able = [
            k for k in outer if not named[k] or (
                not free and tokens[k][3].lower() not in _OTHER | {"header"} and any(k <= article <= closes[k] for article in articles))
        ]
        most = max(able, key=lambda k: (not named[k], held(k)), default=None)
        if most is None or held(most) <= total - sum(map(held, outer)):
            return found
        found.add(most)


def blocks(page: str) -> list[Block]:
    """The page's blocks in order; those of its article alone if it has one."""
    tokens = list(_TOKEN.finditer(page))
    closes: dict[int, int] = {}  # opening tag -> its closing tag
    opened: dict[str, list[int]] = {}
    for k, token in enumerate(tokens):
        tag = (token[3] or "").lower()
        if not tag or tag in _INLINE or tag in _VOID:
            continue
        if not token[2]:
            opened.setdefault(tag, []).append(k)
        elif opened.get(tag):
            closes[opened[tag].pop()] = k
    wrappers = _wrappers(page, tokens, closes)
    found: list[tuple[bool, Block]] = []
    pieces: list[str] = []
    linked, links, heading, at, skip_to, article_to = 0, 0, False, 0, -1, -1

    def close_block(in_article: bool) -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((in_article, Block(text, linked, heading)))
        pieces.clear()
        linked = 0

    for k, token in enumerate(tokens):
        if k > skip_to:
            piece = page[at : token.start()]
            pieces.append(piece)
            if links:
                linked += len(piece.strip())
        at = token.end()
        tag, closing = (token[3] or "").lower(), bool(token[2])
        if k <= skip_to or not tag:
            continue
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            pieces.append(" ")
        if tag in _INLINE or tag == "br":
            if closing or tag in _VOID or "=" not in token[4] or not _names_other(tag, token[4], True):
                continue
        close_block(k <= article_to)
        links, heading = 0, tag in ("h1", "h2", "h3", "h4", "h5", "h6") and not closing
        if closing or tag in _VOID:
            continue
        if k not in wrappers and _names_other(tag, token[4], k <= article_to):
            skip_to = max(skip_to, closes.get(k, -1))
        elif tag in ("article", "main"):
            article_to = max(article_to, closes.get(k, len(tokens)))
    pieces.append(page[at:])
    close_block(False)
    inside = [block for in_article, block in found if in_article]
    return inside or [block for _, block in found]


def _first_pass(block: Block, article: bool) -> bool | None:
    text, linked, heading = block
    if linked > MOSTLY_LINKS * len(text):
        return None if article and len(text) < SHORT else False
    if heading:
        return None
    words = text.lower().split()
    stops = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)
    if len(text) < SHORT:
        return None
    if stops >= MANY_STOP_WORDS or (stops >= FEW_STOP_WORDS and len(text) >= LONG):
        return True
    return None if article or stops >= HARDLY_A_STOP_WORD or _SENTENCE_END.search(text) else False


def classify(page: list[Block], article: bool = False) -> list[bool]:
    """Whether each block belongs to the main text.  An undecided heading goes with
    what follows it.  Any other undecided block takes the label of the nearest decided
    one, and of two equally near ones a sentence takes the better.  Beyond the ends of
    an `article` lies nothing; those of a page count as other content for blocks that
    are no sentence, such as a line of rights.  A short line of links belongs to the
    main text if the nearest decided blocks on both sides do."""
    first = [_first_pass(block, article) for block in page]
    before, after = _nearest(first), _nearest(first[::-1])[::-1]
    kept = []
    for k, (block, label) in enumerate(zip(page, first)):
        if len(block.text) < SHORT and block.linked > MOSTLY_LINKS * len(block.text):
            label = before[k][0] is True and after[k][0] is True
        elif label is None and not block.heading:
            sentence = _SENTENCE_END.search(block.text) is not None
            sides = [(gap, bool(side)) for side, gap in (before[k], after[k]) if side is not None or not (sentence or article)]
            nearest = [side for gap, side in sides if gap == min(sides)[0]] or [True]
            label = any(nearest) if sentence else all(nearest)
        kept.append(label)
    follows = article
    for k in reversed(range(len(page))):
        follows = kept[k] = follows if kept[k] is None else kept[k]
    return kept if any(kept) else [linked <= MOSTLY_LINKS * len(text) for text, linked, _ in page]


def _nearest(labels: list[bool | None]) -> list[tuple[bool | None, int]]:
    """The last decided label before each block and how many blocks away it is;
    None and the distance to the page's end if there is none."""
    last, gap, found = None, 1, []
    for label in labels:
        found.append((last, gap))
        last, gap = (last, gap + 1) if label is None else (label, 1)
    return found


def main_text(page: str) -> str:
    found = blocks(page)
    article = re.search(r"<(article|main)\b", page, re.I) is not None
    return " ".join(block.text for block, kept in zip(found, classify(found, article)) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row: its whole main text, with character
    references decoded and white space as single spaces.  A null or empty page
    has an empty text; repeated rows are read each on their own."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((page_id.as_py(), url.as_py(), main_text(html.as_py() or "")) for batch in batches for page_id, url, html in zip(*batch.columns))
        yield from batched(rows, schema, 1024)

    return pages.select("page_id", "url", "html").mapInArrow(extracted, "page_id long, url string, text string")


ship_by_value(__name__)
