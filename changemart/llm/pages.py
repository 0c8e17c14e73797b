"""Main text of web pages, by two passes over their blocks.

A page is cut into blocks at its block elements.  The first pass decides clear
blocks: many links make boilerplate, long running text with stop words makes
content.  The second pass gives short and unclear blocks, such as headings, the
label of the nearest decided block.  Elements that by name or class are menus,
forms, notices, adverts or reader comments are left out before that, and where a
page marks its article, only that part is considered.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm.tasks import by_slices, lean_batches

#: A block with more than this share of its characters in links is boilerplate.
LINK_DENSITY = 0.5
#: In a marked article, only so many linked blocks in a row are boilerplate.
LINK_LIST = 3
#: Blocks of this many characters and this share of stop words are content.
LONG_BLOCK, STOP_DENSITY = 80, 0.2

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his in is it not of on or she that the their they this to was
    were which will with you
    aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für ich im ist mit nach
    nicht oder sich sie sind und von vor war wie wir wird zu zum zur
    au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour que qui
    sa se son sont sur un une vous
    al como con del el ella es esta este ha la las lo los más no para pero por que se ser su sus un una y""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
#: Elements whose content is not text, read up to their end tag whatever it holds.
RAW_TAGS = frozenset("script style title textarea noscript template iframe svg math object xmp noframes".split())
DROPPED_TAGS = frozenset("nav footer aside form menu select button dialog head".split())
#: Words of a class, id or role that mark an element as boilerplate, in singular.
DROPPED_NAMES = frozenset(
    """ad adsense advert advertisement alert banner breadcrumb comment complementary consent contentinfo cookie disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion related replies
    reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Words beside them that turn a name into one about the content, as in ``has-sidebar`` or ``ad-free``.
TELLING_NAMES = frozenset("free has no non not with without".split())
_MAIN = ("article", "main")
_NEVER_DROPPED = frozenset(("html", "body", "hr", *_MAIN))
#: Elements that hold others and need an end tag.
_HOLDERS = (BLOCK_TAGS | DROPPED_TAGS) - frozenset("hr p li dt dd option td th tr".split())
_TABLE_PARTS = frozenset(("tr", "tbody", "thead", "tfoot"))
#: Elements that may lack an end tag, and the tags that end them when they begin.
_ENDED_BY = {
    "p": BLOCK_TAGS,
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "option": frozenset(("option",)),
    "td": _TABLE_PARTS | {"td", "th"},
    "th": _TABLE_PARTS | {"td", "th"},
    "tr": _TABLE_PARTS,
}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)>""",
    re.S,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
#: What a tag or comment without an end hides up to the end of the page.
_UNENDED = re.compile("<(?:!|/?[a-zA-Z]).*", re.S)


@dataclass
class Tag:
    start: int
    end: int
    name: str
    closes: bool
    attributes: str


def _tags(page: str) -> list[Tag]:
    """Tags in page order; comments are tags without a name, raw elements one tag."""
    # Past the last bracket no tag can end, and each search would read to the end of the page.
    last_end = max(page.rfind(">") + 1, 0)
    found, match = [], _TAG.search(page, 0, last_end)
    while match:
        name, end = (match[2] or match[5] or "").lower(), match.end()
        closes = bool(match[1] or match[4])
        attributes = match[3] or match[6] or ""
        if name in RAW_TAGS and not closes and not attributes.endswith("/"):
            last = re.compile(f"</{name}[^>]*>", re.I).search(page, end)
            end = last.end() if last else end
        found.append(Tag(match.start(), end, name, closes, attributes))
        match = _TAG.search(page, end, last_end)
    return found


def _is_boilerplate(tag: Tag, in_main: bool) -> bool:
    if tag.name in DROPPED_TAGS or tag.name == "header" and not in_main:
        return True
    if tag.name not in BLOCK_TAGS or tag.name in _NEVER_DROPPED or not tag.attributes:
        return False
    marks = " ".join(a or b or c for a, b, c in _MARKS.findall(tag.attributes))
    dropped = DROPPED_NAMES if in_main else DROPPED_NAMES | {"header"}
    for name in marks.split():
        words = {word.lower() for word in _NAME_PART.findall(name)}
        if words.isdisjoint(TELLING_NAMES) and any(word in dropped or word.removesuffix("s") in dropped for word in words):
            return True
    return False


def _end_of(tags: list[Tag], at: int) -> int:
    """Index of the tag that ends the element opened at ``at``.

    Paragraphs, list items, table cells and the like may end with their next sibling or
    their parent.  Another element without an end tag lasts until the next article or
    footer begins.
    """
    if tags[at].name in _ENDED_BY:
        return _end_of_open(tags, at)
    depth, name, otherwise = 0, tags[at].name, None
    for k in range(at, len(tags)):
        if tags[k].name == name:
            depth += -1 if tags[k].closes else 1
            if not depth:
                return k
        elif otherwise is None and (tags[k].name in (*_MAIN, "footer") and not tags[k].closes or tags[k].name == "body"):
            otherwise = k - 1
    return len(tags) - 1 if otherwise is None else otherwise


def _end_of_open(tags: list[Tag], at: int) -> int:
    """``_end_of`` for an element that may lack an end tag."""
    name, within = tags[at].name, []
    for k in range(at + 1, len(tags)):
        tag = tags[k]
        if not tag.closes:
            if not within and tag.name in _ENDED_BY[name]:
                return k - 1
            if tag.name in _HOLDERS:
                within.append(tag.name)
        elif tag.name in within:
            while within.pop() != tag.name:
                pass
        elif not within and tag.name == name:
            return k
        elif tag.name in _ENDED_BY:
            if not within and (name == "p" or tag.name == "tr" and name in ("td", "th")):
                return k - 1
        elif tag.name in _HOLDERS:
            return k - 1
    return len(tags) - 1


def _holds_main(tags: list[Tag], first: bool) -> bool:
    """Whether main, or the page's ``first`` article, begins among ``tags``; later articles may be comments or teasers."""
    return any(not tag.closes and (tag.name == "main" or first and tag.name == "article") for tag in tags)


@dataclass
class Block:
    text: str
    linked: int
    in_main: bool


def blocks(page: str) -> list[Block]:
    """The page's text blocks outside boilerplate elements, white space made single."""
    tags, found, parts = _tags(page), [], []
    linked = links = inside = 0
    at = k = 0
    first = True

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, inside > 0))
        parts.clear()
        linked = 0

    while k < len(tags):
        tag = tags[k]
        if tag.start > at:
            parts.append(page[at : tag.start])
            linked += (tag.start - at) * (links > 0)
        at = tag.end
        if tag.name in BLOCK_TAGS or tag.name in DROPPED_TAGS:
            close()
            links = 0
            last = _end_of(tags, k) if not tag.closes and _is_boilerplate(tag, inside > 0) else None
            if last is not None and not _holds_main(tags[k + 1 : last + 1], first):
                if tags[last].closes and tags[last].name == tag.name:
                    at = tags[last].end
                else:  # without an end tag, the text before the next tag belongs to it as well
                    at = tags[last + 1].start if last + 1 < len(tags) else len(page)
                k = last
            elif tag.name in _MAIN:
                first = False
                inside = max(0, inside + (-1 if tag.closes else 1))
        elif tag.name == "br" or tag.name in RAW_TAGS:
            parts.append(" ")
        elif tag.name == "a":
            links = 0 if tag.closes else 1
        k += 1
    parts.append(_UNENDED.sub("", page[at:]))
    close()
    return found


def _first_label(block: Block) -> bool | None:
    """True for content, False for boilerplate, None where the block alone does not tell."""
    if block.linked > LINK_DENSITY * len(block.text):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    words = _WORD.findall(block.text.lower())
    return True if words and sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words) else None


def _without_lone_links(labels: list[bool | None]) -> list[bool | None]:
    """Labels of an article's blocks where fewer than ``LINK_LIST`` linked ones in a row are undecided."""
    result = []
    for label, group in groupby(labels):
        size = len(list(group))
        result += [None if label is False and size < LINK_LIST else label] * size
    return result


def main_text(page: str) -> str:
    """The page's content blocks in order, joined by line breaks; empty if there are none."""
    found = blocks(page)
    marked = [block for block in found if block.in_main]
    found = marked or found
    labels = [_first_label(block) for block in found]
    if marked:
        labels = _without_lone_links(labels)
    decided = [k for k, label in enumerate(labels) if label is not None and (label or not marked)]
    kept, near = [], 0
    for k, block in enumerate(found):
        label = labels[k]
        if label is None:
            while near + 1 < len(decided) and abs(decided[near + 1] - k) <= abs(decided[near] - k):
                near += 1
            label = labels[decided[near]] if decided else True
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page.

    The whole html is read.  A null or empty page has an empty text; repeated rows
    are read alike; other columns are not read.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page.as_py() or "") for page in batch.column(2)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )

    kind = pages.schema["page_id"].dataType.simpleString()
    return lean_batches(pages).select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        by_slices(work), f"page_id {kind}, url string, text string, n_chars long"
    )
