"""Extract the main text of web pages from how text is spread over their lines.

Markup is stripped so that every block element leaves a line. Lines of menus, headers,
footers, sidebars, notices, adverts, forms and reader comments, and lines outside the article that
are nothing but links, count as empty. Text lengths are summed over a sliding window of lines: text rises at
surge points, where the sum leaves zero, and ends at dive points, where it is zero again. The
article goes from the first stretch that gathers enough text to the last one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: So many characters in a window make a stretch main text.
SURGE = 80
#: Elements that never hold article text.
_ASIDE = set("aside button dialog footer form menu nav noscript object select svg template".split())
#: Names in an element's class, id or role that say the same.
_ASIDE_WORDS = set(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo "
    "promotion related reply respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that may stand beside them in such a name, as in ``comments-area``; ``has-sidebar`` is no aside.
_BESIDE_WORDS = set(
    "area article bar block body bottom box button buttons container entry form global header icons inner item items "
    "left links list main media message outer page post posts primary right secondary section signup site slot text "
    "title top unit wrap wrapper".split()
)
#: Elements that break a line.
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements without an end tag, and the open ones that the start of an element ends; any block ends a ``p``.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ENDS = {
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "li": {"p", "li"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_DROPPED = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.S | re.I
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"(?<![0-9])[a-z]+")


def _names_aside(attributes: str) -> bool:
    """Whether one whole name in the class, id or role is that of an aside."""
    for name in " ".join(value for found in _NAMED.findall(attributes) for value in found).lower().split():
        parts = set(_WORDS.findall(name))
        if not parts.isdisjoint(_ASIDE_WORDS) and parts <= _ASIDE_WORDS | _BESIDE_WORDS:
            return True
    return False


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE or name == "header" and not in_article:
        return True
    return bool(attributes) and name not in ("html", "body", "article", "main") and _names_aside(attributes)


def _element_ends(tags: list[re.Match]) -> tuple[dict[int, int], dict[int, int]]:
    """For the start tag of each element, the place of the tag that ends it and the start tag around it.

    An element also ends with the one around it, so a missing end tag hides nothing further on.
    """
    ends: dict[int, int] = {}
    around: dict[int, int] = {}
    stack: list[tuple[str, int]] = []
    open_ = Counter()

    def end(place: int) -> str:
        name, start = stack.pop()
        open_[name] -= 1
        ends[start] = place
        return name

    for place, tag in enumerate(tags):
        name = tag[2].lower()
        if name in _VOID:
            continue
        if not tag[1]:
            if name in _BLOCKS:
                ended = _ENDS.get(name, {"p"})
                while (block := next((own for own, _ in reversed(stack) if own in _BLOCKS), "")) in ended:
                    while end(place) != block:
                        pass
            around[place] = stack[-1][1] if stack else -1
            stack.append((name, place))
            open_[name] += 1
        elif open_[name]:
            while stack[-1][0] != name and (name in _BLOCKS or stack[-1][0] not in _BLOCKS):
                end(place)
            if stack[-1][0] == name:
                end(place)
    while stack:
        end(len(tags))
    return ends, around


def _article_starts(tags: list[re.Match], ends: dict[int, int]) -> list[int]:
    """Tags that no aside holds: the first ``main``, the longest ``article`` and the title.

    The title is the first ``h1`` in one of these, or else the first of the page.
    """
    starts = {name: [i for i in ends if tags[i][2].lower() == name] for name in ("main", "article", "h1")}
    articles = [i for i in starts["article"] if not _names_aside(tags[i][3])]
    size = {i: (tags[ends[i]].start() if ends[i] < len(tags) else len(tags[i].string)) - tags[i].start() for i in articles}
    found = [*sorted(starts["main"])[:1], *sorted(articles, key=lambda i: (-size[i], i))[:1]]
    titles = sorted(starts["h1"], key=lambda i: (not any(a < i < ends[a] for a in found), i))
    return found + titles[:1]


def page_lines(page: str) -> list[str]:
    """The lines that a page's blocks leave; those that hold no article text are empty.

    Inside the article, and beside the title in the same element, what is left out leaves no line.
    """
    lines, inside, linked, outside = [], [], [], []
    links, at, article_end, aside_end, gapless_end = 0, 0, -1, -1, -1
    page = _DROPPED.sub(" ", page)
    tags = list(_TAG.finditer(page))
    ends, around = _element_ends(tags)
    kept = _article_starts(tags, ends)
    titled = {around[i] for i in kept if tags[i][2].lower() == "h1"}
    titled -= {i for i in titled if i < 0 or tags[i][2].lower() in ("html", "body")}

    def end_line() -> None:
        text = " ".join(html.unescape("".join(linked)).split()) if "".join(inside).strip() else ""
        if text or "".join(outside).strip():
            lines.append(text)
        for part in (inside, linked, outside):
            part.clear()

    def add(text: str, place: int) -> None:
        """Take the text before the tag at ``place``."""
        if place > max(article_end, gapless_end):
            outside.append(text)
        if place > aside_end:
            linked.append(text)
            if not links or place <= article_end:
                inside.append(text)

    for place, tag in enumerate(tags):
        if tag.start() > at:
            add(page[at : tag.start()], place)
        at = tag.end()
        closes, name = bool(tag[1]), tag[2].lower()
        if name in _BLOCKS:
            end_line()
        elif name == "br":
            linked.append(" ")
        if place < aside_end:
            continue
        if name == "a":
            links = 0 if closes else 1
        if place not in ends:
            continue
        if name in ("article", "main"):
            article_end = max(article_end, ends[place])
        if _is_aside(name, tag[3], place < article_end) and not any(place < start < ends[place] for start in kept):
            aside_end = ends[place]
            if around[place] in titled:
                gapless_end = aside_end
    add(page[at:], len(tags))
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The lines from the first stretch with enough text to the last, or of the longest if none has it."""
    lines = page_lines(page or "")
    lengths = list(map(len, lines))
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lines))]
    stretches: list[tuple[int, int]] = []
    start = None
    for place, size in enumerate([*sums, 0]):
        if size and start is None:
            start = place
        elif not size and start is not None:
            stretches.append((start, place))
            start = None
    kept = [(a, b) for a, b in stretches if max(sums[a:b]) >= SURGE]
    kept = kept or sorted(stretches, key=lambda s: -sum(lengths[s[0] : s[1]]))[:1]
    return "\n".join(filter(None, lines[kept[0][0] : kept[-1][1]])) if kept else ""


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Each page's key, url, main ``text`` and its length ``n_chars`` in code points.

    White space inside a block becomes one space; blocks are joined by line breaks. A NULL or
    empty page has an empty text; repeated rows stay.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("page"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py()) for value in batch["page"]]
            columns = [batch["key"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [key, url, "text", "n_chars"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(extract, f"`{key}` {kind}, `{url}` string, text string, n_chars long")
