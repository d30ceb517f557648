"""The main text of web pages, as the page region with the highest score.

Words score positive and tags negative. How much a tag costs, and whether the
words inside an element count at all, is learned from pages whose main text is
marked. A linear scan then finds the contiguous region with the largest sum, and a
second one lets adverts and the like inside the article cost nothing.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tag ends before the next one begins, so that tags without an end cost no search through the page.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg)\b[^<>]*>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL | re.IGNORECASE)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay within a line of text; all others begin and end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph.
_ENDS_P = frozenset("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements within one paragraph or item of an article.
_PARAGRAPH = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre".split())
#: Elements that main text and its surroundings both use; only their class, id or role tells which.
_PLAIN = _INLINE | frozenset("html body div span section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead tr td th blockquote pre figure figcaption center".split())
#: Names that say, before any page is seen, that an element is not main text.
_BESIDE = re.compile(r"(?:^|[^a-z])(?:nav|navbar|navigation|menu|header|masthead|footer|aside|sidebar|form|button|select|ads?|advert\w*|sponsor\w*|promo\w*|banner|notice|cookies?|consent|comments?|disqus|related|share|social|breadcrumbs?|newsletter|subscribe|head|title)(?:[^a-z]|$)")
#: Words do not count under an element whose log odds are below this.
BESIDE = -1.0
Weights = dict[str, tuple[float, float]]
#: Score of a text or tag, how many texts that count end there, and its element if it is left out of the text.
Step = tuple[float, int, int | None]


class Element(NamedTuple):
    """An element of a page. Elements are numbered in page order, and know the number of the one around them."""

    tag: str
    #: What it is known by, and those of these names that no element around it has.
    names: tuple[str, ...]
    new: tuple[str, ...]
    parent: int


def _names(tag: str, attributes: str) -> list[str]:
    """What an element is known by: its tag, unless that is a plain one, and its tag with each class, id or role."""
    found = [n for m in _NAME.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()] if "=" in attributes else []
    return [*([] if tag in _PLAIN else [tag]), *(f"{tag}.{n}" for n in found)]


def _events(page: str, elements: list[Element]) -> Iterator[tuple[str, int, str]]:
    """Texts and tags in page order: kind ("text", "open" or "close"), number of the innermost open element, and the text or tag.

    Elements are added to `elements` as they open. The first stands for the page.
    """
    elements.append(Element("", (), (), 0))
    stack = [0]
    tags, names = Counter(), Counter()
    at = 0

    def leave() -> None:
        element = elements[stack.pop()]
        tags[element.tag] -= 1
        names.subtract(element.names)

    def leave_all(tag: str) -> None:
        if tags[tag]:
            while elements[stack[-1]].tag != tag:
                leave()
            leave()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            yield "text", stack[-1], page[at : token.start()]
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if token[2]:
            yield "close", stack[-1], tag
            leave_all(tag)
            continue
        if tag in _ENDS_P:
            leave_all("p")
        if tag in ("li", "td", "th", "tr", "option", "dt", "dd") and elements[stack[-1]].tag == tag:
            leave()
        if tag not in _VOID and not token[4].endswith("/"):
            own = tuple(dict.fromkeys(_names(tag, token[4])))
            elements.append(Element(tag, own, tuple(n for n in own if not names[n]), stack[-1]))
            stack.append(len(elements) - 1)
            tags[tag] += 1
            names.update(own)
        yield "open", stack[-1], tag
    if at < len(page):
        yield "text", stack[-1], page[at:]


def _within(elements: list[Element], chosen: Callable[[int], bool]) -> list[bool]:
    """Whether each element is chosen or lies in one that is."""
    found: list[bool] = []
    for number, element in enumerate(elements):
        found.append(number > 0 and found[element.parent] or chosen(number))
    return found


def _summed(elements: list[Element], words: Counter[int]) -> list[int]:
    """The words in each element, given those directly in it."""
    total = [words[number] for number in range(len(elements))]
    for number in range(len(elements) - 1, 0, -1):
        total[elements[number].parent] += total[number]
    return total


def learn_weights(pages: Iterable[str], marks: frozenset[str] = frozenset({"article"})) -> Weights:
    """Weights from pages whose main text stands in an element named in `marks`.

    For each element name: how much likelier than elsewhere words under it are
    main text, as log odds, and the share of its tags that stand outside the main
    text, which is their cost.
    """
    words = [1, 1]
    inside, outside, tags_in, tags_out = Counter(), Counter(), Counter(), Counter()
    for page in pages:
        elements: list[Element] = []
        events = list(_events(page or "", elements))
        main = _within(elements, lambda n: not marks.isdisjoint(elements[n].names))
        found = Counter(), Counter()
        for kind, at, value in events:
            if kind == "text":
                found[main[at]][at] += len(value.split())
            else:
                (tags_in if main[at] else tags_out)[value] += 1
        for counts, total, is_main in ((outside, found[0], False), (inside, found[1], True)):
            words[is_main] += total.total()
            for element, n in zip(elements, _summed(elements, total), strict=True):
                if n:
                    counts.update(dict.fromkeys(element.new, n))
    base = math.log(words[1] / words[0])
    known = inside.keys() | outside.keys() | tags_in.keys() | tags_out.keys()
    return {
        name: (math.log((inside[name] + 1) / (outside[name] + 1)) - base if inside[name] + outside[name] else 0.0,
               (tags_out[name] + 1) / (tags_in[name] + tags_out[name] + 2))
        for name in known
    }


def _best_region(steps: list[Step]) -> tuple[int, int]:
    """Where the texts of the contiguous steps with the largest sum begin and end."""
    total = low = best = 0.0
    low_at = start = end = 0
    for score, at, _ in steps:
        total += score
        if total - low > best:
            best, start, end = total - low, low_at, at
        if total < low:
            low, low_at = total, at
    return start, end


def _holder(texts: list[tuple[int, str, int]], elements: list[Element], weights: Weights) -> int | None:
    """The element that holds an article, given most of its texts.

    Of the elements around more than half of the words it is the outermost that is
    known for main text, or else the innermost that can hold several paragraphs.
    """
    words: Counter[int] = Counter()
    for _, text, at in texts:
        words[at] += len(text.split())
    total = words.total()
    around = [number for number, n in enumerate(_summed(elements, words)) if number and 2 * n > total]
    known = [number for number in around if any(n in weights and weights[n][0] > -BESIDE for n in elements[number].names)]
    return next(iter(known or [number for number in reversed(around) if elements[number].tag not in _PARAGRAPH]), None)


def extract(page: str | None, weights: Weights) -> str:
    """The main text: one line for each block, white space inside a block as one space.

    A missing or empty page, or one where no words count as text, gives "".
    """
    elements: list[Element] = []
    events = list(_events(page or "", elements))
    excluded = _within(elements, lambda number: any(weights[n][0] < BESIDE if n in weights else _BESIDE.search(n) for n in elements[number].names))
    texts: list[tuple[int, str, int]] = []
    steps: list[Step] = []
    block = 0
    for kind, at, value in events:
        beside = excluded[at]
        if kind == "text":
            n = len(value.split())
            if not beside:
                texts.append((block, value, at))
            steps.append((-n if beside else n, len(texts), at if beside else None))
        else:
            if value not in _INLINE:
                block += 1
            elif value == "br" and texts:
                texts.append((block, " ", at))
            steps.append((-weights.get(value, (0.0, 0.5))[1], len(texts), at if beside else None))
    start, end = _best_region(steps)
    # What is left out anyway does not part the texts of one article.
    holder = _holder(texts[start:end], elements, weights)
    if holder is not None:
        held = _within(elements, lambda number: number == holder)
        start, end = _best_region([(0.0 if at is not None and held[at] else score, last, at) for score, last, at in steps])
    lines: dict[int, list[str]] = {}
    for number, text, _ in texts[start:end]:
        lines.setdefault(number, []).append(text)
    found = (" ".join(html.unescape("".join(parts)).split()) for parts in lines.values())
    return "\n".join(line for line in found if line)


def labelled_pages(pages: DataFrame, html_col: str = "html", sample: int = 400, longest: int = 100_000) -> list[str]:
    """At most `sample` different pages of up to `longest` characters that mark their main text, to learn weights from.

    They are the first by a hash of the page, so the choice depends on no order of
    rows. Hashes are compared first, so that only the chosen pages leave their tasks.
    """
    marked = pages.where(F.col(html_col).rlike(r"(?i)<article[\s>]") & (F.length(html_col) <= longest)).select(F.col(html_col).alias("html"), F.xxhash64(html_col).alias("hash"))
    last = marked.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    if last is None:
        return []
    return [row.html for row in marked.where(F.col("hash") <= last).groupBy("hash").agg(F.min("html").alias("html")).collect()]


def main_text(pages: DataFrame, weights: Weights, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per page: its id, the columns in `keep`, and `text`, its main text.

    Null and empty pages give an empty text; repeated rows are kept.
    """
    source = pages.select(id_col, *keep, pages[html_col].alias("__html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]) + ", text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([extract(page.as_py(), weights) for page in batch.columns[-1]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], text], [*batch.schema.names[:-1], "text"])

    return source.mapInArrow(run, schema)
