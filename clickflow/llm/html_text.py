"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags.  The first pass decides what
is clear: a block inside a part that pages set apart from their article
(navigation, footer, form, advert, comments and the like) is boilerplate, as
is one that is mostly links; a long block, or a shorter one dense in stop
words, is text.  In the second pass the short blocks left over take the
label of the nearest decided block, the earlier one on a tie.  Where a page
marks its article, only the blocks inside it are considered, and parts set
apart there lend no label, since their own marks already tell them apart.

A class or id is a weaker mark than a tag, since layout wrappers carry such
names too (`with-sidebar`, `no-comments`).  An article inside a part that is
only marked by name therefore starts afresh, and a name does not count where
its part holds most of the page's text and no long text lies outside it.

Defined cases: null, empty or markup-free input gives the text as one block;
unclosed tags end with the part they stand in; references that HTML does not
know stay as they are.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have he in is it its not of on or that the this to was were which will with you
    au aux avec ce dans de des du elle en est et il la le les ne pas pour par que qui se sur un une vous
    als auch auf aus das dem den der die ein eine er es für ich im ist mit nicht sich sie und von wie zu
    al como con del el ella los las lo más no para pero por su sus una y""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td
    tfoot th thead title tr ul""".split()
)
#: Elements whose content is never text, and parts that stand apart from an article.
HIDDEN_TAGS = frozenset("head iframe noscript object script style svg template title canvas math".split())
APART_TAGS = frozenset("aside button datalist dialog footer input menu nav select textarea".split())
APART_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|respond|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
TAG = re.compile(r"""<!--.*?(?:-->|$)|<![^>]*(?:>|$)|<\?[^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|$)""", re.S)
NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
LONG, DENSE, LINKED = 120, 0.2, 0.5


class Block:
    """Text between two block borders, with how much of it is linked and where it stands."""

    __slots__ = ("article", "apart", "linked", "named", "parts")

    def __init__(self, apart: bool, article: bool, named: int):
        self.parts, self.linked, self.apart, self.article, self.named = [], 0, apart, article, named


def _named_apart(attributes: str) -> bool:
    return any(name.lower() in ("class", "id") and APART_NAMES.search(value.strip("\"'")) for name, value in NAMED.findall(attributes))


def _is_text(text: str) -> bool:
    """Whether a block is long, or shorter and dense in stop words."""
    words = text.lower().split()
    return len(text) >= LONG or len(words) >= 5 and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= DENSE * len(words)


def _names_that_count(found: list[tuple[str, float, bool, bool, int]], outer: list[int]) -> list[bool]:
    """Whether each part marked by name, or one around it, stands apart; ``outer`` has the named part around each, or 0."""
    size, text, long = [0] * len(outer), [False] * len(outer), [False] * len(outer)
    for words, linked, apart, _, named in found:
        size[named] += len(words)
        if not apart and linked <= LINKED:
            text[named] |= _is_text(words)
            long[named] |= len(words) >= LONG
    total = sum(size)
    for k in range(len(outer) - 1, 0, -1):
        size[outer[k]] += size[k]
        text[outer[k]] |= text[k]
    counts, outside = [False] * len(outer), long[0]
    for k in range(1, len(outer)):
        wrapper = not outside and text[k] and 2 * size[k] > total
        counts[k] = counts[outer[k]] or not wrapper
        outside |= wrapper and long[k]
    return counts


def _stands_apart(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in APART_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in NAMED.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "role" and value.lower() in APART_ROLES:
            return True
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


def blocks(page: str) -> list[tuple[str, float, bool, bool]]:
    """Text, share of linked characters, whether it stands apart, and whether in an article, per block."""
    found, block, at = [], Block(False, False, 0), 0
    parts: list[tuple[str, bool, bool, int]] = []  # open elements: tag, stands apart, article, innermost part marked by name
    outer = [0]  # the named part around each named part; 0 stands for none
    links = 0

    def close() -> Block:
        text = " ".join(html.unescape("".join(block.parts)).split())
        if text:
            found.append((text, min(1.0, block.linked / len(text)), block.apart, block.article, block.named))
        return Block(*(parts[-1][1:] if parts else (False, False, 0)))

    def part(tag: str, attributes: str) -> tuple[str, bool, bool, int]:
        apart, article, named = parts[-1][1:] if parts else (False, False, 0)
        by_name = tag == "form" or _named_apart(attributes)  # some servers put the whole page into one form
        if tag == "main" or tag == "article" and not article and not by_name:
            named = 0
        elif by_name and tag not in ("html", "body", "article", "main"):
            outer.append(named)
            named = len(outer) - 1
        return tag, apart or _stands_apart(tag, attributes, article), article or tag in ("article", "main"), named

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            if links:
                block.linked += len(html.unescape(text).strip())

    while match := TAG.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in HIDDEN_TAGS and not match[1]:
            if tag != "head" and not match[3].endswith("/"):  # what a head holds is hidden by its own tags
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "a":
            links = 0 if match[1] else 1
        elif tag == "br":
            add(" ")
        if tag not in BLOCK_TAGS and tag not in APART_TAGS:
            if not match[1] and tag not in VOID_TAGS and (_named_apart(match[3]) or _stands_apart(tag, match[3], bool(parts) and parts[-1][2])):
                parts.append(part(tag, match[3]))
                block = close()
            elif match[1] and parts and parts[-1][0] == tag:
                parts.pop()
                block = close()
            continue
        if match[1]:
            for k in range(len(parts) - 1, -1, -1):
                if parts[k][0] == tag:
                    del parts[k:]
                    break
        elif tag not in VOID_TAGS:
            if tag == "p" and parts and parts[-1][0] == "p":
                parts.pop()
            parts.append(part(tag, match[3]))
        links = 0
        block = close()
    add(page[at:])
    close()
    counts = _names_that_count(found, outer)
    return [(text, linked, apart or counts[named], article) for text, linked, apart, article, named in found]


def main_text(page: str | None) -> str:
    """Text blocks of the page in order, one per line."""
    found = blocks(page or "")
    if any(article and not apart for _, _, apart, article in found):
        found = [b for b in found if b[3]]
    label: list[bool | None] = []
    for text, linked, apart, article in found:
        if apart or linked > LINKED and " " in text:
            label.append(False)
        elif _is_text(text):
            label.append(True)
        else:
            label.append(None)
    decided = [i for i, x in enumerate(label) if x is not None and not (found[i][3] and found[i][2])]
    kept, k = [], 0
    for i, (text, *_) in enumerate(found):
        while k + 1 < len(decided) and abs(decided[k + 1] - i) < abs(decided[k] - i):
            k += 1
        if label[i] or label[i] is None and (not decided or label[decided[k]]):
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page with its main text."""
    schema = f"{key} {pages.schema[key].dataType.simpleString()}, {url} string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([main_text(x.as_py()) for x in b.column(2)], pa.string())
            yield pa.record_batch([b.column(0), b.column(1), texts], names=[key, url, "text"])

    return pages.select(key, url, page).mapInArrow(run, schema)
