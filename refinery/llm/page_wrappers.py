"""Main text of web pages, found by inferring a template for each host.

Pages of a host share templates. Their token streams (tags and texts) are
aligned into a *wrapper*, a regular expression without alternatives: texts that
differ become slots, tokens that only some pages have become optional groups, and
repetitions within an element become repeated groups. All pages take part: first
those of equal structure are merged, then the structures are aligned in stages.
Each slot is then judged over all pages of the host: texts that several pages share and
elements made up of links are surroundings. Of the other slots, those with the longest
texts show where a page's article is; it starts at its headline.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import groupby
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.session import read_table

HELD_STRUCTURES = 5_000  # that a task merges pages into before it passes them on
MAIN_SHARE = 0.25  # slots with this share of the letters of a page's longest slot are main slots

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split())
# Elements that are never part of an article's text.
ASIDE = set(
    "aside button dialog footer head header iframe menu nav noscript object script select style svg template textarea title".split()
)
_ASIDE_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|modal|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|replies|share|sidebar|social|sponsor\w*|subscribe)"
)
# Whole class names and ids; "no-sidebar" or "comments-open" only describe the layout.
ASIDE_NAMES = re.compile(
    rf"(?:^|\s)(?:(?:site|main|top|bottom)[_-])?{_ASIDE_WORDS}(?:[_-](?:{_ASIDE_WORDS}|area|bar|box|links|list|section))*(?:$|\s)",
    re.IGNORECASE,
)
NEVER_ASIDE = {"html", "body", "main", "article"}  # whatever they are called
PLACES = set("html body main article section div form table tbody tr td".split())  # where an article can be kept
# Elements that show that a form around them only wraps the page: some sites put whole pages in a form.
LAYOUT = set("article footer h1 header main nav".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
LONGEST_PLACE = 300  # longer ones are shortened by a hash, so that deep nesting needs little memory


class Element(NamedTuple):
    """An open element, with what it passes on to the elements in it."""

    tag: str = ""
    place: str = ""  # names of the elements around and including it
    block: str = ""  # the innermost tag that isn't inline
    aside: bool = False
    form: int = 0  # number of the form around it, or 0
    link: bool = False
    article: bool = False


class PageReader(HTMLParser):
    """The texts of a page, each with the elements around it, and its stream of tokens."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [Element()]
        self.count: Counter[str] = Counter()  # open elements of each tag
        self.parent: dict[str, str] = {}  # of each place; parents come before their children
        self.texts: list[tuple[str, str, str]] = []  # place, sign, text; an empty text ends a block
        self.tokens: list[list] = []  # tag or "#" and the block's tag, place, hash, letters, letters in links, pages
        self.forms: list[list[tuple[int, int]]] = []  # for each form, its texts' positions in texts and tokens
        self.wraps: set[int] = set()  # forms that wrap a page
        self.feed(html)
        self.close()
        self._drop_forms()

    def _drop_forms(self) -> None:
        inner = [at for number, form in enumerate(self.forms, 1) if number not in self.wraps for at in form]
        for text, _ in inner:
            self.texts[text] = ("", "", "")
        gone = {token for _, token in inner if token >= 0}
        self.tokens = [t for at, t in enumerate(self.tokens) if at not in gone]

    def _break(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append(("", "", ""))

    def _pop(self) -> str:
        tag = self.open.pop().tag
        self.count[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in CLOSES and self.open[-1].tag in CLOSES[tag]:
            self._pop()
        self._break(tag)
        around = self.open[-1]
        if not around.aside and tag not in INLINE:
            self.tokens.append([tag, around.place, 0, 0, 0, 1])
        if around.form and tag in LAYOUT:
            self.wraps.add(around.form)
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        aside, form, place = around.aside, around.form, around.place
        # An article's own header holds its headline.
        if not aside and not (around.article and (tag == "header" or "header" in names.lower().split())):
            aside = tag in ASIDE or bool(names and tag not in NEVER_ASIDE and ASIDE_NAMES.search(names))
        if tag == "form" and not form and not aside:
            self.forms.append([])
            form = len(self.forms)
        if tag in PLACES:
            if len(place) > LONGEST_PLACE:
                place = "~" + blake2b(place.encode(errors="replace"), digest_size=12).hexdigest()
            place = f"{place}/{tag}.{names.split()[0]}" if names.strip() else f"{place}/{tag}"
            self.parent.setdefault(place, around.place)
        # A paragraph ends a link that was left open.
        link = any(k == "href" for k, _ in attrs) if tag == "a" else around.link and tag != "p"
        block = around.block if tag in INLINE else tag
        self.open.append(Element(tag, place, block, aside, form, link, around.article or tag in ("article", "main")))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            while self._pop() != tag:
                pass
        self._break(tag)

    def handle_data(self, data: str) -> None:
        around = self.open[-1]
        if not around.aside:
            sign, solid = f"#{around.block}", bool(data.strip())
            if around.form:
                self.forms[around.form - 1].append((len(self.texts), len(self.tokens) if solid else -1))
            self.texts.append((around.place, sign, data))
            if solid:
                size = len(data)
                self.tokens.append([sign, around.place, zlib.crc32(data.encode(errors="replace")), size, size * around.link, 1])


def _gather(tokens: list[list], both: Callable[[int, int], int]) -> list[list]:
    """One token for all with the same sign and place."""
    out: dict[tuple[str, str], list] = {}
    for token in tokens:
        known = out.setdefault(_sign(token), token)
        if known is not token:
            optional = "?" if "?" in known[0] and "?" in token[0] else ""
            known[0], known[2] = f"{_sign(token)[0]}+{optional}", both(known[2], token[2])
            known[3:] = map(add, known[3:], token[3:])
    return [*out.values()]


def fold(tokens: list[list]) -> list[list]:
    """Turn repetitions within an element, however long, into one repeated group at the place of the first.

    Tokens are ``[sign, place, hash, letters, letters in links, pages]``; the sign of a repeated token ends in ``+``.
    Hashes of folded texts are combined, so that a list that never changes is no slot; their lengths add up.
    """
    return [[*t[:5], 1] for t in _gather([*map(list, tokens)], lambda a, b: (31 * a + b) % 2**32)]


def _sign(token: list) -> tuple[str, str]:
    """What makes two tokens the same: tag and place, without the marks for repeated and optional."""
    return token[0].rstrip("+?"), token[1]


def _marks(a: list, b: list) -> str:
    return "".join(m for m in "+?" if m in a[0] or m in b[0])


def merge(a: list[list], b: list[list]) -> list[list]:
    """Two streams of the same structure as one; texts that differ become slots (hash 0)."""
    return [
        [_sign(x)[0] + _marks(x, y), x[1], x[2] if x[2] == y[2] else 0, *map(add, x[3:], y[3:])]
        for x, y in zip(a, b, strict=True)
    ]


def align(wrapper: list[list], page: list[list]) -> list[list]:
    """The wrapper widened until it also matches ``page``: new slots, repetitions and optional tokens (``?``).

    A text that both have gets a negative hash: it belongs to the template.
    """
    out: list[list] = []
    for kind, a, b, c, d in SequenceMatcher(None, [*map(_sign, wrapper)], [*map(_sign, page)], False).get_opcodes():
        if kind == "equal":
            for old, new in zip(wrapper[a:b], page[c:d], strict=True):
                same = -abs(old[2]) if abs(old[2]) == abs(new[2]) else 0
                out.append([_sign(old)[0] + _marks(old, new), old[1], same, *map(add, old[3:], new[3:])])
        else:
            out += [[t[0] if "?" in t[0] else t[0] + "?", *t[1:]] for t in [*wrapper[a:b], *page[c:d]]]
    return _gather(out, lambda a, b: min(a, b) if abs(a) == abs(b) else 0)


def align_all(wrappers: list[list[list]]) -> list[list]:
    """One wrapper for all, aligned pair by pair."""
    while len(wrappers) > 1:
        wrappers = [align(*wrappers[i : i + 2]) if i + 1 < len(wrappers) else wrappers[i] for i in range(0, len(wrappers), 2)]
    return wrappers[0]


def text_slots(wrapper: list[list]) -> dict[str, float]:
    """The letters that each slot for text, by place and block tag, has on an average page.

    Places whose texts all belong to the template, and those with most of their
    text in links, are surroundings: their slots get 0.
    """
    texts = [t for t in wrapper if t[0][0] == "#"]
    own = {t[1] for t in texts if t[2] >= 0}
    linked: Counter[str] = Counter()
    for t in texts:
        linked[t[1]] += 2 * t[4] - t[3]
    return {"".join(reversed(_sign(t))): t[3] / t[5] if t[1] in own and linked[t[1]] <= 0 else 0 for t in texts}


def article_places(page: PageReader, slots: dict[str, float]) -> set[str]:
    """The element with the page's main slots and all elements in it; an ``article`` around them counts as a whole."""
    weights = [(t[1], slots.get(t[1] + t[0], t[3])) for t in page.tokens if t[0][0] == "#"]
    least = max((w for _, w in weights), default=0) * MAIN_SHARE
    held = Counter(place for place, weight in weights if weight >= least)
    total = held.total()
    for place in reversed(page.parent):
        held[page.parent[place]] += held[place]
    where = next((place for place in reversed(page.parent) if held[place] == total), "")
    above = where
    while above and not re.search(r"/article(\.[^/]*)?$", above):
        above = page.parent[above]
    inside = {above or where}
    for place, around in page.parent.items():
        if around in inside:
            inside.add(place)
    return inside


def article_text(html: str, slots: dict[str, float] | None = None) -> str:
    """The text of the page's article, from its headline on; ``slots`` are those of the host's wrapper.

    Surroundings within the article are left out. A page that has nothing else,
    and one without a wrapper, is judged by its own texts.
    """
    page = PageReader(html)
    if not slots or not any(slots.get(t[1] + t[0], 1) for t in page.tokens if t[0][0] == "#"):
        slots = text_slots(fold(page.tokens))
        if not any(slots.values()):
            slots = {}
    places = article_places(page, slots)
    kept, started, reached = [], False, False
    for place, sign, text in page.texts:
        if not text:
            kept.append(" ")
        elif slots.get(place + sign, 1):
            inside = place in places
            reached |= inside and bool(text.strip())
            started |= sign == "#h1"
            if inside or started and not reached:
                kept.append(text)
    return " ".join("".join(kept).split())


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, place, slots, wrapper`` from ``host, html``.

    ``wrapper`` is the expression as text, ``slots`` what ``text_slots`` tells of it, as
    JSON, and ``place`` the element with the longest texts.

    Every page takes part. Tasks merge pages of equal structure before anything is
    shuffled; a host's structures are then aligned in up to 256 groups, and these with
    one another. Copies of a page count once, so they don't turn its text into a template.
    """

    def structures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[int, list[list]]] = {}

        def passed_on() -> pa.RecordBatch:
            rows = [(host, shape, page, json.dumps(tokens)) for (host, shape), (page, tokens) in held.items()]
            held.clear()
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

        schema = pa.schema([("host", pa.string()), ("shape", pa.string()), ("page", pa.int64()), ("tokens", pa.string())])
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                tokens = fold(PageReader(html).tokens)
                shape = blake2b(repr([*map(_sign, tokens)]).encode(errors="replace"), digest_size=12).hexdigest()
                page = zlib.crc32(repr([t[2] for t in tokens]).encode()) + 1
                held[host, shape] = _one_structure([held[host, shape], (page, tokens)]) if (host, shape) in held else (page, tokens)
                if len(held) >= HELD_STRUCTURES:
                    yield passed_on()
        yield passed_on()

    def align_structures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = []
            for streams in batch.column("streams").to_pylist():
                shapes = groupby(streams, lambda s: s["shape"])
                merged = (_one_structure([(s["page"], json.loads(s["tokens"])) for s in group]) for _, group in shapes)
                # Texts that stayed the same on several pages belong to the template.
                known = [[[*t[:2], -t[2], *t[3:]] for t in tokens] if page == 0 else tokens for page, tokens in merged]
                wrappers.append(json.dumps(align_all(known)))
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(wrappers, pa.string())], ["host", "tokens"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [align_all([*map(json.loads, parts)]) for parts in batch.column("parts").to_pylist()]
            slots = [text_slots(w) for w in wrappers]
            places = [max(known, key=known.get, default="").partition("#")[0] for known in slots]
            shown = [" ".join(f"<{t[0]}>" if t[0][0] != "#" else "#" + _marks(t, t) for t in w) for w in wrappers]
            columns = [pa.array(c, pa.string()) for c in (places, [*map(json.dumps, slots)], shown)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), *columns], ["host", "place", "slots", "wrapper"])

    found = pages.select("host", "html").mapInArrow(structures, "host string, shape string, page long, tokens string")
    streams = F.sort_array(F.collect_set(F.struct("shape", "page", "tokens"))).alias("streams")
    groups = found.groupBy("host", F.substring("shape", 1, 2).alias("part")).agg(streams).select("host", "streams")
    parts = groups.mapInArrow(align_structures, "host string, tokens string")
    wrappers = parts.groupBy("host").agg(F.sort_array(F.collect_list("tokens")).alias("parts"))
    return wrappers.mapInArrow(finish, "host string, place string, slots string, wrapper string")


def _one_structure(streams: list[tuple[int, list[list]]]) -> tuple[int, list[list]]:
    """Pages of equal structure, each with its hash, as one stream; its hash is 0 once the pages differ."""
    page, tokens = streams[0]
    for other, more in streams[1:]:
        if page != other or page == 0:
            page, tokens = 0, merge(tokens, more)
    return page, tokens


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` to ``page_id, url, text, n_chars``: the article of every page, without its surroundings.

    White space within the text becomes single spaces. A null or empty page, or
    one without any text of its own, gives an empty text. Pages without a
    readable host share one wrapper.
    """
    host = F.lower(F.coalesce(F.nullif(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1), F.lit("")), F.lit("-")))
    known = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = infer_wrappers(known.where(F.length("html") > 0)).select(F.col("host").alias("h"), "slots")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("slots").dictionary_encode()  # pages of one host share theirs
            slots = [json.loads(s) for s in coded.dictionary.to_pylist()]
            pairs = zip(batch.column("html").to_pylist(), coded.indices.to_pylist(), strict=True)
            texts = [article_text(html, None if at is None else slots[at]) if html else "" for html, at in pairs]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    joined = known.join(wrappers, F.col("host") == F.col("h"), "left").select("page_id", "url", "html", "slots")
    kind = pages.schema["page_id"].dataType.simpleString()
    found = joined.mapInArrow(extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def run_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_articles(read_table(spark, data_dir, "pages"))
