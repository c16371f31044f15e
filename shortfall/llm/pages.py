"""Extract the main text of web pages with wrappers inferred for each host.

Pages of a host come from few templates. Each page is read as a stream of text
slots, named by the elements that enclose them. Streams of the same host are
aligned one after the other into a wrapper, a regular expression without
alternatives: neighbours that repeat become a repeated group, slots that one
page lacks become optional, and slots whose text differs are content rather than
template. The wrapper then says which slots hold the article:

- never those in menus, headers, footers, sidebars, notices, adverts, forms or
  reader comments, told by element, role or class name;
- those in an article or main element, on pages that have one;
- on others, those whose text differs between pages, or all if none does.

A slot's text is template text if it is the same on three different pages or
more, or on all if there are two. Copies of a page count once.

Folding repeats first leaves few distinct streams per host, and these are
counted before they meet, so a host with a third of all pages needs no large
group. Pages are joined with their host's wrapper and read whole.

A null or empty page gives an empty text. A null or odd address counts as a
host without name. Repeated rows are extracted each time.
"""

from __future__ import annotations

import html
import re
from ast import literal_eval
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortfall.llm.batches import map_batches
from shortfall.session import materialize

# A quote opens a string only right after an equals sign; elsewhere it is a character like others.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s=/>]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of this kind ends where another one starts in the same container.
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
BOILERPLATE = frozenset("head title nav header footer aside form button select menu dialog".split())
#: All that can stand in a page's head; anything else ends it.
HEAD_ONLY = frozenset("html head title meta link base basefont bgsound".split())
#: Words that name a part of a page which is not its article.
BOILERPLATE_WORD = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|breadcrumbs?|sidebar|footer|header|masthead|cookies?|consent|notices?|popup"
    r"|modal|newsletter|subscribe|share|sharing|social|related|comments?|commentlist|disqus|replies|respond|pagination|contentinfo"
    r"|complementary|search", re.IGNORECASE)
#: Words that say where such a part is, what it is made of or whose it is. With any other word, the name is
#: one of content that is about the part: "search-form" is boilerplate, "search-algorithms" is not.
PLAIN_WORD = re.compile(
    r"\w{0,2}|main|site|page|post|blog|global|top|bottom|left|right|upper|lower|primary|secondary|sub|inner|outer|block|box|bar|area|section"
    r"|wrap(?:per)?|container|content|column|panel|group|list|items?|links?|widget|slot|unit|form|input|field|results|buttons?|icons?|media"
    r"|text|image|message|overlay|thread|posts|articles|stories|news|user|reader|mobile|desktop|sticky|fixed|gdpr|privacy|legal|google", re.IGNORECASE)
#: Names that tell what a page has or how a part is shown, not what the element is.
MODIFIER = re.compile(r"(?<!\S)(?:\S*[_-])?(?:has|no|with|without)[_-]\S+|(?<!\S)\S+[_-](?:open|closed|enabled|disabled)(?!\S)", re.IGNORECASE)
#: Elements that are never boilerplate by name.
CONTENT = frozenset("html body main article".split())
#: A form with such elements is a page that lies in one, as some servers write them, and not a form to fill in.
_PAGE_IN_FORM = re.compile(r"!form\b.*/(?:article|main|p|h[1-6])\b")
_MAIN = re.compile(r"(?:^|/)(?:article|main)\b")
LONGEST_GROUP = 6


@lru_cache(1 << 14)
def _names_boilerplate(names: str) -> bool:
    """Whether a class, id or role stands for a part of the page that is not its article."""
    for name in MODIFIER.sub(" ", names).split():
        words = [w for w in re.split(r"[_-]|(?<=[a-z])(?=[A-Z])|(?<=\D)(?=\d)", name) if w]
        known = [bool(BOILERPLATE_WORD.fullmatch(w)) for w in words]
        if any(known) and all(k or PLAIN_WORD.fullmatch(w) or w.isdigit() for k, w in zip(known, words)):
            return True
    return False


def read_slots(page: str | None) -> Iterator[tuple[str, str]]:
    """``slot, text`` of each block of text, in page order, with character references decoded.

    A slot is named by its enclosing elements and their first class or other
    name, without digits; ``!`` marks boilerplate.
    """
    page, at, tags, path, block = page or "", 0, [], [], []

    def flush() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            yield "/".join(path), text

    for token in _TOKEN.finditer(page):
        block.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        names = ""
        if "=" in token[4]:
            names = " ".join("".join(m[1:]) for m in _ATTRIBUTE.findall(token[4]) if m[0].lower() in ("class", "id", "role"))
        odd = tag in BOILERPLATE or bool(names and tag not in CONTENT and _names_boilerplate(names))
        if "head" in tags and not token[2] and tag not in HEAD_ONLY:
            yield from flush()
            del path[tags.index("head") :], tags[tags.index("head") :]
        if tag in INLINE and not odd and not (token[2] and tag in tags):
            continue
        yield from flush()
        if tag in VOID:
            continue
        if token[2]:
            if tag in tags:
                last = len(tags) - 1 - tags[::-1].index(tag)
                del tags[last:], path[last:]
            continue
        if tags and (tags[-1] == "p" or tags[-1] == tag and tag in ENDS_ITSELF):
            del tags[-1], path[-1]
        label = re.sub(r"[^a-z_-]", "", names.lower().partition(" ")[0])
        tags.append(tag)
        path.append("!" * odd + tag + f".{label}" * bool(label))
    block.append(page[at:])
    yield from flush()


# A wrapper is a tuple of parts (content, repeated, optional); content is a slot's name or a tuple of parts.
Part = tuple


def _key(part: Part) -> object:
    return part[0] if isinstance(part[0], str) else tuple(map(_key, part[0]))


def _merge(a: Part, b: Part) -> Part:
    content = a[0] if isinstance(a[0], str) else tuple(map(_merge, a[0], b[0]))
    return content, a[1] or b[1], a[2] or b[2]


def _fold(parts: list[Part], size: int) -> list[Part]:
    """Each run of equal groups of ``size`` parts as one repeated part."""
    keys = [*map(_key, parts)]
    out: list[Part] = []
    at = 0
    while at < len(parts):
        group, end = parts[at : at + size], at + size
        while keys[end : end + size] == keys[at : at + size]:
            group = [*map(_merge, group, parts[end : end + size])]
            end += size
        whole = group[0] if size == 1 else (tuple(group), True, False)
        if out and _key(out[-1]) == _key(whole):  # one more turn of a group folded before
            out[-1] = _merge(out[-1], whole)[0], True, out[-1][2] and whole[2]
        elif end > at + size:
            out.append((whole[0], True, whole[2]))
        else:
            out.append(parts[at])
            end = at + 1
        at = end
    return out


def fold_repeats(parts: list[Part]) -> tuple[Part, ...]:
    """Neighbouring parts, or groups of parts, that are alike become one repeated part."""
    size = 1
    while size <= min(LONGEST_GROUP, len(parts)):
        folded = _fold(parts, size)
        size = 1 if len(folded) < len(parts) and size > 1 else size + 1
        parts = folded
    return tuple(parts)


def align(a: tuple[Part, ...], b: tuple[Part, ...]) -> tuple[Part, ...]:
    """One wrapper for both: parts in common are merged, all others become optional."""
    out: list[Part] = []
    matcher = SequenceMatcher(None, [*map(_key, a)], [*map(_key, b)], autojunk=False)
    for kind, a1, a2, b1, b2 in matcher.get_opcodes():
        if kind == "equal":
            out += map(_merge, a[a1:a2], b[b1:b2])
        else:
            out += [(content, repeated, True) for content, repeated, _ in (*a[a1:a2], *b[b1:b2])]
    return fold_repeats(out)


def show(wrapper: tuple[Part, ...]) -> str:
    """The wrapper as a regular expression over slot names."""
    marks = {(False, False): "", (True, False): "+", (False, True): "?", (True, True): "*"}
    return " ".join((p[0] if isinstance(p[0], str) else f"({show(p[0])})") + marks[p[1], p[2]] for p in wrapper)


def article_text(blocks: list[tuple[str, str]], constant: set[str]) -> str:
    """The article among a page's blocks; slots in ``constant`` have one text on all pages."""
    if any(_PAGE_IN_FORM.search(slot) for slot, _ in blocks):
        blocks = [(slot.replace("!form", "form"), text) for slot, text in blocks]
    blocks = [(slot, text) for slot, text in blocks if "!" not in slot]
    inside = [text for slot, text in blocks if _MAIN.search(slot)]
    varying = [text for slot, text in blocks if slot not in constant]
    return " ".join(inside or varying or [text for _, text in blocks])


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``host, outline, slots``: the folded stream of a page, and its texts outside of boilerplate."""
    kind = pa.list_(pa.struct([("slot", pa.string()), ("text", pa.string())]))
    for batch in batches:
        outlines, slots = [], []
        for page in batch.column(1):
            texts: dict[str, list[str]] = {}
            stream = []
            for slot, text in read_slots(page.as_py()):
                stream.append((slot, False, False))
                texts.setdefault(slot, []).append(text)
            outlines.append(repr(fold_repeats(stream)))
            slots.append([{"slot": s, "text": " ".join(t)} for s, t in texts.items() if "!" not in s])
        yield pa.record_batch({"host": batch.column(0), "outline": pa.array(outlines, pa.string()), "slots": pa.array(slots, kind)})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper, constant``: each host's wrapper and its slots with one text on all pages."""
    read = materialize(
        pages.select(host_of(F.col("url")).alias("host"), "html")
        .transform(map_batches, _outlines, "host string, outline string, slots array<struct<slot:string,text:string>>")
        .withColumn("slots", F.transform("slots", lambda s: F.struct(s["slot"].alias("slot"), F.xxhash64(s["text"]).alias("text"))))
    )
    outlines = read.groupBy("host", "outline").agg(F.count(F.lit(1)).alias("pages"))
    different = read.groupBy("host", F.xxhash64("slots").alias("page")).agg(F.first("slots").alias("slots"))
    slots = (
        different.select("host", F.explode("slots").alias("s")).groupBy("host", "s.slot")
        .agg(F.min("s.text").alias("least"), F.max("s.text").alias("most"), F.count(F.lit(1)).alias("pages"))
    )
    constant = (
        slots.join(different.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages")), "host")
        .where("least = most and (pages > 2 or pages = 2 and all_pages = 2)").groupBy("host").agg(F.collect_list("slot").alias("constant"))
    )

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["pages", "outline"], ascending=[False, True])
        wrapper: tuple[Part, ...] = ()
        for number, outline in enumerate(rows["outline"]):
            other = literal_eval(outline)
            wrapper = align(wrapper, other) if number else other
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [show(wrapper)], "constant": [rows["constant"].iloc[0]]})

    return materialize(
        outlines.join(constant, "host", "left").groupBy("host")
        .applyInPandas(infer, "host string, wrapper string, constant array<string>")
    )


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page: the article's blocks, joined by single spaces."""
    wrappers = infer_wrappers(pages).select("host", "constant")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, constant in zip(batch.column(2), batch.column(3)):
                texts.append(article_text([*read_slots(page.as_py())], set(constant.as_py() or ())))
            yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string())})

    joined = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(wrappers, "host", "left")
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])
    return joined.select("page_id", "url", "html", "constant").transform(map_batches, extract, schema)
