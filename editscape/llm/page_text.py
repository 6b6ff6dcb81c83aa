"""Extract the main text of web pages, learning each host's wrapper from its pages.

Elements that announce another role, such as menus, footers, adverts or comments,
are left out wherever they are. If a page has an article or main element, only what
remains within such elements can be its text.

Every page is then compared with more pages of its host, which are built alike. Their
element trees are aligned pairwise by simple tree matching, which finds the largest set of
elements that correspond in order and depth. A text that stands in the same place on page
after page is template; every other text in that place stays. Declared articles that share
half of their blocks or more are versions of one article, so they tell nothing about the template.
"""

from __future__ import annotations

import html as html_names
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.llm.common import sorted_groups, stored
from editscape.llm.language import host_of

#: Pages of a host that one task aligns with each other, on average.
ALIGNED = 64
#: A text is template if its place held it on both pages in this share of at least so many alignments.
SAME_SHARE = 0.9
SAME_LEAST = 5

#: A tag ends at the next one at the latest, so that tags left open cost no more than others.
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|(?=<)|\Z)|<[!?][^>]*>")
_RAW = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)")
_NAMED = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
_SPACE = re.compile(r"\s+")

#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text isn't content, whatever the host.
SET_APART = frozenset("head title nav footer aside form button select dialog menu".split())
#: Words of class names, ids or roles that say the same.
ROLES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer header masthead menu nav navbar navigation "
    "newsletter notice popup promo related reply replies search share sidebar social sponsored subscribe toolbar widget".split()
)
#: Words that such a name may have besides; any other word gives it another meaning.
BESIDE_ROLES = frozenset(
    "area articles bar block bottom box buttons container content footer form global group inner inside item items left links list main outer page panel "
    "post posts primary reader readers right secondary section site stories top user wrap wrapper".split()
)
#: Elements that a new one of the same kind closes, up to the nearest of those on the right.
CLOSED_BY_NEXT = {"p": (), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}


def _announces(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element says that it holds something other than the article."""
    if tag in SET_APART or tag == "header" and not inside_article:
        return True
    if "=" not in attributes or tag in ("html", "body", "article", "main"):
        return False
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split()
    words = [frozenset(re.split(r"[^a-z]+", name)) - {""} for name in names]
    return any(not ROLES.isdisjoint(name) and name <= ROLES | BESIDE_ROLES for name in words)


def blocks(page: str) -> list[tuple[str, str, bool]]:
    """Blocks of text in page order: (place, text, in an article). Places name the elements from the top.

    Elements left open or closed twice don't upset the rest of the page.
    """
    found: list[tuple[str, str, bool]] = []
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, place, set apart, in an article
    held: list[str] = []

    def flush() -> None:
        text = _SPACE.sub(" ", html_names.unescape("".join(held))).strip()
        held.clear()
        if text and not stack[-1][2]:
            found.append((stack[-1][1], text, stack[-1][3]))

    page = _RAW.sub("", page)
    at = 0
    for match in _TAG.finditer(page):
        if match.start() > at:
            held.append(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag in INLINE:
            if tag == "br":
                held.append(" ")
            continue
        flush()
        if match[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] == tag and tag in CLOSED_BY_NEXT:
                del stack[k:]
                break
            if stack[k][0] != "p" and (tag not in CLOSED_BY_NEXT or stack[k][0] in CLOSED_BY_NEXT[tag] or tag == "p"):
                break
        if stack[-1][0] == "p":
            stack.pop()
        _, place, apart, article = stack[-1]
        names = _NAMED.search(match[3]) if "=" in match[3] else None
        label = tag + (f".{(names[1] or names[2] or names[3] or '').replace('/', ' ')}" if names else "")
        apart = apart or _announces(tag, match[3], article)
        stack.append((tag, f"{place}/{label}", apart, article or tag in ("article", "main")))
    held.append(page[at:])
    flush()
    return found


def _tree(places: list[str], texts: list[int]) -> dict:
    """Nested elements with the checksums of the texts in each place."""
    root: dict = {"texts": set(), "place": "", "below": {}}
    for place, text in zip(places, texts, strict=True):
        node = root
        for label in place.split("/")[1:]:
            node = node["below"].setdefault(label, {"texts": set(), "place": f"{node['place']}/{label}", "below": {}})
        node["texts"].add(text)
    return root


def heaviest_in_order(items: list[tuple[int, int]]) -> list[int]:
    """Indexes of the items (position, weight) with the largest total weight whose positions ascend; positions differ."""
    best: list[tuple[int, int]] = [(0, -1)] * (max((position for position, _ in items), default=0) + 2)
    before = []
    for k, (position, weight) in enumerate(items):
        found, at = (0, -1), position
        while at > 0:  # the heaviest choice that ends before this position
            found, at = max(found, best[at]), at & (at - 1)
        before.append(found[1])
        at = position + 1
        while at < len(best):
            best[at], at = max(best[at], (found[0] + weight, k)), at + (at & -at)
    chosen, at = [], len(best) - 1
    last = (0, -1)
    while at > 0:
        last, at = max(last, best[at]), at & (at - 1)
    k = last[1]
    while k >= 0:
        chosen.append(k)
        k = before[k]
    return chosen[::-1]


def match_trees(one: dict, other: dict) -> list[tuple[dict, dict]]:
    """Simple tree matching: pairs of the most elements that correspond in order and depth. Both roots correspond."""
    reached = [(one, other)]
    for left, right in reached:
        reached.extend((child, right["below"][label]) for label, child in left["below"].items() if label in right["below"])
    size: dict[int, int] = {}
    chosen: dict[int, list[tuple[dict, dict]]] = {}
    for left, right in reversed(reached):  # elements below come before those above
        position = {label: k for k, label in enumerate(right["below"])}
        both = [label for label in left["below"] if label in position]
        kept = heaviest_in_order([(position[label], size[id(left["below"][label])]) for label in both])
        chosen[id(left)] = [(left["below"][both[k]], right["below"][both[k]]) for k in kept]
        size[id(left)] = 1 + sum(size[id(child)] for child, _ in chosen[id(left)])
    pairs = [(one, other)]
    for left, _ in pairs:
        pairs.extend(chosen[id(left)])
    return pairs


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each page of a group with the one before it: (host, place, text, times); a null text counts alignments of the place."""
    for (host, declared, _), group in sorted_groups(batches, ["host", "declared", "part"]):
        counts: Counter[tuple[str, int | None]] = Counter()
        before = None
        for places, texts in zip(group.column("places").to_pylist(), group.column("sums").to_pylist(), strict=True):
            tree = _tree(places, texts)
            if before is not None and texts != before[1]:
                matched = match_trees(before[0], tree)
                shared = sum(len(one["texts"] & other["texts"]) for one, other in matched)
                if declared and 2 * shared >= min(len(set(texts)), len(set(before[1]))):
                    matched = []
                for one, other in matched:
                    if one["texts"] and other["texts"]:
                        counts.update([(one["place"], None), *((one["place"], text) for text in one["texts"] & other["texts"])])
            before = tree, texts
        if counts:
            places, texts = zip(*counts, strict=True)
            columns = [pa.array([host] * len(counts)), pa.array(places), pa.array(texts, pa.int64()), pa.array(counts.values(), pa.int64())]
            yield pa.record_batch(columns, names=["host", "place", "text", "times"])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of every page with their places and checksums: those in its articles if it declares any, else all."""
    for batch in batches:
        rows: dict[str, list] = {"declared": [], "places": [], "sums": [], "texts": []}
        for page in batch.column("html"):
            found = blocks(page.as_py())
            article = [block for block in found if block[2]]
            rows["declared"].append(bool(article))
            rows["places"].append([place for place, _, _ in article or found])
            rows["texts"].append([text for _, text, _ in article or found])
            rows["sums"].append([zlib.crc32(text.encode("utf-8", "surrogatepass")) for text in rows["texts"][-1]])
        kinds = (pa.bool_(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.string()))
        columns = [pa.array(values, kind) for values, kind in zip(rows.values(), kinds, strict=True)]
        yield pa.record_batch([*(batch.column(k) for k in ("page_id", "url", "host")), *columns], names=["page_id", "url", "host", *rows])


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text), blocks joined by line breaks.

    Reads page_id, url and html; other columns are ignored. A null page counts as
    empty and has an empty text. Very long and very deep pages are read whole. Null urls share one host. Repeated
    rows give the same text each; equal pages tell nothing about a host's template. An
    empty table gives an empty table.

    Pages are compared by places and checksums. What is learned about hosts is stored before it
    is joined, so that Spark knows its size and moves no page's text unless it is too large to broadcast.
    """
    rows = pages.select("page_id", "url", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    kind = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, host string"
    parsed = stored(rows.mapInArrow(_parse, f"{kind}, declared boolean, places array<string>, sums array<long>, texts array<string>"), "page-blocks")

    group = ["host", "declared"]
    sizes = stored(parsed.groupBy(*group).agg(F.ceil(F.count("*") / ALIGNED).alias("parts")), "host-sizes")
    outlines = parsed.where(F.size("sums") > 0).select(*group, F.xxhash64("page_id", "url").alias("page"), "places", "sums").join(sizes, group)
    parted = outlines.select(*group, F.pmod("page", "parts").alias("part"), "page", "places", "sums")
    grouped = parted.repartition(*group, "part").sortWithinPartitions(*group, "part", "page")
    aligned = grouped.mapInArrow(_align, "host string, place string, text long, times long").groupBy("host", "place", "text").agg(F.sum("times").alias("times"))
    places = aligned.where("text is null").select("host", "place", F.col("times").alias("compared")).where(F.col("compared") >= SAME_LEAST)
    constant = aligned.where("text is not null").join(places, ["host", "place"]).where(F.col("times") >= SAME_SHARE * F.col("compared"))
    template = stored(constant.groupBy("host").agg(F.collect_set(F.struct("place", "text")).alias("template")), "host-templates")

    blocks_of = F.arrays_zip("places", "sums", "texts")
    kept = F.filter(blocks_of, lambda b: ~F.coalesce(F.array_contains("template", F.struct(b["places"].alias("place"), b["sums"].alias("text"))), F.lit(False)))
    return parsed.join(template, "host", "left").select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["texts"]), "\n").alias("text"))
