"""Main text of web pages, by gradient-boosted trees over the blocks of the page.

A page is read into a tree of its block elements. Each block is described by its
tag, the words in its class and id, its subtree's text and link density, its
depth and how it compares with its siblings. Boosted trees score how likely a
block belongs to the article, and a decoder picks the best-scoring set of blocks
in which no block is kept inside a dropped one.

The trees are trained on pages that are put together from the table's own words
in many layouts, so every block's right label is known by construction.
"""

from __future__ import annotations

import html as entities
import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that begin a block of text; all others only mark up text inside one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements whose content is never text of the page. Tags inside those of the first kind are plain text.
RAW = frozenset("script style textarea title iframe".split())
SILENT = frozenset("noscript template select svg object button".split())
EMPTY = frozenset("hr br img input meta link".split())
# A block of the first kind ends when one of the second kind begins.
ENDS = {
    "p": BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
# Tags as browsers read them: a quote opens a value only right after "=", and anywhere else it is part of a name or value.
# Possessive repeats keep the time linear, also where quotes or tags are never closed.
TAG = re.compile(
    r"""
    <!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>
    | <(/?)([a-zA-Z][a-zA-Z0-9]*+)
      ((?:[ \t\n\f\r/=]++ | [^ \t\n\f\r/>=]++(?:[ \t\n\f\r]*+=[ \t\n\f\r]*+(?:"[^"]*+"|'[^']*+'|[^ \t\n\f\r>]*+))?+)*+)
      (?:>|\Z)
    """,
    re.DOTALL | re.VERBOSE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

TAG_GROUPS = [
    {"article", "main"},
    {"p", "blockquote", "pre", "figure", "figcaption"},
    {"h1", "h2", "h3", "h4", "h5", "h6"},
    {"li", "ul", "ol", "dl", "dt", "dd", "menu"},
    {"table", "tr", "td", "th", "tbody", "thead"},
    {"nav", "footer", "header", "aside"},
    {"form", "fieldset", "legend", "dialog"},
]
# Words in class, id and role names that tell parts of a page apart.
FRAME_WORDS = re.compile(
    r"nav|menu|foot|head(?!line)|side|comment|respon|repl|disqus|\bads?\b|advert|banner|promo|sponsor|cookie|consent|notice|alert|popup|modal|"
    r"related|share|social|subscri|newsletter|login|search|breadcrumb|widget|copyright|toolbar|contentinfo|complementary"
)
TEXT_WORDS = re.compile(r"article|content|post|entry|main|story|text|body|headline")


class Page:
    """Blocks in page order, parents first; block 0 is the whole page.

    Text outside all block elements is in blocks of its own, as if in a body. A
    silent element without an end tag ends with the block that it is in.
    """

    def __init__(self, source: str):
        self.parent, self.tag, self.names = [0], ["html"], [""]
        self.runs: list[tuple[int, str]] = []  # block and text, in page order
        self.linked, self.chars = [0], [0]
        stack, text, at, links = [0], [], 0, 0
        silent: list[str] = []  # the open silent element and what is open inside it

        def add(tag: str, names: str) -> int:
            for column, value in ((self.parent, stack[-1]), (self.tag, tag), (self.names, names), (self.linked, 0), (self.chars, 0)):
                column.append(value)
            return len(self.tag) - 1

        def end_run() -> None:
            said = " ".join(entities.unescape("".join(text)).split())
            text.clear()
            if said:
                block = stack[-1] or add("body", "")
                if not stack[-1]:
                    self.linked[block], self.linked[0] = self.linked[0], 0
                self.runs.append((block, said))
                self.chars[block] += len(said)

        while True:
            found = TAG.search(source, at)
            piece = source[at : found.start() if found else len(source)]
            if piece and not silent:
                text.append(piece)
                if links > 0:
                    self.linked[stack[-1]] += len(piece)
            if not found:
                break
            at, (closes, tag, attributes) = found.end(), found.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in RAW:
                if not closes and not attributes.endswith("/"):
                    end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(source, at)
                    at = end.end() if end else len(source)
                continue
            if silent:
                if closes and tag not in silent and any(self.tag[b] == tag for b in stack[1:]):
                    silent.clear()
                else:
                    if tag in silent and (closes or tag in ("button", "select")):  # these two cannot hold their like
                        del silent[len(silent) - 1 - silent[::-1].index(tag) :]
                    if not closes and tag in BLOCKS | SILENT and tag not in EMPTY and not attributes.endswith("/"):
                        silent.append(tag)
                    continue
            if tag in SILENT:
                if not closes and not attributes.endswith("/"):
                    silent.append(tag)
            elif tag == "a":
                links = 0 if closes else 1
            elif tag == "br":
                text.append(" ")
            elif tag in BLOCKS:
                end_run()
                if closes:
                    if any(self.tag[b] == tag for b in stack[1:]):
                        while self.tag[stack.pop()] != tag:
                            pass
                    continue
                while len(stack) > 1 and tag in ENDS.get(self.tag[stack[-1]], ()):
                    stack.pop()
                if tag not in EMPTY:
                    names = " ".join(x for groups in NAMES.findall(attributes) for x in groups if x).lower() if attributes else ""
                    stack.append(add(tag, names))
        end_run()

    def features(self) -> np.ndarray:
        """One row per block."""
        n, parent = len(self.tag), np.array(self.parent)
        own = np.array(self.chars, float)
        chars, links, blocks, depth = own.copy(), np.array(self.linked, float), np.ones(n), np.zeros(n)
        for b in range(n - 1, 0, -1):
            chars[parent[b]] += chars[b]
            links[parent[b]] += links[b]
            blocks[parent[b]] += blocks[b]
        groups = np.array([[t in g for g in TAG_GROUPS] for t in self.tag], float)
        frame = np.array([bool(FRAME_WORDS.search(x)) if x else False for x in self.names], float)
        text = np.array([bool(TEXT_WORDS.search(x)) if x else False for x in self.names], float)
        in_frame, in_text = np.maximum(frame, np.maximum(groups[:, 5], groups[:, 6])), np.maximum(text, groups[:, 0])
        for b in range(1, n):
            depth[b] = depth[parent[b]] + 1
            in_frame[b] = max(in_frame[b], in_frame[parent[b]])
            in_text[b] = max(in_text[b], in_text[parent[b]])
        siblings = np.bincount(parent[1:], minlength=n)[parent]
        before = np.concatenate([[0], np.cumsum(own)[:-1]])
        page = max(chars[0], 1)
        return np.column_stack(
            [
                groups, frame, text, in_frame, in_text, depth, np.log1p(own), np.log1p(chars), links / np.maximum(chars, 1), chars / blocks,
                chars / page, before / page, siblings, chars / np.maximum(chars[parent], 1), own / np.maximum(own[parent], 1).clip(max=1e6),
                chars[parent] / page, links[parent] / np.maximum(chars[parent], 1),
            ]
        )


def decode(parent: list[int], worth: np.ndarray) -> np.ndarray:
    """Which blocks to keep so that their worth adds up to the most and no kept block has a dropped parent."""
    total = worth.copy()
    for b in range(len(parent) - 1, 0, -1):
        total[parent[b]] += max(0.0, total[b])
    keep = total > 0
    keep[0] = True
    for b in range(1, len(parent)):
        keep[b] &= keep[parent[b]]
    return keep


Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def read_trees(description: str) -> list[Tree]:
    """(feature, threshold, next if above, value) per node, from the text form of a fitted model; the next node is the one if below."""
    trees = []
    for part in re.split(r"Tree \d+ \(weight ", description)[1:]:
        weight, nodes, waiting = float(part[: part.index(")")]), [], []
        for kind, feature, threshold, value in re.findall(r"(If|Else|Predict:) ?(?:\(feature (\d+) (?:<=|>) ([-\d.E]+)\))?([-\d.E]+)?", part):
            if kind == "If":
                waiting.append(len(nodes))
                nodes.append([int(feature), float(threshold), 0, 0.0])
            elif kind == "Else":
                nodes[waiting.pop()][2] = len(nodes)
            else:
                nodes.append([-1, 0.0, 0, weight * float(value)])
        trees.append(tuple(np.array(c) for c in zip(*nodes, strict=True)))
    return trees


def score(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Sum of the trees' predictions; above 0 speaks for the article."""
    total, index = np.zeros(len(rows)), np.arange(len(rows))
    for feature, threshold, above, value in trees:
        at = np.zeros(len(rows), int)
        while (inner := feature[at] >= 0).any():
            goes_on = rows[index, np.maximum(feature[at], 0)] <= threshold[at]
            at = np.where(inner, np.where(goes_on, at + 1, above[at]), at)
        total += value[at]
    return total


def made_up_page(words: list[str], rng: random.Random) -> str:
    """A page in a random layout. The article's blocks carry the attribute ``mine``, which is no feature."""
    pick = rng.choice

    def text(low: int, high: int) -> str:
        return entities.escape(" ".join(pick(words) for _ in range(rng.randint(low, high))))

    def box(tags: str, names: str, inside: str) -> str:
        tag = pick(tags.split())
        name = pick(names.split()) if tag == "div" and rng.random() < 0.9 or rng.random() < 0.4 else ""
        return f'<{tag} {pick(["class", "id"])}="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{text(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def notes(n: int) -> str:
        return "".join(f'<div class="comment"><p>{text(3, 60)}</p></div>' for _ in range(n))

    frame = {
        "menu": lambda: box("nav div", "menu navbar top-nav navigation", links(rng.randint(3, 12))),
        "header": lambda: box("header div", "header masthead site-header", f"<h2>{text(1, 5)}</h2><p>{text(2, 12)}</p>"),
        "side": lambda: box("aside div", "sidebar side widget", f"<h3>{text(1, 4)}</h3>" + pick([links(5), f"<p>{text(5, 60)}</p>"])),
        "advert": lambda: box("div", "ad ads advert banner promo sponsored", pick([text(3, 30), f"<p>{text(3, 30)}</p>"])),
        "notice": lambda: box("div section", "cookie-notice consent notice alert popup", f"<p>{text(5, 40)}</p><button>{text(1, 2)}</button>"),
        "form": lambda: f"<form><p>{text(1, 10)}</p><label>{text(1, 3)}</label><input></form>",
        "related": lambda: box("div section", "related share social", f"<h3>{text(1, 3)}</h3>" + links(4)),
        "comments": lambda: box("section div", "comments responses replies", f"<h3>{text(1, 3)}</h3>" + notes(rng.randint(1, 8))),
        "footer": lambda: box("footer div", "footer bottom copyright", pick([text(3, 30), f"<p>{text(3, 30)}</p>" + links(3)])),
    }
    body = [f"<{pick(['h1', 'h2'])} mine>{text(2, 12)}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.choice([1, 1, 2, 4, 8, 16])):
        body.append(
            rng.choices(
                [f"<p mine>{text(1, 120)}", f"<p mine>{text(10, 80)} <a href='/'>{text(1, 6)}</a> {text(1, 30)}</p>", f"<h2 mine>{text(1, 8)}</h2>",
                 "<ul mine>" + "".join(f"<li mine>{text(1, 25)}</li>" for _ in range(3)) + "</ul>", f"<blockquote mine><p mine>{text(5, 50)}</p></blockquote>",
                 f"<table mine><tr mine><td mine>{text(1, 5)}</td><td mine>{text(1, 5)}</td></tr></table>", f"<div mine>{text(5, 80)}</div>"],
                [12, 4, 2, 1, 1, 1, 2],
            )[0]
        )
        if rng.random() < 0.08:
            body.append(frame[pick(["advert", "related", "form"])]())
    if rng.random() < 0.15:
        body.append(frame["comments"]())
    tag = pick(["article", "article", "main", "div", "div", "section"])
    name = pick(["content", "post", "entry", "story", "article-body", "main"]) if tag in ("div", "section") or rng.random() < 0.3 else ""
    article = f'<{tag} mine class="{name}">{"".join(body)}</{tag}>'
    if rng.random() < 0.3:
        article = f'<div mine class="{pick(["wrap", "container", "row", "page"])}">{article}{frame["side"]() if rng.random() < 0.5 else ""}</div>'
    above = [frame[k]() for k in ("header", "menu", "notice", "advert") if rng.random() < 0.5]
    below = [frame[k]() for k in ("related", "comments", "side", "advert", "form", "notice", "footer") if rng.random() < 0.45]
    return "<html><body>" + "".join(above) + article + "".join(below) + "</body></html>"


def training_blocks(words: list[str], pages: int, seed: int = 7) -> Iterator[tuple[float, np.ndarray]]:
    """(label, features) of every block of made-up pages."""
    rng = random.Random(seed)
    for _ in range(pages):
        source = made_up_page(words, rng)
        # The mark becomes a name for reading the labels and is taken away for the features.
        marked, page = Page(re.sub(r" mine(?: class=\"[^\"]*\")?", ' id="mine"', source)), Page(source)
        for tag, name, row in zip(page.tag, marked.names, page.features(), strict=True):
            yield float(name == "mine" or tag in ("html", "body")), row


def train(spark: SparkSession, words: list[str], pages: int = 400, trees: int = 24) -> list[Tree]:
    rows = [(label, Vectors.dense(row)) for label, row in training_blocks(words, pages)]
    data = spark.createDataFrame(rows, ["label", "features"]).coalesce(2).persist()
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=7).fit(data)
    data.unpersist()
    return read_trees(model.toDebugString)


def extract(sources: list[str | None], trees: list[Tree]) -> list[str]:
    """Each page's main text, its blocks joined by an empty line."""
    pages = [Page(source or "") for source in sources]
    rows = [page.features() for page in pages]
    scores = np.split(score(trees, np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if pages else []
    texts = []
    for page, scored in zip(pages, scores, strict=True):
        keep = decode(page.parent, scored * (1 + np.log1p(page.chars)))
        texts.append("\n\n".join(text for block, text in page.runs if keep[block]))
    return texts


def _page_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.column(0):
            words = {w for _, text in Page(source.as_py()).runs for w in text.split()}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(words), pa.string())], names=["word"])


def _extractor(trees: list[Tree]) -> Callable:
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                texts = pa.array(extract(part.column(2).to_pylist(), trees), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], names=["id", "url", "text"])

    return extracted


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", sample_pages: int = 200) -> DataFrame:
    """``id``, ``url`` and ``text`` of every page: the article without the page around it.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. The text is empty if there is
    none, and for NULL. The words of the made-up training pages come from at most
    ``sample_pages`` pages, chosen by a hash of their id.
    """
    columns = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"))
    chosen = columns.where("html is not null").select("id", F.xxhash64("id").alias("order")).orderBy("order").limit(sample_pages)
    said = columns.join(F.broadcast(chosen), "id").select("html").mapInArrow(_page_words, "word string").distinct()
    words = sorted(row.word for row in said.collect()) or ["word"]
    return columns.mapInArrow(_extractor(train(pages.sparkSession, words)), "id long, url string, text string")
