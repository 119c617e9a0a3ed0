"""Main text of web pages by a linear-chain conditional random field.

A page is cut into the leaf blocks of its document tree.  Each block is
described by the elements it lies in and by its text; the field scores how
well "main text" or "furniture" fits each block and each pair of neighbours,
and the best labelling of the whole page is found with Viterbi's algorithm.

Labelled pages are HTML whose elements may carry data-main="1" or "0"; the
nearest one around a block is its label.  ``label_articles`` makes such pages
from ones that mark their article, in many layouts.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from parcelkit.llm.words import map_texts

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|object)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^<>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that stay within a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter q
    ruby rt rp s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a start tag of the same group closes.
CLOSED_BY_NEXT = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
#: What kind of place an element is, by its name and by words in its class, id or role.
PLACES = {
    "main": {"article", "main"},
    "menu": {"nav", "menu"},
    "head": {"header"},
    "foot": {"footer"},
    "side": {"aside"},
    "form": {"form", "button", "fieldset", "dialog"},
    "unseen": {"head", "title"},
}
NAMED_PLACES = {
    "main": r"article|content|entry|main|post|story|prose|text",
    "furniture": r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|login|masthead|"
                 r"menu|modal|nav\w*|newsletter|notices?|pager|pagination|popup|promo\w*|recommend\w*|related|replies|"
                 r"reply|respond|search|share|sharing|side\w*|signup|skip|social|sponsor\w*|subscribe|tags|toolbar|widget",
}
NAMED = {place: re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])", re.I) for place, words in NAMED_PLACES.items()}
HEADINGS = {f"h{n}" for n in range(1, 7)}


@dataclass
class Block:
    text: str
    features: list[str]
    label: int | None


@dataclass
class _Element:
    name: str
    places: frozenset = frozenset()
    label: int | None = None


@dataclass
class _Reader:
    """Collects the text of the current block."""

    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def close(self, stack: list[_Element]) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            places = frozenset().union(*(element.places for element in stack))
            label = next((element.label for element in reversed(stack) if element.label is not None), None)
            self.blocks.append(Block(text, _features(text, places, stack, self.linked), label))
        self.parts, self.linked = [], 0


def _features(text: str, places: frozenset, stack: list[_Element], linked: int) -> list[str]:
    name = stack[-1].name if stack else ""
    furniture = places & {"menu", "head", "foot", "side", "form", "unseen", "furniture"}
    words = text.count(" ") + 1
    return [
        "always", *(f"in {place}" for place in sorted(places)),
        "in no main" if "main" not in places else "in main and furniture" if furniture else "in main only",
        "in furniture" if furniture else "in no furniture",
        "heading" if name in HEADINGS else "item" if name in {"li", "td", "dd"} else "paragraph" if name == "p" else "other",
        "1 to 3 words" if words < 4 else "4 to 15 words" if words < 16 else "16 words or more",
        "mostly links" if 2 * linked > len(text) else "few links",
        "ends a sentence" if text[-1] in ".!?…。" else "ends otherwise",
        *(["copyright"] if "©" in text else []),
    ]


def _places(name: str, attributes: str) -> tuple[frozenset, int | None]:
    found, label = {place for place, names in PLACES.items() if name in names}, None
    if attributes:
        for key, *values in ATTRIBUTE.findall(attributes):
            value = "".join(values)
            if key.lower() == "data-main":
                label = int(value == "1")
            else:
                found |= {place for place, words in NAMED.items() if words.search(value)}
    if "furniture" in found:
        found.discard("main")
    return frozenset(found), label


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without scripts, styles and comments.

    Character references are decoded and white space becomes one space.
    """
    reader, stack, links, at = _Reader(), [], 0, 0
    for match in MARKUP.finditer(page):
        if match.start() > at:
            reader.parts.append(page[at:match.start()])
            reader.linked += bool(links) * (match.start() - at)
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            links = max(0, links + (-1 if match[2] else 1)) if name == "a" else links
            if name == "br":
                reader.parts.append(" ")
            continue
        reader.close(stack)
        links = 0
        if match[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].name == name:
                    del stack[depth:]
                    break
            continue
        group = next((x for x in CLOSED_BY_NEXT if name in x), {"p"})
        if stack and (stack[-1].name in group or stack[-1].name == "p"):
            stack.pop()
        if name not in VOID and not match[4].endswith("/"):
            stack.append(_Element(name, *_places(name, match[4])))
    reader.parts.append(page[at:])
    reader.close(stack)
    return reader.blocks


def example_pages(count: int = 12, seed: int = 1) -> list[str]:
    """Made-up pages with an article, so that there is always something to learn from."""
    rng = random.Random(seed)
    words = "harbour rain window letter north market slow paper green stone early bridge answer field river night".split()

    def text(most: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(most // 3 + 1, most))).capitalize()

    def links(tag: str) -> str:
        return f"<{tag}><ul>" + "".join(f'<li><a href="/{n}">{text(3)}</a></li>' for n in range(rng.randint(2, 7))) + f"</ul></{tag}>"

    def article() -> str:
        parts = [f"<p>{text(60)}.</p>" for _ in range(rng.randint(2, 8))]
        parts.insert(1, rng.choice([f"<h2>{text(5)}</h2>", f"<ul><li>{text(12)}</li><li>{text(12)}.</li></ul>", f"<blockquote>{text(20)}.</blockquote>"]))
        return f"<article><h1>{text(8)}</h1>{''.join(parts)}</article>"

    return [f"<html><head><title>{text(6)}</title></head><body><header><p>{text(4)}</p></header>{links('nav')}{article()}"
            f"<aside><h3>{text(3)}</h3><p>{text(25)}.</p></aside>{links('footer')}</body></html>" for _ in range(count)]


def label_articles(pages: list[str], seed: int = 3) -> list[str]:
    """Labelled pages from pages with an <article>, each as it is and in another layout.

    In the other layout, elements get other names and classes, and the article
    holds or follows comments, notices and forms made of the page's own words.
    """
    rng = random.Random(seed)
    mains = ['<article data-main="1">', '<main data-main="1">', '<div class="post-content" data-main="1">',
             '<div id="main" data-main="1">', '<section class="entry" data-main="1">', '<div data-main="1">']
    extras = ['section class="comments"', 'div id="comments"', 'aside', 'form', 'div class="cookie-notice"', 'header',
              'div class="share"', 'div class="related"', 'div class="newsletter"', 'div class="ad"', 'nav', 'footer']
    out = []
    for page in pages:
        start, end = page.find("<article"), page.rfind("</article>")
        if start < 0 or end < start:
            continue
        inside = page[page.find(">", start) + 1:end]
        before = page[:start].replace("<body", '<body data-main="0"', 1)
        if 'data-main="0"' not in before:
            before = '<div data-main="0">' + before
        out.append(before + mains[0] + inside + "</article>" + page[end + len("</article>"):])
        words = re.sub(r"<[^>]*>", " ", inside).split() or ["x"]

        def extra() -> str:
            kind, first = rng.choice(extras), rng.randrange(len(words))
            text = " ".join(words[first:first + rng.choice([2, 6, 20, 60])])
            return f'<{kind} data-main="0"><p>{text}</p></{kind.split()[0]}>'

        main = rng.choice(mains)
        name = main[1:].split()[0]
        for old in ("nav", "footer"):
            if rng.random() < 0.5:
                before = before.replace(f"<{old}>", f'<div class="{old}">').replace(f"</{old}>", "</div>")
        out.append(before + extra() + main + extra() * rng.randrange(2) + inside + extra() * rng.randrange(2)
                   + f"</{name}>" + extra() + page[end + len("</article>"):])
    return out


@dataclass
class BlockField:
    """A fitted field: weights of each feature for both labels, and of each pair of labels."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def fits(self, blocks: list[Block]) -> np.ndarray:
        known = self.features
        return np.array([self.weights[[known[x] for x in block.features if x in known]].sum(axis=0) for block in blocks])

    def decode(self, blocks: list[Block]) -> list[int]:
        """The best labels of a page's blocks (Viterbi)."""
        if not blocks:
            return []
        fits, back = self.fits(blocks).tolist(), []
        a, b = fits[0]
        (aa, ab), (ba, bb) = self.steps.tolist()
        for fit_a, fit_b in fits[1:]:
            back.append((int(b + ba > a + aa), int(b + bb > a + ab)))
            a, b = max(a + aa, b + ba) + fit_a, max(a + ab, b + bb) + fit_b
        labels = [int(b > a)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        blocks = leaf_blocks(page or "")
        return "\n".join(block.text for block, label in zip(blocks, self.decode(blocks)) if label)


def fit_field(pages: list[str], rounds: int = 60, rate: float = 0.5, decay: float = 1e-3) -> BlockField:
    """Fit on labelled pages by gradient ascent of the labels' likelihood (forward-backward sums)."""
    read = [[block for block in leaf_blocks(page) if block.label is not None] for page in pages]
    read = [blocks for blocks in read if blocks]
    features = {name: i for i, name in enumerate(sorted({x for blocks in read for b in blocks for x in b.features}))}
    model = BlockField(features, np.zeros((len(features), 2)), np.zeros((2, 2)))
    inputs = []
    for blocks in read:
        used = np.zeros((len(blocks), len(features)))
        for row, block in enumerate(blocks):
            used[row, [features[x] for x in block.features]] = 1
        inputs.append((used, np.eye(2)[[block.label for block in blocks]]))
    total = sum(len(blocks) for blocks in read)
    past_weights, past_steps = np.full_like(model.weights, 1e-8), np.full_like(model.steps, 1e-8)
    for _ in range(rounds if total else 0):
        slope, step_slope = -decay * model.weights, -decay * model.steps
        for used, truth in inputs:
            fits, steps = np.exp(used @ model.weights), np.exp(model.steps)
            fits /= fits.sum(axis=1, keepdims=True)
            ahead, behind = np.empty_like(fits), np.ones_like(fits)
            ahead[0] = fits[0]
            for i in range(1, len(fits)):
                ahead[i] = ahead[i - 1] @ steps * fits[i]
                ahead[i] /= ahead[i].sum()
                behind[-i - 1] = steps @ (behind[-i] * fits[-i])
                behind[-i - 1] /= behind[-i - 1].sum()
            chances = ahead * behind
            chances /= chances.sum(axis=1, keepdims=True)
            slope += used.T @ (truth - chances) / total
            pairs = ahead[:-1, :, None] * steps * (fits[1:] * behind[1:])[:, None, :]
            pairs /= np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)
            step_slope += (truth[:-1].T @ truth[1:] - pairs.sum(axis=0)) / total
        past_weights += slope**2
        past_steps += step_slope**2
        model.weights += rate * slope / np.sqrt(past_weights)
        model.steps += rate * step_slope / np.sqrt(past_steps)
    return model


def sample_pages(pages: DataFrame, html_col: str, most: int, max_chars: int) -> list[str]:
    """Up to ``most`` pages that mark their article, the same ones in every run."""
    marked = pages.select(F.col(html_col).alias("page")).where(
        F.contains("page", F.lit("<article")) & (F.length("page") <= max_chars))
    return [row["page"] for row in marked.orderBy(F.xxhash64("page"), "page").limit(most).collect()]


def extract_main_text(
    pages: DataFrame, labelled: list[str], keep: Sequence[str] = ("page_id", "url"), html_col: str = "html"
) -> DataFrame:
    """The kept columns and text, the main text of every whole page: its blocks in order, one a line.

    labelled are pages with data-main marks to learn from.  A null or empty
    page, and one without main text, gives an empty text; repeated rows get equal ones.
    """
    model = fit_field(labelled)
    return map_texts(pages, html_col, keep, [StructField("text", StringType())],
                     lambda texts: [pa.array([model.main_text(page) for page in texts], pa.string())])
