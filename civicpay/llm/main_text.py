"""The main text of web pages, by a graphical model over the tree of their elements.

Every element and every run of text is a node that is either content or not.  What a node looks
like (its tag, the words of its class and id, whether it holds a title or paragraphs itself, how long
its text is and how much of it is links) speaks for one or the other, and a child tends to be what its parent is.  Sum-product message
passing, once up and once down the tree, gives each node's probability given the whole page.
Both kinds of potentials are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from civicpay.llm.common import adding

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style|noscript|template|textarea|select|button|title|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<[a-z/!?][^>]*+>?""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that start a new block of text; all others are part of the line they stand in.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split())
# Blocks that end when the next one of the same group starts.
SIBLINGS = {**dict.fromkeys(["li"], {"li"}), **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
            **dict.fromkeys(["td", "th"], {"td", "th"}), "tr": {"tr", "td", "th"}}

# Labelled pages are put together from these parts: tag and names of elements that hold the main
# text or stand beside it on real pages, and what is inside them.
CONTENT = """article|main|article post|div post-content|div article-body|div entry-content|div story text|section content
    |div content main|main content|div body-text article|section article story|div page-content|div markdown body"""
BESIDE = """nav|header|footer|aside|form|nav menu|ul menu nav|div ad|div ads advert advertisement|div sponsored promo banner
    |div sidebar|aside sidebar related|div cookie notice|div cookie-banner consent|div notice alert|div popup modal newsletter
    |section comments|div comments comment-list|div comment reply|ol comment-list comments|div footer copyright|div header top
    |div breadcrumb|div share social|div related recommended more|div login subscribe signup|form search|div disqus discussion"""


class Page:
    """The nodes of a page in order: parents, features, and the text of those that are text."""

    def __init__(self, html: str):
        self.parents, self.features, self.texts = [-1], [("tag=page",)], [None]
        open_tags, run, links, anchored = [("page", 0)], [], 0, False

        def end_run() -> None:
            nonlocal run, links, anchored
            text = " ".join(unescape("".join(run)).split()) if run else ""
            if text:
                self._add(open_tags[-1][1], ("tag=text", f"long={len(text) >= 128}",
                                             f"links={min(2 * links // len(text), 2)}"), text)
            run, links, anchored = [], 0, False

        at = 0
        for match in TAG.finditer(html):
            if match.start() > at:
                run.append(html[at:match.start()])
                links += anchored * (match.start() - at)
            at = match.end()
            tag = (match[3] or "").lower()
            if tag == "br":
                run.append(" ")
            elif tag == "hr":
                end_run()
            elif tag == "a":
                anchored = not match[2]
            elif tag in BLOCKS:
                end_run()
                if match[2]:
                    depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
                    if depth:
                        del open_tags[depth:]
                    continue
                if open_tags[-1][0] == "p" or open_tags[-1][0] in SIBLINGS.get(tag, ()):
                    open_tags.pop()
                    if tag == "tr" and open_tags[-1][0] == "tr":
                        open_tags.pop()
                names = {w.lower() for found in NAMES.findall(match[4]) for w in WORDS.findall("".join(found))}
                open_tags.append((tag, self._add(open_tags[-1][1], (f"tag={tag}", *sorted(names)), None)))
        run.append(html[at:])
        end_run()

    def _add(self, parent: int, features: tuple[str, ...], text: str | None) -> int:
        holds = f"{self.features[parent][0]} holds {features[0]}"
        if features[0] in ("tag=h1", "tag=p") and holds not in self.features[parent]:
            self.features[parent] += (holds,)
        self.parents.append(parent)
        self.features.append(features)
        self.texts.append(text)
        return len(self.parents) - 1


def labelled_pages() -> Iterator[str]:
    """Pages in which blocks of main text start with the mark ``+`` and no others do.

    Each has one content element, with something beside the text in it or not, among a few others.
    """
    def elements(names: str) -> list[tuple[str, str]]:
        return [(f'<{tag} class="{" ".join(rest)}">', f"</{tag}>") for tag, *rest in map(str.split, names.split("|"))]

    line = "Words of a sentence that somebody wrote for others to read. "
    beside = ['<ul><li><a href="/a">Home</a></li><li><a href="/b">News of today</a></li></ul>', "<p>Short words here.</p>",
              f"<div>{line}</div>", f"<h3>More</h3><p>{9 * line}</p><p>{4 * line}</p>", "Plain words",
              f"<h1>A name</h1><p>{2 * line}</p><p>{20 * line}</p>", "<p>Yes.</p><p>No.</p>"]
    forms = ["<p>+{}</p>"] * 5 + ["<h2>+{}</h2>", "<ul><li>+{}</li></ul>", "<blockquote>+{}</blockquote>", "<div>+{}</div>"]
    others = elements(BESIDE)
    for i, (first, last) in enumerate(elements(CONTENT)):
        for j in range(len(others)):
            around = [beside[(i + j + n) % len(beside)].join(others[(j + n * 5) % len(others)]) for n in range(7)]
            # Every length occurs on both sides, so that it says little by itself.
            sizes = [(i * 5 + j + n * 3) % 16 for n in range(1 + (i + j) % 8)]
            blocks = [forms[(i + j * 2 + n) % len(forms)].format(line * (k - 3) if k > 3 else line[:k * 7 + 1])
                      for n, k in enumerate(sizes)]
            for n in range(j % 4):
                blocks.insert((j + 2 * n) % (len(blocks) + 1), around.pop())
            # Some articles stand in the body itself.
            start, end = ("", "") if (i + j) % 6 == 0 else (first, last)
            parts = [*around[:2], f"{start}<h1>+A title</h1>{''.join(blocks)}{end}", *around[2:4]]
            if start:
                parts[j % 5] = f'<div class="wrapper">{parts[j % 5]}</div>'
            yield f"<html><body>{''.join(parts)}</body></html>"


class ContentModel:
    """Log-odds of each feature for content, and how often a child is content given its parent."""

    def __init__(self, pages: Iterator[str]):
        seen, states, steps = (Counter(), Counter()), Counter(), Counter()
        for html in pages:
            page = Page(html)
            main = [text is not None and text.startswith("+") for text in page.texts]
            total = sum(main)
            for i in range(len(main) - 1, 0, -1):  # blocks of main text in each element
                main[page.parents[i]] += main[i]
            # Content is the smallest element around all main text, and what holds some within it.
            around = max(i for i, n in enumerate(main) if n == total)
            content = [i >= around and n > 0 for i, n in enumerate(main)]
            for i in range(1, len(content)):
                seen[content[i]].update(page.features[i])
                states[content[i]] += 1
                steps[content[page.parents[i]], content[i]] += 1
        self.weights = {f: math.log((seen[1][f] + 0.5) / (states[1] + 1)) - math.log((seen[0][f] + 0.5) / (states[0] + 1))
                        for f in seen[0] | seen[1]}
        # step[a][b]: the probability of a child in state b under a parent in state a.
        self.step = [[(steps[a, b] + 1) / (steps[a, False] + steps[a, True] + 2) for b in (0, 1)] for a in (0, 1)]

    def marginals(self, page: Page) -> list[float]:
        """Each node's log-odds of being content given the whole page: messages up, then down."""
        (stay, enter), (leave, keep) = self.step
        weight = self.weights.get
        belief = [sum(weight(f, 0.0) for f in features) for features in page.features]
        message = [0.0] * len(belief)
        for i in range(len(belief) - 1, 0, -1):  # children come after their parents
            odds = math.exp(max(-50.0, min(50.0, belief[i])))
            message[i] = math.log((leave + keep * odds) / (stay + enter * odds))
            belief[page.parents[i]] += message[i]
        for i in range(1, len(belief)):
            odds = math.exp(max(-50.0, min(50.0, belief[page.parents[i]] - message[i])))
            belief[i] += math.log((enter + keep * odds) / (stay + leave * odds))
        return belief

    def extract(self, html: str) -> str:
        """The text nodes that are more likely content than not, one line each."""
        page = Page(html)
        return "\n".join(text for text, odds in zip(page.texts, self.marginals(page)) if text is not None and odds > 0)


@lru_cache(maxsize=1)
def content_model() -> ContentModel:
    """The model trained on the labelled pages, once in each Python process."""
    return ContentModel(labelled_pages())


def main_text(html: str = "html") -> Column:
    """The main text of a page's markup; empty where there is none or the markup is missing."""
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(content_model().extract)

    return extracted(F.coalesce(F.col(html), F.lit("")))


@adding("text", "n_chars", needs=("html",))
def extract_pages(pages: DataFrame) -> DataFrame:
    """Add text and n_chars, its length in code points, to ``pages`` (html and any others).

    Blocks of text are joined by line ends; white space within a block becomes one blank.  Every
    row stays, and an empty table stays empty.
    """
    return pages.withColumn("text", main_text()).withColumn("n_chars", F.length("text").cast("long"))
