"""Main text of web pages, found as a minimum cut.

A page is cut into blocks of text. A linear classifier says how much each block looks like
content, from its tags, the names of its containers, links and length; these are the capacities
to the two terminals. Blocks that follow each other or have the same container are joined by
smoothness edges. The minimum cut is the labelling that breaks the fewest of both, so a short
paragraph between long ones stays and a long advert among links goes.

Null and empty pages have an empty text. Nothing is dropped for length.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "select", "button"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end an open one of the same kind, as their end tags may be left out.
SELF_CLOSING = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}
#: Elements that hold the article. Further ones inside them can be comments.
WHOLE = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "head", "fieldset"}
#: Words in class, id and role names that mark what isn't the article.
BOILERPLATE_NAMES = set(
    "ad ads adsense advert advertisement adverts advertising alert banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright discussion disqus donate footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notification overlay pager pagination popup privacy promo promotion rail related replies reply respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription tags toc toolbar tracking widget".split()
)
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story", "text", "prose"}
#: With these, a header's name tells that it holds the article's title.
TITLE_NAMES = {"article", "entry", "post", "story"}
#: What follows a form's start tag: its end, or parts of a page, which show that the form wraps the page and is no form to fill in.
IN_FORM = re.compile(r"</form|<(?:article|main|nav|footer|h1)\b", re.I)
#: Names that mark an article element as a reader's comment.
REPLY_NAMES = {"comment", "reply"}
NEVER = -50.0
#: What each container with a boilerplate name adds; text can outweigh it.
NAMED = -4.0
#: With these words, a name tells what stands beside the text or how it is laid out ("has-sidebar"), and adds less.
LAYOUT_NAMES = {"has", "with", "no", "without", "wrap", "layout", "page", "fixed"}
LAID_OUT = -1.0
FOLLOWS, SIBLINGS = 0.6, 0.8


class Block:
    """The text of a block, how much of it is linked, and where it stands."""

    def __init__(self, tag: str, container: int, prior: float):
        self.tag, self.container, self.prior = tag, container, prior
        self.parts: list[str] = []
        self.linked = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order."""
    found: list[Block] = []
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]  # tag, number of the element, prior for what it holds
    number = links = at = 0
    current: Block | None = None
    opened: Counter[str] = Counter()
    in_form: re.Match | None = None

    def close(depth: int) -> None:
        """Ends all open elements from this depth on."""
        nonlocal links
        while len(stack) > depth:
            tag = stack.pop()[0]
            links -= tag == "a"
            opened[tag] -= 1

    def add(raw: str) -> None:
        nonlocal current
        if current is None:
            if not raw.strip():
                return
            near = list(islice((x for x in reversed(stack) if x[0] in BLOCKS or not x[0]), 2))
            current = Block(near[0][0], near[-1][1], near[0][2])
            found.append(current)
        text = unescape(raw) if "&" in raw else raw
        current.parts.append(text)
        if links:
            current.linked += len(text.strip())

    while match := TAG.search(page, at):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
        elif tag in RAW:
            # Of these, only an svg can be closed by a slash in its own tag.
            if tag != "svg" or not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "br":
            if current:
                current.parts.append(" ")
        elif tag not in VOID:
            if stack[-1][0] == "head":
                # Its end tag may be left out; what it can hold was passed over above.
                close(len(stack) - 1)
            if tag in SELF_CLOSING:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag or stack[i][0] in BLOCKS), 0)
                if depth and stack[depth][0] == tag:
                    close(depth)
            number += 1
            role = tag
            if tag == "form":
                if in_form is None or in_form.start() < at:
                    in_form = IN_FORM.search(page, at)
                if in_form and in_form[0][1] != "/":
                    role = "div"
            stack.append((tag, number, prior_of(role, match[3], stack[-1][2], any(opened[x] for x in WHOLE))))
            opened[tag] += 1
            links += tag == "a"
        if tag in BLOCKS:
            current = None
    if at < len(page):
        add(page[at:])
    return [b for b in found if b.text()]


def prior_of(tag: str, attributes: str, outer: float, in_whole: bool) -> float:
    """What an element says about the text that it holds, given what its container says and whether an article or main element holds it."""
    if outer <= NEVER or tag in BOILERPLATE_TAGS:
        return NEVER
    if tag in WHOLE and outer >= 0:
        return max(outer, 3.0)
    if tag in ("html", "body"):
        return outer
    names = set()
    if attributes:
        names = {w for m in NAMES.finditer(attributes) for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", m[1] or m[2] or m[3] or "").lower())}
    if names & TITLE_NAMES:
        names.discard("header")
    if tag == "header" and outer <= 0 and not names & TITLE_NAMES:
        return NEVER
    if tag in WHOLE and not in_whole and not names & REPLY_NAMES:
        return 3.0
    if names & BOILERPLATE_NAMES:
        return max(min(outer, 0.0) + (LAID_OUT if names & LAYOUT_NAMES else NAMED), NEVER / 2)
    if names & CONTENT_NAMES:
        return max(outer, 2.0) if outer >= 0 else outer + 2.0
    return outer


def content_score(block: Block) -> float:
    """Log odds of content against boilerplate."""
    text = block.text()
    words = text.count(" ") + 1
    score = block.prior - 1.0 + min(words, 40) / 10 - 4.0 * min(block.linked / len(text), 1.0)
    score += 1.0 if text[-1] in ".!?…:;\"'”»)" else 0.0
    score += 1.0 if block.tag in ("h1", "p", "blockquote", "pre") else 0.0
    return score - 4.0 * ("©" in text or "all rights reserved" in text.lower())


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the source's side. A positive score is the capacity from the source, a negative one that to the sink.

    A node whose terminal outweighs all its edges is on that side in any minimum cut; its edges
    then count for its neighbours' terminals. Flow is pushed only through what this leaves open.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, w in edges:
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    excess, side = list(scores), [None] * len(scores)
    todo = deque(range(len(scores)))
    while todo:
        i = todo.popleft()
        if side[i] is None and abs(excess[i]) >= sum(near[i].values()):
            side[i] = excess[i] > 0
            for j, w in near[i].items():
                excess[j] += w if side[i] else -w
                del near[j][i]
                todo.append(j)
    free = [i for i, s in enumerate(side) if s is None]
    sinks = {i for i in free if excess[i] < 0}
    reached: dict[int, int] = {}
    while free:
        sources = [i for i in free if excess[i] > 0]
        reached, queue, end = {i: i for i in sources}, deque(sources), None
        while queue and end is None:
            i = queue.popleft()
            for j, w in near[i].items():
                if w > 1e-12 and j not in reached:
                    reached[j] = i
                    if j in sinks and excess[j] < 0:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            break
        path = [end]
        while reached[path[-1]] != path[-1]:
            path.append(reached[path[-1]])
        flow = min(excess[path[-1]], -excess[end], *(near[b][a] for a, b in zip(path, path[1:])))
        excess[path[-1]] -= flow
        excess[end] += flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] += flow
    return [i in reached if s is None else s for i, s in enumerate(side)]


def main_text(page: str | None) -> str:
    """The main text of a page: its content blocks, joined by empty lines."""
    found = blocks(page or "")
    last: dict[int, int] = {}
    edges = []
    for i, b in enumerate(found):
        if i:
            edges.append((i - 1, i, FOLLOWS))
        if b.container in last:
            edges.append((last[b.container], i, SIBLINGS))
        last[b.container] = i
    kept = minimum_cut([b.prior if b.prior <= NEVER else content_score(b) for b in found], edges)
    return "\n\n".join(b.text() for b, k in zip(found, kept) if k)


def main_text_column(html: Column) -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def extracted(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text)

    return extracted(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = read_table(spark, root, "pages")
    texts = pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
