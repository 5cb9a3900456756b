"""Main text of web pages by a graphical model over the page tree.

Each block-level element is a node that belongs to the article or not. A node's own evidence
comes from its tag, the words of its class, id and role, and its share of link text; a
parent-child potential says how likely an element follows its parent. Messages passed once from the
leaves to the root and once back (sum-product) give the exact probability of every node given
the whole page. Both parts are trained from labelled pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.dom import Node, Page, read_page
from quillstat.llm.labelled_pages import PAGES

_TRAINING_STEPS = 400
_PENALTY = 0.004


def _evidence(node: Node) -> list[str]:
    share = node.link_chars / node.chars if node.chars else -1.0
    return [f"tag {node.tag}", f"links {'none' if share < 0 else 'few' if share < 0.3 else 'many'}", *{f"word {w}" for w in node.words if w[0] != "@"}]


@dataclass
class PageModel:
    """`weights` of the evidence (log-odds) and `follow`, log P(child | parent) as [parent, child]."""

    weights: dict[str, float]
    follow: np.ndarray

    def probabilities(self, page: Page) -> np.ndarray:
        """Probability that each node belongs to the article."""
        n = len(page.nodes)
        own = np.zeros((n, 2))
        own[:, 1] = [sum(self.weights.get(e, 0.0) for e in _evidence(x)) for x in page.nodes]
        parent = [x.parent for x in page.nodes]
        below, up = own.tolist(), [(0.0, 0.0)] * n
        (f00, f01), (f10, f11) = self.follow.tolist()
        for i in range(n - 1, 0, -1):  # children come after their parents
            a, b = below[i]
            up[i] = (_log_sum(f00 + a, f01 + b), _log_sum(f10 + a, f11 + b))
            above = below[parent[i]]
            above[0] += up[i][0]
            above[1] += up[i][1]
        below[0][1] = -1e9  # the page as a whole isn't part of its article
        down = [(0.0, 0.0)] * n
        for i in range(1, n):
            p, (u0, u1) = parent[i], up[i]
            a, b = below[p][0] + down[p][0] - u0, below[p][1] + down[p][1] - u1
            down[i] = (_log_sum(a + f00, b + f10), _log_sum(a + f01, b + f11))
        odds = np.array([b[1] + d[1] - b[0] - d[0] for b, d in zip(below, down)])
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))

    def text(self, html: str) -> str:
        page = read_page(html)
        if not page.blocks:
            return ""
        p = self.probabilities(page)
        return "\n".join([text for node, text in page.blocks if p[node] > 0.5])


def _log_sum(a: float, b: float) -> float:
    top, low = (a, b) if a > b else (b, a)
    return top + float(np.log1p(np.exp(low - top))) if top - low < 30 else top


def train(pages: Sequence[str]) -> PageModel:
    """Fit the model to pages labelled with the attributes `main` and `rest`."""
    evidence, labels, pairs = [], [], np.ones((2, 2)) * 0.5
    for html in pages:
        page, own = read_page(html, ("main", "rest")), []
        for node in page.nodes:
            inherited = own[node.parent] if own else False
            own.append("@main" in node.words or inherited and "@rest" not in node.words)
            if node.parent >= 0:
                pairs[int(inherited), int(own[-1])] += 1
        evidence += [_evidence(x) for x in page.nodes]
        labels += own
    names = sorted({e for row in evidence for e in row})
    slot = {e: i for i, e in enumerate(names)}
    x = np.zeros((len(evidence), len(names)))
    for i, row in enumerate(evidence):
        x[i, [slot[e] for e in row]] = 1
    y = np.array(labels, dtype=float)
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))  # the classes count alike
    w = np.zeros(len(names))
    for _ in range(_TRAINING_STEPS):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + _PENALTY * len(y) * np.eye(len(w)) / 10
        step = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - _PENALTY * len(y) * w / 10)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return PageModel(dict(zip(names, w.tolist())), np.log(pairs / pairs.sum(axis=1, keepdims=True)))


def extract_main_text(pages: DataFrame, html_col: str = "html", labelled: Sequence[str] = PAGES) -> DataFrame:
    """Add `main_text`, the article of each page, to every row.

    Character references are decoded, white space within a block becomes one space, and blocks are joined
    by \\n in page order. Null, empty and text-free pages give an empty string. Broken markup is read
    as far as it goes. A column named main_text is replaced.
    """
    model = train(labelled)

    @F.pandas_udf("string")
    def article(html):
        return html.map(lambda x: model.text(x) if x else "")

    return pages.withColumn("main_text", article(F.coalesce(F.col(html_col), F.lit(""))))
