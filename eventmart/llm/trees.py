"""Small decision trees over numeric features, alone or boosted, and made-up examples to fit them.

They are fitted on the driver on a few thousand examples, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import random
import re

import numpy as np

#: A leaf is a number; a split is (feature, largest value that goes left, left, right).
Tree = float | tuple


def grow(x: np.ndarray, target: np.ndarray, curvature: np.ndarray, depth: int, least: int) -> Tree:
    """The tree whose leaves, sum(target) / sum(curvature), explain the most of ``target``.

    Every leaf has ``least`` examples or more.  Of equal splits, the first feature wins.
    """
    leaf = float(target.sum() / max(curvature.sum(), 1e-9))
    best: tuple = (1e-9,)
    if depth and len(x) >= 2 * least:
        for feature in range(x.shape[1]):
            order = np.argsort(x[:, feature], kind="stable")
            value, t, c = x[order, feature], target[order].cumsum(), curvature[order].cumsum()
            cut = np.flatnonzero(value[1:] > value[:-1])
            cut = cut[(cut + 1 >= least) & (len(x) - cut - 1 >= least)]
            if len(cut):
                gain = (t[cut] ** 2 / np.maximum(c[cut], 1e-9) + (t[-1] - t[cut]) ** 2 / np.maximum(c[-1] - c[cut], 1e-9)
                        - t[-1] ** 2 / max(c[-1], 1e-9))
                at = int(gain.argmax())
                if gain[at] > best[0] + 1e-9:
                    best = gain[at], feature, float(value[cut[at]] + value[cut[at] + 1]) / 2
    if len(best) == 1:
        return leaf
    left = x[:, best[1]] <= best[2]
    return best[1], best[2], *(grow(x[side], target[side], curvature[side], depth - 1, least) for side in (left, ~left))


def value(tree: Tree, row: list[float]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3, least: int = 10) -> list[Tree]:
    """Trees whose values add up to the log-odds of ``y``, each fitted to what the former ones miss."""
    odds, trees = np.zeros(len(y)), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-odds))
        trees.append(grow(x, y - chance, chance * (1 - chance), depth, least))
        odds += rate * np.array([value(trees[-1], row) for row in x.tolist()])
    return trees


def probability(trees: list[Tree], row: list[float], rate: float = 0.3) -> float:
    odds = rate * sum(value(tree, row) for tree in trees)
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


LETTERS = {"d": "0123456789", "h": "0123456789abcdef", "a": "abcdefghijklmnopqrstuvwxyz",
           "x": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"}


def fill(template: str, rng: random.Random) -> str:
    """A made-up text: ``{d4}`` gives four digits, h hex digits, a letters, x letters or digits, w words."""
    def made(match: re.Match) -> str:
        kind, count = match[1], int(match[2])
        if kind == "w":
            return " ".join("".join(rng.choices(LETTERS["a"], k=rng.randint(1, 10))) for _ in range(count))
        return "".join(rng.choices(LETTERS[kind], k=count))
    return re.sub(r"\{([dhaxw])(\d+)\}", made, template)
