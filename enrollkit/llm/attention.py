"""A small causal self-attention model, in numpy: it reads tokens and predicts the class of the next one.

A text's tokens are read in windows that overlap: each predicts SPAN tokens and sees the CONTEXT tokens
before them as well, so every token is predicted once, from at least that many earlier ones. Many
windows are computed together; a mask hides from each position what comes after it.
"""

from __future__ import annotations

import math

import numpy as np

CONTEXT, SPAN = 16, 32
WIDTH = CONTEXT + SPAN
SIZE, HIDDEN = 16, 32
#: Hides a window's later tokens from each position that predicts.
_MASK = (np.arange(WIDTH) <= np.arange(CONTEXT, WIDTH)[:, None]).astype(np.float32)
#: Larger logarithms are cut off or shifted, as their exponentials would leave the range of 32 bits.
_HIGHEST = np.float32(60)


def shapes(tokens: int, classes: int) -> dict[str, tuple[int, ...]]:
    return {"token": (tokens, SIZE), "place": (WIDTH, SIZE), "query": (SIZE, SIZE), "key": (SIZE, SIZE), "value": (SIZE, SIZE),
            "seen": (SIZE, HIDDEN), "own": (SIZE, HIDDEN), "bias": (HIDDEN,), "out": (HIDDEN, classes), "usual": (classes,)}


def fresh(tokens: int, frequencies: np.ndarray, seed: int = 1) -> np.ndarray:
    """Weights of an untrained model, which predicts the classes' frequencies whatever came before."""
    rng, parts = np.random.default_rng(seed), []
    for name, shape in shapes(tokens, len(frequencies)).items():
        scale = {"out": 0.0, "bias": 0.0, "token": 1.0, "place": 0.3}.get(name, SIZE ** -0.5)
        parts.append(np.log(frequencies) if name == "usual" else rng.normal(0, 1, shape) * scale)
    return np.concatenate([part.ravel() for part in parts]).astype(np.float32)


def _named(weights: np.ndarray, tokens: int, classes: int) -> dict[str, np.ndarray]:
    """Views of the flat weights by name."""
    found, at = {}, 0
    for name, shape in shapes(tokens, classes).items():
        size = math.prod(shape)
        found[name] = weights[at:at + size].reshape(shape)
        at += size
    return found


def windows(texts: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts laid end to end (``texts``, of so many tokens each): WIDTH + 1 tokens per window, how many
    of its last SPAN count, and the first window of each text. ``end`` stands before and behind every text."""
    predicted = lengths + 1
    spans = -(-predicted // SPAN)
    sizes = CONTEXT + spans * SPAN + 1
    begins = np.cumsum(sizes) - sizes
    laid = np.full(int(sizes.sum()), end, texts.dtype)
    starts = np.cumsum(lengths) - lengths
    laid[np.repeat(begins + CONTEXT + 1 - starts, lengths) + np.arange(len(texts))] = texts
    firsts = np.cumsum(spans) - spans
    number = np.arange(int(spans.sum())) - np.repeat(firsts, spans)
    begin = np.repeat(begins, spans) + number * SPAN
    return laid[begin[:, None] + np.arange(WIDTH + 1)], np.minimum(np.repeat(predicted, spans) - number * SPAN, SPAN), firsts


def _with_ones(table: np.ndarray, ones: float) -> np.ndarray:
    return np.column_stack([table, np.full(len(table), ones, np.float32)])


class Attention:
    """The model for given weights. What depends on one token and its place alone is looked up in tables.

    Values carry a column of ones, which sums up what a position heeds, and the hidden layer one
    that is always 1, which brings in the classes' usual scores.
    """

    def __init__(self, weights: np.ndarray, tokens: int, classes: int):
        w = _named(weights, tokens, classes)
        scale, later = np.float32(SIZE ** -0.5), w["place"][CONTEXT:]
        self.queries = w["token"] @ w["query"] * scale, later @ w["query"] * scale
        self.keys = w["token"] @ w["key"], w["place"] @ w["key"]
        self.values = _with_ones(w["token"] @ w["value"], 0), _with_ones(w["place"] @ w["value"], 1)
        self.owns = _with_ones(w["token"] @ w["own"], 0), _with_ones(later @ w["own"] + w["bias"], 1)
        self.seen, self.out = _with_ones(w["seen"], 0), np.vstack([w["out"], w["usual"]])
        longest = [sum(np.linalg.norm(table, axis=-1).max() for table in tables) for tables in (self.queries, self.keys)]
        self.steep = longest[0] * longest[1] > _HIGHEST

    def forward(self, read: np.ndarray) -> np.ndarray:
        """The scores of all classes for the last SPAN places of windows of WIDTH tokens."""
        read = read.astype(np.intp)
        late = read[:, CONTEXT:]
        query, key, value = (table.take(tokens, 0) + places for (table, places), tokens in (
            (self.queries, late), (self.keys, read), (self.values, read)))
        heed = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        if self.steep:
            np.minimum(heed, _HIGHEST, out=heed)
        np.exp(heed, out=heed)
        heed *= _MASK
        seen = heed @ value
        seen = seen[..., :SIZE] / seen[..., SIZE:]
        hidden = seen.reshape(-1, SIZE) @ self.seen
        hidden += (self.owns[0].take(late, 0) + self.owns[1]).reshape(-1, HIDDEN + 1)
        np.maximum(hidden, 0, out=hidden)
        return hidden @ self.out

    def log_probabilities(self, read: np.ndarray, wanted: np.ndarray, batch: int = 32) -> np.ndarray:
        """The natural log-probability of the class ``wanted`` after each of the last SPAN places of windows."""
        result = np.empty(wanted.shape, np.float32)
        ones = np.ones(self.out.shape[1], np.float32)
        for at in range(0, len(read), batch):
            scores = self.forward(read[at:at + batch])
            if (over := scores.max() - _HIGHEST) > 0:
                scores -= over
            right = scores[np.arange(len(scores)), wanted[at:at + batch].ravel()]
            np.exp(scores, out=scores)
            result[at:at + batch] = (right - np.log(np.maximum(scores @ ones, 1e-37))).reshape(-1, SPAN)
        return result


def gradient(weights: np.ndarray, tokens: int, classes: int, read: np.ndarray, wanted: np.ndarray,
             counted: np.ndarray) -> tuple[float, np.ndarray]:
    """The mean loss over the last SPAN places of windows, of which the first ``counted`` count, and its gradient.

    The weights change with every step, so the tables of ``Attention`` wouldn't pay: only the tokens read are worked out.
    """
    w, scale = _named(weights, tokens, classes), np.float32(SIZE ** -0.5)
    whole = w["token"].take(read, 0) + w["place"]
    part = np.ascontiguousarray(whole[:, CONTEXT:]).reshape(-1, SIZE)
    whole = whole.reshape(-1, SIZE)
    key, value = ((whole @ w[name]).reshape(-1, WIDTH, SIZE) for name in ("key", "value"))
    query = (part @ (w["query"] * scale)).reshape(-1, SPAN, SIZE)
    heed = query @ key.transpose(0, 2, 1)
    np.exp(np.minimum(heed, _HIGHEST, out=heed), out=heed)
    heed *= _MASK
    heed /= (heed @ np.ones(WIDTH, np.float32))[..., None]
    seen = heed @ value
    hidden = seen.reshape(-1, SIZE) @ w["seen"]
    hidden += part @ w["own"]
    hidden += w["bias"]
    np.maximum(hidden, 0, out=hidden)
    scores = hidden @ w["out"]
    scores += w["usual"]
    if (over := scores.max() - _HIGHEST) > 0:
        scores -= over
    np.exp(scores, out=scores)
    scores /= np.maximum(scores @ np.ones(classes, np.float32), 1e-37)[:, None]
    rows, wanted = np.arange(len(scores)), wanted.ravel()
    weight = (np.arange(SPAN) < counted[:, None]).ravel().astype(np.float32)
    weight /= weight.sum()
    loss = -float((np.log(np.maximum(scores[rows, wanted], 1e-30)) * weight).sum())
    scores[rows, wanted] -= 1
    scores *= weight[:, None]

    change, every = np.zeros_like(weights), np.ones(len(scores), np.float32)
    d = _named(change, tokens, classes)
    d["out"][:], d["usual"][:] = hidden.T @ scores, every @ scores
    d_hidden = scores @ w["out"].T
    d_hidden *= hidden > 0
    d["seen"][:], d["bias"][:] = seen.reshape(-1, SIZE).T @ d_hidden, every @ d_hidden
    d_seen = (d_hidden @ w["seen"].T).reshape(seen.shape)
    d_value = (heed.transpose(0, 2, 1) @ d_seen).reshape(-1, SIZE)
    d_heed = d_seen @ value.transpose(0, 2, 1)
    d_heed -= np.einsum("wps,wps->wp", d_seen, seen)[..., None]
    d_heed *= heed
    d_query = (d_heed @ key).reshape(-1, SIZE) * scale
    d_key = (d_heed.transpose(0, 2, 1) @ query).reshape(-1, SIZE)

    for name, inputs, outputs in (("key", whole, d_key), ("value", whole, d_value), ("query", part, d_query),
                                  ("own", part, d_hidden)):
        d[name][:] = inputs.T @ outputs
    d_whole = (d_key @ w["key"].T + d_value @ w["value"].T).reshape(-1, WIDTH, SIZE)
    d_whole[:, CONTEXT:] += (d_query @ w["query"].T + d_hidden @ w["own"].T).reshape(-1, SPAN, SIZE)
    d["place"][:] = d_whole.sum(0)
    order = np.argsort(read, axis=None, kind="stable")
    token = read.ravel()[order]
    starts = np.flatnonzero(np.diff(token, prepend=-1))
    d["token"][token[starts]] = np.add.reduceat(d_whole.reshape(-1, SIZE)[order], starts)
    return loss, change


class Adam:
    """Steps down a gradient, each weight at its own pace."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.steps = weights.copy(), rate, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def step(self, change: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (change - self.mean)
        self.square += 0.01 * (change * change - self.square)
        root = np.sqrt(self.square / (1 - 0.99 ** self.steps))
        root += 1e-8
        self.weights -= self.mean / root * (self.rate / (1 - 0.9 ** self.steps))
