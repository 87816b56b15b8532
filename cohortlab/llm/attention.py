"""A small causal self-attention language model over token numbers, in numpy.

A position is represented by the embeddings of its token and the one before, and by attention
over the tokens before it in its window. The next token is predicted in two steps, its group
of about the square root of the vocabulary and the token within the group, so a prediction
costs the square root of the vocabulary too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Embedding size; tokens scored in a window; tokens before them that give context only.
SIZE, SCORED, CONTEXT = 16, 32, 16
_WINDOW = SCORED + CONTEXT
_MASK = np.where(np.arange(_WINDOW)[None, :] <= np.arange(CONTEXT, _WINDOW)[:, None], 0, -1e9).astype(np.float32)


def new_model(counts: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """A model of tokens 0..n-1, sorted by falling ``counts``, that starts from their frequencies."""
    rng, n = np.random.default_rng(seed), len(counts)
    width = int(np.ceil(np.sqrt(n)))
    groups = -(-n // width)
    member = np.full(groups * width, -1e9)
    member[:n] = np.log(counts + 0.5)
    member = member.reshape(groups, width)
    total = np.logaddexp.reduce(member, axis=1)

    def normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape)

    model = {"token": normal(n + 1, SIZE) * 0.5, "before": normal(n + 1, SIZE) * 0.5, "place": np.zeros((SCORED, _WINDOW)),
             "query": normal(SIZE, SIZE), "key": normal(SIZE, SIZE), "value": normal(SIZE, SIZE) * 0.3,
             "group": normal(SIZE, groups) * 0.3, "group_bias": total - np.logaddexp.reduce(total),
             "member": normal(groups, SIZE, width) * 0.3, "member_bias": member - total[:, None]}
    return {k: v.astype(np.float32) for k, v in model.items()}


def windows(tokens: np.ndarray, lengths: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of the tokens of texts, each token a target once.

    Returns inputs (with one more token in front) and targets; -1 marks what lies beyond a text.
    ``start`` is the input that stands before a text.
    """
    per_text = -(-lengths // SCORED)
    text = np.repeat(np.arange(len(lengths)), per_text)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    at = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * SCORED
    inside = at[:, None] + np.arange(-CONTEXT - 2, SCORED)
    padded = np.append(tokens, tokens.dtype.type(0))
    values = padded[np.clip(begins[text][:, None] + inside, 0, len(tokens))]
    inputs = np.where(inside[:, :-1] >= 0, values[:, :-1], start)
    targets = np.where(inside[:, -SCORED:] < lengths[text][:, None], values[:, -SCORED:], -1)
    return inputs, targets


def _with(x: np.ndarray, last: np.ndarray | float) -> np.ndarray:
    """``x`` with one more component, so that a product adds or sums without another pass."""
    out = np.empty((*x.shape[:-1], x.shape[-1] + 1), dtype=x.dtype)
    out[..., :-1], out[..., -1] = x, last
    return out


class _States(NamedTuple):
    """What the model knows before each target, and the steps to it that the gradients need."""

    hidden: np.ndarray
    mixed: np.ndarray
    x: np.ndarray
    asks: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    total: np.ndarray


def _states(m: dict[str, np.ndarray], inputs: np.ndarray) -> _States:
    x = m["token"].take(inputs[:, 1:], axis=0)
    x += m["before"].take(inputs[:, :-1], axis=0)
    seen = x[:, CONTEXT:]
    asks, keys, values = seen @ (m["query"] * np.float32(SIZE ** -0.5)), x @ m["key"], _with(x @ m["value"], 1)
    # Scores are taken relative to a position's own, which keeps their sums from vanishing.
    own = np.einsum("bij,bij->bi", asks, keys[:, CONTEXT:])
    weights = _with(asks, -own) @ _with(keys, 1).transpose(0, 2, 1)
    weights += m["place"] + _MASK
    found = np.exp(weights, out=weights) @ values
    mixed = found[..., :-1] / found[..., -1:]
    return _States(seen + mixed, mixed, x, asks, keys, values, weights, found[..., -1:])


class _Choices:
    """The targets in order, which puts each group's together, with the states before them."""

    def __init__(self, m: dict[str, np.ndarray], hidden: np.ndarray, targets: np.ndarray):
        real = np.flatnonzero(targets >= 0)
        wanted = targets.ravel()[real].astype(np.min_scalar_type(m["member_bias"].size))  # 16 bits sort fast
        order = np.argsort(wanted, kind="stable")
        self.at, self.wanted = real[order], wanted[order].astype(np.int64)
        self.states = _with(hidden.reshape(-1, SIZE).take(self.at, axis=0), 1)
        self.groups = np.vstack([m["group"], m["group_bias"]])
        self.members = np.concatenate([m["member"], m["member_bias"][:, None]], axis=1)
        both = self.groups.T[:, None] + self.members.transpose(0, 2, 1)
        self.rows = both.reshape(-1, SIZE + 1).take(self.wanted, axis=0)
        self.log_p = np.einsum("ij,ij->i", self.states, self.rows)

    def steps(self) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """The choice of the group (-1) and those within each group: targets, exponentials and their sums.

        ``log_p`` is complete after the last.
        """
        borders = np.searchsorted(self.wanted, np.arange(len(self.members) + 1) * self.members.shape[2])
        for g in (-1, *np.flatnonzero(np.diff(borders))):
            rows = slice(borders[g], borders[g + 1]) if g >= 0 else slice(None)
            e = self.states[rows] @ (self.members[g] if g >= 0 else self.groups)
            total = np.exp(e, out=e) @ np.ones(e.shape[1], e.dtype)
            self.log_p[rows] -= np.log(total)
            yield g, rows, e, total[:, None]


def log_probabilities(m: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of each target; 0 where there is none."""
    choices = _Choices(m, _states(m, inputs).hidden, targets)
    for _ in choices.steps():
        pass
    out = np.zeros(targets.size)
    out[choices.at] = choices.log_p
    return out.reshape(targets.shape)


def _sum_rows(ids: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each id below ``n``."""
    ids = ids.ravel().astype(np.min_scalar_type(n))
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.append(len(ids) > 0, ids[1:] != ids[:-1]))
    out = np.zeros((n, rows.shape[1]), rows.dtype)
    out[ids[first]] = np.add.reduceat(rows.take(order, axis=0), first, axis=0)
    return out


def gradients(m: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss and its gradients."""
    s = _states(m, inputs)
    c = _Choices(m, s.hidden, targets)
    n = np.float32(max(1, len(c.at)))
    d_states, (groups, _, width) = -c.rows, c.members.shape
    d_members = -_sum_rows(c.wanted, c.states, groups * width).reshape(groups, width, -1).transpose(0, 2, 1)
    d_groups = d_members.sum(axis=2).T
    for g, rows, e, total in c.steps():
        d_states[rows] += e @ (c.members[g] if g >= 0 else c.groups).T / total
        d = d_members[g] if g >= 0 else d_groups
        d += (c.states[rows] / total).T @ e
    d_members, d_groups = d_members / n, d_groups / n
    d_hidden = np.zeros((targets.size, SIZE), s.x.dtype)
    d_hidden[c.at] = d_states[:, :-1] / n
    d_hidden = d_hidden.reshape(s.hidden.shape)
    d_mixed = d_hidden / s.total
    d_scores = _with(d_mixed, -np.einsum("bij,bij->bi", d_mixed, s.mixed)) @ s.values.transpose(0, 2, 1)
    d_scores *= s.weights
    d_asks = d_scores @ s.keys * np.float32(SIZE ** -0.5)
    d_keys, d_values = d_scores.transpose(0, 2, 1) @ s.asks, s.weights.transpose(0, 2, 1) @ d_mixed
    d_x = d_keys @ m["key"].T
    d_x += d_values @ m["value"].T
    d_x[:, CONTEXT:] += d_hidden + d_asks @ m["query"].T
    x, seen = s.x.reshape(-1, SIZE).T, s.x[:, CONTEXT:].reshape(-1, SIZE).T
    # An input is one position's token and the next one's token before.
    d_inputs = np.zeros((*inputs.shape, 2 * SIZE), s.x.dtype)
    d_inputs[:, 1:, :SIZE], d_inputs[:, :-1, SIZE:] = d_x, d_x
    d_inputs = _sum_rows(inputs, d_inputs.reshape(-1, 2 * SIZE), len(m["token"]))
    return float(-c.log_p.sum(dtype=float) / n), {
        "token": d_inputs[:, :SIZE], "before": d_inputs[:, SIZE:],
        "place": (np.ones(len(inputs), s.x.dtype) @ d_scores.reshape(len(inputs), -1)).reshape(SCORED, _WINDOW),
        "query": seen @ d_asks.reshape(-1, SIZE), "key": x @ d_keys.reshape(-1, SIZE), "value": x @ d_values.reshape(-1, SIZE),
        "group": d_groups[:-1], "group_bias": d_groups[-1], "member": d_members[:, :-1], "member_bias": d_members[:, -1]}


def batches(rng: np.random.Generator, n: int, size: int) -> Iterator[np.ndarray]:
    """Endless batches of the numbers below ``n``, shuffled anew for each pass over them."""
    left = np.zeros(0, dtype=np.int64)
    while True:
        while len(left) < size:
            left = np.concatenate([left, rng.permutation(n)])
        yield left[:size]
        left = left[size:]


def train(m: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, steps: int, *, batch: int = 128,
          rate: float = 0.01, seed: int = 0) -> dict[str, np.ndarray]:
    """Improve the model on shuffled batches of windows with Adam and a falling rate."""
    rng, m = np.random.default_rng(seed), {k: v.copy() for k, v in m.items()}
    first, second = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    for step, rows in zip(range(1, steps + 1), batches(rng, len(inputs), batch), strict=False):
        _, g = gradients(m, inputs[rows], targets[rows])
        now = np.float32(rate * min(1, step / 50) * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step))
        for k, v in g.items():
            first[k] += np.float32(0.1) * (v - first[k])
            second[k] += np.float32(0.01) * (v * v - second[k])
            m[k] -= now * first[k] / (np.sqrt(second[k]) + np.float32(1e-8))
    return m
