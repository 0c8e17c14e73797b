"""A small character tagger: bidirectional LSTM with CRF transitions, in numpy.

Arrays are laid out feature by window, so that each time step is one small matrix
product over thousands of windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

KINDS = ("email", "ip", "card", "phone")
#: Outside, then a first and a further character of each kind.
TAGS = 1 + 2 * len(KINDS)
HIDDEN = 4
CHARS = 130
#: Characters decided per window, and read on either side of them.
CENTRE, MARGIN = 232, 24
WINDOWS_AT_ONCE = 6144
_SPACER = ord("\n")


@dataclass(frozen=True)
class Tagger:
    """Weights: per direction input ``x`` and recurrence ``u``; emissions; transitions."""

    x: np.ndarray
    u: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    move: np.ndarray


@lru_cache(maxsize=1)
def _char_table() -> np.ndarray:
    table = np.full(0x110000, 129, np.uint8)
    table[:128] = np.arange(128)
    table[[0xA0, 0x2003, 0x202F]] = ord(" ")
    table[0xC0:0x250] = 128
    table[0x370:0x2000] = 128
    table[0x3040:0xFB00] = 128
    return table


def char_codes(text: str) -> np.ndarray:
    """One small integer per character."""
    return _char_table()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def _run(x: np.ndarray, u: np.ndarray, codes: np.ndarray, order: range, keep: list | None = None):
    """Hidden states of one direction, step by step, as (step, state)."""
    size, width = codes.shape[1], u.shape[1]
    h, c = np.zeros((width, size), np.float32), np.zeros((width, size), np.float32)
    gates, given = np.empty((4 * width, size), np.float32), np.empty((4 * width, size), np.float32)
    for t in order:
        before = (h.copy(), c.copy()) if keep is not None else None
        np.dot(u, h, out=gates)
        np.take(x, codes[t], axis=1, out=given, mode="clip")
        gates += given
        np.tanh(gates, out=gates)
        doors = gates[: 3 * width]
        doors *= 0.5
        doors += 0.5
        np.multiply(c, gates[width : 2 * width], out=c)
        c += gates[:width] * gates[3 * width :]
        np.tanh(c, out=h)
        if keep is not None:
            keep.append((t, *before, gates.copy(), h.copy()))
        h *= gates[2 * width : 3 * width]
        yield t, h


def emissions(model: Tagger, codes: np.ndarray) -> np.ndarray:
    """Tag scores for ``codes`` (step by window), as step by tag by window."""
    steps = len(codes)
    scores = np.empty((steps, TAGS, codes.shape[1]), np.float32)
    more = np.empty(scores.shape[1:], np.float32)
    for t, h in _run(model.x[0], model.u[0], codes, range(steps)):
        np.dot(model.out[0], h, out=scores[t])
    for t, h in _run(model.x[1], model.u[1], codes, range(steps - 1, -1, -1)):
        np.dot(model.out[1], h, out=more)
        more += model.bias[:, None]
        scores[t] += more
    return scores


def best_tags(scores: np.ndarray, move: np.ndarray) -> np.ndarray:
    """The highest-scoring tag sequence of each window, step by window."""
    steps, _, size = scores.shape
    came = np.empty((steps, TAGS, size), np.int8)
    value = scores[0].copy()
    for t in range(1, steps):
        ways = value[:, None, :] + move[:, :, None]
        came[t] = ways.argmax(0)
        value = ways.max(0) + scores[t]
    tags = np.empty((steps, size), np.int8)
    tags[-1] = value.argmax(0)
    each = np.arange(size)
    for t in range(steps - 1, 0, -1):
        tags[t - 1] = came[t, tags[t], each]
    return tags


def _may_hold_spans(scores: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Windows in which some run of other tags could outscore staying outside.

    Follows the best run of each kind relative to staying outside, with moves from
    kind to kind at their most favourable, so a window left out is certain to be
    outside throughout.
    """
    first, further = slice(1, None, 2), slice(2, None, 2)
    column = lambda values: (np.asarray(values) - move[0, 0]).astype(np.float32)[:, None]
    enter, cross = column(move[0, first]), np.float32(move[1:, first].max() - move[0, 0])
    grow, stay = column(np.diag(move[first, further])), column(np.diag(move[further, further]))
    leave = (column(move[first, 0]), column(move[further, 0]))
    size = scores.shape[2]
    opened, going = (np.full((len(KINDS), size), -1e9, np.float32) for _ in range(2))
    most = np.full((len(KINDS), size), -1e9, np.float32)
    for step in scores:
        last = np.maximum(opened, going).max(0) + cross
        going += stay
        np.maximum(going, opened + grow, out=going)
        going += step[further]
        going -= step[0]
        np.maximum(enter, last, out=opened)
        opened += step[first]
        opened -= step[0]
        np.maximum(most, opened + leave[0], out=most)
        np.maximum(most, going + leave[1], out=most)
    return (np.maximum(most, np.maximum(opened, going)) > 0).any(0)


def tag(model: Tagger, texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """Spans (start, end, kind) that the tagger sees in each whole text.

    The texts are laid end to end and cut into overlapping windows; each character
    takes its tag from the window in whose centre it lies, so a span may run over
    any number of windows.  Windows that are certain to be outside are not decoded.
    """
    gap = np.full(MARGIN, _SPACER, np.uint8)
    parts, starts, at = [gap], [], MARGIN
    for text in texts:
        starts.append(at)
        parts += (char_codes(text), gap)
        at += len(text) + MARGIN
    count = -(-(at - MARGIN) // CENTRE)
    flat = np.concatenate([*parts, np.full(count * CENTRE + 2 * MARGIN - at + MARGIN, _SPACER, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(flat, CENTRE + 2 * MARGIN)[::CENTRE][:count]
    tags = np.zeros(count * CENTRE, np.int8)
    for first in range(0, count, WINDOWS_AT_ONCE):
        codes = np.ascontiguousarray(windows[first : first + WINDOWS_AT_ONCE].T)
        scores = emissions(model, codes)
        open_ = np.flatnonzero(_may_hold_spans(scores, model.move))
        if len(open_):
            found = best_tags(np.ascontiguousarray(scores[:, :, open_]), model.move)[MARGIN:-MARGIN]
            tags.reshape(count, CENTRE)[first + open_] = found.T
    return _spans(tags, np.array(starts) - MARGIN, [len(text) for text in texts])


def _spans(tags: np.ndarray, starts: np.ndarray, sizes: list[int]) -> list[list[tuple[int, int, str]]]:
    """Runs of one kind; a first-character tag after another kind or a gap opens a span."""
    kinds = (tags + 1) >> 1
    change = np.flatnonzero(np.diff(kinds, prepend=0) != 0)
    opened = np.flatnonzero((tags & 1 == 1) & (np.concatenate([[0], tags[:-1]]) & 1 == 0) & (kinds > 0))
    edges = np.union1d(change, opened)
    found: list[list[tuple[int, int, str]]] = [[] for _ in sizes]
    for start, end in zip(edges.tolist(), [*edges[1:].tolist(), len(tags)]):
        if kinds[start]:
            text = int(np.searchsorted(starts, start, "right")) - 1
            if text >= 0:
                base = int(starts[text])
                if start - base < sizes[text]:
                    found[text].append((start - base, min(end - base, sizes[text]), KINDS[kinds[start] - 1]))
    return found


def _chain_gradient(scores: np.ndarray, move: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Gradients of the negative log likelihood of ``gold`` by scores and transitions."""
    steps, tags, size = scores.shape
    weight = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(move)
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    scale = np.empty((steps, size), np.float32)
    for t in range(steps):
        ahead[t] = weight[t] * (step.T @ ahead[t - 1] if t else 1)
        scale[t] = ahead[t].sum(0)
        ahead[t] /= scale[t]
    for t in range(steps - 2, -1, -1):
        back[t] = step @ (weight[t + 1] * back[t + 1]) / scale[t + 1]
    chance = ahead * back
    chance /= chance.sum(1, keepdims=True)
    loss = -np.log(np.take_along_axis(chance, gold[:, None], 1) + 1e-9).mean()
    after = weight[1:] * back[1:] / scale[1:, None]
    pairs = step * np.einsum("tib,tjb->ij", ahead[:-1], after, optimize=True)
    np.subtract.at(pairs, (gold[:-1].ravel(), gold[1:].ravel()), 1)
    np.put_along_axis(chance, gold[:, None], np.take_along_axis(chance, gold[:, None], 1) - 1, 1)
    return chance, pairs, float(loss)


def _through_time(kept: list, u: np.ndarray, codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's input table and recurrence."""
    width, size = u.shape[1], codes.shape[1]
    slopes, du = np.empty((len(codes), 4 * width, size), np.float32), np.zeros_like(u)
    dh, dc = np.zeros((width, size), np.float32), np.zeros((width, size), np.float32)
    for t, h0, c0, gates, squashed in reversed(kept):
        i, f, o, z = (gates[k * width : (k + 1) * width] for k in range(4))
        dh = dh + wanted[t]
        dc = dc + dh * o * (1 - squashed**2)
        d = slopes[t]
        d[:width] = dc * z * i * (1 - i) * 2
        d[width : 2 * width] = dc * c0 * f * (1 - f) * 2
        d[2 * width : 3 * width] = dh * squashed * o * (1 - o) * 2
        d[3 * width :] = dc * i * (1 - z**2)
        du += d @ h0.T
        dh, dc = u.T @ d, dc * f
    flat = codes.ravel()
    dx = np.stack([np.bincount(flat, slopes[:, row].ravel(), CHARS) for row in range(4 * width)])
    return dx.astype(np.float32), du


def train(codes: np.ndarray, gold: np.ndarray, steps: int = 450, batch: int = 64, seed: int = 7) -> Tagger:
    """Fit a tagger to labelled windows (window by step), by Adam on random batches.

    Moves that no labelling has, such as into the middle of a span, are ruled out.
    """
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    parts = [draw(2, 4 * HIDDEN, CHARS), draw(2, 4 * HIDDEN, HIDDEN), draw(2, TAGS, HIDDEN), np.zeros(TAGS, np.float32), np.zeros((TAGS, TAGS), np.float32)]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(codes), batch)
        seen, truth = np.ascontiguousarray(codes[pick].T), gold[pick].T.astype(np.int64)
        x, u, out, bias, move = parts
        length, states, kept = len(seen), [], ([], [])
        for side, order in enumerate((range(length), range(length - 1, -1, -1))):
            h = np.empty((length, HIDDEN, batch), np.float32)
            for t, state in _run(x[side], u[side], seen, order, kept[side]):
                h[t] = state
            states.append(h)
        scores = sum(np.matmul(out[k], states[k]) for k in (0, 1)) + bias[:, None]
        wrong, pairs, _ = _chain_gradient(scores, move, truth)
        slopes = [np.zeros_like(p) for p in parts]
        for k in (0, 1):
            slopes[0][k], slopes[1][k] = _through_time(kept[k], u[k], seen, np.matmul(out[k].T, wrong))
            slopes[2][k] = np.einsum("tjb,thb->jh", wrong, states[k], optimize=True)
        slopes[3], slopes[4] = wrong.sum((0, 2)), pairs
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in enumerate(slopes):
            slope = np.clip(slope / batch, -5, 5)
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            parts[k] = (parts[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    allowed = np.ones((TAGS, TAGS), bool)
    for further in range(2, TAGS, 2):
        allowed[:, further] = False
        allowed[further - 1 : further + 1, further] = True
    parts[4] = np.where(allowed, parts[4], np.float32(-1e4))
    return Tagger(*parts)
