"""A small causal self-attention model in numpy.

One attention layer reads a window of token ids and predicts each next id.  Frequent ids
are classes of their own.  Every other id has a cell of a square: the context predicts
the last class, then the cell's row and then its column, and as context the id brings a
vector for its row and one for its column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CONTEXT = 32  # every token is scored with this many tokens before it, where there are as many
SCORED = 32  # tokens that a window scores
INPUTS = 1024  # input classes: frequent ids, all others, and last the start sign
OUTPUTS = 256  # output classes: frequent ids and all others
WIDTH = 16
_FAR = np.float32(-30)  # weighs nothing after the exponential, yet products with it stay normal numbers
_BATCH = 16  # windows at once, so that their tables stay in the processor's cache


class Vocabulary:
    """Classes and cells of all token ids, by how often each was ``seen``.

    Arrays are indexed by id; -1 is the start sign and -2 stands for no token.
    """

    def __init__(self, seen: np.ndarray):
        size = len(seen)
        ranks = np.empty(size, np.int64)
        ranks[np.argsort(-seen, kind="stable")] = np.arange(size)
        rest = ranks - (OUTPUTS - 1)
        self.side = side = int(np.ceil(np.sqrt(max(1, rest.max(initial=0) + 1))))
        # The most frequent of these ids share neither row nor column.
        cell = lambda places: np.append(np.where(rest < 0, side, places % side), [side, side])
        self.row, self.column = cell(rest), cell(rest // side + rest)
        self.input = np.append(np.minimum(ranks, INPUTS - 2), [INPUTS, INPUTS - 1])
        self.output = np.append(np.minimum(ranks, OUTPUTS - 1), [-1, -1])
        self.shares = np.bincount(self.output[:size], seen + 1, minlength=OUTPUTS) / (seen + 1).sum()
        cells = np.zeros((side + 1, side + 1))
        np.add.at(cells, (self.row[:size], self.column[:size]), seen + 1)
        cells, rows = cells[:side, :side], cells[:side, :side].sum(1)
        with np.errstate(divide="ignore", invalid="ignore"):
            # Log shares of the rows, and of each row's columns.
            self.rows = np.nan_to_num(np.log(rows / rows.sum()), nan=_FAR, neginf=_FAR).astype(np.float32)
            self.columns = np.nan_to_num(np.log(cells / rows[:, None]), nan=_FAR, neginf=_FAR).astype(np.float32)


def start_parameters(known: Vocabulary, seed: int = 3) -> dict[str, np.ndarray]:
    """Small random weights; without context, ids have their shares of the corpus."""
    draw = np.random.default_rng(seed)
    matrix = lambda *shape: (draw.standard_normal(shape) / np.sqrt(WIDTH)).astype(np.float32)
    none = lambda *shape: np.zeros(shape, np.float32)
    return {"embed": matrix(INPUTS + 1, WIDTH), "query": matrix(WIDTH, WIDTH), "key": matrix(WIDTH, WIDTH),
            "value": matrix(WIDTH, WIDTH), "near": np.linspace(-4, 0, CONTEXT + SCORED).astype(np.float32),
            "output": matrix(WIDTH, OUTPUTS) * np.float32(0.1),
            "bias": np.log(np.maximum(known.shares, 1e-12)).astype(np.float32),
            "row": none(known.side + 1, WIDTH), "column": none(known.side + 1, WIDTH),
            "rows": np.vstack([none(WIDTH, known.side), known.rows]), "columns": none(WIDTH + 1, known.side)}


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts laid end to end, each after a start sign: the places that every window
    reads (-1: before the text or past its end), and the places that it scores."""
    counts = -(-lengths // SCORED)
    text = np.repeat(np.arange(len(lengths)), counts)
    order = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.cumsum(lengths + 1) - lengths - 1
    offset = (order * SCORED - CONTEXT)[:, None] + np.arange(CONTEXT + SCORED)
    inside = (offset >= 0) & (offset < lengths[text][:, None])
    places = np.where(inside, begins[text][:, None] + offset, -1)
    return places, np.where(inside[:, CONTEXT:], places[:, CONTEXT:] + 1, -1)


def _offsets() -> np.ndarray:
    """How far back each read place lies from each scored one, and -1 for later places."""
    return np.maximum(CONTEXT + np.arange(SCORED)[:, None] - np.arange(CONTEXT + SCORED), -1)


_BACK = _offsets()


def _seen(p: dict, known: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """The vectors of ids."""
    return p["embed"][known.input[ids]] + p["row"][known.row[ids]] + p["column"][known.column[ids]]


def _tables(p: dict, seen: np.ndarray, absent: np.ndarray) -> dict[str, np.ndarray]:
    """What ids with the vectors ``seen`` bring to attention.

    One more column masks absent places in keys, sums the weights in values and adds
    the bias to the scores.
    """
    one = np.ones((*seen.shape[:-1], 1), np.float32)
    return {"embed": seen, "keys": np.concatenate([seen @ p["key"], absent[..., None] * _FAR], -1),
            "values": np.concatenate([seen @ p["value"], one], -1),
            "queries": np.concatenate([seen @ (p["query"] * np.float32(WIDTH ** -0.5)), one], -1)}


def _forward(t: dict, near: np.ndarray, output: np.ndarray, room: np.ndarray | None = None):
    """Attention over a batch of windows, of which ``t`` has the tables' rows.

    Gives the weights and their sums, the hidden states, and the output scores, which
    are laid in ``room`` if given.
    """
    weights = t["queries"] @ t["keys"].transpose(0, 2, 1)
    weights += near
    np.exp(weights, out=weights)  # weights and scores stay small, so no maximum is taken off
    hidden = weights @ t["values"]
    sums = hidden[..., -1:].copy()
    hidden /= sums
    hidden[..., :-1] += t["embed"]
    hidden = hidden.reshape(-1, WIDTH + 1)
    return weights, sums, hidden, np.matmul(hidden, output, out=None if room is None else room[:len(hidden)])


def _near(p: dict) -> np.ndarray:
    return np.where(_BACK < 0, _FAR, p["near"][::-1][_BACK])


def _cell_scores(p: dict, known: Vocabulary, hidden: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of all rows, and of the columns of the given rows."""
    return hidden @ p["rows"], hidden @ p["columns"] + known.columns[rows]


def log_probabilities(p: dict, known: Vocabulary, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of every token, texts laid end to end.

    ``ids`` hold a start sign before each text; its own score is zero.
    """
    result = np.zeros(len(ids), np.float32)
    read, scored = windows(lengths)
    every = np.arange(len(known.input))
    tables = _tables(p, _seen(p, known, every), (known.input == INPUTS).astype(np.float32))
    padded, near, output = np.append(ids, -2), _near(p), np.vstack([p["output"], p["bias"]])
    one, room = np.ones(OUTPUTS, np.float32), np.empty((_BATCH * SCORED, OUTPUTS), np.float32)
    for first in range(0, len(read), _BATCH):
        seen = padded[read[first:first + _BATCH]]
        own = seen[:, CONTEXT:]
        rows = {name: tables[name][seen if name in ("keys", "values") else own] for name in tables}
        *_, hidden, scores = _forward(rows, near, output, room)
        places = scored[first:first + _BATCH].ravel()
        there = np.flatnonzero(places >= 0)
        targets = ids[places[there]]
        logs = scores[there, known.output[targets]]
        np.exp(scores, out=scores)
        logs -= np.log((scores @ one)[there])
        rare = np.flatnonzero(known.row[targets] < known.side)
        cells = known.row[targets[rare]], known.column[targets[rare]]
        for found, cell in zip(_cell_scores(p, known, hidden[there[rare]], cells[0]), cells):
            logs[rare] += found[np.arange(len(rare)), cell] - np.log(np.exp(found).sum(1))
        result[places[there]] = logs
    return result


def train(p: dict, known: Vocabulary, batches: Iterator[tuple[np.ndarray, np.ndarray]], rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fit by Adam on batches of windows: ids read, and ids to predict (below 0: none)."""
    flat = np.concatenate([value.ravel() for value in p.values()])
    bounds = np.cumsum([value.size for value in p.values()])[:-1]
    p = {name: part.reshape(value.shape) for (name, value), part in zip(p.items(), np.split(flat, bounds))}
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    room = None
    for step, (read, target) in enumerate(batches, 1):
        if room is None or len(room) < target.size:
            room = np.empty((target.size, OUTPUTS), np.float32)
        slopes = _slopes(p, known, read, target, room)
        slope = np.concatenate([slopes[name].ravel() for name in p])
        mean += np.float32(0.1) * (slope - mean)
        square += np.float32(0.01) * (slope * slope - square)
        spread = np.sqrt(square / np.float32(1 - 0.99 ** step)) + np.float32(1e-8)
        flat -= np.float32(rate / (1 - 0.9 ** step)) * mean / spread
    return p


def _slopes(p: dict, known: Vocabulary, read: np.ndarray, target: np.ndarray, room: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Gradient of the mean loss over one batch."""
    seen = _seen(p, known, read)
    tables = _tables(p, seen, (read == -2).astype(np.float32))
    rows = tables | {name: tables[name][:, CONTEXT:] for name in ("embed", "queries")}
    weights, sums, hidden, scores = _forward(rows, _near(p), np.vstack([p["output"], p["bias"]]), room)
    weights /= sums
    flat = target.ravel()
    there = np.flatnonzero(flat >= 0)
    each = np.zeros(flat.size, np.float32)
    each[there] = 1 / max(1, len(there))
    np.exp(scores, out=scores)
    scores *= (each / (scores @ np.ones(OUTPUTS, np.float32)))[:, None]
    scores[there, known.output[flat[there]]] -= each[there]
    of_output = hidden.T @ scores
    of_hidden = scores @ p["output"].T
    rare, of_cells = there[known.row[flat[there]] < known.side], []
    cells = known.row[flat[rare]], known.column[flat[rare]]
    for found, cell, name in zip(_cell_scores(p, known, hidden[rare], cells[0]), cells, ("rows", "columns")):
        np.exp(found, out=found)
        found *= (each[rare] / found.sum(1))[:, None]
        found[np.arange(len(rare)), cell] -= each[rare]
        of_cells.append(hidden[rare].T @ found)
        of_hidden[rare] += found @ p[name][:WIDTH].T
    of_hidden = of_hidden.reshape(*target.shape, WIDTH)
    of_weights = of_hidden @ tables["values"][..., :-1].transpose(0, 2, 1)
    of_values = weights.transpose(0, 2, 1) @ of_hidden
    of_scores = weights * (of_weights - (of_weights * weights).sum(-1, keepdims=True))
    by_place = of_scores.sum(0)
    near = np.bincount(_BACK[_BACK >= 0], by_place[_BACK >= 0], minlength=len(p["near"]))
    of_queries = of_scores @ tables["keys"][..., :-1] * np.float32(WIDTH ** -0.5)
    of_keys = of_scores.transpose(0, 2, 1) @ rows["queries"][..., :-1]
    flat_seen, own = seen.reshape(-1, WIDTH), seen[:, CONTEXT:].reshape(-1, WIDTH)
    of_seen = of_keys @ p["key"].T + of_values @ p["value"].T
    of_seen[:, CONTEXT:] += of_hidden + of_queries @ p["query"].T

    def summed(name: str, places: np.ndarray) -> np.ndarray:
        cells = (places[read][..., None] * WIDTH + np.arange(WIDTH)).ravel()
        return np.bincount(cells, of_seen.ravel(), minlength=p[name].size).astype(np.float32)

    return {"embed": summed("embed", known.input), "row": summed("row", known.row), "column": summed("column", known.column),
            "query": own.T @ of_queries.reshape(-1, WIDTH), "key": flat_seen.T @ (of_keys.reshape(-1, WIDTH)),
            "value": flat_seen.T @ of_values.reshape(-1, WIDTH), "near": near[::-1].astype(np.float32),
            "output": of_output[:-1], "bias": of_output[-1], "rows": of_cells[0], "columns": of_cells[1]}
