"""A linear-chain conditional random field over the shapes of tokens.

The model tags every token with O or with B-/I- and a kind of field. It is trained by
gradient ascent on the exact log-likelihood (forward-backward) over a small labelled table,
and decoded by Viterbi, both on padded numpy batches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

TOKEN = re.compile(r"\S+")
_MARKED = re.compile(r"\[(\w+) ([^\]]*)\]")
_FEATURES = 9
_MAX_CELLS = 400_000  # padded tokens times labels that one decoding batch may hold


class _Classes(dict):
    """Character to shape class: X upper case, x lower case, 9 digit, itself otherwise."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        kind = "9" if char.isdigit() else "X" if char.isupper() else "x" if char.isalpha() else char
        if len(self) < 4096:
            self[code] = kind
        return kind


_CLASSES = _Classes()
_RUN = re.compile(r"(.)\1+", re.DOTALL)


def token_features(tokens: list[str]) -> list[tuple[str, ...]]:
    """Shape features of each token and of its neighbours."""
    shapes = [t.translate(_CLASSES) for t in tokens]
    runs = ["^", *[_RUN.sub(r"\1", s) for s in shapes], "$"]
    found = []
    for i, shape in enumerate(shapes):
        digits = shape.count("9")
        run = runs[i + 1]
        found.append((
            "bias",
            f"run={run}",
            f"shape={shape}" if len(shape) <= 24 else "long",
            f"prev={runs[i]}",
            f"next={runs[i + 2]}",
            f"pair={runs[i]} {run}",
            f"digits={min(digits, 20)} of {min(len(shape), 24)}",
            f"ends={shape[0]}{shape[-1]}",
            f"at={'@' in shape} dots={min(shape.count('.'), 4)} dashes={min(shape.count('-'), 4)}",
        ))
    return found


def parse_marked(line: str) -> tuple[list[str], list[str]]:
    """Tokens and tags of a line in which fields are written as ``[kind text]``."""
    tokens, tags, at = [], [], 0
    for m in _MARKED.finditer(line):
        before = TOKEN.findall(line[at : m.start()])
        inside = TOKEN.findall(m[2])
        tokens += before + inside
        tags += ["O"] * len(before) + [f"{'I' if i else 'B'}-{m[1]}" for i in range(len(inside))]
        at = m.end()
    rest = TOKEN.findall(line[at:])
    return tokens + rest, tags + ["O"] * len(rest)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class FieldModel:
    labels: list[str]
    features: dict[str, int]  # row 0 of the weights stands for every unseen feature
    emission: np.ndarray  # features x labels
    transition: np.ndarray  # label x next label
    start: np.ndarray

    def _ids(self, sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in sequences])
        ids = np.zeros((len(sequences), lengths.max(), _FEATURES), np.int32)
        for row, tokens in enumerate(sequences):
            ids[row, : len(tokens)] = [[self.features.get(f, 0) for f in t] for t in token_features(tokens)]
        return ids, lengths

    def decode(self, sequences: list[list[str]]) -> list[list[str]]:
        """The likeliest tags of each token sequence."""
        tags: list[list[str]] = [[] for _ in sequences]
        order = sorted((i for i, s in enumerate(sequences) if s), key=lambda i: len(sequences[i]))
        while order:
            longest = len(sequences[order[-1]])
            chosen = order[-max(1, _MAX_CELLS // (longest * len(self.labels))) :]
            del order[-len(chosen) :]
            for i, path in zip(chosen, self._viterbi([sequences[i] for i in chosen]), strict=True):
                tags[i] = [self.labels[k] for k in path]
        return tags

    def _viterbi(self, sequences: list[list[str]]) -> list[np.ndarray]:
        ids, lengths = self._ids(sequences)
        n, steps = ids.shape[:2]
        rows = np.arange(n)
        back = np.zeros((steps, n, len(self.labels)), np.int8)
        score = self.start + self.emission[ids[:, 0]].sum(axis=1)
        for t in range(1, steps):
            reach = score[:, :, None] + self.transition
            back[t] = reach.argmax(axis=1)
            new = reach.max(axis=1) + self.emission[ids[:, t]].sum(axis=1)
            score = np.where((t < lengths)[:, None], new, score)
        path = np.zeros((n, steps), np.int8)
        state = score.argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            path[:, t] = state
            state = np.where(t < lengths, back[t, rows, state], state)
        return [p[:k] for p, k in zip(path, lengths, strict=True)]


def train(lines: list[str], steps: int = 150, rate: float = 0.3, decay: float = 2e-3) -> FieldModel:
    """Fit the field to marked lines by AdaGrad on the penalised log-likelihood."""
    examples = [(tokens, tags) for tokens, tags in map(parse_marked, lines) if tokens]
    if not examples:
        raise ValueError("training needs at least one labelled line with a token")
    kinds = sorted({tag[2:] for _, tags in examples for tag in tags if tag != "O"})
    labels = ["O", *[f"{p}-{k}" for k in kinds for p in "BI"]]
    names = {f for tokens, _ in examples for fs in token_features(tokens) for f in fs}
    k = len(labels)
    barred = np.array([[b[0] == "I" and a[1:] != b[1:] for b in labels] for a in labels])
    first_barred = np.array([b[0] == "I" for b in labels])
    model = FieldModel(
        labels, {f: i + 1 for i, f in enumerate(sorted(names))}, np.zeros((len(names) + 1, k)),
        np.where(barred, -1e4, 0.0), np.where(first_barred, -1e4, 0.0),
    )
    ids, lengths = model._ids([tokens for tokens, _ in examples])
    n, steps_t = ids.shape[:2]
    real = np.arange(steps_t) < lengths[:, None]
    gold = np.zeros((n, steps_t), np.int64)
    for row, (_, tags) in enumerate(examples):
        gold[row, : len(tags)] = [labels.index(t) for t in tags]
    one_hot = np.eye(k)[gold] * real[..., None]
    seen_next = np.einsum("nti,ntj->ij", one_hot[:, :-1], one_hot[:, 1:])
    squares = [np.full_like(w, 1e-6) for w in (model.emission, model.transition, model.start)]
    for _ in range(steps):
        emit = model.emission[ids].sum(axis=2)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = model.start + emit[:, 0]
        for t in range(1, steps_t):
            new = _logsumexp(forward[:, t - 1, :, None] + model.transition, 1) + emit[:, t]
            forward[:, t] = np.where(real[:, t, None], new, forward[:, t - 1])
        total = _logsumexp(forward[:, -1], 1)
        for t in range(steps_t - 2, -1, -1):
            new = _logsumexp(model.transition + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], new, 0.0)
        here = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        pairs = np.exp(
            forward[:, :-1, :, None] + model.transition + (emit + backward)[:, 1:, None, :]
            - total[:, None, None, None]
        ) * real[:, 1:, None, None]
        slope = np.zeros_like(model.emission)
        np.add.at(slope, ids, (one_hot - here)[:, :, None, :])
        slopes = (slope, seen_next - pairs.sum(axis=(0, 1)), (one_hot - here)[:, 0].sum(axis=0))
        for weights, change, square in zip(
            (model.emission, model.transition, model.start), slopes, squares, strict=True
        ):
            free = weights > -1e3
            change = np.where(free, change - decay * weights, 0.0)
            square += change**2
            weights += rate * change / np.sqrt(square)
    model.emission[0] = 0.0
    return model
