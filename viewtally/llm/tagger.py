"""A character tagger: a bidirectional LSTM with a CRF over its outputs, in numpy.

It reads windows of equal length and labels each character as outside (0) or as the first (odd
label) or a later character (even label) of one kind of span.
"""

from __future__ import annotations

import numpy as np

#: Characters with a number of their own; letters, digits, spaces and all else share four more.
OWN_CHARACTERS = "".join(map(chr, range(0x20, 0x7F))) + "\n"
PADDING = len(OWN_CHARACTERS) + 4


def character_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((points >= 0x20) & (points < 0x7F), points.astype(np.int64) - 0x20, len(OWN_CHARACTERS) + 3)
    codes[points == 10] = len(OWN_CHARACTERS) - 1
    codes[points >= 0xC0] = len(OWN_CHARACTERS)
    return codes


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    """Weights by name: for each direction ``in``, ``own`` and ``bias``; ``out``, ``base``, ``follow``."""

    def __init__(self, labels: int, hidden: int = 20, seed: int = 1):
        draw = np.random.default_rng(seed)
        scale = 1 / np.sqrt(hidden)
        self.hidden = hidden
        self.weights = {
            "out": draw.normal(0, scale, (2 * hidden, labels)), "base": np.zeros(labels), "follow": np.zeros((labels, labels)),
        }
        for side in "fb":
            self.weights |= {
                f"in_{side}": draw.normal(0, 0.3, (PADDING + 1, 4 * hidden)),
                f"own_{side}": draw.normal(0, scale, (hidden, 4 * hidden)),
                f"bias_{side}": np.repeat([0.0, 1.0, 0.0, 0.0], hidden),  # input, forget, output gate, content
            }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, codes: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction, for each character of each window."""
        w, n = self.weights, self.hidden
        count, length = codes.shape
        h = c = np.zeros((count, n), np.float32)
        states = np.empty((count, length, n), np.float32)
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            z = w[f"in_{side}"][codes[:, t]] + h @ w[f"own_{side}"] + w[f"bias_{side}"]
            gates, content = sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before = (h, c)
            c = gates[:, n : 2 * n] * c + gates[:, :n] * content
            squashed = np.tanh(c)
            h = gates[:, 2 * n :] * squashed
            states[:, t] = h
            if keep is not None:
                keep.append((t, *before, gates, content, squashed))
        return states

    def _scores(self, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        both = [self._read(codes, side, None if keep is None else keep.setdefault(side, [])) for side in "fb"]
        states = np.concatenate(both, axis=2)
        if keep is not None:
            keep["states"] = states
        return states @ self.weights["out"] + self.weights["base"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most likely labels of each window, by dynamic programming over label pairs."""
        scores, follow = self._scores(codes), self.weights["follow"]
        best, back = scores[:, 0], np.empty(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + follow
            back[:, t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[:, t]
        labels = np.empty(codes.shape, np.int8)
        labels[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(codes))
        for t in range(scores.shape[1] - 1, 0, -1):
            labels[:, t - 1] = back[rows, t, labels[:, t]]
        return labels

    def slopes(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of ``labels`` and its derivative by each weight."""
        keep: dict = {}
        scores = self._scores(codes, keep).astype(np.float64)
        follow, (count, length, kinds) = self.weights["follow"].astype(np.float64), scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + follow, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = log_sum(follow + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = log_sum(ahead[:, -1], 1)
        rows, places = np.arange(count)[:, None], np.arange(length)
        true = scores[rows, places, labels].sum() + follow[labels[:, :-1], labels[:, 1:]].sum()
        pull = np.exp(ahead + behind - total[:, None, None])
        pull[rows, places, labels] -= 1
        pairs = ahead[:, :-1, :, None] + follow + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        pair_pull = np.exp(pairs).sum(axis=(0, 1))
        np.add.at(pair_pull, (labels[:, :-1], labels[:, 1:]), -1)
        pull = (pull / count).astype(np.float32)
        flat = keep["states"].reshape(-1, 2 * self.hidden)
        slopes = {"out": flat.T @ pull.reshape(-1, kinds), "base": pull.sum(axis=(0, 1)), "follow": pair_pull / count}
        by_state = pull @ self.weights["out"].T
        for i, side in enumerate("fb"):
            slopes |= self._back(codes, side, keep[side], by_state[:, :, i * self.hidden : (i + 1) * self.hidden])
        return (total.sum() - true) / count, slopes

    def _back(self, codes, side, steps, by_state) -> dict[str, np.ndarray]:
        w, n = self.weights, self.hidden
        inward = np.zeros_like(w[f"in_{side}"])
        own, bias = np.zeros_like(w[f"own_{side}"]), np.zeros_like(w[f"bias_{side}"])
        dh = dc = np.zeros((len(codes), n), np.float32)
        for t, h, c, gates, content, squashed in reversed(steps):
            dh = dh + by_state[:, t]
            dc = dc + dh * gates[:, 2 * n :] * (1 - squashed**2)
            d_gates = np.concatenate([dc * content, dc * c, dh * squashed], axis=1) * gates * (1 - gates)
            dz = np.concatenate([d_gates, dc * gates[:, :n] * (1 - content**2)], axis=1)
            np.add.at(inward, codes[:, t], dz)
            own += h.T @ dz
            bias += dz.sum(axis=0)
            dh, dc = dz @ w[f"own_{side}"].T, dc * gates[:, n : 2 * n]
        return {f"in_{side}": inward, f"own_{side}": own, f"bias_{side}": bias}

    def fit(self, codes: np.ndarray, labels: np.ndarray, rounds: int = 12, batch: int = 32, rate: float = 0.02, seed: int = 1):
        """Adam steps over shuffled batches, at a rate that falls to a tenth."""
        draw, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for turn in range(rounds):
            order = draw.permutation(len(codes))
            for start in range(0, len(order), batch):
                some, step = order[start : start + batch], step + 1
                _, slopes = self.slopes(codes[some], labels[some])
                size = np.sqrt(sum((s.astype(np.float64) ** 2).sum() for s in slopes.values()))
                for name, slope in slopes.items():
                    slope = (slope * min(1, 5 / max(size, 1e-9))).astype(np.float32)
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.99 * second[name] + 0.01 * slope**2
                    move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
                    self.weights[name] -= (rate * (1 - 0.9 * turn / rounds) * move).astype(np.float32)
        return self


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)
