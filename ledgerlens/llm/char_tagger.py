"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Characters are seen as one of 128 ASCII codes or one of three classes of other
characters.  Emission scores come from the two directions' hidden states;
a linear-chain CRF scores whole tag sequences.  Training maximises the
log-likelihood of labelled windows with Adam.
"""

from __future__ import annotations

import numpy as np

CODES = 131


def char_codes(text: str) -> np.ndarray:
    """One code per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    other = np.where(points < 0x250, 128, np.where(points < 0x2000, 129, 130))
    return np.where(points < 128, points, other).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class CharTagger:
    """Tags each character of equally long windows with one of ``tags`` numbers."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.tags, self.hidden = tags, hidden
        self.p = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32),
                  "move": np.zeros((tags, tags), np.float32)}
        for side in "fb":  # a character's embedding is its row of input weights
            self.p |= {f"in_{side}": draw(CODES, 4 * hidden) * 5, f"rec_{side}": draw(hidden, 4 * hidden)}
            self.p[f"in_{side}"][:, hidden:2 * hidden] += 1  # gates start out remembering

    def _run(self, codes: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, window, hidden) of one direction, in reading order."""
        h = self.hidden
        state = cell = np.zeros((codes.shape[0], h), np.float32)
        out = np.empty((codes.shape[1], codes.shape[0], h), np.float32)
        for t in range(codes.shape[1]) if side == "f" else range(codes.shape[1] - 1, -1, -1):
            gates = self.p[f"in_{side}"][codes[:, t]] + state @ self.p[f"rec_{side}"]
            gates[:, :3 * h] = _sigmoid(gates[:, :3 * h])
            gates[:, 3 * h:] = np.tanh(gates[:, 3 * h:])
            before, cell = cell, gates[:, :h] * gates[:, 3 * h:] + gates[:, h:2 * h] * cell
            squashed = np.tanh(cell)
            if keep is not None:
                keep.append((t, state, before, gates, squashed))
            out[t] = state = gates[:, 2 * h:3 * h] * squashed
        return out

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores (time, window, tag) for windows given as rows of codes."""
        both = np.concatenate([self._run(codes, "f"), self._run(codes, "b")], axis=2)
        return both @ self.p["out"] + self.p["bias"]

    def _back(self, codes: np.ndarray, side: str, kept: list, d_out: np.ndarray, grads: dict) -> None:
        h = self.hidden
        d_state = d_cell = np.zeros((codes.shape[0], h), np.float32)
        for t, state, before, gates, squashed in reversed(kept):
            i, f, o, g = (gates[:, k * h:(k + 1) * h] for k in range(4))
            d_h = d_out[t] + d_state
            d_c = d_cell + d_h * o * (1 - squashed ** 2)
            d_gates = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f),
                                      d_h * squashed * o * (1 - o), d_c * i * (1 - g ** 2)], axis=1)
            np.add.at(grads[f"in_{side}"], codes[:, t], d_gates)
            grads[f"rec_{side}"] += state.T @ d_gates
            d_state, d_cell = d_gates @ self.p[f"rec_{side}"].T, d_c * f

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of the windows and its gradient by parameter; ``tags`` is shaped as ``codes``."""
        kept_f, kept_b = [], []
        both = np.concatenate([self._run(codes, "f", kept_f), self._run(codes, "b", kept_b)], axis=2)
        scores, move = (both @ self.p["out"] + self.p["bias"]).astype(np.float64), self.p["move"].astype(np.float64)
        length, n, _ = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        total = lambda x, axis: np.log(np.exp(x - (m := x.max(axis=axis, keepdims=True))).sum(axis=axis)) + m.squeeze(axis)
        for t in range(1, length):
            ahead[t] = total(ahead[t - 1][:, :, None] + move, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = total(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        z = total(ahead[-1], 1)
        rows, grads = np.arange(n), {k: np.zeros_like(v) for k, v in self.p.items()}
        d_scores = np.exp(ahead + behind - z[:, None])
        gold = -z
        d_move = np.zeros_like(move)
        for t in range(length):
            d_scores[t, rows, tags[:, t]] -= 1
            gold = gold + scores[t, rows, tags[:, t]]
            if t:
                pair = ahead[t - 1][:, :, None] + move + (scores[t] + behind[t])[:, None, :] - z[:, None, None]
                d_move += np.exp(pair).sum(axis=0)
                np.add.at(d_move, (tags[:, t - 1], tags[:, t]), -1)
                gold = gold + move[tags[:, t - 1], tags[:, t]]
        d_scores = (d_scores / n).astype(np.float32)
        grads["move"] = (d_move / n).astype(np.float32)
        grads["bias"] = d_scores.sum(axis=(0, 1))
        grads["out"] = np.einsum("tnh,tnk->hk", both, d_scores)
        d_both = d_scores @ self.p["out"].T
        self._back(codes, "f", kept_f, d_both[:, :, :self.hidden], grads)
        self._back(codes, "b", kept_b, d_both[:, :, self.hidden:], grads)
        return float(-gold.mean()), grads

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02,
              seed: int = 2) -> float:
        """Fit to labelled windows with Adam; the mean loss of the last ten steps."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        losses = [0.0]
        for step in range(1, steps + 1) if len(codes) else ():
            rows = rng.integers(0, len(codes), batch)
            loss, grads = self.gradients(codes[rows], tags[rows])
            losses.append(loss)
            size = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5.0 / (size + 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g ** 2
                self.p[k] -= rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
        return float(np.mean(losses[-10:]))

    def best_tags(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """The highest-scoring tag sequence of each run of emissions (time, tag), all at once."""
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        sizes = np.array([len(runs[i]) for i in order])
        if not len(sizes):
            return []
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        flat = np.concatenate([runs[i] for i in order])
        came = np.zeros(flat.shape, np.int8)
        score = flat[starts].copy()
        for t in range(1, sizes[0]):
            live = int(np.searchsorted(-sizes, -t, "left"))  # runs longer than t
            options = score[:live, :, None] + self.p["move"]
            came[starts[:live] + t] = options.argmax(axis=1)
            score[:live] = options.max(axis=1) + flat[starts[:live] + t]
        tags = np.zeros(len(flat), np.int8)
        now = score.argmax(axis=1).astype(np.int8)
        for t in range(sizes[0] - 1, -1, -1):
            live = int(np.searchsorted(-sizes, -t, "left"))
            tags[starts[:live] + t] = now[:live]
            if t:
                now[:live] = came[starts[:live] + t, now[:live]]
        out: list[np.ndarray] = [tags] * len(runs)
        for k, i in enumerate(order):
            out[i] = tags[starts[k]:starts[k] + sizes[k]]
        return out
