"""A character-level bidirectional LSTM with a CRF on top, in numpy.

It labels windows of equal length, many at a time.  Characters are numbers below
``N_CHARS``, labels numbers below ``n_labels``.
"""

from __future__ import annotations

import numpy as np

N_CHARS = 131


def char_ids(windows: list[str], width: int) -> np.ndarray:
    """ASCII as it is, then letters, other characters, and padding at the end of short windows."""
    out = np.full((len(windows), width), 130, np.uint8)
    for row, text in zip(out, windows, strict=True):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        row[: len(codes)] = np.where(codes < 128, codes, [128 if c > 127 and chr(c).isalpha() else 129 for c in codes] if codes.size and codes.max() > 127 else 129)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    def __init__(self, n_labels: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.hidden = hidden
        # For each direction: what a character adds to the gates, the recurrent weights and the output weights.
        self.weights = {f"{name}{d}": w for d in "fb" for name, w in (("chars", scale(N_CHARS, 4 * hidden)), ("loop", scale(hidden, 4 * hidden)), ("out", scale(hidden, n_labels)))}
        self.weights |= {"bias": np.zeros(n_labels, np.float32), "moves": np.zeros((n_labels, n_labels), np.float32)}
        for d in "fb":
            self.weights[f"chars{d}"][:, hidden : 2 * hidden] += 1.0  # remember at first

    def _run(self, chars: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, window, unit) of one direction, in its own order of time."""
        n, h = self.hidden, np.zeros((len(chars), self.hidden), np.float32)
        cell, out = h, np.empty((chars.shape[1], len(chars), n), np.float32)
        table, loop = self.weights[f"chars{d}"], self.weights[f"loop{d}"]
        for t in range(chars.shape[1]):
            z = table[chars[:, t]] + h @ loop
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, cell = cell, gates[:, n : 2 * n] * cell + gates[:, :n] * new
            bent = np.tanh(cell)
            if keep is not None:
                keep.append((h, before, gates, new, bent))
            h = out[t] = gates[:, 2 * n :] * bent
        return out

    def _emissions(self, chars: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Label scores (time, window, label)."""
        total = self.weights["bias"]
        for d, own in (("f", chars), ("b", chars[:, ::-1])):
            states = self._run(own, d, None if kept is None else kept.setdefault(d, []))
            if kept is not None:
                kept[d + "h"] = states
            scores = states @ self.weights[f"out{d}"]
            total = total + (scores if d == "f" else scores[::-1])
        return total

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best label sequence of each window."""
        scores, moves, back = self._emissions(chars), self.weights["moves"], []
        best = scores[0]
        for row in scores[1:]:
            options = best[:, :, None] + moves
            back.append(options.argmax(1))
            best = options.max(1) + row
        path, rows = [best.argmax(1)], np.arange(len(chars))
        for came in reversed(back):
            path.append(came[rows, path[-1]])
        return np.stack(path[::-1], 1)

    def _gradients(self, chars: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of ``labels``."""
        kept: dict = {}
        scores, moves = self._emissions(chars, kept).astype(np.float64), self.weights["moves"].astype(np.float64)
        steps, count, n_labels = scores.shape
        soft = lambda x, axis: (top := x.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - top).sum(axis))
        ahead, behind = [scores[0]], [np.zeros((count, n_labels))]
        for t in range(1, steps):
            ahead.append(soft(ahead[-1][:, :, None] + moves, 1) + scores[t])
            behind.append(soft(moves + (behind[-1] + scores[steps - t])[:, None, :], 2))
        behind.reverse()
        total = soft(ahead[-1], 1)[:, None]
        slope = np.exp(np.stack(ahead) + np.stack(behind) - total)
        d_moves = np.zeros_like(moves)
        for t in range(1, steps):
            d_moves += np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None, :] - total[:, :, None]).sum(0)
        np.subtract.at(d_moves, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        slope[np.arange(steps)[:, None], np.arange(count), labels.T] -= 1
        slope = (slope / count).astype(np.float32)
        grads = {"bias": slope.sum((0, 1)), "moves": (d_moves / count).astype(np.float32)}
        n = self.hidden
        for d, own in (("f", chars), ("b", chars[:, ::-1])):
            after = slope if d == "f" else slope[::-1]
            grads[f"out{d}"] = np.einsum("tbh,tbk->hk", kept[d + "h"], after)
            d_states = after @ self.weights[f"out{d}"].T
            d_chars, d_loop = np.zeros_like(self.weights[f"chars{d}"]), np.zeros_like(self.weights[f"loop{d}"])
            d_h, d_cell = np.zeros((count, n), np.float32), np.zeros((count, n), np.float32)
            for t in range(steps - 1, -1, -1):
                h, before, gates, new, bent = kept[d][t]
                d_h = d_h + d_states[t]
                d_cell = d_cell + d_h * gates[:, 2 * n :] * (1 - bent * bent)
                d_gates = np.concatenate([d_cell * new, d_cell * before, d_h * bent], 1) * gates * (1 - gates)
                d_z = np.concatenate([d_gates, d_cell * gates[:, :n] * (1 - new * new)], 1)
                np.add.at(d_chars, own[:, t], d_z)
                d_loop += h.T @ d_z
                d_h, d_cell = d_z @ self.weights[f"loop{d}"].T, d_cell * gates[:, n : 2 * n]
            grads |= {f"chars{d}": d_chars, f"loop{d}": d_loop}
        return grads

    def fit(self, chars: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.03, seed: int = 0) -> Tagger:
        """Train with Adam on random batches; equal input gives an equal model."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(chars), batch)
            for k, g in self._gradients(chars[rows], labels[rows]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                own_rate = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.weights[k] -= own_rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
        return self
