"""A character tagger: two LSTMs that read a window both ways, and a CRF over tags.

Plain numpy, trained by gradient descent on the labelled tag sequences.
"""

from __future__ import annotations

import numpy as np

# Character classes: printable ASCII each its own, everything else one.
CLASSES = 96


def classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((codes >= 32) & (codes < 127), codes - 31, 0).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states for gate inputs of shape (time, batch, 4 * size), and what the gradient needs."""
    size = recurrent.shape[0]
    hidden = cell = np.zeros((inputs.shape[1], size), np.float32)
    states, kept = np.empty((*inputs.shape[:2], size), np.float32), []
    for t, given in enumerate(inputs):
        z = given + hidden @ recurrent
        gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        enter, keep, leave = np.split(gates, 3, 1)
        before, previous = cell, hidden
        cell = keep * cell + enter * new
        squashed = np.tanh(cell)
        states[t] = hidden = leave * squashed
        kept.append((enter, keep, leave, new, before, previous, squashed))
    return states, kept


def _lstm_gradient(upper: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of the recurrent weights."""
    later = np.zeros_like(upper[0])
    cell = np.zeros_like(later)
    inputs, weights = np.empty((*upper.shape[:2], recurrent.shape[1]), np.float32), np.zeros_like(recurrent)
    for t in range(len(upper) - 1, -1, -1):
        enter, keep, leave, new, before, previous, squashed = kept[t]
        hidden = upper[t] + later
        cell = cell + hidden * leave * (1 - squashed ** 2)
        inputs[t] = z = np.hstack([cell * new * enter * (1 - enter), cell * before * keep * (1 - keep),
                                   hidden * squashed * leave * (1 - leave), cell * enter * (1 - new ** 2)])
        weights += previous.T @ z
        later, cell = z @ recurrent.T, cell * keep
    return inputs, weights


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(x - most).sum(axis))


class Tagger:
    """Tags every character of equally long windows with one of ``tags`` tags."""

    def __init__(self, tags: int, size: int = 16, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        shapes = {"in_f": (CLASSES, 4 * size), "in_b": (CLASSES, 4 * size), "re_f": (size, 4 * size), "re_b": (size, 4 * size),
                  "out": (2 * size, tags), "bias": (1, tags), "move": (tags, tags)}
        self.weights = {k: (draw.standard_normal(s) * 0.2).astype(np.float32) for k, s in shapes.items()}

    def _emit(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        w, steps = self.weights, windows.T
        ahead, kept_ahead = _lstm(w["in_f"][steps], w["re_f"])
        back, kept_back = _lstm(w["in_b"][steps[::-1]], w["re_b"])
        states = np.concatenate([ahead, back[::-1]], 2)
        return states @ w["out"] + w["bias"], states, kept_ahead, kept_back

    def _chains(self, emitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log weights of all tag sequences up to each place, and from it on."""
        move = self.weights["move"]
        ahead, back = emitted.copy(), np.zeros_like(emitted)
        for t in range(1, len(emitted)):
            ahead[t] += _log_sum(ahead[t - 1][:, :, None] + move, 1)
            back[-1 - t] = _log_sum(move + (emitted[-t] + back[-t])[:, None], 2)
        return ahead, back

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 32, rate: float = 0.06) -> None:
        """Minimise the CRF's negative log likelihood with Adam, in ``steps`` steps."""
        draw = np.random.default_rng(1)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        order = np.concatenate([draw.permutation(len(windows)) for _ in range(-(-steps * batch // len(windows)))])
        for step in range(1, steps + 1):
            some = order[(step - 1) * batch:step * batch]
            for k, g in self._gradient(windows[some], tags[some]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] -= (rate * (1 - step / steps) * (first[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)

    def _gradient(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        w, gold = self.weights, tags.T
        emitted, states, kept_ahead, kept_back = self._emit(windows)
        ahead, back = self._chains(emitted)
        total = _log_sum(ahead[-1], 1)[:, None]
        upper = np.exp(ahead + back - total)
        pairs = np.exp(ahead[:-1, :, :, None] + w["move"] + (emitted[1:] + back[1:])[:, :, None] - total[:, :, None]).sum((0, 1))
        np.subtract.at(pairs, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        np.subtract.at(upper, (np.arange(len(gold))[:, None], np.arange(gold.shape[1]), gold), 1)
        upper /= len(windows)
        grads = {"move": pairs / len(windows), "bias": upper.sum((0, 1))[None], "out": np.einsum("tbs,tbk->sk", states, upper)}
        below = upper @ w["out"].T
        size = w["re_f"].shape[0]
        for side, part, kept, steps in (("f", below[:, :, :size], kept_ahead, windows.T), ("b", below[::-1, :, size:], kept_back, windows.T[::-1])):
            inputs, grads[f"re_{side}"] = _lstm_gradient(part, w[f"re_{side}"], kept)
            grads[f"in_{side}"] = np.zeros_like(w[f"in_{side}"])
            np.add.at(grads[f"in_{side}"], steps, inputs)
        return grads

    def _read(self, windows: np.ndarray) -> np.ndarray:
        """What ``_emit`` gives first, of shape (time, tags, batch), in half the time: nothing is kept for a gradient.

        All gates take one tanh, as ``sigmoid(x) = (1 + tanh(x / 2)) / 2``, so states are held doubled.
        """
        w, steps = self.weights, np.ascontiguousarray(windows.T)
        size, n = w["re_f"].shape[0], len(windows)
        half = np.repeat(np.array([0.5, 1], np.float32), [3 * size, size])
        emitted = np.empty((len(steps), w["out"].shape[1], n), np.float32)
        emitted[:] = w["bias"].T
        gates = np.empty((4 * size, n), np.float32)
        enter, keep, leave, new = np.split(gates, 4)
        for side, out, places in (("f", w["out"][:size], range(len(steps))), ("b", w["out"][size:], range(len(steps) - 1, -1, -1))):
            given, recurrent, out = w[f"in_{side}"] * half, (w[f"re_{side}"] * half / 2).T.copy(), (out / 2).T.copy()
            hidden, cell = np.zeros((size, n), np.float32), np.zeros((size, n), np.float32)
            for t in places:
                np.dot(recurrent, hidden, out=gates)
                gates += given.take(steps[t], 0).T
                np.tanh(gates, out=gates)
                gates[:3 * size] += 1
                cell *= keep
                enter *= new
                cell += enter
                cell *= 0.5
                np.tanh(cell, out=hidden)
                hidden *= leave
                emitted[t] += out @ hidden
        return emitted

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of each window, and how probable each of its tags is.

        Probabilities are worked out for windows with a tag other than 0; they are 1 elsewhere.
        """
        emitted, move = self._read(windows), self.weights["move"]
        tags, sure = np.zeros(windows.shape, np.int64), np.ones(windows.shape, np.float32)
        # The best score of any sequence against that of 0 throughout. Few windows have a better one.
        gain = (move - move[0, 0])[:, :, None]
        best = emitted[0] - emitted[0, :1]
        for given in emitted[1:]:
            best = (best[:, None] + gain).max(0)
            best += given - given[:1]
        some = np.flatnonzero(best.max(0) > 0)
        if len(some):
            emitted = emitted[:, :, some].transpose(0, 2, 1).copy()
            tags[some] = found = self._best(emitted)
            ahead, back = self._chains(emitted)
            shares = np.exp(ahead + back - _log_sum(ahead[-1], 1)[:, None])
            sure[some] = np.take_along_axis(shares, found.T[:, :, None], 2)[:, :, 0].T
        return tags, sure

    def _best(self, emitted: np.ndarray) -> np.ndarray:
        best, came = emitted[0], []
        for given in emitted[1:]:
            options = best[:, :, None] + self.weights["move"]
            came.append(options.argmax(1))
            best = options.max(1) + given
        path = [best.argmax(1)]
        for step in reversed(came):
            path.append(step[np.arange(len(path[-1])), path[-1]])
        return np.array(path[::-1]).T
