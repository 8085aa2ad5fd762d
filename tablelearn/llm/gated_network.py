"""A gated recurrent network over words, in numpy.

It reads word numbers and predicts the class of the next word.  Documents are
as long as they are: the state is carried from window to window, while
gradients reach back ``WINDOW`` steps (truncated backpropagation).
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN, WINDOW, STREAMS = 24, 16, 192
LANES = 256  # documents scored side by side
_NOTHING = -1  # the class of filled-up places, which teach nothing
_RATE, _CLIP = 0.004, 1.0
_TINY = np.float32(1e-30)  # no class is impossible


def new_weights(words: int, classes: int, seed: int = 1) -> dict[str, np.ndarray]:
    random, h = np.random.default_rng(seed), HIDDEN
    sizes = {"embed": (words, h), "inward": (h, 3 * h), "gates": (h, 2 * h), "renew": (h, h), "out": (h, classes)}
    found = {name: random.normal(0, shape[0] ** -0.5 if name != "embed" else 0.3, shape) for name, shape in sizes.items()}
    found |= {"inward_bias": np.zeros(3 * h), "out_bias": np.zeros(classes)}
    found["inward_bias"][:h] = -1  # begin by remembering
    return {name: w.astype(np.float32) for name, w in found.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(np.multiply(x, np.float32(0.5), out=x), out=x)
    x += 1
    x *= np.float32(0.5)
    return x


def _step(w: dict, drive: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One update; ``drive`` is the input's share of the three gates."""
    h = HIDDEN
    gates = _sigmoid(drive[:, : 2 * h] + state @ w["gates"])
    update, reset = gates[:, :h], gates[:, h:]
    fresh = np.tanh(drive[:, 2 * h :] + (reset * state) @ w["renew"])
    return state + update * (fresh - state), update, reset, fresh


def _odds(w: dict, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unscaled odds of every class after each state, and their sums."""
    odds = states @ w["out"]
    odds += w["out_bias"]
    np.exp(np.clip(odds, -80, 80, out=odds), out=odds)  # within single precision
    return odds, odds @ np.ones(odds.shape[1], np.float32)


def _in_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deal documents out to lanes of similar length, the longest first.
    Returns the documents in lane order and the lanes' lengths, falling."""
    lanes = [(0, k) for k in range(min(LANES, len(lengths)))]
    owners: list[list[int]] = [[] for _ in lanes]
    for document in np.argsort(-lengths, kind="stable").tolist():
        size, k = lanes[0]
        owners[k].append(document)
        heapq.heapreplace(lanes, (size + int(lengths[document]), k))
    lanes.sort(reverse=True)
    return np.array([document for _, k in lanes for document in owners[k]]), np.array([size for size, _ in lanes])


def score(w: dict, words: np.ndarray, classes: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """The natural log-probability of the classes of each complete document;
    their words lie one after another.  Lanes advance side by side, and each
    begins its next document as soon as one ends."""
    if not len(lengths):
        return np.zeros(0)
    order, sizes = _in_lanes(lengths)
    own, begins = lengths[order], np.cumsum(lengths) - lengths
    places = np.repeat(begins[order] - (np.cumsum(own) - own), own) + np.arange(len(words))
    starts = np.cumsum(sizes) - sizes
    before = np.concatenate([[end], words[:-1]])
    drives = w["embed"] @ w["inward"] + w["inward_bias"]
    found, state = np.empty(len(words)), np.zeros((len(sizes), HIDDEN), np.float32)
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    for first in range(0, len(active), WINDOW):
        states, read = [], []
        for step, n in enumerate(active[first : first + WINDOW].tolist(), first):
            at = places[starts[:n] + step]
            last = before[at]
            state = _step(w, drives[last], state[:n] * (last != end).astype(np.float32)[:, None])[0]
            states.append(state)
            read.append(at)
        at = np.concatenate(read)
        odds, sums = _odds(w, np.concatenate(states))
        found[at] = np.log(odds[np.arange(len(at)), classes[at]] / sums + _TINY)
    return np.add.reduceat(found, begins)


class Trainer:
    """Continues training from given weights (Adam)."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = {name: x.copy() for name, x in weights.items()}
        self.moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in weights.items()}
        self.updates = 0

    def read(self, words: np.ndarray, classes: np.ndarray, end: int) -> None:
        """One pass over documents that lie one after another, as parallel
        streams; after the end word a state begins anew."""
        streams = min(STREAMS, max(1, len(words) // WINDOW))
        steps = -(-len(words) // streams)
        shape, rest = (streams, steps), streams * steps - len(words)

        def side_by_side(x: np.ndarray, filler: int) -> np.ndarray:
            return np.ascontiguousarray(np.concatenate([x, np.full(rest, filler)]).reshape(shape).T)

        before = side_by_side(np.concatenate([[end], words[:-1]]), end)
        classes = side_by_side(classes, _NOTHING)
        state = np.zeros((streams, HIDDEN), np.float32)
        for at in range(0, steps, WINDOW):
            state = self._window(before[at : at + WINDOW], classes[at : at + WINDOW], state, end)

    def _window(self, words: np.ndarray, classes: np.ndarray, state: np.ndarray, end: int) -> np.ndarray:
        """One update from the next steps of all streams; a row is a step."""
        w, h, (steps, streams) = self.w, HIDDEN, words.shape
        flat_words, flat_classes = words.reshape(-1), classes.reshape(-1)
        inputs = w["embed"][flat_words]
        drives = (inputs @ w["inward"] + w["inward_bias"]).reshape(steps, streams, 3 * h)
        going = (words != end).astype(np.float32)[:, :, None]
        olds, resets, states = (np.empty((steps, streams, h), np.float32) for _ in range(3))
        kept = []
        for t in range(steps):
            old = np.multiply(state, going[t], out=olds[t])
            state, update, reset, fresh = _step(w, drives[t], old)
            kept.append((update, reset, fresh))
            np.multiply(reset, old, out=resets[t])
            states[t] = state
        flat_states = states.reshape(-1, h)
        wrong, sums = _odds(w, flat_states)
        wrong /= sums[:, None]
        wrong[np.arange(len(wrong)), flat_classes] -= 1
        wrong[flat_classes == _NOTHING] = 0
        wrong /= len(wrong)
        slope = {"out": flat_states.T @ wrong, "out_bias": wrong.sum(0)}
        to_states = (wrong @ w["out"].T).reshape(states.shape)
        to_drives, back = np.empty_like(drives), np.zeros((streams, h), np.float32)
        to_gates, to_freshes = to_drives[:, :, : 2 * h], to_drives[:, :, 2 * h :]
        from_renew, from_gates = (np.ascontiguousarray(w[name].T) for name in ("renew", "gates"))
        for t in range(steps - 1, -1, -1):
            old, (update, reset, fresh) = olds[t], kept[t]
            back += to_states[t]
            changed = back * update
            to_fresh = changed * (1 - fresh * fresh)
            to_reset = (to_fresh @ from_renew) * reset
            to_gates[t, :, :h] = changed * (fresh - old) * (1 - update)
            to_gates[t, :, h:] = to_reset * old * (1 - reset)
            to_freshes[t] = to_fresh
            back = (back - changed + to_reset + to_gates[t] @ from_gates) * going[t]
        flat = to_drives.reshape(-1, 3 * h)
        slope["gates"] = olds.reshape(-1, h).T @ flat[:, : 2 * h]
        slope["renew"] = resets.reshape(-1, h).T @ flat[:, 2 * h :]
        slope |= {"inward": inputs.T @ flat, "inward_bias": flat.sum(0)}
        by_word = np.argsort(flat_words, kind="stable")
        ordered = flat_words[by_word]
        firsts = np.flatnonzero(np.diff(ordered, prepend=-1))
        to_words = np.add.reduceat((flat @ w["inward"].T)[by_word], firsts)
        self.updates += 1
        for name, x in slope.items():
            self._update(name, slice(None), x)
        self._update("embed", ordered[firsts], to_words)
        return state

    def _update(self, name: str, rows, slope: np.ndarray) -> None:
        size = np.sqrt((slope**2).sum())
        slope = slope * min(1.0, _CLIP / (size + 1e-9))
        first, second = self.moments[name]
        first[rows] = 0.9 * first[rows] + 0.1 * slope
        second[rows] = 0.99 * second[rows] + 0.01 * slope**2
        even = (1 - 0.99**self.updates) ** 0.5 / (1 - 0.9**self.updates)
        self.w[name][rows] -= _RATE * even * first[rows] / (np.sqrt(second[rows]) + 1e-7)
