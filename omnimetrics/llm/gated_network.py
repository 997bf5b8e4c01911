"""A small gated recurrent network that predicts the next word, in numpy.

The output softmax is factored: first a class of words, then a word within it, so a prediction
costs about twice the square root of the vocabulary. Documents of any length are read in windows;
the hidden state is carried from window to window, gradients stop at a window's start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

EMBEDDING, HIDDEN, CLASS_WORDS = 16, 16, 192
WINDOW, TRAIN_DOCS = 16, 128
BLOCK = 1 << 13


@dataclass
class Network:
    """Parameters. Words are numbered by falling frequency, CLASS_WORDS to a class."""

    embed: np.ndarray
    enter: np.ndarray
    recur: np.ndarray
    shift: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_word: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray) -> Network:
        """A network that predicts every word by its frequency, whatever came before."""
        rng, size = np.random.default_rng(0), -(-len(counts) // CLASS_WORDS)
        share = np.full(size * CLASS_WORDS, 1e-30)
        share[:len(counts)] = np.maximum(counts, 0.5)
        share = share.reshape(size, CLASS_WORDS)
        normal = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        zeros = lambda *shape: np.zeros(shape, dtype=np.float32)
        return cls(normal(size * CLASS_WORDS, EMBEDDING), normal(EMBEDDING, 3 * HIDDEN),
                   normal(HIDDEN, 3 * HIDDEN), zeros(3 * HIDDEN), zeros(HIDDEN, size),
                   np.log(share.sum(axis=1) / share.sum()).astype(np.float32),
                   zeros(size, HIDDEN, CLASS_WORDS),
                   np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32))

    def flat(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([getattr(self, f.name).ravel() for f in fields(self)])

    def filled(self, values: np.ndarray) -> Network:
        """A network of this one's shape with other parameters."""
        parts, at = [], 0
        for f in fields(self):
            old = getattr(self, f.name)
            parts.append(values[at:at + old.size].reshape(old.shape).astype(np.float32))
            at += old.size
        return Network(*parts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _windows(words: np.ndarray, offs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(documents still running, inputs, targets, validity) of each window, longest documents first.

    Every document ends in its own end word, which is also the input before its first word.
    """
    sizes = np.diff(offs)
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], offs[:-1][order]
    for low in range(0, int(sizes[0]) if len(sizes) else 0, WINDOW):
        active = int(np.searchsorted(-sizes, -low, "left"))
        place = np.arange(low, min(low + WINDOW, int(sizes[0])))
        valid = place[:, None] < sizes[:active]
        at = np.where(valid, starts[:active] + place[:, None], starts[:active])
        inputs = words[np.where(place[:, None] > 0, np.maximum(at - 1, 0), (
            starts + sizes - 1)[:active])]
        yield active, inputs, words[at], valid


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x).sum(axis=1, keepdims=True))
    return x


def _log_chance(hidden: np.ndarray, weights: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """Log softmax at the goal only; weights end in a row of biases, hidden in a column of ones."""
    x = hidden @ weights
    found = x[np.arange(len(goal)), goal]
    return found - np.log(np.exp(x, out=x).sum(axis=1))


def _by_class(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(classes, kind="stable")
    found, first = np.unique(classes[order], return_index=True)
    for c, rows in zip(found, np.split(order, first[1:]), strict=True):
        yield int(c), rows


def log_likelihood(net: Network, words: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """The natural log probability of each whole document (runs of word numbers with an end)."""
    result = np.zeros(len(offs) - 1)
    order = np.argsort(-np.diff(offs), kind="stable")
    table = net.embed @ net.enter + net.shift
    to_class = np.vstack((net.to_class, net.class_bias))
    to_word = np.concatenate((net.to_word, net.word_bias[:, None]), axis=1)
    state = np.zeros((len(order), HIDDEN), dtype=np.float32)
    for active, inputs, targets, valid in _windows(words, offs):
        state = state[:active]
        states = np.ones((len(inputs), active, HIDDEN + 1), dtype=np.float32)
        for t, row in enumerate(inputs):
            states[t, :, :-1] = state = _step(net, table[row], state)[0]
        hidden, goal = states[valid], targets[valid]
        classes, within = np.divmod(goal, CLASS_WORDS)
        found = np.empty(len(goal), dtype=np.float32)
        for i in range(0, len(goal), BLOCK):
            found[i:i + BLOCK] = _log_chance(hidden[i:i + BLOCK], to_class, classes[i:i + BLOCK])
        for c, rows in _by_class(classes):
            found[rows] += _log_chance(hidden[rows], to_word[c], within[rows])
        result += np.bincount(np.broadcast_to(order[:active], valid.shape)[valid], found, len(result))
    return result


def _step(net: Network, entered: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, with the gates and the candidate that made it."""
    n = HIDDEN
    back = state @ net.recur
    gates = _sigmoid(entered[:, :2 * n] + back[:, :2 * n])
    new = np.tanh(entered[:, 2 * n:] + gates[:, n:] * back[:, 2 * n:])
    return new + gates[:, :n] * (state - new), gates, new, back[:, 2 * n:]


def train(net: Network, words: np.ndarray, offs: np.ndarray, rate: float = 0.1) -> Network:
    """One pass over the documents by truncated backpropagation through time, with Adagrad steps.

    Returns the mean of the parameters over the second half of the pass, which is steadier than
    the last ones.
    """
    net = net.filled(net.flat().copy())
    squares = net.filled(np.full_like(net.flat(), 1e-2))
    by_length = np.argsort(np.diff(offs), kind="stable")
    groups = [by_length[i:i + TRAIN_DOCS] for i in range(0, len(by_length), TRAIN_DOCS)]
    total, half = np.zeros(len(net.flat())), len(groups) // 2
    for k, g in enumerate(np.random.default_rng(1).permutation(len(groups))):
        own = [words[offs[i]:offs[i + 1]] for i in groups[g]]
        state = np.zeros((len(own), HIDDEN), dtype=np.float32)
        for active, inputs, targets, valid in _windows(
                np.concatenate(own), np.concatenate(([0], np.cumsum([len(x) for x in own])))):
            state, steps = _gradients(net, state[:active], inputs, targets, valid)
            for name, rows, step in steps:
                square = getattr(squares, name)
                square[rows] += step * step
                getattr(net, name)[rows] -= rate * step / np.sqrt(square[rows])
        total += net.flat() if k >= half else 0
    return net.filled(total / (len(groups) - half)) if groups else net


def _gradients(net: Network, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray,
               valid: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The state after a window and the gradient of its loss, per word of a full window, by each parameter.

    Gradients are (parameter, rows, values); those of words and classes not in the window are zero.
    """
    n = HIDDEN
    embedded = net.embed[inputs]
    entered = embedded @ net.enter + net.shift
    before, steps = [], []
    for row in entered:
        before.append(state)
        state, *made = _step(net, row, state)
        steps.append((state, *made))
    hidden, goal = np.stack([s[0] for s in steps])[valid], targets[valid]
    classes = goal // CLASS_WORDS
    wrong = np.exp(_log_softmax(hidden @ net.to_class + net.class_bias))
    wrong[np.arange(len(goal)), classes] -= 1
    d_hidden = wrong @ net.to_class.T
    d_class, d_class_bias = hidden.T @ wrong, wrong.sum(axis=0)
    out = [("to_class", ..., d_class), ("class_bias", ..., d_class_bias)]
    for c, rows in _by_class(classes):
        own = hidden[rows]
        wrong = np.exp(_log_softmax(own @ net.to_word[c] + net.word_bias[c]))
        wrong[np.arange(len(rows)), goal[rows] % CLASS_WORDS] -= 1
        d_hidden[rows] += wrong @ net.to_word[c].T
        out += ("to_word", c, own.T @ wrong), ("word_bias", c, wrong.sum(axis=0))
    d_states = np.zeros((*valid.shape, n), dtype=np.float32)
    d_states[valid] = d_hidden
    d_entered, d_recur = np.zeros_like(entered), np.zeros_like(net.recur)
    later = np.zeros_like(state)
    for t in range(len(inputs) - 1, -1, -1):
        _, gates, new, back = steps[t]
        later = later + d_states[t]
        keep, reset = gates[:, :n], gates[:, n:]
        d_new = later * (1 - keep) * (1 - new * new)
        d_gates = np.concatenate((later * (before[t] - new), d_new * back), axis=1) * gates * (1 - gates)
        d_back = np.concatenate((d_gates, d_new * reset), axis=1)
        d_entered[t] = np.concatenate((d_gates, d_new), axis=1)
        d_recur += before[t].T @ d_back
        later = later * keep + d_back @ net.recur.T
    flat = d_entered.reshape(-1, 3 * n)
    order = np.argsort(inputs, axis=None, kind="stable")
    entering, first = np.unique(inputs.ravel()[order], return_index=True)
    d_embed = np.add.reduceat((flat @ net.enter.T)[order], first)
    out += [("embed", entering, d_embed), ("enter", ..., embedded.reshape(-1, EMBEDDING).T @ flat),
            ("recur", ..., d_recur), ("shift", ..., flat.sum(axis=0))]
    # A window of few documents, such as the end of a very long one, moves the network less.
    return state, [(name, rows, x / (TRAIN_DOCS * WINDOW)) for name, rows, x in out]
