"""A bidirectional LSTM over characters with a conditional random field on top, trained in numpy.

Tag 0 is outside; a kind of span has two more tags, one for its first character
and one for the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Letters without case, one code for all digits, every other ASCII sign, and one code for all other characters.
CODES = np.array([1 if chr(c).isdigit() else ord(chr(c).lower()) for c in range(128)] + [2])
CHARACTERS, EMBEDDING, HIDDEN = 128, 16, 24


def coded(texts: list[str], length: int) -> np.ndarray:
    """Character codes, one row a text; 0 fills the rest."""
    codes = np.zeros((len(texts), length), np.int64)
    for row, text in zip(codes, texts):
        row[: len(text)] = CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]
    return codes


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class CharTagger:
    """``look`` embeds characters, ``turn`` and ``lean`` drive both LSTMs, ``say`` and ``base`` score tags, ``move`` their order."""

    look: np.ndarray
    turn: np.ndarray
    lean: np.ndarray
    say: np.ndarray
    base: np.ndarray
    move: np.ndarray

    @classmethod
    def new(cls, tags: int, seed: int = 0) -> CharTagger:
        rng = np.random.default_rng(seed)
        lean = np.zeros((2, 1, 4 * HIDDEN), np.float32)
        lean[..., HIDDEN : 2 * HIDDEN] = 1  # remember, to begin with
        turn = rng.normal(0, (EMBEDDING + HIDDEN) ** -0.5, (2, EMBEDDING + HIDDEN, 4 * HIDDEN))
        say = rng.normal(0, (2 * HIDDEN) ** -0.5, (2 * HIDDEN, tags))
        look = rng.normal(0, 0.5, (CHARACTERS, EMBEDDING))
        parts = (look, turn, lean, say, np.zeros(tags), np.zeros((tags, tags)))
        return cls(*(p.astype(np.float32) for p in parts))

    def read(self, codes: np.ndarray, keep: bool = False):
        """Tag scores of every character, and all states for training if they are to be kept."""
        seen = self.look[codes]
        both = np.stack([seen, seen[:, ::-1]]).transpose(2, 0, 1, 3)  # place, direction, text, feature
        given = both @ self.turn[:, :EMBEDDING] + self.lean
        steps, _, texts, _ = both.shape
        out, cell = np.zeros((steps + 1, 2, texts, HIDDEN), np.float32), np.zeros((steps + 1, 2, texts, HIDDEN), np.float32)
        gates = np.empty_like(given) if keep else None
        for t in range(steps):
            z = given[t] + out[t] @ self.turn[:, EMBEDDING:]
            opened = 1 / (1 + np.exp(-z[..., : 3 * HIDDEN]))
            fresh = np.tanh(z[..., 3 * HIDDEN :])
            cell[t + 1] = opened[..., HIDDEN : 2 * HIDDEN] * cell[t] + opened[..., :HIDDEN] * fresh
            out[t + 1] = opened[..., 2 * HIDDEN :] * np.tanh(cell[t + 1])
            if keep:
                gates[t, ..., : 3 * HIDDEN], gates[t, ..., 3 * HIDDEN :] = opened, fresh
        hidden = np.concatenate([out[1:, 0], out[:0:-1, 1]], axis=-1)
        scores = hidden @ self.say + self.base
        return (scores, (both, out, cell, gates, hidden)) if keep else scores

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most likely tags of every text (Viterbi)."""
        scores = self.read(codes)
        best, back = scores[0], []
        for row in scores[1:]:
            ways = best[:, :, None] + self.move
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + row
        tags = [best.argmax(axis=1)]
        for came in reversed(back):
            tags.append(np.take_along_axis(came, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], axis=1)

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """How the loss, the mean negative log-likelihood of the tags, rises with each parameter."""
        scores, (both, out, cell, gates, hidden) = self.read(codes, keep=True)
        steps, texts, kinds = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + log_sum(ahead[t - 1][:, :, None] + self.move, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = log_sum(self.move + (scores[t + 1] + behind[t + 1])[:, None], 2)
        total = log_sum(ahead[-1], 1)
        by_score = np.exp(ahead + behind - total[:, None])
        pairs = ahead[:-1, :, :, None] + self.move + (scores[1:] + behind[1:])[:, :, None] - total[:, None, None]
        by_move = np.exp(pairs).sum(axis=(0, 1))
        place, text = np.indices((steps, texts))
        by_score[place, text, tags.T] -= 1
        np.subtract.at(by_move, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        by_say = np.tensordot(hidden, by_score, ([0, 1], [0, 1]))
        by_hidden = by_score @ self.say.T
        by_out = np.stack([by_hidden[..., :HIDDEN], by_hidden[::-1, :, HIDDEN:]], axis=1)
        by_gates, later, by_cell = np.empty_like(gates), np.float32(0), np.float32(0)
        weights = self.turn[:, EMBEDDING:].transpose(0, 2, 1)
        for t in range(steps - 1, -1, -1):
            take, hold, give, fresh = np.split(gates[t], 4, axis=-1)
            by_now, bent = by_out[t] + later, np.tanh(cell[t + 1])
            by_cell = by_cell + by_now * give * (1 - bent**2)
            parts = (by_cell * fresh * take * (1 - take), by_cell * cell[t] * hold * (1 - hold), by_now * bent * give * (1 - give))
            by_gates[t] = np.concatenate([*parts, by_cell * take * (1 - fresh**2)], axis=-1)
            later, by_cell = by_gates[t] @ weights, by_cell * hold
        inputs = np.concatenate([both, out[:-1]], axis=-1)
        by_turn = np.stack([np.tensordot(inputs[:, d], by_gates[:, d], ([0, 1], [0, 1])) for d in (0, 1)])
        by_both = by_gates @ self.turn[:, :EMBEDDING].transpose(0, 2, 1)
        by_look = np.zeros_like(self.look)
        np.add.at(by_look, codes.T, by_both[:, 0] + by_both[::-1, 1])
        by_lean = by_gates.sum(axis=(0, 2))[:, None]
        return [g / texts for g in (by_look, by_turn, by_lean, by_say, by_score.sum(axis=(0, 1)), by_move)]


def trained(codes: np.ndarray, tags: np.ndarray, kinds: int, steps: int = 400, batch: int = 64, rate: float = 0.01) -> CharTagger:
    """A tagger learned from texts and their tags, by gradient descent with momentum on random batches."""
    model, rng = CharTagger.new(kinds), np.random.default_rng(1)
    parts = list(vars(model).values())
    drift, size = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        rows = rng.integers(len(codes), size=batch)
        found = model.slopes(codes[rows], tags[rows])
        shrink = min(1.0, 5 / (1e-9 + np.sqrt(sum(float((g**2).sum()) for g in found))))
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for part, slope, d, s in zip(parts, found, drift, size):
            d += 0.1 * (shrink * slope - d)
            s += 0.01 * ((shrink * slope) ** 2 - s)
            part -= (pace * (d / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model
