"""A byte-pair tokenizer as a deterministic transducer that counts tokens byte by byte.

A byte-pair encoding is right exactly if every two neighbouring tokens stay as
they are when encoded together.  So the tokens of a word's first bytes follow
from those of its shorter beginnings: the last token is the one that fits
behind the tokens before it, and there is always just one.

A state holds every place where a token that is still growing may have begun:
its node in the prefix tree of all tokens, the token before it, and how many
tokens fewer were counted there.  A transition reads one byte and emits by how
much the count changes, which may be less than nothing when tokens merge.  The
sum over a word is its number of tokens.  States are finite in number; each
transition is compiled when it is first taken, and kept.
"""

from __future__ import annotations

from tokenizers import Tokenizer

# Transitions and pairs that a worker keeps before it starts afresh.
KEPT = 750_000

ROOT = 0


class TokenTransducer:
    """Counts the tokens of one word, given in the tokenizer's own byte alphabet."""

    def __init__(self, tokenizer: Tokenizer):
        self.encode = tokenizer.model.tokenize
        self.token_at: dict[int, str] = {}
        self.children: list[dict[str, int]] = [{}]
        for token in tokenizer.get_vocab(with_added_tokens=False):
            node = ROOT
            for byte in token:
                node = self.children[node].setdefault(byte, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.token_at[node] = token
        self.start_afresh()

    def start_afresh(self) -> None:
        start = ((ROOT, "", 0),)
        self.fitting: dict[tuple[str, str], bool] = {}
        self.numbers = {start: 0}
        self.states = [start]
        self.transitions: list[dict[str, tuple[int, int]]] = [{}]
        self.kept = 0

    def fits(self, before: str, token: str) -> bool:
        """Whether two tokens stay as they are side by side; nothing stands before a word's first token."""
        pair = before, token
        if pair not in self.fitting:
            wanted = [before, token] if before else [token]
            self.fitting[pair] = [t.value for t in self.encode(before + token)] == wanted
            self.kept += 1
        return self.fitting[pair]

    def compile(self, state: int, byte: str) -> tuple[int, int]:
        """The next state and the change of the count on reading ``byte``."""
        growing, last, emitted = [], "", 0
        for node, before, behind in self.states[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token_at.get(node)
            if token and not last and self.fits(before, token):
                last, emitted = token, 1 - behind
            if self.children[node]:
                growing.append((node, before, behind))
        after = (*((node, before, behind + emitted) for node, before, behind in growing), (ROOT, last, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            self.transitions.append({})
        self.kept += 1
        self.transitions[state][byte] = number, emitted
        return number, emitted

    def count(self, word: str) -> int:
        if self.kept > KEPT:
            self.start_afresh()
        state = total = 0
        transitions = self.transitions
        for byte in word:
            step = transitions[state].get(byte) or self.compile(state, byte)
            state = step[0]
            total += step[1]
        return total
