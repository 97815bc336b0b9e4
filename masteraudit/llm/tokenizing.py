"""Token ids and token counts of whole texts, word by word.

Both classes read a tokenizer's own definition and look at every distinct
piece of text once.  A text is cut only where the tokenizer's own word pattern
always ends a word, so the pieces' tokens joined together are the tokens of the
whole text.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache, reduce
from pathlib import Path

from tokenizers import Tokenizer

from masteraudit.llm.transducer import TokenTransducer

# Letters of Western European languages, and ASCII digits and signs.  The
# apostrophe is missing: it starts contractions, which belong to no run.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
SIGNS = "!-&(-@[-`{-~"

# How many distinct pieces a worker remembers before it starts afresh, and how
# long a piece may be to be worth remembering.
REMEMBERED = 750_000
LONGEST_REMEMBERED = 64


def tokenizer_file(folder: str, name: str) -> str:
    """The definition of a tokenizer, read where the job starts and sent along with its tasks."""
    return Path(folder, name).read_text(encoding="utf-8")


class _Pieces(dict):
    """What is found for a piece of text, asked once for each distinct piece."""

    def __init__(self, ask):
        super().__init__()
        self.ask = ask

    def __missing__(self, piece):
        if len(piece) > LONGEST_REMEMBERED:
            return self.ask(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[piece] = self.ask(piece)
        return found


class TokenIds:
    """Token ids, as bytes, for a tokenizer that ignores case and white space.

    Every id takes ``width`` bytes, low byte first.
    """

    simple = re.compile(rf"[{LETTERS}{SIGNS}\s]*", re.ASCII)
    runs = re.compile(rf"[{LETTERS}]+|[{SIGNS}]+")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.kind = "H" if self.width == 2 else "I"
        self.pieces = _Pieces(self._ask)

    def _ask(self, piece: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str) -> bytes:
        if "<|" not in text and self.simple.fullmatch(text):
            return b"".join(map(self.pieces.__getitem__, self.runs.findall(text.lower())))
        # Only ASCII white space is surely white space to the tokenizer too.
        return b"".join(map(self.pieces.__getitem__, re.findall(r"[^ \t-\r]+", text)))


class TokenCounter:
    """Counts tokens of a byte-level tokenizer with a transducer, once for each distinct piece of text.

    Pieces are runs of letters, runs of signs and white space, each with the
    space before it.  A piece surely starts wherever a space follows another
    character.

    A long text is cut into chunks anywhere.  What a chunk adds to the count is
    its state map ``(head, emitted, tail)``: text that completes whatever
    came before, tokens emitted between two sure starts, and text left over.  A
    chunk without a sure start is all head, with no tail.  State maps compose
    associatively, so any grouping of the chunks gives the same count.
    """

    simple = re.compile(rf"[{LETTERS}{SIGNS} \n]*", re.ASCII)
    runs = re.compile(rf" ?[{LETTERS}]+| ?[{SIGNS}]+|\s+(?!\S)|\s+")
    starts = re.compile(r"(?<=\S) ")
    chunk = 1 << 16

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.words = tokenizer.pre_tokenizer.pre_tokenize_str
        self.transducer = TokenTransducer(tokenizer)
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        # A special string is one token and parts the words beside it.
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.emits = _Pieces(self._count)

    def _count(self, piece: str) -> int:
        parts = self.special.split(piece)
        return len(parts) - 1 + sum(self.transducer.count(word) for part in parts for word, _ in self.words(part))

    def emitted(self, text: str) -> int:
        """Tokens of a text that begins and ends at a sure start."""
        if "<|" not in text and self.simple.fullmatch(text):
            return sum(map(self.emits.__getitem__, self.runs.findall(text)))
        at = [0, *(m.start() for m in self.starts.finditer(text)), len(text)]
        return sum(self.emits[text[a:b]] for a, b in zip(at, at[1:]))

    def state_map(self, chunk: str) -> tuple[str, int, str | None]:
        first = self.starts.search(chunk)
        if first is None:
            return chunk, 0, None
        last = chunk.rfind(" ")
        while last > first.start() and chunk[last - 1].isspace():
            last = chunk.rfind(" ", 0, last)
        last = max(last, first.start())
        return chunk[: first.start()], self.emitted(chunk[first.start() : last]), chunk[last:]

    def compose(self, a: tuple[str, int, str | None], b: tuple[str, int, str | None]) -> tuple[str, int, str | None]:
        if a[2] is None:
            return a[0] + b[0], b[1], b[2]
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.emitted(a[2] + b[0]) + b[1], b[2]

    def __call__(self, text: str) -> int:
        if len(text) <= self.chunk:
            return self.emitted(text)
        maps = [self.state_map(text[i : i + self.chunk]) for i in range(0, len(text), self.chunk)]
        while len(maps) > 1:
            maps = [reduce(self.compose, maps[i : i + 2]) for i in range(0, len(maps), 2)]
        head, emitted, tail = maps[0]
        return self.emitted(head) + emitted + self.emitted(tail or "")


@lru_cache(maxsize=1)
def token_ids(definition: str) -> TokenIds:
    """One ``TokenIds`` for all tasks of a Python worker, which keeps what earlier tasks asked."""
    return TokenIds(definition)


@lru_cache(maxsize=1)
def token_counter(definition: str) -> TokenCounter:
    """One ``TokenCounter`` for all tasks of a Python worker."""
    return TokenCounter(definition)
