"""Byte-pair encoding of whole texts by dynamic programming, and decoding.

The encoding of a prefix of a word is always a prefix of valid token pairs, so it is known by its
last token alone. For every prefix the tokens that end there come from a suffix automaton over
the vocabulary; exactly one of them can stand behind the last token of the shorter prefix it
leaves. Storing that token for each prefix and walking back from the end of the word gives the
ids that merging pair by pair would give, in time that grows with the word's length only.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

# Letters, marks and punctuation whose classes and lower case no Unicode version changes any
# more. Texts of these alone are split here; others by the tokenizer's own, slower splitter.
SETTLED = r"[\x00-˿Ѐ-ԯ‐-‧ぁ-ゖァ-ヺ一-龥가-힣]*"
# Words and token pairs remembered by one Python worker.
REMEMBERED = 400_000
STEPS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


class Automaton:
    """A suffix automaton over strings, which finds those that end at each place of a word."""

    def __init__(self, strings: dict[str, int]):
        self.next, self.link, self.length = [{}], [-1], [0]
        ends = {}
        for text, value in strings.items():
            state = 0
            for symbol in text:
                state = self._extended(state, symbol)
            ends[text] = value
        self.value = [None] * len(self.next)
        for text, value in ends.items():
            state = 0
            for symbol in text:
                state = self.next[state][symbol]
            self.value[state] = value
        # (length, value) of the strings that end each state's own, longest first.
        self.found = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            shorter = self.found[self.link[state]]
            own = self.value[state]
            self.found[state] = shorter if own is None else ((self.length[state], own), *shorter)

    def _state(self, after: dict, link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, symbol: str) -> int:
        """The state that stands for ``state``'s longest string plus ``symbol`` and nothing longer."""
        old = self.next[state][symbol]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(dict(self.next[old]), self.link[old], self.length[state] + 1)
        self.link[old] = new
        while state >= 0 and self.next[state].get(symbol) == old:
            self.next[state][symbol] = new
            state = self.link[state]
        return new

    def _extended(self, last: int, symbol: str) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new, state = self._state({}, 0, self.length[last] + 1), last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, symbol)
        return new

    def ending(self, word: list[str]) -> Iterator[tuple[tuple[int, int], ...]]:
        """For each symbol of ``word``: (length, value) of the strings that end with it, longest first."""
        after, link, length, found = self.next, self.link, self.length, self.found
        state = held = 0
        for symbol in word:
            while state and symbol not in after[state]:
                state = link[state]
                held = length[state]
            if symbol in after[state]:
                state = after[state][symbol]
                held += 1
            # A state's own string is matched only if all of it was read.
            yield found[state if held == length[state] else link[state]]


class WordEncoder(dict):
    """Ids of each word asked for, with as many remembered as fit ``REMEMBERED``."""

    def __init__(self, spec: str):
        super().__init__()
        config = json.loads(spec)
        model = config["model"]
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank, self.pair_rank, self.parts = {}, {}, {}
        for n, (left, right) in enumerate(merges):
            a, b, whole = self.vocab[left], self.vocab[right], self.vocab[left + right]
            if whole in self.parts or max(self.rank.get(a, -1), self.rank.get(b, -1)) >= n:
                raise ValueError("merges must build each token once, after its parts")
            self.pair_rank[a, b], self.rank[whole], self.parts[whole] = n, n, (a, b)
        self.fits = {}
        sound = {}
        for token, i in self.vocab.items():
            a, b = self.parts.get(i, (None, None))
            # A token whose own text is encoded in another way never occurs.
            if i not in self.parts or (a in sound and b in sound and self._pair_stands(a, b, self.rank[i])):
                sound[i] = token
        self.tokens = Automaton({self._symbols(token): i for i, token in sound.items()})
        self.bytes = {b: c for b, c in zip(range(256), _byte_letters())}

    def _symbols(self, token: str) -> str:
        """A token with its last letter and word end as one symbol."""
        return token[:-len(self.end) - 1] + _closing(token[-len(self.end) - 1]) if self.end and token.endswith(
            self.end) and len(token) > len(self.end) else token

    def _pair_stands(self, left: int, right: int, below: float = float("inf")) -> bool:
        """Whether merging keeps a boundary between these tokens, looking at merges before ``below``.

        The merges inside both tokens are undone, latest first. The boundary falls if the tokens
        then beside it would have been merged before the one undone last; of equal merges the left
        one comes first.
        """
        limit = below
        while True:
            if self.pair_rank.get((left, right), limit) < limit:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                left, limit = self.parts[left][1], a
            else:
                # The pair across the boundary lies left of this merge and wins a tie.
                right, limit = self.parts[right][0], b + 0.5

    def __missing__(self, word: str) -> tuple[int, ...]:
        text = [self.bytes[b] for b in word.encode()]
        if self.end:
            text[-1] = _closing(text[-1])
        last, size, fits = [None], [0], self.fits
        for at, found in enumerate(self.tokens.ending(text), 1):
            for length, token in found:
                before = last[at - length]
                if before is None:
                    break
                stands = fits.get((before, token))
                if stands is None:
                    if len(fits) >= REMEMBERED:
                        fits.clear()
                    stands = fits[before, token] = self._pair_stands(before, token)
                if stands:
                    break
            last.append(token)
            size.append(length)
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= size[at]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = tuple(reversed(ids))
        return ids


def _closing(letter: str) -> str:
    """The symbol for a letter that ends a word."""
    return chr(ord(letter) + 0x10000)


def _byte_letters() -> list[str]:
    """A printable letter for each byte: itself where it has one, else the next from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class TextEncoder:
    """Splits texts as a tokenizer file says and encodes their words."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        # STEPS, which the file must name, are rebuilt here rather than loaded with the whole vocabulary.
        split, letters = config["pre_tokenizer"]["pretokenizers"]
        if config["normalizer"]["normalizers"] != STEPS or (split["type"], split["behavior"], split["invert"]) != (
                "Split", "Removed", True) or letters["type"] != "ByteLevel":
            raise ValueError("not a lower-case word tokenizer with byte letters")
        pattern = split["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.settled = regex.compile(SETTLED)
        self.normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()])
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.special = {t["content"]: (t["id"],) for t in config["added_tokens"]}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({names or '(?!)'})")
        self.known = WordEncoder(spec)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self.settled.fullmatch(text):
            # Lower case goes letter by letter: a sigma that ends a word is like any other.
            return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def ids(self, text: str) -> list[int]:
        out = []
        for n, piece in enumerate(self.marks.split(text)):
            # Every second piece is the name of a special token.
            out.extend(self.special[piece] if n % 2 else chain.from_iterable(map(self.known.__getitem__, self._split(piece))))
        return out


@functools.lru_cache(maxsize=1)
def _encoder(spec: str) -> TextEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return TextEncoder(spec)


class Bpe:
    """The tokenizer in the file ``path``, which the driver reads and sends to the executors.

    ``encode`` gives a text's ids and ``decode`` the text of ids, with a blank between tokens. NULL and
    empty texts have no ids, and no ids give an empty text. Names of special tokens inside a text
    stand for these tokens.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            spec = file.read()
        config = json.loads(spec)
        TextEncoder(spec)  # an unsuitable file fails here, not in a task
        self._spec = spark.sparkContext.broadcast(spec)
        texts = {i: t for t, i in config["model"]["vocab"].items()} | {t["id"]: t["content"] for t in config["added_tokens"]}
        self._texts = json.dumps([texts.get(i) for i in range(max(texts) + 1)])

    def encode(self, text: Column | str) -> Column:
        shared = self._spec

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(shared.value)
            for texts in batches:
                # One text at a time becomes Arrow data, so that no batch's ids are held as Python numbers.
                ids = [pa.array(encoder.ids(t.as_py() or ""), pa.int32()) for t in texts]
                ends = [0]
                for i in ids:
                    ends.append(ends[-1] + len(i))
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays([pa.array([], pa.int32()), *ids]))

        return F.arrow_udf(run, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        texts = F.from_json(F.lit(self._texts), "array<string>")  # worked out once, when the query is planned
        return F.coalesce(F.array_join(F.transform(ids, lambda i: F.get(texts, i)), " "), F.lit(""))
