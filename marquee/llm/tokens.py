"""Exact token counts at every prefix of a text, for a byte-level BPE tokenizer.

The last token of each prefix follows from the last tokens of shorter prefixes: it is the
one token that ends there and that the tokenizer would leave beside the token before it.
One pass over a word thus gives the count at each of its prefixes, and questions about
truncation and budgets are answered from the stored counts, without encoding again.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import documents

#: How a byte-level tokenizer cuts text into words before it merges bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
COUNTED = "n_tokens long, fits long"
#: Words and pairs of tokens that a worker remembers before it starts anew.
_REMEMBERED = 600_000


def _byte_of_letter() -> dict[str, int]:
    """Tokenizer files write each byte as one letter: printable Latin-1 as itself, the others
    in order as the letters from U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounts:
    """Token counts at every prefix. ``definition`` is the text of a ``tokenizers`` JSON file
    with a byte-level BPE model."""

    def __init__(self, definition: str):
        told, letter = json.loads(definition), _byte_of_letter()
        spell = lambda token: bytes(letter[c] for c in token)
        self.tokens = {spell(t) for t in told["model"]["vocab"] if all(c in letter for c in t)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"])
        self.pairs = [(spell(a), spell(b)) for a, b in pairs]
        self.rank = {pair: i for i, pair in enumerate(self.pairs)}
        self.made = {a + b: i for i, (a, b) in reversed(list(enumerate(self.pairs)))}
        self.longest = max(map(len, self.tokens))
        special = [regex.escape(t["content"]) for t in told.get("added_tokens", [])]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.word, self.counts, self.last = b"", [0], [b""]
        self.stays: dict[tuple[bytes, bytes], bool] = {}
        self.ends: dict[bytes, list] = {}
        self.starts: dict[bytes, list] = {}
        self.whole = {t["content"]: 1 for t in told.get("added_tokens", [])}
        self.total = dict(self.whole)

    def merge(self, text: bytes) -> list[bytes]:
        """Encode a short text by merging its pairs in the order of their rank."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            if (best := min(ranks)) == len(self.rank):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one side of a token while it is merged, the token first, each
        with the rank of the merge that takes it up."""
        parts, taken = [], len(self.rank)
        while token:
            parts.append((token, taken))
            taken = self.made.get(token, -1)
            token = self.pairs[taken][side] if taken >= 0 else b""
        return parts

    def _stay(self, before: bytes, token: bytes) -> bool:
        """Whether the tokenizer leaves the two tokens as they are when they stand together: no
        merge across their border comes before those that take up its two parts. Of equal
        merges, the left one is made first."""
        if not before:
            return self.merge(token) == [token]
        if (left := self.ends.get(before)) is None:
            left = self.ends[before] = self._edge(before, 1)
        if (right := self.starts.get(token)) is None:
            right = self.starts[token] = self._edge(token, 0)
        rank = self.rank
        for a, a_taken in left:
            for b, b_taken in right:
                if (r := rank.get((a, b))) is not None and r < a_taken and r <= b_taken:
                    return False
        return True

    def of_bytes(self, word: bytes) -> list[int]:
        """Counts at every byte of a word, from none to all; a prefix is encoded as if the word
        ended there. What the word shares with the one asked for before is not done again."""
        same = len(os.path.commonprefix((self.word, word)))
        counts, last = self.counts[: same + 1], self.last[: same + 1]
        tokens, stays, longest = self.tokens, self.stays, self.longest
        for end in range(same + 1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                token = word[start:end]
                if token in tokens:
                    pair = last[start], token
                    if (stay := stays.get(pair)) is None:
                        if len(stays) >= _REMEMBERED:
                            stays.clear()
                        stay = stays[pair] = self._stay(*pair)
                    if stay:
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
            else:
                raise ValueError(f"no token ends at byte {end} of {word[:80]!r}")
        self.word, self.counts, self.last = word, counts, last
        return counts

    def learn(self, words: set[str]) -> None:
        """Count new words in sorted order, in which neighbours share most of their letters."""
        if len(self.total) + len(words) > _REMEMBERED:
            self.total = dict(self.whole)
        for word in sorted(words.difference(self.total)):
            self.total[word] = self.of_bytes(word.encode("utf-8", "replace"))[-1]

    def of_word(self, word: str) -> int:
        if (n := self.total.get(word)) is None:
            n = self.of_bytes(word.encode("utf-8", "replace"))[-1]
        return n

    def _ordinary(self, text: str) -> list[int]:
        """Counts at every character of a text without special tokens."""
        counts, base, space, before_space = [0], 0, "", 0
        for word in WORDS.findall(text):
            by_byte = self.of_bytes(word.encode("utf-8", "replace"))
            ends = accumulate(len(c.encode("utf-8", "replace")) for c in word)
            inside = [base + by_byte[end] for end in ends]
            if word in ("'re", "'ve", "'ll"):  # cut short, these are a quote and a letter
                inside[1] = base + 2
            if space and word[0].isspace():  # white space that a text ends with is one word
                inside[0] = before_space + self.of_word(space + word[0])
            if word.isspace():
                before_space, space = (before_space, space + word) if space else (base, word)
            else:
                space = ""
            counts += inside
            base += by_byte[-1]
        return counts

    def of_text(self, text: str) -> list[int]:
        """Tokens of ``text[:i]`` for every ``i`` from 0 to its length."""
        counts, at = [0], 0
        for found in self.special.finditer(text) if self.special else ():
            # until its last character is there, a special token is ordinary text
            inside = self._ordinary(text[at : found.end() - 1])
            base = counts.pop()
            counts += [base + n for n in inside]
            counts.append(base + inside[found.start() - at] + 1)
            at = found.end()
        base = counts.pop()
        return counts + [base + n for n in self._ordinary(text[at:])]

    def _words(self, text: str) -> list[str]:
        """Words and special tokens of a text."""
        words, at = [], 0
        for found in self.special.finditer(text) if self.special else ():
            words += WORDS.findall(text[at : found.start()])
            words.append(found.group())
            at = found.end()
        return words + WORDS.findall(text[at:] if at else text)

    def budgets(self, texts: list[str], limit: int) -> Iterator[tuple[int, int]]:
        """For each text all its tokens, and the characters of its longest run of whole words
        from the start that has at most ``limit`` tokens."""
        cut = [self._words(text) for text in texts]
        self.learn(set().union(*cut))
        for text, words in zip(texts, cut):
            counts = list(accumulate(map(self.of_word, words), initial=0))
            if counts[-1] <= limit:
                yield counts[-1], len(text)
            else:
                yield counts[-1], sum(map(len, words[: bisect_right(counts, limit) - 1]))


@lru_cache(maxsize=1)
def _counter(definition: str) -> PrefixCounts:
    """Kept by a worker from one task to the next."""
    return PrefixCounts(definition)


def _parts(texts: pd.Series, chars: int = 3_000_000) -> Iterator[list[str]]:
    """Texts in lists of about so many characters, null as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def _definition(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as file:
        return file.read()


def token_counts(text: Column, tokenizer: str, limit: int = 512) -> Column:
    """Struct of ``n_tokens`` and ``fits``, the number of characters, up to the end of a word,
    that have at most ``limit`` tokens. ``tokenizer`` is the path of a byte-level BPE file of
    the ``tokenizers`` library, read here and sent to the tasks. No tokens are added; special
    tokens written in a text count as one. A null text is an empty one and has none."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(_definition(tokenizer))

    @F.pandas_udf(COUNTED)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = _counter(shared.value)
        for texts in batches:
            rows = [row for part in _parts(texts) for row in counts.budgets(part, limit)]
            yield pd.DataFrame(rows, columns=["n_tokens", "fits"])

    return count(text)


def prefix_token_counts(text: Column, tokenizer: str) -> Column:
    """Array of the exact token count at every character of a text, from 0 to its length."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(_definition(tokenizer))

    @F.pandas_udf("array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _counter(shared.value)
        for texts in batches:
            yield pd.Series([counts.of_text(t or "") for t in texts])

    return count(text)


def document_tokens(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, whether they exceed 512, and how much of the text fits."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = documents(spark, location).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(F.col("text"), tokenizer).alias("counted"),
    )
    return counted.select(
        "doc_id", "n_bytes", "counted.n_tokens", (F.col("counted.n_tokens") > 512).alias("over_limit"), "counted.fits"
    )
