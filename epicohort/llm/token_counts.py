"""Exact token counts for every prefix of a text, so that truncation needs no second encoding.

The tokenizer is a byte-pair encoding with word ends: a text is normalised, cut into words, and
each word is merged on its own. One property makes prefixes cheap: the encoding of a string without
its last token is the encoding of that shorter string. So the count of a prefix is one more than
that of a shorter prefix, namely the one whose last token does not merge with the token between the
two. Going through a word once from left to right gives the counts of all its prefixes.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicohort.llm.tables import list_array, steps

#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0  -     　"
#: A run of other characters with the white space after it.
PIECE = re.compile(f"[^{SPACE}]+[{SPACE}]*|[{SPACE}]+")
SPACES = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c))
SIGNS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
#: Distinct pieces and words that a Python worker remembers, the longest of them, and the tokens
#: remembered behind each token.
REMEMBERED, LONGEST, PAIRS = 800_000, 64, 10_000
NEVER = 1 << 60


class Remembered(dict):
    """Results of a function by its argument, a string; long arguments are computed each time."""

    def __init__(self, function: Callable, size: int) -> None:
        self.function, self.limit = function, size

    def __missing__(self, key: str):
        found = self.function(key)
        if len(key) <= LONGEST:
            if len(self) >= self.limit:
                self.clear()
            self[key] = found
        return found


class PrefixCounter:
    """Token counts of all prefixes of a text, for one tokenizer definition (its JSON text)."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.normalizers import NFC
        from tokenizers.pre_tokenizers import ByteLevel

        spec = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self.normal, self.words, self.nfc = tokenizer.normalizer, tokenizer.pre_tokenizer, NFC()
        self.end = spec["model"]["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in pairs}
        self.vocabulary = spec["model"]["vocab"]
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.pieces = Remembered(self.piece, REMEMBERED)
        self.known = Remembered(self._known, REMEMBERED)
        every = len(self.vocabulary) + 1
        self.inside = Remembered(lambda left: Remembered(lambda right: not left or self.apart(left, right), PAIRS), every)
        self.ending = Remembered(lambda left: Remembered(lambda right: not left or self.apart(left, right + self.end), PAIRS), every)
        self.whole = lru_cache(None)(self._whole)
        #: What each string is: 1 a token inside a word, 2 one at its end, 0 only the end of tokens.
        self.endings: dict[str, int] = {}
        for token in self.vocabulary:
            if self.whole(token):
                body = token.removesuffix(self.end)
                self.endings[body] = self.endings.get(body, 0) | (1 if body == token else 2)
                for i in range(1, len(body)):
                    self.endings.setdefault(body[i:], 0)

    def apart(self, left: str, right: str, until: int = NEVER) -> bool:
        """Whether no merge joins the two tokens' edges before merge number ``until``.

        An edge piece exists until its own token's next merge takes it. The leftmost of equal
        merges goes first, hence the two kinds of comparison.
        """
        a, a_until = left, until
        while True:
            b, b_until = right, until
            while True:
                if (at := self.rank.get((a, b), NEVER)) < a_until and at <= b_until:
                    return False
                if b not in self.parts:
                    break
                b_until, b = self.rank[self.parts[b]], self.parts[b][0]
            if a not in self.parts:
                return True
            a_until, a = self.rank[self.parts[a]], self.parts[a][1]

    def _whole(self, token: str) -> bool:
        """Whether the merges really build ``token`` from its characters."""
        if token not in self.parts:
            return token in self.vocabulary
        left, right = self.parts[token]
        return self.whole(left) and self.whole(right) and self.apart(left, right, self.rank[left, right])

    def word(self, word: str, stops: list[int]) -> list[int]:
        """The counts of the prefixes of ``word`` that end at ``stops``, each taken as a word.

        For each prefix, seen as the beginning of a longer word, ``counts`` has its number of
        tokens, ``inside`` and ``ending`` what may follow its last token. Candidates for a last token grow to
        the left until no token ends like them.
        """
        endings, wanted, out = self.endings, set(stops), []
        counts, inside, ending = [0], [self.inside[""]], [self.ending[""]]
        for stop in range(1, len(word) + 1):
            count = whole = 0
            token = ""
            for start in range(stop - 1, -1, -1):
                part = word[start:stop]
                kind = endings.get(part)
                if kind is None:
                    break
                if kind & 1 and not count and inside[start][part]:
                    count, token = counts[start] + 1, part
                if kind & 2 and not whole and ending[start][part]:
                    whole = counts[start] + 1
                if count and whole:
                    break
            counts.append(count)
            inside.append(self.inside[token])
            ending.append(self.ending[token])
            if stop in wanted:
                out.append(whole)
        return out

    def _known(self, word: str) -> bytes:
        """The changes of the count along one lower-case word or run of signs."""
        mapped = self.bytes.pre_tokenize_str(word)[0][0]
        stops = accumulate(len(c.encode()) for c in word) if len(mapped) > len(word) else range(1, len(word) + 1)
        counts = self.word(mapped, list(stops))
        return array("i", map(sub, counts, [0, *counts])).tobytes()

    def _plain(self, piece: str) -> np.ndarray:
        normal = self.normal.normalize_str(piece)
        out, done, at = np.zeros(len(normal), dtype=np.int64), 0, 0
        for word, (start, stop) in self.words.pre_tokenize_str(normal):
            part = normal[start:stop]
            sizes = np.cumsum([len(c.encode()) for c in part]).tolist()
            counts = self.word(word, sizes)
            if len(part) > 1 and part[0] == "'" and part[1].isalpha():
                # A contraction that is cut short is an apostrophe and a word of its own.
                for k in range(2, len(part)):
                    counts[k - 1] = counts[0] + self.word(word[1 : sizes[k - 1]], [sizes[k - 1] - 1])[0]
            out[at:start] = done
            out[start:stop] = np.array(counts) + done
            done, at = int(out[stop - 1]), stop
        out[at:] = done
        if len(normal) != len(piece):  # a letter whose lower case is two characters
            out = out[np.minimum(np.cumsum([len(c.lower()) for c in piece]), len(normal)) - 1]
        return out

    def piece(self, piece: str) -> bytes:
        """The changes of the count at each character of a piece of text, as 32-bit integers."""
        body = piece.rstrip(SPACES)
        core = body.rstrip(SIGNS)
        if core.isalpha() and "İ" not in core and "Σ" not in core:
            # The usual piece: one word, perhaps with signs behind it.
            tail = self.known[body[len(core) :]] if len(core) < len(body) else b""
            return self.known[core.lower()] + tail + bytes(4 * (len(piece) - len(body)))
        parts, start, done = [], 0, 0
        for m in self.special.finditer(body):
            counts = self._plain(body[start : m.end()])
            counts[-1] = (counts[m.start() - start - 1] if m.start() > start else 0) + 1
            parts.append(counts + done)
            start, done = m.end(), done + int(counts[-1])
        if start < len(body):
            parts.append(self._plain(body[start:]) + done)
        counts = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
        out = np.zeros(len(piece), dtype=np.int32)
        out[: len(counts)] = np.diff(counts, prepend=0)
        return out.tobytes()

    def changes(self, text: str) -> bytes:
        """:meth:`piece` for a whole text; pieces that were met before are looked up."""
        if not text.isascii() and not unicodedata.is_normalized("NFC", text):
            text = "".join(x if self.special.fullmatch(x) else self.nfc.normalize_str(x) for x in re.split(f"({self.special.pattern})", text) if x)
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))


@lru_cache(1)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The exact token count of every prefix of every text.

    Returns ``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``prefix_tokens``, an array whose i-th
    entry counts the tokens of the text's first i characters (of its composed form, NFC; most texts
    are in it already). Counts are those of the tokenizer library without added tokens; the strings
    of special tokens in a text count as these tokens.

    A null or empty text has no tokens and an empty array. Repeated rows and null keys are kept
    as they are; other columns are ignored. ``tokenizer_file`` is read once, where the job starts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in steps(batches, "_text"):
            texts = batch.column("_text")
            changes = [np.frombuffer(counter.changes(t), dtype=np.int32) if t else np.zeros(0, dtype=np.int32) for t in texts.to_pylist()]
            counts = [np.cumsum(c, dtype=np.int32) for c in changes]
            yield pa.record_batch(
                {
                    "key": batch.column("_key"),
                    "n_bytes": pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                    "n_tokens": pa.array([int(c[-1]) if len(c) else 0 for c in counts], type=pa.int64()),
                    "prefix_tokens": list_array(np.concatenate(counts), np.array([len(c) for c in counts]), pa.int32()),
                }
            )

    kind = rows.schema["_key"].dataType.simpleString()
    out = rows.mapInArrow(count, f"key {kind}, n_bytes bigint, n_tokens bigint, prefix_tokens array<int>")
    return out.withColumnRenamed("key", key)


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """How many characters a text can keep so that it has at most ``budget`` tokens.

    The count can fall as a word goes on, so this looks for the last prefix that fits.
    """
    fits = F.reverse(F.transform(prefix_tokens, lambda n: n <= budget))
    at = F.array_position(fits, True)
    return F.when(at == 0, 0).otherwise(F.size(prefix_tokens) - at + 1)
