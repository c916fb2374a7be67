"""License notices in texts, found by how well known notices help to compress them.

What follows a cue such as "licensed" is compressed on its own, and once with the known texts of each
license as a raw dictionary. The licenses whose texts help most are then compared word by word, and one is
named only if the wording fits it and no other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicohort.llm.license_texts import FILLERS, NOTICES, STATED, STATEMENTS, TELLING
from epicohort.llm.tables import steps

#: What every notice has some of.
HINTS = ("licens", "licenc", "permission", "redistribut", "released under", "distributed under", "available under", "published under", "provided under", "source code form", "copyright notice")
CUES = re.compile("|".join(HINTS), re.IGNORECASE)
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?: (?:AND|OR|WITH) [\w.+-]+)*)")
SENTENCE_END = re.compile(r"[.!?]\s+|\n\s*\n")
NUMBER = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)?\+?")
EDGES = " \t.,;:!?\"'`()[]{}<>*#/|=_%-“”‘’"
#: Words looked at from a cue on, and characters before it in which its sentence may begin.
WINDOW, BEFORE = 400, 400
#: Least words of a notice's part, differing words allowed among ten, and words by which a gap may be filled.
LEAST, DIFFERENT, GAP = 12, 0.1, 6
#: A part with so few differences has a run of this many words without any.
RUN = 5
#: Licenses are compared word by word if they save at least this share of what the best one saves.
NEAR_BEST = 0.5


class Word(NamedTuple):
    text: str
    start: int
    stop: int


class Notice(NamedTuple):
    license: str
    start: int
    stop: int
    saved: float
    differences: str


def _words(text: str, start: int = 0) -> Iterator[Word]:
    """Words in lower case without the punctuation around them; comment signs are none."""
    for m in re.compile(r"\S+").finditer(text, start):
        if word := m[0].strip(EDGES).lower():
            number = NUMBER.fullmatch(word)
            yield Word(number[1] if number else word, m.start(), m.end())


def _plain(text: str) -> list[str]:
    return [w.text for w in _words(text)]


def _name(words: list[str]) -> list[str]:
    return [w for w in words if w not in FILLERS]


@lru_cache(1)
def _known() -> list[tuple[str, list[str], list[list[str]], object]]:
    """Per license: its identifier, the words of its notice, its names, and a compressor that knows all its texts."""
    import zstandard

    out = []
    for license, stated in STATED.items():
        names = [license, *stated]
        notice = _plain(NOTICES.get(license, ""))
        texts = " ".join([*(" ".join(_plain(s.format(n))) for n in names for s in STATEMENTS), *notice])
        dictionary = zstandard.ZstdCompressionDict(texts.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        out.append((license, notice, [_name(_plain(n)) for n in names], zstandard.ZstdCompressor(level=3, dict_data=dictionary)))
    return out


def _savings(words: list[Word]) -> dict[str, float]:
    """The share of the words' compressed size that each license's texts save, for those that save much."""
    import zstandard

    data = " ".join(w.text for w in words).encode("utf-8", "surrogatepass")
    alone = len(zstandard.ZstdCompressor(level=3).compress(data))
    saved = {license: 1 - len(compressor.compress(data)) / alone for license, _, _, compressor in _known()}
    best = max(saved.values())
    return {k: v for k, v in saved.items() if v > 0 and v >= NEAR_BEST * best}


def _runs(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(RUN))))


@lru_cache(64)
def _runs_of(license: str) -> set[tuple[str, ...]]:
    return _runs(_plain(NOTICES[license]))


def _telling(word: str) -> bool:
    return word in TELLING or word[0].isdigit()


def _part(notice: list[str], words: list[str]) -> tuple[int, int, float, list[str]] | None:
    """The stretch of ``words`` that repeats a part of a notice: its bounds, the part's share of the notice, and the
    differences, -missing and +added words."""
    runs = [r for r in SequenceMatcher(None, notice, words, autojunk=False).get_matching_blocks() if r.size]
    if not runs:
        return None
    first = last = max(range(len(runs)), key=lambda i: runs[i].size)
    close = lambda a, b: b.a - a.a - a.size <= GAP and b.b - a.b - a.size <= GAP
    while first and close(runs[first - 1], runs[first]):
        first -= 1
    while last + 1 < len(runs) and close(runs[last], runs[last + 1]):
        last += 1
    different = []
    for a, b in zip(runs[first:last], runs[first + 1 : last + 1]):
        different += [f"-{w}" for w in notice[a.a + a.size : b.a]] + [f"+{w}" for w in words[a.b + a.size : b.b]]
    start, stop = runs[first].b, runs[last].b + runs[last].size
    if stop - start < LEAST or len(different) > DIFFERENT * (stop - start) or any(_telling(d[1:]) for d in different):
        return None
    return start, stop, (runs[last].a + runs[last].size - runs[first].a) / len(notice), different


def _notice(words: list[Word], savings: dict[str, float]) -> Notice | None:
    """The notice that the words repeat, as a whole or in a part that no other notice has."""
    plain, found = [w.text for w in words], []
    runs = _runs(plain)
    for license, notice, _, _ in _known():
        if license in savings and notice and not runs.isdisjoint(_runs_of(license)) and (part := _part(notice, plain)):
            start, stop, share, different = part
            found.append((share < 0.95, -(stop - start) if share >= 0.95 else 0, len(different), license, start, stop, " ".join(different)))
    found.sort()
    if not found or len(found) > 1 and found[0][:3] == found[1][:3]:
        return None
    *_, license, start, stop, different = found[0]
    return Notice(license, words[start].start, words[stop - 1].stop, savings[license], different)


def _statement(words: list[Word], text: str, savings: dict[str, float]) -> Notice | None:
    """The license that the words say something is under, by one of its exact names."""
    for at, word in enumerate(words):
        if word.text != "under" and not re.fullmatch(r"\W*licen[sc]e:", text[word.start : word.stop], re.IGNORECASE):
            continue
        rest = [w for w in words[at + 1 : at + 16] if w.text not in FILLERS]
        found = [(len(name), license) for license, _, names, _ in _known() if license in savings for name in names if [w.text for w in rest[: len(name)]] == name]
        size, license = max(found, default=(0, ""))
        if size and not any(_telling(w.text) for w in rest[size : size + 1]):
            last = words.index(rest[size - 1])
            while last + 1 < len(words) and words[last + 1].text in ("license", "licence", "international", "universal"):
                last += 1
            return Notice(license, words[0].start, words[last].stop, savings[license], "")
    return None


def find_notices(text: str) -> Iterator[Notice]:
    """All license notices of a text in their order."""
    low, done = text.lower(), 0
    if not any(h in low for h in HINTS):
        return
    while cue := CUES.search(text, done):
        begin = max(done, cue.start() - BEFORE)
        for end in SENTENCE_END.finditer(text, begin, cue.start()):
            begin = end.end()
        if tag := TAG.search(text, begin, min(len(text), cue.end() + 200)):
            yield Notice(tag[1], tag.start(), tag.end(), max(_savings([*_words(tag[0])]).values(), default=0.0), "")
            done = tag.end()
            continue
        words = [*islice(_words(text, begin), WINDOW)]
        stop = SENTENCE_END.search(text, cue.end())
        line = text.rfind("\n", begin, cue.start())
        sentence = [w for w in words if line < w.start < (stop.start() + 1 if stop else len(text))]
        found = _notice(words, _savings(words)) or _statement(sentence, text, _savings(sentence)) if sentence else None
        if found:
            yield found
        done = max(cue.end(), found.stop if found else 0)


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every license notice in every text.

    Returns ``key``, ``license``, ``start`` (characters before the notice), ``notice``, ``saved`` (0 to 1: how much smaller
    the known texts make it) and ``differences`` from the known wording, empty if there are none. A notice may run over
    several lines, with comment signs. Machine-readable tags give the license as they state it. Words that fit several
    licenses name none. Texts without notices, null and empty ones have no rows; repeated rows are scanned each.
    Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "_text"):
            at, out = [], []
            for i, whole in enumerate(batch.column("_text").to_pylist()):
                for n in find_notices(whole or ""):
                    at.append(i)
                    out.append((n.license, n.start, whole[n.start : n.stop], n.saved, n.differences))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").take(pa.array(at)), *[pa.array(c, type=t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.string(), pa.float64(), pa.string()))]],
                    names=["key", "license", "start", "notice", "saved", "differences"],
                )

    return rows.mapInArrow(scan, f"key {kind}, license string, start bigint, notice string, saved double, differences string").withColumnRenamed("key", key)
