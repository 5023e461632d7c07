"""Find licence notices in texts, whole, in part or with changes.

The words of all notices form one suffix automaton.  A text's words are run
through it once, which gives at every word the longest stretch ending there
that some notice holds.  Stretches that can't grow further and are long enough
are chained where they follow one another in the text and in the same notice;
a chain that covers enough of its notice is a find.  Short phrases that name a
licence are states of the same automaton and count wherever they end.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barforge.llm.hashing import prefix_hash, span_hash, text_chunks, word_spans
from barforge.llm.licence_notices import NOTICES, PHRASES
from barforge.sources.tables import read_table

MIN_STRETCH = 4         # words of a notice in a row
MAX_GAP = 30            # words between two stretches of a chain
MIN_SHARE = 0.5         # of a notice's words
_BATCH_TEXTS = 512

_BETWEEN = np.ones(256, bool)       # all but ASCII letters, digits and bytes beyond ASCII
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

SPANS = "array<struct<label: string, phrase: boolean, start: bigint, end: bigint, share: double>>"


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word hashes, texts' first word numbers) of some texts at a time."""
    for _, _, data, offsets in text_chunks(texts):
        start, end, first = word_spans(data, offsets, _BETWEEN)
        yield span_hash(prefix_hash(data), start, end), first


class NoticeAutomaton:
    """Suffix automaton over several word sequences, with each state's place in every one."""

    def __init__(self, phrases: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]]):
        named = [(label, text, True) for label, own in phrases.items() for text in own]
        named += [(label, text, False) for label, own in notices.items() for text in own]
        self.labels = [label for label, _, _ in named]
        self.is_phrase = [phrase for _, _, phrase in named]
        hashes = [own for text in named for own, _ in _words(pa.array([text[1]]))]
        self.lengths = [len(own) for own in hashes]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        self.alone = np.isin(self.vocabulary, [own[0] for own in hashes if len(own) == 1])
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]      # sequence -> one place where the state's words end
        for k, own in enumerate(hashes):
            last = 0
            for at, word in enumerate(np.searchsorted(self.vocabulary, own).tolist(), 1):
                last = self._extend(last, word)
                self.ends[last].setdefault(k, at)
        # Whatever ends with a state's words also ends with its link's.
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__, reverse=True):
            for k, at in self.ends[state].items():
                self.ends[self.link[state]].setdefault(k, at)
        # Phrases that end wherever a state is reached with as many words.
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.step]
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.phrases[state] = self.phrases[self.link[state]] + [
                (self.lengths[k], k) for k, at in self.ends[state].items() if self.is_phrase[k]
                and at == self.lengths[k] and self.length[self.link[state]] < at <= self.length[state]]

    def _state(self, length: int, link: int, step: dict[int, int]) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.step) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly ``state``'s longest words and ``word``; it is made if there is none."""
        longer = self.step[state][word]
        if self.length[longer] == self.length[state] + 1:
            return longer
        exact = self._state(self.length[state] + 1, self.link[longer], dict(self.step[longer]))
        self.ends[exact] = dict(self.ends[longer])
        self.link[longer] = exact
        while state >= 0 and self.step[state].get(word) == longer:
            self.step[state][word] = exact
            state = self.link[state]
        return exact

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, words: Sequence[int], places: Sequence[int]) -> list[tuple[str, bool, int, int, float]]:
        """Finds (label, is a phrase, first word, last word + 1, share) in a text's known words.

        ``places`` are the words' numbers in the text; where they skip one, an
        unknown word stands between.
        """
        found, stretches = [], []
        state = size = 0
        expected = None
        for word, place in zip(words, places):
            before, own = state, size
            if place != expected:
                state = size = 0
            while state and word not in self.step[state]:
                state = self.link[state]
                size = self.length[state]
            if own >= MIN_STRETCH and size < own:
                stretches.append((before, own, expected))
            if word in self.step[state]:
                state, size = self.step[state][word], size + 1
            expected = place + 1
            for length, k in self.phrases[state]:
                if length <= size:
                    found.append((self.labels[k], True, expected - length, expected, 1.0))
        if size >= MIN_STRETCH:
            stretches.append((state, size, expected))
        return found + self._chain(stretches)

    def _chain(self, stretches: list[tuple[int, int, int]]) -> list[tuple[str, bool, int, int, float]]:
        """Chains of (state, words, end in the text) that cover enough of a notice."""
        open_chains: dict[int, list[int]] = {}      # notice -> start, end, words covered, end in the notice
        found = []

        def close(k: int) -> None:
            start, end, covered, _ = open_chains.pop(k)
            if covered >= MIN_SHARE * self.lengths[k]:
                found.append((self.labels[k], False, start, end, covered / self.lengths[k]))

        for state, size, end in stretches:
            for k, at in self.ends[state].items():
                if self.is_phrase[k]:
                    continue
                if k in open_chains:
                    chain = open_chains[k]
                    new = min(size, end - chain[1], at - chain[3])
                    if new > 0 and end - size - chain[1] <= MAX_GAP:
                        open_chains[k] = [chain[0], end, chain[2] + new, at]
                        continue
                    if end - size < chain[1] and size <= chain[2]:
                        continue        # overlaps a longer find
                    close(k)
                open_chains[k] = [end - size, end, size, at]
        for k in list(open_chains):
            close(k)
        return found


def scan_texts(automaton: NoticeAutomaton, texts: pa.Array) -> Iterator[tuple[int, list]]:
    """(number of words, finds by place) of each text, in row order."""
    known = automaton.vocabulary
    for words, first in _words(texts):
        code = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
        hit = known[code] == words if len(known) else np.zeros(len(words), bool)
        # A known word between unknown ones is part of something only if it is a phrase itself.
        beside = np.zeros(len(words) + 2, bool)
        beside[1:-1] = hit
        place = np.flatnonzero(hit)
        place = place[beside[place] | beside[place + 2] | automaton.alone[code[place]]]
        cuts = np.searchsorted(place, first)
        for a, b, start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), first[:-1].tolist(), first[1:].tolist()):
            own = place[a:b]
            found = automaton.scan(code[own].tolist(), (own - start).tolist()) if b > a else []
            yield end - start, sorted(found, key=lambda x: (x[2], x[3], x[0], x[1]))


def find_licences(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: Mapping[str, Sequence[str]] = PHRASES,
                  notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """(id, n_words, spans): one row per input row, with the licence wording it holds.

    A span has its label, whether it is a short phrase, its first word and the
    one after its last (words from 0, runs of letters and digits), and the
    share of the notice that it covers.  Spans come by place; the same place
    can carry several labels.  Null and empty texts have no words; null and
    repeated ids are kept as they are; other columns are ignored.
    """
    automaton = NoticeAutomaton(phrases, notices)       # a few thousand states, set by the notices given

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_TEXTS):
                part = batch.slice(at, _BATCH_TEXTS)
                counts, spans = [], []
                for n_words, found in scan_texts(automaton, part.column("text")):
                    counts.append(n_words)
                    spans.append([dict(zip(("label", "phrase", "start", "end", "share"), x)) for x in found])
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([
                        ("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()),
                        ("end", pa.int64()), ("share", pa.float64())])))], ["id", "n_words", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words bigint, spans {SPANS}").withColumnRenamed("id", id_column)


def _labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document; the score is the largest share of one that it holds."""
    phrases = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["start"])
    return find_licences(spark, read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(phrases).alias("base_labels"), _labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
