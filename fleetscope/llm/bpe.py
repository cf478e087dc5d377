"""Byte-pair encoding by a deterministic automaton over tokens.

A merge list says which token sequences can stand in an encoded word. The
automaton that accepts exactly those sequences is built from the one that
accepts any sequence of single symbols, with one gadget for each merge
``u v -> w`` in order: the state reached by ``u`` is split off without its arc
``v``, and every state with an arc ``u`` gets an arc ``w`` that leads where
``v`` led. Only the gadgets' edits are kept; an arc is looked up through them
the first time it is asked for and stands in the transition table from then on.

A word has exactly one accepted sequence, and so does each of its prefixes.
The run goes from left to right and keeps, for every position, the one arc by
which it can be reached; the time is linear in the word's length. Decoding
writes the labels of the arcs taken.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import pyarrow as pa
import regex
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import slices, table, texts_of, tokenizer_file

END = "</w>"
# White space by Unicode's property; str.split() also cuts at 1C to 1F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = regex.compile(f"[^{SPACE}]+")
SEPARATORS = regex.compile("[\x1c-\x1f]")
# How the vocabulary splits a lower-cased text into words.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
STOP = "\n"  # a word's end as one symbol
MAX_CACHED = 500_000
MAX_ARCS = 1_000_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeAutomaton:
    """The automaton of a merge list; ``encode`` gives a word's token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.vocabulary = vocabulary
        self.parts: dict[str, tuple[str, str]] = {}
        self.made_at: dict[str, int] = {}
        self.cut: dict[tuple[str, str], int] = {}
        self.table: dict[int, bool] = {}
        for at, (left, right) in enumerate(merges):
            if left + right not in self.made_at and self._arc(left, right, at):
                self.parts[left + right] = (left, right)
                self.made_at[left + right] = at
                self.cut[left, right] = at
        symbols = [s for s in vocabulary if len(s.removesuffix(END)) == 1]
        self.tokens = {s: vocabulary[s] for s in [*symbols, *self.parts]}
        self.names = {i: s for s, i in self.tokens.items()}
        self.labels = Automaton()
        for token, number in self.tokens.items():
            spelled = token.replace(END, STOP)
            self.labels.add_word(spelled, (number, len(spelled)))
        self.labels.make_automaton()

    def _arc(self, last: str, token: str, until: int) -> bool:
        """Whether the state after ``last`` had an arc ``token`` once the first ``until`` merges were in."""
        while True:
            if self.cut.get((last, token), until) < until:
                return False
            born, last_born = self.made_at.get(token, -1), self.made_at.get(last, -1)
            if born == last_born == -1:
                return True
            if born >= last_born:  # the gadget gave the arc to every state with an arc for the left part
                token, until = self.parts[token][0], born + 1
            else:  # the state was the one after the right part
                last, until = self.parts[last][1], last_born

    def follows(self, last: int, token: int) -> bool:
        """Look an arc up through the gadgets' edits and enter it in the transition table."""
        if len(self.table) >= MAX_ARCS:
            self.table.clear()
        found = self._arc(self.names[last], self.names[token], len(self.cut) + len(self.vocabulary))
        self.table[last << 32 | token] = found
        return found

    def encode(self, word: str) -> list[int]:
        """Ids of the accepted sequence that spells ``word``, whose last arc holds the word's end."""
        known, size = self.table.get, len(word) + 1
        reached = [-1] * (size + 1)  # by position: the arc that leads there
        lengths = [0] * (size + 1)
        for stop, (token, length) in self.labels.iter(word + STOP):
            stop += 1
            if reached[stop] >= 0:
                continue
            if length < stop:
                if (last := reached[stop - length]) < 0:
                    continue
                if (allowed := known(last << 32 | token)) is None:
                    allowed = self.follows(last, token)
                if not allowed:
                    continue
            reached[stop], lengths[stop] = token, length
        path, at = [], size
        while at:
            path.append(reached[at])
            at -= lengths[at]
        return path[::-1]


class WordEncoder:
    """Encodes texts: cuts them into words as the vocabulary file says, and runs the automaton on each."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split_special = regex.compile(f"({names})")
        self.letters = byte_alphabet()
        self.words: dict[str, tuple[bytes, str]] = {}
        self.ids: dict[str, bytes] = {}
        self.labels: dict[str, str] = {}

    def chunk(self, chunk: str) -> tuple[bytes, str]:
        """Packed ids and joined labels of a run of text without white space."""
        found = []
        for part in self.split_special.split(chunk) if "<" in chunk and self.special else [chunk]:
            if part in self.special:
                found.append((array("I", [self.special[part]]).tobytes(), part))
                continue
            # Lower case letter by letter: a capital sigma at a word's end stays an ordinary one.
            plain = part.lower() if part.isascii() else normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
            found += [self.words.get(word) or self.word(word) for word in WORD.findall(plain)]
        return b"".join([f[0] for f in found]), " ".join([f[1] for f in found])

    def word(self, word: str) -> tuple[bytes, str]:
        """Packed ids and joined labels of a word."""
        tokens = self.automaton.encode("".join([self.letters[b] for b in word.encode()]))
        entry = array("I", tokens).tobytes(), " ".join([self.automaton.names[t] for t in tokens])
        if len(self.words) >= MAX_CACHED:
            self.words.clear()
        if len(word) < 100:
            self.words[word] = entry
        return entry

    def text(self, text: str) -> tuple[bytes, str]:
        """Packed ids and decoded text."""
        chunks = CHUNK.findall(text) if SEPARATORS.search(text) else text.split()
        if len(self.ids) > MAX_CACHED:
            self.ids.clear()
            self.labels.clear()
        for chunk in set(chunks).difference(self.ids):
            self.ids[chunk], self.labels[chunk] = self.chunk(chunk)
        return b"".join(map(self.ids.__getitem__, chunks)), " ".join(map(self.labels.__getitem__, chunks))


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> WordEncoder:
    """The encoder of a vocabulary file's content, kept between a worker's tasks."""
    return WordEncoder(definition)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text, and the text that decoding them gives.

    ``vocabulary`` is the path of a tokenizer file with word ends, read on the
    driver. Returns ``(doc_id, token_ids, decoded)`` for each row of
    ``docs(doc_id, text)``; ``token_ids`` holds the ids as little-endian
    unsigned 32-bit integers. A null or empty text has no ids and decodes to
    an empty text. Repeated rows and null ids are kept as they are; other
    columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for batch in slices(batches, 128):
            pairs = [encoder.text(t) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([p[0] for p in pairs], pa.binary()),
                 pa.array([p[1] for p in pairs], pa.string())], ["doc_id", "token_ids", "decoded"])

    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, token_ids binary, decoded string")


def document_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, per document."""
    coded = encode_and_decode(table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
