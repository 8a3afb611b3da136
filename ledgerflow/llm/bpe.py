"""BPE encoding and decoding of whole documents with a word-end vocabulary.

Words of a batch are sorted, which visits their prefix trie depth first.  Each trie node
keeps one fact, the last token of the encoding of its prefix, so a prefix that many words
share is encoded once.  Two tokens may stand side by side only if no merge rule would have
joined pieces across their border before those pieces were used up; exactly one last token
satisfies that at every node.  The tokens that a prefix ends with come from an automaton over the
vocabulary, whose nodes are linked to the longest shorter ending that can still become a token.

Null and empty texts encode to no tokens.  Rows are encoded one by one, so repeated rows
and extra columns change nothing.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import bounded, offsets, table

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
NEVER = float("inf")
# Words, and chunks of text, that a worker remembers.
REMEMBERED = 300_000
# Pairs of tokens that a worker remembers to fit or not.
PAIRS = 2_000_000
# Control characters that Python's split() takes for white space but Unicode doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Token:
    """A token, how many letters of a word it covers, and which tokens may stand before it."""

    __slots__ = ("text", "size", "number", "after")

    def __init__(self, text: str, size: int, number: int):
        self.text, self.size, self.number = text, size, number
        self.after: dict[Token | None, bool] = {None: True}


class Node:
    """An ending of what was read that is the beginning of a token."""

    __slots__ = ("go", "parent", "letter", "token", "endings")

    def __init__(self, parent: Node | None, letter: str):
        self.go: dict[str, Node] = {}
        self.parent, self.letter = parent, letter
        self.token: Token | None = None
        self.endings: list[Token] | None = None


class WordEncoder:
    """Encodes words by walking their prefix trie; see the module's text."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.spines: tuple[dict, dict] = ({}, {})
        self.usable: dict[str, bool] = {}
        self.root = Node(None, "")
        self.shorter: dict[Node, Node] = {}
        self.paired: set[Token] = set()
        for text, number in vocabulary.items():
            letters = text.removesuffix(WORD_END)
            node = self.root
            for letter in letters if letters == text else [*letters, WORD_END]:
                if letter not in node.go:
                    node.go[letter] = Node(node, letter)
                node = node.go[letter]
            node.token = Token(text, len(letters), number)

    def spine(self, token: str, side: int) -> list[tuple[str, float]]:
        """Pieces that once lay at the token's border, with the rank that used each up."""
        known = self.spines[side]
        if token not in known:
            known[token] = [(token, NEVER)]
            piece = token
            while pair := self.parts.get(piece):
                known[token].append((pair[side], self.rank[pair]))
                piece = pair[side]
        return known[token]

    def fits(self, left: str, right: str, until: float = NEVER) -> bool:
        """Whether no merge before rank ``until`` crosses the border of two tokens."""
        for a, a_end in self.spine(left, 1):
            for b, b_end in self.spine(right, 0):
                rank = self.rank.get((a, b))
                if rank is not None and rank < min(a_end, until) and rank <= b_end:
                    return False
        return True

    def is_token(self, text: str) -> bool:
        """Whether the merge rules turn this text into one token."""
        known = self.usable.get(text)
        if known is None:
            pair = self.parts.get(text)
            known = text in self.ids and (pair is None or (
                self.is_token(pair[0]) and self.is_token(pair[1])
                and self.fits(*pair, until=self.rank[pair])))
            self.usable[text] = known
        return known

    def ending(self, node: Node) -> Node:
        """The longest shorter ending."""
        if node not in self.shorter:
            parent = node.parent
            self.shorter[node] = self.root if parent is self.root else self.step(self.ending(parent), node.letter)
        return self.shorter[node]

    def step(self, node: Node, letter: str) -> Node:
        """The longest ending after one more letter; nodes remember it."""
        found = node.go.get(letter)
        if found is None:
            if node is self.root:
                return node
            found = node.go[letter] = self.step(self.ending(node), letter)
        return found

    def endings(self, node: Node) -> list[Token]:
        """All tokens that what was read ends with, the longest first."""
        if node.endings is None:
            own = [node.token] if node.token and self.is_token(node.token.text) else []
            node.endings = [] if node is self.root else own + self.endings(self.ending(node))
        return node.endings

    def last_token(self, node: Node, depth: int, ends: list[Token | None]) -> Token:
        for token in node.endings or self.endings(node):
            before = ends[depth - token.size]
            fits = token.after.get(before)
            if fits is None:
                fits = token.after[before] = self.fits(before.text, token.text)
                self.paired.add(token)
            if fits:
                return token
        raise ValueError(f"the vocabulary has no token for {node.letter or 'a letter'!r}")

    def encode(self, words) -> dict[str, bytes]:
        """Token ids of distinct words, given without their word-end mark, as 32-bit numbers."""
        if sum(len(token.after) for token in self.paired) > PAIRS:
            for token in self.paired:
                token.after = {None: True}
            self.paired.clear()
        encoded, ends, nodes, previous = {}, [None], [self.root], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1:], ends[shared + 1:]
            for depth in range(shared, len(word)):
                node = nodes[-1].go.get(word[depth]) or self.step(nodes[-1], word[depth])
                nodes.append(node)
                ends.append(self.last_token(node, depth + 1, ends))
            token = self.last_token(self.step(nodes[-1], WORD_END), len(word), ends)
            tokens, at = [token.number], len(word) - token.size
            while at:
                token = ends[at]
                tokens.append(token.number)
                at -= token.size
            tokens.reverse()
            encoded[word] = array("i", tokens).tobytes()
            previous = word
        return encoded


class Memory:
    """Remembers what was used lately: entries that aren't asked for while as many new ones come are lost."""

    def __init__(self):
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def missing(self, keys: set[str]) -> set[str]:
        """Keys that are not remembered; the others can be found in ``new`` afterwards."""
        if len(self.new) > REMEMBERED:
            self.new, self.old = {}, self.new
        missing = keys - self.new.keys()
        again = missing & self.old.keys()
        self.new.update((key, self.old[key]) for key in again)
        return missing - again


class Tokenizer:
    """Text to ids and back, by the rules of a tokenizer file of the word-end kind."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} marks word ends with {model['end_of_word_suffix']!r}")
        self.words = WordEncoder(model["vocab"], [tuple(pair) for pair in model["merges"]])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        split = next(x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.letters = dict(enumerate(byte_letters()))
        tokens = {**model["vocab"], **self.special}
        names = [""] * (max(tokens.values()) + 1)
        for name, number in tokens.items():
            names[number] = name
        self.names = pa.array(names)
        self.chunk_ids, self.word_ids = Memory(), Memory()

    def chunks(self, text: str) -> list[str]:
        return [x for x in WHITE_SPACE.split(text) if x] if SEPARATORS.search(text) else text.split()

    def cut(self, chunk: str) -> list[str | bytes]:
        """The words of a chunk without white space; ids where it names special tokens."""
        found: list[str | bytes] = []
        for part in self.at_special.split(chunk) if "<|" in chunk else [chunk]:
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
                continue
            if part.isascii():
                found += self.pieces(part.lower())
                continue
            # Lower case goes letter by letter, so a final sigma needs no rule of its own.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found += self.pieces(plain)
        return [x if isinstance(x, bytes) or x.isascii() and x.isprintable() else x.encode().decode("latin-1").translate(self.letters)
                for x in found]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that are not remembered."""
        cut = {chunk: self.cut(chunk) for chunk in chunks}
        missing = self.word_ids.missing({x for x in chain.from_iterable(cut.values()) if isinstance(x, str)})
        known = self.word_ids.new
        known.update(self.words.encode(missing))
        self.chunk_ids.new.update((chunk, known[found[0]] if len(found) == 1 and isinstance(found[0], str) else b"".join(
            [known[x] if isinstance(x, str) else x for x in found])) for chunk, found in cut.items())

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        split = [self.chunks(text or "") for text in texts]
        self.learn(self.chunk_ids.missing(set().union(*split)))
        rows = [b"".join(map(self.chunk_ids.new.__getitem__, chunks)) for chunks in split]
        return pa.ListArray.from_arrays(offsets([len(row) // 4 for row in rows]),
                                        np.frombuffer(b"".join(rows), np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        names = self.names.take(ids.values.slice(ids.offsets[0].as_py(), len(ids.flatten())))
        starts = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(starts, names), " ")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer for each worker process."""
    return Tokenizer(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of its text, and ``decoded``, the text they decode to.

    ``vocabulary`` is the path of the tokenizer file, present on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokenizer(vocabulary)
        for batch in bounded(batches):
            ids = model.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, model.decode(ids)],
                                             ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of ids and decoded text, to compare two encodings by row."""
    return encode_documents(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded with the vocabulary in ``TOKENIZER_DIR``."""
    return token_digests(table(spark, tables_dir, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
