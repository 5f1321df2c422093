"""Byte-pair encoding with forced boundaries, and decoding.

Byte-pair encoding merges neighbours until no merge applies, and every merged string is a
vocabulary entry. Two neighbouring bytes that stand side by side in no entry can therefore
never end up in one token: a word may be cut there, its fragments encoded on their own and
the results put in a row. White space occurs in no entry, so texts fall apart into short
pieces first; pieces and words repeat, and each is encoded once while it is remembered.
Texts of common letters and signs only are taken apart into words at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from feewise.llm.expressions import read_table

# About as many pieces of text as a task remembers (some 50 MB); beyond that it forgets all and starts anew.
REMEMBERED = 200_000
# Python splits texts at these control characters too; tokenizers don't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
PIECE = re.compile(rf"(?:\S|[{NOT_SPACE}])+")
# Letters beyond ASCII that normalising leaves alone but for their case.
LETTERS = "À-ÖØ-öø-įı-ňŊ-ž"
# Text of such letters, ASCII and signs that are neither letters nor digits.
PLAIN = re.compile(rf"[\t\n\r\x20-\x7E{LETTERS}¡-©«-±´¶-¸»¿×÷\u2010-\u2027]*")
# The characters that stand for the bytes of a word in the vocabulary; a space stays, as no word holds one.
SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in SHOWN) if b != 32}
# Rows that a task hands back at once, so that results of a large batch don't pile up.
ROWS_BACK = 500


def in_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in batches of at most :data:`ROWS_BACK`."""
    for rows in batches:
        for at in range(0, len(rows), ROWS_BACK):
            yield rows.iloc[at:at + ROWS_BACK]


def encode_each(tokenizer: Tokenizer, fragments: list[str]) -> list[bytes]:
    """Packed ids of every fragment, each encoded on its own."""
    found = tokenizer.encode(fragments, is_pretokenized=True, add_special_tokens=False)
    ids = np.array(found.ids, "<u4").tobytes()
    ends = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(fragments) + 1))).tolist()
    return [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]


class FragmentEncoder:
    """Encodes with a word-level BPE tokenizer whose words end in a suffix."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m) for m in model["merges"]]
        self.last = Tokenizer(self.tokenizer.model)
        # Fragments inside a word don't carry the suffix.
        self.inner = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges))
        # How the tokenizer splits texts into words, and the same for plain texts.
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = pre_tokenizers.Split(Regex(split), "removed", invert=True)
        self.plain_word = re.compile(split.replace(r"\p{L}", f"A-Za-z{LETTERS}").replace(r"\p{N}", "0-9"))
        self.special = [t["content"] for t in spec["added_tokens"]]
        entries = [entry.removesuffix(self.suffix) for entry in model["vocab"]]
        # Whether two characters may stand side by side in a token; those in no entry share the last place.
        self.other = 1 + max(map(ord, chain(" ", *entries)))
        self.inside = np.zeros((self.other + 1, self.other + 1), bool)
        for entry in entries:
            codes = [*map(ord, entry)]
            self.inside[codes[:-1], codes[1:]] = True
        # A space only parts words that are looked at together.
        self.inside[ord(" ")] = self.inside[:, ord(" ")] = True
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def places(self, text: str) -> np.ndarray:
        """Where no token can span the characters before and after."""
        codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), self.other)
        return np.flatnonzero(~self.inside[codes[:-1], codes[1:]]) + 1

    def cut(self, word: str) -> list[str]:
        """``word`` (one character for each byte) cut wherever no token can span."""
        cuts = [0, *self.places(word).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def learn_words(self, words: Iterable[str]) -> None:
        """Encode words fragment by fragment, the fragments of all new words together."""
        new = [*set(words).difference(self.words)]
        if not new:
            return
        together = " ".join(new).encode().decode("latin-1").translate(BYTES)
        spelled = together.split(" ")
        starts = np.cumsum([0, *(len(w) + 1 for w in spelled)])
        cut = {k: self.cut(spelled[k]) for k in np.unique(np.searchsorted(starts, self.places(together), "right") - 1).tolist()}
        for k, fragments in cut.items():
            spelled[k] = fragments[-1]
        last = encode_each(self.last, spelled)
        if cut:
            inner = iter(encode_each(self.inner, [f for fragments in cut.values() for f in fragments[:-1]]))
            for k, fragments in cut.items():
                last[k] = b"".join([*islice(inner, len(fragments) - 1), last[k]])
        self.words.update(zip(new, last, strict=True))

    def words_of(self, pieces: list[str]) -> list[list[str]]:
        """The words that the tokenizer's own steps make of each piece."""
        normal, split = self.tokenizer.normalizer.normalize_str, self.split.pre_tokenize_str
        text = normal(" ".join(pieces))
        ends = list(accumulate(len(p) + 1 for p in text.split(" ")))
        if len(ends) != len(pieces):
            # A piece that normalises to more or fewer words goes alone.
            return [[w for w, _ in split(normal(p))] for p in pieces]
        found: list[list[str]] = [[] for _ in pieces]
        at = 0
        for word, (start, _) in split(text):
            while start >= ends[at]:
                at += 1
            found[at].append(word)
        return found

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces of text that hold no white space and remember the result."""
        together = " ".join(pieces)
        special = [s for s in self.special if s in together]
        plain = [p for p in pieces if not any(s in p for s in special)] if special else pieces
        for piece in set(pieces) - set(plain):
            self.pieces[piece] = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        # Pieces that aren't plain go through the tokenizer's own steps.
        words = {p: self.plain_word.findall(p.lower()) for p in plain if PLAIN.fullmatch(p)}
        rest = [p for p in plain if p not in words]
        words.update(zip(rest, self.words_of(rest), strict=True))
        self.learn_words(chain.from_iterable(words.values()))
        known = self.words.__getitem__
        self.pieces.update((piece, b"".join(map(known, parts))) for piece, parts in words.items())

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if len(self.pieces) + len(self.words) >= REMEMBERED:
            self.pieces.clear()
            self.words.clear()
        if PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            words = self.plain_word.findall(text.lower())
            self.learn_words(words)
            return b"".join(map(self.words.__getitem__, words))
        pieces = PIECE.findall(text) if any(c in text for c in NOT_SPACE) else text.split()
        new = [p for p in set(pieces) if p not in self.pieces]
        if new:
            self.learn(new)
        return b"".join(map(self.pieces.__getitem__, pieces))


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: each whole text's ids, packed as little-endian 32-bit integers.

    The ids equal those of the tokenizers library without added special tokens; special
    tokens written in a text count as such. Null texts count as empty and give no ids. A column
    named ``token_ids`` is replaced. The tokenizer's definition (a few MB) is read here and
    travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = FragmentEncoder(definition)
        for texts in in_parts(batches):
            yield texts.map(encoder.encode)

    return docs.withColumn("token_ids", encode(F.coalesce(F.col(text_col), F.lit(""))))


def decode_texts(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` with ``decoded``, the text that the packed ``token_ids`` stand for.

    As in the tokenizer's own decoder, tokens stand in a row with a space between.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in in_parts(batches):
            yield packed.map(lambda ids: " ".join(map(entries.__getitem__, np.frombuffer(ids, "<u4").tolist())))

    return tokens.withColumn("decoded", decode("token_ids"))


def word_tokenizer() -> str:
    """The word-level tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    tokenizer_file = tokenizer_file or word_tokenizer()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = encode_texts(docs, tokenizer_file).select("doc_id", "token_ids")
    return decode_texts(tokens, tokenizer_file).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
