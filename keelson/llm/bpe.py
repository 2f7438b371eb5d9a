"""Byte-pair encoding and decoding with a ready-made vocabulary file.

Reads tokenizer files in JSON whose model is BPE with a word-end mark, whose
text is normalised to NFC, single spaces and lower case, and whose words are
spelled in byte-level letters.  Nothing is trained.

Symbols of a word form a doubly linked list.  A queue holds all neighbouring
pairs by merge rank; an entry whose symbols have changed since is skipped.
Words repeat, so each task remembers those it has seen, up to a limit.

Defined results: a null text is empty and gives no ids.  Special tokens that
are spelled out in a text become their ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.columns import adds
from keelson.llm.text import each, remembered

WORDS_REMEMBERED = 200_000


def _byte_letters() -> list[str]:
    """Printable Latin-1 bytes stand for themselves, the others for letters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class Encoder(dict):
    """Maps a normalised word to its ids as decimals and to its vocabulary strings, each joined by spaces."""

    def __init__(self, definition: str):
        super().__init__()
        held = json.loads(definition)
        model = held["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end = model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in held["added_tokens"]}
        self.strings = {number: string for string, number in [*self.vocabulary.items(), *self.special.items()]}
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.vocabulary[left], self.vocabulary[right]] = rank, self.vocabulary[left + right]
        self.letters = _byte_letters()
        self.find_words = regex.compile(held["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def merged(self, symbols: list[int]) -> list[int]:
        """Merge neighbouring symbols, lowest rank first and leftmost among equals."""
        merge_of, count = self.merges.get, len(symbols)
        following, preceding = [*range(1, count), -1], [*range(-1, count - 1)]
        queue = [(merge[0], left, pair, merge[1]) for left, pair in enumerate(zip(symbols, symbols[1:])) if (merge := merge_of(pair))]
        heapq.heapify(queue)
        while queue:
            _, left, pair, whole = heapq.heappop(queue)
            right = following[left]
            if right < 0 or (symbols[left], symbols[right]) != pair:
                continue
            symbols[left], symbols[right] = whole, -1
            before, after = preceding[left], following[right]
            following[left] = after
            if after >= 0:
                preceding[after] = left
            for start, end in ((before, left), (left, after)):
                if start >= 0 and end >= 0 and (merge := merge_of(pair := (symbols[start], symbols[end]))):
                    heapq.heappush(queue, (merge[0], start, pair, merge[1]))
        return [symbol for symbol in symbols if symbol >= 0]

    def __missing__(self, word: str) -> tuple[str, str]:
        letters = [self.letters[byte] for byte in word.encode()]
        letters[-1] += self.word_end
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        ids = self.merged([self.vocabulary[letter] for letter in letters])
        entry = self[word] = " ".join(map(str, ids)), self.decode(ids)
        return entry

    def encode(self, text: str | None) -> tuple[str, str]:
        """The ids and the vocabulary strings of a text, each joined by spaces."""
        text = text or ""
        found, start = [], 0
        for special in self.find_special.finditer(text) if "<|" in text else ():
            found += self._words(text[start:special.start()])
            found.append((str(self.special[special[0]]), special[0]))
            start = special.end()
        found += self._words(text[start:])
        return " ".join([ids for ids, _ in found]), " ".join([strings for _, strings in found])

    def _words(self, text: str) -> list[tuple[str, str]]:
        # Letters are lowered one by one, so a sigma that ends a word is no exception.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [self[word] for word in self.find_words(text)]

    def decode(self, ids: list[int]) -> str:
        return " ".join([self.strings[number] for number in ids])


def _encoder(definition: str) -> Encoder:
    return remembered(definition, lambda: Encoder(definition))


def _read(spark: SparkSession, tokenizer_file: str):
    """The tokenizer file's text on all executors; only Spark's own process opens the file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document with the column ids."""
    definition = _read(docs.sparkSession, tokenizer_file)

    def ids(texts: pa.Array) -> pa.Array:
        encoded = _encoder(definition.value).encode
        numbers = [np.fromstring(encoded(text)[0], dtype=np.int32, sep=" ") for text in each(texts)]
        bounds = np.cumsum([0, *map(len, numbers)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.empty(0, np.int32), *numbers])))
    return docs.withColumn("ids", F.arrow_udf(ids, "array<int>")("text"))


def decoded(spark: SparkSession, ids: Column | str, tokenizer_file: str) -> Column:
    """The text that a column of ids stands for: vocabulary strings joined by spaces."""
    definition = _read(spark, tokenizer_file)

    def texts(lists: pa.Array) -> pa.Array:
        decode = _encoder(definition.value).decode
        return pa.array([None if numbers is None else decode(numbers) for numbers in each(lists)], pa.string())
    return F.arrow_udf(texts, "string")(ids)


@adds("n_tokens", "ids_sha256", "decoded_sha256")
def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document with n_tokens, ids_sha256 and decoded_sha256.

    The digests are those of the ids as decimals and of the decoded text.  Both
    are put together word by word, so no list of ids leaves the task.
    """
    definition = _read(docs.sparkSession, tokenizer_file)

    def digests(texts: pa.Array) -> pa.Array:
        encoded, rows = _encoder(definition.value).encode, []
        for text in each(texts):
            parts = encoded(text)
            rows.append((len(parts[0]) and parts[0].count(" ") + 1, *(hashlib.sha256(part.encode()).hexdigest() for part in parts)))
        counts, ids, strings = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(strings, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])
    found = F.arrow_udf(digests, "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    return docs.withColumn("tokens", found("text")).select("*", "tokens.*")
