"""Token ids of whole texts as a tokenizer file gives them, with each word encoded once per worker.

Byte-level vocabularies split a text into words before they merge letters, so a
text's ids are the ids of its words in order. Most words of a corpus repeat, and
a bounded memo of words saves most of the library's work. Tokenizers that split
in other ways are handed whole texts.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

#: Words a worker remembers, at about 200 bytes each. When they are more, it starts afresh.
MEMO_WORDS = 700_000

#: Signs, Latin letters, signs: three runs that both kinds of tokenizers keep apart. Apostrophes may join runs.
_SIMPLE = re.compile("( ?)([!-&(-/:-@\\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]*)")
#: White space in which a blank between words may not be a boundary.
_UNEVEN = re.compile(rb"[\x09-\x0D ] |[\t\x0b\x0c\r]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2[\x80\x81]|\xe3\x80\x80")


class _ByteLetters(dict):
    """The letters that stand for the bytes of a character in a byte-level vocabulary."""

    def __init__(self):
        self._level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = found = self._level.pre_tokenize_str(chr(code))[0][0]
        return found


class WordEncoder:
    """Encodes texts (UTF-8 bytes) to ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str, remembered: int = MEMO_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_spaces, self._keeps_spaces = _word_style(json.loads(definition))
        self._remembered = remembered
        self._memo: dict[bytes, bytes] = {}
        self._runs: dict[str, bytes] = {}
        self._letters = _ByteLetters()

    def encode(self, text: bytes) -> bytes:
        if self.drops_spaces:
            # Lower case saves memo entries. It stays off where it could make a special token or a new character.
            return self._join((text.lower() if text.isascii() and b"<|" not in text else text).split())
        if self._keeps_spaces and b"<|" not in text and not _UNEVEN.search(text):
            first, *words = text.split(b" ")
            return self._library(first) + self._join(words)
        return self._library(text)

    def _join(self, words: list[bytes]) -> bytes:
        try:
            return b"".join(map(self._memo.__getitem__, words))
        except KeyError:
            if len(self._memo) > self._remembered:
                self._memo.clear()
                self._runs.clear()
            self._learn({w for w in words if w not in self._memo})
            return b"".join(map(self._memo.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        before = "" if self.drops_spaces else " "
        for word in words:
            text = before + word.decode()
            parts = _SIMPLE.fullmatch(text)
            if parts and "<|" not in text:
                space, signs, letters, end = parts.groups()
                runs = (space + signs, letters, end) if signs else (space + letters, end)
                self._memo[word] = b"".join(self._run(run) for run in runs if run)
            else:
                self._memo[word] = self._library(text.encode())

    def _run(self, run: str) -> bytes:
        """Ids of a run of letters or of signs. Letters go straight to the merge model."""
        if self.drops_spaces:
            run = run.lower()
        found = self._runs.get(run)
        if found is None:
            if run[-1].isalpha():
                ids = [t.id for t in self.tokenizer.model.tokenize(run.translate(self._letters))]
                found = np.array(ids, "<u4").tobytes()
            else:
                found = self._library(run.encode())
            self._runs[run] = found
        return found

    def _library(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()


def _word_style(definition: dict) -> tuple[bool, bool]:
    """Whether words are encoded on their own, lower-cased and without white space; or with the blank before them."""
    splitter = definition.get("pre_tokenizer") or {}
    first = (splitter.get("pretokenizers") or [{}])[0]
    normalizers = [n.get("type") for n in (definition.get("normalizer") or {}).get("normalizers", [])]
    drops = (
        first.get("behavior") == "Removed"
        and first.get("invert") is True
        and (first.get("pattern") or {}).get("Regex", "").endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        and normalizers == ["NFC", "Replace", "Lowercase"]
    )
    keeps = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex") is True
        and not splitter.get("add_prefix_space")
        and definition.get("normalizer") is None
    )
    return drops, keeps


@lru_cache(maxsize=1)
def word_encoder(definition: str, remembered: int = MEMO_WORDS) -> WordEncoder:
    """The encoder of this worker process, which keeps its words from one task to the next."""
    return WordEncoder(definition, remembered)


def shared_definition(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file (a few MB), so that only the driver needs its path."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
