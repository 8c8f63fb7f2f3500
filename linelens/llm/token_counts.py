"""Token counts of texts without sending any word between tasks.

A text is cut into pre-tokens as the byte-level tokenizer cuts it. The length
of a frequent pre-token is looked up in a broadcast table; a miss is encoded
once per worker process and remembered there.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .pretokens import Splitter, byte_alphabet, piece_encoder

# The split pattern of byte-level tokenizers.
PRETOKENS = Splitter(r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+")

# Misses a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def _special_strings(definition: dict) -> list[str]:
    """Strings that the tokenizer takes as one token wherever they occur."""
    added = definition["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
        raise ValueError("added tokens with stripping, word or normalisation rules are not supported")
    return sorted((t["content"] for t in added), key=len, reverse=True)


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the pre-tokens that are themselves in the vocabulary.

    A vocabulary is the list of the most frequent strings of its language, so
    these cover most of ordinary text; their number is the vocabulary's size.
    """
    tokenizer, letters = Tokenizer.from_str(definition), byte_alphabet()
    known = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        if all(c in letters for c in token):
            try:
                text = bytes(letters[c] for c in token).decode()
            except UnicodeDecodeError:
                continue
            if PRETOKENS(text) == [text]:
                known.append(text)
    return {p: len(e.ids) for p, e in zip(known, tokenizer.encode_batch(known, add_special_tokens=False))}


class PretokenLengths(dict):
    """Token counts by pre-token; an unknown one is encoded and remembered."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        spec = json.loads(definition)
        self.encoder, _ = piece_encoder(spec["model"]["merges"], "")
        specials = _special_strings(spec)
        self.specials = re.compile("|".join(map(re.escape, specials))) if specials else None

    def __missing__(self, pretoken: str) -> int:
        length = self[pretoken] = len(self.encoder.encode_ordinary(pretoken))
        return length

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special string counts as one."""
        parts = self.specials.split(text) if self.specials else [text]
        total = len(parts) - 1
        for part in parts:
            total += sum(map(self.__getitem__, PRETOKENS(part)))
        if len(self) > len(self.frequent) + REMEMBERED:
            self.clear()
            self.update(self.frequent)
        return total


# Lengths of this worker process, by the digest of their tokenizer.
_worker_lengths: dict[str, PretokenLengths] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key, ``n_bytes`` (UTF-8) and ``n_tokens`` of
    the whole text under a byte-level BPE ``tokenizer_file`` (.json), without
    begin, end or other added tokens.

    A null or empty text has 0 of both. Null and repeated keys are carried
    through; other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    name = hashlib.sha256(definition.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _worker_lengths:
            _worker_lengths.clear()
            _worker_lengths[name] = PretokenLengths(*shared.value)
        lengths = _worker_lengths[name]
        for batch in batches:
            counts = [lengths.count(x.as_py() or "") for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=[key, "n_bytes", "n_tokens"]
            )

    plain = docs.select(
        F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text).alias("text")
    )
    return plain.mapInArrow(count, f"`{key}` {plain.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")
