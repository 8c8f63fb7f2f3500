"""Byte-pair encoding and decoding in fragments between forced boundaries.

Two neighbouring bytes that stand together inside no vocabulary token can
never be merged, so the text may be cut between them: each fragment is encoded
on its own and the results are joined. Words and the fragments of divided
words come again and again, so a task remembers what they were encoded as.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from .pretokens import Splitter, byte_alphabet, is_common, piece_encoder
from .words import slices

# Words and fragments a task remembers before it starts afresh.
REMEMBERED = 250_000


def checked(definition: str) -> dict:
    """A tokenizer's parsed definition; an unsupported one raises an error."""
    spec = json.loads(definition)
    model = spec["model"]
    if model["type"] != "BPE" or spec["decoder"] or model["continuing_subword_prefix"] or model["ignore_merges"]:
        raise ValueError("only plain BPE models without a decoder are supported")
    split, to_bytes = spec["pre_tokenizer"]["pretokenizers"]
    if (split["type"], split["behavior"], split["invert"]) != ("Split", "Removed", True) or to_bytes["use_regex"]:
        raise ValueError("only tokenizers that keep the matches of one pattern are supported")
    return spec


class Remembered(dict):
    """Results by argument; an unknown argument is computed and kept."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class FragmentEncoder:
    """Encodes and decodes text under one BPE definition.

    Supports tokenizers whose text is normalised, split by one pattern that
    keeps its matches, and mapped to the byte alphabet, with or without a
    word-end suffix.
    """

    def __init__(self, definition: str):
        spec = checked(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        self.split = Splitter(split["pattern"]["Regex"])
        self.normalizer = Tokenizer.from_str(definition).normalizer
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        # Composing and lower-casing common characters is left to str.lower;
        # joining blanks changes nothing, as the pattern keeps none.
        self.lowers = [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": "\\s+"}
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.pieces, tokens = piece_encoder(model["merges"], self.suffix)
        self.ids = np.array([self.vocabulary[t] for t in tokens], dtype="<u4")
        self.letters = {b: c for c, b in byte_alphabet().items()}
        self.merges = json.dumps(model["merges"])  # rarely needed, and small as one text
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = {text: np.uint32(i).tobytes() for text, i in specials.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        names = {i: t for t, i in self.vocabulary.items()} | {i: t for t, i in specials.items()}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], dtype=object)
        self.joined = self._joined_bytes().tolist()
        self.words = Remembered(self.encode_word)
        self.fragments = Remembered(self._encode_fragment)

    @cached_property
    def ranks(self) -> dict[tuple[str, str], int]:
        """Position of each merge in the order in which merges apply."""
        return {tuple(pair): n for n, pair in enumerate(json.loads(self.merges))}

    def forget(self, most: int = 0) -> None:
        """Empty the memories that hold more than ``most`` results."""
        for remembered in (self.words, self.fragments):
            if len(remembered) > most:
                remembered.clear()

    def _joined_bytes(self) -> np.ndarray:
        """joined[a, b]: whether byte b follows byte a inside any vocabulary token."""
        joined, letters = np.zeros((256, 256), dtype=bool), byte_alphabet()
        for token in self.vocabulary:
            values = [letters[c] for c in token.removesuffix(self.suffix)]
            joined[values[:-1], values[1:]] = True
        return joined

    def _fragments(self, word: str) -> list[str]:
        """A word cut between characters whose facing bytes are never joined."""
        if word.isascii():
            facing = zip(map(ord, word), map(ord, word[1:]))
        else:
            coded = [c.encode() for c in word]
            facing = ((a[-1], b[0]) for a, b in zip(coded, coded[1:]))
        cuts = [k for k, (a, b) in enumerate(facing, 1) if not self.joined[a][b]]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def encode_word(self, word: str) -> bytes:
        """Packed ids of one word, from its fragments between forced boundaries."""
        if self.suffix and "\0" in word:
            return self._encode_plainly(word)
        parts = self._fragments(word)
        if self.suffix:
            parts[-1] += "\0"  # the word end
        if len(parts) == 1:
            return self._encode_fragment(parts[0])  # remembered as a word
        return b"".join(map(self.fragments.__getitem__, parts))

    def _encode_fragment(self, part: str) -> bytes:
        return self.ids[self.pieces.encode_ordinary(part)].tobytes()

    def _encode_plainly(self, word: str) -> bytes:
        """Ids of a word that holds NUL itself, merged pair by pair."""
        parts = [self.letters[b] for b in word.encode()]
        parts[-1] += self.suffix
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return np.array([self.vocabulary[p] for p in parts], dtype="<u4").tobytes()

    def _normalized(self, text: str) -> str:
        if self.lowers and is_common(text):
            return text.lower()
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.specials:
                out.append(self.specials[part])
            else:
                out.extend(map(self.words.__getitem__, self.split(self._normalized(part))))
        self.forget(REMEMBERED)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids: without a decoder, tokens are joined by spaces."""
        return " ".join(self.names[np.frombuffer(ids, dtype="<u4")].tolist())


# Encoder of this worker process, by the digest of its definition.
_worker_encoder: dict[str, FragmentEncoder] = {}


def _mapped(df: DataFrame, tokenizer_file: str, column: str, steps: list[tuple[str, str, str]]) -> DataFrame:
    """``df`` with ``column`` replaced by the results of encoder methods.

    ``steps`` has the name, type and method of each new column; the first
    method reads ``column`` and every other one the result before it. All
    steps run in one Python worker: steps of their own would each keep another
    worker, with another copy of the vocabulary, for every running task.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    checked(definition)  # an unsupported tokenizer fails here, not in a task
    name = hashlib.sha256(definition.encode()).hexdigest()
    shared = df.sparkSession.sparkContext.broadcast(definition)
    arrow = {"binary": pa.binary(), "string": pa.string()}
    added = [into for into, _, _ in steps]
    kept = [c for c in df.columns if c not in (column, *added)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _worker_encoder:
            _worker_encoder.clear()
            _worker_encoder[name] = FragmentEncoder(shared.value)
        encoder = _worker_encoder[name]
        for batch in batches:
            for part in slices(batch, column) if steps[0][2] == "encode" else (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                done, results = part.column(column).to_pylist(), []
                for _, kind, method in steps:
                    convert = getattr(encoder, method)
                    done = [None if x is None else convert(x) for x in done]
                    results.append(pa.array(done, arrow[kind]))
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + results, names=[*kept, *added])
        encoder.forget()  # an idle worker keeps only the vocabulary

    schema = StructType([f for f in df.schema if f.name in kept])
    for into, kind, _ in steps:
        schema = schema.add(into, kind)
    return df.select(*[f"`{c}`" for c in kept], f"`{column}`").mapInArrow(apply, schema)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Replace the ``text`` column by ``ids``: the token ids of the whole text,
    packed as little-endian unsigned 32-bit integers, without begin or end
    tokens. A null text stays null, an empty one gives no ids; all other
    columns stay as they are. ``decoded`` names a further column for the text
    that the ids decode to, as ``decode_ids`` gives it."""
    steps = [(ids, "binary", "encode")] + ([(decoded, "string", "decode")] if decoded else [])
    return _mapped(docs, tokenizer_file, text, steps)


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace packed ``ids`` by the ``text`` they decode to, special tokens
    included. Null stays null; all other columns stay as they are."""
    return _mapped(docs, tokenizer_file, ids, [(text, "string", "decode")])


def round_trip(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode the result: (key, ids, n_tokens, decoded).

    A null text counts as empty; null and repeated keys are carried through.
    """
    plain = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("text"))
    return encode_texts(plain, tokenizer_file, decoded="decoded").select(
        key, "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "decoded"
    )
