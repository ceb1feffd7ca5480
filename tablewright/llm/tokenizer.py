"""Run public tokenizers in Spark tasks, from ``tokenizers`` (``.json``) or ``sentencepiece`` (``.model``) files."""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewright.llm.batches import Fragments, to_binary_array, get_bytes_and_offsets

_WORD_CACHE_SIZE = 250_000
_MAX_CACHED_WORD_LENGTH = 64
_TEXTS_PER_CALL = 256
_WORDS_PER_RUN = 64
# A rare single-token word used as a delimiter. If it occurs in the input words, they are encoded individually.
_MARKER = b" tofu"

# A split pattern that keeps contractions, letters, single digits and punctuation, and drops all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Possible first bytes of an added token or of a UTF-8 encoded control or whitespace character.
_UNSAFE_WORD_START_MASK = np.isin(
    np.arange(256), [*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]
)
_WORD_START_PATTERN = re.compile(rb"[ \n][^\x00-\x20<\xC2\xE1-\xE3]")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


class Encoder:
    """Encodes texts to the same token IDs as the library, without added special tokens, truncation or padding.

    If tokenization provably never crosses the start of a word, texts are split there and only words missing from a
    bounded cache are passed to the library. This is several times faster.
    """

    def __init__(self, library: str, content: bytes):
        self._remembered: dict[bytes, bytes] = {}
        if library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=content)
            self._ids = lambda texts: processor.encode(texts, num_threads=1)
            self.word_by_word = False
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._ids = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            self.word_by_word = _supports_safe_splits(json.loads(content))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs, packed into one binary value as little-endian uint32."""
        if not self.word_by_word:
            return pa.array(
                self._one_by_one(texts.cast(pa.large_binary()).to_pylist()),
                pa.large_binary(),
            )
        data, offsets = get_bytes_and_offsets(texts)
        fragments = Fragments(data, offsets, _find_safe_splits(data, offsets))
        words = fragments.distinct.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._remembered.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(ids, None))
        follows_space = np.array(
            [bool(_WORD_START_PATTERN.match(word)) for word in words[misses]], bool
        )
        for indices, encode in (
            (misses[follows_space], self._in_runs),
            (misses[~follows_space], self._one_by_one),
        ):
            ids[indices] = np.fromiter(
                encode(words[indices].tolist()), object, len(indices)
            )
        if len(self._remembered) < _WORD_CACHE_SIZE:
            self._remembered |= {
                words[i]: ids[i]
                for i in misses
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
            }
        return fragments.replaced(pa.array(ids, pa.large_binary()))

    def _one_by_one(self, texts: list[bytes]) -> list[bytes]:
        batches = batched(
            (text.decode(errors="replace") for text in texts), _TEXTS_PER_CALL
        )
        return [
            array("I", ids).tobytes()
            for batch in batches
            for ids in self._ids(list(batch))
        ]

    def _in_runs(self, words: list[bytes]) -> list[bytes]:
        """Encode words as concatenated, marker-delimited runs to amortize the library's per-text overhead."""
        marker_ids = np.frombuffer(self._one_by_one([_MARKER])[0], np.uint32)
        runs = [_MARKER.join([*run, b""]) for run in batched(words, _WORDS_PER_RUN)]
        ids = np.frombuffer(b"".join(self._one_by_one(runs)), np.uint32)
        marker_positions = np.flatnonzero(np.isin(ids, marker_ids))
        if len(marker_ids) != 1 or len(marker_positions) != len(words):
            return self._one_by_one(words)
        offsets = 4 * np.append(0, marker_positions - np.arange(len(marker_positions)))
        return (
            to_binary_array(np.delete(ids, marker_positions), offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition. It is read on the driver, so executors do not need a copy of the file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a tokenizer file, inferring the library from its extension."""
        return cls(
            "sentencepiece" if str(path).endswith(".model") else "tokenizers",
            Path(path).read_bytes(),
        )

    def version_digest(self) -> str:
        """Return a digest of the tokenizer definition and its library's name and version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def for_tasks(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a getter for the encoder, which is built once per Python worker and reused across its tasks."""
        broadcast = spark.sparkContext.broadcast(
            {"library": self.library, "content": self.content}
        )

        def get_encoder() -> Encoder:
            worker_state = broadcast.value
            if "encoder" not in worker_state:
                worker_state["encoder"] = Encoder(
                    worker_state["library"], worker_state["content"]
                )
            return worker_state["encoder"]

        return get_encoder


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark splits before a word's leading space or newline, and between an ASCII letter and a period or comma."""
    next_bytes = data[1:]
    before_word = (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    ) & ~_UNSAFE_WORD_START_MASK[np.roll(next_bytes, -1)]
    before_word[offsets[offsets >= 2] - 2] = False
    after_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    return before_word | (
        after_letter & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    )


def _supports_safe_splits(config: dict) -> bool:
    """Return whether splitting a text with ``_find_safe_splits`` leaves its token IDs unchanged."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config.get(component)
            else []
        )

    def is_split_safe(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return step["type"] in ("NFC", "Lowercase") or collapses_whitespace

    for token in config.get("added_tokens", []):
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or not re.fullmatch(r"<[^\s.,]*", token["content"]):
            return False
    normalizers = get_steps("normalizer", "normalizers")
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step]:
            return step.get("use_regex", True) and not normalizers
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel"},
        ]:
            return pattern == _WORD_PATTERN and all(map(is_split_safe, normalizers))
    return False
