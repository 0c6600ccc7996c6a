"""Count the tokens in each text with a pretrained tokenizer."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barwatch.llm.frames import stash_columns, expand_struct, restore_with_results
from barwatch.llm.texts import TextBatch, text_udf

# Pre-tokenization pattern for byte-level BPE. A tiktoken rank file does not include its pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file. Its ``version`` changes whenever its content does."""

    version: str
    suffix: str
    content: bytes

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> Tokenizer:
        """Read a ``.tiktoken``, ``.json`` or ``.model`` file, by default from ``TOKENIZER_DIR``.

        The content is broadcast when counting, so executors do not need a copy of the file.
        """
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if directory is None else directory,
            name,
        )
        if (
            path.suffix not in _COUNTER_LOADERS
            or path.stat().st_size > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(f"{path} is no vocabulary file of a known kind and size")
        content = path.read_bytes()
        return cls(
            f"{path.name}@{hashlib.sha256(content).hexdigest()[:12]}",
            path.suffix,
            content,
        )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the ``tokenizer`` (its version), ``n_tokens`` and ``n_bytes`` columns.

    The full ``text`` is counted, with no special tokens added or recognised. Counts are 0 for null
    or empty text. Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer.content)
    counter = _TokenCounter(tokenizer.suffix, content)
    df = stash_columns(docs, text="text", tokenizer=lit(tokenizer.version))
    df = expand_struct(df, text_udf(counter, "n_tokens bigint, n_bytes bigint")("text"))
    return restore_with_results(df, docs, "tokenizer", "n_tokens", "n_bytes")


class _TokenCounter:
    """Counts tokens and bytes, lazily loading the vocabulary once per task."""

    def __init__(self, suffix: str, content: Broadcast) -> None:
        self._load = _COUNTER_LOADERS[suffix]
        self._content = content
        self._count = None

    def __call__(self, texts: TextBatch) -> dict:
        self._count = self._count or self._load(self._content.value)
        return {
            "n_tokens": [self._count(text.decode(errors="replace")) for text in texts],
            "n_bytes": texts.offsets[1:] - texts.offsets[:-1],
        }


def _load_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    text_encoder, piece_encoder = (
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, "(?s).+")
    )

    def count(text: str) -> int:
        try:
            return len(text_encoder.encode_to_numpy(text, disallowed_special=()))
        except ValueError:
            # The built-in splitter overflows its stack on a run of about a million characters.
            pieces = regex.finditer(SPLIT_PATTERN, text)
            return sum(len(piece_encoder.encode_ordinary(piece[0])) for piece in pieces)

    return count


def _load_json_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_json_counter,
    ".model": _load_sentencepiece_counter,
}
