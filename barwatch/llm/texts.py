"""Text batches stored in one contiguous UTF-8 buffer for vectorised processing with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Intermediate arrays can use up to about 50 times the memory of the input bytes.
CHUNK_BYTES = 1 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBatch:
    """The words of a text batch. Text ``i`` has the words ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashed[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> bytes:
        return self.data[self.offsets[number] : self.offsets[number + 1]]

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def words(self, separators: bytes = WHITE_SPACE) -> WordBatch:
        """Split the texts into words on ASCII ``separators``, lowercasing ASCII letters."""
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + self.data.translate(is_word_byte) + b"\0", bool)
        same_word = in_word[:-1] & in_word[1:]
        same_word[self.offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ same_word)
        ends = np.flatnonzero(in_word[:-1] ^ same_word)
        buffers = (
            sizes_to_offsets(ends - starts),
            self.data.lower().translate(None, separators),
        )
        values = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        return WordBatch(values, starts, ends, np.searchsorted(starts, self.offsets))

    def code_points(self, number: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within text ``number``."""
        continuations = np.flatnonzero(
            np.frombuffer(self[number], np.uint8) >> 6 == 0b10
        )
        relative_offsets = byte_offsets - self.offsets[number]
        return relative_offsets - np.searchsorted(continuations, relative_offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive segments with the given sizes, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, which ``bounds`` must cover. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every n-gram of ``width`` words, indexed by its first word's position."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + count]
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    return hashes


def iter_chunk_slices(column: pa.Array) -> Iterator[slice]:
    """Split a column into row slices that exceed ``CHUNK_BYTES`` by at most one text."""
    starts = sizes_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    boundaries = (np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(column)])


def text_udf(
    function: Callable[..., Mapping], schema_ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column, and any others, to a ``schema_ddl`` struct.

    ``function`` receives size-limited chunks, as a :class:`TextBatch` followed by Arrow arrays, and
    returns a sequence for each field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_chunk_slices(columns[0]):
            text, *extra_columns = (column[row_slice] for column in columns)
            result = function(TextBatch.of(text), *extra_columns)
            arrays = [
                pa.array(result[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, schema)
