"""SentencePiece encoding and decoding with the ``tokenizers`` library, verified against SentencePiece itself.

In typical models no piece spans two words, so a task encodes each distinct word once, in multithreaded batches, and
assembles its documents from the cached results. This also makes it cheap enough to verify every document.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwarden.llm.batches import add_text_columns, to_list_array
from tickwarden.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel
from tickwarden.llm.text import TextBatch, counts_to_offsets, sum_groups
from tickwarden.sources.folders import Folder

_CACHE_BYTES = 48 << 20
_WORDS_PER_PHRASE, _PHRASES_PER_BATCH = 32, 1024


class PieceCodec:
    """Encodes and decodes Arrow arrays. It is serialized as plain data and loads its tokenizers lazily on executors."""

    def __init__(self, serialized: bytes, threads: int = 2):
        model = PieceModel.parse(serialized)
        self._serialized = serialized
        self._definition = model.tokenizer().to_str()
        self._threads = threads
        self._by_words = model.encodes_words_apart
        self._adds_prefix = model.adds_prefix
        self._surfaces = pa.array(
            [model.surface(piece) for piece in model.pieces], pa.binary()
        )
        self._is_marked = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._is_blank = np.array(
            [not piece.text.strip(SPACE_MARKER) for piece in model.pieces]
        )
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32()), "parity": pa.bool_()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids, and whether they match SentencePiece's for all of its words."""
        words, word_indices, offsets = self._cut(TextBatch.of(texts))
        if self._known.nbytes > _CACHE_BYTES:
            self._known = self._known.schema.empty_table()
        cache_indices = (
            pc.index_in(words, self._known["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._known = pa.concat_tables(
            [self._known, self._encode_words(words.take(cache_misses))]
        ).combine_chunks()
        encoded_words = (
            self._known.select(["ids", "parity"]).take(cache_indices).take(word_indices)
        )
        ids = encoded_words["ids"].combine_chunks()
        parity = ~sum_groups(~encoded_words["parity"].to_numpy(), offsets)
        return to_list_array(ids.offsets.to_numpy()[offsets], ids.values), parity

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 bytes become replacement characters."""
        values = ids.flatten().fill_null(-1).to_numpy()
        is_decodable = (
            (values >= 0)
            & (values < len(self._surfaces))
            & ~self._is_control.take(values, mode="clip")
        )
        counts = sum_groups(
            is_decodable,
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
            np.int64,
        )
        values = values[is_decodable]
        offsets = counts_to_offsets(counts)
        has_prefix = np.zeros(len(ids), int)
        has_prefix[counts > 0] = (
            self._is_marked[values[offsets[:-1][counts > 0]]] & self._adds_prefix
        )
        joined = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(values)), b""
        ).to_pylist()
        return pa.array(
            [
                text[skip:].decode(errors="replace")
                for text, skip in zip(joined, has_prefix)
            ],
            pa.string(),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Limit the thread pool. By default, every task would start one thread per core on its host.
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    def _cut(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts at the first space after each word. That space is dropped, since encoding prepends a marker."""
        is_space = texts.codes == ord(" ")
        is_delimiter = np.zeros(len(is_space) + 1, bool)
        is_delimiter[1:-1] = (
            self._by_words
            & is_space[1:]
            & ~is_space[:-1]
            & (texts.codes[:-1] != SPACE_MARKER.encode()[-1])
        )
        is_delimiter[texts.offsets] = is_delimiter[texts.offsets - 1] = False
        words = texts.runs(~is_delimiter[:-1])
        return *words.distinct(), words.offsets

    def _encode_words(self, words: pa.Array) -> pa.Table:
        ids, parity = (
            self._encode_in_phrases(words) if self._by_words else None
        ), np.ones(len(words), bool)
        if ids is None:
            ids, expected_ids = (
                _encode_in_batches(encode, words)
                for encode in (self._encode_ours, self._encode_theirs)
            )
            parity = [
                actual == expected
                for actual, expected in zip(ids.to_pylist(), expected_ids.to_pylist())
            ]
        return pa.table([words, ids, parity], schema=self._known.schema)

    def _encode_in_phrases(self, words: pa.Array) -> pa.Array | None:
        """Encode words in phrases to amortize call overhead. Return None if the parity or round-trip check fails."""
        phrase_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_PHRASE), len(words)
        )
        phrases = pc.binary_join(to_list_array(phrase_offsets, words), " ")
        actual, expected = (
            _encode_in_batches(encode, phrases).values
            for encode in (self._encode_ours, self._encode_theirs)
        )
        if not actual.equals(expected):
            return None
        ids = actual.to_numpy()
        word_starts = np.flatnonzero(
            self._is_marked[ids] & ~np.append(False, self._is_blank[ids])[:-1]
        )
        ids_per_word = to_list_array(np.append(word_starts, len(ids)), actual)
        return ids_per_word if self.decode(ids_per_word).equals(words) else None

    def _encode_ours(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_theirs(self, texts: list[str]) -> list[list[int]]:
        return self._original.encode(texts, num_threads=self._threads)


def _encode_in_batches(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.Array:
    counts, ids = [], [np.zeros(0, np.int32)]
    for start in range(0, len(texts), _PHRASES_PER_BATCH):
        encoded = encode(texts[start : start + _PHRASES_PER_BATCH].to_pylist())
        counts += map(len, encoded)
        ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
    return to_list_array(counts_to_offsets(counts), np.concatenate(ids))


def load_codec(spark: SparkSession, path: str, threads: int = 2) -> PieceCodec:
    """Load a ``.model`` file from any storage that Spark can read. Executors do not need access to it."""
    return PieceCodec(Folder(spark, path).read_bytes(), threads)


def encode_pieces(
    documents: DataFrame, codec: PieceCodec, keep: Sequence[str] | None = None
) -> DataFrame:
    """Tokenize every row's full text, including duplicates, and add ``ids`` and ``n_tokens`` to the ``keep`` columns.

    ``parity`` is true if the ids match SentencePiece's, and ``round_trip`` if they decode to exactly the input text.
    The round trip fails when the model's normalizer changes the text, or when the text contains the space marker,
    which decodes as a space. A null text is treated as empty: it has no ids, and both flags are true.
    """

    def encode(texts: pa.Array) -> list:
        ids, parity = codec.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            parity,
            pc.equal(codec.decode(ids), texts.fill_null("")),
        ]

    schema = "ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    return add_text_columns(documents, "text", encode, schema, keep, size=2 << 20)


def decode_pieces(df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode ``ids`` into ``text``, skipping null, control and out-of-range ids. A null list gives an empty string."""

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn("text", decode(col("ids").cast("array<int>")))
