"""Count tokens by batch encoding in an Arrow UDF that returns only the counts to Spark.

Texts are split at spaces that no token can cross. This bounds the tokenizer's memory use regardless
of text length, and duplicate pieces within a batch are encoded only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadloom.llm.arrow_text import batch_by_bytes, lengths_to_offsets, split_at_spaces
from loadloom.llm.documents import text_or_empty

TEXT_BATCH_BYTES = 16 << 20
ENCODER_BATCH_BYTES = 64 << 10

_PROBE_PIECES = ["One", " of", " 2", " 3,", " (or", " é)", " -", " it's"]


class JsonTokenCounter:
    """Token counter for a ``tokenizers`` file. Adds no special tokens, truncation or padding."""

    def __init__(self, model: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def can_split(self) -> bool:
        """Return whether pre-tokens and added tokens end at the space between two words."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.rstrip or " " in token.content for token in added_tokens):
            return False
        piecewise_tokens = [
            token for piece in _PROBE_PIECES for token in self._pre_tokens(piece)
        ]
        return piecewise_tokens == self._pre_tokens("".join(_PROBE_PIECES))

    def lengths(self, texts: pa.Array, continued: bool) -> list[int]:
        """Return the token count of each text, whether or not it starts a document."""
        encoded = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return list(map(len, encoded))

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        if pre_tokenizer is None:
            return [text]
        return [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]


class SentencePieceTokenCounter:
    """Token counter for a SentencePiece model. Adds no BOS or EOS tokens."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)

    def can_split(self) -> bool:
        """Return whether tokens never span words and the model adds an implicit leading space."""
        encode = self._processor.encode
        vocab = self._processor.id_to_piece(list(range(len(self._processor))))
        if any("▁" in token.lstrip("▁") for token in vocab):
            return False
        piecewise_tokens = [
            token for piece in _PROBE_PIECES for token in encode(piece.lstrip())
        ]
        return piecewise_tokens == encode("".join(_PROBE_PIECES))

    def lengths(self, texts: pa.Array, continued: bool) -> list[int]:
        """Return the token count of each text. The model restores the space stripped at a split."""
        texts = pc.utf8_slice_codeunits(texts, 1) if continued else texts
        return list(map(len, self._processor.encode(texts.to_pylist(), num_threads=1)))


TokenCounter = JsonTokenCounter | SentencePieceTokenCounter
COUNTERS_BY_EXTENSION = {".json": JsonTokenCounter, ".model": SentencePieceTokenCounter}


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | Path, batch_bytes: int = TEXT_BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the full text's token count under a ``.json`` or ``.model`` tokenizer.

    Null and empty texts have zero tokens. Special tokens in a text get the tokenizer library's
    default handling. All rows are kept, and there is no shuffle. The tokenizer is broadcast, so
    each worker loads it once. Texts are not split if its tokens can span words.
    """
    path = Path(tokenizer_path)
    if path.suffix not in COUNTERS_BY_EXTENSION:
        raise ValueError(
            f"A tokenizer file must end in one of {list(COUNTERS_BY_EXTENSION)}, unlike {path}"
        )
    counter = COUNTERS_BY_EXTENSION[path.suffix](path.read_bytes())
    count_fn = _count_tokens_by_piece if counter.can_split() else _count_tokens
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    @F.arrow_udf("long")
    def token_count_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has one core, and every extra thread would keep its own cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for texts in filter(len, text_batches):
            chunks = batch_by_bytes(texts, batch_bytes)
            yield pa.array(
                np.concatenate(
                    [count_fn(broadcast_counter.value, chunk) for chunk in chunks]
                )
            )

    return docs.withColumn("n_tokens", token_count_udf(text_or_empty()))


def _count_tokens_by_piece(counter: TokenCounter, texts: pa.Array) -> np.ndarray:
    pieces, bounds = split_at_spaces(texts)
    lengths = _count_tokens(counter, pieces.dictionary, continued=True)[
        pieces.indices.to_numpy()
    ]
    text_starts = np.unique(bounds)[:-1]
    lengths[text_starts] = _count_tokens(
        counter, pieces.take(text_starts).dictionary_decode()
    )
    return np.diff(lengths_to_offsets(lengths)[bounds])


def _count_tokens(
    counter: TokenCounter, texts: pa.Array, continued: bool = False
) -> np.ndarray:
    batches = batch_by_bytes(texts, ENCODER_BATCH_BYTES)
    lengths = (
        length for batch in batches for length in counter.lengths(batch, continued)
    )
    return np.fromiter(lengths, np.int64, len(texts))
