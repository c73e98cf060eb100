"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.llm.text_arrays import piece_hashes, slices, spaced_piece_spans, text_buffers, word_spans

REMEMBERED = 400_000
BATCH_BYTES = 256 << 10


def _ignores_white_space(count) -> bool:
    return count(["one two"]) == count(["one\n two "]) and count(["one two"])[0] == sum(count(["one", "two"]))


def token_counter(vocabulary: bytes):
    """A function from (bytes, offsets) of texts to their token counts.

    Texts are split where no token can cross: at white space for a vocabulary
    that drops it, otherwise before a single space between two other characters.
    The distinct pieces go to the tokenizer in batches of equal bytes, however
    long the texts are, and only the lengths come back.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    count = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    spans = word_spans if _ignores_white_space(count) else spaced_piece_spans
    known: dict[int, int] = {}

    def lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts, ends = spans(data, offsets)
        hashes, first, which = np.unique(piece_hashes(data, starts, ends), return_index=True, return_inverse=True)
        keys, raw = hashes.tolist(), data.tobytes()
        if len(known) > REMEMBERED:
            known.clear()
        new = [k for k, h in enumerate(keys) if h not in known]
        begin, end = starts[first], ends[first]
        sizes = np.cumsum([end[k] - begin[k] for k in new])
        for a, b in slices(np.concatenate(([0], sizes)), BATCH_BYTES):
            texts = [raw[begin[k] : end[k]].decode("utf-8", "replace") for k in new[a:b]]
            known.update(zip((keys[k] for k in new[a:b]), count(texts)))
        per_piece = np.array([known[h] for h in keys], dtype=np.int64)[which]
        running = np.concatenate(([0], np.cumsum(per_piece)))
        return np.diff(running[np.searchsorted(starts, offsets)])

    return lengths


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every text, without begin, end or other added tokens.

    ``tokenizer_file`` is a vocabulary of the ``tokenizers`` library; it is read
    once, on the driver, and sent along.  Strings of special tokens inside a text count as the
    library reads them by default.  Returns one row per input row: doc_id,
    n_bytes, n_tokens, over_limit (more than ``limit`` tokens).  A null or empty
    text has no tokens.
    """

    with open(tokenizer_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = token_counter(vocabulary.value)
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            tokens = [
                lengths(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)
            ]
            total = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(total)], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
