"""Encoding texts to token ids and back with a byte-pair tokenizer file.

Short texts are encoded where they lie.  A long text is halved until each
piece is short, whatever stands at the cuts; Spark spreads the pieces over its
tasks.  Two neighbouring pieces are then joined by encoding a window of text
around their cut, which grows until its tokens agree with those of both
pieces; the joined pieces are joined again, up to the whole text.  The result
is exactly what encoding the whole text at once gives.

Null texts count as empty.  Rows with equal or null ids stay apart.  Other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tessera.llm.text_batches import map_texts, return_memory, text_slices
from tessera.llm.word_encoder import load_tokenizer, word_encoder

PIECE_CHARS = 32_768
FIRST_WINDOW_CHARS = 32
#: Bytes of text encoded at once.
ENCODED_BYTES = 2 << 20
#: Bytes of ids decoded at once; as Python objects they take about ten times as much.
DECODED_BYTES = 1 << 20
#: So many tokens in a row must be alike where a window meets a piece.
AGREEING_TOKENS = 4


class Piece:
    """Encoded text from ``begin`` to ``end``: ids, and where each token starts and ends in the whole text."""

    def __init__(self, begin: int, end: int, ids: np.ndarray, spans: np.ndarray):
        self.begin, self.end, self.ids, self.spans = begin, end, ids, spans

    def keys(self, tokens: slice) -> list[tuple[int, int, int]]:
        return [(i, a, b) for i, (a, b) in zip(self.ids[tokens].tolist(), self.spans[tokens].tolist())]


def encode_piece(tokenizer, text: str, begin: int = 0) -> Piece:
    encoding = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(encoding.offsets, np.int64).reshape(-1, 2) + begin
    return Piece(begin, begin + len(text), np.array(encoding.ids, np.uint32), spans)


def _meeting(one: list, other: list, backwards: bool) -> tuple[int, int] | None:
    """Positions in both lists from which some tokens in a row are the same; the outermost such place."""
    n = AGREEING_TOKENS
    at = {key: k for k, key in enumerate(other)}
    places = range(len(one) - n, -1, -1) if backwards else range(len(one) - n + 1)
    for j in places:
        k = at.get(one[j])
        if k is not None and one[j : j + n] == other[k : k + n]:
            return j, k
    return None


def join_pieces(tokenizer, left: Piece, right: Piece, text: str) -> Piece:
    """The encoding of two neighbouring pieces' text; ``text`` is the whole text."""
    cut, reach = left.end, FIRST_WINDOW_CHARS
    while True:
        begin, end = max(left.begin, cut - reach), min(right.end, cut + reach)
        window = encode_piece(tokenizer, text[begin:end], begin)
        tokens = window.keys(slice(None))
        # The outermost token beside a cut may have been cut itself, so it never counts as agreeing.
        if begin == left.begin:
            first, kept = 0, 0
        else:
            since = int(np.searchsorted(left.spans[:, 0], begin))
            met = _meeting(tokens[1:], left.keys(slice(since, -1)), backwards=False)
            first, kept = (met[0] + 1, met[1] + since) if met else (None, None)
        if end == right.end:
            last, rest = len(tokens), len(right.ids)
        else:
            until = int(np.searchsorted(right.spans[:, 1], end, side="right"))
            met = _meeting(tokens[:-1], right.keys(slice(1, until)), backwards=True)
            last, rest = (met[0], met[1] + 1) if met else (None, None)
        if first is not None and last is not None and first <= last:
            return Piece(
                left.begin, right.end,
                np.concatenate([left.ids[:kept], window.ids[first:last], right.ids[rest:]]),
                np.concatenate([left.spans[:kept], window.spans[first:last], right.spans[rest:]]),
            )
        reach *= 2


def join_all(tokenizer, pieces: list[Piece], text: str) -> Piece:
    """Neighbours joined in pairs, then the joined ones, up to one piece."""
    while len(pieces) > 1:
        pairs = [pieces[i : i + 2] for i in range(0, len(pieces), 2)]
        pieces = [join_pieces(tokenizer, *p, text) if len(p) == 2 else p[0] for p in pairs]
    return pieces[0]


def halve(length: int, most: int) -> list[int]:
    """The bounds of a text's pieces after halving it until none is longer than ``most``."""
    parts = 1
    while -(-length // parts) > most:
        parts *= 2
    return [length * k // parts for k in range(parts + 1)]


def encode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
           piece_chars: int = PIECE_CHARS) -> DataFrame:
    """One row per text: its id column and ``token_ids``, the ids as little-endian unsigned 32-bit integers."""
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    long = F.coalesce(F.length("text"), F.lit(0)) > piece_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch, limit=ENCODED_BYTES):
                ids, offsets = encoder.encode(part["text"])
                found = [ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch([part["id"], pa.array(found, pa.binary())], ["id", "token_ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = halve(len(row["text"]), piece_chars)
                pieces = [{**row, "piece": k, "text": row["text"][a:b]}
                          for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                yield pa.RecordBatch.from_pylist(
                    pieces, pa.schema([*batch.schema, ("piece", pa.int64())]))

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch, limit=4 * piece_chars):
                done = [encode_piece(tokenizer, t) for t in part["text"].to_pylist()]
                yield pa.record_batch(
                    [*part.columns, pa.array([p.ids.tobytes() for p in done], pa.binary()),
                     pa.array([p.spans.astype(np.uint32).tobytes() for p in done], pa.binary())],
                    [*part.schema.names, "ids", "spans"])

    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece")
        pieces, at = [], 0
        for text, ids, spans in zip(*(rows[c].to_pylist() for c in ("text", "ids", "spans"))):
            places = np.frombuffer(spans, np.uint32).astype(np.int64).reshape(-1, 2) + at
            pieces.append(Piece(at, at + len(text), np.frombuffer(ids, np.uint32), places))
            at += len(text)
        whole_text = "".join(rows["text"].to_pylist())
        ids = join_all(load_tokenizer(tokenizer_path), pieces, whole_text).ids
        del pieces, whole_text
        return_memory()
        return pa.table([rows["id"][:1], pa.array([ids.tobytes()], pa.binary())], ["id", "token_ids"])

    short = map_texts(texts.where(~long), whole, f"id {id_type}, token_ids binary")
    pieces = (
        texts.where(long).withColumn("text_no", F.monotonically_increasing_id())
    )
    pieces = map_texts(pieces, cut, f"id {id_type}, text string, text_no long, piece long").repartition("text_no", "piece")
    pieces = map_texts(pieces, encode_pieces,
                       f"id {id_type}, text string, text_no long, piece long, ids binary, spans binary")
    parted = pieces.groupBy("text_no").applyInArrow(joined, f"id {id_type}, token_ids binary")
    return short.unionByName(parted).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer_path: str, ids_column: str = "token_ids") -> DataFrame:
    """The rows of ``encoded`` with ``decoded_text``, special tokens included; null ids give an empty text."""
    kept = encoded.drop("decoded_text")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch, ids_column, DECODED_BYTES):
                ids = [np.frombuffer(x or b"", np.uint32).tolist() for x in part[ids_column].to_pylist()]
                found = tokenizer.decode_batch(ids, skip_special_tokens=False)
                yield pa.record_batch([*part.columns, pa.array(found, pa.string())],
                                      [*part.schema.names, "decoded_text"])

    return map_texts(kept, texts, StructType([*kept.schema.fields]).add("decoded_text", StringType()))


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encodes and decodes every text; returns token counts and digests to compare corpora or tokenizers by."""
    there_and_back = decode(encode(docs, tokenizer_path), tokenizer_path)
    return there_and_back.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
