"""Pack tokenised documents into sequences of several lengths.

A document's full windows of the longest length stand alone. What remains of it is routed
to the shortest context length that holds it. From the longest length down, each remainder
opens a sequence, and the gap is filled with the largest remainders that fit from shorter
lengths. When none fits whole, one is cut to the gap and the rest of it waits. Sequences
are therefore full, except the last of each input partition.

Sequences of one length are then gathered into steps of equal token counts.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from panelforge.llm.stored import numbered

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTHS = (256, 512, 1024, 2048)
BLOCK = 1 << 20  # tokens that a task holds while it packs them
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, context int, ids binary"


# Runs of white space too long for the pattern, but for the last character, which may join a word.
BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def load_encoder(ranks_path: str, specials: dict[str, int] | None = None):
    """The encoder of a byte-level BPE vocabulary from its file of ranks.

    Texts in ``specials`` get the id given there wherever they occur.
    """
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=specials or {})


def token_ids(encoder, text: str) -> list[int]:
    """The ids of a text. Very long white space is encoded by itself, with the same ids."""
    ids, at = [], 0
    if len(text) >= 100_000:
        for run in BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += encoder.encode(text[at : run.start()], allowed_special="all")
            ids += encoder._encode_single_piece(text[run.start() : end])
            at = end
    return ids + encoder.encode(text[at:], allowed_special="all")


class Packer:
    """Packs remainders of documents, each (document, start, length), into full sequences."""

    def __init__(self, lengths: tuple[int, ...] = LENGTHS):
        self.lengths = sorted(lengths)
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.there = 0  # bit n is set if a remainder of length n waits

    def add(self, document, start: int, length: int) -> None:
        self.waiting[length].append((document, start, length))
        self.there |= 1 << length

    def _take(self, most: int):
        """The largest waiting remainder of at most ``most`` tokens."""
        length = (self.there & ((1 << (most + 1)) - 1)).bit_length() - 1
        if length < 0:
            return None
        found = self.waiting[length].pop()
        if not self.waiting[length]:
            self.there ^= 1 << length
        return found

    def _cut(self, gap: int):
        """The first ``gap`` tokens of the shortest waiting remainder, which is longer."""
        if not self.there:
            return None
        document, start, length = self._take((self.there & -self.there).bit_length() - 1)
        self.add(document, start + gap, length - gap)
        return document, start, gap

    def sequences(self) -> Iterator[tuple[int, list[tuple]]]:
        """Each sequence as its length and pieces, until nothing waits."""
        while first := self._take(self.lengths[-1]):
            context = next(n for n in self.lengths if n >= first[2])
            pieces, gap = [first], context - first[2]
            while gap and (piece := self._take(gap) or self._cut(gap)):
                pieces.append(piece)
                gap -= piece[2]
            yield context, pieces


def _pack(ranks_path: str, end_id: int, lengths: tuple[int, ...], specials: dict[str, int] | None):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, longest = load_encoder(ranks_path, specials), Packer(lengths), max(lengths)
        tokens: dict[int, tuple] = {}
        number, made, held = 0, TaskContext.get().partitionId() << 40, 0
        out: list[tuple] = []

        def emit(context: int, pieces: list[tuple]) -> None:
            nonlocal made
            offset = 0
            for document, start, length in pieces:
                doc_id, ids = tokens[document]
                out.append((doc_id, start, length, len(ids), made, offset, context, ids[start : start + length].tobytes()))
                offset += length
            made += 1

        def flush() -> pa.RecordBatch:
            for context, pieces in packer.sequences():
                emit(context, pieces)
            tokens.clear()
            columns = list(zip(*out, strict=True)) or [[]] * len(schema)
            out.clear()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*token_ids(encoder, text.as_py() or ""), end_id], dtype="<u4")
                tokens[number] = doc_id, ids
                full = len(ids) // longest * longest
                for start in range(0, full, longest):
                    emit(longest, [(number, start, longest)])
                if full < len(ids):
                    packer.add(number, full, len(ids) - full)
                number, held = number + 1, held + len(ids)
                if held >= BLOCK:
                    yield flush()
                    held = 0
        yield flush()

    schema = pa.schema([(n, {"binary": pa.binary(), "int": pa.int32()}.get(t, pa.int64())) for n, t in map(str.split, PIECES.split(", "))])
    return pack


def pack_documents(
    docs: DataFrame, ranks_path: str, end_id: int = 1, lengths: tuple[int, ...] = LENGTHS, specials: dict[str, int] | None = None
) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack all tokens; a row for each piece.

    A piece holds ``length`` tokens of its document from ``start`` on, found in sequence
    ``sequence_id`` at ``offset``. ``context`` is the length the sequence is made for,
    ``doc_tokens`` counts the document's tokens with the closing ``end_id``, and ``ids``
    are the tokens as little-endian unsigned 32-bit numbers. A null text is an empty one,
    and an empty document is its ``end_id``. Repeated rows are packed as often as they come.
    ``ranks_path`` is the vocabulary's file of ranks, there on every executor. ``specials``
    gives the ids of special tokens; without it, their names in a text are ordinary text.

    Tasks pack what they read, so tokens are not shuffled, and hold about ``BLOCK`` of them.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack(ranks_path, end_id, lengths, specials), PIECES)


def group_steps(pieces: DataFrame, tokens: int = 1 << 16) -> DataFrame:
    """Add ``step``: training steps of sequences of one length that hold ``tokens`` together.

    Each step of a length has the same number of sequences; only its last may have fewer.
    Steps are numbered within their ``context``. ``pieces`` is a stored table.
    """
    sequences = pieces.where("offset = 0").select("context", "sequence_id")
    placed = numbered(sequences, "context", ["sequence_id"], "_place")
    placed = placed.select("sequence_id", F.expr(f"_place div ({tokens} div context)").alias("step"))
    return pieces.join(placed, "sequence_id")
