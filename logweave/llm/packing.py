"""Pack tokenised documents into training sequences with minimum bin slack.

Every document is cut into full sequences and one remainder.  The remainders of a batch are counted
by length, and windows are filled one pattern at a time: a subset-sum search over a bitset of
reachable totals finds the multiset of remaining lengths that comes closest to the capacity, and
backtracking through the stored bitsets tells how often each length is used.  A pattern is applied as
often as the counts allow, so the work depends on the number of different lengths, not of documents.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens in a full sequence.
CAPACITY = 1024
#: Token that ends each document.
END = 0
#: Remainders that a task gathers before it packs them; at 4 bytes a token they take 64 MB at most.
GATHER = 16384
#: Bytes of tokens in one batch of the result.
BATCH_BYTES = 16 << 20

#: Where a text contains this mark, it becomes the special token.
END_OF_TEXT = "<|endoftext|>"
#: How the byte-level BPE vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(path: str):
    """The byte-level BPE tokenizer of a rank file (a base64 token and its id on each line).

    Its one special token, the mark between texts, has the id after all others.
    """
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to use each length so that one window comes closest to ``capacity``.

    ``counts`` tells how many remainders of each length there are.  The longest is always used, so that
    repeated calls use up all of them.  Bit ``t`` of ``reach`` says that the others can total ``t``.
    """
    lengths = sorted((n for n, count in counts.items() if count), reverse=True)
    room = capacity - lengths[0]
    used, reach, steps, mask = {lengths[0]: 1}, 1, [], (2 << room) - 1
    for length in lengths:
        for _ in range(min(counts[length] - used.get(length, 0), room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + 1
            total -= length
    return used


class _Sequences:
    """Builds numbered sequences from pieces and hands out rows of the result."""

    def __init__(self, schema: pa.Schema, capacity: int):
        self.schema, self.capacity = schema, capacity
        self.next = TaskContext.get().partitionId() << 33
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, pieces: list[tuple]) -> None:
        """One sequence of ``(id, start, tokens, document tokens)`` pieces."""
        offset = 0
        for doc, start, tokens, total in pieces:
            self.rows.append((doc, start, len(tokens), total, self.next, offset, tokens.tobytes()))
            offset += len(tokens)
        self.bytes += 4 * offset
        self.next += 1

    def add_cut(self, pieces: list[tuple]) -> None:
        """Cut pieces freely into full sequences and a few whose lengths are powers of two."""
        left = sum(len(tokens) for _, _, tokens, _ in pieces)
        pieces = pieces[::-1]
        while left:
            size = min(self.capacity, 1 << left.bit_length() - 1)
            left, sequence = left - size, []
            while size:
                doc, start, tokens, total = pieces.pop()
                if len(tokens) > size:
                    pieces.append((doc, start + size, tokens[size:], total))
                    tokens = tokens[:size]
                sequence.append((doc, start, tokens, total))
                size -= len(tokens)
            self.add(sequence)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(self.schema)
        self.rows, self.bytes = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.schema)],
                                          schema=self.schema)


def pack(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens (a power of two).

    Returns one row for each piece of a document: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens`` (with the end token), ``sequence_id``, ``offset`` (in the sequence, without
    gaps from 0) and ``tokens`` (unsigned 32-bit little-endian ids).  A sequence is full or its length is a
    power of two, so nothing needs padding.  Null and empty texts give one end token; rows with repeated or
    null ids are packed like any other.  Tasks pack their own documents, so there is no shuffle.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, waiting, n_waiting = load_tokenizer(tokenizer_file).encode, None, {}, 0

        def fill(last: bool) -> None:
            """Pack what waits; remainders that fill no window wait on, or are cut if they are the last."""
            counts, rest = {n: len(pieces) for n, pieces in waiting.items()}, []
            while any(counts.values()):
                used = closest_fill(counts, capacity)
                full = sum(n * times for n, times in used.items()) == capacity
                for _ in range(min(counts[n] // times for n, times in used.items())):
                    window = [waiting[n].pop() for n, times in used.items() for _ in range(times)]
                    out.add(window) if full else rest.extend(window)
                for n in used:
                    counts[n] = len(waiting[n])
            waiting.clear()
            if last:
                out.add_cut(rest)
            else:
                for piece in rest:
                    waiting.setdefault(len(piece[2]), []).append(piece)

        for batch in batches:
            if out is None:
                schema = pa.schema([("doc_id", batch.schema.field(0).type), ("start", pa.int64()),
                                    ("length", pa.int64()), ("doc_tokens", pa.int64()),
                                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("tokens", pa.binary())])
                out = _Sequences(schema, capacity)
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = array("I", encode(body.as_py() or "", allowed_special="all"))
                tokens.append(END)
                total = len(tokens)
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    out.add([(doc, start, tokens[start:start + capacity], total)])
                    if out.bytes >= BATCH_BYTES:
                        yield out.take()
                if whole < total:
                    waiting.setdefault(total - whole, []).append((doc, whole, tokens[whole:], total))
                    n_waiting += 1
                    if n_waiting >= GATHER:
                        fill(last=False)
                        n_waiting = sum(map(len, waiting.values()))
                        yield out.take()
        if out is not None:
            fill(last=True)
            yield out.take()

    return source.mapInArrow(run, f"doc_id {id_type}, start long, length long, doc_tokens long, "
                                  "sequence_id long, offset long, tokens binary")
