"""Tables of encoded text chunks, one per task.

Most of a corpus repeats a small set of words. The tokenizers treat a word between white space on
its own, so a task encodes each distinct chunk once, keeps the result, and encodes whole texts by
lookups. The table goes when the task ends, which leaves its memory to the next.
"""

from __future__ import annotations

import ctypes
import gc
import os
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# The characters that the tokenizers' patterns take as white space (Unicode's White_Space property).
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Python's split() also splits at these; the tokenizers keep them as text.
SEPARATORS = "\x1c\x1d\x1e\x1f"


ENTRY = 200  # bytes that an entry takes besides its chunk
LONG = 64  # characters; longer chunks hardly come back
AT_ONCE = 4096  # chunks encoded in one call, since tokenizers return large objects


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Stop Python's search for reference cycles, which walks all lists again and again while many are made."""
    before = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if before:
            gc.enable()


class ChunkTable:
    """Values by chunk: a fixed tier of frequent chunks and a bounded tier filled as others turn up.

    ``encode`` turns a list of chunks into their values. When the second tier takes more than about ``limit``
    bytes, only its oldest quarter stays, since frequent chunks turn up first. Long chunks leave it after use. So
    memory stays bounded in any script while every lookup is still answered.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], frequent: dict | None = None, limit: int = 64_000_000):
        self.encode, self.frequent, self.limit = encode, frequent or {}, limit
        self.values, self.held, self.long = dict(self.frequent), 0, []

    def covering(self, texts: list[list[str]]) -> dict:
        """The table, with a value for every chunk of ``texts``."""
        for chunk in self.long:
            del self.values[chunk]
        if self.held > self.limit:
            early = len(self.frequent) + (len(self.values) - len(self.frequent)) // 4
            self.values, self.held = dict(islice(self.values.items(), early)), self.held // 4
        new = list(set().union(*texts).difference(self.values))
        with no_cycle_search():
            for start in range(0, len(new), AT_ONCE):
                part = new[start:start + AT_ONCE]
                self.values.update(zip(part, self.encode(part)))
        self.long = [chunk for chunk in new if len(chunk) > LONG]
        self.held += sum(map(len, new)) + ENTRY * len(new)
        return self.values


BATCH_SIZE = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = "1000"


def small_batches(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator's own jobs exchange texts with Python in small batches, whose copies take little memory.

    The session's batch size is put back when the operator returns.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(BATCH_SIZE)
        conf.set(BATCH_SIZE, TEXTS_AT_ONCE)
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.set(BATCH_SIZE, before)

    return run


def hand_back_memory() -> None:
    """Return freed memory to the system, which allocators otherwise keep for the process."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only GNU's C library has it
    if trim:
        trim(0)


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task that hands its memory back when it ends: Spark's Python workers live on and wait."""
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        hand_back_memory()

    return run


def read_model(folder: str, name: str) -> bytes:
    """A tokenizer file's content, read on the driver and sent to the workers with the task."""
    return Path(folder, name).read_bytes()


def cuts(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Cut items of these lengths into runs that add up to about ``most``, each of one item at least."""
    ends = np.cumsum(lengths.astype(np.int64) + 1)
    start = 0
    while start < len(ends):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right")))
        yield slice(start, end)
        start = end


def text_cuts(texts: list[str], most: int) -> Iterator[slice]:
    return cuts(np.fromiter(map(len, texts), np.int64, len(texts)), most)


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 2_000_000,
           ) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into parts of about ``most`` bytes of text, each with its texts (null as empty)."""
    for batch in batches:
        for cut in cuts(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), most):
            rows = batch.slice(cut.start, cut.stop - cut.start)
            yield rows, [t or "" for t in rows.column(text).to_pylist()]


# ---- subword pieces (SentencePiece BPE) ---------------------------------------------------------

_space_runs = re.compile(" *[^ ]+")


def piece_chunks(text: str) -> list[str]:
    """Split a text where no piece can cross: before each run of spaces, the run's first space left out.

    The model writes a space as a marker that only begins pieces, and puts one marker before the
    text, so every chunk encodes as a text of its own. A text that ends in a space is one chunk.
    """
    text = text.replace("▁", " ")
    if not text or text[-1] == " ":
        return [text] if text else []
    if text[0] != " " and "  " not in text:
        return text.split(" ")
    return [c[1:] for c in _space_runs.findall(" " + text)]


def piece_table(model: bytes, dtype: str) -> ChunkTable:
    """Packed piece ids of each chunk under a SentencePiece model."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return ChunkTable(lambda new: (np.array(ids, dtype=dtype).tobytes() for ids in processor.encode(new, num_threads=1)))


# ---- lower-cased words (BPE with word ends) ------------------------------------------------------

_plain = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_plain_parts = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
# Byte-level tokenizers write each UTF-8 byte as a character: itself where it prints, else the next one from U+0100 on.
_printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_byte_signs = dict(zip(_printing, map(chr, _printing))) | {
    b: chr(0x100 + i) for i, b in enumerate(sorted(set(range(0x100)).difference(_printing)))}
_letter_signs = {c: "".join(map(_byte_signs.get, chr(c).encode())) for c in range(0xC0, 0x100)}
_between_white = re.compile(f"[^{WHITE}]+")


def word_chunks(text: str) -> list[str]:
    """The words between white space, which this kind of tokenizer encodes one by one."""
    return _between_white.findall(text) if any(c in text for c in SEPARATORS) else text.split()


def word_table(model: bytes, dtype: str = "<u4") -> ChunkTable:
    """Packed token ids of each word under a tokenizer that drops white space and ends words with a mark.

    Words of ASCII signs and western European letters are cut as the tokenizer cuts them and their parts looked up
    in turn; all others, and those that could hold a special token's string, take the tokenizer's full path.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only wait for work
    tokenizer = Tokenizer.from_str(model.decode())
    bpe = tokenizer.model
    parts = ChunkTable(lambda new: [packed([t.id for t in bpe.tokenize(
        p if p.isascii() else p.translate(_letter_signs))]) for p in new])

    def packed(ids: list[int]) -> bytes:
        return np.array(ids, dtype=dtype).tobytes()

    def encode(new: list[str]) -> list[bytes]:
        plain = [_plain.fullmatch(w) is not None and "<|" not in w for w in new]
        cut = [_plain_parts.findall(w.lower()) if p else [] for w, p in zip(new, plain)]
        rest = iter(tokenizer.encode_batch_fast([w for w, p in zip(new, plain) if not p], add_special_tokens=False))
        known = parts.covering(cut)
        return [b"".join([known[x] for x in c]) if p else packed(next(rest).ids) for c, p in zip(cut, plain)]

    return ChunkTable(encode)
