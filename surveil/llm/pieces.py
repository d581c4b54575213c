"""SentencePiece encoding and decoding for merge-type (BPE) models.

Merging pairs step by step is not needed to find what merging gives.  A row of
pieces is the merged form of a text exactly when every two neighbours, merged
afresh from their characters, come out as those same two pieces.  So the
encoder walks a text once: it takes the longest piece that starts here, found
for all positions by one Aho-Corasick pass, and checks it against the piece
before.  If they don't fit it tries the next shorter one; if none fits it
marks the position as failed in a bitfield and steps back.
"""

from __future__ import annotations

import heapq
import re
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveil.llm.staging import map_batches, texts, type_of

SPACE = "▁"
#: Encoded words that a task keeps at hand, and as many from before.
REMEMBERED = 150_000
#: Characters of a long text that are cut into words at once.
WINDOW = 1 << 20


class PieceCoder:
    """Encodes and decodes with the pieces of one model file.

    The model must leave texts as they are but for spaces: BPE, identity
    normalisation, a space put in front, byte fallback.
    """

    def __init__(self, model: bytes) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.vocab_size())
        self.pieces = [vocabulary.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        special = {i for i in ids if vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.rank = {p: -vocabulary.get_score(i) for p, i in self.ids.items()}
        self.known = {c for p in self.ids for c in p}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or len(self.bytes) != 256 or not self.known <= self.ids.keys():
            raise ValueError("pieces must not join words, and every character and byte needs a piece of its own")
        self.finder = ahocorasick.Automaton()
        for p, i in self.ids.items():
            self.finder.add_word(p, i)
        self.finder.make_automaton()
        self.length = [len(p) for p in self.pieces]
        self.shorter = {i: next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), -1)
                        for p, i in self.ids.items()}
        self.fits: dict[tuple[int, int], bool] = {}
        # A line break that no piece holds can't be merged with its neighbours.
        lines = "" if "\n" in self.known else "\n"
        self.words = re.compile(f"[{lines}]|{SPACE}*[^{SPACE}{lines}]+|{SPACE}+" if lines else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.surface = [p.replace(SPACE, " ") if i not in special else "" for i, p in enumerate(self.pieces)]
        self.surface[vocabulary.unk_id()] = " ⁇ "
        for b, i in self.bytes.items():
            self.surface[i] = chr(b) if b < 128 else chr(0xDC00 + b)
        for i in filter(vocabulary.is_control, ids):
            self.surface[i] = _CONTROL
        self.control = set(filter(vocabulary.is_control, ids))
        self.remembered = _Words(self, {})

    def merge(self, text: str) -> list[int]:
        """Merge the best pair, leftmost first, until none is left."""
        parts, left, right = list(text), list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (both := parts[i] + parts[j]) in self.rank:
                heapq.heappush(queue, (self.rank[both], i, both))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, i, both = heapq.heappop(queue)
            j = right[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j], right[i] = both, "", right[j]
            if right[j] < len(parts):
                left[right[j]] = i
            offer(left[i], i)
            offer(i, right[i])
        return [self.ids[p] for p in parts if p]

    def fit(self, one: int, two: int) -> bool:
        """Whether two neighbours (``one`` is -1 at the start) stay as they are."""
        found = self.fits.get((one, two))
        if found is None:
            text = (self.pieces[one] if one >= 0 else "") + self.pieces[two]
            found = self.fits[one, two] = self.merge(text) == ([one, two] if one >= 0 else [two])
        return found

    def _walk(self, text: str) -> list[int]:
        longest = [-1] * len(text)
        length, shorter, fits = self.length, self.shorter, self.fits
        for end, i in self.finder.iter(text):
            longest[end - length[i] + 1] = i
        failed = bytearray(len(text) + 1)
        out: list[int] = []
        at, piece, before = 0, longest[0], -1
        while True:
            end = at + length[piece]
            fit = fits.get((before, piece))
            if not failed[end] and (self.fit(before, piece) if fit is None else fit):
                out.append(piece)
                if end == len(text):
                    return out
                at, before, piece = end, piece, longest[end]
                continue
            piece = shorter[piece]
            while piece < 0:
                failed[at] = 1
                last = out.pop()
                at -= length[last]
                before, piece = out[-1] if out else -1, shorter[last]

    def encode_word(self, text: str) -> list[int]:
        """Encode a stretch of text that no piece reaches out of."""
        if not self.known.issuperset(text):
            out: list[int] = []
            for part in re.split(f"([^{re.escape(''.join(sorted(self.known.intersection(text))))}])" if self.known.intersection(text) else "(.)", text, flags=re.S):
                if part and part[0] in self.known:
                    out += self.encode_word(part)
                else:
                    out += [self.bytes[b] for b in part.encode()]
            return out
        # All-space pieces share one score, so the order of merges decides there.
        return self.merge(text) if text.startswith(SPACE * 2) else self._walk(text)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, equal to those of the library without extra options."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        text, at, out = SPACE + text.replace(" ", SPACE), 0, []
        while at < len(text):
            end = at + WINDOW
            while end < len(text) and not (text[end] == SPACE and text[end - 1] != SPACE):
                end += 1
            words = self.words.findall(text, at, end)
            out.append(np.fromiter(chain.from_iterable(map(self.remembered.__getitem__, words)), dtype=np.int32))
            at = end
        if len(self.remembered) > REMEMBERED:
            self.remembered = _Words(self, self.remembered)
        if len(self.fits) > 4 * REMEMBERED:
            self.fits.clear()
        return np.concatenate(out)

    def decode(self, ids: list[int]) -> str:
        """Text of ids.  Bytes that form no character become U+FFFD each."""
        text = "".join(map(self.surface.__getitem__, ids)).lstrip(_CONTROL)
        if text.startswith(" ") and self.pieces[next(i for i in ids if i not in self.control)].startswith(SPACE):
            text = text[1:]
        if text.isascii():
            return text
        return _BYTES.sub(_characters, text).replace(_CONTROL, "")


_BYTES = re.compile("[\udc80-\udcff]+")
#: Stands for a control piece, which has no text but parts the bytes around it.
_CONTROL = "\udb00"


def _characters(found: re.Match) -> str:
    whole = bytes(ord(c) - 0xDC00 for c in found[0]).decode("utf-8", "surrogateescape")
    return _BYTES.sub(lambda m: "�" * len(m[0]), whole)


class _Words(dict):
    """Ids of the words met lately; takes over those of the words before that
    come up again."""

    def __init__(self, coder: PieceCoder, before: dict) -> None:
        self.encode, self.before = coder.encode_word, dict(before)

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self.before.get(word)
        self[word] = found = tuple(self.encode(word)) if found is None else found
        return found


@cache
def _coder(name: str) -> PieceCoder:
    with open(SparkFiles.get(name), "rb") as f:
        return PieceCoder(f.read())


def _ship(df: DataFrame, model_file: str) -> str:
    """Send the model file to every executor; gives its name there."""
    df.sparkSession.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)``: every whole text as piece ids, without begin or end ids.

    A null or empty text has no ids.
    """
    name = _ship(docs, model_file)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = _coder(name)
        rows = [coder.encode(t.as_py() or "") for t in batch.column("text")]
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))],
                                          ["id", "ids"])

    rows = texts(docs, text_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, each, f"id {type_of(docs, id_col)}, ids array<int>").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the decoded text of every row's ids; null ids give an empty text."""
    name = _ship(encoded, model_file)

    @F.pandas_udf("string")
    def decoded(ids):
        coder = _coder(name)
        return ids.map(lambda row: coder.decode(row.tolist()) if row is not None else "")

    return encoded.withColumn(text_col, decoded(ids_col))
