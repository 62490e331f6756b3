"""SentencePiece encoding and decoding of whole texts, exactly as the library does.

For models of the merge type. A text's pieces are found left to right: an
Aho-Corasick automaton gives the longest piece at each position, two adjacent
pieces are compatible when merging their characters anew by score gives the
same two pieces, and positions from which no compatible continuation exists
are marked in a bit field and never tried again. A sequence whose neighbours
are all compatible is the one that merging the whole text would give.

No piece has a space mark after another character, so texts split before
spaces into chunks that encode on their own; frequent chunks are remembered.
"""

import re
import sys
import types

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
MEMO_CHUNKS = 300_000
MEMO_PAIRS = 1_000_000
_MEMO_CHARS = 64


class PieceEncoder:
    """Encodes normalised text with the pieces of a merge-type model."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        kinds = {i: p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i) for i in range(p.get_piece_size())}
        self.scores = {p.id_to_piece(i): p.get_score(i) for i, special in kinds.items() if not special}
        self.names = {i: p.id_to_piece(i) for i in kinds}
        self.bytes = {int(p.id_to_piece(i)[3:5], 16): i for i in kinds if p.is_byte(i)}
        self.unknown = p.unk_id()
        # Only pieces that merging their own characters gives can occur in a result.
        self.parts = {}
        for name in self.scores:
            parts, last = self.merged(name)
            if parts == [name]:
                self.parts[name] = last
        whole = [i for i, special in kinds.items() if not special and self.names[i] in self.parts]
        automaton = ahocorasick.Automaton()
        for i in whole:
            automaton.add_word(self.names[i], (len(self.names[i]), i))
        automaton.make_automaton()
        self.automaton = automaton
        self.shorter = {}
        known = {self.names[i]: i for i in whole}
        for i in whole:
            name = self.names[i]
            self.shorter[i] = next((known[name[:k]] for k in range(len(name) - 1, 0, -1) if name[:k] in known), None)
        self.lengths = {i: len(self.names[i]) for i in whole}
        used = set("".join(known))
        alone = "".join(c for c in "\n\t" if c not in used)
        inner_space = any(SPACE in name.lstrip(SPACE) for name in known)
        self.chunks = re.compile("(?s).+" if inner_space else f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        self.memo: dict[str, tuple] = {}
        self.pairs: dict[tuple, bool] = {}

    def merged(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Merge characters by the best-scored adjacent pair, the leftmost of equals first.

        Also returns the two parts of the last merge.
        """
        parts, scores, last = list(text), self.scores, None
        while True:
            best = max(((scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores), default=None)
            if best is None:
                return parts, last
            at = -best[1]
            last = parts[at], parts[at + 1]
            parts[at:at + 2] = [last[0] + last[1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces anew leaves them apart.

        Only merges across the seam matter. From the last merge back to the
        first, the parts touching the seam are split again; a merge of two
        such parts would have come first if it scores higher than the merge
        that took one of them, or equally and further left.
        """
        scores, parts = self.scores, self.parts
        taken, taken_right = float("-inf"), False
        while True:
            joint = scores.get(left + right)
            if joint is not None and (joint > taken or joint == taken and taken_right):
                return False
            a, b = parts.get(left), parts.get(right)
            if a and (not b or scores[left] < scores[right]):
                taken, taken_right, left = scores[left], False, a[1]
            elif b:
                taken, taken_right, right = scores[right], True, b[0]
            else:
                return True

    def _fits(self, left: int, right: int) -> bool:
        found = self.pairs.get((left, right))
        if found is None:
            found = self.compatible(self.names[left], self.names[right])
            if len(self.pairs) < MEMO_PAIRS:
                self.pairs[left, right] = found
        return found

    def _known(self, text: str, longest: list) -> list[int]:
        """Pieces of a text whose characters are all known; ``longest``: piece at each position."""
        pieces: list[int] = []
        at, end, dead = 0, len(text), bytearray(len(text) + 1)
        piece = longest[0]
        while at < end:
            after = at + self.lengths[piece]
            if not dead[after] and (not pieces or self._fits(pieces[-1], piece)):
                pieces.append(piece)
                at = after
                piece = longest[at] if at < end else None
                continue
            piece = self.shorter[piece]
            while piece is None:  # nothing fits here: give up this position and shorten the piece before it
                dead[at] = 1
                last = pieces.pop()
                at -= self.lengths[last]
                piece = self.shorter[last]
        return pieces

    def encode_chunk(self, text: str) -> tuple:
        longest: list = [None] * len(text)
        for last, (length, piece) in self.automaton.iter(text):
            longest[last - length + 1] = piece  # later matches are longer
        if None not in longest:
            return tuple(self._known(text, longest))
        pieces: list[int] = []
        start = 0
        for at in [i for i, piece in enumerate(longest) if piece is None] + [len(text)]:
            if at > start:
                pieces += self._known_part(text[start:at])
            if at < len(text):
                pieces += [self.bytes[b] for b in text[at].encode()] if self.bytes else [self.unknown]
            start = at + 1
        return tuple(pieces)

    def _known_part(self, text: str) -> list[int]:
        longest: list = [None] * len(text)
        for last, (length, piece) in self.automaton.iter(text):
            longest[last - length + 1] = piece
        return self._known(text, longest)

    def encode(self, text: str) -> list[int]:
        memo, ids = self.memo, []
        for chunk in self.chunks.findall(self.processor.normalize(text)):
            pieces = memo.get(chunk)
            if pieces is None:
                pieces = self.encode_chunk(chunk)
                if len(memo) < MEMO_CHUNKS and len(chunk) <= _MEMO_CHARS:
                    memo[chunk] = pieces
            ids += pieces
        return ids


def _worker_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    kept = sys.modules.setdefault("streamtally_piece_encoders", types.ModuleType("streamtally_piece_encoders")).__dict__
    key = str(hash(model))
    if key not in kept:
        kept[key] = PieceEncoder(model)
    return kept[key]


class PieceCodec:
    """Column functions that encode and decode with one model file.

    ``model_path`` is read once, by the caller's process; tasks get its bytes.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        with open(model_path, "rb") as file:
            self._model = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Piece ids of ``text`` without begin or end ids; null and empty texts give an empty list."""
        model = self._model

        def encode(texts: pa.Array) -> pa.Array:
            encoder, ids, ends = _worker_encoder(model.value), [], [0]
            flat = []
            for text in texts.to_pylist():
                if text:
                    ids = encoder.encode(text)
                    flat.append(np.array(ids, np.int32))
                    ends.append(ends[-1] + len(ids))
                else:
                    ends.append(ends[-1])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *flat])))

        return F.arrow_udf(encode, T.ArrayType(T.IntegerType()))(text)

    def decode(self, ids: Column) -> Column:
        """Text of a list of piece ids, by the library's decoder; null gives null."""
        model = self._model

        def decode(lists: pa.Array) -> pa.Array:
            processor = _worker_encoder(model.value).processor
            return pa.array([processor.decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else None
                             for x in lists], pa.string())

        return F.arrow_udf(decode, T.StringType())(ids)
