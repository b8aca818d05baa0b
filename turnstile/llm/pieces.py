"""The vocabulary of a SentencePiece model, and which pieces may follow each other.

The model's encoding merges, again and again, the neighbours whose joint piece
scores best. Two pieces are *stable* neighbours if merging their joint text from
its characters ends in just these two. A sequence of pieces is the encoding of
its text exactly if every two neighbours in it are stable, so each prefix of a
text has one encoding, and that is known from its last piece and the encoding
before it. This lets encodings be found by dynamic programming.
"""

from __future__ import annotations

from functools import lru_cache

#: How a blank is written in pieces.
BLANK = "▁"
#: The score of neighbours that make no piece.
NO_PIECE = float("-inf")
#: Pairs of pieces whose stability a worker remembers before it starts anew.
PAIRS = 1 << 19


class Pieces:
    """Pieces of a model file's contents; ids from ``size`` on stand for what has no piece."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.size = self.model.get_piece_size()
        own = [i for i in range(self.size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.ids = {self.model.id_to_piece(i): i for i in own}
        self.bytes = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in range(self.size) if self.model.is_byte(i)}
        self.score = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.text = [self.model.id_to_piece(i) for i in range(self.size)]
        self.written = [bytes([int(text[1:-1], 16)]) if self.model.is_byte(i) else text.encode() for i, text in enumerate(self.text)]
        self.longest = max(map(len, self.ids))
        #: Stands before a word's first piece, and for a character that has no piece.
        self.start, self.unknown = self.size, self.size + 1
        self.text += ["", "\0"]
        self._stable: dict[int, bool] = {}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("words can't be encoded one by one: a piece goes on after a blank")

    def words(self, text: str | None) -> list[str]:
        """The normalised text, cut before the blanks of each word."""
        text = self.model.normalize(text or "")
        if BLANK * 2 in text or "\0" in text:
            parts = text.split(BLANK)
            words, blanks = [parts[0]] if parts[0] else [], 0
            for part in parts[1:]:
                blanks += 1
                if part:
                    words.append(BLANK * blanks + part)
                    blanks = 0
            return words + [BLANK * blanks] * (blanks > 0)
        words = text.replace(BLANK, "\0" + BLANK).split("\0")
        return words if words[0] else words[1:]

    def merged(self, text: str) -> list[str]:
        """The encoding of a short text, by merging."""
        parts = list(text)
        joint = [self.score.get(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while joint and (best := max(joint)) != NO_PIECE:
            at = joint.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            near = parts[max(at - 1, 0):at + 2]
            joint[max(at - 1, 0):at + 2] = [self.score.get(a + b, NO_PIECE) for a, b in zip(near, near[1:])]
        return parts

    def stable(self, a: int, b: int) -> bool:
        """Whether piece ``b`` may follow piece ``a`` (``start``: nothing) in an encoding."""
        key = a * (self.size + 2) + b
        found = self._stable.get(key)
        if found is None:
            if len(self._stable) >= PAIRS:
                self._stable.clear()
            pair = [t for t in (self.text[a], self.text[b]) if t]
            found = self._stable[key] = self.merged("".join(pair)) == pair
        return found

    def spelled(self, text: str) -> list[int]:
        """Ids of the UTF-8 bytes of a character without a piece; the unknown id if the model has none."""
        return [self.bytes[b] for b in text.encode()] if self.bytes else [self.model.unk_id()]

    def decode(self, ids: list[int]) -> str:
        """The text of these ids, without the blank that the model puts before every text."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").replace(BLANK, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> Pieces:
    """One vocabulary for each worker process."""
    return Pieces(model)
