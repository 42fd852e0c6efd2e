"""Token ids of many texts by a byte-level BPE tokenizer file, each distinct word encoded once.

A byte-level BPE tokenizer never builds a token across a boundary before a
space that a visible character follows, so a text's ids are those of its
space-separated pieces in order. Natural text repeats its words, so a task
keeps the ids of the pieces it has met (a bounded memory) and calls the
tokenizers library only for new ones. Marks behind a word are kept apart from
it, so that a word is encoded once whatever follows it. Texts where the rule can't be relied on
(they hold an added token's own string) go to the library whole, as do all
texts of a tokenizer file of another kind.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_FILE = "byte_bpe_50k.json"
#: What a task keeps before it starts anew: pieces, and characters in them (without spaces, a paragraph is one piece).
MAX_PIECES = 800_000
MAX_CHARACTERS = 16_000_000
SPACE_SYMBOL = "Ġ"
#: Marks the piece that opens a text; any other begins with a line feed or follows a space.
OPENING = "\v"
#: Opens what is kept for the marks that directly follow a word.
FOLLOWING = "\f"
#: Marks that can follow a word in its piece; an apostrophe would take letters with it.
WORD_ENDS = ".,;:!?#$%&*|()<>/\"-"
_TWO_SPACES = re.compile(r"\s\s")
#: The same for Arrow, whose own white space is ASCII only.
_ARROW_TWO_SPACES = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]{2}"
_PIECE_START = re.compile(r" (?=\S)")


def default_tokenizer(name: str = DEFAULT_FILE) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PieceIndex(dict):
    """Numbers pieces in order of first appearance and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


def split_pieces(text: str) -> list[str]:
    """The text's pieces: the opening one with its mark, each later one without its leading space.

    Unless white space stands in a row, a line feed starts a piece too.
    """
    if _TWO_SPACES.search(text):
        pieces = _PIECE_START.split(text)
    else:
        pieces = text.replace("\n", " \n").split(" ")
    pieces[0] = OPENING + pieces[0]
    return pieces


def pieces_of_texts(texts: list[str]) -> pa.Array:
    """The pieces of each text as ``split_pieces`` gives them, for many texts at once."""
    marked = pa.array([OPENING + t for t in texts], pa.large_string())
    pieces = pc.split_pattern(pc.replace_substring(marked, "\n", " \n"), " ")
    in_a_row = np.flatnonzero(pc.match_substring_regex(marked, _ARROW_TWO_SPACES))
    if len(in_a_row):
        order = np.arange(len(texts))
        order[in_a_row] = np.arange(len(texts), len(texts) + len(in_a_row))
        apart = pa.array([split_pieces(texts[i]) for i in in_a_row], pieces.type)
        pieces = pa.concat_arrays([pieces, apart]).take(pa.array(order))
    return pieces


def piece_text(piece: str) -> str:
    """What a piece stands for in its text."""
    if piece[:1] in (OPENING, FOLLOWING):
        return piece[1:]
    return piece if piece[:1] == "\n" else " " + piece


class ByteBpeEncoder:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        before = config.get("pre_tokenizer") or {}
        self.by_piece = (
            config["model"]["type"] == "BPE"
            and config.get("normalizer") is None
            and before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space")
            and before.get("use_regex", True)
        )
        self.added = [t["content"] for t in config.get("added_tokens", [])]
        vocabulary = self.tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values(), default=0) + 1
        self.symbols = dict(enumerate(byte_symbols()))
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.pieces = PieceIndex()
        self.characters = 0
        self.ids = np.empty(1 << 20, dtype=np.uint32)
        self.used = 0
        self.begin = np.empty(1 << 18, dtype=np.int64)
        self.length = np.empty(1 << 18, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        whole = [
            i
            for i, t in enumerate(texts)
            if not self.by_piece or any(a in t for a in self.added)
        ]
        if whole:
            return self._encode_mixed(texts, whole)
        if len(self.pieces) > MAX_PIECES or self.characters > MAX_CHARACTERS:
            self.forget()
        pieces = pieces_of_texts(texts)
        ends = 2 * np.cumsum(pc.list_value_length(pieces))
        coded = pieces.flatten().dictionary_encode()
        numbers = self._numbers(coded.dictionary)[coded.indices.to_numpy()].ravel()
        self._learn()
        lengths = self.length[numbers]
        after = np.cumsum(lengths)
        source = np.repeat(self.begin[numbers] - (after - lengths), lengths)
        source += np.arange(len(source))
        totals = np.concatenate([[0], after])[np.concatenate([[0], ends])]
        return self.ids[source], np.diff(totals)

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """Two numbers for each piece: of its word, and of the marks behind it (or of nothing).

        Words are kept apart from marks, as the same word comes with many endings.
        """
        words = pc.ascii_rtrim(pieces, WORD_ENDS)
        marked = np.flatnonzero(pc.not_equal(pc.binary_length(words), pc.binary_length(pieces)))
        number = self.pieces.__getitem__
        texts = words.to_numpy(zero_copy_only=False).tolist()
        numbers = np.full((len(texts), 2), number(FOLLOWING))
        for i, piece in zip(marked.tolist(), pieces.take(pa.array(marked)).to_numpy(zero_copy_only=False)):
            word = texts[i]
            if word[-1:].isalnum():
                numbers[i, 1] = number(FOLLOWING + piece[len(word) :])
            else:  # the marks may belong to what stands before them
                texts[i] = piece
        numbers[:, 0] = np.fromiter(map(number, texts), np.int64, len(texts))
        return numbers

    def _encode_mixed(self, texts: list[str], whole: list[int]) -> tuple[np.ndarray, np.ndarray]:
        apart = set(whole)
        rest = [i for i in range(len(texts)) if i not in apart]
        parts: list[np.ndarray] = [np.empty(0, np.uint32)] * len(texts)
        for i, e in zip(whole, self.tokenizer.encode_batch_fast([texts[i] for i in whole], add_special_tokens=False)):
            parts[i] = np.asarray(e.ids, dtype=np.uint32)
        if rest:
            ids, counts = self.encode([texts[i] for i in rest])
            for i, part in zip(rest, np.split(ids, np.cumsum(counts)[:-1])):
                parts[i] = part
        return np.concatenate(parts), np.array([len(p) for p in parts], dtype=np.int64)

    def _learn(self) -> None:
        """Encode the pieces met for the first time and keep their ids.

        Most pieces are a word. It is one unit of merging, so it goes straight to
        the library's model; the rest take the library's whole path.
        """
        new, self.pieces.new = self.pieces.new, []
        if not new:
            return
        first = len(self.pieces) - len(new)
        self.characters += sum(map(len, new))
        tokenize = self.tokenizer.model.tokenize
        lengths, found, rest = [0] * len(new), [], []
        for i, piece in enumerate(new):
            before, word, space = len(found), piece, SPACE_SYMBOL
            if not piece.isalpha():
                word, space = piece[1:], ""
                if piece[:1] not in (OPENING, "\n") or not word.isalpha():
                    rest.append(i)
                    continue
                if piece[0] == "\n":
                    found += self.line_feed
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.symbols)
            found += [t.id for t in tokenize(space + word)]
            lengths[i] = len(found) - before
        lengths = np.array(lengths, dtype=np.int64)
        begins = np.cumsum(lengths) - lengths + self._store(np.array(found, dtype=np.uint32))
        texts = [piece_text(new[i]) for i in rest]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.asarray(e.ids, dtype=np.uint32)
            begins[i], lengths[i] = self._store(ids), len(ids)
        while len(self.begin) < len(self.pieces):
            self.begin = np.concatenate([self.begin, np.empty_like(self.begin)])
            self.length = np.concatenate([self.length, np.empty_like(self.length)])
        self.begin[first : len(self.pieces)] = begins
        self.length[first : len(self.pieces)] = lengths

    def _store(self, ids: np.ndarray) -> int:
        at = self.used
        while at + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[at : at + len(ids)] = ids
        self.used += len(ids)
        return at


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteBpeEncoder:
    """The encoder of a tokenizer file, kept for all tasks of a Python worker."""
    return ByteBpeEncoder(path)


def text_slices(batches, columns: tuple[str, ...], rows: int = 256):
    """Slices of at most ``rows`` rows of Arrow batches, each column as a list of Python values."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield tuple(part.column(c).to_pylist() for c in columns)
