"""Byte-pair encoding by forced boundaries, and decoding.

Some byte pairs never stand next to each other inside any token of a
vocabulary.  No merge can cross such a pair, so it is a certain cut: the
fragments on either side are encoded on their own and their ids concatenated.
White space is such a cut as well, so texts fall into short pieces.  A worker
goes through each batch in parts, so its memory follows the length of a part, not
that of the batch.  The pieces of a part are numbered by Arrow, each different one is
encoded once unless a part before had it too, and the ids are gathered by number.

The tokenizer is a JSON file of the ``tokenizers`` library with a byte-level
BPE model.  Results equal the library's own, special tokens in the text
included; no begin or end token is added, nothing is truncated or padded.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models

from panelprep.llm.workers import release_memory, share_package

#: Unicode white space, as the tokenizers see it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Control characters that Python's str.split takes for white space and the tokenizers do not.
SPLIT_ONLY = "\x1c\x1d\x1e\x1f"
#: How byte-level tokenizers cut a text into words when their file names no pattern.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces that a Python worker remembers, about 130 bytes each, and the longest piece worth it.
MEMORY, LONGEST = 150_000, 48
#: Pieces remembered from part to part, about 35 bytes each, and pieces whose ids are gathered at once.
KNOWN, GATHERED = 400_000, 500_000
#: Bytes of text, or ids, that a Python worker handles at once.
PART = 4_000_000
#: Stands between the ids of different pieces that are encoded together.
BETWEEN = 2**32 - 1


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else 256 and up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


#: Below this letter, texts are in normal form C and letters have one lower-case form in every library.
LATIN_END = "\u0250"
#: A space with white space on both sides is no certain cut where white space is encoded.
INNER_SPACE = regex.compile(f"[{SPACE}] [{SPACE}]")


def latin_pattern(pattern: str) -> re.Pattern:
    """A word pattern for texts below LATIN_END in Python's own, faster dialect, which has no \\p{L} and \\p{N}."""
    members = {kind: "".join(re.escape(c) for c in map(chr, range(ord(LATIN_END))) if unicodedata.category(c)[0] == kind) for kind in "LN"}

    def spelled_out(found: re.Match) -> str:
        part = found[0] if found[0].startswith("[") else f"[{found[0]}]"
        return re.sub(r"\\p\{([LN])\}", lambda kind: members[kind[1]], part)

    return re.compile(re.sub(r"\[[^\]]*\]|\\p\{[LN]\}", spelled_out, pattern))


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Memory(dict):
    """Remembers what `make` returned for short keys met lately: at least the last MEMORY, at most twice as many."""

    def __init__(self, make):
        self.make = make
        self.older = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST:
            if len(self) >= MEMORY:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def joined_rows(rows: pa.Array, separator: str | bytes) -> str | bytes:
    """All strings of a column in one, with a separator behind each but the last."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), separator)[0].as_py()


def in_parts(rows: pa.Array) -> Iterator[pa.Array]:
    """A batch of texts or lists in parts, none longer than PART and one row more."""
    sizes = pc.list_value_length(rows) if pa.types.is_list(rows.type) else pc.binary_length(rows)
    part = np.cumsum(sizes.fill_null(0).to_numpy(), dtype="i8") // PART
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(rows)]):
        yield rows[start:end]


def gathered(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the given rows one after another, and their ends; row r has values ends[r] to ends[r + 1]."""
    sizes = np.diff(ends)[rows]
    new_ends = np.concatenate([np.zeros(1, "i8"), np.cumsum(sizes, dtype="i8")])
    out = np.empty(new_ends[-1], values.dtype)
    for at in range(0, len(rows), GATHERED):
        some, n = rows[at:at + GATHERED], sizes[at:at + GATHERED]
        begin, end = new_ends[at], new_ends[at + len(some)]
        out[begin:end] = values[np.arange(begin, end) + np.repeat(ends[some] - new_ends[at:at + len(some)], n)]
    return out, new_ends


class Decoder:
    """Gives the text of token ids."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.tokens = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included, as the library's decode gives it."""
        if self.library.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.library.decode(ids.tolist(), skip_special_tokens=False)


class BoundaryEncoder(Decoder):
    """Encodes texts to token ids, given as little-endian 32-bit numbers in a byte string."""

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.inner = models.BPE(model["vocab"], merges)
        self.final = models.BPE(model["vocab"], merges, end_of_word_suffix=self.suffix) if self.suffix else self.inner
        self.inside = {pair for token in model["vocab"] for pair in pairwise(token.removesuffix(self.suffix))}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: pack([i]) for text, i in special.items()}
        self.special_texts = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        split = [p for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
        self.drops_space = bool(split)
        self.words = regex.compile(split[0]["pattern"]["Regex"] if split else BYTE_LEVEL_WORDS)
        if self.drops_space:
            self.latin_words = re.compile("\n|" + latin_pattern(self.words.pattern).pattern)
            letters = byte_letters()
            self.joined = np.array([[(a, b) in self.inside for b in letters] for a in letters])
            # A word's last fragment holds the space behind it.
            self.joined[:, 32], self.joined[32] = True, False
            self.beyond_latin = "|".join([f"[{SPLIT_ONLY}{LATIN_END}-\U0010ffff]", *map(re.escape, special)])
        self.letters = str.maketrans(dict(enumerate(byte_letters())))
        self.spaced = regex.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.known_words = _Memory(self.encode_word)
        self.after_space = _Memory(lambda piece: self.encode_piece(" " + piece))
        self.pieces, self.piece_ids, self.piece_ends = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(1, "i8")

    def in_byte_letters(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self.letters)

    def encode_word(self, word: str) -> bytes:
        """Ids of one word in byte letters: cut it where no token can reach across, encode each fragment."""
        if self.inside.issuperset(pairwise(word)):
            return pack([token.id for token in self.final.tokenize(word)])
        cuts = [i for i, pair in enumerate(pairwise(word), 1) if pair not in self.inside]
        ids = []
        for start, end in pairwise([0, *cuts, len(word)]):
            model = self.final if end == len(word) else self.inner
            ids += [token.id for token in model.tokenize(word[start:end])]
        return pack(ids)

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a piece of text that starts and ends at a certain cut."""
        if not piece:
            return b""
        if self.special_texts and self.special_texts.search(piece):
            parts = self.special_texts.split(piece)
            return b"".join(self.special.get(part) or self.encode_piece(part) for part in parts if part)
        if max(piece) < LATIN_END:
            found = self.words.findall(piece.lower() if self.drops_space else piece)
            found = map(self.in_byte_letters, found)
        else:
            normalizer = self.library.normalizer
            text = normalizer.normalize_str(piece) if normalizer else piece
            found = [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return b"".join([self.known_words[word] for word in found])

    def encode_words(self, words: list[str]) -> np.ndarray:
        """Ids of words, all cut at once where no token can reach across; BETWEEN for a line end."""
        octets = np.frombuffer(" ".join([*words, ""]).encode(), "u1")
        cuts = np.flatnonzero(~self.joined[octets[:-1], octets[1:]]) + 1
        starts = np.concatenate([np.zeros(1, "i4"), cuts, np.full(1, len(octets))]).astype("i4") if len(octets) else np.zeros(1, "i4")
        fragments = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(octets)])
        numbered = fragments.dictionary_encode()
        different = joined_rows(numbered.dictionary, b"\t").decode("latin-1").translate(self.letters)
        tab, space, line_end = (self.letters[ord(c)] for c in ("\t", " ", "\n"))
        inner, final, ids, ends = self.inner.tokenize, self.final.tokenize, [], [0]
        for fragment in different.split(tab) if different else []:
            if fragment[-1] != space:
                ids += [token.id for token in inner(fragment)]
            elif fragment[0] != line_end:
                ids += [token.id for token in final(fragment[:-1])]
            else:
                ids.append(BETWEEN)
            ends.append(len(ids))
        return gathered(np.array(ids, "<u4"), np.array(ends), numbered.indices.to_numpy())[0]

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of different pieces without white space, one after another, and their ends."""
        odd = pc.match_substring_regex(pieces, self.beyond_latin)
        latin = pieces.filter(pc.invert(odd))
        # No word reaches across white space, so the words of all pieces are found in one go.
        text = joined_rows(latin, "\n") + "\n" if len(latin) else ""
        ids = self.encode_words(self.latin_words.findall(text.lower()))
        between = np.flatnonzero(ids == BETWEEN)
        others = [self.encode_piece(piece) for piece in pieces.filter(odd).to_pylist()]
        sizes = [np.diff(between, prepend=-1) - 1, np.array([len(x) // 4 for x in others], "i8")]
        ends = np.cumsum(np.concatenate([np.zeros(1, "i8"), *sizes]))
        ids = np.concatenate([ids[ids != BETWEEN], np.frombuffer(b"".join(others), "<u4")])
        place, is_odd = np.empty(len(pieces), "i8"), odd.to_numpy(zero_copy_only=False)
        place[~is_odd], place[is_odd] = np.arange(len(latin)), len(latin) + np.arange(len(others))
        return gathered(ids, ends, place)

    def encode_known(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """`encode_pieces`, with what was remembered from earlier calls."""
        at = pc.index_in(pieces, self.pieces)
        new = pieces.filter(at.is_null())
        new_ids, new_ends = self.encode_pieces(new)
        all_ids = np.concatenate([self.piece_ids, new_ids])
        all_ends = np.concatenate([self.piece_ends, self.piece_ends[-1] + new_ends[1:]])
        rows = at.fill_null(-1).to_numpy(zero_copy_only=False).astype("i8")
        rows[rows < 0] = len(self.pieces) + np.arange(len(new))
        ids, ends = gathered(all_ids, all_ends, rows)
        # When there are too many, those of this call stay.
        if len(self.pieces) + len(new) <= KNOWN:
            kept, self.piece_ids, self.piece_ends = pa.concat_arrays([self.pieces, new]), all_ids, all_ends
        else:
            kept, self.piece_ids, self.piece_ends = pieces, ids, ends
        short = pc.less_equal(pc.binary_length(kept), LONGEST)
        if not pc.all(short).as_py():
            rows = np.flatnonzero(short.to_numpy(zero_copy_only=False))
            kept = kept.take(pa.array(rows))
            self.piece_ids, self.piece_ends = gathered(self.piece_ids, self.piece_ends, rows)
        self.pieces = kept
        return ids, ends

    def encode_spaced(self, text: str) -> bytes:
        """Ids of a whole text where white space is encoded too."""
        if any(c in text for c in SPLIT_ONLY) or INNER_SPACE.search(text):
            return b"".join([self.encode_piece(piece) for piece in self.spaced.findall(text)])
        first, *rest = text.split(" ")
        return self.encode_piece(first) + b"".join(map(self.after_space.__getitem__, rest))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, one after another, and their ends; a null text has none."""
        texts = texts.fill_null("")
        if not self.drops_space:
            encoded = [self.encode_spaced(text.as_py()) for text in texts]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
            return np.frombuffer(b"".join(encoded), "<u4"), ends
        pieces = pc.ascii_split_whitespace(texts)
        numbered, of_text = pieces.flatten().dictionary_encode(), pieces.offsets.to_numpy()
        # The split texts take as much memory as the texts and are not needed any more.
        del pieces
        ids, ends = gathered(*self.encode_known(numbered.dictionary), numbered.indices.to_numpy())
        return ids, ends[of_text - of_text[0]]

    def encode(self, text: str | None) -> bytes:
        """Ids of one text."""
        return self.encode_all(pa.array([text], pa.string()))[0].tobytes()

    def forget(self) -> None:
        """Let most of what was remembered go, so idle workers hold little memory."""
        for memory in (self.after_space, self.known_words):
            memory.clear()
            memory.older = {}
        release_memory()


@lru_cache(maxsize=2)
def encoder(path: str) -> BoundaryEncoder:
    """The encoder of a tokenizer file, built once in each Python worker."""
    return BoundaryEncoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """The decoder of a tokenizer file, built once in each Python worker."""
    return Decoder(path)


def column_of_ids(text: str, tokenizer: str, make: Callable[[np.ndarray, np.ndarray], pa.Array], kind: T.DataType) -> Column:
    """What `make` gives for the token ids of a text column; a null text has none.

    `make` gets the ids of some texts, one after another, and their ends: text t has ids ends[t] to ends[t + 1].
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = encoder(tokenizer)
        for ids, ends in map(one.encode_all, chain.from_iterable(map(in_parts, batches))):
            yield make(ids, ends)
        one.forget()

    share_package()
    return F.arrow_udf(encode, kind)(text)


def encode_column(text: str, tokenizer: str) -> Column:
    """Token ids of a text column as array<int>; a null text has none."""
    def as_lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends.astype("i4")), pa.array(ids.view("i4")))

    return column_of_ids(text, tokenizer, as_lists, T.ArrayType(T.IntegerType()))


def decode_column(ids: str, tokenizer: str) -> Column:
    """The text that an array<int> column of token ids decodes to; null and empty lists give ''."""
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = decoder(tokenizer)
        for lists in chain.from_iterable(map(in_parts, batches)):
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            yield pa.array([one.decode(values[a:b]) for a, b in pairwise(ends)], pa.string())
        release_memory()

    share_package()
    return F.arrow_udf(decode, T.StringType())(F.coalesce(F.col(ids), F.array().cast("array<int>")))
