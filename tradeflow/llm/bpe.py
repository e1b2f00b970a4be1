"""Token ids of a byte-level BPE tokenizer file, with each distinct word encoded once.

The pre-tokenizer of these files never lets a token hold white space after another
character, nor letters next to punctuation.  So a text falls apart before every space that
follows a non-space, and a plain word apart from its punctuation, whatever surrounds
them.  The parts get the ids they have in the whole text; each is encoded by the
tokenizers library when a task first meets it.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_CHARS = 4_000_000
"""Characters of distinct words that a worker remembers at most.  Then it forgets those that it has not met lately."""
WORDS_TOGETHER = 50
"""New words that the BPE model reads in one go."""
DOUBLE_SPACE = re.compile(r"\s ")
CUT = re.compile(r"(?<=\S) ")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = ".,;:!?*#$%&"
WORD = re.compile(f"[{LETTERS}]+")
MARKED_WORD = f"^[{LETTERS}]+[{MARKS}]*$"
ALPHABET = "".join(chr(c) for c in range(256) if WORD.match(chr(c)))
PARTS = re.compile(rf" ?[{LETTERS}]+|[{MARKS}]+|\n(?=[{LETTERS}])")

_encoders: dict[str, "PieceEncoder"] = {}


class _Parts(dict):
    """Ids, as bytes, of single pre-tokens, straight from the tokenizer's BPE model.

    The model reads bytes as letters; ``letters`` has them for each character of PARTS.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        plain = [chr(c) for c in range(256) if PARTS.match(chr(c) + "a")]
        self.letters = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in [" ", *plain]}

    def tokenize(self, part: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(part.translate(self.letters))]).tobytes()

    def __missing__(self, part: str) -> bytes:
        self[part] = found = self.tokenize(part)
        return found


def _stretches(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of an array in a row."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]


class _Words:
    """Ids of plain words, each with a space before it: those of the k-th word are ``sizes[k]`` ones from ``starts[k]``.

    The words lie in Arrow and numpy arrays, so that many are found at once, and take little memory.
    """

    def __init__(self, parts: _Parts, together: int, opening: np.ndarray):
        self.model, self.letters, self.together, self.opening = parts.model, parts.letters, together, opening
        self.words, self.ids = pa.array([], pa.string()), np.empty(0, np.uint32)
        self.starts, self.sizes, self.used = (np.empty(0, np.int64) for _ in range(3))
        self.calls = 0

    def tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words, and where each word begins.

        No token reaches over a space into the next word, so the model may read several words in a row.  ``opening``
        tells which ids begin with a space, and so where each word begins.
        """
        cuts = pa.array([*range(0, len(words), self.together), len(words)], pa.int32())
        ids, starts = array("I"), []
        for text in pc.binary_join(pa.ListArray.from_arrays(cuts, words), " ").to_pylist():
            starts.append(len(ids))
            ids.extend([token.id for token in self.model.tokenize(f" {text}".translate(self.letters))])
        found = np.frombuffer(ids, np.uint32)
        begins = np.flatnonzero(self.opening[found]) if self.together > 1 else np.array(starts)
        if len(begins) != len(words):
            raise ValueError(f"{len(words)} words were read as {len(begins)}")
        return found, begins

    def find(self, words: pa.Array) -> np.ndarray:
        """The place of each word.  New words are added."""
        self.forget()
        at = pc.index_in(words, value_set=self.words)
        unknown = at.is_null()
        at = at.fill_null(0).to_numpy().astype(np.int64)
        missing = words.filter(unknown).dictionary_encode()
        if len(missing):
            at[unknown.to_numpy(zero_copy_only=False)] = missing.indices.to_numpy().astype(np.int64) + len(self.words)
            ids, starts = self.tokenize(missing.dictionary)
            self.words = pa.concat_arrays([self.words, missing.dictionary])
            self.starts = np.append(self.starts, starts + len(self.ids))
            self.ids = np.append(self.ids, ids)
            self.sizes = np.diff(self.starts, append=len(self.ids))
            self.used = np.append(self.used, np.zeros(len(starts), np.int64))
        self.calls += 1
        self.used[at] = self.calls
        return at

    def forget(self) -> None:
        """Keep those met last, if there are too many."""
        chars = pc.binary_length(self.words).to_numpy().astype(np.int64) + 8
        if chars.sum() > CACHED_CHARS:
            latest = np.argsort(-self.used, kind="stable")
            kept = np.sort(latest[np.cumsum(chars[latest]) <= CACHED_CHARS // 2])
            self.words, self.used = self.words.take(pa.array(kept)), self.used[kept]
            self.ids, self.sizes = _stretches(self.ids, self.starts[kept], self.sizes[kept]), self.sizes[kept]
            self.starts = np.cumsum(self.sizes) - self.sizes


class _Pieces(dict):
    """Ids, as bytes, of each stretch between two cuts, by its text without the leading space.

    Those that are met again are taken over from ``older`` ones.
    """

    def __init__(self, tokenizer: Tokenizer, older: dict[str, bytes] | None = None):
        super().__init__()
        self.tokenizer = tokenizer
        self.older = older or {}
        self.parts = _Parts(tokenizer)
        self.chars = 0

    def keep(self, piece: str, found: bytes) -> bytes:
        self[piece] = found
        self.chars += len(piece) + 8
        return found

    def __missing__(self, piece: str) -> bytes:
        if piece in self.older:
            return self.keep(piece, self.older[piece])
        parts = PARTS.findall(" " + piece)
        if len(parts) == 1 and len(parts[0]) == len(piece) + 1:
            found = self.parts.tokenize(parts[0])
        else:
            found = self.plain(" " + piece, parts)
        if "\n" not in piece:  # the words around a line break hardly meet again
            self.keep(piece, found)
        return found

    def plain(self, piece: str, parts: list[str] | None = None) -> bytes:
        parts = PARTS.findall(piece) if parts is None else parts
        if sum(map(len, parts)) == len(piece):
            return b"".join([self[part[1:]] if part[0] == " " else self.parts[part] for part in parts])
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()


class PieceEncoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(self.tokenizer.to_str())
        before = settings["pre_tokenizer"] or {}
        added = [token["content"] for token in settings["added_tokens"]
                 if not (token["lstrip"] or token["rstrip"] or token["single_word"])]
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or settings["normalizer"] \
                or len(added) < len(settings["added_tokens"]) \
                or any(re.search(r"\s", token) or PARTS.fullmatch(token[:1]) for token in added):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.pieces = _Pieces(self.tokenizer)
        vocabulary, space = settings["model"]["vocab"], self.pieces.parts.letters[ord(" ")]
        opening = np.zeros(max(vocabulary.values()) + 1, bool)
        opening[[k for token, k in vocabulary.items() if token.startswith(space)]] = True
        # With these settings, or a token that holds a space after a letter, words in a row may get other ids.
        letters = [found for c, found in self.pieces.parts.letters.items() if WORD.fullmatch(chr(c))]
        across = re.compile(f"({'|'.join(letters)}|^[{''.join(x[-1] for x in letters)}]){space}")
        alone = any(settings["model"].get(name) for name in ("ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")) \
            or any(map(across.search, vocabulary))
        self.words = _Words(self.pieces.parts, 1 if alone else WORDS_TOGETHER, opening)

    def _forget(self) -> None:
        if self.pieces.chars > CACHED_CHARS // 2:
            self.pieces = _Pieces(self.tokenizer, dict(self.pieces))

    def _found(self, text: str) -> list[bytes]:
        self._forget()
        if text[:1] == " " or DOUBLE_SPACE.search(text):
            cuts = [0, *(found.start() for found in CUT.finditer(text)), len(text)]
            words = [text[a + (a > 0):b] for a, b in zip(cuts[:-1], cuts[1:])]
        else:
            words = text.split(" ")
        return [self.pieces.plain(words[0]), *map(self.pieces.__getitem__, words[1:])]

    def piece_counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each stretch between two cuts begins in the text, and its number of tokens."""
        counts = np.fromiter(map(len, self._found(text)), np.int64) // 4
        return np.array([0, *(found.start() for found in CUT.finditer(text))]), counts

    def count(self, text: str) -> int:
        return sum(map(len, self._found(text))) // 4

    def encode(self, text: str) -> np.ndarray:
        """Token ids (uint32) of the whole text, without added special tokens."""
        return np.frombuffer(b"".join(self._found(text)), np.uint32)


    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids (uint32) of many whole texts in a row, and the number of tokens of each; null texts have none.

        The texts are split together, and each distinct word is looked up once.
        """
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        pieces = split.flatten().dictionary_encode()
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        firsts, at, known = np.append(0, ends[:-1]), pieces.indices.to_numpy().astype(np.int64), pieces.dictionary.cast(pa.string())
        is_plain = pc.match_substring_regex(known, MARKED_WORD).to_numpy(zero_copy_only=False)
        plain, odd = np.flatnonzero(is_plain), np.flatnonzero(~is_plain)
        others = known.take(pa.array(odd)).to_pylist()
        # A space after white space is no cut: such a text is encoded by itself.
        ragged = np.zeros(len(known), bool)
        ragged[odd] = [not piece or piece[-1].isspace() for piece in others]
        apart = np.flatnonzero(np.logical_or.reduceat(ragged[at], firsts)) if ragged.any() else firsts[:0]
        self._forget()

        # A piece is a plain word and the marks after it, or else it is looked up whole.
        marked = known.take(pa.array(plain))
        places = self.words.find(pc.ascii_rtrim(marked, MARKS))
        marks = pc.utf8_ltrim(marked, ALPHABET).dictionary_encode()
        found = [b"" if skip else self.pieces[piece] for piece, skip in zip(others, ragged[odd])]
        found += [self.pieces.parts[mark] if mark else b"" for mark in marks.dictionary.to_pylist()]
        # The first word of a text has no space before it.
        found += [self.pieces.plain(known[k].as_py()) for k in at[firsts].tolist()]
        found += [b"".join(self._found(texts[k].as_py())) for k in apart.tolist()]
        found.append(b"")

        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = len(self.words.ids) + np.cumsum(lengths) - lengths
        mark, whole = len(others) + marks.indices.to_numpy(), len(others) + len(marks.dictionary)
        starts, sizes = np.zeros((2, len(known) + len(found) - whole, 2), np.int64)
        for all_of, of_word, of_found in ((starts, self.words.starts, begins), (sizes, self.words.sizes, lengths)):
            all_of[plain, 0], all_of[plain, 1] = of_word[places], of_found[mark]
            all_of[odd, 0], all_of[len(known):, 0] = of_found[:len(others)], of_found[whole:]
        pool = _stretches(np.append(self.words.ids, np.frombuffer(b"".join(found), np.uint32)), starts.ravel(), sizes.ravel())
        sizes = sizes.sum(axis=1)
        starts = np.cumsum(sizes) - sizes

        at[firsts] = len(known) + np.arange(len(texts))
        for n, k in enumerate(apart.tolist()):
            at[firsts[k]:ends[k]] = len(sizes) - 1  # nothing: all ids come with the first word
            at[firsts[k]] = len(known) + len(texts) + n
        each = sizes[at]
        return _stretches(pool, starts[at], each), np.add.reduceat(each, firsts)


def encoder(path: str) -> PieceEncoder:
    """The encoder for a tokenizer file, loaded once per worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
