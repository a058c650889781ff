"""Token ids of whole Arrow columns of text, exactly as a tokenizer's own library gives them.

Texts are handled in slabs of about equal bytes.  A text longer than a slab is cut where no token can
reach across: between a word and a following space.  Many tokenizers drop white space altogether; for
those a slab is split into words, each distinct word is encoded once, and its ids are gathered back into
place with numpy.  Cost then follows the distinct words, and memory the slab, not the table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 3 << 20
#: Most words whose ids a worker remembers between slabs, and most bytes that words and ids may take.
KNOWN_WORDS, KNOWN_BYTES = 1 << 19, 48 << 20
#: Words given to the library in one call; its answers take far more memory than ids.
CALL_WORDS = 1 << 14
#: Latin letters and then punctuation (no apostrophe, which starts contractions): two plain pieces at most.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:-@\\[-`{-~]*$"
LETTERS_THEN_MARKS = "^([^!-@\\[-`{-~]+)([!-@\\[-`{-~]+)$"
#: A few words and the white space between them, to see how a tokenizer treats both.
PROBE = ["Straße,", "École...", "NAÏVE!!", "word", "a|b", "x.%%%", "Ünï", "don't", "12a", "ÿ;"]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """File ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return TextEncoder(path)


class TextEncoder:
    """Ids of texts by a ``.json`` file (tokenizers) or a ``.model`` file (sentencepiece), without added tokens."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode_batch = lambda texts: model.encode(texts, num_threads=1)
            self.vocabulary_size = model.vocab_size()
            self.space_belongs_to_word = False   # the model itself puts a space before each text
            self.by_word = False
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode_batch = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.vocabulary_size = tokenizer.get_vocab_size()
        self.space_belongs_to_word = True
        joined, *alone = self.encode_batch(["  ".join(PROBE) + " \n", *PROBE])
        self.by_word = joined == [i for ids in alone for i in ids]
        self._known = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._plain = _PlainWords(path, tokenizer) if self.by_word else None
        if self._plain and not self._plain.agrees(self):
            self._plain = None

    def slabs(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, ends) of consecutive slabs; ``ends`` holds the id count up to the end of each text.

        A text cut into several slabs closes in the last of them, so the earlier slabs of it list no end.
        Null texts count as empty.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        first, held = 0, 0
        for i, size in enumerate(sizes):
            if first < i and held + size > SLAB_BYTES:   # empty texts before a long one hold no bytes, yet have ends
                yield self._encode(texts.slice(first, i - first))
                first, held = i, 0
            if size > SLAB_BYTES:
                *begun, last = self._pieces(texts[i].as_py())
                for piece in begun:
                    yield self._encode(pa.array([piece], pa.large_string()))[0], np.zeros(0, np.int64)
                yield self._encode(pa.array([last], pa.large_string()))
                first = i + 1
            else:
                held += size
        if first < len(texts):
            yield self._encode(texts.slice(first))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text; the ids of a slab are let go before the next is encoded."""
        out, open_text = [], 0
        for ids, ends in self.slabs(texts):
            if len(ends):
                counts = np.diff(ends, prepend=0)
                counts[0] += open_text
                out.append(counts)
            open_text = 0 if len(ends) else open_text + len(ids)
        return np.concatenate(out) if out else np.zeros(0, np.int64)

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        begun: list[np.ndarray] = []
        for ids, ends in self.slabs(texts):
            if not len(ends):
                begun.append(ids)
                continue
            start = 0
            for end in ends:
                yield np.concatenate([*begun, ids[start:end]]) if begun else ids[start:end]
                begun, start = [], end

    def _pieces(self, text: str) -> Iterator[str]:
        """Parts of a long text, cut before white space.

        Where the tokenizer drops white space, any will do; otherwise it is a single space between a visible
        character and an ASCII letter.
        """
        cut = re.compile(r"[ \t-\r]" if self.by_word else r"(?<=[!-~]) (?=[A-Za-z])")
        at = 0
        while len(text) - at > SLAB_BYTES // 4 and (m := cut.search(text, at + SLAB_BYTES // 4)):
            yield text[at:m.start()]
            at = m.start() if self.space_belongs_to_word else m.end()
        yield text[at:]

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            lists = self.encode_batch(texts.to_pylist())
            ends = np.cumsum([len(x) for x in lists], dtype=np.int64)
            return np.fromiter((i for x in lists for i in x), np.uint32, int(ends[-1])), ends
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        place, ids, ends = self._known_ids(coded.dictionary)
        word = place[coded.indices.to_numpy()]
        lengths = np.diff(ends, prepend=0)
        count = lengths[word]
        until = np.concatenate([[0], np.cumsum(count)])
        gathered = ids[np.repeat((ends - lengths)[word] - until[:-1], count) + np.arange(until[-1])]
        word_ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        return gathered, until[word_ends]

    def _known_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each of these distinct words stands among the known words, whose ids and ends follow."""
        known, ids, ends = self._known
        place = pc.index_in(words, value_set=known)
        if place.null_count:
            if len(known) + place.null_count > KNOWN_WORDS or known.nbytes + ids.nbytes + ends.nbytes > KNOWN_BYTES:
                known, ids, ends, place = known[:0], ids[:0], ends[:0], pa.nulls(len(words), pa.int32())
            new = words.filter(pc.is_null(place))
            calls = [self._word_ids(new.slice(at, CALL_WORDS)) for at in range(0, len(new), CALL_WORDS)]
            new_ids, new_ends = np.concatenate([x for x, _ in calls]), np.cumsum(np.concatenate([np.diff(x, prepend=0) for _, x in calls]))
            place = place.to_numpy(zero_copy_only=False)
            place[np.isnan(place)] = np.arange(len(known), len(known) + len(new))
            self._known = known, ids, ends = pa.concat_arrays([known, new]), np.concatenate([ids, new_ids]), np.concatenate([ends, len(ids) + new_ends])
        return np.asarray(place).astype(np.int64), ids, ends

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words one after another, and where each word's ids end."""
        if not self._plain:
            return _joined(self.encode_batch(words.to_pylist()))
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        odd_ids, odd_ends = _joined(self.encode_batch(words.filter(pc.invert(plain)).to_pylist()))
        ids, ends = self._plain.encode(words.filter(plain))
        mask = plain.to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(words), np.int64)
        lengths[mask], lengths[~mask] = np.diff(ends, prepend=0), np.diff(odd_ends, prepend=0)
        all_ends = np.cumsum(lengths)
        out = np.empty(int(all_ends[-1]) if len(words) else 0, np.uint32)
        from_plain = np.repeat(mask, lengths)
        out[from_plain], out[~from_plain] = ids, odd_ids
        return out, all_ends


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([len(x) for x in lists], dtype=np.int64)
    return np.fromiter((i for x in lists for i in x), np.uint32, int(ends[-1]) if lists else 0), ends


class _PlainWords:
    """Words of Latin letters and closing punctuation, encoded by the tokenizer's own model in one call.

    For these words the normalizer only lower-cases and the splitter only parts letters from punctuation.
    Both are done here for all words at once, and the model gets them joined by spaces.
    """

    def __init__(self, path: str, tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        self.model.normalizer = None
        self.model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        closing = np.zeros(tokenizer.get_vocab_size(), bool)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        for token, i in tokenizer.get_vocab().items():
            closing[i] = bool(suffix) and token.endswith(suffix)
        self.closing = closing

    def agrees(self, whole: TextEncoder) -> bool:
        """Whether the shortcut gives the library's ids for plain words of every letter and mark."""
        if not self.closing.any():
            return False
        letters = [chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]]
        marks = [chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]
        words = [*letters, *(f"a{x}b" for x in letters), *(f"Ab{m}" for m in marks), *(f"é{m}{m}." for m in marks)]
        want, got = _joined(whole.encode_batch(words)), self.encode(pa.array(words, pa.large_string()))
        return all(np.array_equal(x, y) for x, y in zip(want, got, strict=True))

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        parted = pc.utf8_lower(pc.replace_substring_regex(words, LETTERS_THEN_MARKS, r"\1 \2"))
        parts = 1 + pc.count_substring(parted, " ").to_numpy(zero_copy_only=False).astype(np.int64)
        joined = " ".join(parted.to_pylist())
        if not joined.isascii():
            joined = re.sub("[À-ÿ]", lambda m: self.letters[ord(m[0])], joined)
        ids = np.array(self.model.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        part_ends = np.flatnonzero(self.closing[ids]) + 1
        return ids, part_ends[np.cumsum(parts) - 1]
