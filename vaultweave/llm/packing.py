"""Documents as token sequences of one length, packed with little waste.

How documents are packed depends only on how many pieces there are of each
length, a table as long as a sequence, whatever the number of documents.
Bin completion works on that table. A best-fit packing is the first to beat.
Then, around the longest piece left, sequences are filled in every way that may
lead to a better packing, the least waste first. Fillings in which one longer
piece could stand for others are left out. A filling is used as often as there
are pieces for it, then less often. A branch ends once it has wasted more than
the best packing can spare, or reaches pieces that were left before with as
much to spare; the search then goes back and tries the next filling. It ends with
a packing that fills as few sequences as the tokens need, when all is tried, or
after a number of fillings in proportion to the capacity, as the problem is
NP-hard. Pieces then take their places by their rank among those of equal length.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.tables import stored
from vaultweave.llm.text_arrays import Texts, chunks

PIECES = "piece int, start long, length long, ids_crc32 long, ids binary"
#: Words whose tokens a worker keeps at most, beside those of the texts at hand; about 40 bytes each.
KEPT_WORDS = 1_000_000
#: Bits of a word's hash by which it is found again: the first ones or, where another word has these, the next.
HASH_BITS = 22
#: Pieces that are given their places together; their ids take 8 KB each at a capacity of 2,048.
PLACED_ROWS = 1_000
#: Fillings that the search for a packing tries at most, for each token of the capacity. A first packing takes two at most.
TRIES = 3

#: What a byte is: part of a word, a Latin letter, a sign or digit.
_INSIDE, _LETTER, _SIGN = 1, 2, 4
_KINDS = np.array([(n not in (9, 10, 11, 12, 13, 32)) * _INSIDE | (n < 128 and chr(n).isalpha()) * _LETTER
                   | (32 < n < 127 and not chr(n).isalpha()) * _SIGN for n in range(256)], np.uint8)
#: Words that tokenizers take in one piece.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def word_parts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``texts.words()``, with words also cut where a sign or digit follows a Latin letter: ``word`` and ``,``."""
    data, kinds = texts.data, _KINDS[texts.data]
    # In UTF-8, À to ÿ are the byte C3 and one more; two of these are signs.
    kinds[1:] |= ((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)).view(np.uint8) * np.uint8(_LETTER)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kinds & _INSIDE
    begins = inside[1:] & ~inside[:-1]
    begins[1:-1] |= (kinds[:-1] << 1 & kinds[1:] & _SIGN) != 0
    begins[texts.bounds] = inside[1:][texts.bounds]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(inside[:-1] & (begins | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, texts.bounds)


class WordTokenizer:
    """Token ids of texts.

    Texts repeat words, so a word is given to the tokenizer once, together with
    the other new words of some texts. All are forgotten when there are too many.
    That is right for tokenizers that ignore case and never join letters with
    white space, signs or digits. With any other, which shows on a few trial
    texts, each text is encoded as a whole.
    """

    TRIALS = ["The End, the end", "Don't  stop\n", "a b\tc", "Éa é 7th x86 (word).", "word-wordy 12 345,678", " leading", "UPPER Upper upper"]

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Strings such as <|endoftext|>, which have ids of their own only as they are written.
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Whether each token ends a word, if tokens show that.
        self.ends_word = None
        if suffix:
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[n for token, n in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()
        self.by_word = True
        trials = next(chunks(pa.array(self.TRIALS)))
        plain = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in self.TRIALS]
        self.by_word = [ids.tolist() for ids in self.ids(trials)] == plain

    @classmethod
    def of_process(cls, path: str) -> WordTokenizer:
        """The tokenizer that earlier tasks of this worker have used, with the words it knows."""
        if getattr(cls, "latest", (None, None))[0] != path:
            cls.latest = path, cls(path)
        return cls.latest[1]

    def _forget(self) -> None:
        #: The number of the word that has these bits in its hash; word 0 is none.
        self.numbers = np.zeros(1 << HASH_BITS, np.int32)
        #: The hash of each word, and where its tokens begin and end in ``tokens``.
        self.known, self.bounds, self.tokens = np.zeros(1, np.uint64), np.zeros(2, np.int64), np.zeros(0, "<u4")

    @staticmethod
    def _slots(hashes: np.ndarray, choice: int) -> np.ndarray:
        """Where in ``numbers`` words may be, by their first (0) or next bits (1)."""
        return hashes << np.uint64(choice * HASH_BITS) >> np.uint64(64 - HASH_BITS)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each known word, and the places of ``hashes`` that are not known."""
        words = self.numbers[self._slots(hashes, 0)]
        new = np.flatnonzero(self.known[words] != hashes)
        words[new] = self.numbers[self._slots(hashes[new], 1)]
        return words, new[self.known[words[new]] != hashes[new]]

    def _encoded(self, words: list[str], whole: bool) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of ``words`` and how many each has; ``whole`` words have one that ends a word, their last."""
        if whole and self.ends_word is not None:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        places = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64, len(encoded))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return np.array(encoded.ids, "<u4"), np.diff(np.searchsorted(places, np.concatenate([[0], np.cumsum(lengths + 1)])))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        """Add the tokens of new ``words``; their numbers."""
        whole = np.fromiter((_LETTERS.fullmatch(w) is not None for w in words), bool, len(words))
        numbers, tokens, sizes = np.zeros(len(words), np.int32), [self.tokens], []
        for kind in (True, False):
            own = np.flatnonzero(whole == kind)
            if len(own):
                numbers[own] = np.arange(len(own)) + len(self.known)
                self.known = np.concatenate([self.known, hashes[own]])
                ids, each = self._encoded([words[n] for n in own.tolist()], kind)
                tokens.append(ids)
                sizes.append(each)
        self.tokens = np.concatenate(tokens)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes))])
        slots = self._slots(hashes, 0)
        taken = self.numbers[slots] != 0
        self.numbers[slots[~taken]] = numbers[~taken]
        self.numbers[self._slots(hashes[taken], 1)] = numbers[taken]
        return numbers

    def ids(self, texts: Texts) -> list[np.ndarray]:
        """The ids of each text."""
        data = texts.data.tobytes()
        if not self.by_word:
            whole = [data[a:b].decode() for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True)]
            return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch(whole, add_special_tokens=False)]
        exact = any(t in data for t in self.special)
        starts, ends, first = texts.words() if exact else word_parts(texts)
        if not len(starts):
            return [np.zeros(0, "<u4")] * len(texts)
        hashes = texts.span_hashes(starts, ends, "" if exact else "case")
        number, new = self._find(hashes)
        if len(self.known) + len(new) > KEPT_WORDS:
            self._forget()
            number, new = self._find(hashes)
        if len(new):
            own, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            places = new[at]
            words = [data[a:b].decode() for a, b in zip(starts[places].tolist(), ends[places].tolist(), strict=True)]
            number[new] = self._learn(own, words)[which]
        begin = self.bounds[number]
        own = self.bounds[number + 1] - begin
        passed = np.concatenate([[0], np.cumsum(own)])
        tokens = self.tokens[np.repeat(begin - passed[:-1], own) + np.arange(passed[-1])]
        return np.split(tokens, passed[first[1:-1]])


def _narrow(ids: bytes) -> bytes:
    """Ids of 32 bits in 16 bits each, if all fit."""
    values = np.frombuffer(ids, "<u4")
    return values.astype("<u2").tobytes() if values.max() < 1 << 16 else ids


def _wide(ids: bytes, length: int) -> bytes:
    """The ``length`` ids that ``_narrow`` was given."""
    return np.frombuffer(ids, "<u2").astype("<u4").tobytes() if len(ids) == 2 * length else ids


def tokenize(docs: DataFrame, tokenizer_path: str, capacity: int, key: str = "doc_id", column: str = "text",
             end_id: int = 0, keep_ids: bool = True, narrow: bool = False) -> DataFrame:
    """The pieces of each document: its token ids and ``end_id``, cut only where longer than ``capacity``.

    Columns: ``key``, ``piece`` from 0, ``start`` (ids before it), ``length``,
    ``ids_crc32`` and, with ``keep_ids``, ``ids`` (32 bits each, little-endian;
    with ``narrow``, 16 bits in pieces where all fit).
    A null text is empty and has the end id only.
    """
    key_field = docs.schema[key]
    names = [key, "piece", "start", "length", "ids_crc32", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, end = WordTokenizer.of_process(tokenizer_path), np.array([end_id], "<u4").tobytes()
        # A batch for each chunk of texts: what is held at once does not depend on how many rows arrive together.
        for keys, texts in ((batch.column(0)[texts.rows], texts) for batch in batches for texts in chunks(batch.column(1))):
            columns: list[list] = [[] for _ in names]
            kinds = [keys.type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            for doc, ids in zip(keys.to_pylist(), tokenizer.ids(texts), strict=True):
                ids = ids.tobytes() + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    row = (doc, piece, at // 4, len(own) // 4, zlib.crc32(own), (_narrow(own) if narrow else own) if keep_ids else None)
                    for values, value in zip(columns, row, strict=True):
                        values.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, kinds, strict=True)], names)

    return docs.select(key, column).mapInArrow(cut, f"`{key}` {key_field.dataType.simpleString()}, {PIECES}")


def _reachable(counts: np.ndarray, lengths: Sequence[int], room: int) -> array:
    """For each sum up to ``room``, the last place in ``lengths`` from which on pieces can have it, or -1.

    Pieces from an earlier place on can have it too. The search holds one such
    table for each filling on its way, thousands at a time, so they are kept short.
    """
    last, sums, within = array("i", [-1]) * (room + 1), 1, (1 << room + 1) - 1
    last[0] = len(lengths)
    for at, length in zip(range(len(lengths) - 1, -1, -1), reversed(lengths), strict=True):
        own, left, step = sums, min(int(counts[length]), room // length), 1
        while left:
            taken = min(step, left)
            own |= own << taken * length & within
            left, step = left - taken, 2 * step
        new, sums = own ^ sums, own
        while new:
            place = new.bit_length() - 1
            last[place] = at
            new ^= 1 << place
    return last


def _lengths(counts: np.ndarray, room: int) -> array:
    """The lengths up to ``room`` of which there are pieces, the longest first."""
    return array("i", np.flatnonzero(counts[:room + 1])[::-1].tolist())


def completion(counts: np.ndarray, room: int) -> list[int]:
    """The lengths that fill ``room`` with the least waste, of those the longest first.

    The sums that further pieces can reach bound a branch's waste exactly, so
    every branch entered leads to a best filling. A filling in which some
    pieces could give way to one as long or longer is dominated: it
    wastes more, or the longer piece has been tried before.
    """
    lengths = _lengths(counts, room)
    last = _reachable(counts, lengths, room)
    free, chosen = max(n for n, at in enumerate(last) if at >= 0), []
    for at, length in enumerate(lengths):
        for used in range(min(int(counts[length]), free // length), 0, -1):
            if last[free - used * length] > at:
                chosen += [length] * used
                free -= used * length
                break
        if not free:
            break
    return chosen


Filling = list[tuple[int, int]]


def _dominated(counts: np.ndarray, filling: Filling, room: int) -> bool:
    """Whether one of the pieces left over could take the place of shorter ones of ``filling``, or of several as long as it together."""
    waste, one, more, left = room - sum(length * pieces for length, pieces in filling), 0, 0, counts[:room + 1] > 0
    for length, pieces in filling:
        left[length] = counts[length] > pieces
        for _ in range(pieces):
            more |= (one | more) << length
            one |= 1 << length
    # The lengths that have room in place of some pieces, as bits: up to ``waste`` more than these have.
    replacing = more
    for more_room in range(1, waste + 1):
        replacing |= (one | more) << more_room
    return any(replacing >> length & 1 for length in np.flatnonzero(left).tolist())


def completions(counts: np.ndarray, room: int, most_waste: int, tries: Iterator[int]) -> Iterator[Filling]:
    """The fillings of ``room`` that waste at most ``most_waste`` and are not dominated, the least waste first, while ``tries`` last."""
    lengths = _lengths(counts, room)
    last = _reachable(counts, lengths, room)

    def exact(start: int, free: int) -> Iterator[Filling]:
        if not free:
            yield []
        for at in range(start, len(lengths)):
            if not free or last[free] < at:
                return
            for used in range(min(int(counts[lengths[at]]), free // lengths[at]), 0, -1):
                if last[free - used * lengths[at]] > at:
                    yield from ([(lengths[at], used), *rest] for rest in exact(at + 1, free - used * lengths[at]))

    for filled in range(room, max(-1, room - most_waste - 1), -1):
        if last[filled] >= 0:
            yield from (filling for filling, _ in zip(exact(0, filled), tries, strict=False) if not _dominated(counts, filling, room))


def best_fit(counts: np.ndarray) -> list[tuple[int, Filling]]:
    """Longest pieces first, each into the fullest sequence that has room: (sequences, [(length, pieces), ...])."""
    open_: dict[tuple, int] = {}
    rooms: list[tuple[int, tuple]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            place = bisect.bisect_left(rooms, (length,))
            if place == len(rooms):
                each = (len(counts) - 1) // length
                # Nothing has room: whole new sequences of this length, and one for the rest.
                pieces = each if left >= each else left
                times, filling, room = left // pieces, ((length, pieces),), len(counts) - 1 - pieces * length
            else:
                room, old = rooms[place]
                pieces = min(room // length, left)
                times = min(open_[old], left // pieces)
                open_[old] -= times
                if not open_[old]:
                    del open_[old], rooms[place]
                filling, room = (*old, (length, pieces)), room - pieces * length
            left -= times * pieces
            if filling not in open_:
                bisect.insort(rooms, (room, filling))
            open_[filling] = open_.get(filling, 0) + times
    return [(times, list(filling)) for filling, times in open_.items()]


def _branches(counts: np.ndarray, spare: int, tries: Iterator[int]) -> Iterator[tuple[int, Filling, int]]:
    """Ways to go on with the longest of the pieces left: (sequences, filling, waste)."""
    capacity, first = len(counts) - 1, int(np.flatnonzero(counts)[-1])
    others = counts[:capacity - first + 1].copy()
    others[first:first + 1] -= 1
    for rest in completions(others, capacity - first, spare, tries):
        pieces = dict(rest)
        filling = [(first, 1 + pieces.pop(first, 0)), *pieces.items()]
        waste = capacity - sum(length * n for length, n in filling)
        for times in range(min(int(counts[length]) // n for length, n in filling), 0, -1):
            if times * waste <= spare:
                yield times, filling, times * waste


def best_fillings(counts: np.ndarray) -> list[tuple[int, Filling]]:
    """How to pack ``counts[n]`` pieces of each length n in few sequences: (sequences, [(length, pieces), ...])."""
    best, capacity = best_fit(counts), len(counts) - 1
    total = int((counts * np.arange(len(counts))).sum())
    # What may be wasted if one sequence is to be saved.
    spare = (sum(times for times, _ in best) - 1) * capacity - total
    if spare < 0:
        return best
    tries, left, chosen = iter(range(TRIES * len(counts))), counts.copy(), []
    branches, seen = [_branches(left, spare, tries)], {}
    while branches and next(tries, None) is not None:
        step = next(branches[-1], None)
        if step is None:
            branches.pop()
            if chosen:
                _take(left, chosen[-1], -1)
                spare += chosen.pop()[2]
            continue
        if step[2] > spare:
            continue
        _take(left, step, 1)
        chosen.append(step)
        spare -= step[2]
        if not left.any():
            best = [(times, filling) for times, filling, _ in chosen]
            # The next packing has to save one more than this one, which has wasted all it could.
            spare = -capacity
            if sum(waste for *_, waste in chosen) < capacity:
                return best
        state = hashlib.blake2b(left.tobytes(), digest_size=16).digest()
        if left.any() and spare > seen.get(state, -1):
            seen[state] = spare
            branches.append(_branches(left, spare, tries))
        else:
            _take(left, step, -1)
            spare += chosen.pop()[2]
    return best


def _take(counts: np.ndarray, step: tuple[int, Filling, int], sign: int) -> None:
    """Take the pieces of a ``step`` from ``counts``, or with ``sign`` -1 give them back."""
    for length, pieces in step[1]:
        counts[length] -= sign * step[0] * pieces


def _places(counts: np.ndarray, packing: list) -> np.ndarray:
    """Rows of (first position, length, pieces a sequence, first sequence, first offset), by first position.

    Positions number all pieces from 0, by length.
    """
    next_position = np.concatenate([[0], np.cumsum(counts)[:-1]])
    rows, sequence = [], 0
    for times, filling in packing:
        offset = 0
        for length, pieces in filling:
            rows.append((next_position[length], length, pieces, sequence, offset))
            next_position[length] += times * pieces
            offset += length * pieces
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2_048, key: str = "doc_id", column: str = "text",
                   keep_ids: bool = True) -> DataFrame:
    """The pieces of ``tokenize`` with ``sequence_id`` and ``offset``, their place in a sequence of ``capacity`` ids.

    Each sequence is filled from 0 without gaps. Repeated documents are packed
    each; other columns are ignored; no documents give no pieces.
    """
    pieces = stored(tokenize(docs, tokenizer_path, capacity, key, column, keep_ids=keep_ids, narrow=True))
    order = ["length", key, "piece"]
    # By length, cut into ranges of about equal size, however many pieces share a length.
    ranked = stored(pieces.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    counts = np.zeros(capacity + 1, np.int64)
    for row in ranked.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    parts = sorted(ranked.groupBy(F.shiftright("_at", 33).alias("part")).count().collect())
    before = dict(zip([p["part"] for p in parts], np.cumsum([0, *(p["count"] for p in parts)]).tolist(), strict=False))
    places = _places(counts, best_fillings(counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(first, PLACED_ROWS) for whole in batches for first in range(0, whole.num_rows, PLACED_ROWS)):
            at = batch.column("_at").to_numpy()
            position = np.array([before[p] for p in (at >> 33).tolist()]) + (at & ((1 << 33) - 1))
            first, length, pieces, sequence, offset = places[np.searchsorted(places[:, 0], position, "right") - 1].T
            rank = position - first
            kept = [batch.column(n) for n in names]
            if keep_ids:
                sizes = batch.column("length").to_pylist()
                kept[names.index("ids")] = pa.array(map(_wide, batch.column("ids").to_pylist(), sizes), pa.binary())
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence + rank // pieces), pa.array(offset + rank % pieces * length)],
                                             [*names, "sequence_id", "offset"])

    names = [c for c in pieces.columns if keep_ids or c != "ids"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in names)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
