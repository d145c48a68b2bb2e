"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as SQL expressions.

A Karp-Rabin rolling hash is computed over a text's word n-grams. The minimum is selected from each
window of consecutive hashes, taking the rightmost on ties. The selected hashes and their positions
form the fingerprint, which is computed per row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.llm.documents import split_words

# The largest prime below 2^32, and a base chosen so that no step of the hash overflows 63 bits.
MODULUS = 4_294_967_291
BASE = 1_000_000_007
WORD_HASH_BITS = 31

_POSITION_BITS = 31
_LAST_POSITION = (1 << _POSITION_BITS) - 1
# Appending to a SQL array copies it, so restart the rolling hash after this many n-grams.
_RUN = 16


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints texts using n-grams of ``gram_words`` words, in windows of ``window`` hashes."""

    gram_words: int = 4
    window: int = 6

    def __post_init__(self) -> None:
        if self.gram_words < 1 or self.window < 1:
            raise ValueError("Grams and windows must not be empty")

    @property
    def guaranteed_words(self) -> int:
        """Minimum word count at which a shared passage must contain a shared fingerprint entry."""
        return self.gram_words + self.window - 1

    def fingerprint(self, text: Column) -> Column:
        """Return the full text's ``(hash, position)`` entries, ordered by 0-based word position.

        A text shorter than an n-gram counts as one n-gram, and too few n-grams to fill a window
        count as one window. Null texts and texts without words have no entries. Runtime is linear
        in the text's length.
        """
        word_hashes = F.transform(
            split_words(F.coalesce(text, F.lit(""))),
            lambda word: F.shiftrightunsigned(F.xxhash64(word), 64 - WORD_HASH_BITS),
        )
        # Pack the inverted position into the low bits so that ties go to the rightmost hash.
        keys = F.transform(
            _let(word_hashes, self._gram_hashes),
            lambda ngram_hash, position: F.shiftleft(ngram_hash, _POSITION_BITS)
            + (_LAST_POSITION - position),
        )
        return F.transform(_let(keys, self._window_minima), _decode_entry)

    def _gram_hashes(self, word_hashes: Column) -> Column:
        ngram_size = self.gram_words
        outgoing_weight = pow(BASE, ngram_size, MODULUS)

        def hash_ngram(start: Column) -> Column:
            return F.aggregate(
                F.slice(word_hashes, start + 1, ngram_size),
                F.lit(0).cast("long"),
                lambda acc, word_hash: (acc * BASE + word_hash) % MODULUS,
            )

        def compute_rolling_hashes(start: Column) -> Column:
            def append_next_hash(hashes: Column, incoming: Column) -> Column:
                outgoing = word_hashes[start + F.size(hashes) - 1]
                next_hash = (
                    F.element_at(hashes, -1) * BASE
                    + incoming
                    - outgoing * outgoing_weight
                )
                return F.array_append(hashes, F.pmod(next_hash, F.lit(MODULUS)))

            incoming = F.slice(word_hashes, start + ngram_size + 1, _RUN - 1)
            return F.aggregate(incoming, F.array(hash_ngram(start)), append_next_hash)

        return F.flatten(
            F.transform(_starts(word_hashes, ngram_size, _RUN), compute_rolling_hashes)
        )

    def _window_minima(self, keys: Column) -> Column:
        def get_window_min(start: Column) -> Column:
            return F.array_min(F.slice(keys, start + 1, self.window))

        return F.array_distinct(
            F.transform(_starts(keys, self.window, 1), get_window_min)
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def find_shared_entries(left: Column, right: Column) -> Column:
    """Return the entries of ``left`` whose hash is also in ``right``, to locate shared passages."""
    return _let(
        F.array_intersect(left["hash"], right["hash"]),
        lambda shared: F.filter(
            left, lambda entry: F.array_contains(shared, entry["hash"])
        ),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``HASH@position`` entries."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat(
            F.hex(entry["hash"]), F.lit("@"), entry["position"].cast("string")
        ),
    )
    return F.array_join(entries, " ")


def _decode_entry(key: Column) -> Column:
    position = (_LAST_POSITION - key.bitwiseAND(_LAST_POSITION)).cast("int")
    return F.struct(
        F.shiftright(key, _POSITION_BITS).alias("hash"), position.alias("position")
    )


def _starts(items: Column, width: int, step: int) -> Column:
    """Return sliding window start offsets: ``[]`` if empty, ``[0]`` if shorter than ``width``."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size(items) - width, F.lit(0)), F.lit(step)
    )
    return F.when(F.size(items) > 0, starts).otherwise(F.array())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
