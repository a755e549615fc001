"""Bitsets of small integers, such as lead hours, stored as arrays of 64-bit words."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BITS = 64


class BitSet:
    """Bitset expressions over ``members``, a range of consecutive integers.

    Unlike ``collect_set``, the aggregates use a fixed-size buffer, so Spark can generate code for
    them and partially aggregate any number of groups before the shuffle.
    """

    def __init__(self, members: range):
        self._members = members
        self._words = range(math.ceil(len(members) / _WORD_BITS))

    def collect(self, member: Column) -> Column:
        """Aggregate the non-null values of ``member`` into a bitset."""
        word_idx, mask = self._place(member)
        return F.array(
            *(F.bit_or(F.when(word_idx == i, mask).otherwise(0)) for i in self._words)
        )

    def union(self, bitset: Column) -> Column:
        """Aggregate bitsets into their union."""
        return F.array(*(F.bit_or(bitset[i]) for i in self._words))

    def size(self, bitset: Column) -> Column:
        return sum(F.bit_count(bitset[i]) for i in self._words)

    def absent(self, bitset: Column) -> Column:
        """Return the members missing from ``bitset`` in ascending order, or all if it is null."""

        def is_absent(member: Column) -> Column:
            word_idx, mask = self._place(member)
            return F.zeroifnull(bitset[word_idx]).bitwiseAND(mask) == 0

        return F.filter(
            F.sequence(F.lit(self._members[0]), F.lit(self._members[-1])), is_absent
        )

    def _place(self, member: Column) -> tuple[Column, Column]:
        """Return a member's word index and its bit mask within that word."""
        index = member - self._members[0]
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), index % _WORD_BITS)
        return (index / _WORD_BITS).cast("int"), mask
