"""Edit distance up to a small limit, in time linear in the length, from SQL functions alone.

Lengths and edits count characters, not bytes.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyard.columns import let

# With more, the band's rows no longer fit into one 64-bit word.
MAX_EDITS = 4

_LOW_BIT_OF_EACH_PAIR = 0x5555555555555555


def bounded_edit_distance(one: Column, other: Column, limit: int) -> Column:
    """The Levenshtein distance of two texts, or ``limit + 1`` if it is greater."""
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(f"the number of edits must lie between 0 and {MAX_EDITS}")
    middles = _strip_common_affix(
        _strip_common_affix(F.array(one, other), at_end=False), at_end=True
    )
    # The same last character on both sides changes no distance, and leaves neither empty.
    characters = F.transform(
        middles, lambda text: F.split(F.concat(text, F.lit("$")), "")
    )
    return let(characters, lambda both: _banded_distance(both[0], both[1], limit))


def character_signature(text: Column) -> Column:
    """A 64-bit digest of which one edit changes at most two bits.

    It holds the counts of 32 classes of characters, each modulo 4 in a two-bit Gray code.
    """

    def counted(counts: Column, character: Column) -> Column:
        unit = F.call_function(
            "shiftleft", _long_literal(1), F.ascii(character) % 32 * 2
        )
        return counts.bitwiseXOR(unit).bitwiseXOR(
            F.shiftleft(counts.bitwiseAND(unit), 1)
        )

    def gray_coded(counts: Column) -> Column:
        return counts.bitwiseXOR(
            F.shiftrightunsigned(counts, 1).bitwiseAND(_LOW_BIT_OF_EACH_PAIR)
        )

    return F.aggregate(F.split(text, ""), _long_literal(0), counted, gray_coded)


def _strip_common_affix(pair: Column, at_end: bool) -> Column:
    """Two texts without the beginning, or the end, that they share. It is found by bisection."""

    def trim(texts: Column) -> Column:
        shortest = F.least(F.length(texts[0]), F.length(texts[1]))

        def extended(shared: Column, bit: Column) -> Column:
            size = shared + F.call_function("shiftleft", F.lit(1), bit)
            start = -size if at_end else F.lit(1)
            alike = F.substring(texts[0], start, size) == F.substring(
                texts[1], start, size
            )
            return F.when(alike, size).otherwise(shared)

        def without(shared: Column) -> Column:
            start = F.lit(1) if at_end else shared + 1
            return F.transform(
                texts, lambda own: F.substring(own, start, F.length(own) - shared)
            )

        bits = F.sequence(F.length(F.bin(shortest)) - 1, F.lit(0), F.lit(-1))
        return F.aggregate(bits, F.lit(0), extended, without)

    return let(pair, trim)


def _banded_distance(one: Column, other: Column, limit: int) -> Column:
    """Run the Levenshtein automaton along the main diagonal, all its states as bits of one word.

    This is the shift-and method of Wu and Manber, cut down to a band. Bit ``d`` of row ``e`` says
    that the i characters read of ``one`` become the first ``i + d - limit`` characters of ``other``
    with e edits. An edit is a shift to the next row, and a word without bits ends the work.
    """
    row = 2 * limit + 2
    in_every_row = sum(1 << row * edits for edits in range(limit + 1))

    def with_insertions(states: Column) -> Column:
        return _bitwise_or_all(
            [F.shiftleft(states, (row + 1) * count) for count in range(limit + 1)]
        )

    def step(states: Column, place: Column) -> Column:
        matching = [
            F.when(
                F.get(other, place + (bit - limit)) == one[place],
                _long_literal(in_every_row << bit),
            ).otherwise(_long_literal(0))
            for bit in range(2 * limit + 1)
        ]
        reached = with_insertions(states)
        matched = reached.bitwiseAND(_bitwise_or_all(matching))
        substituted = F.shiftleft(reached, row)
        moved = _bitwise_or_all([matched, substituted, F.shiftleft(reached, row - 1)])
        return F.when(states == 0, states).otherwise(
            moved.bitwiseAND((1 << row * (limit + 1)) - 1)
        )

    def fewest_edits(states: Column) -> Column:
        longer_by = F.size(other) - F.size(one)
        distance = F.when(F.abs(longer_by) > limit, limit + 1)
        for edits in range(limit + 1):
            accepted = F.bit_get(
                with_insertions(states), longer_by + (limit + row * edits)
            )
            distance = distance.when(accepted == 1, edits)
        return distance.otherwise(limit + 1)

    return F.aggregate(
        F.sequence(F.lit(0), F.size(one) - 1),
        _long_literal(1 << limit),
        step,
        fewest_edits,
    )


def _bitwise_or_all(words: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), words)


def _long_literal(number: int) -> Column:
    return F.lit(number).cast("bigint")
