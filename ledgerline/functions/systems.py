"""Trading systems: names, validation and the default catalogue.

A divisor is one split moving average of an even length n (see
``ledgerline.functions.split_ma``).  A trading system adds the divisors of
team A and subtracts those of team B; a length repeated in a team counts
each time, so a system is a linear combination of the ten divisors with
integer weights.  Systems are plain Python values here because a catalogue
is configuration: a few hundred entries at most, the same at every data
size.  The data-parallel work happens in ``ledgerline.operators``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

# The divisor lengths the indicators support: the even numbers 2 to 20.
DIVISOR_LENGTHS: tuple[int, ...] = tuple(range(2, 21, 2))


def divisor_column(n: int) -> str:
    """Column name of the divisor of length ``n`` (``d2`` ... ``d20``)."""
    return f"d{n}"


def check_length(n, lengths: Sequence[int] = DIVISOR_LENGTHS) -> int:
    """Return ``n`` if it is a supported divisor length, else raise."""
    if isinstance(n, bool) or not isinstance(n, int) or n not in lengths:
        raise ValueError(f"divisor length must be one of {list(lengths)}, got {n!r}")
    return n


def system_name(team_a: Sequence[int], team_b: Sequence[int]) -> str:
    """Name of a system: ``"{n}_"`` per team A length, then ``"vs_"`` and
    ``"{n}_"`` per team B length when team B is not empty.  The trailing
    underscore is part of the name: ``2_vs_4_``, ``2_4_``, ``vs_4_``."""
    name = "".join(f"{n}_" for n in team_a)
    if len(team_b) > 0:
        name += "vs_" + "".join(f"{n}_" for n in team_b)
    return name


@dataclass(frozen=True)
class System:
    """One signal: a name, a weight per divisor length, and whether the
    series' ``zero`` column seeds the sum (true for systems, false for the
    raw divisors, which are scored as they are)."""

    name: str
    weights: tuple[tuple[int, int], ...]  # (length, weight), lengths ascending
    with_zero: bool = True

    def weight(self, n: int) -> int:
        return dict(self.weights).get(n, 0)

    @property
    def lengths(self) -> tuple[int, ...]:
        return tuple(n for n, w in self.weights if w != 0)


def make_system(team_a: Sequence[int], team_b: Sequence[int]) -> System:
    """Build a system from two teams of divisor lengths.

    Every length must be a supported divisor length.  Both teams empty is an
    error here; catalogues skip such definitions (they add no signal).
    """
    team_a = [check_length(n) for n in team_a]
    team_b = [check_length(n) for n in team_b]
    if not team_a and not team_b:
        raise ValueError("a system needs at least one divisor length")
    counts: dict[int, int] = {}
    for n in team_a:
        counts[n] = counts.get(n, 0) + 1
    for n in team_b:
        counts[n] = counts.get(n, 0) - 1
    weights = tuple(sorted((n, w) for n, w in counts.items() if w != 0))
    return System(system_name(team_a, team_b), weights, True)


def raw_divisor(n: int) -> System:
    """The divisor of length ``n`` scored on its own, named by its length."""
    return System(str(check_length(n)), ((n, 1),), False)


def dedupe(systems: Iterable[System]) -> list[System]:
    """Keep the first system of each name (a repeated name is the same
    definition, since the name spells out both teams)."""
    seen: set[str] = set()
    out: list[System] = []
    for s in systems:
        if s.name not in seen:
            seen.add(s.name)
            out.append(s)
    return out


def default_team_pairs() -> list[tuple[list[int], list[int]]]:
    """Team definitions of the default catalogue, as families of rules over
    N = 2, 4, ..., 20.  Some families overlap; names are de-duplicated by
    ``default_systems``."""
    n = list(DIVISOR_LENGTHS)
    pairs: list[tuple[list[int], list[int]]] = [([2], [4])]
    pairs += [(n[:k], []) for k in range(2, 11)]
    pairs += [(n[:k], n[k:]) for k in range(1, 10)]
    pairs += [([2, 4, 6, 8, 10, 12] + [12] * k, []) for k in range(1, 5)]
    for k in range(1, 7):
        pairs += [([12] * k, [20]), ([12] * k, [18])]
    pairs += [(n[:k], n[-k:]) for k in range(1, 6)]
    pairs += [(n[i:i + 3], []) for i in range(len(n) - 2)]
    pairs += [([2, 2, 2, 4, 4, 10, 12], b) for b in ([18], [20], [18, 20])]
    pairs += [([a], [b]) for a in range(2, 19, 2) for b in n if a != b]
    odd_steps, even_steps = [2, 6, 10, 14, 18], [4, 8, 12, 16, 20]
    pairs += [(odd_steps[:k], []) for k in range(2, 6)]
    pairs += [(even_steps[:k], []) for k in range(2, 6)]
    return pairs


def default_systems() -> list[System]:
    """The 134 distinct systems of the default catalogue."""
    return dedupe(make_system(a, b) for a, b in default_team_pairs())


def default_signals() -> list[System]:
    """The 144 scored signals: the ten raw divisors, then the catalogue."""
    return [raw_divisor(n) for n in DIVISOR_LENGTHS] + default_systems()
