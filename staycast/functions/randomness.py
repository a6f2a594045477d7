"""Deterministic pseudo-random values derived from a seed and a row's key.

Unlike `rand()`, they are stable across repartitioning and task retries. `salt` keeps draws for different uses
independent of each other.
"""

from staycast.functions.sql import literal


def random_long(salt: str, seed: int, *keys: str) -> str:
    """Return a value uniformly distributed over the full bigint range."""
    return f"xxhash64({literal(f'{salt}:{seed}')}, {', '.join(keys)})"


def random_index(size: str | int, salt: str, seed: int, *keys: str) -> str:
    """Return an integer uniformly distributed over [0, `size`)."""
    return f"pmod({random_long(salt, seed, *keys)}, {size})"


def random_fraction(salt: str, seed: int, *keys: str) -> str:
    """Return a double uniformly distributed over [0, 1)."""
    return f"(shiftrightunsigned({random_long(salt, seed, *keys)}, 11) / {2**53}D)"
