"""SQL expressions for row hashing."""

from collections.abc import Iterable

from tripmart.functions.literals import quoted


def row_hash(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash of the columns. ``xxhash64`` skips nulls, so per-column null flags are hashed too."""
    quoted_columns = [quoted(name) for name in columns]
    hash_inputs = [*quoted_columns, *(f"{name} IS NULL" for name in quoted_columns)]
    return f"xxhash64({', '.join(hash_inputs)})"
