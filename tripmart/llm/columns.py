"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.literals import quoted


def whole_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (null becomes empty) to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")
    )


def expand_struct(df: DataFrame, struct: Column, names: Iterable[str]) -> DataFrame:
    """Expand a struct's fields into the columns ``names``, replacing any existing columns with those names.

    Spark does not push filters on these fields below the generator, so an expensive struct is evaluated only once.
    """
    names = list(names)
    other_columns = [quoted(name) for name in df.columns if name.lower() not in names]
    return df.select(*other_columns, F.inline(F.array(struct)).alias(*names))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and keys, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
