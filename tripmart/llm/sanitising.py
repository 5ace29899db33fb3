"""Information-theoretic sanitisation (Sánchez and Batet, 2016).

Masking an address does not protect its owner if the text still holds a name that always comes with that address. With
N documents, of which n(x) mention x, an entity e carries IC(e) = log(N / n(e)) of information, and a term t gives
away PMI(e, t) = log(N n(e, t) / (n(e) n(t))) of it. A term that gives away too much is generalised to its first
letters, or removed if even those do.

A rare term may meet a common entity by luck, so the PMI is smoothed: n(t) gains the share of e's documents that lack t,
which is less than one document. That weighs only on thin evidence, and not at all on a term that always comes with e.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.literals import quoted
from tripmart.llm.columns import whole_text
from tripmart.llm.personal_data import (
    Span,
    entity_name,
    find_entities,
    may_hold_entities,
)
from tripmart.llm.scratch import Scratch, keep

STEM_LETTERS = 3
REMOVED = "[REMOVED]"

_WORD = re.compile(r"[^\W\d_]+")
_TERMS_PER_FLUSH = 300_000
_SPANS = "array<struct<kind string, start long, end long>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_MENTIONS = pa.schema(
    {
        "digest": pa.binary(),
        "copies": pa.int64(),
        "entities": pa.list_(pa.string()),
        "terms": pa.list_(pa.string()),
    }
)


def sanitise(docs: DataFrame, disclosure: float = 0.9) -> DataFrame:
    """Add ``spans`` (kind, start, end) and ``sanitised``, the text with all spans replaced.

    The protected entities are those of ``find_entities``, and each is generalised to its kind, as in ``[EMAIL]``.
    In a text that mentions one, each word that gives away at least the share ``disclosure`` of its information follows
    as a span of kind ``term``. Every entity is scored, even one in a single text, against the counts of all documents,
    copies included. Counts cannot tell a name from another word that occurs only beside the entity, so both go. An
    entity that is in every document carries no information and has no telling words.

    A text without entities is left as it is and is never shuffled; a null one becomes empty. A word exactly on the
    threshold is replaced. Overlapping spans are replaced as one, under the kind of the first. Ids play no part, so
    repeated rows get equal results, and an empty table stays empty.
    """
    others = [
        quoted(name)
        for name in docs.columns
        if name.lower() not in ("spans", "sanitised")
    ]
    rows = docs.select(F.struct(*others).alias("row"))
    text = whole_text("row.text")
    texts = rows.select(text.alias("text"))
    suspect = may_hold_entities(text)
    is_telling = _telling_rule(texts.count(), disclosure)
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.save(
            _mentions(rows.filter(suspect).select(text.alias("text")))
        )
        meetings = _meetings(
            mentions, scratch.save(_term_counts(texts)), is_telling, scratch
        )
        telling = scratch.save(_telling_terms(meetings, is_telling))
        by_text = meetings.join(telling, ["entity", "term"], "left_semi").groupBy(
            "digest"
        )
        hidden = keep(
            by_text.agg(F.collect_set("term").alias("terms")), "telling-terms"
        )

    treated = (
        rows.filter(suspect)
        .withColumn("digest", _digest(text))
        .join(hidden, "digest", "left")
        .select("row", F.inline(F.array(_rewritten(text, F.col("terms")))))
    )
    untouched = rows.filter(~suspect).select("row", F.array().cast(_SPANS), text)
    return treated.union(untouched).select("row.*", "spans", "sanitised")


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _stem(word: str) -> str:
    return word[:STEM_LETTERS] + "*"


def _terms(text: str) -> set[str]:
    """The lower-cased words of a text, and the generalisations of those that have one."""
    words = set(map(str.lower, set(_WORD.findall(text))))
    return words | set(
        map(_stem, {word[:STEM_LETTERS] for word in words if len(word) > STEM_LETTERS})
    )


def _mentions(texts: DataFrame) -> DataFrame:
    """A row for each different text with entities: digest, copies, entities, terms and a short text_id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                found = []
                for row in batch.slice(start, 256).to_pylist():
                    text = row.pop("text")
                    if entities := {
                        entity_name(text, span) for span in find_entities(text)
                    }:
                        found.append(
                            {
                                **row,
                                "entities": sorted(entities),
                                "terms": list(_terms(text)),
                            }
                        )
                yield pa.RecordBatch.from_pylist(found, _MENTIONS)

    different = (
        texts.groupBy("text")
        .agg(F.count("*").alias("copies"))
        .select(_digest("text").alias("digest"), "*")
    )
    mentions = different.mapInArrow(
        read, "digest binary, copies long, entities array<string>, terms array<string>"
    )
    return mentions.withColumn("text_id", F.monotonically_increasing_id())


def _term_counts(texts: DataFrame) -> DataFrame:
    """The number of documents with each term. Tasks count before the shuffle, in a table of bounded size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            counts.update(_terms(text))
            if len(counts) > _TERMS_PER_FLUSH:
                yield pa.record_batch(
                    {"term": list(counts), "documents": list(counts.values())}
                )
                counts.clear()
        if counts:
            yield pa.record_batch(
                {"term": list(counts), "documents": list(counts.values())}
            )

    partial = texts.mapInArrow(count, "term string, documents long")
    return partial.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _telling_rule(documents: int, disclosure: float) -> Callable[[Column], Column]:
    """Whether a term is over the threshold, from ``with_entity``, ``with_term`` and the documents that hold both."""

    def is_telling(with_both: Column) -> Column:
        rarity = F.lit(documents) / F.col("with_entity")
        smoothed = F.col("with_term") + (1 - with_both / F.col("with_entity"))
        given_away = F.log(rarity * (with_both / smoothed))
        return (given_away >= disclosure * F.log(rarity)) & (given_away > 0)

    return is_telling


def _counted_entities(mentions: DataFrame, scratch: Scratch) -> DataFrame:
    """A row per text and entity in it, with the entity's number of documents.

    The entities that only one text holds have the same counts for every term and share a row, so a long list of names
    and addresses does not pair each name with each address.
    """
    mentioned = mentions.select(
        "text_id", "digest", "copies", F.explode("entities").alias("entity")
    )
    counted = scratch.save(
        mentioned.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    )
    shared_name = F.expr("if(with_entity = copies, concat('text:', text_id), entity)")
    return (
        mentioned.join(counted, "entity").withColumn("entity", shared_name).distinct()
    )


def _meetings(
    mentions: DataFrame,
    term_counts: DataFrame,
    is_telling: Callable[[Column], Column],
    scratch: Scratch,
) -> DataFrame:
    """A row per text, entity and term in it, unless the two stay under the threshold even if they always meet."""
    entities = scratch.save(_counted_entities(mentions, scratch))
    contexts = (
        entities.select("text_id", "with_entity")
        .distinct()
        .join(mentions.select("text_id", "terms"), "text_id")
    )
    terms = scratch.save(contexts).select(
        "text_id", "with_entity", F.explode("terms").alias("term")
    )
    within_reach = terms.join(term_counts, "term").filter(
        is_telling(F.least("with_entity", "with_term"))
    )
    return scratch.save(within_reach.join(entities, ["text_id", "with_entity"]))


def _telling_terms(
    meetings: DataFrame, is_telling: Callable[[Column], Column]
) -> DataFrame:
    """The (entity, term) pairs over the threshold."""
    together = meetings.groupBy("entity", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("with_both")
    )
    return together.filter(is_telling(F.col("with_both"))).select("entity", "term")


def _rewritten(text: Column, telling_terms: Column) -> Column:
    @F.arrow_udf(f"spans {_SPANS}, sanitised string")
    def rewrite(texts: pa.Array, telling: pa.Array) -> pa.Array:
        rows = [
            _rewrite(text.as_py(), set(terms.as_py() or ()))
            for text, terms in zip(texts, telling)
        ]
        return pa.array(
            rows, pa.struct({"spans": pa.list_(_SPAN_TYPE), "sanitised": pa.string()})
        )

    return rewrite(text, telling_terms)


def _rewrite(text: str, telling: set[str]) -> tuple[list[Span], str]:
    replacements = {span: f"[{span.kind.upper()}]" for span in find_entities(text)}
    masked = bytearray(len(text))
    for span in replacements:
        masked[span.start : span.end] = b"\1" * (span.end - span.start)
    for match in _WORD.finditer(text) if telling else ():
        word = match[0].lower()
        if word in telling and not all(masked[match.start() : match.end()]):
            is_vague = len(word) > STEM_LETTERS and _stem(word) not in telling
            replacements[Span("term", *match.span())] = (
                _stem(word) if is_vague else REMOVED
            )

    parts, done = [], 0
    for span in sorted(replacements, key=lambda span: span.start):
        if span.start >= done:
            parts += [text[done : span.start], replacements[span]]
        done = max(done, span.end)
    return list(replacements), "".join(parts) + text[done:]
