"""Spot signatures (Theobald, Siddharth and Paepcke, 2008), using only built-in Spark functions.

Stopwords are frequent in prose and rare in menus and banners. A signature combines a stopword (the anchor) with the
chain of content words that follows it, and a text's fingerprint is its set of signatures.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import (
    select_id_and_text,
    evaluate_once,
    whole_text,
    expand_struct,
)
from tripmart.llm.components import label_components
from tripmart.llm.scratch import Scratch, materialize_result, broadcast_if_small
from tripmart.llm.set_blocks import (
    build_candidate_blocks,
    build_duplicate_edges,
    deduplicate_sets,
    threshold_to_fraction,
)

# Articles, prepositions, conjunctions and auxiliaries, by language.
STOPWORDS = {
    "en": "a an and are as at be been by can for from had has have in is it of on or that the this to was were with",
    "de": "als auf das dem den der des die ein eine für hat im in ist mit nicht sich sind und von war zu",
    "es": "al con de del el en es la las lo los no para por que se son su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sont sur un une",
}
ANCHORS = tuple(
    sorted({word for words in STOPWORDS.values() for word in words.split()})
)


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings: take every ``distance``-th content word after an anchor, up to ``chain_length`` words."""

    anchors: tuple[str, ...] = ANCHORS
    chain_length: int = 2
    distance: int = 1


def compute_signatures(
    text: Column, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the sorted, distinct 64-bit signatures of a text.

    Words are lowercased runs of letters and digits. Among consecutive stopwords, the last is the anchor. The start of
    the text also anchors a chain, and chains are truncated at the end of the text. A text without content words is
    hashed whole into a single signature, and an empty text has none.

    If no anchor occurs between the content words, as in lists, tables and other languages, each one starts a chain
    anchored on the preceding word, so the fingerprint covers the whole text and not just its beginning.
    """
    offsets = [config.distance * step - 1 for step in range(1, config.chain_length + 1)]

    def hash_chains(words: Column, content_positions: Column) -> Column:
        is_unanchored = F.get(content_positions, F.size(content_positions) - 1) - F.get(
            content_positions, 0
        ) < F.size(content_positions)

        def build_signature(position: Column, index: Column) -> Column:
            chain = [
                F.get(words, F.get(content_positions, index + offset))
                for offset in offsets
            ]
            follows_anchor = ~F.get(content_positions, index - 1).eqNullSafe(
                position - 1
            )
            parts = [F.get(words, position - 1), *chain]
            # xxhash64 skips nulls; the space keeps a chain at the end of a text from colliding with one at the start.
            return F.when(follows_anchor, F.xxhash64(*parts)).when(
                is_unanchored, F.xxhash64(F.lit(" "), *parts)
            )

        hashes = F.sort_array(
            F.array_distinct(
                F.array_compact(F.transform(content_positions, build_signature))
            )
        )
        return F.when(F.size(content_positions) > 0, hashes).otherwise(
            F.array(F.xxhash64(text))
        )

    def extract_signatures(words: Column) -> Column:
        positions = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda position: ~words[position].isin("", *config.anchors),
        )
        return evaluate_once(
            positions, lambda content_positions: hash_chains(words, content_positions)
        )

    signatures = evaluate_once(
        F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), extract_signatures
    )
    return F.when(text != "", signatures).otherwise(F.array().cast("array<long>"))


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two sets: 1 if both are empty, 0 if their size ratio is below ``min_similarity``."""
    sizes = F.size(left), F.size(right)
    jaccard = evaluate_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return (
        F.when(left == right, 1.0)
        .when(F.least(*sizes) / F.greatest(*sizes) < min_similarity, 0.0)
        .otherwise(jaccard)
    )


def fingerprint_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the ``jaccard_similarity`` of two fingerprint strings produced by ``add_fingerprints``."""
    return evaluate_once(
        F.array(F.split(left, " "), F.split(right, " ")),
        lambda sets: jaccard_similarity(sets[0], sets[1], min_similarity),
    )


def add_fingerprints(
    docs: DataFrame,
    compare_with: Mapping[str, str] = {},
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add ``fingerprint``: the signatures of ``text`` in hexadecimal, joined by spaces.

    For each label and text column in ``compare_with``, also add ``<label>_fingerprint`` and ``near_<label>``, its
    Jaccard similarity to ``fingerprint``. Rows are processed independently, so duplicate rows get identical results
    and empty input produces an empty result. Null or empty text gets an empty fingerprint.
    """
    output_cols = [
        "fingerprint",
        *(
            name
            for label in compare_with
            for name in (f"{label}_fingerprint", f"near_{label}")
        ),
    ]

    def build_output_struct(sets: Column) -> Column:
        fields = [_format_fingerprint(sets[0])]
        for index in range(1, len(compare_with) + 1):
            fields += [
                _format_fingerprint(sets[index]),
                jaccard_similarity(sets[0], sets[index]),
            ]
        return F.struct(
            *(field.alias(name) for field, name in zip(fields, output_cols))
        )

    texts = F.array(*map(whole_text, ["text", *compare_with.values()]))
    return expand_struct(
        docs,
        evaluate_once(
            F.transform(texts, lambda text: compute_signatures(text, config)),
            build_output_struct,
        ),
        output_cols,
    )


def match_fingerprints(
    docs: DataFrame,
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Group documents into connected components, linking those whose fingerprint similarity reaches ``threshold``.

    Returns one row per input row: doc_id, n_signatures and component_id, the smallest id in its component. Sets are
    blocked by size and rarest signatures, and compared only if their sizes allow them to reach the threshold; this
    pruning is lossless. The threshold is inclusive. Null and empty texts match nothing. Rows with the same id share a
    component, and rows with a null id have none. Empty input produces an empty result.
    """
    threshold_fraction = threshold_to_fraction(threshold)
    signatures = select_id_and_text(docs).select(
        "doc_id", compute_signatures(F.col("text"), config).alias("elements")
    )
    metadata_cols = {
        "set_id": F.monotonically_increasing_id(),
        "size": F.size("elements").cast("long"),
        "digest": F.unhex(F.sha2(F.col("elements").cast("string"), 256)),
    }
    with Scratch(docs.sparkSession) as scratch:
        doc_sets = scratch.save(signatures.withColumns(metadata_cols))
        distinct_sets = scratch.save(
            deduplicate_sets(doc_sets.filter("doc_id IS NOT NULL"))
        )
        representatives = doc_sets.join(
            broadcast_if_small(distinct_sets.select("set_id")), "set_id", "left_semi"
        )
        matches = _match_in_blocks(
            build_candidate_blocks(representatives, threshold_fraction, scratch),
            doc_sets,
            threshold_fraction,
            scratch,
        )
        labelled = label_components(
            doc_sets,
            build_duplicate_edges(doc_sets, distinct_sets).union(matches),
            scratch,
        )
        return materialize_result(
            labelled.selectExpr("doc_id", "size AS n_signatures", "component_id"),
            "fingerprint-matches",
        )


def _format_fingerprint(signatures: Column) -> Column:
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def _match_in_blocks(
    members: DataFrame, doc_sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return enough matching pairs to connect every component.

    Each set is compared with its block's centre, the member with the fewest unshared signatures. Sets that match the
    centre are already connected, so a large group of near-duplicates costs one comparison per set. The remaining
    pairs are compared only if at least one of the two sets did not match the centre.
    """
    blocked_sets = doc_sets.join(
        broadcast_if_small(members.select("set_id")), "set_id", "left_semi"
    )
    sets = scratch.save(blocked_sets.select("set_id", "doc_id", "elements"))
    centrality = F.struct(F.col("reach") / F.col("size"), "size", "set_id")
    centres = scratch.save(
        members.groupBy("block").agg(F.max_by("set_id", centrality).alias("partner"))
    )
    centre_pairs = members.join(centres, "block")
    centre_matches = scratch.save(
        _verify_candidate_pairs(centre_pairs, sets, threshold)
    )

    is_unmatched = (
        F.col("doc_id").isNull() & (F.col("set_id") != F.col("partner"))
    ).alias("stray")
    flagged_members = scratch.save(
        centre_pairs.join(centre_matches, ["set_id", "partner"], "left").select(
            *members.columns, is_unmatched
        )
    )
    return centre_matches.union(
        _verify_candidate_pairs(
            _find_unmatched_candidate_pairs(flagged_members, threshold), sets, threshold
        )
    ).select("doc_id", "other_id")


def _find_unmatched_candidate_pairs(
    members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that include an unmatched set and whose ``reach`` allows an overlap of t / (1 + t) of their summed sizes."""
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    partners = members.filter(
        f"reach * {denominator} >= 2 * size * {numerator}"
    ).selectExpr(
        "block",
        "explode(if(stray, array(true, false), array(true))) AS stray",
        "set_id AS partner",
        "size AS partner_size",
        "reach AS partner_reach",
    )
    return members.join(partners, ["block", "stray"]).filter(
        "(partner_size < size OR partner_size = size AND partner < set_id)"
        f" AND least(reach, partner_reach) * {denominator} >= (size + partner_size) * {numerator}"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    partners = sets.selectExpr(
        "set_id AS partner", "doc_id AS other_id", "elements AS partner_elements"
    )
    is_match = jaccard_similarity(
        F.col("elements"), F.col("partner_elements"), float(threshold)
    ) >= float(threshold)
    candidates = (
        pairs.filter("set_id != partner").select("set_id", "partner").distinct()
    )
    joined = candidates.join(sets, "set_id").join(partners, "partner")
    return joined.filter(is_match).select("set_id", "partner", "doc_id", "other_id")
