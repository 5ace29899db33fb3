"""Predefined corpus queries. Each takes a session and a directory with ``documents`` and, for mixing, ``labels``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.domains import DomainModel, train_domain_model
from tripmart.llm.exact_dedup import find_exact_duplicates
from tripmart.llm.jaccard_join import jaccard_join
from tripmart.llm.language_id import identify_languages, train_language_model
from tripmart.llm.mixing import MixtureConfig, plan_mixture
from tripmart.llm.packing import pack_documents
from tripmart.llm.personal_data import ENTITY_KINDS
from tripmart.llm.sanitising import sanitise
from tripmart.llm.token_files import read_token_files, write_token_files
from tripmart.llm.tokenizing import load_vocabulary
from tripmart.sources.tables import table_path
from tripmart.workspace import make_unique_path

# Target fraction of training tokens for each domain of ``train_quality_model``.
DOMAIN_WEIGHTS = {"clean": 0.92, "low_quality": 0.06, "toxic": 0.02}

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y ON x.s = y.s AND x.doc_id != y.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def train_quality_model(docs: DataFrame, data_dir: str) -> DomainModel:
    """Train a classifier for clean, low-quality and toxic text from the ``labels`` table (doc_id, quality, toxic)."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    domain_expr = """CASE
        WHEN toxic = 1 THEN 'toxic'
        WHEN quality = 0 THEN 'low_quality'
        WHEN quality = 1 AND toxic = 0 THEN 'clean'
    END"""
    return train_domain_model(
        docs, labels.selectExpr("doc_id", f"{domain_expr} AS domain")
    )


def pack_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, load_vocabulary("word_bpe_49k.json", end_id=1), capacity=2048
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return jaccard_join(read_documents(spark, data_dir), width=4, threshold=0.85)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of words that reveal it, plus a digest of the sanitized text."""
    spans = F.col("spans")
    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(spans, *ENTITY_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans).alias("spans"),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_training_pieces(read_documents(spark, data_dir)).drop("ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% of documents marked ``held_out``."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    docs = read_documents(spark, data_dir).select("doc_id", held_out, "text", "lang")
    return identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as flat files of byte-level token ids, then read them back and return a per-document index."""
    output_dir = make_unique_path(spark, "token-files")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        load_vocabulary("byte_bpe_50k.json", end_id=0),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    dedup_results = find_exact_duplicates(spark, table_path(data_dir, "documents"))
    return dedup_results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies in a corpus-sized mix with target weights."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(docs, data_dir)
    posterior_by_domain = {
        domain: F.col("posterior")[i] for i, domain in enumerate(model.domains)
    }
    posteriors = [
        posterior_by_domain.get(domain, F.lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    ]
    plan = plan_mixture(docs, model, MixtureConfig(DOMAIN_WEIGHTS))
    return plan.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def _filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted_spans, ",")
