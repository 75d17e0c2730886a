"""Corpus preprocessing pipeline: filter, deduplicate, redact PII, resample and tokenize.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except
the last preserve their input columns, regardless of column names.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tenantlens.llm import bpe, jaccard, mixing, pii, quality
from tenantlens.llm.corpus import read_table
from tenantlens.llm.jobs import LANGUAGE_TARGETS
from tenantlens.llm.vocabulary import load_tokenizer
from tenantlens.scratch import Scratch, materialize

# Fraction of tokens retained by domain mixing. It never upsamples, so it must drop some documents.
TOKEN_BUDGET = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Long texts are not truncated, a null `lang` is inferred, and duplicate rows are kept or dropped
    together. Empty input produces empty output.
    """
    evaluated = quality.evaluate_quality(
        _wrap_documents(docs), quality.fit_reference_profiles(docs)
    )
    return evaluated.where("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest doc_id per near-duplicate group.

    Rows with no id or no words are retained. Long texts are not truncated. Empty input produces
    empty output.
    """
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars` for the affected rows.

    Rows without PII, including null and empty texts, are unchanged. Long texts are scanned in full,
    and duplicate rows are redacted identically. Empty input produces empty output.
    """
    document = col("document")
    masked = document.withField("text", col("redacted_text"))
    masked = masked.withField("n_chars", length("redacted_text").cast("long"))
    output_document = when(size("pii_spans") > 0, masked).otherwise(document)
    scanned = pii.detect_pii(_wrap_documents(docs))
    return scanned.withColumn("document", output_document).select("document.*")


def mix_domains(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    targets: Mapping[str, float] = LANGUAGE_TARGETS,
    budget: float = TOKEN_BUDGET,
) -> DataFrame:
    """Downsample documents so that each predicted language's token share matches `targets`.

    Languages without a target keep their share. If no document appears in `labels`, sampling is
    uniform. Null and empty texts have no tokens, long texts are counted in full, and duplicate rows
    are kept or dropped together. Empty input produces empty output.
    """
    labels = mixing.label_quality_domains(
        docs, read_table(spark, sf_dir, "labels"), "lang"
    )
    model = mixing.fit_domain_model(docs, labels)
    weights = {mixing.LOW_QUALITY: 0.0, **targets}
    with_rates = mixing.fit_sampling_rates(
        _wrap_documents(docs), model, weights, budget, max_rate=1.0
    )
    return mixing.resample(with_rates).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token `ids` and `n_tokens`, overwriting any such columns.

    Null or empty text yields no ids, and long texts are not truncated. Duplicate rows are
    preserved. Empty input produces empty output.
    """
    return bpe.encode(docs, load_tokenizer()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("domain_mix", mix_domains),
    ("bpe_encoding", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    targets: Mapping[str, float] = LANGUAGE_TARGETS,
    budget: float = TOKEN_BUDGET,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    options = {"domain_mix": {"targets": targets, "budget": budget}}
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for name, stage in upstream_stages:
            docs = scratch.write(stage(spark, docs, sf_dir, **options.get(name, {})))
        return materialize(final_stage(spark, docs, sf_dir))


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select operator inputs and copy the row into `document` so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", "lang", struct("*").alias("document"))
