"""Jobs that apply one operator to a corpus directory and report per-row results.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn,
role, text). Texts and token ids are reported as checksums; the operators return them in full.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from tenantlens.llm import (
    bpe,
    embeddings,
    jaccard,
    language,
    mixing,
    pii,
    quality,
    sharding,
)
from tenantlens.llm.collocations import mine_collocations
from tenantlens.llm.conversations import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from tenantlens.llm.corpus import read_table
from tenantlens.llm.quality_classifier import (
    compute_calibration_curve,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from tenantlens.llm.random_indexing import fit_word_vectors
from tenantlens.llm.repeats import remove_repeats
from tenantlens.llm.token_files import audit_token_files, write_token_files
from tenantlens.llm.vocabulary import load_tokenizer
from tenantlens.session import scratch_folder

BASE_KINDS = ["email", "ip", "card", "phone"]
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def personal_data(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.5
) -> DataFrame:
    """Count and locate the PII in each document.

    `spans` lists all matches as kind:start:end. `base_sha256` is the checksum of that list,
    restricted to emails, IP addresses, card numbers and international phone numbers.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    return pii.detect_pii(read_table(spark, data_dir, "documents"), min_score).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, length: int = 200
) -> DataFrame:
    """Remove all repeated substrings of `length` bytes and report statistics per document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents"), length).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def domain_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Mapping[str, float] = LANGUAGE_TARGETS,
    domain_column: str = "lang",
    budget: float = 1.0,
    max_rate: float = 4.0,
) -> DataFrame:
    """Compute per-document sampling rates that rebalance the corpus to the target weights.

    The domain classifier is trained on the documents in `labels`. Good-quality documents are
    labelled by `domain_column` and the rest as "low_quality", whose target defaults to 0. Other
    domains without a target keep their current proportion.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = mixing.label_quality_domains(
        docs, read_table(spark, data_dir, "labels"), domain_column
    )
    model = mixing.fit_domain_model(docs, labels)
    weights = {mixing.LOW_QUALITY: 0.0, **targets}
    docs_with_rates = mixing.fit_sampling_rates(docs, model, weights, budget, max_rate)
    return docs_with_rates.select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "copies"
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write the documents as compressed token files, then read them back for an audit report."""
    export_dir = output_dir or scratch_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, export_dir, load_tokenizer(tokenizer_file), end_id)
    return audit_token_files(spark, export_dir)


def near_duplicate_texts(
    spark: SparkSession, data_dir: str, *, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Group the documents whose word shingles have a Jaccard similarity of `percent` or more."""
    config = jaccard.SimilarityConfig(percent, shingle_words)
    return jaccard.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of both results."""
    tokenizer = load_tokenizer(tokenizer_file)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9, probes: int = 10
) -> DataFrame:
    """Group embeddings with a cosine similarity of `threshold` or more, and keep one per group."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embeddings.find_near_duplicate_vectors(vectors, threshold, probes)


def document_languages(
    spark: SparkSession, data_dir: str, *, dimensions: int = 2048
) -> DataFrame:
    """Predict each document's language. A quarter, split by id, is `held_out` from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    prototypes = language.fit_prototypes(docs.where("NOT held_out"), dimensions)
    predictions = language.identify_languages(docs, prototypes)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    sure_documents: int = 16,
    guessed_languages: int = 256,
) -> DataFrame:
    """Evaluate each document against the corpus profile of its language and flag those to keep.

    Languages with fewer than `sure_documents` documents are evaluated more leniently. A document
    without a language is compared with the `guessed_languages` largest languages.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    options = {"sure_documents": sure_documents, "guessed_languages": guessed_languages}
    return quality.evaluate_quality(
        docs, quality.fit_reference_profiles(docs), **options
    ).drop("text", "lang")


def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 24,
    shard_dir: str | None = None,
) -> DataFrame:
    """Assign each document to one of `shards` shards of nearly equal byte size.

    If `shard_dir` is set, the shards are also written there. Shards are balanced by size rather
    than by key, so `grown_shard` (a row's shard if one more were added) is always null.
    """
    checksum = crc32(coalesce(col("text").cast("binary"), lit(b"")))
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    sharded = sharding.assign_shards(docs, shards)
    if shard_dir:
        sharding.write_shards(sharded, shard_dir)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's error counts and the minimum-cost edits that make it valid."""
    return build_repair_report(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of all conversations after repair, each with the edit that produced it."""
    return extract_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, *, min_count: int = 10, top: int = 2000
) -> DataFrame:
    """Rank each language's word bigrams and trigrams by association strength."""
    return mine_collocations(read_table(spark, data_dir, "documents"), min_count, top)


def quality_scores(
    spark: SparkSession, data_dir: str, *, max_examples: int = 20_000
) -> DataFrame:
    """Predict each document's quality rating. A third, split by id, is `held_out` from training.

    Word vectors are fitted on all texts, and the classifier on at most `max_examples` labels.
    """
    held_out = _is_rating_holdout()
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_quality(
        docs, fit_quality_model(docs, labels, fit_word_vectors(docs), max_examples)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def train_quality_model(
    spark: SparkSession, data_dir: str, *, model_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Train the `quality_scores` model, save it to a new directory, and test it on the holdout set.

    Returns a calibration curve: the fraction of good documents in each score bin, along with the
    precision and recall of a filter that keeps that bin and all higher ones.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.where(~_is_rating_holdout())
    test_labels = labels.where(_is_rating_holdout())
    model = fit_quality_model(docs, train_labels, fit_word_vectors(docs), max_examples)
    save_quality_model(spark, model, model_dir)
    test_docs = docs.where(_is_rating_holdout()).join(
        test_labels, "doc_id", "left_semi"
    )
    return compute_calibration_curve(score_quality(test_docs, model), test_labels)


def apply_quality_model(
    spark: SparkSession, data_dir: str, *, model_dir: str
) -> DataFrame:
    """Score any corpus with a saved model, in one pass that needs no labels and no shuffle."""
    docs = read_table(spark, data_dir, "documents")
    model = load_quality_model(spark, model_dir)
    return score_quality(docs, model).select("doc_id", "score", "predicted")


def _is_rating_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
