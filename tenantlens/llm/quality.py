"""Quality filters that reject text that is atypical for its language.

Two base rules reject short and repetitive documents. The remaining documents are compared with
their language's reference profile by Jensen-Shannon distance over two distributions: character
classes and the language's most common words. Only built-in Spark expressions are used. The
profile table has one row per language, however few documents it has, and is joined to the input.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    find_in_set,
    flatten,
    floor,
    greatest,
    hypot,
    isnotnull,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tenantlens.functions.expressions import nested_literal, flat_map, let, or_empty
from tenantlens.llm.corpus import (
    WORD_PATTERN,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
    words,
)
from tenantlens.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"

# Spaces and lowercase or caseless letters: the two classes that make up most prose. Explicit
# character sets match much faster than Unicode properties, so ASCII is stripped first.
_COMMON_CLASSES = (f"[ {ascii_lowercase}]+", r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+")
# Uppercase letters and digits, other whitespace, regular punctuation, and exclamation and question
# marks. Anything else is a symbol. Digits have no separate bin: most texts have none, so a few
# numbers would make a text look like an outlier.
_RARE_CLASSES = (
    r"[\p{Lu}\p{Lt}\p{N}]",
    r"[\x09-\x0D\p{Z}]",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]""",
    "[!?¡¿！？]",
)
_CLASS_COUNT = len(_RARE_CLASSES) + 3
# Total weight (`votes`) per document, split evenly across its words. Integers keep sums exact.
_VOTE_SCALE = 10**7
_START_BITS = 31
_REFERENCES_SCHEMA = (
    "array<struct<lang: string, documents: long, class_shares: array<double>,"
    " common_words: array<string>, word_shares: array<double>>>"
)


@dataclass(frozen=True)
class DistanceThreshold:
    """The maximum distance allowed for a text of n words: `distance + noise / sqrt(n)`.

    The second term allows for sampling noise in the histograms of short texts.
    """

    distance: float
    noise: float

    def share_used(self, distance: Column, n_words: Column) -> Column:
        """Return the ratio of `distance` to the threshold, or 0 if the distance is null."""
        threshold = self.distance + self.noise / sqrt(greatest(n_words, lit(1)))
        return coalesce(distance / threshold, lit(0.0))


CHAR_CLASS_THRESHOLD = DistanceThreshold(distance=0.15, noise=0.9)
WORD_THRESHOLD = DistanceThreshold(distance=0.2, noise=2.0)


def fit_reference_profiles(docs: DataFrame, num_common_words: int = 16) -> DataFrame:
    """Fit a reference profile for each `lang` from the `text` of an unfiltered corpus.

    Each row has `documents` (the number of non-empty documents), `class_shares`, `common_words`
    and `word_shares`, whose last entry covers all other words. Profiles are robust to low-quality
    text: class shares are medians across documents, and word shares are means across documents
    with enough distinct words.
    """
    labelled_docs = docs.select(col("lang").cast("string"), "text").where(
        isnotnull("lang") & (octet_length("text") > 0)
    )
    shares = let(sanitized_text(), _char_class_distribution)
    # Rounding limits the exact median's state to about a thousand distinct values.
    medians = [median(F.round(col("shares")[i], 3)) for i in range(_CLASS_COUNT)]
    class_stats = (
        labelled_docs.select("lang", explode(array(shares)).alias("shares"))
        .groupBy("lang")
        .agg(F.count("*").alias("documents"), array(*medians).alias("shares"))
    )
    word_stats = (
        _top_words(labelled_docs, num_common_words)
        .groupBy("lang")
        .agg(
            F.expr(
                "sort_array(collect_list((word, votes)) FILTER (WHERE word != '')) AS top"
            ),
            F.expr("max(votes) AS total"),
        )
    )
    weights = or_empty("top.votes")
    total_weight = coalesce("total", lit(1))
    class_shares = (
        "transform(shares, x -> try_divide(x, aggregate(shares, 0D, (a, b) -> a + b)))"
    )
    return materialize(
        class_stats.join(word_stats, "lang", "left").select(
            "lang",
            "documents",
            F.expr(class_shares).alias("class_shares"),
            or_empty("top.word").alias("common_words"),
            _normalize_with_remainder(weights, total_weight).alias("word_shares"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    class_threshold: DistanceThreshold = CHAR_CLASS_THRESHOLD,
    word_threshold: DistanceThreshold = WORD_THRESHOLD,
    sure_documents: int = 16,
    guessed_languages: int = 256,
) -> DataFrame:
    """Add quality metrics and a `kept` flag to rows with `text` and `lang` columns.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (matches of `SYMBOLS`).
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words covered by trigrams that occur more than once.
    - `base_failed`: fewer than `MIN_WORDS` words, or over half of them repeated.
    - `reference_lang`, `word_distance`, `class_distance`: the reference used and the distances to
      it, from 0 to 1. Null if `base_failed` or there are no references, in which case only the
      base rules apply.
    - `kept`: the document passes the base rules, and the two distances lie within the ellipse
      whose semi-axes are their thresholds. One large distance or two fairly large ones reject it.

    A reference fitted on fewer than `sure_documents` documents is noisy, so the ellipse is scaled
    by `sqrt(sure_documents / documents)`. A document whose language is null or has no reference
    falls back to the nearest reference among the `guessed_languages` languages with the most
    documents. Ties are broken by language name.

    Texts are never truncated; a null or empty text has counts of 0 and fails. Rows are processed
    independently, so duplicate rows get the same result and empty input gives empty output.
    Existing columns with the same names as the output columns are overwritten.
    """
    top_references = references.orderBy(desc("documents"), "lang").limit(
        guessed_languages
    )
    fallbacks = nested_literal(
        [row.asDict() for row in top_references.collect()], _REFERENCES_SCHEMA
    )
    temp_cols = [
        temp_column_name(docs) + suffix
        for suffix in ("reference", "text", "words", "windows")
    ]
    reference, text, tokens, trigram_hashes = map(col, temp_cols)
    candidates = when(reference.isNull(), fallbacks).otherwise(array(reference))

    def is_within_thresholds(nearest: Column, n_words: Column) -> Column:
        word_ratio = word_threshold.share_used(nearest.words, n_words)
        class_ratio = class_threshold.share_used(nearest.classes, n_words)
        variance_scale = greatest(sure_documents / nearest.documents, lit(1.0))
        return hypot(word_ratio, class_ratio) <= sqrt(variance_scale)

    def build_metrics(n_repeat_words: Column) -> Column:
        n_words = size(tokens).cast("long")
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        return let(
            when(~base_failed, _find_nearest_reference(text, tokens, candidates)),
            lambda nearest: struct(
                n_words.alias("n_words"),
                length(array_join(tokens, "")).cast("long").alias("word_chars"),
                regexp_count(text, lit(SYMBOLS)).cast("long").alias("n_symbols"),
                _count_duplicate_lines(text).alias("n_dup_lines"),
                n_repeat_words.alias("n_repeat_words"),
                base_failed.alias("base_failed"),
                nearest.lang.alias("reference_lang"),
                nearest.words.alias("word_distance"),
                nearest.classes.alias("class_distance"),
                (~base_failed & is_within_thresholds(nearest, n_words)).alias("kept"),
            ),
        )

    join_condition = col("lang").cast("string") == reference.lang
    df = docs.join(
        references.select(struct("*").alias(temp_cols[0])), join_condition, "left"
    )
    # As separate columns, these are evaluated once per row and benefit from codegen.
    temp_exprs = [
        sanitized_text(),
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        _sorted_trigram_hashes(tokens),
    ]
    for name, expr in zip(temp_cols[1:], temp_exprs, strict=True):
        df = df.withColumn(name, expr)
    return with_struct_fields(
        df, let(_count_repeated_words(tokens, trigram_hashes), build_metrics)
    ).drop(*temp_cols)


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the distance between two distributions: 0 if identical, 1 if they have no overlap."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(first, second, lambda p, q: kl_term(p, q) + kl_term(q, p))
    divergence = aggregate(terms, lit(0.0), lambda acc, term: acc + term) / 2
    return sqrt(greatest(divergence, lit(0.0)))


def _top_words(docs: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` alphabetic words per language by weight.

    An extra row with an empty word holds the language's total weight.
    """
    weighted_words = (
        docs.select("lang", explode(array(words())).alias("words"))
        .where(2 * size(array_distinct("words")) >= MIN_WORDS)
        .select("lang", "words", floor(_VOTE_SCALE / size("words")).alias("each"))
        .select("lang", "each", explode(array_append("words", "")).alias("word"))
    )
    weight = F.sum(when(col("word") == "", _VOTE_SCALE).otherwise(col("each")))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("votes"), "word"))
    # Spark applies the rank limit in every task before it shuffles by language.
    return (
        weighted_words.groupBy("lang", "word")
        .agg(when(col("word").rlike(r"\A[\p{L}\p{M}]*\z"), weight).alias("votes"))
        .withColumn("rank", rank)
        .where((col("rank") <= top_n + 1) & (col("votes") > 0))
    )


def _find_nearest_reference(text: Column, tokens: Column, references: Column) -> Column:
    """Return (words, classes, lang, documents) for the reference with the lowest word distance."""

    def compute_distances(class_shares: Column, reference: Column) -> Column:
        word_shares = _word_distribution(tokens, reference.common_words)
        return struct(
            jensen_shannon_distance(word_shares, reference.word_shares).alias("words"),
            jensen_shannon_distance(class_shares, reference.class_shares).alias(
                "classes"
            ),
            reference.lang.alias("lang"),
            reference.documents.alias("documents"),
        )

    return let(
        _char_class_distribution(text),
        lambda shares: array_min(
            transform(references, lambda ref: compute_distances(shares, ref))
        ),
    )


def _char_class_distribution(text: Column) -> Column:
    """Return the character class shares of a non-empty text. Only one regex scans the full text."""

    def compute_shares(rare_chars: Column) -> Column:
        n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        rare_counts = [
            regexp_count(rare_chars, lit(pattern)) for pattern in _RARE_CLASSES
        ]

        def normalize(counts: Column) -> Column:
            n_letters = counts.all - counts.spaces - length(rare_chars)
            return _normalize_with_remainder(
                array(n_letters, counts.spaces, *rare_counts), counts.all
            )

        return let(
            struct(length(text).alias("all"), n_spaces.alias("spaces")), normalize
        )

    return let(
        reduce(
            lambda acc, pattern: regexp_replace(acc, pattern, ""), _COMMON_CLASSES, text
        ),
        compute_shares,
    )


def _word_distribution(tokens: Column, common_words: Column) -> Column:
    """Return the share of each common word, followed by the share of all other words.

    Common words contain only letters, so one `find_in_set` lookup gives a word's position.
    """

    def find_positions(words_csv: Column) -> Column:
        positions = transform(tokens, lambda word: find_in_set(word, words_csv))
        return array_remove(positions, 0)

    def count_matches(matches: Column) -> Column:
        return transform(
            common_words,
            lambda _, i: size(matches) - size(array_remove(matches, i + 1)),
        )

    return _normalize_with_remainder(
        let(let(array_join(common_words, ","), find_positions), count_matches),
        size(tokens),
    )


def _normalize_with_remainder(counts: Column, total: Column) -> Column:
    """Divide the counts by `total` and append the remaining share."""

    def normalize(bin_counts: Column) -> Column:
        remainder = aggregate(bin_counts, total, lambda acc, count: acc - count)
        return transform(
            array_append(bin_counts, remainder), lambda count: count / total
        )

    return let(counts, normalize)


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def _sorted_trigram_hashes(tokens: Column) -> Column:
    """Return sorted trigram hashes, with the start index packed into the low bits for fast sorting.

    Zipping shifted copies of the tokens is much cheaper than looking up each token's neighbours.
    """

    def slice_from(position: int) -> Column:
        return F.slice(tokens, position, greatest(size(tokens) - 2, lit(0)))

    def pack_with_start(trigram_hash: Column, start: Column) -> Column:
        return shiftleft(trigram_hash, _START_BITS).bitwiseOR(start)

    bigram_hashes = zip_with(
        slice_from(1), slice_from(2), lambda first, second: xxhash64(first, second)
    )
    trigram_hashes = zip_with(
        bigram_hashes, slice_from(3), lambda bigram, third: xxhash64(bigram, third)
    )
    return sort_array(transform(trigram_hashes, pack_with_start))


def _count_repeated_words(tokens: Column, trigram_hashes: Column) -> Column:
    """Count the words covered by repeated trigrams, given the output of `_sorted_trigram_hashes`.

    Only trigrams with matching hashes are sorted and compared by their words.
    """

    def decode_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        trigram = array_join(F.slice(tokens, start + 1, 3), " ")
        return struct(trigram.alias("words"), start.alias("start"))

    candidates = array_distinct(
        _adjacent_duplicates(
            trigram_hashes, lambda packed: shiftright(packed, _START_BITS)
        )
    )
    repeat_starts = let(
        sort_array(transform(candidates, decode_trigram)),
        lambda trigrams: array_distinct(
            _adjacent_duplicates(trigrams, lambda trigram: trigram.words).start
        ),
    )
    covered_positions = flat_map(
        repeat_starts, lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(covered_positions)).cast("long")


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return both elements of every adjacent pair with the same `key`."""

    def pair_if_equal(left: Column, right: Column) -> Column:
        return when(key(left) == key(right), array(left, right))

    pairs = zip_with(
        sorted_array, F.slice(sorted_array, 2, size(sorted_array)), pair_if_equal
    )
    return flatten(array_compact(pairs))
