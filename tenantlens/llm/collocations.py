"""Extract collocations: phrases whose words are strongly associated by co-occurrence.

A phrase that occurs `a` times, split into two parts that occur `l` and `r` times, has the score
a * a / (l * r), scaled by 1,000,000 and rounded down. The score is 1,000,000 if the two parts only
ever occur together. A phrase's final score is the minimum over its splits.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tenantlens.llm.batches import limit_arrow_batch_size
from tenantlens.llm.corpus import sanitized_text
from tenantlens.llm.language import UNDETERMINED
from tenantlens.llm.phrase_counts import MemoryLimits, count_phrases, count_words
from tenantlens.scratch import Scratch, materialize

_RANKING_FAN_IN = 16

# The left and right parts at each split point of `phrase`, which has `length` words.
_PHRASE_SPLITS_SQL = """flatten(transform(sequence(1, length - 1), cut -> array(
    named_struct('cut', cut, 'side', 'l', 'part', substring_index(phrase, ' ', cut)),
    named_struct('cut', cut, 'side', 'r', 'part', substring_index(phrase, ' ', cut - length)))))"""


def mine_collocations(
    docs_df: DataFrame,
    min_count: int = 10,
    top_k: int = 2000,
    nested_percent: int = 50,
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Return the `top_k` phrases per language as (lang, rank, phrase, a, l, r, n, score).

    Words are delimited by spaces and tabs, with ASCII letters lowercased; `n` is the word count
    per language. Phrases never span punctuation, line breaks or documents. Candidates are bigrams
    and trigrams that occur at least `min_count` times, including overlaps. A bigram is dropped if
    any one candidate trigram containing it reaches `nested_percent` percent of its count. If splits
    tie, the first is used. Phrases are ranked by score, then by `a`, then in byte order.

    A null `lang` becomes "und", and null or empty `text` contributes no words. Texts are not
    truncated and rows are not deduplicated. Other columns are ignored regardless of their names,
    and empty input gives empty output.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNDETERMINED)))
    texts_df = docs_df.select(lang.alias("lang"), sanitized_text().alias("text"))
    with Scratch(docs_df.sparkSession) as scratch:
        words_df = scratch.write(count_words(texts_df))
        phrases_df = scratch.write(count_phrases(texts_df, words_df, min_count, limits))
        phrases_df = phrases_df.withColumn("length", size(F.split("phrase", " ")))
        bigrams_df = phrases_df.where("length = 2").drop("length")
        parts_df = words_df.where(col("count") >= min_count).unionByName(bigrams_df)
        scored_df = _score_candidates(
            _drop_nested_phrases(phrases_df, nested_percent), parts_df
        )
        word_totals_df = words_df.groupBy("lang").agg(F.sum("count").alias("n"))
        ranked_df = _top_k_per_language(scored_df, top_k).join(word_totals_df, "lang")
        return materialize(
            ranked_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def _drop_nested_phrases(phrases_df: DataFrame, nested_percent: int) -> DataFrame:
    """Drop a bigram if any trigram containing it reaches `nested_percent` percent of its count."""
    bigrams_sql = "explode(array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2)))"
    nested_bigrams_df = phrases_df.where("length = 3").selectExpr(
        "lang", bigrams_sql, "2", "0", "count"
    )
    return (
        phrases_df.selectExpr("lang", "phrase", "length", "count", "0 AS longer")
        .union(nested_bigrams_df)
        .groupBy("lang", "phrase", "length")
        .agg(F.max("count").alias("a"), F.max("longer").alias("longer"))
        .where(f"longer = 0 OR 100 * longer < {nested_percent} * a")
        .drop("longer")
    )


def _score_candidates(candidates_df: DataFrame, parts: DataFrame) -> DataFrame:
    """Return each candidate with the `l`, `r` and `score` of its lowest-scoring split.

    Common words appear in many candidates, so the join key is salted to reduce skew. Each part's
    count is replicated only to the salt values that need it.
    """
    salt_sql = f"pmod(hash(phrase), {_shuffle_partitions(candidates_df)}) AS salt"
    splits_df = candidates_df.selectExpr(
        "lang", "phrase", "a", salt_sql, f"inline({_PHRASE_SPLITS_SQL})"
    )
    part_counts_df = parts.withColumnRenamed("phrase", "part").hint("merge")
    salted_counts_df = (
        splits_df.select("lang", "part", "salt")
        .distinct()
        .join(part_counts_df, ["lang", "part"])
    )
    part_count_exprs = [
        expr(
            f"max(IF(cut = {split} AND side = '{side}', count, NULL)) AS {side}{split}"
        )
        for split in (1, 2)
        for side in "lr"
    ]
    # Decimal arithmetic keeps the products exact for counts of up to 16 digits.
    score_exprs = {
        f"score{split}": expr(f"1000000BD * a * a DIV (1BD * l{split} * r{split})")
        for split in (1, 2)
    }
    min_split_exprs = [
        f"IF(score2 < score1, {name}2, {name}1) AS {name}"
        for name in ("l", "r", "score")
    ]
    return (
        splits_df.join(salted_counts_df.hint("merge"), ["lang", "part", "salt"])
        .groupBy("lang", "phrase", "a")
        .agg(*part_count_exprs)
        .withColumns(score_exprs)
        .selectExpr("lang", "phrase", "a", *min_split_exprs)
    )


def _top_k_per_language(scored_df: DataFrame, top_k: int) -> DataFrame:
    """Select the `top_k` phrases per language in stages, with fewer hash buckets at each stage.

    This avoids sorting all of a language's phrases in a single task.
    """
    num_buckets = _shuffle_partitions(scored_df)
    while True:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        scored_df = scored_df.withColumn("rank", rank.cast("long")).where(
            col("rank") <= top_k
        )
        if num_buckets == 1:
            return scored_df
        num_buckets = math.ceil(num_buckets / _RANKING_FAN_IN)


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
