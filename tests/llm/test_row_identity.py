"""Test that rows sharing a doc_id get separate results, even when their 32-bit hashes collide."""

import pytest
from pyspark.sql import functions as F

from tenantlens.llm.bpe import encode
from tenantlens.llm.repeats import remove_repeats
from tests.llm.samples import documents


@pytest.fixture(scope="module")
def lookalikes(spark) -> list[str]:
    """Return two synthetic texts with the same 32-bit hash and no passage in common."""
    texts_df = spark.range(300_000).selectExpr(
        "sha2('a' || id, 512) || sha2('b' || id, 512) AS text"
    )
    collisions_df = (
        texts_df.groupBy(F.hash("text").alias("hash")).count().where("count = 2")
    )
    colliding_hash = collisions_df.agg(F.min("hash")).first()[0]
    return [
        row.text for row in texts_df.where(F.hash("text") == colliding_hash).collect()
    ]


def test_repeat_removal_is_unaffected_by_hash_collisions(spark, lookalikes):
    duplicate_text, unique_text = lookalikes
    rows = remove_repeats(
        documents(
            spark, [(None, duplicate_text), (None, unique_text), (1, duplicate_text)]
        )
    ).collect()
    assert {(row.text, row.kept_bytes.decode()) for row in rows} == {
        (duplicate_text, ""),
        (unique_text, unique_text),
    }


def test_rare_word_encoding_is_unaffected_by_hash_collisions(
    spark, lookalikes, tokenizer, plain_ids
):
    rows = encode(
        documents(spark, [(7, text) for text in lookalikes]), tokenizer
    ).collect()
    assert sorted(row.ids for row in rows) == sorted(map(plain_ids, lookalikes))
