"""Shared helpers for document operators: text sanitization, tokenization and row keys.

Every operator returns one row per input row. Input columns are preserved, unless an output
column of the same name replaces them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# By default, JVM regexes treat only the space and characters 0x09 to 0x0D as whitespace.
WORD_PATTERN = r"\S+"
ROW_KEY = ["id", "version"]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitized_text() -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def words() -> Column:
    """Tokenize the document text on ASCII whitespace."""
    return regexp_extract_all(sanitized_text(), lit(WORD_PATTERN), 0)


def row_key() -> list[Column]:
    """Return the non-null `ROW_KEY` columns. A 64-bit hash distinguishes texts sharing a doc_id."""
    return [
        coalesce(col("doc_id").cast("long"), lit(-1)).alias("id"),
        xxhash64("text").alias("version"),
    ]


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def join_on_row_key(docs: DataFrame, results: DataFrame, struct_name: str) -> DataFrame:
    """Left join `results` to `docs` on `ROW_KEY` as the struct `struct_name`, null if unmatched."""
    join_conditions = [
        key_expr == col(struct_name)[key]
        for key, key_expr in zip(ROW_KEY, row_key(), strict=True)
    ]
    return docs.join(
        results.select(struct("*").alias(struct_name)), join_conditions, "left"
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name.

    The struct is passed through `explode` so the optimizer cannot inline its expensive
    expression into every downstream filter and projection.
    """
    temp_name = temp_column_name(df)
    with_struct = df.withColumn(temp_name, explode(array(struct_col)))
    return (
        with_struct.drop(*with_struct.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)
