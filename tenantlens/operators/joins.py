"""Skew-resistant joins that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, lit

_TEMP_JOIN_KEY = "_spare_key"

# Target output rows per key and salt in `fan_out`, until the salt count reaches its cap.
PAIRS_PER_SALT = 10_000
SALTS_PER_PARTITION = 8


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed, to `table` on the shared `keys` columns.

    Adaptive query execution (AQE) splits a skewed join partition into multiple tasks, but only if
    the join does not share its shuffles with an upstream or downstream aggregation, and `table` is
    usually aggregated by the same keys. A redundant join key forces separate shuffles.
    Neither side is hinted, so a broadcast happens only below Spark's auto-broadcast threshold.
    """
    redundant_key = isnull(keys[0])
    return (
        rows.withColumn(_TEMP_JOIN_KEY, redundant_key)
        .join(
            table.withColumn(_TEMP_JOIN_KEY, redundant_key),
            [*keys, _TEMP_JOIN_KEY],
            how,
        )
        .drop(_TEMP_JOIN_KEY)
    )


def fan_out(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a salted many-to-many inner join between `rows` and `table`.

    A hot key can produce a huge output from a modest input, which AQE does not detect as skew.
    Its output is therefore split into a grid with one salt per cell: each record of `rows` is
    replicated across one grid row, and each record of `table` across one grid column. Other keys
    use a single salt.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.dropna(subset=list(keys))
    table = table.dropna(subset=list(keys))
    salt_grids = (
        rows.select(*keys, expr("1D AS _own"))
        .union(table.select(*keys, lit(0.0)))
        .groupBy(*keys)
        .agg(expr("sum(_own) AS _own"), expr("sum(1 - _own) AS _other"))
        .where(f"_own * _other > {PAIRS_PER_SALT}")
        .selectExpr(
            *keys,
            f"least(_own * _other / {PAIRS_PER_SALT}, {SALTS_PER_PARTITION * num_partitions}) _tiles",
            "ceil(least(sqrt(_tiles * _own / _other), _tiles)) AS _lines",
            "ceil(_tiles / _lines) AS _columns",
        )
        .drop("_tiles")
    )

    def add_salt(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        salted = lookup(df, salt_grids, keys).selectExpr(
            "* EXCEPT (_lines, _columns)",
            f"nvl(pmod(xxhash64(*), {hash_col}), 0) AS {hash_col}",
            f"explode(sequence(0, nvl({explode_col}, 1) - 1)) AS {explode_col}",
        )
        # An explicit partition count prevents AQE from coalescing the salted partitions.
        return salted.repartition(num_partitions, *keys, "_lines", "_columns")

    salted_table = add_salt(table, "_columns", "_lines").hint("merge")
    joined = add_salt(rows, "_lines", "_columns").join(
        salted_table, [*keys, "_lines", "_columns"]
    )
    return joined.drop("_lines", "_columns")


def flag_exists(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the row's keys exist in `other`, without duplicating rows."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, existing_keys, keys).withColumn(flag_col, isnotnull(flag_col))
