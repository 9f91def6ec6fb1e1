"""Helpers for joining per-key and global aggregates back to their source rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from staylens.distributed.lots import pack_rows, unpack_rows
from staylens.scratch import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16
_SALTS_PER_PARTITION = 8
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``lookup_df`` to ``rows`` (left join by default), allowing hot keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. A lookup table just aggregated by ``keys`` does not, so a plain join would send
    all rows of a hot key to one task. Adding a hash of the keys to the join condition forces a
    separate shuffle of the lookup table. Spark still broadcasts it if it is small enough.

    The result has the columns of ``rows``, in order, followed by the non-key columns of ``lookup_df``.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) if nulls_match else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    # Equal values of different types hash differently, so cast both sides to a common type first.
    types = _common_types(rows, lookup_df, keys)
    hash_condition = _cast_and_hash(key_aliases.keys(), types) == _cast_and_hash(
        key_aliases.values(), types
    )
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases),
        [*key_conditions, hash_condition],
        how,
    )
    return joined_df.drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    hot: DataFrame | None = None,
    *,
    few_facts: bool = False,
    in_lots: Sequence[str] = (),
) -> DataFrame:
    """Join like :func:`skew_join`, but also salt the hot keys, which are detected by counting ``rows`` first.

    AQE detects skew by compressed size, which underestimates hot keys because their rows compress
    well. This function uses row counts instead. Each hot key gets salts in proportion to its share of
    the rows, and only lookup rows for hot keys are replicated. The salt is derived from the
    ``spread_by`` column and the source partition id, both of which are stable across task retries.

    Pass the result of :func:`find_hot_keys` as ``hot`` to skip the count. Set ``few_facts`` to hint a
    shuffle hash join with ``lookup_df`` as the build side, which avoids buffering and sorting ``rows``.
    If adjacent rows differ in only a few columns, list those in ``in_lots``: the salted rows are then
    packed for the shuffle and join (see :func:`pack_rows`), and those columns come last in the result.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    replicated_df = _replicate_per_salt(lookup_df, key, hot)
    if few_facts:
        replicated_df = replicated_df.hint("shuffle_hash")
    salted_df = _with_salt(rows, key, spread_by, hot)
    joined_df = skew_join(
        pack_rows(salted_df, in_lots) if in_lots else salted_df,
        replicated_df,
        [key, "_salt"],
        how,
    ).drop("_salt")
    return unpack_rows(joined_df, in_lots) if in_lots else joined_df


def repartition_with_salt(
    rows: DataFrame, key: str, spread_by: str, hot: DataFrame
) -> DataFrame:
    """Repartition by ``key`` and a new ``_salt`` column, using the same salting as :func:`salted_join`.

    Persist the result to reuse it across multiple :func:`join_prepartitioned` calls.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _with_salt(rows, key, spread_by, hot).repartition(
        num_partitions, key, "_salt"
    )


def join_prepartitioned(
    partitioned_df: DataFrame, lookup_df: DataFrame, key: str, hot: DataFrame
) -> DataFrame:
    """Left-join ``lookup_df`` to the output of :func:`repartition_with_salt`, shuffling only ``lookup_df``.

    Both calls must use the same ``hot`` keys.
    """
    return partitioned_df.join(
        _replicate_per_salt(lookup_df, key, hot).hint("shuffle_hash"),
        [key, "_salt"],
        "left",
    )


def find_hot_keys(rows: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Return the keys that need more than one salt, with the salt count in ``_salts``.

    Rows are weighted by the ``weight`` column, if given. There are at most ``_SALTS_PER_PARTITION``
    hot keys per shuffle partition, so the result is small enough to broadcast.
    """
    total_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = rows.groupBy(key).agg(
        (F.sum(weight) if weight else count("*")).alias("_rows")
    )
    counts, metrics = checkpoint_with_metrics(counts, total=F.sum("_rows"))
    num_salts = ceil(col("_rows") * (total_salts / (metrics["total"] or 1))).cast("int")
    return broadcast(
        counts.select(key, num_salts.alias("_salts")).where(col("_salts") > 1)
    )


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str], expected_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``build_df``.

    ``rows`` is not shuffled. It is probed against a broadcast split-block Bloom filter, in which each
    key sets one bit per word of its block. The filter is sized for about ``expected_count`` keys, up
    to a cap beyond which more keys only raise the false-positive rate.
    """
    num_blocks = (
        min(
            expected_count // _KEYS_PER_BLOCK,
            MAX_BROADCAST_BYTES // (_BYTES_PER_FIELD * (_WORDS_PER_BLOCK + 1)),
        )
        + 1
    )
    types = _common_types(rows, build_df, keys)
    key_columns = (
        [col(key).cast(data_type) for key, data_type in zip(keys, types, strict=True)]
        if types
        else keys
    )
    hash_columns = {
        "_block": pmod(F.hash(*key_columns), num_blocks),
        "_bits": xxhash64(*key_columns),
    }
    masks = {
        f"_word{word}": f"shiftleft(1L, int((_bits >> {6 * word}) & 63))"
        for word in range(_WORDS_PER_BLOCK)
    }
    word_aggs = [expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()]
    bloom_filter = build_df.withColumns(hash_columns).groupBy("_block").agg(*word_aggs)
    probed_df = rows.withColumns(hash_columns).join(
        broadcast(bloom_filter), "_block", "left"
    )
    may_match = expr(
        " AND ".join(
            f"(coalesce({word}, 0) & {mask}) != 0" for word, mask in masks.items()
        )
    )
    return probed_df.where(may_match).drop(*hash_columns, *masks), probed_df.where(
        ~may_match
    ).drop(*hash_columns, *masks)


def with_scalar_columns(rows: DataFrame, scalar_df: DataFrame) -> DataFrame:
    """Add the columns of ``scalar_df``, which must have at most one row, to every row via a scalar subquery."""
    constants = scalar_df.select(struct(*scalar_df.columns)).scalar()
    return (
        rows.withColumn("_constants", constants)
        .select("*", "_constants.*")
        .drop("_constants")
    )


def broadcast_if_small(
    rows: DataFrame, size_bytes: int, otherwise: str | None = None
) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the limit, or fall back to the ``otherwise`` join hint, if any."""
    if size_bytes <= MAX_BROADCAST_BYTES:
        return broadcast(rows)
    return rows.hint(otherwise) if otherwise else rows


def materialize_lookup_table(
    rows: DataFrame, otherwise: str | None = None
) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if its measured size is small enough.

    Spark cannot estimate the size of such a result, and would shuffle the other side before finding out.
    """
    row_bytes = sum(
        _estimate_size_bytes(rows[index], field.dataType)
        for index, field in enumerate(rows.schema)
    )
    checkpointed_df, metrics = checkpoint_with_metrics(rows, size=F.sum(row_bytes))
    return broadcast_if_small(checkpointed_df, metrics["size"] or 0, otherwise)


def _with_salt(rows: DataFrame, key: str, spread_by: str, hot: DataFrame) -> DataFrame:
    hashed_df = rows.withColumn("_salt", F.hash(spread_by, spark_partition_id()))
    salt = pmod("_salt", coalesce("_salts", lit(1)))
    return (
        skew_join(hashed_df, hot, [key], nulls_match=True)
        .withColumn("_salt", salt)
        .drop("_salts")
    )


def _replicate_per_salt(lookup_df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    salts = sequence(lit(0), coalesce("_salts", lit(1)) - 1)
    return (
        skew_join(lookup_df, hot, [key])
        .withColumn("_salt", explode(salts))
        .drop("_salts")
    )


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Conservatively estimate the memory a value uses in a broadcast table."""
    if isinstance(kind, StructType):
        return sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    payload_bytes = lit(0).cast("bigint")
    if isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda total, item: total + _estimate_size_bytes(item, kind.elementType),
        )
    elif isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    return coalesce(payload_bytes, lit(0)) + _BYTES_PER_FIELD


def _common_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[DataType] | None:
    """Return the types Spark widens the join keys to, or None if both sides already match."""
    if all(
        left.schema[key].dataType.simpleString()
        == right.schema[key].dataType.simpleString()
        for key in keys
    ):
        return None
    return [
        field.dataType for field in left.select(*keys).union(right.select(*keys)).schema
    ]


def _cast_and_hash(columns: Iterable[str], types: list[DataType] | None) -> Column:
    if types is None:
        return F.hash(*columns)
    return F.hash(
        *[
            col(name).cast(data_type)
            for name, data_type in zip(columns, types, strict=True)
        ]
    )
