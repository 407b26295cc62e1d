"""Apply allow and block rules to URLs with a sort-merge range join, using only DataFrame functions.

With its labels reversed, a host is a prefix of all its subdomains, and the keys with a given prefix form an
interval in sorted order. These intervals nest, so a sweep over sorted rules and keys can track the open ones
on a stack. One sweep matches each URL's host and a second matches its path. Nothing is broadcast, so the
rules table can be as large as the pages table, and the URLs of a hot host are spread over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from swapmeet.llm.frames import lower_ascii
from swapmeet.workspace import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PUSH, _LOOK, _POP = 1, 0, -1


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host, path, verdict``. A rule matches its host and all subdomains when its path is a prefix of
    the URL's; a null or empty host or path is a wildcard. ``rule`` is the host and path of the longest match.
    Ties go to the longer host and then to ``block``. With no match, ``rule`` is null and the verdict is ``default``.
    Rules whose verdict is neither ``allow`` nor ``block`` are ignored, and duplicate rules are dropped.
    """
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": lower_ascii(host), "path": path}
    )
    rules = materialize(_normalize_rules(rules))

    addresses = parsed.select(struct("host", "path").alias("address")).distinct()
    host_matches = _find_matching_prefixes(
        addresses, _host_key(col("address.host")), rules.select("host_key")
    )
    matches = _find_matching_prefixes(
        host_matches,
        _path_key(col("prefix"), col("address.path")),
        rules.select("prefix"),
    )

    precedence = struct(length("rule"), length("host_key"), "verdict", "rule")
    best_matches = (
        matches.join(rules, "prefix")
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    joined = parsed.join(
        best_matches.select("address.*", "winner.rule", "winner.verdict"),
        ["host", "path"],
        "left",
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    host_key = when(host == "", "").otherwise(_host_key(host))
    normalized = rules.filter(col("verdict").isin("allow", "block")).select(
        host_key.alias("host_key"),
        _path_key(host_key, path).alias("prefix"),
        concat(host, path).alias("rule"),
        "verdict",
    )
    return normalized.distinct()


def _host_key(host: Column) -> Column:
    """Convert ``www.example.net`` to ``net.example.www.``; the trailing dot stops ``net`` from matching ``network``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    return concat(host_key, lit("?"), path)


def _find_matching_prefixes(
    addresses: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Return an ``address, prefix`` row for each prefix that the address's key starts with."""
    events = _partition_sweep_events(addresses, key, prefixes.toDF("prefix").distinct())
    window = (
        Window.partitionBy("lane")
        .orderBy("key", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(window)
    max_depth = (
        events.filter(col("step") != _LOOK)
        .select(depth.alias("depth"))
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )

    push_conds = [
        (col("step") == _PUSH) & (col("depth") == level)
        for level in range(1, max_depth + 1)
    ]
    levels = array(
        *[
            last(when(cond, col("prefix")), ignorenulls=True).over(window)
            for cond in push_conds
        ]
    )
    with_stack = events.withColumn("depth", depth).withColumn(
        "stack", F.slice(levels, 1, col("depth"))
    )
    return with_stack.filter(col("step") == _LOOK).select(
        "address", explode("stack").alias("prefix")
    )


def _partition_sweep_events(
    addresses: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Split push, lookup and pop events into balanced range partitions that can each be swept from an empty stack."""
    start = col("prefix").cast("binary")
    push = {"key": start, "step": lit(_PUSH)}
    # UTF-8 never contains the byte 0xFF, so this sorts after every key that starts with the prefix.
    pop = {"key": concat(start, lit(b"\xff")), "step": lit(_POP)}
    lookups = addresses.select(
        "address", key.cast("binary").alias("key"), lit(_LOOK).alias("step")
    )
    events = lookups.unionByName(
        prefixes.withColumns(push).union(prefixes.withColumns(pop)),
        allowMissingColumns=True,
    )
    partitioned = events.repartitionByRange("key", desc("step"), xxhash64("address"))
    with_partition_id = materialize(
        partitioned.withColumn("lane", spark_partition_id())
    )

    endpoints = with_partition_id.filter(col("step") != _LOOK)
    spans = endpoints.groupBy("prefix").agg(
        F.min("lane").alias("first"), F.max("lane").alias("last")
    )
    later_partitions = explode(sequence(col("first") + 1, "last")).alias("lane")
    open_prefixes = spans.filter(col("first") < col("last")).select(
        "prefix", later_partitions
    )
    return with_partition_id.unionByName(
        open_prefixes.withColumns(push), allowMissingColumns=True
    )
