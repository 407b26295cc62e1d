"""Detect benchmark text in a corpus with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of word shingles, ordered by their rarity in the corpus. A matching
document must contain all of them, so the prefix filter only needs to join on the rarest. The lengths and that
shingle's position then determine the candidate location, where the words are compared exactly.
Only Bloom filters of bounded size are broadcast, and only texts with a candidate match are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from swapmeet.llm.frames import document_key, join_findings, lower_ascii
from swapmeet.operators.joins import bloom_prefilter
from swapmeet.workspace import materialize, materialize_counted

# A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items ``item_id, text``, ignoring ASCII case.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``; ``hit_words``, the zero-based positions of the words covered by any matching window; and
    ``items``, the sorted ids of the items with a matching window. ``shingle_words`` affects only performance.

    Null texts have no words and never match. Documents with null or duplicate ids are evaluated on their own
    text. Duplicate items count once, and an item with a null id can match but is omitted from ``items``.
    """
    occurrences = _find_window_occurrences(docs, benchmark, window_words, shingle_words)
    hit_positions = sequence("start", col("start") + col("length") - 1)
    findings = occurrences.groupBy("document").agg(
        sort_array(array_distinct(flatten(collect_set(hit_positions)))).alias(
            "hit_words"
        ),
        sort_array(collect_set("item_id")).alias("items"),
    )
    with_counts = docs.withColumn(
        "n_words", coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    )
    annotated = join_findings(with_counts, findings)
    return annotated.withColumns(
        {name: coalesce(name, array()) for name in ("hit_words", "items")}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the rows for which ``find_benchmark_overlaps`` finds no overlap, unchanged."""
    contaminated = (
        _find_window_occurrences(docs, benchmark, window_words, shingle_words)
        .select("document")
        .distinct()
    )
    return join_findings(docs, materialize(contaminated), "anti")


def _find_window_occurrences(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return ``document, start, length, item_id`` for each occurrence of a benchmark window in a document."""
    if min(window_words, shingle_words) < 1:
        raise ValueError("windows and shingles must have at least one word")
    texts = docs.select(document_key(), "text")
    windows = materialize(_windows(benchmark, window_words))
    shingle_sets, n_shingles = materialize_counted(
        _shingle_sets(windows, shingle_words)
    )
    # Collects at most ``shingle_words`` widths, and only ``shingle_words`` itself unless an item is shorter.
    widths = [row.width for row in shingle_sets.select("width").distinct().collect()]
    postings = materialize(
        bloom_prefilter(
            _postings(texts, widths or [shingle_words]),
            shingle_sets,
            ["shingle"],
            4 * n_shingles,
        )
    )

    start = col("position") - col("offset")
    prefix_matches = postings.join(
        materialize(_prefixes(shingle_sets, postings)), "shingle"
    ).filter(
        (col("length") <= col("n_words"))
        & start.between(0, col("n_words") - col("length"))
    )
    spans = collect_set(struct(start.alias("start"), "length")).alias("places")
    candidates, n_candidates = materialize_counted(
        prefix_matches.groupBy("document").agg(spans)
    )

    candidate_docs = bloom_prefilter(
        texts, candidates, ["document"], n_candidates
    ).join(candidates, "document")
    excerpts = transform(
        "places",
        lambda span: span.withField(
            "window", F.slice("words", span.start + 1, span["length"])
        ),
    )
    candidate_windows = candidate_docs.withColumn("words", _tokenize()).select(
        "document", inline(excerpts)
    )
    return materialize(candidate_windows).join(windows, "window").drop("window")


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return items.select("item_id", explode(windows).alias("window")).distinct()


def _shingle_sets(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle of each distinct window. A window shorter than ``shingle_words`` is one shingle."""
    with_width = (
        windows.select("window")
        .distinct()
        .withColumn("width", least(size("window"), lit(shingle_words)))
    )
    exploded = with_width.withColumn(
        "offset", explode(sequence(lit(0), size("window") - col("width")))
    )
    return exploded.withColumn(
        "shingle", _hash_shingle("window", "offset", shingle_words)
    )


def _postings(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return ``document, n_words, position, shingle`` for every word position and each of the given widths."""
    # An outer explode stops the optimizer from tokenizing each text again to filter out empty arrays.
    exploded = texts.withColumn("words", _tokenize()).select(
        "document", "words", posexplode_outer("words").alias("position", "word")
    )
    shingles = [_hash_shingle("words", "position", width) for width in widths]
    shingle = shingles[0] if len(shingles) == 1 else explode(array(*shingles))
    return exploded.select(
        "document", size("words").alias("n_words"), "position", shingle.alias("shingle")
    )


def _prefixes(shingle_sets: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``shingle, offset, length`` for each window's rarest shingle, deduplicated across windows."""
    with_counts = shingle_sets.join(
        postings.groupBy("shingle").count(), "shingle", "left"
    )
    rarest = F.min(struct(coalesce("count", lit(0)), "shingle", "offset")).alias(
        "rarest"
    )
    prefixes = with_counts.groupBy("window").agg(rarest)
    return prefixes.select(
        "rarest.shingle", "rarest.offset", size("window").alias("length")
    ).distinct()


def _tokenize() -> Column:
    return regexp_extract_all(lower_ascii(col("text")), lit(_WORD), 0)


def _hash_shingle(words_col: str, start_col: str, width: int) -> Column:
    """Hash ``width`` consecutive words, or fewer if the array ends first."""
    return xxhash64(
        *[get(words_col, col(start_col) + offset) for offset in range(width)]
    )
