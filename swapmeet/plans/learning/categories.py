"""Cluster goods into browsing categories based on the words in their texts.

The model maps each word to a category and a salience score, and a text is assigned the category
of its most salient word. The most salient words each seed a category. Label propagation then
assigns other words the dominant category of the texts they occur in, spreading a category from a
noun to its brands and from those to related nouns, until no more words can be labelled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    max_by,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from swapmeet.functions.text import distinct_words
from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.joins import join_summary
from swapmeet.operators.ordered import first_rows, with_row_number
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import replace_table
from swapmeet.workspace import materialize, materialize_counted, resolve_output_folder

_NUM_TOP_WORDS = 10
# Number of most salient words considered as seed candidates per category.
_CANDIDATES_PER_CATEGORY = 4
# Round sums to this many digits so that floating-point summation order cannot affect tie-breaking.
_ROUNDING_DIGITS = 9


def cluster_gives(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    categories: int = 50,
    common_share: float = 0.2,
    common_texts: int = 100,
) -> DataFrame:
    """Cluster the free-text goods on offer into browsing categories.

    Returns each distinct give with its offer count and its ``category``, which is null if it has
    no words. Saves the ``model`` for ``assign_categories``, along with each category's ``typical_words``.
    Words found in more than ``common_share`` of the texts and in more than ``common_texts`` texts get zero salience.
    """
    output = resolve_output_folder(spark, output)
    offers = Dataset(spark, inputs).offers.scan(spark)
    goods = materialize(
        offers.dropna(subset="give").groupBy("give").agg(count("*").alias("offers"))
    )
    model = replace_table(
        learn_categories(goods, categories, common_share, common_texts),
        f"{output}/model",
    )
    top_words = first_rows(
        model, ["category"], [desc("salience"), asc("word")], _NUM_TOP_WORDS, "rank"
    )
    replace_table(top_words, f"{output}/typical_words")
    return assign_categories(goods, model)


def learn_categories(
    goods: DataFrame, categories: int, common_share: float, common_texts: int
) -> DataFrame:
    """Train the model on the ``give`` column and return it as ``word, category, salience``."""
    word_sets = goods.select(distinct_words(col("give")).alias("words")).distinct()
    # A set's ID is the XOR of its word hashes, so a single XOR gives the ID of the set with one word removed.
    set_id = aggregate(
        "words", lit(0).cast("long"), lambda acc, word: acc.bitwiseXOR(xxhash64(word))
    )
    texts, text_count = materialize_counted(word_sets.withColumn("text", set_id))
    tokens = materialize(
        texts.select(
            "text", size("words").alias("size"), explode("words").alias("word")
        )
    )
    max_doc_freq = max(text_count * common_share, common_texts)

    salient_words = materialize(_find_salient_words(tokens, max_doc_freq))
    salient_words = materialize(
        salient_words.join(
            _find_modifier_words(tokens, salient_words, categories), "word", "anti"
        )
    )
    salient_tokens = materialize(tokens.join(salient_words, "word", "semi"))

    labels = _propagate_labels(
        salient_tokens, materialize(_select_seed_words(salient_words, categories))
    )
    labels = materialize(
        labels.unionByName(
            _assign_isolated_components(salient_tokens, labels, categories)
        )
    )
    labels = materialize(labels.unionByName(_label_neighbours(tokens, labels)))
    labels = labels.unionByName(_assign_isolated_components(tokens, labels, categories))
    return (
        labels.join(salient_words, "word", "left")
        .select("word", "category", "salience")
        .fillna(0.0, ["salience"])
    )


def assign_categories(goods: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``category`` of each ``give``, or null if none of its words are in the model's vocabulary."""
    # Use a digest as the join key to avoid repeating the full text for each of its words.
    keyed = goods.withColumn("digest", unhex(sha2("give", 256)))
    known_words = keyed.select(
        "digest", explode(distinct_words(col("give"))).alias("word")
    ).join(model, "word")
    assignments = known_words.groupBy("digest").agg(
        max_by("category", struct("salience", "word")).alias("category")
    )
    return keyed.join(assignments, "digest", "left").drop("digest")


def _find_salient_words(tokens: DataFrame, max_doc_freq: float) -> DataFrame:
    """Return ``word, salience``, where salience is the sum of 1 / (word count)^2 over the word's texts.

    Excludes words above ``max_doc_freq`` and modifiers like "used", whose texts mostly also exist without them.
    """
    without_word = tokens.withColumn("text", col("text").bitwiseXOR(xxhash64("word")))
    existing_texts = tokens.select("text", lit(True).alias("dispensable")).distinct()
    is_informative = (2 * count("dispensable") <= count("*")) & (
        count("*") <= max_doc_freq
    )
    salience = when(
        is_informative, F.round(F.sum(1 / F.pow("size", 2)), _ROUNDING_DIGITS)
    )
    return (
        without_word.join(existing_texts, "text", "left")
        .groupBy("word")
        .agg(salience.alias("salience"))
        .dropna()
    )


def _find_modifier_words(
    tokens: DataFrame, salient_words: DataFrame, num_categories: int
) -> DataFrame:
    """Find salient words like "barely" that mostly co-occur with a standalone word and would group unrelated goods."""
    candidates = salient_words.orderBy(desc("salience"), "word").limit(
        _CANDIDATES_PER_CATEGORY * num_categories
    )
    candidate_tokens = materialize(tokens.join(candidates, "word", "semi"))
    with_counts = join_summary(
        candidate_tokens, candidate_tokens.groupBy("text").count(), ["text"]
    )
    standalone = (
        with_counts.groupBy("word")
        .agg(avg((col("count") == 1).cast("int")).alias("share"))
        .filter("share > 0.5")
    )
    texts_with_standalone = (
        candidate_tokens.join(standalone, "word", "semi")
        .select("text", lit(True).alias("led"))
        .distinct()
    )
    other_tokens = candidate_tokens.join(standalone, "word", "anti").join(
        texts_with_standalone, "text", "left"
    )
    return (
        other_tokens.groupBy("word")
        .agg((count("led") / count("*")).alias("share"))
        .filter("share > 0.5")
    )


def _propagate_labels(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate category labels to co-occurring words until no more words can be labelled."""
    while True:
        new_labels, new_count = materialize_counted(_label_neighbours(tokens, labels))
        if not new_count:
            return labels
        labels = materialize(labels.unionByName(new_labels))


def _assign_isolated_components(
    tokens: DataFrame, labels: DataFrame, num_categories: int
) -> DataFrame:
    """Group unlabelled words into connected components by shared texts and assign those to categories round-robin."""
    unlabelled = materialize(
        tokens.join(labels, "word", "anti").withColumn("node", xxhash64("word"))
    )
    components = connected_components(unlabelled.select("node", "text").toDF("a", "b"))
    members = (
        unlabelled.select("word", "node").distinct().join(components, "node", "left")
    )
    members = materialize(
        members.select("word", coalesce("component", "node").alias("island"))
    )
    component_ranks = with_row_number(
        members.groupBy("island").count(), [desc("count"), asc("island")], "turn"
    )
    category = (col("turn") % num_categories).cast("int").alias("category")
    return members.join(component_ranks, "island").select(
        "word", category, lit(1.0).alias("purity")
    )


def _select_seed_words(vocabulary: DataFrame, num_categories: int) -> DataFrame:
    """Select the most salient words as seeds, each with its own ``category`` and a purity of 1."""
    most_salient = vocabulary.orderBy(desc("salience"), "word").limit(num_categories)
    seeds = most_salient.agg(sort_array(collect_list("word")).alias("words"))
    return seeds.select(
        posexplode("words").alias("category", "word"), lit(1.0).alias("purity")
    )


def _label_neighbours(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Label each unlabelled word that shares texts with labelled words, by a purity-weighted vote of those texts."""
    best_label = F.max(struct("purity", "category")).alias("surest")
    text_labels = (
        tokens.join(labels, "word")
        .groupBy("text")
        .agg(best_label)
        .select("text", "surest.*")
    )
    return (
        tokens.join(labels, "word", "anti")
        .join(text_labels, "text")
        .groupBy("word", "category")
        .agg(F.round(F.sum("purity"), _ROUNDING_DIGITS).alias("votes"))
        .groupBy("word")
        .agg(
            max_by("category", struct("votes", "category")).alias("category"),
            (F.max("votes") / F.sum("votes")).alias("purity"),
        )
    )
