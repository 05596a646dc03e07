"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.llm.corpus import (
    configure_session,
    temp_column_name,
    deterministic_uniform,
    left_join_lookup,
)
from hashmark.operators.keyed import lookup_join
from hashmark.storage import materialize

MAX_EPOCHS = 3
# Regardless of the weights, each key bucket is expected to hold under 1/16,000 of a source's documents.
BUCKETS_PER_OCTAVE = 4096
BUCKETS_PER_GROUP = 512
QUALITY_LIMITS = (1e-12, 1e12)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_weight(text: Column) -> Column:
    """Return a quality weight: 1 for only letters and whitespace, halved for every 10% of other characters."""
    non_prose_length = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.pow(0.5, 10 * non_prose_length / F.greatest(F.length(text), F.lit(1)))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    source_order = F.col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(source_order)
    sources = materialize(sources.withColumn("part", F.spark_partition_id()), "sources")
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        sources.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    source_index = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("part").orderBy(source_order))
        - 1
    )
    weight = F.lit([float(weight) for weight in weights])[
        (source_index % len(weights)).cast("int")
    ]
    return sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    identity: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (``copies`` times ``size``) to ``docs``.

    ``docs`` must have a ``source`` and a ``size`` in words or tokens. ``weights`` maps each ``source``
    to a ``weight``. ``budget`` defaults to the total size and is allocated to sources by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed.

    Each source is first repeated for as many full epochs as fit its target. To fill the remainder,
    documents get an exponentially distributed sampling key divided by their ``quality``, and are
    selected in key order while that brings the total closer to the target. Sizes are pre-aggregated
    by key bucket and bucket group, so only the cutoff bucket is sorted, however large the source.

    A null source is treated as a regular source. Sources without a positive, finite weight and
    documents without a positive size get no copies. A null or NaN quality defaults to 1, and a
    quality of 0 or less sorts last. Sampling is deterministic given ``identity`` and ``seed``;
    rows with equal keys are selected or skipped together.
    """
    configure_session(docs.sparkSession)
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct("source")
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    key = _sampling_key(F.lit(1.0) if quality is None else quality, identity, seed)
    keyed_docs = materialize(
        docs.select(source.alias("source"), size.alias("size"), key.alias("key")),
        "draws",
    )
    targets = _compute_source_targets(keyed_docs, weights, budget, max_epochs)

    plan_column = temp_column_name("plan")
    plans = targets.join(
        _compute_sampling_cutoffs(keyed_docs, targets), "source", "left"
    )
    plans = materialize(
        plans.select("source", F.struct(*plans.columns).alias(plan_column)), "mix-plans"
    )
    plan = F.col(plan_column)
    is_sampled = (_key_bucket(key) < plan["last_range"]) | (key <= plan["last_key"])
    copies = F.when(
        size > 0, plan["epochs"] + F.when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
    mixed = left_join_lookup(docs, plans, {"source": source}).withColumns(
        {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": copies.cast("int"),
        }
    )
    return mixed.withColumn("taken", F.col("copies") * size).drop(plan_column)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Return one row per copy, with a 1-based ``epoch`` number."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return mixed.withColumn("epoch", F.explode(epochs))


def _sampling_key(
    quality: Column, identity: Sequence[Column | str], seed: int
) -> Column:
    min_quality, max_quality = map(F.lit, QUALITY_LIMITS)
    quality = F.coalesce(F.nanvl(quality.cast("double"), F.lit(1.0)), F.lit(1.0))
    return -F.log(deterministic_uniform(F.lit(seed), *identity)) / F.least(
        F.greatest(quality, min_quality), max_quality
    )


def _key_bucket(key: Column) -> Column:
    return F.floor(F.log2(key) * BUCKETS_PER_OCTAVE)


def _compute_source_targets(
    keyed_docs: DataFrame, weights: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``, split into full ``epochs`` and a remainder (``rest``)."""
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    valid_weights = valid_weights.groupBy(F.struct("source").alias("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(valid_weights, "source", "left").fillna({"weight": 0.0}),
        "source-sizes",
    )

    cap = (F.col("source_size") * max_epochs).cast("double")
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > cap
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        prev_n_capped = n_capped
        allocation = (
            F.col("weight")
            * ((total_size if budget is None else budget) - capped_size)
            / uncapped_weight
        )

    target = F.least(allocation, cap)
    epochs = F.floor(target / F.greatest("source_size", F.lit(1)))
    remainder = target - epochs * F.col("source_size")
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        remainder.alias("rest"),
    )


def _compute_sampling_cutoffs(keyed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, find the key bucket that exhausts ``rest`` and the last key selected from that bucket."""

    def preceding_size(order_column: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_column)
        ) - F.col("size")

    def find_cutoff(sizes: DataFrame, order_column: str) -> DataFrame:
        cutoff = sizes.withColumn("earlier", preceding_size(order_column)).filter(
            "earlier <= rest AND rest < earlier + size"
        )
        return cutoff.selectExpr("source", order_column, "rest - earlier AS rest")

    keyed_docs = keyed_docs.filter("size > 0").withColumn(
        "last_range", _key_bucket(F.col("key"))
    )
    bucket_sizes = keyed_docs.groupBy("source", "last_range").agg(
        F.sum("size").alias("size")
    )
    bucket_sizes = bucket_sizes.withColumn(
        "stretch", F.floor(F.col("last_range") / BUCKETS_PER_GROUP)
    )
    group_sizes = bucket_sizes.groupBy("source", "stretch").agg(
        F.sum("size").alias("size")
    )
    cutoff_groups = find_cutoff(group_sizes.join(targets, "source"), "stretch")
    cutoff_buckets = find_cutoff(
        bucket_sizes.join(cutoff_groups, ["source", "stretch"]), "last_range"
    )
    return (
        lookup_join(keyed_docs, cutoff_buckets, ["source", "last_range"])
        .groupBy("source", "last_range", "rest", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "is_taken", preceding_size("key") + F.col("size") / 2 <= F.col("rest")
        )
        .groupBy("source", "last_range")
        .agg(F.max(F.when(F.col("is_taken"), F.col("key"))).alias("last_key"))
    )
