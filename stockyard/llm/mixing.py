"""Mixing sources to target weights, dealt exactly and at random over output shards.

Documents of a source are permuted and cut into blocks of about equal size.
The target fixes how many blocks of each source the mix takes (whole passes
over the source and a part of one more).  A splitting tree then shares these
quotas out: the root holds all of them, and every node gives a random half of
its blocks to either child, drawn by the multivariate hypergeometric law, as if
all blocks lay in one shuffled row.  Each leaf is a shard; it takes the next
blocks of each source's permutation and shuffles its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.storage import stored
from stockyard.session import read_table

#: Weights of the sources in code point order, again and again.
WEIGHTS = (3, 1, 2)
#: The mix's size as a share of all sizes; a source is used this often at most.
SHARE = 1.5
MOST_PASSES = 2
#: Words of a block and, roughly, of a shard.
BLOCK_WORDS = 20_000
SHARD_WORDS = 20_000_000
#: Slices of a source's permutation that are summed on their own.
SLICES = 1024
SEED = 42


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """(source, source_size) -> also `target`: sizes to take, by weight, `most` times the source at most.

    What a full source cannot take goes to the others by weight.  One row for
    each source passes through the windows.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    limit = F.lit(most) * F.col("source_size")
    # Sources fill up in the order of limit / weight; `level` is what a unit of weight gets if those before are full.
    fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / weight_left).withColumn("full", limit <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everyone)
    return levels.select(
        "source", "source_size", F.when(F.col("full"), limit).otherwise(level * F.col("weight")).cast("double").alias("target")
    )


def _log_factorial(x: Column) -> Column:
    """ln(x!), from Stirling's series at x + 8."""
    y = x + F.lit(8.0)
    series = y * F.ln(y) - y + F.ln(F.lit(6.283185307179586) * y) / 2 + 1 / (12 * y) - 1 / (360 * y * y * y)
    product = x + F.lit(1.0)
    for step in range(2, 9):
        product = product * (x + F.lit(float(step)))
    return series - F.ln(product)


def _with(value: Column, use) -> Column:
    """`use(value)`, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(total: Column, good: Column, drawn: Column, uniform: Column) -> Column:
    """A hypergeometric number for a uniform one in [0, 1): good items among `drawn` of `total`.

    Inverts the distribution over ten standard deviations around its mean.
    """
    mean = F.when(total > 0, drawn * good / total).otherwise(F.lit(0.0))
    wide = 10 * F.sqrt(mean * F.greatest(F.lit(0.0), 1 - drawn / F.greatest(total, F.lit(1)))) + 10
    least = F.greatest(F.lit(0), drawn - (total - good), F.floor(mean - wide)).cast("long")
    most = F.least(drawn, good, F.ceil(mean + wide)).cast("long")

    def log_weight(k: Column) -> Column:
        parts = [k, good - k, drawn - k, total - good - drawn + k]
        return -sum((_log_factorial(p.cast("double")) for p in parts[1:]), _log_factorial(parts[0].cast("double")))

    def invert(d: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))
        passed = F.aggregate(
            d["weights"],
            start,
            lambda a, w: F.struct(
                (a["sum"] + w).alias("sum"), (a["below"] + F.when(a["sum"] + w <= d["aim"], 1).otherwise(0)).alias("below")
            ),
        )
        return F.least(d["most"], d["least"] + passed["below"])

    def weigh(b: Column) -> Column:
        weights = F.transform(F.sequence(b["least"], b["most"]), lambda k: F.exp(log_weight(k) - b["scale"]))
        return _with(weights, lambda w: F.struct(
            w.alias("weights"), (uniform * F.aggregate(w, F.lit(0.0), lambda a, x: a + x)).alias("aim"), b["least"].alias("least"), b["most"].alias("most")
        ))

    middle = F.least(most, F.greatest(least, F.round(mean).cast("long")))
    bounds = F.struct(least.alias("least"), most.alias("most"), log_weight(middle).alias("scale"))
    return _with(bounds, lambda b: _with(weigh(b), invert))


def split_quotas(quotas: DataFrame, levels: int, seed: int = SEED) -> DataFrame:
    """(source_id, quota) -> (shard, source_id, quota) for 2 ** levels shards of equal size."""
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "source_id", F.col("quota").cast("long"))
    for level in range(levels):
        node = Window.partitionBy("shard")
        later = node.orderBy("source_id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
        ready = nodes.withColumn("rest", F.sum("quota").over(later)).withColumn("half", F.floor(F.sum("quota").over(node) / 2))
        uniform = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "shard", "source_id"), F.lit(1 << 52)) / float(1 << 52)
        # One source after another draws from what the sources before it left open.
        entries = ready.select("shard", "half", F.struct("source_id", "quota", "rest", uniform.alias("uniform")).alias("entry"))
        lists = entries.groupBy("shard", "half").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        empty = F.array().cast("array<struct<source_id:long,quota:long,left:long>>")

        def draw(state: Column, e: Column) -> Column:
            def add(left: Column) -> Column:
                taken = F.struct(e["source_id"].alias("source_id"), e["quota"].alias("quota"), left.alias("left"))
                return F.struct((state["open"] - left).alias("open"), F.concat(state["drawn"], F.array(taken)).alias("drawn"))

            return _with(hypergeometric(e["rest"], e["quota"], state["open"], e["uniform"]), add)

        drawn = F.aggregate("entries", F.struct(F.col("half").cast("long").alias("open"), empty.alias("drawn")), draw)["drawn"]
        halves = stored(lists.select("shard", F.explode(drawn).alias("d")).select("shard", "d.*"), "halves")
        nodes = halves.select((F.col("shard") * 2).alias("shard"), "source_id", F.col("left").alias("quota")).unionByName(
            halves.select((F.col("shard") * 2 + 1).alias("shard"), "source_id", (F.col("quota") - F.col("left")).alias("quota"))
        )
    return nodes


def _key(source: str) -> Column:
    """The source as text that is never null, to join and group by."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _planned(docs: DataFrame, block_words: int, shard_words: int, seed: int, **how) -> DataFrame:
    """`docs` with _size, _source_size, _target and _shards.

    Texts are shuffled once, by source and slice; all that is joined to them has a row for each slice.
    """
    sized = docs.withColumns(
        {"_size": word_count(F.col("text")), "_order": F.xxhash64(F.lit(seed), "doc_id", "source"), "_source": _key("source")}
    )
    sized = sized.withColumn("_slice", F.pmod(F.shiftrightunsigned("_order", 20), F.lit(SLICES)))
    slices = stored(sized.groupBy("source", "_source", "_slice").agg(F.sum("_size").alias("_held")), "slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("_held").alias("source_size")), **how)
    targets = stored(
        targets.select(
            _key("source").alias("_source"),
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long").alias("_source_id"),
            F.col("source_size").alias("_source_size"),
            F.col("target").alias("_target"),
            F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0))).cast("long").alias("_passes"),
            F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / block_words).alias("_blocks"),
        ).withColumn("_rest", F.col("_target") - F.col("_passes") * F.col("_source_size")),
        "targets",
    )
    slice_start = F.sum("_held").over(Window.partitionBy("_source").orderBy("_slice")) - F.col("_held")
    starts = slices.select("_source", "_slice", "_held", slice_start.alias("_start")).join(targets, "_source")
    in_slice = Window.partitionBy("_source", "_slice").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("_within", F.sum("_size").over(in_slice)).join(starts.drop("_held"), ["_source", "_slice"])
    end = F.col("_start") + F.col("_within")

    def block(at: Column) -> Column:
        return F.least(F.floor(at / block_words), F.col("_blocks") - 1)

    placed = placed.withColumns({"_more": (end <= F.col("_rest")) & (F.col("_size") > 0), "_block": block(end - F.col("_size"))})

    # The last part of a pass ends inside a document: one more is chosen to come closest to the target.
    left_out = placed.where("not _more and _size > 0 and _rest > 0").select("_source_id", "_rest", "_size", "_order", "doc_id")
    reached = placed.groupBy("_source_id").agg(
        F.sum(F.when(F.col("_more"), F.col("_size")).otherwise(0)).alias("_sum"), F.max(F.when(F.col("_more"), F.col("_block"))).alias("_last")
    )
    reached = stored(reached, "reached")
    gap = F.abs(F.col("_rest") - F.col("_sum") - F.col("_size"))
    best = left_out.join(reached, "_source_id").where(gap < F.col("_rest") - F.col("_sum"))
    best = stored(
        best.groupBy("_source_id").agg(F.min(F.struct(gap.alias("gap"), "_order", "doc_id")).alias("_best")).select(
            "_source_id", F.col("_best._order").alias("_best_order"), F.col("_best.doc_id").alias("_best_id")
        ),
        "closest",
    )

    # Blocks of all passes are numbered on; the quota of a source is how many of them the mix touches.
    part = F.coalesce(F.col("_last") + 1, F.lit(0)) + F.when(F.col("_best_id").isNotNull(), 1).otherwise(0)
    quotas = targets.join(reached, "_source_id").join(best, "_source_id", "left").select(
        "_source_id", (F.col("_passes") * F.col("_blocks") + part).alias("quota"), "_target"
    )
    quotas = stored(quotas.withColumnRenamed("_source_id", "source_id"), "totals")
    mixed = quotas.agg(F.sum("_target")).first()[0] or 0
    levels = max(0, round(mixed / shard_words) - 1).bit_length()
    leaves = split_quotas(quotas.where("quota > 0"), levels, seed)
    upto = F.sum("quota").over(Window.partitionBy("source_id").orderBy("shard"))
    dealt = leaves.withColumn("_upto", upto).where("quota > 0").select(
        "source_id", "shard", F.explode(F.sequence(F.col("_upto") - F.col("quota"), F.col("_upto") - 1)).alias("number")
    )
    dealt = dealt.join(targets.select(F.col("_source_id").alias("source_id"), "_blocks", "_passes"), "source_id")
    by_block = dealt.groupBy("source_id", (F.col("number") % F.col("_blocks")).alias("_block")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("number", "shard"))), lambda x: x["shard"]).alias("_taken_by"),
    )
    # A slice holds a stretch of its source's blocks.
    held = starts.select("_source", "_slice", F.col("_source_id").alias("source_id"), F.explode(
        F.sequence(block(F.col("_start")), block(F.col("_start") + F.col("_held")))
    ).alias("_block"))
    by_slice = held.join(by_block, ["source_id", "_block"]).groupBy("_source", "_slice").agg(
        F.map_from_entries(F.collect_list(F.struct("_block", "_taken_by"))).alias("_dealt")
    )
    # The extra document's block comes last in its source, whatever its place in the permutation.
    finals = dealt.groupBy("source_id").agg(F.max_by("shard", "number").alias("_final")).withColumnRenamed("source_id", "_source_id")
    out = placed.join(by_slice, ["_source", "_slice"], "left").join(finals.join(best, "_source_id", "left"), "_source_id", "left")
    taken_by = F.try_element_at("_dealt", F.col("_block"))
    none = F.array().cast("array<long>")
    passes = F.slice(F.coalesce(taken_by, none), F.lit(1), F.col("_passes").cast("int") + F.col("_more").cast("int"))
    extra = (F.col("_best_id") == F.col("doc_id")) & (F.col("_best_order") == F.col("_order")) & ~F.col("_more")
    shards = F.concat(passes, F.when(extra, F.array("_final")).otherwise(none))
    return out.select(*docs.columns, "_size", "_source_size", "_target", shards.alias("_shards"))


def plan_mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = SEED, **how) -> DataFrame:
    """Add size, source_size, target and `shards` to documents, in place of columns of these names.

    `shards` (array) names the shard of each copy that the mix takes; an
    empty one leaves the document out.  Needs doc_id, text and source, keeps
    all other columns; null texts have size 0, null sources are one source.
    Documents of size 0 are in the mix once when any pass takes them.
    """
    added = {"size": "_size", "source_size": "_source_size", "target": "_target", "shards": "_shards"}
    planned = _planned(docs, block_words, shard_words, seed, **how)
    return planned.select(*[c for c in docs.columns if c not in added], *[F.col(c).alias(name) for name, c in added.items()])


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = SEED, **how) -> DataFrame:
    """The mixed documents, repeats included, with the columns of `docs`: shard after shard, each shuffled."""
    planned = _planned(docs, block_words, shard_words, seed, **how)
    copies = planned.select(*docs.columns, F.posexplode("_shards").alias("_copy", "_shard"))
    order = F.xxhash64(F.lit(SEED + 1), "doc_id", "_copy")
    dealt = copies.repartition("_shard", F.pmod(order, F.lit(16)))
    return dealt.sortWithinPartitions("_shard", order).select(*docs.columns)


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document of the folder's documents table, in words."""
    return plan_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )
