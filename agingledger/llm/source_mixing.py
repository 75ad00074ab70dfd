"""Mix documents of many sources so that each source supplies its target share of the words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agingledger.session import materialise

#: Times a document may be taken at most.
MAX_EPOCHS = 3
#: Weights of the sources in code-point order, repeating.
WEIGHT_CYCLE = (5, 2, 1)
#: Bits of the sampling hash that name a document's bucket: 4,096 buckets a source.
BUCKET_BITS = 12


def word_count(text: str | Column) -> Column:
    """Number of words, which anything but blanks, tabs and line ends makes up; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def ranked_sources(totals: DataFrame) -> DataFrame:
    """``totals`` (a row for each source) with ``place``, counted from 0 in code-point order, NULL last.

    Sources are sorted across tasks and counted within each; only the counts of
    the tasks meet in one place.
    """
    parts = materialise(totals.orderBy(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()), "source-order")
    before = parts.groupBy("part").count().select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return parts.withColumn("within", within).join(before, "part").select(*totals.columns, (F.col("before") + F.col("within") - 1).alias("place"))


def water_filled(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: words that each source supplies.

    The targets share the sum of all sizes by weight.  A target above
    ``max_epochs`` times its source's size stops there, and the others share the
    excess by weight, until no target is above.  Each round reads two sums.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, capped = (float(total) / float(weight) if total else 0.0), -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        n, used, free = sources.agg(F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not free:
            break
        capped, level = n, (float(total) - float(used or 0)) / float(free)
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mixing_plan(sized: DataFrame, seed: int = 0, max_epochs: int = MAX_EPOCHS, weight_cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """A row for each source: how often all of it is taken, and which documents are taken once more.

    ``sized`` has source, size and ``draw``, the seeded hash of the document.
    Documents whose draw is below ``cut`` are taken once more; those at ``cut``
    supply the ``cut_share`` of their words that is still missing.  The cut is
    found from the sums of 4,096 buckets of draws and then within one bucket, so
    no task sorts a whole source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = F.element_at(F.array(*map(F.lit, weight_cycle)), (F.col("place") % len(weight_cycle) + 1).cast("int"))
    weighted = materialise(ranked_sources(totals).select("source", "source_size", weights.cast("double").alias("weight")), "source-weights")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialise(
        water_filled(weighted, max_epochs)
        .withColumn("epochs", whole.cast("long"))
        .withColumn("extra", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")),
        "source-targets",
    )
    bucket = F.shiftright("draw", 64 - BUCKET_BITS)
    by_source = Window.partitionBy("source")
    sums = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    reach = F.sum("words").over(by_source.orderBy("bucket"))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    edge = (
        sums.withColumn("reach", reach).alias("s").join(targets.where("extra > 0").alias("t"), same_source)
        .where("reach >= extra and reach - words < extra")
        .select("s.source", "bucket", (F.col("extra") - F.col("reach") + F.col("words")).alias("missing"))
    )
    near = sized.withColumn("bucket", bucket).alias("s").join(edge.alias("t"), same_source & (F.col("s.bucket") == F.col("t.bucket")))
    draws = near.groupBy("s.source", "draw", "missing").agg(F.sum("size").alias("words")).withColumn("reach", F.sum("words").over(by_source.orderBy("draw")))
    cuts = draws.where("reach >= missing and reach - words < missing").select(
        "source", F.col("draw").alias("cut"), ((F.col("missing") - F.col("reach") + F.col("words")) / F.col("words")).alias("cut_share")
    )
    joined = targets.alias("s").join(cuts.alias("t"), same_source, "left")
    return materialise(joined.select("s.source", "source_size", "target", "epochs", "cut", "cut_share"), "mixing-plan")


def mix(docs: DataFrame, size: Column, seed: int = 0, max_epochs: int = MAX_EPOCHS, weight_cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """``docs`` with size, source_size, target, repetitions (double: whole ones and a part) and taken.

    Needs doc_id and source.  A NULL source is a source of its own; documents
    without words are taken 0 words; rows that repeat a doc_id are drawn
    together.  The same rows and seed give the same mix.  Columns of ``docs``
    under the names that this adds are replaced.
    """
    added = ("size", "source_size", "target", "repetitions", "taken")
    kept = [c for c in docs.columns if c not in added]
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc"), "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    plan = mixing_plan(sized.drop("doc"), seed, max_epochs, weight_cycle).alias("p")
    once_more = F.when(F.col("draw") < F.col("cut"), 1.0).when(F.col("draw") == F.col("cut"), F.col("cut_share")).otherwise(0.0)
    repetitions = F.col("epochs") + once_more
    return sized.alias("d").join(plan, F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc.*", "size", "source_size", "target", repetitions.alias("repetitions"), F.round(F.col("size") * repetitions).cast("long").alias("taken")
    )


def repeat_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, in ``docs``' columns.

    The one part repetition of a source counts as whole from a half on.  The
    documents travel as structs, so that their columns may have any names.
    """
    mixed = mix(docs.select("doc_id", "source", F.struct("*").alias("document")), word_count("document.text"), seed)
    copies = F.explode(F.array_repeat("document", F.round("repetitions").cast("int")))
    return mixed.select(copies.alias("document")).select("document.*")


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document: doc_id, size, source_size, target, taken."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = materialise(docs.select("doc_id", "source", word_count("text").alias("words")), "document-sizes")
    return mix(sizes, F.col("words")).select("doc_id", "size", "source_size", "target", "taken", "source", "repetitions")
