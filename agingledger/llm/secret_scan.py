"""Find credentials in texts, and tell widely copied examples from those of one owner."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agingledger.session import materialise


@dataclass(frozen=True)
class Kind:
    """A kind of credential: ``pattern`` finds all its matches; those without ``must`` are dropped."""

    name: str
    pattern: str
    must: str
    value: str


_KEYWORD = r"(?=[pstaPSTA])(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
_VALUE = r"[A-Za-z0-9+/_.=-]"
#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", f"{_KEYWORD}{_VALUE}+", f"{_KEYWORD}{_VALUE}{{12,}}", f"^{_KEYWORD}({_VALUE}+)$"),
    Kind("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{14,}", r"^(.*)$"),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{16,}+", r"[0-9a-f]{16,}", r"^(.*)$"),
)
#: Long strings of mixed letters and digits without a keyword: reported only where one owner has them.
OPAQUE = Kind("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}+", r"[A-Za-z0-9+/_-]{24,}", r"^(.*)$")
#: A value that this many owners have is a copied example.
EXAMPLE_OWNERS = 5
#: So is one that several owners have in this many repositories; a single owner may use its credential anywhere.
EXAMPLE_REPOSITORIES = 100
REDACTED = "[secret]"
#: Characters of the blocks that a text is cut from, so that a piece far behind is reached at once.
BLOCK = 4096
PIECE = "array<struct<place:int,number:int,gap:int,size:int,kind:string,value:string>>"


def pieces(text: Column, kind: Kind, place: int) -> Column:
    """The kind's matches, left to right: the characters before each one and its own, and a digest of its value.

    ``value`` is NULL for matches that are dropped, and for the end of the text.
    """
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), 0).alias("hit"))

    def piece(pair: Column, number: Column) -> Column:
        value = F.when(pair["hit"].rlike(f"^{kind.must}$"), F.sha2(F.regexp_extract(pair["hit"], kind.value, 1), 256))
        size = F.coalesce(F.length(pair["hit"]), F.lit(0))
        return F.struct(F.lit(place).alias("place"), number.alias("number"), F.length(pair["gap"]).alias("gap"), size.alias("size"), F.lit(kind.name).alias("kind"), value.alias("value"))

    return F.when(text.rlike(kind.must), F.transform(pairs, piece)).otherwise(F.array()).cast(PIECE)


def candidates(docs: DataFrame) -> DataFrame:
    """``docs`` (with text) as a row for each span: start, place, end, kind and value instead of the text.

    These are the listed kinds, and opaque spans that touch none of them.
    Positions are running sums over a text's matches, so a text with very many
    costs no more for each.
    """
    others = [c for c in docs.columns if c != "text"]
    found = F.concat(*(pieces(F.col("text"), k, i) for i, k in enumerate((*KINDS, OPAQUE))))
    # The outer form keeps the optimiser from working out all matches once more to test for none.
    matches = docs.withColumn("row", F.monotonically_increasing_id()).select(*others, "row", F.inline_outer(found))
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "place").orderBy("number")).cast("int")
    spans = matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where("value IS NOT NULL")
    listed = F.col("place") < len(KINDS)
    rows = Window.partitionBy("row")
    earlier, later = (rows.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1) for order in (["start", "place"], [F.desc("start"), F.desc("place")]))
    touched = (F.max(F.when(listed, F.col("end"))).over(earlier) > F.col("start")) | (F.min(F.when(listed, F.col("start"))).over(later) < F.col("end"))
    free = spans.withColumn("free", listed | ~F.coalesce(touched, F.lit(False))).where("free")
    return free.select(*others, "start", "place", "end", "kind", "value")


def any_candidate(text: Column) -> Column:
    """Whether a text can hold a span at all."""
    tests = [text.rlike(k.must if k is not OPAQUE else k.pattern) for k in (*KINDS, OPAQUE)]
    return F.coalesce(tests[0] | tests[1] | tests[2] | tests[3], F.lit(False))


def ownership(found: DataFrame) -> DataFrame:
    """(value, repositories, owners) for each value: how many distinct ones have it.

    Counted in two steps that both pre-aggregate, so a value found everywhere
    reaches the shuffle once per task.
    """
    each = found.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("n"))
    return each.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))


def scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """(doc_id, text_hash, found) for each distinct document with a span.

    ``found`` lists start, place, end, kind, value, owners, repositories,
    ``live`` and ``before``, by start, then kind.  A span is live if one owner has
    the value, or fewer than ``example_owners`` have it in fewer than
    EXAMPLE_REPOSITORIES repositories; ``before`` is where the live spans in front
    of it end.  Opaque spans stay only where exactly one owner has the value.
    NULL and empty texts hold nothing; repeated rows count once; NULL owners
    count as one owner.
    """
    hits = docs.where(any_candidate(F.col("text"))).select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(repository).alias("repository"), F.col(owner).alias("owner"), "text")
    found = materialise(candidates(hits), "secret-spans")
    known = found.join(ownership(found), "value").where((F.col("kind") != OPAQUE.name) | (F.col("owners") == 1))
    live = (F.col("owners") < example_owners) & ((F.col("owners") == 1) | (F.col("repositories") < EXAMPLE_REPOSITORIES))
    span = ["start", "place", "end", "kind", "value", "owners", "repositories", "live"]
    once = known.withColumn("live", live).select("doc_id", "text_hash", *span).distinct()
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("start", "place").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.max(F.when(F.col("live"), F.col("end"))).over(earlier), F.lit(0))
    return once.withColumn("before", before).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct(*span, "before"))).alias("found"))


def with_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` (doc, a struct with doc_id, and text_hash) joined to its spans; NULL ids match NULL ids."""
    same = F.col("d.doc.doc_id").eqNullSafe(F.col("f.doc_id")) & F.col("d.text_hash").eqNullSafe(F.col("f.text_hash"))
    return docs.alias("d").join(found.alias("f"), same, "left").select("d.doc", F.coalesce("f.found", F.array()).alias("found"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every live-looking credential replaced; copied examples and all documents stay.

    Only documents that can hold a credential are shuffled.  They travel as
    structs, so that their columns may have any names.
    """
    hit = any_candidate(F.col("text"))
    marked = with_spans(docs.where(hit).select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash")), scan(docs))
    live = F.filter("found", lambda s: s["live"])
    rows = marked.select("doc", live.alias("live"), F.regexp_extract_all("doc.text", F.lit(f"(?s).{{1,{BLOCK}}}"), 0).alias("blocks"))

    def cut(start: Column, end: Column) -> Column:
        first, last = F.floor(start / BLOCK), F.floor((end - 1) / BLOCK)
        around = F.array_join(F.slice("blocks", (first + 1).cast("int"), (last - first + 1).cast("int")), "")
        return F.when(end > start, F.substring(around, (start % BLOCK + 1).cast("int"), (end - start).cast("int"))).otherwise("")

    # A span that starts inside another one is replaced along with it.
    heads = F.filter("live", lambda s: s["start"] >= s["before"])
    parts = F.transform(heads, lambda s: F.concat(cut(s["before"], s["start"]), F.lit(REDACTED)))
    rest = cut(F.array_max(F.transform("live", lambda s: s["end"])), F.length("doc.text"))
    clean = F.when(F.size("live") > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(F.col("doc.text"))
    return docs.where(~hit).union(rows.select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*"))


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's credentials: counts by kind, a digest of the base spans, all spans, and how many look live."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    rows = with_spans(docs.select(F.struct("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash")), scan(docs)).select("doc.doc_id", "found")
    base = F.filter("found", lambda s: s["kind"] != OPAQUE.name)
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda test: F.size(F.filter("found", test)).cast("long")
    of_kind = lambda name: lambda s: s["kind"] == name
    return rows.select(
        "doc_id",
        *(count(of_kind(k.name)).alias(f"n_{k.name}") for k in KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
    )
